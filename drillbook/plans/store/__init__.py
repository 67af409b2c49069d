"""Queries that read, update and maintain the serving store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import accuracy
from drillbook.functions.rates import ANSWER_CATEGORIES
from drillbook.jobs import erasure, publishing, refresh
from drillbook.jobs import store as jobs
from drillbook.plans.inputs import open_dataset
from drillbook.sources.tables import publish
from drillbook.sources.workspace import resolve_output_folder
from drillbook.store import mutations, reads, versions
from drillbook.store.layout import ACCURACY, ROW, WEAK_POINTS

RESTORE_TIME = datetime(2024, 3, 25)


def cell_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of the store: the latest version of each cell."""
    return versions.get_latest_cells(open_dataset(spark, data_dir).cells())


def cell_retain_n(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a compacted store that retains the ten latest versions of each cell."""
    return publish(
        versions.compact(open_dataset(spark, data_dir).cells()),
        output,
        "compacted_store",
    )


def cell_point_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cells of the requested row for each logged get request."""
    dataset = open_dataset(spark, data_dir)
    return reads.serve_gets(dataset.cells(), dataset.reads())


def cell_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one column of every row in range for each logged range scan."""
    dataset = open_dataset(spark, data_dir)
    return reads.serve_scans(dataset.cells(), dataset.reads())


def cell_as_of_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the displayed accuracy as of each logged get request, using the version history."""
    dataset = open_dataset(spark, data_dir)
    return reads.serve_gets_as_of(
        dataset.cells(), dataset.reads(), accuracy.DISPLAY_ACCURACY
    )


def cell_typed_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text cells of each accuracy row into one typed record."""
    return accuracy.parse_records(open_dataset(spark, data_dir).cells())


def cell_typed_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed record for each logged get of an accuracy row, and flag whether the row exists."""
    dataset = open_dataset(spark, data_dir)
    return accuracy.resolve_get_requests(dataset.cells(), dataset.reads())


def accuracy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served accuracy records that are incomplete or internally inconsistent."""
    return accuracy.find_record_errors(
        accuracy.parse_records(open_dataset(spark, data_dir).cells())
    )


def accuracy_records_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every user's accuracy record from the lists and write it as text cells."""
    return publish(
        accuracy.rebuild_accuracy_cells(
            open_dataset(spark, data_dir).lines(*ANSWER_CATEGORIES)
        ),
        output,
        ACCURACY.table,
    )


def cell_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the pending puts into a table of current cells, using last-write-wins in issue order."""
    dataset = open_dataset(spark, data_dir)
    return jobs.upsert_puts(
        dataset.cells(), dataset.mutations(), resolve_output_folder(spark, output)
    )


def cell_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge rows from the store by key, including all versions, and report the outcome for each row."""
    dataset = open_dataset(spark, data_dir)
    return jobs.purge_rows(
        dataset.cells(), dataset.mutations(), resolve_output_folder(spark, output)
    )


def cell_store_apply_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all pending puts and deletes to the versioned store, keeping ten versions per cell."""
    dataset = open_dataset(spark, data_dir)
    store_source = dataset.source("store_cells")
    mutation_log = dataset.source("store_mutations")
    return jobs.apply_mutations(
        spark, store_source, mutation_log, resolve_output_folder(spark, output)
    )


def serving_store_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weak-points job and both index jobs as one restartable refresh of the versioned store."""
    dataset = open_dataset(spark, data_dir)
    questions_source, legacy_source, store_source = map(
        dataset.source, ("questions", "legacy_questions", "store_cells")
    )
    return refresh.run(
        spark,
        questions_source,
        legacy_source,
        dataset.lists(),
        store_source,
        resolve_output_folder(spark, output),
    )


def store_bulk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weak-point table as 339 balanced, sorted key ranges for bulk loading; return the split keys."""
    return jobs.export_for_bulk_load(
        open_dataset(spark, data_dir).cells(),
        WEAK_POINTS.table,
        resolve_output_folder(spark, output),
    )


def store_publish_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the three jobs' results as a log of puts, and apply it to the store with the pending mutations."""
    dataset = open_dataset(spark, data_dir)
    questions_source = dataset.source("questions")
    legacy_source = dataset.source("legacy_questions")
    store_source = dataset.source("store_cells")
    mutation_log = dataset.source("store_mutations")
    puts = publishing.run(
        spark,
        questions_source,
        legacy_source,
        dataset.lists(),
        store_source,
        mutation_log,
        resolve_output_folder(spark, output),
    )
    col_family = F.col("cells")[0]["col_family"].alias("col_family")
    return puts.select(
        *ROW,
        "put_no",
        "mutation_id",
        "op",
        "version_ts",
        col_family,
        mutations.format_entries(),
        "n_row_cells"
    )


def store_restore_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a point-in-time restore of the store using puts and row deletes; return each delete and put cell."""
    store_source = open_dataset(spark, data_dir).source("store_cells")
    restore_mutations = jobs.restore(
        spark, store_source, resolve_output_folder(spark, output), RESTORE_TIME
    )
    return restore_mutations.select(*ROW, "op", F.inline_outer("cells"))


def user_erasure_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lists, store and pending mutations without deleted accounts, and report the outcome per user."""
    dataset = open_dataset(spark, data_dir)
    store_source = dataset.source("store_cells")
    mutation_log = dataset.source("store_mutations")
    return erasure.run(
        spark,
        dataset.lists(),
        store_source,
        mutation_log,
        resolve_output_folder(spark, output),
    )
