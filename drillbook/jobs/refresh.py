"""Nightly refresh: run the weak-point job and both index jobs, and write new cell versions to the serving store."""

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import catalogue, indexes, mastery
from drillbook.functions.rates import WEAK_THRESHOLD
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.session import run_concurrently
from drillbook.sources import folders, schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import Table
from drillbook.store import versions
from drillbook.store.layout import POINT_INDEX, QUESTION_INDEX, WEAK_POINTS

log = logging.getLogger(__name__)

TABLES = (WEAK_POINTS.table, QUESTION_INDEX.table, POINT_INDEX.table)

_OTHER_TABLES = "other_tables"
_LABEL_VERSION_FORMAT = "%Y%m%dT%H%M%S%f"


def build_cells_by_table(
    spark: SparkSession,
    questions: Source,
    legacy_questions: Source,
    lists: ListFolders,
    threshold: float,
) -> dict[str, DataFrame]:
    """Validate the inputs and build the weak-point and index cells, keyed by store table name."""
    normalized_questions = catalogue.normalize_legacy_questions(
        legacy_questions.read_checked(spark, schemas.LEGACY_QUESTIONS)
    )
    rates = mastery.compute_pair_rates(
        lists.read(spark), questions.read_checked(spark, schemas.QUESTIONS)
    )
    cells = (
        mastery.build_weak_point_cells(rates, threshold),
        indexes.question_index(normalized_questions),
        indexes.point_index(normalized_questions),
    )
    return dict(zip(TABLES, cells))


def run(
    spark: SparkSession,
    questions: Source,
    legacy_questions: Source,
    lists: ListFolders,
    store: Source,
    output: str,
    threshold: float = WEAK_THRESHOLD,
    run_id: str | None = None,
) -> DataFrame:
    """Write all three tables to ``<output>/<table>`` with a new version added, retaining at most ten per cell.

    Other store tables are passed through, so ``output`` can be used as the next run's ``store``. If an older
    export is supplied again instead, the versions written to ``output`` since that export are preserved.

    Each table records the last run that wrote it, so a restart with the same ``run_id`` skips completed
    tables and creates no duplicate versions. The default ``run_id`` is derived from the input files and threshold.
    Returns the latest version of each cell in the three tables, along with its ``n_versions``.
    """
    stored_cells = store.read_checked(spark, schemas.CELLS)
    cells_by_table = build_cells_by_table(
        spark, questions, legacy_questions, lists, threshold
    )
    input_paths = [questions.path, legacy_questions.path, *lists.paths(), store.path]
    run_id = run_id or folders.run_id(spark, input_paths, output, threshold)
    targets = {
        name: Table(spark, f"{output}/{name}") for name in (*TABLES, _OTHER_TABLES)
    }

    version = versions.next_version(stored_cells)
    if existing_outputs := [
        target.read() for target in targets.values() if target.exists()
    ]:
        is_newer_than_export = F.col("version_ts") > timestamp_ntz_literal(
            version - versions.VERSION_STEP
        )
        stored_cells = stored_cells.unionByName(
            reduce(DataFrame.unionByName, existing_outputs).filter(is_newer_than_export)
        )
        version = _get_run_version(run_id, *targets.values()) or versions.next_version(
            stored_cells
        )
    label = f"{run_id}-{version:{_LABEL_VERSION_FORMAT}}"

    def write_table(name: str) -> DataFrame:
        if targets[name].has(label):
            log.info("Skipping %s, which already holds the run %s", name, run_id)
            return targets[name].read()
        if name == _OTHER_TABLES:
            return targets[name].replace(
                stored_cells.filter(~F.col("store_table").isin(*TABLES)), label
            )
        new_cells = cells_by_table[name].withColumns(
            {"store_table": F.lit(name), "version_ts": timestamp_ntz_literal(version)}
        )
        combined_cells = stored_cells.filter(F.col("store_table") == name).unionByName(
            new_cells
        )
        return targets[name].replace(
            versions.compact(combined_cells).drop("version_no"), label
        )

    *refreshed_dfs, _ = run_concurrently(
        spark, *(partial(write_table, name) for name in targets)
    )
    return versions.get_latest_cells(
        reduce(DataFrame.unionByName, refreshed_dfs), F.count("*").alias("n_versions")
    )


def _get_run_version(run_id: str, *tables: Table) -> datetime | None:
    """Return the version timestamp used by ``run_id``, or None if no table's latest commit belongs to that run."""
    label_parts = (
        commit.label.rpartition("-")
        for table in tables
        for commit in table.commits()[-1:]
    )
    return next(
        (
            datetime.strptime(version, _LABEL_VERSION_FORMAT)
            for commit_run_id, _, version in label_parts
            if commit_run_id == run_id
        ),
        None,
    )
