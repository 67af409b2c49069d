"""Queries for error rates and weak points, and the jobs that serve them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import mastery
from drillbook.jobs import migration
from drillbook.jobs import weak_points as job
from drillbook.plans.inputs import open_dataset, load_user_point_rates
from drillbook.sources.exports import write_text_lists
from drillbook.sources.tables import publish
from drillbook.sources.workspace import new_scratch_path, resolve_output_folder
from drillbook.store.mutations import as_puts, format_entries


def user_point_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and the error rate for each user and practised point, with no threshold applied."""
    return load_user_point_rates(spark, data_dir)


def weak_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's points with an error rate above 0.3, as typed rows."""
    return mastery.labels(load_user_point_rates(spark, data_dir)).filter("is_weak = 1")


def mastery_labels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each user's practised points as weak or mastered, and write them partitioned by label."""
    return publish(
        mastery.labels(load_user_point_rates(spark, data_dir)),
        output,
        "labels",
        partition_by=["is_weak"],
    )


def user_weak_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per user with their weak points and error rates, lowest rate first."""
    profiles = publish(
        mastery.weak_profiles(load_user_point_rates(spark, data_dir)),
        output,
        "weak_profiles",
    )
    return profiles.withColumn(
        "points", F.array_join("weak_points.point_key", ",")
    ).drop("weak_points")


def mastery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each user's error rates to every level of the point hierarchy, across years and areas."""
    dataset = open_dataset(spark, data_dir)
    return mastery.roll_up_mastery(dataset.lines(), dataset.questions())


def weak_points_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the lists as directories of text files and run the weak-points job on them end to end."""
    dataset = open_dataset(spark, data_dir)
    list_folders = write_text_lists(dataset.lines(), new_scratch_path(spark, "lists"))
    list_folders = replace(list_folders, collect=f"{list_folders.collect}*")
    return job.run(
        spark,
        dataset.source("questions"),
        list_folders,
        resolve_output_folder(spark, output),
    )


def weak_point_puts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weak points as per-user puts for the store, with at most 1,000 columns per put."""
    puts = publish(
        as_puts(mastery.build_weak_point_cells(load_user_point_rates(spark, data_dir))),
        output,
        "weak_point_puts",
    )
    return puts.select(
        "row_key", "put_no", F.size("cells").alias("n_cells"), format_entries()
    )


def weak_points_upsert_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current weak points into the existing ones without deleting any, and report each outcome."""
    new_cells = mastery.build_weak_point_cells(load_user_point_rates(spark, data_dir))
    return job.upsert(
        open_dataset(spark, data_dir).cells(),
        new_cells,
        resolve_output_folder(spark, output),
    )


def stale_weak_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find and remove the stale weak points that upserts leave in the serving store."""
    return job.remove_stale(
        open_dataset(spark, data_dir).cells(),
        load_user_point_rates(spark, data_dir),
        resolve_output_folder(spark, output),
    )


def catalogue_migration_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the weak points that change when questions are retagged from the legacy collection to the current one."""
    dataset = open_dataset(spark, data_dir)
    questions_source = dataset.source("questions")
    legacy_source = dataset.source("legacy_questions")
    return migration.run(
        spark,
        questions_source,
        legacy_source,
        dataset.lists(),
        resolve_output_folder(spark, output),
    )
