"""Queries that build and validate the question index and the point index."""

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import catalogue, indexes
from drillbook.jobs import indexes as jobs
from drillbook.plans.inputs import open_dataset
from drillbook.sources.tables import publish
from drillbook.sources.workspace import resolve_output_folder
from drillbook.store import versions
from drillbook.store.layout import QUESTION_INDEX


def _load_narrowed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.normalize_legacy_questions(
        open_dataset(spark, data_dir).legacy_questions()
    )


def point_questions_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the question index job: write the question ids for each subject, area and third-level point."""
    legacy_source = open_dataset(spark, data_dir).source("legacy_questions")
    return jobs.build_question_index(
        spark, legacy_source, resolve_output_folder(spark, output)
    )


def subject_points_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the point index job: write the distinct third-level points for each subject and area."""
    legacy_source = open_dataset(spark, data_dir).source("legacy_questions")
    return jobs.build_point_index(
        spark, legacy_source, resolve_output_folder(spark, output)
    )


def point_questions_multi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the question index at each of its four key granularities."""
    question_indexes = indexes.question_indexes(
        _load_narrowed_questions(spark, data_dir)
    )
    return publish(
        question_indexes, output, "question_indexes", partition_by=["granularity"]
    )


def subject_points_multi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the point index at each of its four key granularities."""
    point_indexes = indexes.point_indexes(_load_narrowed_questions(spark, data_dir))
    return publish(point_indexes, output, "point_indexes", partition_by=["granularity"])


def point_question_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the question index at 1,000 ids per page, for id lists too large for a single cell."""
    return indexes.paginate_question_index(_load_narrowed_questions(spark, data_dir))


def point_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the served question index with a fresh build, and report missing and extra entries per row."""
    served_index = versions.get_latest_cells(
        open_dataset(spark, data_dir).cells().filter(QUESTION_INDEX.holds())
    )
    return indexes.detect_index_drift(
        served_index, _load_narrowed_questions(spark, data_dir)
    )
