"""Index jobs that build the two lookup tables from the legacy question collection."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from drillbook.analytics import catalogue, indexes
from drillbook.session import run_concurrently
from drillbook.sources import schemas
from drillbook.sources.readers import Source
from drillbook.sources.tables import publish
from drillbook.store.layout import POINT_INDEX, QUESTION_INDEX


def build_question_index(
    spark: SparkSession, legacy_questions: Source, output: str
) -> DataFrame:
    """Replace ``<output>/point_question`` with the questions of each subject, area and point; return it."""
    return _build_index(
        spark, legacy_questions, output, QUESTION_INDEX.table, indexes.question_index
    )


def build_point_index(
    spark: SparkSession, legacy_questions: Source, output: str
) -> DataFrame:
    """Overwrite and return ``<output>/subject_point``, the index of points by subject and area."""
    return _build_index(
        spark, legacy_questions, output, POINT_INDEX.table, indexes.point_index
    )


def _build_index(
    spark: SparkSession,
    legacy_questions: Source,
    output: str,
    table_name: str,
    index_builder: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Index the valid documents and quarantine the rest in ``<output>/rejected_legacy_questions``."""
    documents = legacy_questions.read_checked(
        spark, schemas.LEGACY_QUESTIONS, keep_unreadable=True
    )
    cells, _ = run_concurrently(
        spark,
        lambda: publish(
            index_builder(catalogue.normalize_legacy_questions(documents)),
            output,
            table_name,
        ),
        lambda: publish(
            catalogue.rejected_legacy_questions(documents),
            output,
            "rejected_legacy_questions",
        ),
    )
    return cells
