"""Lookup indexes for questions by knowledge point and knowledge points by subject.

All functions take the normalized legacy questions (``catalogue.normalize_legacy_questions``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.functions.keys import (
    POINT_COLUMNS,
    POOL_COLUMNS,
    TRACK_COLUMNS,
    build_composite_key,
)
from drillbook.functions.numbers import parse_integer_list
from drillbook.operators.id_lists import paginate_id_lists, collect_id_lists
from drillbook.store.layout import POINT_INDEX, QUESTION_INDEX

QUESTION_GRANULARITIES = {
    "subject:point": ["subject", "point_id"],
    "subject:year:point": ["subject", "exam_year", "point_id"],
    "subject:area:point": POOL_COLUMNS,
    "subject:year:area:point": POINT_COLUMNS,
}
POINT_GRANULARITIES = {
    "subject": ["subject"],
    "subject:year": ["subject", "exam_year"],
    "subject:area": TRACK_COLUMNS,
    "subject:year:area": ["subject", "exam_year", "area"],
}


def question_index(narrowed: DataFrame) -> DataFrame:
    """Cells that list the question ids of each 'subject:area:point', repeats kept."""
    id_lists = collect_id_lists(narrowed, POOL_COLUMNS, "question_id")
    return id_lists.select(
        *QUESTION_INDEX.cell(build_composite_key(*POOL_COLUMNS), F.col("ids"))
    )


def point_index(narrowed: DataFrame) -> DataFrame:
    """Cells that list the distinct points of each 'subject:area'."""
    id_lists = collect_id_lists(narrowed, TRACK_COLUMNS, "point_id", distinct=True)
    return id_lists.select(
        *POINT_INDEX.cell(build_composite_key(*TRACK_COLUMNS), F.col("ids"))
    )


def paginate_question_index(narrowed: DataFrame, page_size: int = 1000) -> DataFrame:
    """Build a paginated question index, for points with too many questions for a single cell."""
    return paginate_id_lists(narrowed, POOL_COLUMNS, "question_id", page_size).select(
        build_composite_key(*POOL_COLUMNS).alias("row_key"),
        "page_no",
        F.col("n_ids").alias("n_questions"),
        F.col("ids").alias("questions"),
    )


def question_indexes(narrowed: DataFrame) -> DataFrame:
    """Build the question index at every granularity in a single scan."""
    id_lists = _build_index_by_granularity(
        narrowed, QUESTION_GRANULARITIES, "question_id", distinct=False
    )
    return id_lists.withColumnsRenamed({"n_ids": "n_questions", "ids": "questions"})


def point_indexes(narrowed: DataFrame) -> DataFrame:
    """Build the point index at every granularity in a single scan."""
    id_lists = _build_index_by_granularity(
        narrowed, POINT_GRANULARITIES, "point_id", distinct=True
    )
    return id_lists.withColumnsRenamed({"n_ids": "n_points", "ids": "points"})


def _build_index_by_granularity(
    narrowed: DataFrame,
    granularities: Mapping[str, Sequence[str]],
    id_column: str,
    distinct: bool,
) -> DataFrame:
    key_structs = [
        F.struct(
            F.lit(name).alias("granularity"),
            build_composite_key(*key_columns).alias("row_key"),
        )
        for name, key_columns in granularities.items()
    ]
    entries = narrowed.select(F.inline(F.array(*key_structs)), id_column)
    return collect_id_lists(entries, ["granularity", "row_key"], id_column, distinct)


def detect_index_drift(stored_index: DataFrame, narrowed: DataFrame) -> DataFrame:
    """Report row keys where the stored question index has missing or extra ids compared with a rebuild."""
    stored_ids = stored_index.select(
        "row_key",
        F.explode(parse_integer_list(F.col("cell_value"))).alias("question_id"),
        F.lit(True),
    )
    expected_ids = narrowed.select(
        build_composite_key(*POOL_COLUMNS), "question_id", F.lit(False)
    )
    return (
        stored_ids.dropna()
        .union(expected_ids)
        .toDF("row_key", "question_id", "is_stored")
        .groupBy("row_key", "question_id")
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.bool_or(~F.col("is_stored")).alias("is_fresh"),
        )
        .groupBy("row_key")
        .agg(
            F.count_if("is_stored").alias("n_stored"),
            F.count_if("is_fresh").alias("n_fresh"),
            F.count_if(~F.col("is_stored")).alias("n_missing"),
            F.count_if(~F.col("is_fresh")).alias("n_extra"),
        )
        .filter(F.col("n_missing") + F.col("n_extra") > 0)
    )
