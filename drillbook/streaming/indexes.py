"""Incremental updates to the question and point serving indexes as question documents arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import catalogue
from drillbook.functions.keys import POOL_COLUMNS, TRACK_COLUMNS, build_composite_key
from drillbook.functions.numbers import parse_integer_list
from drillbook.operators.id_lists import collect_id_lists
from drillbook.sources import schemas
from drillbook.sources.tables import BucketedTable
from drillbook.sources.workspace import materialize
from drillbook.store.layout import POINT_INDEX, QUESTION_INDEX, ROW
from drillbook.streaming import runtime


def update_indexes(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Update and return ``<output>/indexes`` from the legacy documents that arrive in ``landing_dir``.

    Each batch reads only the affected id lists, merges in its new ids and upserts the result.
    """
    index_table = BucketedTable(
        spark, f"{output}/indexes", keys=ROW, bucket_by="row_key"
    )

    def upsert_indexes(batch: DataFrame, batch_label: str) -> None:
        questions = batch.select(
            F.lit(QUESTION_INDEX.table),
            build_composite_key(*POOL_COLUMNS),
            "question_id",
        )
        points = batch.select(
            F.lit(POINT_INDEX.table), build_composite_key(*TRACK_COLUMNS), "point_id"
        ).distinct()
        entries = materialize(questions.union(points).toDF(*ROW, "id"), spark)
        if index_table.exists():
            existing = index_table.read(matching=entries.select(*ROW))
            entries = entries.union(
                existing.select(
                    *ROW, F.explode(parse_integer_list(F.col("cell_value")))
                )
            )
        is_point = F.col("store_table") == POINT_INDEX.table
        id_lists = collect_id_lists(entries.filter(~is_point), ROW, "id")
        id_lists = id_lists.union(
            collect_id_lists(entries.filter(is_point), ROW, "id", distinct=True)
        )
        index_table.merge(
            id_lists.select(*ROW, F.col("ids").alias("cell_value")), batch_label
        )

    documents = runtime.read_file_stream(spark, landing_dir, schemas.LEGACY_QUESTIONS)
    runtime.process_available(
        catalogue.normalize_legacy_questions(documents),
        f"{output}/progress",
        upsert_indexes,
    )
    return index_table.read()
