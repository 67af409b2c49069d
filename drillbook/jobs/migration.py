"""Report how weak points change when the question-to-point mapping migrates from the legacy to the current collection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.analytics.mastery import SERVING_PAIR_COLUMNS
from drillbook.functions.rates import ANSWER_CATEGORIES, WEAK_THRESHOLD, is_weak
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.sources import schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import publish
from drillbook.sources.workspace import materialize


def run(
    spark: SparkSession,
    questions: Source,
    legacy_questions: Source,
    lists: ListFolders,
    output: str,
    threshold: float = WEAK_THRESHOLD,
) -> DataFrame:
    """Write ``<output>/retagged_questions``, then write and return ``<output>/weak_point_changes``."""
    current_documents = questions.read_checked(spark, schemas.QUESTIONS)
    legacy_documents = legacy_questions.read_checked(spark, schemas.LEGACY_QUESTIONS)
    lines = lists.read(spark)
    old_keys = catalogue.merged(
        current_documents.limit(0), legacy_documents
    ).selectExpr("question_id", "point_key AS old_key")
    new_keys = catalogue.map_questions_to_points(current_documents).selectExpr(
        "question_id", "point_key AS new_key"
    )
    key_mapping = materialize(old_keys.join(new_keys, "question_id", "full"))
    publish(key_mapping.filter("NOT old_key <=> new_key"), output, "retagged_questions")
    return publish(
        weak_point_changes(lines, key_mapping, threshold), output, "weak_point_changes"
    )


def weak_point_changes(
    lines: DataFrame, key_mapping: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Return the weak user-point pairs 'added', 'removed' or 'rerated' by remapping ``old_key`` to ``new_key``.

    Both rates are computed in a single pass over the lines; only events of retagged questions are duplicated.
    """

    def compute_wrong_rate(key_column: str) -> Column:
        category = F.when(F.col(key_column) == F.col("point_key"), F.col("category"))
        return F.when(
            F.bool_or(category.isin(*ANSWER_CATEGORIES)),
            F.count_if(category == "wrong") / F.count(category),
        )

    was_weak, is_now_weak = (
        is_weak(threshold, F.col(name)).eqNullSafe(True)
        for name in ("old_rate", "new_rate")
    )
    change_type = (
        F.when(~was_weak, "added")
        .when(~is_now_weak, "removed")
        .when(F.expr("old_rate != new_rate"), "rerated")
    )
    key_mapping = broadcast_if_small(key_mapping)
    return (
        lookup_join(behaviour.events(lines), key_mapping, "question_id")
        .withColumn(
            "point_key", F.explode(F.array("old_key", F.nullif("new_key", "old_key")))
        )
        .dropna(subset="point_key")
        .groupBy(*SERVING_PAIR_COLUMNS)
        .agg(
            compute_wrong_rate("old_key").alias("old_rate"),
            compute_wrong_rate("new_key").alias("new_rate"),
        )
        .filter((was_weak | is_now_weak) & change_type.isNotNull())
        .select(
            *SERVING_PAIR_COLUMNS, change_type.alias("change"), "old_rate", "new_rate"
        )
    )
