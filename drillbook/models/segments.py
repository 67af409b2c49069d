"""Segments of users whose mistakes fall under the same root points of the syllabus (k-means)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drillbook.analytics import behaviour, catalogue
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.operators.running import with_position
from drillbook.sources.workspace import materialize


def segment_users(
    wrong_lines: DataFrame, questions: DataFrame, n_segments: int = 8, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Each user's ``segment_no``, and the centres as the mean ``share`` of each ``root_id`` in a segment."""
    axes = with_position(
        catalogue.valid_questions(questions).select("root_id").distinct(),
        [],
        ["root_id"],
    )
    n_roots = axes.count()
    mistakes = (
        catalogue.with_root_id(behaviour.events(wrong_lines), questions)
        .groupBy("user_id", "root_id")
        .count()
    )
    users = materialize(
        lookup_join(mistakes, broadcast_if_small(axes), "root_id")
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_wrong"),
            F.sort_array(
                F.collect_list(F.struct("position", "root_id", "count"))
            ).alias("roots"),
        )
        .withColumn("features", _build_shares_vector(n_roots))
    )

    if users.isEmpty():
        assigned = users.withColumn("segment_no", F.lit(0))
    else:
        clustering = KMeans(
            k=n_segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment_no"
        )
        assigned = clustering.fit(users).transform(users)
    return assigned.select("user_id", "n_wrong", "segment_no"), _compute_centroids(
        assigned
    )


def _build_shares_vector(n_roots: int) -> Column:
    """A sparse vector of each root's share of the user's mistakes; JSON is the way to build one in SQL."""
    sparse = F.struct(
        F.lit(0).alias("type"),
        F.lit(n_roots).alias("size"),
        F.transform("roots", lambda root: root["position"] - 1).alias("indices"),
        F.transform("roots", lambda root: root["count"] / F.col("n_wrong")).alias(
            "values"
        ),
    )
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    sizes = assigned.groupBy("segment_no").agg(F.count("*").alias("n_users"))
    totals = (
        assigned.select("segment_no", "n_wrong", F.inline("roots"))
        .groupBy("segment_no", "root_id")
        .agg(F.sum(F.col("count") / F.col("n_wrong")).alias("total"))
    )
    return (
        totals.join(sizes, "segment_no")
        .withColumn("share", F.col("total") / F.col("n_users"))
        .drop("total")
    )
