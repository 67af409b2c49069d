"""User transitions between knowledge points from one practice day to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillbook.functions.times import truncate_to_day
from drillbook.operators.graphs import page_rank
from drillbook.operators.joins import spread
from drillbook.sources.workspace import materialize


def transitions(mapped_answers: DataFrame) -> DataFrame:
    """Count transitions and distinct users from each point to another on the user's next practice day.

    Events are first aggregated into daily point sets, whose size is bounded by the syllabus regardless
    of user activity. These are repartitioned by user and source point, and transitions are partially
    aggregated within each task, so only totals per point pair are kept and shuffled, not per-user
    counts. The partition count scales with the number of transitions.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_points = materialize(
        mapped_answers.filter(F.col("saved_at").isNotNull())
        .groupBy("user_id", truncate_to_day("saved_at").alias("day"))
        .agg(F.collect_set("point_id").alias("points"))
        .withColumn("next_points", F.lead("points").over(user_window))
        .filter(F.col("next_points").isNotNull())
        .drop("day")
    )
    n_transitions = (
        daily_points.agg(
            F.sum(F.size("points").cast("long") * F.size("next_points"))
        ).first()[0]
        or 0
    )
    source_points = daily_points.select(
        "user_id", F.explode("points").alias("from_point_id"), "next_points"
    )
    is_duplicate = F.col("to_point_id").eqNullSafe(
        F.get("arrivals", F.col("position") - 1)
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_point_id"))
    return (
        spread(source_points, "user_id", "from_point_id", n_rows=n_transitions)
        .groupBy("user_id", "from_point_id")
        .agg(F.sort_array(F.flatten(F.collect_list("next_points"))).alias("arrivals"))
        .select(
            "from_point_id",
            "arrivals",
            F.posexplode_outer("arrivals").alias("position", "to_point_id"),
        )
        .filter(F.col("to_point_id") != F.col("from_point_id"))
        .groupBy("from_point_id", "to_point_id")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_if(~is_duplicate).alias("n_users"),
        )
        .withColumn("out_share", F.col("n_transitions") / total_outgoing)
    )


def compute_point_pagerank(
    point_transitions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each point's PageRank centrality in the ``transitions`` graph."""
    edges = point_transitions.withColumnsRenamed(
        {"from_point_id": "source", "to_point_id": "target", "out_share": "share"}
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "point_id")
