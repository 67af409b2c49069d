"""Offline evaluation of how well practice recommendations predict users' future mistakes."""

import math
from collections.abc import Mapping
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, mastery, practice
from drillbook.analytics.practice import ATTEMPT_COLUMNS
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.operators.joins import lookup_join
from drillbook.operators.ranking import top_n
from drillbook.operators.running import with_position
from drillbook.sources.workspace import materialize


def backtest_recommendations(
    lines: DataFrame,
    questions: DataFrame,
    candidates: DataFrame,
    cutoff: date,
    max_k: int = 10,
) -> DataFrame:
    """Compare weak-point recommendations with a most-failed baseline by hits, recall and NDCG at each ``k``.

    Recommendations use the lines saved before ``cutoff``. A user's targets are the questions they first answer
    on or after ``cutoff`` and get wrong. Both methods are evaluated on users who have a target and weak-point
    recommendations; the result is empty if there are no such users.
    """
    is_before_cutoff = F.col("saved_at") < timestamp_ntz_literal(cutoff)
    is_wrong = F.col("category") == "wrong"
    train_lines = lines.filter(is_before_cutoff)
    holdout_mistakes = materialize(
        practice.get_answered_questions(lines.filter(~is_before_cutoff & is_wrong))
    )
    # Users with no mistakes in the holdout period cannot be evaluated, so skip their recommendations.
    history = materialize(
        _get_lines_for_users(holdout_mistakes.select("user_id").distinct(), train_lines)
    )
    seen = practice.materialize_seen(practice.get_answered_questions(history))
    user_pools = practice.weak_pools(
        mastery.compute_pair_rates(history, questions), questions
    )
    weak_point_recs = materialize(
        practice.practice_lists(user_pools, candidates, seen, max_k).drop("wrong_rate")
    )

    target_counts = (
        practice.filter_unseen(holdout_mistakes, seen)
        .groupBy("user_id")
        .agg(F.count("*").alias("n_targets"))
    )
    eval_users = materialize(
        target_counts.join(
            weak_point_recs.filter(F.col("place") == 1), "user_id", "left_semi"
        )
    )
    baseline_recs = recommend_most_failed(
        eval_users, behaviour.events(train_lines.filter(is_wrong)), seen, max_k
    )
    return _compute_ranking_metrics(
        {"weak_points": weak_point_recs, "most_failed": baseline_recs},
        holdout_mistakes,
        eval_users,
        max_k,
    )


def _get_lines_for_users(users: DataFrame, lines: DataFrame) -> DataFrame:
    """Filter lines to ``users``. The merge join sorts by user, so events pre-aggregate before any later shuffle."""
    keyed_lines = lines.withColumn("user_id", behaviour.parse_line_user_id())
    return lookup_join(keyed_lines, users.hint("merge"), "user_id", "left_semi").select(
        "category", "line"
    )


def recommend_most_failed(
    users: DataFrame, mistakes: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Recommend to each user the top ``n`` questions they have not ``seen``, ranked by ``mistakes`` across all users."""
    sort_order = [F.desc("count"), "question_id"]
    global_pool = F.lit(0).alias("pool")
    ranked_questions = with_position(
        mistakes.groupBy(global_pool, "question_id").count(), ["pool"], sort_order
    )
    candidates = practice.get_top_unseen_candidates(
        users.select("user_id", global_pool),
        ranked_questions,
        seen,
        ["pool"],
        F.col("count"),
        n,
    )
    return top_n(candidates, ["user_id"], sort_order, n).select(
        "user_id", "place", "question_id"
    )


def _compute_ranking_metrics(
    recs_by_method: Mapping[str, DataFrame],
    holdout_mistakes: DataFrame,
    eval_users: DataFrame,
    max_k: int,
) -> DataFrame:
    spark = eval_users.sparkSession
    n_users = eval_users.count()
    all_recs = reduce(
        DataFrame.unionByName,
        (
            recs.withColumn("method", F.lit(name))
            for name, recs in recs_by_method.items()
        ),
    )
    # Only unseen questions are recommended, so any recommendation that the user later gets wrong is a target.
    hits = all_recs.join(holdout_mistakes, ATTEMPT_COLUMNS)

    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, max_k + 1)))
    )
    normalized_gain = (
        1
        / F.log2(F.col("place") + 1)
        / F.element_at(ideal_dcg, F.least("k", "n_targets").cast("int"))
    )
    hits_at_k = hits.join(eval_users, "user_id").withColumn(
        "k", F.explode(F.sequence("place", F.lit(max_k)))
    )
    hit_scores = hits_at_k.select(
        "method",
        "k",
        (1 / F.col("n_targets")).alias("recall"),
        normalized_gain.alias("ndcg"),
    )
    methods = F.explode(F.lit(list(recs_by_method))).alias("method")
    method_k_grid = spark.range(1, max_k + 1 if n_users else 1).select(
        methods, F.col("id").cast("int").alias("k")
    )
    mean_exprs = [
        (F.zeroifnull(F.sum(name)) / max(n_users, 1)).alias(name)
        for name in ("recall", "ndcg")
    ]
    count_exprs = F.lit(n_users).cast("long").alias("n_users"), F.count("recall").alias(
        "n_hits"
    )
    return (
        hit_scores.unionByName(method_k_grid, allowMissingColumns=True)
        .groupBy("method", "k")
        .agg(*count_exprs, *mean_exprs)
    )
