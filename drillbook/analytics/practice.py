"""Practice recommendations, and checks that the catalogue has enough questions for them.

A *pool* is the set of indexed questions for one subject, area and topic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.functions.keys import POINT_COLUMNS, POOL_COLUMNS, TRACK_COLUMNS
from drillbook.functions.rates import (
    ANSWER_CATEGORIES,
    WEAK_THRESHOLD,
    count_by_category,
    is_weak,
)
from drillbook.operators.joins import (
    broadcast_if_small,
    explode_range,
    lookup_join,
    lookup_join_by_id,
    spread,
)
from drillbook.operators.ranking import top_n
from drillbook.operators.running import with_position
from drillbook.sources.workspace import materialize

ATTEMPT_COLUMNS = ["user_id", "question_id"]

_IDS_PER_MASK = 64


def get_answered_questions(lines: DataFrame) -> DataFrame:
    """Return the distinct questions that each user has answered, correctly or not."""
    return (
        behaviour.events(lines.filter(F.col("category").isin(*ANSWER_CATEGORIES)))
        .select(*ATTEMPT_COLUMNS)
        .distinct()
    )


def build_question_pools(legacy_questions: DataFrame) -> DataFrame:
    """Return the distinct questions in each pool, from the normalized legacy questions."""
    return legacy_questions.select(*POOL_COLUMNS, "question_id").distinct()


def _with_pools(df: DataFrame, legacy_questions: DataFrame) -> DataFrame:
    """Join ``df`` to the pools on ``question_id``, producing one row per matching pool."""
    return lookup_join(
        df,
        broadcast_if_small(
            build_question_pools(legacy_questions), source=legacy_questions
        ),
        "question_id",
    )


def weak_pools(
    rates: DataFrame, questions: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Roll up each user's weak pairs to their pools, keeping the maximum ``wrong_rate`` per user and pool."""
    topics = (
        catalogue.valid_questions(questions)
        .select(*POINT_COLUMNS, "topic_id")
        .distinct()
    )
    return (
        lookup_join(
            rates.filter(is_weak(threshold)),
            broadcast_if_small(topics, source=questions),
            POINT_COLUMNS,
        )
        .groupBy("user_id", *TRACK_COLUMNS, F.col("topic_id").alias("point_id"))
        .agg(F.max("wrong_rate").alias("wrong_rate"))
    )


def _with_bit_position(df: DataFrame) -> DataFrame:
    bit = F.col("question_id").bitwiseAND(_IDS_PER_MASK - 1).cast("int")
    return df.withColumns({"first_id": F.col("question_id") - bit, "bit": bit})


def _masks(seen: DataFrame) -> DataFrame:
    """Encode each user's question ids as bitmasks offset from ``first_id``, so that nearby ids share a row."""
    bit_positions = _with_bit_position(seen).filter(
        F.col("user_id").isNotNull() & F.col("first_id").isNotNull()
    )
    return bit_positions.groupBy("user_id", "first_id").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")
    )


def _explode_bitmasks(masks: DataFrame) -> DataFrame:
    bits = masks.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(_IDS_PER_MASK - 1)))
    )
    question_id = (F.col("first_id") + F.col("bit")).alias("question_id")
    return bits.filter(F.bit_get("mask", "bit") == 1).select("user_id", question_id)


def materialize_seen(seen: DataFrame) -> DataFrame:
    """Materialize ``seen`` for reuse by ``filter_unseen``, ``get_top_unseen_candidates`` and ``practice_lists``."""
    masks = materialize(_masks(seen))
    # Each consumer would add a subset of these filters. Applying all of them lets a query reuse one scan and shuffle.
    non_null_masks = masks.filter(
        "user_id IS NOT NULL AND first_id IS NOT NULL AND mask IS NOT NULL"
    )
    return spread(non_null_masks, "user_id", "first_id", n_rows=masks.count())


def _is_materialized(seen: DataFrame) -> bool:
    return seen.columns == ["user_id", "first_id", "mask"]


def filter_unseen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Return the rows whose (user, question) combination is not in ``seen``."""
    is_unseen = F.col("mask").isNull() | (F.bit_get("mask", "bit") == 0)
    # Masks grow with the user count. Once materialized, their partitions are bounded in size and each task holds only one.
    masks = seen.hint("shuffle_hash") if _is_materialized(seen) else _masks(seen)
    return (
        _with_bit_position(df)
        .join(masks, ["user_id", "first_id"], "left")
        .filter(is_unseen)
        .select(df.columns)
    )


def get_top_unseen_candidates(
    user_pools: DataFrame,
    ranked: DataFrame,
    seen: DataFrame,
    pool_columns: Sequence[str],
    score: Column,
    n: int,
) -> DataFrame:
    """Return unseen candidate questions from ``user_pools``, guaranteed to include each user's top ``n``.

    Questions are ordered by highest ``score``, then lowest id; ``position`` in ``ranked`` must follow that order
    within each pool. If a user has seen k questions in a pool, its first n + k contain n unseen ones, so later
    positions are skipped, and questions in other pools that rank below the one at position n + k are pruned.
    """
    masks = seen if _is_materialized(seen) else _masks(seen)
    ranked = materialize(ranked)
    seen_in_pool = lookup_join_by_id(
        _explode_bitmasks(masks),
        ranked.select("question_id", *pool_columns),
        "question_id",
    )
    ranked = broadcast_if_small(ranked)
    priority = F.struct(
        score.alias("merit"), F.bitwise_not("question_id").alias("low_id")
    )

    def join_ranked_questions(positions: DataFrame, how: str = "inner") -> DataFrame:
        return lookup_join(positions, ranked, ["position", *pool_columns], how)

    seen_counts = seen_in_pool.groupBy("user_id", *pool_columns).agg(
        F.count("*").alias("n_seen")
    )
    depths = user_pools.join(
        seen_counts, ["user_id", *pool_columns], "left"
    ).withColumn("position", F.zeroifnull("n_seen") + n)
    # Each window partition has one row per pool. The cutoff is null if none of the user's pools has n unseen questions.
    cutoff = F.max(F.when(F.col("question_id").isNotNull(), priority)).over(
        Window.partitionBy("user_id")
    )
    bounds = join_ranked_questions(depths, "left").select(
        *user_pools.columns, F.col("position").alias("depth"), cutoff.alias("bar")
    )

    meets_cutoff = F.col("bar").isNull() | (priority >= F.col("bar"))
    eligible_pools = (
        join_ranked_questions(bounds.withColumn("position", F.lit(1)))
        .filter(meets_cutoff)
        .select(bounds.columns)
    )
    candidates = join_ranked_questions(
        explode_range(eligible_pools, F.lit(1), F.col("depth"), "position")
    ).filter(meets_cutoff)
    return filter_unseen(candidates, seen)


def practice_lists(
    user_pools: DataFrame,
    legacy_questions: DataFrame,
    seen: DataFrame,
    length: int = 10,
) -> DataFrame:
    """Recommend unseen questions from each user's ``weak_pools``, ordered by highest wrong rate, then lowest id."""
    ranked = with_position(
        build_question_pools(legacy_questions), POOL_COLUMNS, ["question_id"]
    )
    candidates = get_top_unseen_candidates(
        user_pools, ranked, seen, POOL_COLUMNS, F.col("wrong_rate"), length
    )
    deduplicated = candidates.groupBy(*ATTEMPT_COLUMNS).agg(
        F.max("wrong_rate").alias("wrong_rate")
    )
    recommendations = top_n(
        deduplicated, ["user_id"], [F.desc("wrong_rate"), "question_id"], length
    )
    return recommendations.select("user_id", "place", "question_id", "wrong_rate")


def find_supply_gaps(
    user_pools: DataFrame, legacy_questions: DataFrame, seen: DataFrame
) -> DataFrame:
    """For each pool in ``weak_pools``, count weak users, questions, and weak users who have answered every question."""
    pool_sizes = (
        build_question_pools(legacy_questions)
        .groupBy(*POOL_COLUMNS)
        .agg(F.count("*").alias("n_questions"))
    )
    seen_counts = (
        _with_pools(seen, legacy_questions)
        .groupBy("user_id", *POOL_COLUMNS)
        .agg(F.count("*").alias("n_seen"))
    )
    seen_histogram = (
        user_pools.join(seen_counts, ["user_id", *POOL_COLUMNS], "left")
        .groupBy(*POOL_COLUMNS, "n_seen")
        .count()
    )
    is_exhausted = F.col("n_seen").eqNullSafe(F.col("n_questions"))
    return (
        lookup_join(seen_histogram, pool_sizes, POOL_COLUMNS, "left")
        .groupBy(*POOL_COLUMNS)
        .agg(
            F.sum("count").alias("n_weak_users"),
            F.zeroifnull(F.max("n_questions")).alias("n_questions"),
            F.sum(F.when(is_exhausted, F.col("count")).otherwise(0)).alias(
                "n_exhausted"
            ),
        )
    )


def sample_mock_exams(
    legacy_questions: DataFrame, per_point: int = 3, seed: int = 0
) -> DataFrame:
    """Sample questions uniformly from each pool. The result depends only on the seed and ids, not on row order."""
    pools = build_question_pools(legacy_questions)
    sampled = top_n(
        pools,
        POOL_COLUMNS,
        [F.xxhash64(F.lit(seed), *POOL_COLUMNS, "question_id"), "question_id"],
        per_point,
        "slot",
    )
    pool_sizes = pools.groupBy(*POOL_COLUMNS).agg(F.count("*").alias("n_available"))
    return sampled.join(pool_sizes, POOL_COLUMNS).select(
        *POOL_COLUMNS, "slot", "question_id", "n_available"
    )


def find_unresolved_mistakes(lines: DataFrame) -> DataFrame:
    """Find questions that a user got wrong and has not answered correctly since. Null timestamps count as earliest."""
    last_at = {
        name: F.max(F.when(F.col("category") == name, F.col("saved_at")))
        for name in ANSWER_CATEGORIES
    }
    finished_at = F.col("last_finish_at")
    wrong_at = F.col("last_wrong_at")
    return (
        behaviour.events(lines)
        .groupBy(*ATTEMPT_COLUMNS)
        .agg(
            *count_by_category("wrong", "collect"),
            last_at["wrong"].alias("last_wrong_at"),
            last_at["finish"].alias("last_finish_at"),
        )
        .filter(
            (F.col("n_wrong") > 0) & (finished_at.isNull() | (finished_at <= wrong_at))
        )
        .select(
            *ATTEMPT_COLUMNS,
            "n_wrong",
            "last_wrong_at",
            (F.col("n_collect") > 0).alias("is_collected"),
        )
    )


def syllabus_coverage(
    answer_lines: DataFrame, legacy_questions: DataFrame
) -> DataFrame:
    """Count practised points and find the first unpractised point per user, subject and area.

    The first unpractised point either starts the syllabus or directly follows a practised point.
    Checking only those candidates avoids cross joining each user with the whole syllabus.
    """
    track_window = Window.partitionBy(*TRACK_COLUMNS)
    syllabus = (
        legacy_questions.select(*POOL_COLUMNS)
        .distinct()
        .select(
            *POOL_COLUMNS,
            F.count("*").over(track_window).alias("n_points"),
            F.min("point_id").over(track_window).alias("first_id"),
            F.lead("point_id")
            .over(track_window.orderBy("point_id"))
            .alias("following_id"),
        )
    )
    practised_points = _with_pools(
        behaviour.events(answer_lines), legacy_questions
    ).select("user_id", *POOL_COLUMNS)
    group_keys = ["user_id", *TRACK_COLUMNS, "n_points"]
    n_practised = F.count_if("is_practised")
    return (
        lookup_join(practised_points.distinct(), syllabus, POOL_COLUMNS)
        .select(
            *group_keys,
            F.posexplode(F.array("point_id", "first_id", "following_id")).alias(
                "role", "point_id"
            ),
        )
        .groupBy(*group_keys, "point_id")
        .agg((F.min("role") == 0).alias("is_practised"))
        .groupBy(*group_keys)
        .agg(
            n_practised.alias("n_practised"),
            (n_practised / F.col("n_points")).alias("coverage"),
            F.min(F.when(~F.col("is_practised"), F.col("point_id"))).alias(
                "next_point_id"
            ),
        )
    )
