"""Recommend unseen questions to each user based on what similar users practise.

Users are grouped into *cohorts* (the ``circle`` column) by the MinHash of their practised questions. The more
questions two users share, the more likely their hashes match (Das et al., "Google News Personalization", 2007).
This avoids pairwise comparison of users or questions, so the cost is linear even if one user has practised
everything. Each track (subject and area) also forms a larger cohort, and all users form a global one.

Within a cohort, a question's score is the fraction of members who have practised it (its votes), weighted by
the share of the user's practice that the cohort covers. Each candidate takes its highest score across cohorts.

Most MinHash cohorts are *narrow* (``is_close``): they have few enough votes for one task to rank their questions
in an array. *Broad* cohorts are ranked across tasks, and scanned only as far as they can improve a user's list.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drillbook.analytics.practice import ATTEMPT_COLUMNS
from drillbook.functions.keys import TRACK_COLUMNS
from drillbook.operators.joins import (
    broadcast_if_small,
    explode_range,
    lookup_join,
    spread,
)
from drillbook.operators.ranking import top_n
from drillbook.operators.running import with_position
from drillbook.sources.workspace import materialize

# Small cohorts are noisy, so smooth scores with a pseudo-count of members and down-weight the first vote.
_PRIOR_MEMBERS = 10
_FIRST_VOTE_WEIGHT = 0.1
_GLOBAL_COHORT_WEIGHT = 0.01

# These two limit array sizes and do not affect the result.
_MAX_CLOSE_VOTES = 100_000
_CHUNK_BITS = 16


def recommend(
    mapped_events: DataFrame,
    length: int = 10,
    n_hashes: int = 3,
    max_audience: float = 0.5,
    min_questions: int = 1000,
) -> DataFrame:
    """Return each user's top ``length`` questions that others have practised and they have not, ranked best first.

    If there are at least ``min_questions`` questions, each is capped at a ``max_audience`` fraction of users.
    A user excluded by the cap gets their next-best candidate, and keeps the question only if they have no other.
    """
    history = materialize(_build_history(mapped_events))
    popularity = materialize(
        _explode_history(history).groupBy(*TRACK_COLUMNS, "question_id").count()
    )
    members = materialize(_assign_cohorts(history, n_hashes))
    n_users = members.filter("kind = 0").count()
    n_questions = popularity.select("question_id").distinct().count()
    audience_cap = max(
        1, int(max_audience * n_users) if n_questions >= min_questions else n_users
    )
    # At most this many questions can reach the cap, which bounds the number of fallback candidates a user needs.
    max_capped_questions = length * n_users // audience_cap
    candidates = materialize(
        _select_top_candidates(
            history, popularity, members, length + max_capped_questions
        )
    )
    recommendations = _apply_audience_cap(candidates, audience_cap, length)
    return top_n(recommendations, ["user_id"], ["choice"], length).select(
        "user_id", "place", "question_id", "score"
    )


def _build_history(mapped_events: DataFrame) -> DataFrame:
    """Collect the distinct questions per user and track into ``seen`` arrays of bounded size."""
    chunks = mapped_events.groupBy(
        "user_id",
        *TRACK_COLUMNS,
        F.shiftright("question_id", _CHUNK_BITS).alias("piece"),
    )
    return chunks.agg(F.sort_array(F.collect_set("question_id")).alias("seen")).drop(
        "piece"
    )


def _explode_history(history: DataFrame) -> DataFrame:
    return history.withColumn("question_id", F.explode("seen")).drop("seen")


def _general_cohorts() -> Column:
    """Return the IDs of the global cohort and the row's track cohort."""
    return F.array(F.lit(0).cast("long"), F.xxhash64(*TRACK_COLUMNS))


def _score(n_votes: Column) -> Column:
    return (
        F.col("weight")
        * (n_votes - 1 + _FIRST_VOTE_WEIGHT)
        / (F.col("n_members") + _PRIOR_MEMBERS)
    )


def _assign_cohorts(history: DataFrame, n_hashes: int) -> DataFrame:
    """Return one row per user and cohort. ``kind`` is 0 for global, 1 for track and 2 or more for MinHash cohorts."""
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), "question_id")
        for seed in range(n_hashes)
    }
    user_window = Window.partitionBy("user_id")
    min_hashes = F.array(*(F.min(name).over(user_window) for name in hashes))
    question_weight = F.when(F.col("kind") == 0, _GLOBAL_COHORT_WEIGHT).otherwise(
        1.0
    ) / F.col("n_practised")
    members = materialize(
        _explode_history(history)
        .groupBy("user_id", *TRACK_COLUMNS)
        .agg(
            F.count("*").alias("n_seen"),
            *(F.min(value).alias(name) for name, value in hashes.items()),
        )
        .withColumns(
            {"n_practised": F.sum("n_seen").over(user_window), "minima": min_hashes}
        )
        .select(
            "*",
            F.posexplode(F.concat(_general_cohorts(), "minima")).alias(
                "kind", "circle"
            ),
        )
        .groupBy("user_id", "kind", "circle")
        .agg(
            F.sum("n_seen").alias("n_seen"),
            (F.sum("n_seen") * F.max(question_weight)).alias("weight"),
        )
    )
    cohort_sizes = members.groupBy("circle").agg(
        F.count("*").alias("n_members"), F.sum("n_seen").alias("n_votes")
    )
    is_narrow = (F.col("kind") > 1) & (F.col("n_votes") <= _MAX_CLOSE_VOTES)
    return (
        lookup_join(members, cohort_sizes, "circle")
        .withColumn("is_close", is_narrow)
        .drop("n_votes")
    )


def _select_top_candidates(
    history: DataFrame, popularity: DataFrame, members: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` candidates across all cohorts, with their rank in ``choice``.

    If a user has practised k of a cohort's questions, its top n + k are enough to find n unseen ones.
    Single-member cohorts are skipped because they contain no unseen questions.
    """
    heavy_users = members.filter(
        (F.col("kind") == 0) & (F.col("n_seen") > _MAX_CLOSE_VOTES)
    ).select("user_id")
    light_user_history = lookup_join(
        history, broadcast_if_small(heavy_users), "user_id", "left_anti"
    )
    members = members.filter("n_members > 1")
    narrow_candidates = materialize(
        _narrow_cohort_candidates(light_user_history, members.filter("is_close"), n)
    )
    thresholds = (
        narrow_candidates.filter(F.col("offer_no") == n - 1)
        .groupBy("user_id")
        .agg(F.max("score").alias("bar"))
    )
    broad_candidates = _broad_cohort_candidates(
        history, popularity, members.filter("NOT is_close"), thresholds, n
    )

    # Each user now has at most n candidates per narrow cohort, and n across all broad cohorts.
    candidates = narrow_candidates.drop("offer_no").unionByName(
        _rank_candidates(broad_candidates, n).drop("choice")
    )
    top_candidates = _rank_candidates(candidates.repartition("user_id"), n)
    return top_candidates.withColumn(
        "n_choices", F.max("choice").over(Window.partitionBy("user_id"))
    )


def _rank_candidates(candidates: DataFrame, n: int) -> DataFrame:
    max_scores = candidates.groupBy(*ATTEMPT_COLUMNS).agg(F.max("score").alias("score"))
    return top_n(max_scores, ["user_id"], [F.desc("score"), "question_id"], n, "choice")


def _narrow_cohort_candidates(
    history: DataFrame, members: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen questions per narrow cohort member, with a zero-based rank in ``offer_no``."""
    seen = history.groupBy("user_id").agg(
        F.flatten(F.collect_list("seen")).alias("seen")
    )
    n_votes = members.agg(F.sum("n_seen")).first()[0] or 0
    member_history = materialize(
        members.join(seen, "user_id").select(
            "circle", "user_id", "weight", "n_members", "seen"
        )
    )
    rankings = (
        _explode_history(spread(member_history, "circle", n_rows=n_votes))
        .groupBy("circle", "question_id")
        .agg((-F.count("*")).alias("rank"))
        .groupBy("circle")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "question_id"))).alias(
                "ranking"
            )
        )
    )
    top_ranked = F.slice("ranking", 1, F.size("seen") + n)
    negated_votes = F.element_at(
        "ranks", F.array_position("ids", F.col("question_id")).cast("int")
    )
    return (
        spread(member_history, "circle", n_rows=n_votes)
        .join(rankings.hint("merge"), "circle")
        .withColumns({"ids": top_ranked["question_id"], "ranks": top_ranked["rank"]})
        .select(
            "*",
            F.posexplode(F.slice(F.array_except("ids", "seen"), 1, n)).alias(
                "offer_no", "question_id"
            ),
        )
        .select(*ATTEMPT_COLUMNS, _score(-negated_votes).alias("score"), "offer_no")
    )


def _broad_cohort_candidates(
    history: DataFrame,
    popularity: DataFrame,
    members: DataFrame,
    thresholds: DataFrame,
    n: int,
) -> DataFrame:
    """Return the unseen questions from broad cohorts that could rank in a member's top ``n``."""
    minhash_members = broadcast_if_small(
        members.filter("kind > 1").select("user_id", "circle")
    )
    votes = _explode_history(lookup_join(history, minhash_members, "user_id")).select(
        "circle", "question_id", F.lit(1).alias("count")
    )
    votes = votes.union(
        popularity.select(F.explode(_general_cohorts()), "question_id", "count")
    )
    vote_counts = votes.groupBy("circle", "question_id").agg(
        F.sum("count").alias("count")
    )
    ranked = with_position(vote_counts, ["circle"], [F.desc("count"), "question_id"])

    positions = explode_range(
        _with_scan_depths(members, ranked, thresholds, n),
        F.lit(1),
        F.col("depth"),
        "position",
    )
    return (
        lookup_join(positions, broadcast_if_small(ranked), ["position", "circle"])
        .withColumn("score", _score(F.col("count")))
        .filter("score >= bar")
        .select(*ATTEMPT_COLUMNS, "score")
        .join(_explode_history(history), ATTEMPT_COLUMNS, "left_anti")
    )


def _with_scan_depths(
    members: DataFrame, ranked: DataFrame, thresholds: DataFrame, n: int
) -> DataFrame:
    """Add each member's scan ``depth`` and a score threshold (``bar``) that ``n`` candidates are guaranteed to meet.

    Vote counts sampled at positions 1, 2, 4, 8 and so on give an upper bound on where a cohort's scores drop
    below the threshold. They also raise the threshold if the cohort itself has ``n`` better candidates.
    """
    samples = ranked.filter(F.bit_count("position") == 1)
    sampled_votes = samples.groupBy("circle").agg(
        F.sort_array(F.collect_list("count"), asc=False).alias("marks")
    )
    max_depth = F.col("n_seen") + n
    cohort_threshold = _score(F.get("marks", F.length(F.bin(max_depth - 1))))
    n_qualifying_samples = F.size(
        F.filter("marks", lambda n_votes: _score(n_votes) >= F.col("bar"))
    )
    return (
        lookup_join(members, sampled_votes, "circle")
        .join(thresholds, "user_id", "left")
        .withColumn(
            "bar",
            F.greatest(
                "bar",
                F.max(cohort_threshold).over(Window.partitionBy("user_id")),
                F.lit(0.0),
            ),
        )
        .withColumn(
            "depth", F.least(max_depth, F.pow(2, n_qualifying_samples).cast("long") - 1)
        )
        .select("user_id", "circle", "weight", "n_members", "bar", "depth")
    )


def _apply_audience_cap(
    candidates: DataFrame, audience_cap: int, length: int
) -> DataFrame:
    """Iteratively cap each question's audience, moving excluded users to their next-best candidates.

    Users with the fewest candidates take priority, followed by those with the highest score.
    """
    candidates = candidates.withColumn("is_lost", F.lit(False))
    while True:
        recommendations = materialize(
            top_n(candidates, ["user_id"], ["is_lost", "choice"], length)
        )
        selected = recommendations.filter("NOT is_lost")
        # Safe to collect: the number of questions over the cap is bounded by a small multiple of the list length.
        audience_sizes = selected.groupBy("question_id").count()
        over_cap_ids = [
            row.question_id
            for row in audience_sizes.filter(F.col("count") > audience_cap).collect()
        ]
        if not over_cap_ids:
            return recommendations
        is_over_cap = F.col("question_id").isin(over_cap_ids)
        ranked = with_position(
            selected.filter(is_over_cap),
            ["question_id"],
            ["n_choices", F.desc("score"), "user_id"],
        )
        within_cap = ranked.filter(F.col("position") <= audience_cap).select(
            *ATTEMPT_COLUMNS, "position"
        )
        is_excluded = F.col("is_lost") | (is_over_cap & F.col("position").isNull())
        candidates = materialize(
            candidates.join(within_cap, ATTEMPT_COLUMNS, "left")
            .withColumn("is_lost", is_excluded)
            .drop("position")
        )
