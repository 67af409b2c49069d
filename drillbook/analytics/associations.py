"""Association mining: weak points that co-occur per user, questions that co-occur in lists, and similar users."""

import math
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.functions.rates import WEAK_THRESHOLD, is_weak, sum_columns
from drillbook.operators.cooccurrence import PruneFn, count_pairs
from drillbook.operators.graphs import connected_components, spanning_forest
from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.operators.ranking import max_row_per_key, top_n
from drillbook.operators.similarity import find_similar_sets
from drillbook.sources.readers import LINE_ID
from drillbook.sources.workspace import materialize


def get_weak_point_sets(
    rates: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Return each user's distinct weak ``point_id`` values across all years and areas."""
    return rates.where(is_weak(threshold)).select("user_id", "point_id").distinct()


def weak_point_rules(weak_points: DataFrame, min_users: int = 5) -> DataFrame:
    """Mine pairwise association rules, with confidence and lift, from the output of ``get_weak_point_sets``.

    Each user's set is bounded by the syllabus, so enumerating its pairs is safe. Pairs are pre-aggregated
    before the shuffle.
    """
    point_sets = materialize(
        weak_points.groupBy("user_id").agg(F.collect_list("point_id").alias("points"))
    )
    exploded_points = spread(point_sets, "user_id").select(
        F.explode("points").alias("point_id"), "points"
    )
    pairs = exploded_points.select(
        "point_id", F.explode("points").alias("other_point_id")
    )
    pair_counts = pairs.groupBy(*pairs.columns).agg(F.count("*").alias("n_both"))
    pair_counts = materialize(pair_counts.where(F.col("n_both") >= min_users))
    support_counts = broadcast_if_small(
        pair_counts.where("point_id = other_point_id").select("point_id", "n_both")
    )

    rules = lookup_join(
        pair_counts.where("point_id != other_point_id"),
        support_counts.toDF("point_id", "support"),
        "point_id",
    )
    expected_count = (
        F.col("support").cast("double") * F.col("other_support") / point_sets.count()
    )
    return lookup_join(
        rules, support_counts.toDF("other_point_id", "other_support"), "other_point_id"
    ).select(
        *pair_counts.columns,
        (F.col("n_both") / F.col("support")).alias("confidence"),
        (F.col("n_both") / expected_count).alias("lift"),
    )


def weak_point_bundles(
    weak_points: DataFrame,
    max_points: int = 4,
    min_users: int = 5,
    min_support: float = 0.02,
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_points`` points from the output of ``get_weak_point_sets``.

    Each user's set is passed to PrefixSpan as a single-itemset sequence. Unlike FP-growth, PrefixSpan caps
    the pattern length, so a few users who are weak in every point do not make the search exponential.
    """
    sequences = materialize(
        weak_points.groupBy("user_id").agg(
            F.array(F.collect_list("point_id")).alias("sequence")
        )
    )
    n_users = sequences.count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * n_users))
    # PrefixSpan takes support as a fraction and rounds up to a count; subtracting 0.5 keeps that count exact.
    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / max(n_users, min_count),
        maxPatternLength=max_points,
    )
    points = F.sort_array(F.flatten("sequence"))
    return (
        prefix_span.findFrequentSequentialPatterns(
            spread(sequences.where(F.lit(n_users >= min_count)), "user_id")
        )
        .where(F.size(points) > 1)
        .select(
            F.array_join(points.cast("array<string>"), ",").alias("points"),
            F.size(points).alias("n_points"),
            F.col("freq").alias("n_users"),
        )
    )


def _find_co_failed_pairs(
    wrong_lines: DataFrame, questions: DataFrame, min_cooccurrences: int, prune: PruneFn
) -> DataFrame:
    """Count pairs of questions on the same point that co-occur in lines of the wrong list."""
    line_questions = behaviour.get_line_question_sets(wrong_lines, questions).where(
        F.col("point_id").isNotNull()
    )
    line_questions = materialize(
        line_questions.withColumnsRenamed({"point_id": "group", "question_id": "item"})
    )
    return count_pairs(line_questions, LINE_ID, min_cooccurrences, prune)


def related_questions(
    wrong_lines: DataFrame, questions: DataFrame, n: int = 5, min_cooccurrences: int = 2
) -> DataFrame:
    """For each question, return the top ``n`` questions on the same point by co-occurrence in wrong-list lines."""

    def prune_to_top_n(pairs: pd.DataFrame) -> pd.DataFrame:
        return (
            pairs.sort_values(["n_together", "other"], ascending=[False, True])
            .groupby("item")
            .head(n)
        )

    pairs = _find_co_failed_pairs(
        wrong_lines, questions, min_cooccurrences, prune_to_top_n
    )
    return top_n(pairs, ["item"], [F.desc("n_together"), "other"], n).select(
        F.col("item").alias("question_id"),
        "place",
        F.col("other").alias("related_id"),
        "n_together",
        (
            F.col("n_together")
            / F.sqrt(F.col("support").cast("double") * F.col("other_support"))
        ).alias("cosine"),
    )


def mistake_clusters(
    wrong_lines: DataFrame,
    questions: DataFrame,
    min_cooccurrences: int = 3,
    inverse_min_jaccard: int = 10,
) -> DataFrame:
    """Cluster questions into connected components, each labelled with its smallest question id.

    Two questions on the same point share an edge if they co-occur in at least ``min_cooccurrences`` lines
    and the Jaccard similarity of their sets of lines is at least ``1 / inverse_min_jaccard``.
    """

    def meets_min_jaccard(pairs: pd.DataFrame | DataFrame):
        return (
            pairs["n_together"] * inverse_min_jaccard
            >= pairs["support"] + pairs["other_support"] - pairs["n_together"]
        )

    def prune_to_spanning_forest(pairs: pd.DataFrame) -> pd.DataFrame:
        edges = pairs[meets_min_jaccard(pairs)]
        return edges[
            spanning_forest(edges["item"].to_numpy(), edges["other"].to_numpy())
        ]

    pairs = _find_co_failed_pairs(
        wrong_lines, questions, min_cooccurrences, prune_to_spanning_forest
    )
    edges = pairs.where(meets_min_jaccard(pairs)).select(
        F.col("item").alias("source"), F.col("other").alias("target")
    )
    components = connected_components(edges).toDF("question_id", "cluster_id")
    return lookup_join(
        components,
        components.groupBy("cluster_id").agg(F.count("*").alias("cluster_size")),
        "cluster_id",
    )


def find_similar_users(
    wrong_lines: DataFrame, min_jaccard: float = 0.6, min_mistakes: int = 30
) -> DataFrame:
    """Find user pairs with similar sets of failed questions. See ``find_similar_sets`` for possible false negatives."""
    set_items = behaviour.events(wrong_lines).withColumnsRenamed(
        {"user_id": "set_id", "question_id": "item"}
    )
    pairs = find_similar_sets(set_items, min_jaccard, min_mistakes)
    return pairs.withColumnsRenamed(
        {"set_id": "user_id", "other_set_id": "other_user_id"}
    )


def propagate_point_labels(
    lines: DataFrame, questions: DataFrame, iterations: int = 3
) -> DataFrame:
    """Infer a point for each unmapped question by label propagation from the questions in the same lines.

    Mapped questions always vote for their own point; unmapped ones vote for the label from the previous
    iteration. Votes are aggregated per line and point, which avoids generating question pairs.
    """
    line_questions = materialize(behaviour.get_line_question_sets(lines, questions))
    unmapped = line_questions.where(F.col("point_id").isNull()).drop("point_id")
    seed_votes = materialize(
        _sum_votes(
            unmapped.join(_count_votes_per_line(line_questions), LINE_ID, "left")
        )
    )

    labels = _select_top_voted_points(seed_votes)
    for _ in range(iterations - 1):
        labelled_questions = materialize(
            lookup_join(unmapped, labels.drop("n_votes"), "question_id")
        )
        self_vote = F.col("own_point_id").eqNullSafe(F.col("point_id")).cast("int")
        votes = (
            labelled_questions.withColumnRenamed("point_id", "own_point_id")
            .join(_count_votes_per_line(labelled_questions), LINE_ID)
            .select(
                "question_id",
                "point_id",
                (F.col("n_votes") - self_vote).alias("n_votes"),
            )
            .where(F.col("n_votes") > 0)
        )
        labels = _select_top_voted_points(_sum_votes(votes.unionByName(seed_votes)))
    return labels.fillna({"n_votes": 0})


def _count_votes_per_line(line_questions: DataFrame) -> DataFrame:
    """Count votes per line and point, partitioning by line so that a subsequent join reuses the shuffle."""
    labelled_questions = spread(
        line_questions.where(F.col("point_id").isNotNull()),
        *LINE_ID,
        n_rows=line_questions.count(),
    )
    return labelled_questions.groupBy(*LINE_ID, "point_id").agg(
        F.count("*").alias("n_votes")
    )


def _sum_votes(votes: DataFrame) -> DataFrame:
    return votes.groupBy("question_id", "point_id").agg(*sum_columns("n_votes"))


def _select_top_voted_points(vote_totals: DataFrame) -> DataFrame:
    """Select the point with the most votes for each question, breaking ties by smallest ``point_id``."""
    return max_row_per_key(
        vote_totals, ["question_id"], ["n_votes", F.bitwise_not("point_id")]
    )
