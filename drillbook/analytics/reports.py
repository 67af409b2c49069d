"""Exact reports on users, points and questions, and evaluation of the weak-point rule."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drillbook.analytics import behaviour, catalogue
from drillbook.analytics.mastery import PAIR_COLUMNS
from drillbook.functions.keys import POINT_COLUMNS, point_key
from drillbook.functions.numbers import integer_divide
from drillbook.functions.rates import (
    ANSWER_CATEGORIES,
    COUNT_COLUMNS,
    WEAK_THRESHOLD,
    count_by_category,
    is_weak,
    n_answers,
    n_events,
    sum_columns,
    wrong_rate,
)
from drillbook.functions.times import (
    truncate_to_day,
    timestamp_ntz_literal,
    truncate_to_week,
)
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.operators.ranking import top_n
from drillbook.operators.running import running_sum, with_position
from drillbook.sources.workspace import materialize


def peer_standing(rates: DataFrame) -> DataFrame:
    """Rank users by wrong rate within each subject; ties share a ``place``.

    Ranks are computed on the distinct rates and joined back, to avoid sorting a whole subject in one task.
    """
    totals = rates.groupBy("subject", "user_id").agg(*sum_columns(*COUNT_COLUMNS))
    user_rates = materialize(
        totals.select("subject", "user_id", wrong_rate().alias("wrong_rate"))
    )
    histogram = user_rates.groupBy("subject", "wrong_rate").agg(
        F.count("*").alias("n_tied")
    )
    cumulative = running_sum(
        histogram, ["subject"], ["wrong_rate"], F.col("n_tied"), "n_up_to"
    )
    cumulative = lookup_join(
        cumulative,
        cumulative.groupBy("subject").agg(F.sum("n_tied").alias("n_users")),
        "subject",
    )
    return lookup_join(user_rates, cumulative, ["subject", "wrong_rate"]).select(
        "subject",
        "user_id",
        "wrong_rate",
        (F.col("n_up_to") - F.col("n_tied") + 1).alias("place"),
        ((F.col("n_users") - F.col("n_up_to")) / F.col("n_users")).alias(
            "beaten_share"
        ),
    )


def weekly_progress(mapped_events: DataFrame) -> DataFrame:
    """Compute weekly wrong rates per user and subject. Windows run over weekly aggregates, not raw events."""
    user_subject_window = Window.partitionBy("user_id", "subject").orderBy("week_start")
    week_rate = F.col("n_wrong") / F.col("n_events")
    return (
        mapped_events.filter(F.col("saved_at").isNotNull())
        .groupBy("user_id", "subject", truncate_to_week("saved_at").alias("week_start"))
        .agg(F.count("*").alias("n_events"), *count_by_category("wrong"))
        .withColumns(
            {
                "week_rate": week_rate,
                "running_rate": F.sum("n_wrong").over(user_subject_window)
                / F.sum("n_events").over(user_subject_window),
                "previous_rate": F.lag(week_rate).over(user_subject_window),
            }
        )
        .drop("n_wrong")
    )


def point_difficulty(rates: DataFrame, threshold: float = WEAK_THRESHOLD) -> DataFrame:
    """Compute each point key's user and weak-user counts, pooled and exact median rates, and rank in its subject.

    The median is computed from a cumulative histogram to avoid collecting the rates into a list.
    """
    histogram = rates.groupBy(*POINT_COLUMNS, "wrong_rate").agg(
        F.count("*").alias("n_tied"), *sum_columns(*COUNT_COLUMNS)
    )
    histogram = running_sum(
        histogram, POINT_COLUMNS, ["wrong_rate"], F.col("n_tied"), "n_up_to"
    )
    totals = histogram.groupBy(*POINT_COLUMNS).agg(
        F.sum("n_tied").alias("n_users"),
        F.sum(F.when(is_weak(threshold), F.col("n_tied")).otherwise(0)).alias(
            "n_weak_users"
        ),
        (F.sum("n_wrong") / F.sum(n_events())).alias("pooled_rate"),
    )

    n_users = F.col("n_users")
    n_cumulative = F.col("n_up_to")
    is_median_bin = (2 * n_cumulative >= n_users) & (
        n_cumulative - F.col("n_tied") <= integer_divide(n_users, 2)
    )
    point_stats = (
        lookup_join(histogram, totals, POINT_COLUMNS)
        .filter(is_median_bin)
        .groupBy(point_key(), "subject", "n_users", "n_weak_users", "pooled_rate")
        .agg(F.avg("wrong_rate").alias("median_rate"))
    )
    return with_position(
        point_stats, ["subject"], [F.desc("n_weak_users"), "point_key"], "place"
    )


def hardest_questions(
    answer_lines: DataFrame, questions: DataFrame, n: int = 5, min_users: int = 10
) -> DataFrame:
    """Return the top ``n`` questions by ``wrong_share`` per subject and point, requiring at least ``min_users`` users."""
    question_stats = (
        behaviour.events(answer_lines)
        .groupBy("question_id")
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_answers"),
            *count_by_category("wrong"),
        )
        .filter(F.col("n_users") >= min_users)
        .withColumn("wrong_share", F.col("n_wrong") / F.col("n_answers"))
        .join(catalogue.map_questions_to_points(questions), "question_id")
    )
    hardest = top_n(
        question_stats,
        ["subject", "point_id"],
        [F.desc("wrong_share"), F.desc("n_answers"), "question_id"],
        n,
    )
    return hardest.select(
        "subject",
        "point_id",
        "place",
        "question_id",
        "n_users",
        "n_answers",
        "wrong_share",
    )


def question_discrimination(answer_events: DataFrame, min_users: int = 5) -> DataFrame:
    """Compute each question's discrimination index: the accuracy of strong users minus that of other users.

    For each question, a user is strong if over half of their answers to all other questions are correct;
    users with no other answers are excluded. Both groups must have at least ``min_users`` users.
    A negative index may indicate an incorrect answer key.
    """
    attempts = materialize(
        answer_events.groupBy("user_id", "question_id").agg(
            *count_by_category(*ANSWER_CATEGORIES)
        )
    )
    user_totals = attempts.groupBy("user_id").agg(
        *(F.sum(f"n_{name}").alias(f"all_{name}") for name in ANSWER_CATEGORIES)
    )
    other_correct, other_wrong = (
        F.col(f"all_{name}") - F.col(f"n_{name}") for name in ANSWER_CATEGORIES
    )
    groups = {
        "strong": other_correct > other_wrong,
        "other": other_correct <= other_wrong,
    }
    group_sizes = [
        F.count_if(is_member).alias(f"n_{name}_users")
        for name, is_member in groups.items()
    ]
    correct_rates = [
        F.try_divide(
            F.sum(F.when(is_member, F.col("n_finish"))),
            F.sum(F.when(is_member, n_answers())),
        )
        for is_member in groups.values()
    ]
    return (
        lookup_join(attempts, broadcast_if_small(materialize(user_totals)), "user_id")
        .filter(other_correct + other_wrong > 0)
        .groupBy("question_id")
        .agg(
            *group_sizes,
            *(
                rate.alias(f"{name}_right_share")
                for name, rate in zip(groups, correct_rates)
            ),
        )
        .filter(F.least("n_strong_users", "n_other_users") >= min_users)
        .withColumn(
            "discrimination", F.col("strong_right_share") - F.col("other_right_share")
        )
    )


def recall_by_gap(
    mapped_answers: DataFrame, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Report performance on revisited points by subject, gap length and the previous practice day's result.

    Gaps are grouped into power-of-two buckets starting at ``min_gap_days``. ``was_weak`` is 1 if the share of
    wrong answers on the previous practice day exceeded the threshold. The window runs over daily aggregates.
    """
    user_point_window = Window.partitionBy("user_id", "subject", "point_id").orderBy(
        "day"
    )
    gap_days = F.datediff("day", F.lag("day").over(user_point_window))
    min_gap_days = F.pow(2, F.length(F.bin(gap_days)) - 1).cast("int")
    was_weak = F.lag(
        is_weak(threshold, F.col("n_wrong") / n_answers()).cast("int")
    ).over(user_point_window)
    return (
        mapped_answers.filter(F.col("saved_at").isNotNull())
        .groupBy(
            "user_id", "subject", "point_id", truncate_to_day("saved_at").alias("day")
        )
        .agg(*count_by_category(*ANSWER_CATEGORIES))
        .withColumns({"min_gap_days": min_gap_days, "was_weak": was_weak})
        .dropna(subset="min_gap_days")
        .groupBy("subject", "was_weak", "min_gap_days")
        .agg(
            F.count("*").alias("n_returns"),
            F.sum(n_answers()).alias("n_answers"),
            (F.sum("n_wrong") / F.sum(n_answers())).alias("wrong_share"),
        )
    )


def mastery_cube(rates: DataFrame, threshold: float = WEAK_THRESHOLD) -> DataFrame:
    """Build a cube of weak-point metrics over subject, exam year and area; rolled-up dimensions are null.

    The cube is computed per user first, which replaces distinct user counts with plain counts.
    """
    dimensions = ["subject", "exam_year", "area"]
    subsets = [
        [name for bit, name in enumerate(dimensions) if mask >> bit & 1]
        for mask in range(2 ** len(dimensions))
    ]
    return (
        rates.groupBy("user_id", *dimensions)
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(is_weak(threshold)).alias("n_weak_pairs"),
            *sum_columns(*COUNT_COLUMNS),
        )
        .groupingSets(
            [["user_id", *subset] for subset in subsets], "user_id", *dimensions
        )
        .agg(*sum_columns("n_pairs", "n_weak_pairs", *COUNT_COLUMNS))
        .groupBy(*dimensions)
        .agg(
            *sum_columns("n_pairs", "n_weak_pairs"),
            F.count("*").alias("n_users"),
            F.count_if(F.col("n_weak_pairs") > 0).alias("n_weak_users"),
            (F.sum("n_wrong") / F.sum(n_events())).alias("pooled_rate"),
        )
    )


def threshold_sweep(rates: DataFrame) -> DataFrame:
    """Count weak pairs (with and without bookmarks) and weak users per subject at thresholds 0.0, 0.1, ..., 0.9."""
    scaled_wrong = 10 * F.col("n_wrong")
    threshold_counts = [
        F.struct(
            F.lit(tenths).alias("tenths"),
            F.count_if(scaled_wrong > tenths * n_events()).alias("n_weak_pairs"),
            F.count_if(scaled_wrong > tenths * n_answers()).alias(
                "n_weak_without_collect"
            ),
        )
        for tenths in range(10)
    ]
    return (
        rates.groupBy("subject", "user_id")
        .agg(F.array(*threshold_counts).alias("at_thresholds"))
        .select("subject", F.inline_outer("at_thresholds"))
        .groupBy("subject", "tenths")
        .agg(
            *sum_columns("n_weak_pairs"),
            F.count_if(F.col("n_weak_pairs") > 0).alias("n_weak_users"),
            *sum_columns("n_weak_without_collect"),
        )
    )


def weak_rule_backtest(
    mapped_events: DataFrame, cutoff: date, threshold: float = WEAK_THRESHOLD
) -> DataFrame:
    """Label pairs using events before ``cutoff`` and report subsequent performance per subject and label."""
    before_cutoff = F.col("saved_at") < timestamp_ntz_literal(cutoff)
    is_answer = F.col("category").isin(*ANSWER_CATEGORIES)
    is_wrong = F.col("category") == "wrong"
    baseline_rate = F.try_divide(
        F.count_if(before_cutoff & is_wrong), F.count_if(before_cutoff)
    )
    return (
        mapped_events.filter(before_cutoff | (~before_cutoff & is_answer))
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.bool_or(before_cutoff & is_answer).alias("is_labelled"),
            is_weak(threshold, baseline_rate).cast("int").alias("is_weak"),
            F.count_if(~before_cutoff & is_answer).alias("n_later"),
            F.count_if(~before_cutoff & is_wrong).alias("n_later_wrong"),
        )
        .filter("is_labelled")
        .groupBy("subject", "is_weak")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("n_later") > 0).alias("n_revisited"),
            *sum_columns("n_later"),
            F.try_divide(F.sum("n_later_wrong"), F.sum("n_later")).alias(
                "later_wrong_share"
            ),
        )
    )


def cohort_retention(mapped_answers: DataFrame) -> DataFrame:
    """Compute weekly retention and reactivations for cohorts of users who started a subject in the same week.

    Window partitions have one row per week, so their size is bounded by the date range.
    """
    user_weeks = mapped_answers.dropna(subset="saved_at").select(
        "user_id", "subject", truncate_to_week("saved_at").alias("week")
    )
    user_subject_window = Window.partitionBy("user_id", "subject").orderBy("week")
    is_reactivation = F.datediff("week", F.lag("week").over(user_subject_window)) > 7
    cohort_window = Window.partitionBy("subject", "cohort_week").orderBy("week_no")
    return (
        user_weeks.distinct()
        .withColumns(
            {
                "cohort_week": F.first("week").over(user_subject_window),
                "is_return": is_reactivation,
            }
        )
        .groupBy(
            "subject",
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count("*").alias("n_active"), F.count_if("is_return").alias("n_returned")
        )
        .withColumn("n_cohort", F.first("n_active").over(cohort_window))
        .withColumn("retention", F.col("n_active") / F.col("n_cohort"))
        .select(
            "subject",
            "cohort_week",
            "week_no",
            "n_cohort",
            "n_active",
            "n_returned",
            "retention",
        )
    )
