"""Tests that validate approximate aggregations and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from statistics import mean

from pyspark.sql import functions as F

from drillbook.analytics import catalogue, practice
from drillbook.analytics import estimates as summaries
from drillbook.functions.times import timestamp_ntz_literal
from drillbook.plans import estimates
from drillbook.plans.practice import mock_paper_sample
from drillbook.sources.readers import Dataset
from drillbook.sources.tables import Table
from tests.support import NOON, run_sql_definition, rows, sql


def assert_close_counts(estimated, exact, n_estimates=1):
    """Assert that the last ``n_estimates`` columns match approximately and all other columns match exactly.

    The tolerance is the larger of 5% and 2. In each column, at least 95% of the estimates must be
    within the tolerance, and all must be within three times the tolerance.
    """
    assert [row[:-n_estimates] for row in estimated] == [
        row[:-n_estimates] for row in exact
    ]
    for i in range(-n_estimates, 0):
        errors = [
            abs(row[i] - exact_row[i]) / max(0.05 * exact_row[i], 2)
            for row, exact_row in zip(estimated, exact)
        ]
        assert mean(error <= 1 for error in errors) >= 0.95
        assert max(errors) <= 3


def test_approx_reach_by_week_overall_and_over_date_range(spark, data_dir, output):
    count_exprs = "count(*) AS n_events, count(DISTINCT user_id) AS n_users"
    weekly_sql = f"""
        SELECT point_id, date_trunc('week', saved_at)::DATE AS week, {count_exprs}
        FROM mapped_events WHERE saved_at IS NOT NULL GROUP BY point_id, ROLLUP (week)
    """
    reach = estimates.approx_point_reach(spark, data_dir, output)
    assert_close_counts(rows(reach), rows(sql(data_dir, weekly_sql, "mapped_events")))

    range_reach = summaries.estimate_reach_over_weeks(
        Table(spark, f"{output}/reach_summaries").read(),
        date(2024, 3, 11),
        date(2024, 3, 25),
    )
    range_sql = f"""
        SELECT point_id, {count_exprs} FROM mapped_events
        WHERE saved_at >= '2024-03-11' AND saved_at < '2024-04-01' GROUP BY point_id
    """
    assert_close_counts(
        rows(range_reach), rows(sql(data_dir, range_sql, "mapped_events"))
    )


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    exact_sql = """
        WITH visits AS (SELECT DISTINCT subject, saved_at::DATE AS day, user_id FROM mapped_events)
        SELECT d.subject, d.day, count(DISTINCT user_id) FILTER (v.day > d.day - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT subject, day FROM visits) d
        JOIN visits v ON v.subject = d.subject AND v.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL
    """
    estimated = rows(estimates.approx_active_users(spark, data_dir))
    assert_close_counts(
        estimated, rows(sql(data_dir, exact_sql, "mapped_events")), n_estimates=2
    )


def test_active_users_above_sketch_size_are_independent_of_duplicates_and_order(spark):
    saved_at = timestamp_ntz_literal(NOON) + F.lit(timedelta(days=1)) * (
        F.col("user_id") % 2
    )
    events = (
        spark.range(60_000)
        .toDF("user_id")
        .withColumns({"subject": F.lit(1), "saved_at": saved_at})
    )
    estimated = rows(summaries.estimate_active_users(events))
    assert_close_counts(
        estimated,
        [(1, date(2024, 3, 4), 30_000, 30_000), (1, date(2024, 3, 5), 60_000, 60_000)],
        2,
    )
    assert (
        rows(summaries.estimate_active_users(events.union(events).repartition(3)))
        == estimated
    )
    assert rows(summaries.estimate_active_users(events.coalesce(1))) == estimated


def test_rate_quantile_rank_error_is_within_one_percent(spark, data_dir):
    rates_by_group = defaultdict(list)
    for subject, area, rate in rows(
        run_sql_definition(data_dir, "user_point_rates").select(
            ["subject", "area", "wrong_rate"]
        )
    ):
        rates_by_group[subject, area].append(rate)
    quantiles = rows(estimates.approx_rate_quantiles(spark, data_dir))

    assert [row[:3] for row in quantiles] == [
        (*key, pct) for key in rates_by_group for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert quantiles == sorted(quantiles, key=lambda row: (*row[:2], row[4]))
    for subject, area, pct, n_pairs, rate in quantiles:
        rates = rates_by_group[subject, area]
        assert n_pairs == len(rates) and rate in rates
        assert bisect_left(rates, rate) <= math.ceil((pct + 1) * n_pairs / 100)
        assert bisect_right(rates, rate) >= (pct - 1) * n_pairs // 100


def test_approx_frequent_mistakes_match_exact_counts(spark, data_dir):
    exact_sql = """
        SELECT question_id, subject, (sum(count(*)) OVER (PARTITION BY subject))::BIGINT AS total, count(*) AS n
        FROM mapped_events WHERE category = 'wrong' GROUP BY question_id, subject QUALIFY 1000 * n >= total
    """
    assert rows(estimates.approx_frequent_mistakes(spark, data_dir)) == rows(
        sql(data_dir, exact_sql, "mapped_events")
    )


def test_approx_similar_users_has_no_false_positives_and_high_recall(spark, data_dir):
    exact_sql = """
        WITH members AS (
            SELECT *, count(*) OVER (PARTITION BY user_id) AS size
            FROM (SELECT DISTINCT user_id, question_id FROM behaviour_events WHERE category = 'wrong')
            QUALIFY size >= 30
        )
        SELECT a.user_id, b.user_id AS other, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard
        FROM members a JOIN members b ON a.question_id = b.question_id AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.size, b.size HAVING jaccard >= 0.6
    """
    exact_pairs = set(rows(sql(data_dir, exact_sql, "behaviour_events")))
    approx_pairs = rows(estimates.approx_similar_users(spark, data_dir))
    assert approx_pairs and len(approx_pairs) == len(exact_pairs & set(approx_pairs))
    assert len(exact_pairs) - len(approx_pairs) <= math.ceil(len(exact_pairs) / 10)


def test_mock_exam_sampling_is_uniform_and_deterministic(spark, data_dir):
    pools = defaultdict(list)
    exams = defaultdict(dict)
    candidates_sql = (
        "SELECT DISTINCT subject, area, point_id, question_id FROM question_narrow"
    )
    for *pool_key, question_id in rows(
        sql(data_dir, candidates_sql, "question_narrow")
    ):
        pools[tuple(pool_key)].append(question_id)
    sampled_rows = rows(mock_paper_sample(spark, data_dir))
    for *pool_key, slot, question_id, n_available in sampled_rows:
        assert n_available == len(pools[tuple(pool_key)])
        exams[tuple(pool_key)][pools[tuple(pool_key)].index(question_id)] = slot

    assert all(
        list(exams[key].values()) == [1, 2, 3][: len(pool)]
        for key, pool in pools.items()
    )
    large_pool_sizes = {key: len(pool) for key, pool in pools.items() if len(pool) > 3}
    relative_ranks = [
        (rank + 0.5) / size
        for key, size in large_pool_sizes.items()
        for rank in exams[key]
    ]
    assert len(large_pool_sizes) < 100 or 0.45 < mean(relative_ranks) < 0.55

    normalized = catalogue.normalize_legacy_questions(
        Dataset(spark, data_dir).legacy_questions()
    )
    assert (
        rows(practice.sample_mock_exams(normalized.union(normalized).repartition(3)))
        == sampled_rows
    )
    assert rows(practice.sample_mock_exams(normalized, seed=1)) != sampled_rows
