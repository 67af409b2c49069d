"""Scalability tests for the optimizations that limit compute, shuffle volume and task memory as tables grow."""

import random
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from drillbook.analytics import paths
from drillbook.models import ability, recommender
from drillbook.operators import joins, similarity
from drillbook.plans.registry import named_queries, sql_definitions
from drillbook.session import parallelism, temporary_settings
from drillbook.streaming import activity
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    executed_plan,
    make_df,
    count_last_shuffle_rows,
    line,
    question,
    rows,
)

QUERIES = named_queries()


@contextmanager
def results_of(module, name):
    """Spy on a module's function and yield a list that collects its return values."""
    original_fn, results = getattr(module, name), []

    def spy(*args, **kwargs):
        results.append(original_fn(*args, **kwargs))
        return results[-1]

    with mock.patch.object(module, name, spy):
        yield results


def test_recommender_prunes_candidates_without_changing_top_k(spark):
    rng = random.Random(0)
    interactions = [
        (user, 60 * (user // 30) + item)
        for user in range(300)
        for item in rng.sample(range(60), 25)
    ]
    events = make_df(spark, interactions, "user_id long, question_id long")
    events = events.withColumns({"subject": F.lit(1), "area": F.col("question_id") % 2})
    with results_of(recommender, "explode_range") as position_dfs:
        recommendations = rows(recommender.recommend(events))
    assert sum(df.count() for df in position_dfs) < 2 * len(interactions)

    with mock.patch.object(recommender, "_MAX_CLOSE_VOTES", 0):
        assert rows(recommender.recommend(events)) == recommendations
    assert [
        row for row in rows(recommender.recommend(events, length=600)) if row[1] <= 10
    ] == recommendations


def test_fit_iteration_does_not_broadcast_scores_or_shuffle_answers(spark, small_dir):
    original_fn, plans = ability._written, []

    def capture_plan(scores):
        if len(plans) < 3:
            plans.append(executed_plan(scores))
        return original_fn(scores)

    with mock.patch.object(ability, "_written", capture_plan):
        QUERIES["ability_and_difficulty"](spark, small_dir)
    plan_above_answers_scan = plans[-1].partition("InMemoryTableScan")[0]
    assert "Broadcast" not in plan_above_answers_scan
    assert re.findall(r"Exchange \w+\((\w+)", plan_above_answers_scan) == [
        "question_id"
    ]


def test_tiling_balances_skewed_question_across_partitions(spark):
    answers = spark.range(8000).select(
        F.col("id").alias("user_id"), F.lit(7).alias("question_id")
    )
    sizes = [
        size
        for _, size in ability._partition_into_tiles(answers, 8000, 8)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 8000 and max(sizes) < 1500


def test_lsh_hashes_each_set_in_one_task_regardless_of_input_partitioning(spark):
    members = spark.range(1600, numPartitions=16).select(
        (F.col("id") % 10).alias("set_id"), F.col("id").alias("item")
    )
    with mock.patch.object(
        similarity, "materialize", wraps=similarity.materialize
    ) as materialize_spy:
        similarity.compute_lsh_buckets(members, 40, 5)
    assert count_last_shuffle_rows(materialize_spy.call_args.args[0]) == 10 * 40


@pytest.mark.parametrize("name", ["point_flow_rank", "point_transitions"])
def test_partition_count_scales_with_point_transitions(spark, small_dir, name):
    with temporary_settings(spark, {joins.ROWS_PER_TASK: "200"}), results_of(
        paths, "spread"
    ) as repartitioned_dfs:
        assert_tables_equal(
            QUERIES[name](spark, small_dir), run_sql_definition(small_dir, name)
        )
    assert repartitioned_dfs[0].rdd.getNumPartitions() > parallelism(spark)


@pytest.fixture
def large_tables(spark):
    broadcast_disabled_conf = {
        joins.BROADCAST_LIMIT: "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, broadcast_disabled_conf):
        yield


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_by_id_block_matches_plain_join(spark, large_tables, how):
    ids = [None, -(2**63), -129, -1, 0, 1, 1, 127, 128, 2**63 - 1]
    lookup_df = make_df(
        spark,
        [(key, i or None) for i, key in enumerate(reversed(ids))],
        "id long, value int",
    )
    keys_df = make_df(spark, [(key,) for key in (*ids, 2, 1000)], "id long")
    assert_tables_equal(
        joins.lookup_join_by_id(keys_df, lookup_df, "id", how),
        keys_df.join(lookup_df, "id", how),
    )


def test_wrong_answer_model_uses_single_join_for_both_user_histories(
    spark, odd_dir, large_tables
):
    scored_df = QUERIES["wrong_answer_model"](spark, odd_dir)
    assert len(re.findall(r"Join \[~user_id", executed_plan(scored_df))) == 1


def test_large_batch_detects_retries_without_join(spark, odd_dir, large_tables):
    with results_of(activity, "_retried") as retry_dfs:
        QUERIES["stream_corrected_mistakes"](spark, odd_dir)
    assert "Join" not in executed_plan(retry_dfs[-1])


def test_large_catalogue_join_preserves_partial_aggregation_of_adjacent_questions(
    spark, dataset, large_tables
):
    lines = [line(user, range(100)) for user in range(20)]
    data_dir = dataset(
        questions=[question(question_id) for question_id in range(100)],
        wrong_lines=lines,
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            count_last_shuffle_rows(QUERIES["user_point_rates"](spark, data_dir)) == 20
        )


@pytest.mark.parametrize(
    "name",
    [
        "practice_list_evaluation",
        "behaviour_volume",
        "practice_lists",
        "weekly_progress",
        "mastery_rollup",
        "weak_points_incremental",
        "record_point_counts",
        "untagged_question_points",
        "weak_rule_backtest",
        "stream_mastery_alerts",
        "store_publish_job",
    ],
)
def test_large_catalogue_is_joined_by_id_block(spark, odd_dir, large_tables, name):
    # A new session uses the default broadcast thresholds, so it broadcasts the catalogue.
    expected = (
        run_sql_definition(odd_dir, name)
        if name in sql_definitions()
        else QUERIES[name](spark.newSession(), odd_dir)
    )
    with results_of(joins, "id_block") as blocks:
        assert_tables_equal(QUERIES[name](spark, odd_dir), expected)
    assert blocks


def test_stream_state_partition_count_scales_with_event_backlog(spark, dataset, output):
    lines = [line(user, range(10)) for user in range(3000)]
    data_dir = dataset(
        questions=[question(question_id) for question_id in range(10)],
        wrong_lines=lines,
    )
    with temporary_settings(spark, {joins.ROWS_PER_TASK: "3000"}):
        assert_tables_equal(
            QUERIES["stream_weak_points"](spark, data_dir, output),
            run_sql_definition(data_dir, "stream_weak_points"),
        )
    assert len(list(Path(output).glob("progress/state/0/[0-9]*"))) > parallelism(spark)
