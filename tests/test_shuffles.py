"""Tests that queries minimize shuffles and task memory usage without changing their results."""

import re
from datetime import timedelta
from unittest import mock

import pytest

from drillbook.analytics import associations, practice
from drillbook.operators import joins
from drillbook.plans.registry import named_queries
from drillbook.session import parallelism, temporary_settings
from drillbook.sources.tables import KeyedTable
from tests.support import (
    NOON,
    assert_tables_equal,
    run_sql_definition,
    executed_plan,
    make_df,
    legacy,
    line,
    question,
    rows,
)

QUERIES = named_queries()

SHUFFLE_JOIN_PATTERN = "SortMergeJoin|ShuffledHashJoin"


def override_broadcast_threshold(spark, n_bytes):
    settings = {
        joins.BROADCAST_LIMIT: str(n_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    return temporary_settings(spark, settings)


def get_shuffle_keys(df):
    """Return the partition keys of each hash shuffle in the executed plan, e.g. 'user_id, day'."""
    plan = re.sub(r"#\d+L?|ReusedExchange.*", "", executed_plan(df))
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\), [A-Z_]+,", plan)


@pytest.fixture
def packed_dir(spark, dataset):
    """Yield a dataset directory whose catalogue fits the broadcast threshold only when packed."""
    point_paths = {
        question_id: (1, 2, 3 + question_id % 7)
        for question_id in range(-200, 1800)
        if question_id % 11
    }
    line_tables = {
        f"{category}_lines": [
            line(
                i % 9,
                [*range(step * i - 220, step * i - 200), 5, 5],
                NOON + timedelta(days=i),
            )
            for i in range(60)
        ]
        for category, step in (("finish", 35), ("wrong", 13), ("collect", 90))
    }
    questions, legacy_questions = (
        [make_row(*entry) for entry in point_paths.items()]
        for make_row in (question, legacy)
    )
    with override_broadcast_threshold(spark, 30_000):
        yield dataset(
            questions=questions, legacy_questions=legacy_questions, **line_tables
        )


def test_point_transitions_avoids_per_user_aggregation(spark, small_dir):
    transitions_df = QUERIES["point_transitions"](spark, small_dir)
    assert not re.search(
        r"keys=\[user_id\S+ from_point_id\S+ to_point_id", executed_plan(transitions_df)
    )
    assert_tables_equal(
        transitions_df, run_sql_definition(small_dir, "point_transitions")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "gap, n_values, is_packed", [(1, 3, True), (1000, 3, False), (1, 2000, False)]
)
def test_lookup_table_is_packed_only_within_broadcast_threshold(
    spark, how, gap, n_values, is_packed
):
    ids = [None, -(2**63), 2**63 - 1, 0, 0, 0, *range(-1000 * gap, 1000 * gap, gap)]
    lookup_df = make_df(
        spark,
        [(key, i % n_values or None) for i, key in enumerate(ids)],
        "id long, value int",
    )
    keys_df = make_df(spark, [(key,) for key in (*ids, 1001, 2**40)], "id long")
    with override_broadcast_threshold(spark, 30_000):
        joined_df = joins.lookup_join_by_id(keys_df, lookup_df, "id", how)
        assert (
            bool(re.search(SHUFFLE_JOIN_PATTERN, executed_plan(joined_df))) != is_packed
        )
        assert_tables_equal(joined_df, keys_df.join(lookup_df, "id", how))


def test_behaviour_volume_avoids_shuffle_join_with_packed_catalogue(spark, packed_dir):
    totals_df = QUERIES["behaviour_volume"](spark, packed_dir)
    assert not re.search(SHUFFLE_JOIN_PATTERN, executed_plan(totals_df))
    assert_tables_equal(totals_df, run_sql_definition(packed_dir, "behaviour_volume"))


def test_answered_questions_are_shuffled_as_bitmasks_and_excluded(spark):
    ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    pool_schema = "subject int, area int, point_id long"
    questions_df = make_df(
        spark, [(1, 1, 1, qid) for qid in ids], f"{pool_schema}, question_id long"
    )
    demand_df = make_df(
        spark,
        [(user, 1, 1, 1, 0.5) for user in range(3)],
        f"user_id long, {pool_schema}, wrong_rate double",
    )
    answered = [(user, qid) for user in range(2) for qid in ids[user::2]]
    with override_broadcast_threshold(spark, -1):
        answered_df = make_df(
            spark, answered * 2, "user_id long, question_id long"
        ).distinct()
        lists_df = practice.practice_lists(demand_df, questions_df, answered_df).select(
            *practice.ATTEMPT_COLUMNS
        )
        assert "user_id, first_id" in get_shuffle_keys(lists_df)
        assert rows(lists_df) == [
            (user, qid)
            for user in range(3)
            for qid in ids
            if (user, qid) not in answered
        ]


def test_practice_lists_match_sql_with_packed_catalogue(spark, packed_dir):
    assert_tables_equal(
        QUERIES["practice_lists"](spark, packed_dir),
        run_sql_definition(packed_dir, "practice_lists"),
    )


def test_weekly_progress_avoids_shuffling_events_and_unused_point_keys(
    spark, packed_dir
):
    with mock.patch.object(
        joins, "materialize", wraps=joins.materialize
    ) as materialize_spy:
        progress_df = QUERIES["weekly_progress"](spark, packed_dir)
    assert not re.search(
        r"max_by\(struct\([^)]*point_key",
        executed_plan(materialize_spy.call_args_list[0].args[0]),
    )
    assert not re.search(SHUFFLE_JOIN_PATTERN, executed_plan(progress_df))
    assert_tables_equal(progress_df, run_sql_definition(packed_dir, "weekly_progress"))


def test_full_key_lookup_shuffles_each_side_once(spark, output):
    table = KeyedTable(spark, output, keys=["user_id", "point"])
    key_schema = "user_id long, point string"
    table.merge(
        make_df(
            spark,
            [(1, "a", 1), (1, "b", 2), (2, "a", 3), (3, None, 4)],
            f"{key_schema}, n long",
        )
    )
    table.merge(
        make_df(
            spark,
            [(1, "a", 5, False), (2, "a", 6, True)],
            f"{key_schema}, n long, gone boolean",
        ),
        "",
        "gone",
    )
    with override_broadcast_threshold(spark, -1):
        matched_df = table.read(
            matching=make_df(
                spark, [(1, "a"), (1, "a"), (2, "a"), (3, None)], key_schema
            )
        )
        assert get_shuffle_keys(matched_df) == ["user_id, point"] * 2
        assert rows(matched_df) == [(1, "a", 5)]


def test_record_point_counts_shuffles_by_line_and_scales_partitions_with_events(
    spark, packed_dir
):
    with temporary_settings(spark, {joins.ROWS_PER_TASK: "400"}):
        counts_df = QUERIES["record_point_counts"](spark, packed_dir)
    assert get_shuffle_keys(counts_df)[0] == "category, file_id, line_no"
    assert counts_df.rdd.getNumPartitions() > parallelism(spark)
    assert_tables_equal(
        counts_df, run_sql_definition(packed_dir, "record_point_counts")
    )


def test_per_line_vote_aggregation_reuses_join_partitioning(spark, packed_dir):
    with mock.patch.object(
        associations, "materialize", wraps=associations.materialize
    ) as materialize_spy:
        proposals_df = QUERIES["untagged_question_points"](spark, packed_dir)
    fixed_votes_df = materialize_spy.call_args_list[1].args[0]
    assert get_shuffle_keys(fixed_votes_df) == [
        "question_id, point_id",
        "file_id, line_no",
        "file_id, line_no",
    ]
    assert_tables_equal(
        proposals_df, run_sql_definition(packed_dir, "untagged_question_points")
    )


def test_backtest_pushes_down_bookmark_cutoff_and_avoids_shuffle_join(
    spark, packed_dir
):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        report_df = QUERIES["weak_rule_backtest"](spark, packed_dir)
        plan = executed_plan(report_df)
    assert re.search(
        r"collect_lines.*PushedFilters: \[IsNotNull\(saved_at\), LessThan\(saved_at",
        plan,
    )
    assert not re.search(SHUFFLE_JOIN_PATTERN, plan)
    assert_tables_equal(report_df, run_sql_definition(packed_dir, "weak_rule_backtest"))


def test_mastery_status_updates_need_no_extra_shuffle(spark, packed_dir):
    with mock.patch.object(
        KeyedTable, "merge", autospec=True, side_effect=KeyedTable.merge
    ) as merge_spy:
        alerts_df = QUERIES["stream_mastery_alerts"](spark, packed_dir)
    assert get_shuffle_keys(merge_spy.call_args.args[1]) == []
    assert_tables_equal(
        alerts_df, run_sql_definition(packed_dir, "stream_mastery_alerts")
    )


def test_publish_job_numbers_and_sizes_puts_in_one_shuffle(spark, packed_dir):
    puts_df = QUERIES["store_publish_job"](spark, packed_dir)
    assert sorted(get_shuffle_keys(puts_df)) == [
        *["store_table, row_key"] * 2,
        "store_table, row_key, col_family, qualifier",
    ]
    # A new session uses the default thresholds, so it broadcasts the catalogue without packing it.
    assert_tables_equal(
        puts_df, QUERIES["store_publish_job"](spark.newSession(), packed_dir)
    )
