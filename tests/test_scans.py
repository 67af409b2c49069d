"""Tests that queries avoid redundant scans and computation without changing their results."""

from datetime import datetime
from unittest import mock

from drillbook.analytics import practice
from drillbook.operators import joins
from drillbook.plans.registry import named_queries
from drillbook.session import temporary_settings
from tests.support import executed_plan, make_df, legacy, line, question, raw_line, rows

QUERIES = named_queries()

LATER = datetime(2024, 4, 2)
ATTEMPTS_SCHEMA = "user_id long, question_id long"
CATALOGUE = {
    "questions": [question(question_id) for question_id in range(1, 5)],
    "legacy_questions": [legacy(question_id) for question_id in range(1, 5)],
}


def spy_on(module, name):
    return mock.patch.object(module, name, wraps=getattr(module, name))


def test_evaluation_builds_answer_masks_once_and_only_for_users_with_holdout_mistakes(
    spark, dataset
):
    data_dir = dataset(
        **CATALOGUE, wrong_lines=[line(1, [1]), line(2, [3, 3, 4]), line(1, [3], LATER)]
    )
    with spy_on(practice, "_masks") as masks_spy, spy_on(
        practice, "weak_pools"
    ) as weak_pools_spy:
        scores_df = QUERIES["practice_list_evaluation"](spark, data_dir)
    assert [rows(call.args[0]) for call in masks_spy.call_args_list] == [[(1, 1)]]
    assert rows(weak_pools_spy.call_args.args[0].select("user_id")) == [(1,)]
    # User 2 is not evaluated, but their wrong answers still determine the most-failed question.
    assert rows(scores_df.filter("k = 1")) == [
        ("most_failed", 1, 1, 1, 1.0, 1.0),
        ("weak_points", 1, 1, 0, 0.0, 0.0),
    ]


def test_evaluation_finds_user_history_among_malformed_lines(spark, dataset):
    # Synthetic malformed lines. User 7 answers only questions 1 and 2 in the training period.
    malformed_lines = [
        raw_line(text)
        for text in (None, "", "x_0_3", "_0_3", "7\x01_0_3", "7_0", "7_0_x,,")
    ]
    training_lines = [
        raw_line(" 007 _0_1,1"),
        raw_line(" 007 _0_1,1"),
        line(7, [3], None),
        *malformed_lines,
    ]
    holdout_lines = [
        line(7, [1, 2, 3, 3, 99], LATER),
        line(7, [3], LATER),
        raw_line("x_0_4", LATER),
        raw_line(None, LATER),
    ]
    without_targets = [line(8, [1]), line(8, [1], LATER)]
    without_recommendations = [line(9, [3], LATER)]
    wrong_lines = [
        *training_lines,
        *holdout_lines,
        *without_targets,
        *without_recommendations,
    ]
    data_dir = dataset(
        **CATALOGUE,
        wrong_lines=wrong_lines,
        finish_lines=[raw_line("+7_0_2")],
        collect_lines=[line(7, [3])]
    )
    scores_df = QUERIES["practice_list_evaluation"](spark, data_dir)
    assert rows(scores_df.filter("k = 1")) == [
        ("most_failed", 1, 1, 0, 0.0, 0.0),
        ("weak_points", 1, 1, 1, 0.5, 1.0),
    ]


def test_filter_unseen_scales_join_partitions_with_materialized_answers(spark):
    answers = [
        (user_id, question_id)
        for user_id in range(10)
        for question_id in (-65, -1, 0, 2**63 - 1)
    ]
    unseen = [(0, -64), (0, 1), (0, None), (10, 0), (None, 0)]
    with temporary_settings(spark, {joins.ROWS_PER_TASK: "4"}):
        seen = practice.materialize_seen(
            make_df(spark, [*answers, *answers, (None, 0), (0, None)], ATTEMPTS_SCHEMA)
        )
    unseen_df = practice.filter_unseen(
        make_df(spark, answers + unseen, ATTEMPTS_SCHEMA), seen
    )
    assert "Broadcast" not in executed_plan(unseen_df)
    assert unseen_df.rdd.getNumPartitions() == 10
    assert rows(unseen_df) == unseen
