"""Tests for business rules, with hand-computed expected results."""

from datetime import timedelta

import pytest

from drillbook.analytics import catalogue as catalogue_rules
from drillbook.plans import catalogue, indexes, lists, mastery, practice, store
from drillbook.sources.readers import Dataset
from drillbook.store import reads
from drillbook.store.layout import ColumnFamily
from tests.support import NOON, legacy, line, question, raw_line, rows

KEY = "1:2020:-9:3"
SECOND = timedelta(seconds=1)


@pytest.fixture
def five_users(dataset):
    return dataset(
        questions=[question(1)],
        finish_lines=[line(1, [1]), line(2, [1] * 7), line(4, [1, 1])],
        wrong_lines=[line(1, [1] * 80), line(1, [1]), line(2, [1] * 3), line(-5, [1])],
        collect_lines=[line(1, [1] * 4), line(3, [1, 1])],
    )


def test_bookmarks_lower_error_rate_without_adding_rows_and_threshold_rate_is_mastered(
    spark, five_users
):
    expected = [
        (-5, KEY, 1, 1.0),
        (1, KEY, 1, 81 / 86),
        (2, KEY, 0, 0.3),
        (4, KEY, 0, 0.0),
    ]
    assert rows(mastery.mastery_labels(spark, five_users)) == expected


def test_serving_cells_preserve_negative_ids(spark, five_users):
    expected = [
        ("-5", "base_info", KEY, "1.0"),
        ("1", "base_info", KEY, "0.9418604651162791"),
    ]
    assert rows(mastery.weak_points_job(spark, five_users)) == expected


def test_list_rate_excludes_bookmarks(spark, five_users):
    assert (1, 1, 81, 81 / 82) in rows(lists.list_rate(spark, five_users))


def test_rates_use_last_point_in_path_and_indexes_use_third(spark, dataset):
    point_path = (1, 2, 3, 103)
    data_dir = dataset(
        questions=[
            question(1, point_path),
            question(2, subject=None),
            question(3, (1, 2)),
        ],
        legacy_questions=[
            legacy(10, point_path),
            legacy(9.5),
            legacy(9),
            legacy(2, subject=None),
            legacy(3, (1, 2)),
        ],
    )
    assert rows(catalogue.question_point_map(spark, data_dir)) == [
        (1, 1, 2020, -9, 103, "1:2020:-9:103")
    ]
    assert spark.sql("SELECT count(*) FROM questions").first()[0] == 3
    index_df = indexes.point_questions_job(spark, data_dir).select(
        "row_key", "cell_value"
    )
    assert rows(index_df) == [("0:-9:3", "2"), ("1:-9:3", "9,9,10")]


def test_malformed_lines_are_quarantined_and_their_valid_ids_still_load(spark, dataset):
    # Synthetic malformed lines.
    texts = ["bad", "12_3_", "5_1_7,,9 ", "7_1_a,8"]
    data_dir = dataset(wrong_lines=[raw_line(text) for text in texts])
    rejected_df = lists.behaviour_rejects(spark, data_dir).drop("category")
    assert rows(rejected_df) == [
        ("12_3_", "missing_ids"),
        ("7_1_a,8", "bad_question_id"),
        ("bad", "bad_user_id"),
    ]
    assert rows(
        lists.behaviour_events(spark, data_dir).select("user_id", "question_id")
    ) == [(5, 7), (5, 9), (7, 8)]


def test_record_pair_join_fans_out_across_multiple_lines(spark, dataset):
    data_dir = dataset(
        questions=[question(1)],
        finish_lines=[line(1, [1] * 2), line(1, [1] * 3), line(2, [1])],
        wrong_lines=[line(1, [1])] * 2,
    )
    assert rows(lists.record_pair_join(spark, data_dir)) == [
        (1, KEY, 2, 1, 2),
        (1, KEY, 3, 1, 2),
        (2, KEY, 1, 0, 1),
    ]


def test_practice_lists_skip_answered_questions_but_not_bookmarked_ones(spark, dataset):
    data_dir = dataset(
        questions=[question(1)],
        legacy_questions=[legacy(question_id) for question_id in range(1, 100)],
        wrong_lines=[line(7, range(1, 60))],
        finish_lines=[line(7, [61])],
        collect_lines=[line(7, [60])],
    )
    recommendations_df = practice.practice_lists(spark, data_dir).select(
        "place", "question_id"
    )
    assert rows(recommendations_df) == list(enumerate([60, *range(62, 71)], start=1))


def test_legacy_question_merge_is_idempotent(spark, odd_dir):
    data = Dataset(spark, odd_dir)
    merged_df = catalogue_rules.merged(data.questions(), data.legacy_questions())
    remerged_df = catalogue_rules.merged(merged_df, data.legacy_questions())
    assert sorted(remerged_df.collect()) == sorted(merged_df.collect())


def test_unparseable_field_does_not_fall_back_to_older_version(spark, dataset):
    values = [
        ("correct", "138", NOON),
        ("error", "113", NOON),
        ("accuracy", "0.55", NOON),
    ]
    values.append(("error", "n/a", NOON + SECOND))
    cells = [("accuracy", "101", "accuracy_result", *value) for value in values]
    data_dir = dataset(
        store_cells=[*cells, ("accuracy", "101", "info", "sum", "251", NOON)]
    )
    assert rows(store.cell_typed_record(spark, data_dir)) == [
        ("101", 138, None, None, 0.55, None, None)
    ]


def test_delete_masks_versions_up_to_its_timestamp_regardless_of_arrival_order(
    spark, dataset
):
    data_dir = dataset(
        store_cells=[
            ("t", "r", "f", "old", "stored", NOON),
            ("t", "r", "f", "new", "stored", NOON + SECOND),
        ],
        store_mutations=[
            (1, "t", "r", "delete", None, NOON),
            (2, "t", "r", "put", [("f", "late", "hidden")], NOON),
            (
                3,
                "t",
                "r",
                "put",
                [("f", "new", "first"), ("f", "new", "second")],
                NOON + SECOND,
            ),
        ],
    )
    assert rows(store.cell_store_apply_job(spark, data_dir)) == [
        ("t", "r", "f", "new", NOON + SECOND, "second")
    ]


def test_single_gets_and_scans_use_byte_order(spark, dataset):
    cells = [("t", key, "f", "q", key, NOON) for key in ("1", "10", "2", "9")] + [
        ("t", "11", "other", "q", "", NOON)
    ]
    cells_df = Dataset(spark, dataset(store_cells=cells)).cells()
    assert rows(reads.get(cells_df, "t", "10").select("cell_value")) == [("10",)]
    assert rows(
        reads.scan(cells_df, ColumnFamily("t", "f"), "1", "2").select("row_key")
    ) == [("1",), ("10",)]
    assert rows(
        reads.scan(cells_df, ColumnFamily("t", "f"), "2").select("row_key")
    ) == [("2",), ("9",)]
