"""Tests that full query results on small tables match values computed by hand from each query's intended behaviour."""

import logging
import math
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from drillbook.plans.registry import named_queries
from tests.support import NOON, legacy, line, question, raw_line, rows

QUERIES = named_queries()

A, B = "1:2020:-9:3", "1:2020:-9:10"
BEFORE = NOON - timedelta(seconds=1)
AFTER = NOON + timedelta(seconds=1)
APRIL = datetime(2024, 4, 2, 12)
MONDAY, WEEK = NOON.date(), timedelta(days=7)

# User 1 has a wrong rate of 2/4 for point A and 1/2 for point B. User 2 has 1/5 for A and only a bookmark for B.
TWO_USERS_INPUT = {
    "questions": [
        question(1),
        question(2),
        question(3, (1, 2, 10)),
        question(4, area=None),
    ],
    "legacy_questions": [
        legacy(1),
        legacy(2),
        legacy(3, (1, 2, 10)),
        legacy(5, (1, 2, 10)),
        legacy(6, (1, 2, 11)),
    ],
    "finish_lines": [
        line(1, [1]),
        line(1, [1]),
        line(2, [1, 1, 1, 9]),
        line(1, [3], APRIL),
        raw_line("x_0_1"),
    ],
    "wrong_lines": [line(1, [2, 2, 3]), line(2, [1, 4, 9]), line(1, [5], APRIL)],
    "collect_lines": [line(2, [1, 3])],
    "store_cells": [
        ("grasp", user, "base_info", A, rate, NOON)
        for user, rate in zip("123", ["0.5", "0.9", "0.4"])
    ],
}
TWO_USERS_EXPECTED = {
    "user_point_rates": [
        (1, A, 1, 2020, -9, 3, 2, 2, 0, 0.5),
        (1, B, 1, 2020, -9, 10, 1, 1, 0, 0.5),
        (2, A, 1, 2020, -9, 3, 3, 1, 1, 0.2),
    ],
    "weak_points": [(1, A, 1, 0.5), (1, B, 1, 0.5)],
    "user_weak_profile": [(1, 2, 0.5, f"{B},{A}")],
    "weak_point_puts": [("1", 0, 2, f"{B}=0.5,{A}=0.5")],
    "weak_points_upsert_job": [
        ("1", "base_info", A, "0.5", "unchanged"),
        ("1", "base_info", B, "0.5", "inserted"),
        ("2", "base_info", A, "0.9", "kept"),
        ("3", "base_info", A, "0.4", "kept"),
    ],
    "stale_weak_cells": [
        ("2", A, "0.9", "mastered", 0.2),
        ("3", A, "0.4", "no_activity", None),
    ],
    "catalogue_migration_job": [(1, B, "rerated", 2 / 3, 0.5)],
    "behaviour_volume": [
        ("finish", 5, 7, 2, 6, 5),
        ("wrong", 3, 7, 2, 4, 5),
        ("collect", 1, 2, 1, 2, 2),
    ],
    "record_point_counts": [
        *[
            ("finish", 1, A, 1),
            ("finish", 1, A, 1),
            ("finish", 1, B, 1),
            ("finish", 2, A, 3),
        ],
        *[
            ("wrong", 1, A, 2),
            ("wrong", 1, B, 1),
            ("wrong", 2, A, 1),
            ("collect", 2, A, 1),
            ("collect", 2, B, 1),
        ],
    ],
    "user_point_counts": [
        *[("finish", 1, A, 2), ("finish", 1, B, 1), ("finish", 2, A, 3)],
        *[
            ("wrong", 1, A, 2),
            ("wrong", 1, B, 1),
            ("wrong", 2, A, 1),
            ("collect", 2, A, 1),
            ("collect", 2, B, 1),
        ],
    ],
    "unmapped_questions": [
        (4, "invalid", 0, 1, 0, 1),
        (5, "unknown", 0, 1, 0, 1),
        (9, "unknown", 1, 1, 0, 1),
    ],
    "untagged_question_points": [(4, 3, 2), (5, None, 0), (9, 3, 3)],
    "mastery_rollup": [
        *[
            (1, 1, 3, 3, 0, 0.5, 1),
            (1, 2, 3, 3, 0, 0.5, 1),
            (1, 3, 2, 2, 0, 0.5, 1),
            (1, 10, 1, 1, 0, 0.5, 1),
        ],
        *[
            (2, 1, 3, 1, 2, 1 / 6, 0),
            (2, 2, 3, 1, 2, 1 / 6, 0),
            (2, 3, 3, 1, 1, 0.2, 0),
        ],
    ],
    "list_compaction": [
        *[("finish", 1, 0, "1_0_1,1,3"), ("finish", 2, 0, "2_0_1,1,1,9")],
        *[
            ("wrong", 1, 0, "1_0_2,2,3,5"),
            ("wrong", 2, 0, "2_0_1,4,9"),
            ("collect", 2, 0, "2_0_1,3"),
        ],
    ],
    "retry_lists": [
        *[(1, 2, 2, NOON, False), (1, 5, 1, APRIL, False)],
        *[(2, 1, 1, NOON, True), (2, 4, 1, NOON, False), (2, 9, 1, NOON, False)],
    ],
    "syllabus_coverage": [(1, 1, -9, 3, 2, 2 / 3, 11), (2, 1, -9, 3, 1, 1 / 3, 10)],
    "practice_supply_gaps": [(1, -9, 3, 1, 2, 1), (1, -9, 10, 1, 2, 1)],
    "peer_standing": [(1, 1, 0.5, 2, 0.0), (1, 2, 0.2, 1, 0.5)],
    "weekly_progress": [
        (1, 1, MONDAY, 5, 0.6, 0.6, None),
        (1, 1, date(2024, 4, 1), 1, 0.0, 0.5, 0.6),
        (2, 1, MONDAY, 6, 1 / 6, 1 / 6, None),
    ],
    "cohort_retention": [(1, MONDAY, 0, 2, 2, 0, 1.0), (1, MONDAY, 4, 2, 1, 1, 0.5)],
    "point_difficulty": [(A, 1, 2, 1, 3 / 9, 0.35, 2), (B, 1, 1, 1, 0.5, 0.5, 1)],
    "mastery_cube": [
        (*group, 3, 2, 2, 1, 4 / 11)
        for group in product([1, None], [2020, None], [-9, None])
    ],
    "threshold_sweep": [
        *[
            (1, 0, 3, 2, 3),
            (1, 1, 3, 2, 3),
            (1, 2, 2, 1, 3),
            (1, 3, 2, 1, 2),
            (1, 4, 2, 1, 2),
        ],
        *[(1, tenths, 0, 0, 0) for tenths in range(5, 10)],
    ],
    "weak_rule_backtest": [(1, 0, 1, 0, 0, None), (1, 1, 2, 1, 1, 0.0)],
    "recall_by_gap": [(1, 1, 16, 1, 1, 0.0)],
    "point_transitions": [(3, 10, 1, 1, 1.0)],
    "point_flow_rank": [(3, 20 / 57), (10, 37 / 57)],
    "accuracy_records_rebuild": [
        (user, "accuracy_result", qualifier, value)
        for user, values in (
            ("1", "3 4 7 0.43 2024-04-02"),
            ("2", "4 3 7 0.57 2024-03-04"),
        )
        for qualifier, value in zip(
            ["correct", "error", "sum", "accuracy", "submitTime"], values.split()
        )
    ],
    "stream_practice_sessions": [
        (1, NOON, NOON, 2, 3),
        (1, APRIL, APRIL, 1, 1),
        (2, NOON, NOON, 4, 3),
    ],
    "stream_point_activity": [
        (1, 3, MONDAY, 5, 3, 1, 0),
        (1, 10, MONDAY, 0, 1, 1, 0),
        (1, 10, APRIL.date(), 1, 0, 0, 0),
    ],
}

# Five users answer every question incorrectly, two answer one incorrectly each, and five answer two correctly.
TWELVE_USERS_INPUT = {
    "questions": TWO_USERS_INPUT["questions"],
    "wrong_lines": [
        *(line(user, [1, 2, 3]) for user in range(5)),
        line(5, [1]),
        line(6, [3]),
    ],
    "finish_lines": [line(user, [1, 2]) for user in range(10, 15)],
}
TWELVE_USERS_EXPECTED = {
    "weak_point_rules": [(3, 10, 5, 5 / 6, 35 / 36), (10, 3, 5, 5 / 6, 35 / 36)],
    "weak_point_bundles": [("3,10", 2, 5)],
    "related_questions": [(1, 1, 2, 5, 5 / 30**0.5), (2, 1, 1, 5, 5 / 30**0.5)],
    "mistake_clusters": [(1, 1, 2), (2, 1, 2)],
    "hardest_questions": [(1, 3, 1, 1, 11, 11, 6 / 11), (1, 3, 2, 2, 10, 10, 0.5)],
    "question_discrimination": [(1, 5, 5, 1.0, 0.0, 1.0), (2, 5, 5, 1.0, 0.0, 1.0)],
}

# User 1 later gets questions 3 and 8 wrong. The weak_points strategy recommends 2, 3, 4; most_failed recommends 3, 4.
LATER_MISTAKES_INPUT = {
    "questions": [question(question_id) for question_id in range(1, 5)],
    "legacy_questions": [legacy(question_id) for question_id in range(1, 5)],
    "wrong_lines": [
        line(1, [1]),
        line(2, [3, 3, 4]),
        line(1, [1, 3, 8], APRIL),
        line(3, [3], APRIL),
    ],
}
RANK_2_DISCOUNT = 1 / math.log2(3)
LATER_MISTAKES_EXPECTED = {
    "practice_list_evaluation": [
        *[("weak_points", 1, 1, 0, 0.0, 0.0), ("most_failed", 1, 1, 1, 0.5, 1.0)],
        *[
            ("weak_points", k, 1, 1, 0.5, RANK_2_DISCOUNT / (1 + RANK_2_DISCOUNT))
            for k in range(2, 11)
        ],
        *[
            ("most_failed", k, 1, 1, 0.5, 1 / (1 + RANK_2_DISCOUNT))
            for k in range(2, 11)
        ],
    ]
}

# Question 1 is remapped from point A to B and corrected after exactly one week. Question 2 misses that window by a second.
ONE_RETRY_INPUT = {
    "questions": [question(1, (1, 2, 10))],
    "legacy_questions": [legacy(1)],
    "wrong_lines": [line(7, [1, 2], exported_on=date(2024, 3, 20))],
    "finish_lines": [
        line(7, [1]),
        line(7, [1], NOON + WEEK),
        line(7, [2], AFTER + WEEK),
    ],
}
ONE_RETRY_EXPECTED = {
    "catalogue_migration_job": [
        (7, A, "removed", 1 / 3, None),
        (7, B, "added", None, 1 / 3),
    ],
    "stream_corrected_mistakes": [(7, 1, NOON, NOON + WEEK)],
}

COLLECTIONS_INPUT = {
    "questions": [
        *[
            question(1),
            question(1),
            question(2, (1, 2, 3, 4), exam_year=2021),
            question(3, (2, 1, None)),
        ],
        *[question(4, (1, 2)), question(None), question(5, subject=None)],
    ],
    "legacy_questions": [
        *[
            legacy(10.9, (1, 2, 3.7), area=-9.75, names=["a", " b ", "c"]),
            legacy(2, (1, 2, 30), names=["A", "b", ""]),
        ],
        *[
            legacy(2, (1, 2, 30)),
            legacy(1, names=["a"]),
            legacy(6, exam_year=None),
            legacy(9, exam_year=2021),
        ],
    ],
    "store_cells": [
        ("point_question", "1:-9:3", "question_info", "questions", "10, 7,x,10", NOON),
        ("point_question", "1:-9:30", "question_info", "questions", "2", NOON),
    ],
}
COLLECTIONS_EXPECTED = {
    "question_scan": [
        (1, 1, 2020, -9, 3),
        (1, 1, 2020, -9, 3),
        (2, 1, 2021, -9, 4),
        (3, 1, 2020, -9, 3),
    ],
    "question_narrow": [
        (1, 1, 2020, -9, 3),
        *[(2, 1, 2020, -9, 30)] * 2,
        (9, 1, 2021, -9, 3),
        (10, 1, 2020, -9, 3),
    ],
    "question_rejects": [
        *[
            ("questions", 4, "short_path"),
            ("questions", None, "no_id"),
            ("questions", 5, "no_subject"),
        ],
        ("legacy_questions", 6, "no_year"),
    ],
    "catalogue_diff": [
        *[(2, "differs", "exam_year,point"), (3, "only_current", None)],
        *[(9, "only_legacy", None), (10, "only_legacy", None)],
    ],
    "catalogue_merge": [
        *[
            (1, "current", A, "1/2/3"),
            (2, "current", "1:2021:-9:4", "1/2/3/4"),
            (3, "current", "1:2020:-9:0", "2/1/0"),
        ],
        *[(9, "legacy", "1:2021:-9:3", "1/2/3"), (10, "legacy", A, "1/2/3")],
    ],
    "point_names": [(1, "a", 3, 2), (2, "b", 2, 1), (3, "c", 1, 1)],
    "point_ancestors": [
        *[(1, 2, 1, True), (1, 3, 2, False), (1, 4, 3, False)],
        *[(2, 1, 1, True), (2, 3, 1, False), (2, 4, 2, False), (3, 4, 1, False)],
    ],
    "subject_points_job": [("1:-9", "point_info", "points", "3,30")],
    "point_question_pages": [("1:-9:3", 0, 3, "1,9,10"), ("1:-9:30", 0, 2, "2,2")],
    "point_index_drift": [("1:-9:3", 2, 3, 2, 1)],
    "point_questions_multi": [
        ("subject:point", "1:3", 3, "1,9,10"),
        ("subject:point", "1:30", 2, "2,2"),
        ("subject:area:point", "1:-9:3", 3, "1,9,10"),
        ("subject:area:point", "1:-9:30", 2, "2,2"),
        ("subject:year:point", "1:2020:3", 2, "1,10"),
        ("subject:year:point", "1:2021:3", 1, "9"),
        ("subject:year:point", "1:2020:30", 2, "2,2"),
        ("subject:year:area:point", "1:2020:-9:3", 2, "1,10"),
        ("subject:year:area:point", "1:2021:-9:3", 1, "9"),
        ("subject:year:area:point", "1:2020:-9:30", 2, "2,2"),
    ],
    "subject_points_multi": [
        *[("subject", "1", 2, "3,30"), ("subject:area", "1:-9", 2, "3,30")],
        *[("subject:year", "1:2020", 2, "3,30"), ("subject:year", "1:2021", 1, "3")],
        *[
            ("subject:year:area", "1:2020:-9", 2, "3,30"),
            ("subject:year:area", "1:2021:-9", 1, "3"),
        ],
    ],
}

# Scan cases: bounded, open-ended (null stop key), open-ended (empty stop key), inverted bounds, and no column family.
SCAN_REQUESTS = [
    ("1", "2", "f"),
    ("2", None, "f"),
    ("10", "", "f"),
    ("9", "1", "f"),
    ("1", None, None),
]
STORE_INPUT = {
    "store_cells": [
        *[("t", "1", "f", "q", "new", AFTER)] * 2,
        *[("t", "1", "f", "q", "old", NOON), ("u", "1", "f", "q", "z", NOON)],
        *[
            ("t", "10", "f", "r", "x", NOON),
            ("t", "2", "g", "q", "y", NOON),
            ("t", "9", "f", "q", "", NOON),
        ],
    ],
    "store_reads": [
        *[
            (request_id, "t", "scan", *scan, "q", BEFORE)
            for request_id, scan in enumerate(SCAN_REQUESTS, 1)
        ],
        *[
            (request_id, "t", "get", key, None, None, None, BEFORE)
            for request_id, key in enumerate(["1", "1", "01"], 6)
        ],
    ],
    "store_mutations": [
        *[
            *[(1, "t", "1", "delete", None, BEFORE)] * 2,
            (2, "t", "absent", "delete", None, NOON),
        ],
        (4, "t", "9", "put", [("f", "q", "a"), ("f", "q", "b")], BEFORE),
        (3, "t", "9", "put", [("f", "q", "c")], AFTER),
    ],
}
STORE_EXPECTED = {
    "cell_range_scan": [
        (1, "1", "new"),
        (1, "10", None),
        (2, "9", ""),
        (3, "10", None),
        (3, "9", ""),
    ],
    "cell_point_get": [("t", "1", "f", "q", "new", 2)],
    "cell_latest": [
        *[("t", "1", "f", "q", "new", AFTER), ("u", "1", "f", "q", "z", NOON)],
        *[
            ("t", "10", "f", "r", "x", NOON),
            ("t", "2", "g", "q", "y", NOON),
            ("t", "9", "f", "q", "", NOON),
        ],
    ],
    "cell_retain_n": [
        *[("t", "1", "f", "q", AFTER, 1, "new"), ("t", "1", "f", "q", NOON, 2, "old")],
        ("u", "1", "f", "q", NOON, 1, "z"),
        *[
            ("t", "10", "f", "r", NOON, 1, "x"),
            ("t", "2", "g", "q", NOON, 1, "y"),
            ("t", "9", "f", "q", NOON, 1, ""),
        ],
    ],
    "cell_upsert": [
        *[("t", "1", "f", "q", "new", None), ("u", "1", "f", "q", "z", None)],
        *[
            ("t", "10", "f", "r", "x", None),
            ("t", "2", "g", "q", "y", None),
            ("t", "9", "f", "q", "b", 4),
        ],
    ],
    "cell_delete": [
        *[("t", "1", 1, 2, 0), ("t", "absent", 1, 0, 0), ("u", "1", 0, 0, 1)],
        *[("t", "10", 0, 0, 1), ("t", "2", 0, 0, 1), ("t", "9", 0, 0, 1)],
    ],
}

# In April, record 1 is updated and a field is added to record 2. Row 3 has no accuracy record.
ACCURACY_FIELDS = [
    *[
        ("1", "correct", "1", NOON),
        ("1", "error", "2", NOON),
        ("1", "sum", "4", NOON),
        ("1", "accuracy", "0.25", NOON),
    ],
    *[
        ("1", "accuracy", "0.33", APRIL),
        ("1", "sum", "4", APRIL),
        ("2", "sum", "x", NOON),
        ("2", "error", "5", APRIL),
    ],
]
GET_REQUESTS = [("1", BEFORE), ("1", NOON), ("2", APRIL), ("3", APRIL), ("01", APRIL)]
ACCURACY_RECORDS_INPUT = {
    "store_cells": [
        *[
            ("accuracy", key, "accuracy_result", *rest)
            for key, *rest in ACCURACY_FIELDS
        ],
        ("accuracy", "3", "info", "sum", "9", NOON),
    ],
    "store_reads": [
        (n, "accuracy", "get", key, None, None, None, ts)
        for n, (key, ts) in enumerate(GET_REQUESTS)
    ],
}
ACCURACY_RECORDS_EXPECTED = {
    "accuracy_audit": [("1", "bad_sum"), ("1", "bad_accuracy"), ("2", "missing_field")],
    "cell_as_of_get": [
        *[(0, "1", None, None), (1, "1", NOON, "0.25")],
        *[(2, "2", None, None), (3, "3", None, None), (4, "01", None, None)],
    ],
    "cell_typed_get": [
        *[
            (0, "1", True, 1, 2, 4, 0.33, None, None),
            (1, "1", True, 1, 2, 4, 0.33, None, None),
        ],
        *[
            (2, "2", True, None, 5, *[None] * 4),
            (3, "3", True, *[None] * 6),
            (4, "01", False, *[None] * 6),
        ],
    ],
    "store_restore_job": [
        ("accuracy", "1", "put", "accuracy_result", "accuracy", "0.25"),
        ("accuracy", "2", "delete", None, None, None),
        ("accuracy", "2", "put", "accuracy_result", "sum", "x"),
    ],
}

CASES = [
    (TWO_USERS_INPUT, TWO_USERS_EXPECTED),
    (TWELVE_USERS_INPUT, TWELVE_USERS_EXPECTED),
    (LATER_MISTAKES_INPUT, LATER_MISTAKES_EXPECTED),
    (ONE_RETRY_INPUT, ONE_RETRY_EXPECTED),
    (COLLECTIONS_INPUT, COLLECTIONS_EXPECTED),
    (STORE_INPUT, STORE_EXPECTED),
    (ACCURACY_RECORDS_INPUT, ACCURACY_RECORDS_EXPECTED),
]


def normalize_records(records):
    records = (
        [round(value, 6) if isinstance(value, float) else value for value in row]
        for row in records
    )
    return sorted(records, key=repr)


@pytest.mark.parametrize(
    "name, tables, expected",
    [
        pytest.param(name, tables, expected, id=name)
        for tables, results in CASES
        for name, expected in results.items()
    ],
)
def test_query_returns_expected_rows(spark, dataset, name, tables, expected):
    assert normalize_records(
        rows(QUERIES[name](spark, dataset(**tables)))
    ) == normalize_records(expected)


def test_question_point_map_logs_schema_and_registers_view(spark, dataset, caplog):
    with caplog.at_level(logging.INFO, "drillbook"):
        QUERIES["question_point_map"](
            spark, dataset(questions=[question(1), question(2, area=None)])
        )
    schema = "struct<question_id:bigint,points:array<bigint>,exam_year:int,area:int,subject:int>"
    assert f"View questions has the schema {schema}" in caplog.text
    assert rows(spark.sql("SELECT question_id, area FROM questions")) == [
        (1, -9),
        (2, None),
    ]
