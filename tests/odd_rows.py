"""A small synthetic test dataset with deliberately malformed text, extreme values, ties and duplicates."""

import math
import random
from datetime import datetime, timedelta

from drillbook.functions.numbers import LONG_MAX, LONG_MIN
from tests.support import legacy, line, question, raw_line

USERS = [
    9000,
    9000,
    9000,
    9000,
    9000,
    0,
    -5,
    7,
    70,
    8,
    11,
    12,
    13,
    14,
    15,
    16,
    2**40,
    LONG_MAX,
    LONG_MIN,
]
QUESTION_IDS = [*range(1, 41), 0, -3, 2**16 - 1, 2**16, 2**33, LONG_MAX, LONG_MIN]

MALFORMED_LINES = [
    "",
    "_",
    "__",
    "7",
    "7_0",
    "7_0_",
    "7_0_ ,\t,",
    "user_tag_questions",
    "_0_1",
    "7.0_0_1",
    "\x017_0_1",
    "9223372036854775808_0_1",
    " +007\t_0_ 01 ,+2,-3,\x0b4\x0c",
    "-0__1,,2,,",
    "7_0_1,1,1_2,3",
    "7_0_1,x,2.0,1e1,0x2,3L,+,-,+-1,1 2",
    "7_0_\x001,2\x7f,3\x1f",
    "7_0_1，2,٣, 4,5 ,6\u0085",
    "7_0_9223372036854775807,9223372036854775808,-9223372036854775808,00000000000000000000000005",
    "7_标签_5,6",
]

ROW_KEYS = [
    "",
    " 7",
    "07",
    "7",
    "70",
    "8",
    "9000",
    "9000",
    "-5",
    "1:-9",
    "1:-9:3",
    "1:-9:",
    "é",
    "～",
    "\U0001f600",
]
COLUMNS = {
    "grasp": [
        ("base_info", "1:2020:-9:3"),
        ("base_info", "1:2020:-9:4"),
        ("base_info", "1:2020:"),
        ("other", ""),
    ],
    "accuracy": [
        *(
            ("accuracy_result", name)
            for name in ("correct", "error", "sum", "accuracy", "submitTime", "Sum")
        ),
        ("accuracy_result", "evaluationAnswerTime"),
        ("info", "sum"),
    ],
    "point_question": [("question_info", "questions"), ("question_info", "other")],
    "subject_point": [("point_info", "points")],
    "": [("", "")],
    "007": [("a", "b")],
    "a/b=c %": [("a", "b")],
}
VALUES = [
    *(
        "",
        " ",
        "0",
        "1",
        "2",
        " 3\t",
        "+4",
        "-1",
        "7.0",
        "0.5",
        "0.50",
        "1.0",
        ".5",
        "5.",
        "5e-1",
        "1e999",
        "NaN",
    ),
    *("Infinity", "0x1p1", "1d", "2\n", "\x012", str(LONG_MAX), "1,2,x,,2", "3,1"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "questions": _generate_questions(rng),
        "legacy_questions": _generate_legacy_questions(rng),
        "finish_lines": _lines(rng, 200),
        "wrong_lines": _lines(rng, 240),
        "collect_lines": _lines(rng, 30),
        "store_cells": _generate_cells(rng),
        "store_mutations": _generate_mutations(rng),
        "store_reads": _generate_reads(rng),
    }


def _add_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 8)
    rng.shuffle(records)
    return records


def _generate_questions(rng):
    regular = [
        question(n, (1 + n // 16 * 100, 2, 3 + n // 6), subject=1 + n // 25)
        for n in range(1, 31)
    ]
    edge_cases = [
        question(None),
        question(1, (1, 2, 9)),
        question(1, (1, 2, 10)),
        question(2, (1, 5, 4, 3)),
        question(3, exam_year=-1),
        question(31, None),
        question(32, []),
        question(33, (1, 2)),
        question(34, exam_year=None),
        question(35, area=None),
        question(36, subject=None),
        question(37, (None, None, None)),
        question(38, (3, 3, 2, None, 1, 101)),
        question(0, (LONG_MIN, -1, LONG_MAX), subject=-1, area=0),
        question(LONG_MAX, (1, 2, LONG_MIN)),
        question(LONG_MIN),
    ]
    return _add_duplicates(rng, regular + edge_cases)


def _generate_legacy_questions(rng):
    names = [
        None,
        [],
        ["a"],
        ["a", " b ", "É"],
        ["A", "b", "É", "spare"],
        [" ", None, "\tÉ"],
        ["～", "\U0001f600"],
    ]
    regular = [
        legacy(n, (1, 2, 3 + n // 7), subject=1 + n // 25, names=rng.choice(names))
        for n in range(3, 36)
    ]
    unpractised = [
        legacy(n, (1, 2, 3 + n % 2), exam_year=2019) for n in range(100, 130)
    ]
    edge_cases = [
        legacy(None, names=["no id"]),
        legacy(4.9, (1.5, 2.5, 4.99), area=-9.75),
        legacy(-0.5, (1, 2, None), subject=None),
        legacy(
            math.nan,
            (math.nan, 2, math.nan),
            math.nan,
            math.nan,
            math.nan,
            ["not a number"],
        ),
        legacy(math.inf, (1, -1e30, 1e30), names=["a", "low", "high"]),
        legacy(-math.inf, subject=2.0**32 + 1),
        legacy(2.0**63),
        legacy(2.0**33),
        legacy(100, (1, 2, 4, 3)),
        legacy(50, None),
        legacy(51, (1, 2)),
        legacy(52, exam_year=None),
        legacy(53, area=None),
    ]
    return _add_duplicates(rng, regular + unpractised + edge_cases)


def _lines(rng, n_random_lines):
    # Use half-hour and weekly offsets from a daylight saving transition, some shifted by one second.
    def generate_timestamp():
        offset = timedelta(
            days=rng.choice([0, 1, 7, 14, 22, 29]),
            minutes=rng.choice([-150, 0, 30, 60, 90]),
        )
        return (
            datetime(2024, 3, 10, 2, 30)
            + offset
            + timedelta(seconds=rng.choice([0, 0, 0, 1]))
        )

    def generate_line():
        start = rng.randrange(len(QUESTION_IDS))
        saved_at = generate_timestamp()
        question_ids = rng.choices(QUESTION_IDS[start : start + 7], k=rng.randint(1, 8))
        exported_on = saved_at.date() + timedelta(
            days=rng.choice([0, 0, 0, -1, 3, 4, 25])
        )
        return line(
            rng.choice(USERS),
            question_ids,
            saved_at if rng.random() < 0.9 else None,
            exported_on,
        )

    malformed = [
        raw_line(text, rng.choice([generate_timestamp(), None]))
        for text in MALFORMED_LINES
    ]
    edge_cases = [
        line(9000, [5] * 2100 + [6]),
        line(21, range(1, 36)),
        line(22, range(2, 38)),
        line(22, [1], datetime(1969, 12, 31, 23, 45), generate_timestamp().date()),
        line(22, [7], datetime(1970, 1, 1, 0, 15, 0, 1), generate_timestamp().date()),
    ]
    records = _add_duplicates(
        rng, [generate_line() for _ in range(n_random_lines)] + malformed + edge_cases
    )
    return records + [
        (text, saved_at, day + timedelta(days=20))
        for text, saved_at, day in records[:20]
    ]


def _generate_version(rng):
    return datetime(2024, 3, 10, 1) + timedelta(
        minutes=10 * rng.randrange(16), microseconds=1
    )


def _generate_cells(rng):
    versions = {}
    for table in rng.choices(
        list(COLUMNS), [len(columns) for columns in COLUMNS.values()], k=500
    ):
        versions[
            table,
            rng.choice(ROW_KEYS),
            *rng.choice(COLUMNS[table]),
            _generate_version(rng),
        ] = rng.choice(VALUES)
    for table in ("grasp", "accuracy"):
        for column in COLUMNS[table] * 30:
            versions[table, "9000", *column, _generate_version(rng)] = rng.choice(
                VALUES
            )
    records = {
        "sound": ("1", "2", "3", "0.33"),
        "huge": (str(LONG_MAX), "1", str(LONG_MIN), "1"),
        "zero": ("0",) * 4,
    }
    for row_key, values in records.items():
        for column, value in zip(COLUMNS["accuracy"], values):
            versions["accuracy", row_key, *column, _generate_version(rng)] = value
    cells = _add_duplicates(
        rng, [(*cell, value, version) for (*cell, version), value in versions.items()]
    )
    late_ts = datetime(2024, 3, 28)
    updates = [
        (*cell[:4], value, late_ts)
        for cell, value in zip(dict.fromkeys(cell[:4] for cell in cells), VALUES)
    ]
    return [
        *cells,
        *updates,
        (*cells[0][:3], "late", "1", late_ts),
        ("grasp", "late", "base_info", "q", "1", late_ts),
    ]


def _generate_mutations(rng):
    def generate_entry(table):
        fields = [*rng.choice(COLUMNS[table]), rng.choice(VALUES)]
        return (
            tuple(field if rng.random() < 0.95 else None for field in fields)
            if rng.random() < 0.95
            else None
        )

    def generate_mutation(mutation_id):
        table = rng.choice(list(COLUMNS))
        op = rng.choice(["put", "put", "put", "put", "delete", "PUT"])
        entries = (
            [generate_entry(table) for _ in range(rng.randrange(5))]
            if rng.random() < 0.9
            else None
        )
        return (
            mutation_id,
            table,
            rng.choice([*ROW_KEYS[:8], "absent"]),
            op,
            entries,
            _generate_version(rng),
        )

    return _add_duplicates(
        rng, [generate_mutation(mutation_id) for mutation_id in range(-20, 280)]
    )


def _generate_reads(rng):
    def generate_read(request_id):
        table = rng.choice([*COLUMNS, "accuracy", "accuracy"])
        family, qualifier = (
            part if rng.random() < 0.9 else None for part in rng.choice(COLUMNS[table])
        )
        keys = rng.choice([*ROW_KEYS, "absent"]), rng.choice([*ROW_KEYS, None, "a"])
        op = rng.choice(["get", "get", "scan", "scan", "GET"])
        return request_id, table, op, *keys, family, qualifier, _generate_version(rng)

    return [generate_read(request_id) for request_id in range(400)]
