"""Tests for the CLI commands, using inputs in the source systems' export formats."""

import gzip
import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from drillbook import cli
from drillbook.functions.rates import CATEGORIES
from drillbook.sources.schemas import SchemaMismatch
from drillbook.sources.tables import open_table
from tests.support import (
    NOON,
    arrow_table,
    assert_tables_equal,
    run_sql_definition,
    legacy,
    question,
    rows,
    stopping_at,
)

KEY = "1:2020:-9:3"


def run(*args, **options):
    cli.main(
        [
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def write_files(base_dir: Path, files: dict[str, str]) -> None:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )


@pytest.fixture
def written(spark, output):
    return lambda name: open_table(spark, f"{output}/{name}").read()


@pytest.fixture
def lists(tmp_path):
    for category in CATEGORIES:
        (tmp_path / category).mkdir()
    return {category: tmp_path / category for category in CATEGORIES}


@pytest.fixture
def documents(tmp_path):
    """Write JSON documents with source field names, one deliberately truncated, and return their CLI arguments."""
    document = {
        "_id": 1,
        "points": [1, 2, 3],
        "pointsName": ["a", "b", "c"],
        "year": 2020,
        "area": -9,
        "subject": 1,
    }
    write_files(
        tmp_path, {"documents/a.json": json.dumps(document) + '\n{"_id": 2, "poi'}
    )
    mappings = ["question_id=_id", "exam_year=year", "points_name=pointsName"]
    return [
        f"--questions={tmp_path}/documents",
        "--format=json",
        *(f"--column={mapping}" for mapping in mappings),
    ]


def test_weak_points_reads_plain_text_and_gzip_lists(
    dataset, tmp_path, lists, output, written, caplog
):
    # Synthetic list files, one with a header line.
    files = {
        "finish/a": "1_x_1,1\n2_x_1\n",
        "wrong/a.gz": "user_tag_ids\n1_x_1\n2_x_1,1,9\n",
        "collect/d/a": "1_x_1\n",
    }
    write_files(tmp_path, files)
    questions_path = (
        f"{dataset(questions=[question(1), question(9, area=None)])}/questions.parquet"
    )
    lists["collect"] /= "*"

    with caplog.at_level(logging.INFO, "drillbook"):
        run(
            "weak-points",
            questions=questions_path,
            **lists,
            output=output,
            threshold=0.2,
        )

    assert rows(written("grasp").select("row_key", "cell_value")) == [
        ("1", "0.25"),
        ("2", "0.6666666666666666"),
    ]
    assert rows(written("rejected_lines")) == [("wrong", "user_tag_ids", "bad_user_id")]
    document = '{"question_id":9,"points":[1,2,3],"exam_year":2020,"subject":1}'
    assert rows(written("rejected_questions")) == [
        ("questions", 9, "no_area", document)
    ]
    assert rows(written("event_counts")) == [(3, 4, 1)]
    assert "{'finish': 3, 'wrong': 4, 'collect': 1}" in caplog.text


def test_accepts_column_mappings_and_32_bit_ids(
    spark, tmp_path, lists, output, written
):
    schema = StructType.fromDDL(
        "_id int, points array<int>, year int, area int, subject int"
    )
    pq.write_table(arrow_table([question(1)], schema), tmp_path / "documents.parquet")
    write_files(tmp_path, {"wrong/a": "7_x_1\n"})
    column_args = ["--column=question_id=_id", "--column=exam_year=year"]
    run(
        "weak-points",
        *column_args,
        questions=tmp_path / "documents.parquet",
        **lists,
        output=output,
    )
    assert rows(written("grasp")) == [("7", "base_info", KEY, "1.0")]


def test_builds_indexes_from_json_and_exports_csv(tmp_path, output, written):
    document = {
        "_id": 5.0,
        "points": [1.0, 2.0, 3.0],
        "exam_year": 2020.0,
        "area": -9.0,
    }
    write_files(tmp_path, {"documents/a.json": json.dumps(document)})
    for command in ("question-index", "point-index"):
        run(
            command,
            questions=tmp_path / "documents",
            format="json",
            column="question_id=_id",
            output=output,
        )
    assert rows(written("subject_point")) == [("0:-9", "point_info", "points", "3")]

    export_options = {
        "table": f"{output}/point_question",
        "format": "csv",
        "option": "sep=;",
        "to": tmp_path / "csv",
    }
    run("export", **export_options)
    assert (
        "".join(file.read_text() for file in tmp_path.glob("csv/*.csv"))
        == "0:-9:3;question_info;questions;5\n"
    )
    with pytest.raises(Exception, match="already exists"):
        run("export", **export_options)


def test_output_store_is_reusable_as_input_and_supports_get_and_scan(
    dataset, output, written, capsys
):
    first_dir = dataset(
        store_cells=[
            ("t", "1", "f", "q", "stored", NOON),
            ("t", "3", "f", "q", "deleted", NOON),
        ],
        store_mutations=[(1, "t", "2", "put", [("f", "q", "added")], NOON)],
    )
    second_dir = dataset(store_mutations=[(2, "t", "3", "delete", None, NOON)])
    for store, data_dir in (
        (f"{first_dir}/store_cells.parquet", first_dir),
        (f"{output}/store", second_dir),
    ):
        run(
            "--show=0",
            "apply-mutations",
            store=store,
            mutations=f"{data_dir}/store_mutations.parquet",
            output=output,
        )
    assert rows(written("store").select("cell_value")) == [("added",), ("stored",)]

    run("get", store=f"{output}/store", table="t", row="1")
    stdout = capsys.readouterr().out
    assert "stored" in stdout and "added" not in stdout
    run("scan", store=f"{output}/store", table="t", family="f", start="2", stop="9")
    stdout = capsys.readouterr().out
    assert "added" in stdout and "stored" not in stdout


def test_schema_mismatch_preserves_existing_table_and_corrupt_record_is_quarantined(
    documents, output, written
):
    run("question-index", *documents, output=output)
    with pytest.raises(SchemaMismatch, match="exam_year"):
        run(
            "question-index",
            *(arg for arg in documents if "exam_year" not in arg),
            output=output,
        )
    assert rows(written("point_question")) == [
        ("1:-9:3", "question_info", "questions", "1")
    ]
    assert (
        json.loads(written("rejected_legacy_questions").first().document)[
            "_corrupt_record"
        ]
        == '{"_id": 2, "poi'
    )


def test_applies_puts_from_json_and_text_then_runs_typed_get(
    dataset, tmp_path, documents, lists, output, written, capsys
):
    write_files(tmp_path, {"wrong/a": "7_x_1\n"})
    data_dir = dataset(
        store_cells=[("accuracy", "7", "accuracy_result", "correct", " 012", NOON)]
    )
    run("weak-points", *documents, "--puts", **lists, output=output)
    run("point-index", *documents, "--puts", output=output)
    run(
        "apply-mutations",
        store=f"{data_dir}/store_cells.parquet",
        mutations=f"{output}/puts",
        output=output,
    )
    expected = [("accuracy", "7", "correct", " 012"), ("grasp", "7", KEY, "1.0")]
    expected.append(("subject_point", "1:-9", "points", "3"))
    assert (
        rows(
            written("store").select("store_table", "row_key", "qualifier", "cell_value")
        )
        == expected
    )

    for row_key, should_match in (("7", True), ("07", False)):
        capsys.readouterr()
        run("get", "--typed", store=f"{output}/store", table="accuracy", row=row_key)
        assert (
            "|7|12|NULL|" in capsys.readouterr().out.replace(" ", "")
        ) == should_match


@pytest.mark.parametrize("reads_own_output", [False, True])
def test_refresh_adds_one_version_despite_retries(
    dataset, tmp_path, documents, lists, output, written, reads_own_output
):
    def refresh(store):
        inputs = {
            "legacy_questions": tmp_path / "documents",
            "store": store,
            "store_format": "parquet",
        }
        run("--show=0", "refresh", *documents, **inputs, **lists, output=output)

    record = ("accuracy", "7", "info", "name", "x", NOON)
    export_path = f"{dataset(store_cells=[record])}/store_cells.parquet"
    write_files(tmp_path, {"wrong/first": "7_x_1\n"})
    refresh(export_path)
    write_files(tmp_path, {"wrong/second": "8_x_1\n"})
    with stopping_at("point_question"):
        refresh(output if reads_own_output else export_path)
    for _ in range(2):
        refresh(output if reads_own_output else export_path)

    def read_versions(table):
        return [
            (key, (ts - NOON).seconds)
            for key, ts in rows(written(table).select("row_key", "version_ts"))
        ]

    assert read_versions("grasp") == [("7", 1), ("7", 2), ("8", 2)]
    assert read_versions("point_question") == [("1:-9:3", 1), ("1:-9:3", 2)]
    assert rows(written("other_tables")) == [record]


def test_publish_migrate_erase_and_restore(
    dataset, tmp_path, documents, lists, output, written
):
    write_files(tmp_path, {"wrong/a": "7_x_1\n8_x_1\n"})
    data_dir = dataset(store_mutations=[(5, "accuracy", "8", "delete", None, NOON)])
    inputs = {
        "store": f"{data_dir}/store_cells.parquet",
        "mutations": f"{data_dir}/store_mutations.parquet",
    }
    documents.append(f"--legacy-questions={tmp_path}/documents")
    run(
        "publish",
        *documents,
        **inputs,
        store_format="parquet",
        mutations_format="parquet",
        **lists,
        output=output,
    )
    run("migrate", *documents, **lists, output=output)
    run("erase", **{**inputs, "store": f"{output}/store"}, **lists, output=output)
    assert rows(written("store_cells").select("row_key")) == [
        ("1:-9",),
        ("1:-9:3",),
        ("7",),
    ]
    assert (
        rows(written("wrong_lines")) == [("7_x_1",)]
        and written("weak_point_changes").isEmpty()
    )
    run("restore", store=f"{output}/store", to=NOON.isoformat(), output=output)
    assert written("store").isEmpty()


@pytest.mark.parametrize("job", ["sessions", "corrections", "daily-practice"])
def test_event_time_streams_reject_text_lists(spark, empty_dir, lists, output, job):
    with pytest.raises(ValueError, match="saved_at"):
        run(
            "follow-lists",
            job,
            questions=f"{empty_dir}/questions.parquet",
            **lists,
            output=output,
        )
    assert not Path(output).exists()


@pytest.mark.parametrize("job", ["weak-points", "counts"])
def test_streams_weak_points_from_daily_text_partitions(
    dataset, tmp_path, lists, output, written, job
):
    questions_path = f"{dataset(questions=[question(1)])}/questions.parquet"
    batches = [
        {"wrong/exported_on=2024-03-04/a": "7_x_1\n8_x_1\n"},
        {"finish/exported_on=2024-03-05/a": "7_x_1,1,1\n"},
    ]
    for files, expected_users in zip(batches, ([7, 8], [8])):
        write_files(tmp_path, files)
        run("follow-lists", job, questions=questions_path, **lists, output=output)
        assert rows(written("weak_points").select("user_id", "point_key")) == [
            (user, KEY) for user in expected_users
        ]


def test_alerts_stream_requires_questions_option(spark, lists, output):
    with pytest.raises(SystemExit, match="--questions"):
        run("follow-lists", "alerts", **lists, output=output)


def test_streams_questions_and_mutations(dataset, output, written):
    put = (1, "t", "r", "put", [("f", "q", "v")], NOON)
    data_dir = dataset(legacy_questions=[legacy(5)], store_mutations=[put])
    run("follow-questions", landing=f"{data_dir}/legacy_q*", output=f"{output}/a")
    run(
        "follow-mutations",
        store=f"{data_dir}/store_c*",
        landing=f"{data_dir}/store_m*",
        output=f"{output}/b",
    )
    assert rows(written("a/indexes")) == [
        ("point_question", "1:-9:3", "5"),
        ("subject_point", "1:-9", "3"),
    ]
    assert rows(written("b/cells")) == [("t", "r", "f", "q", "v", NOON, 1)]


def test_lists_and_runs_named_queries(odd_dir, output, written, capsys):
    run("list")
    assert "cell_retain_n" in capsys.readouterr().out
    run("query", "cell_retain_n", data=odd_dir, output=output)
    assert_tables_equal(written("result"), run_sql_definition(odd_dir, "cell_retain_n"))
