"""Tests for output tables, the workspace and source readers."""

import json
import os
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from drillbook.sources import folders, schemas, workspace
from drillbook.sources.exports import create_list_folders
from drillbook.sources.readers import Dataset, Source
from drillbook.sources.tables import BucketedTable, KeyedTable, Table, open_table
from tests.support import make_df, line, rows, stopping_at


@pytest.fixture
def pairs(spark):
    return lambda *records: make_df(spark, records, "key string, value long")


def test_read_returns_latest_overwrite_and_later_appends(spark, pairs, output):
    table = Table(spark, output, partition_by=["key"])
    table.replace(pairs(("old", 0)))
    table.replace(pairs(("007", 1)))
    table.append(pairs(("", 2)))
    assert rows(table.read()) == [("", 2), ("007", 1)]
    assert table.superseded() == [table.commits()[0].folder]


def test_append_is_idempotent_per_label(spark, pairs, output):
    table = Table(spark, output)
    table.append(pairs(("a", 1)), "batch-1")
    assert (
        rows(table.append(pairs(("b", 2)), "batch-1"))
        == rows(table.read())
        == [("a", 1)]
    )
    with pytest.raises(ValueError):
        table.append(pairs(), "../elsewhere")


def test_superseded_label_can_be_reused(spark, pairs, output):
    table = Table(spark, output)
    for value, label in enumerate(["a", "b", "a", "a"]):
        table.replace(pairs((label, value)), label)
    assert rows(table.read()) == [("a", 2)]


def test_run_id_depends_on_inputs_and_settings_but_not_outputs(spark, pairs, tmp_path):
    def write_and_get_run_id(*settings):
        Table(spark, f"{tmp_path}/store").replace(pairs(("a", 1)))
        return folders.run_id(
            spark, [f"{tmp_path}/list", f"{tmp_path}/store"], str(tmp_path), *settings
        )

    (tmp_path / "list").write_text("1")
    first_run_id = write_and_get_run_id()
    assert first_run_id == write_and_get_run_id() != write_and_get_run_id(0.4)
    (tmp_path / "list").write_text("12")
    assert write_and_get_run_id() != first_run_id


def test_failed_write_preserves_existing_rows(spark, pairs, output):
    table = Table(spark, f"{output}/pairs")
    table.replace(pairs(("a", 1)))
    with stopping_at("pairs"):
        table.replace(pairs(("b", 2)), "next")
    assert rows(table.read()) == [("a", 1)]
    table.replace(pairs(("b", 2)), "next")
    assert rows(table.read()) == [("b", 2)]


def test_unrelated_files_are_ignored_and_preserved(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(pairs(("a", 1)))
    assert rows(table.read()) == [("a", 1)]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_merges_upsert_and_delete_across_compactions(spark, pairs, output):
    table = KeyedTable(spark, output, keys=["key"], max_deltas=2)
    table.replace(pairs(("a", 1), ("b", 1), ("c", 1)))
    table.merge(pairs(("a", 2), ("b", 0)), delete_if=F.col("value") == 0)
    table.merge(pairs(("d", 3), ("d", 0), ("absent", 0)), delete_if=F.col("value") == 0)
    assert rows(table.read()) == [("a", 2), ("c", 1), ("d", 3)]
    table.merge(pairs(("b", 4)))
    assert rows(table.read()) == [("a", 2), ("b", 4), ("c", 1), ("d", 3)]
    assert rows(table.read(matching=pairs(("b", 0), ("b", 0)).select("key"))) == [
        ("b", 4)
    ]
    assert len(table.superseded()) == 3


def test_only_affected_buckets_are_read_and_compacted(spark, pairs, output):
    table = BucketedTable(
        spark, output, keys=["key"], bucket_by="key", n_buckets=8, max_deltas=2
    )
    table.replace(pairs(*((str(n), 1) for n in range(100))))
    for value in (2, 3, 0):
        table.merge(pairs(("7", value)), delete_if=F.col("value") == 0)
    reopened_table = open_table(spark, output)
    assert rows(reopened_table.read()) == sorted(
        (str(n), 1) for n in range(100) if n != 7
    )
    assert (
        len(reopened_table.read(matching=pairs(("7", 0)).select("key")).inputFiles())
        == 2
    )
    assert len(reopened_table.read().inputFiles()) == 9 and len(table.superseded()) == 3


def test_precedence_columns_override_write_order(spark, pairs, output):
    table = KeyedTable(spark, output, keys=["key"], precedence=["value"])
    table.merge(pairs(("a", 5), ("b", None)))
    table.merge(pairs(("a", 4), ("b", -1)))
    assert rows(table.read()) == [("a", 5), ("b", -1)]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert workspace.get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_configured_shared_folder():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_read_checked_reports_mismatched_columns(spark, empty_dir):
    error_pattern = "question_id should be double but is bigint.*points_name.*missing"
    with pytest.raises(schemas.SchemaMismatch, match=error_pattern):
        Dataset(spark, empty_dir).source("questions").read_checked(
            spark, schemas.LEGACY_QUESTIONS
        )


def test_json_source_requires_each_field_in_at_least_one_document(spark, tmp_path):
    source = Source(str(tmp_path), "json")
    Path(tmp_path, "a.json").write_text(
        json.dumps({"question_id": 1, "points": [1, 2, 3], "stem": "x"})
    )
    with pytest.raises(schemas.SchemaMismatch, match="exam_year, area, subject"):
        source.read_checked(spark, schemas.QUESTIONS)
    Path(tmp_path, "b.json").write_text(
        json.dumps({"question_id": 2, "exam_year": 2020, "area": 4, "subject": 5})
    )
    documents_df = source.read_checked(spark, schemas.QUESTIONS)
    assert sorted(documents_df.collect()) == [
        (1, [1, 2, 3], None, None, None),
        (2, None, 2020, 4, 5),
    ]


def test_read_does_not_modify_session_config(spark, empty_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Dataset(session, empty_dir).source("questions").read_checked(
        session, schemas.QUESTIONS
    ).count()
    assert session.conf.getAll == original_conf


def test_read_since_filters_by_file_modification_time(spark, tmp_path):
    list_folders = create_list_folders(spark, str(tmp_path), "text")
    for seconds, name in enumerate(["old", "mark", "new"]):
        Path(list_folders.wrong, name).write_text(name)
        os.utime(Path(list_folders.wrong, name), (0, 1_700_000_000 + seconds))
    assert rows(
        list_folders.read_since(
            spark, folders.get_last_modified(spark, f"{list_folders.wrong}/m*")
        )
    ) == [("wrong", "new")]
    assert (
        list_folders.read_since(
            spark, folders.get_last_modified(spark, f"{tmp_path}/absent/*")
        ).count()
        == 3
    )


def test_duplicate_lines_get_unique_ids(spark, dataset):
    data = Dataset(
        spark, dataset(finish_lines=[line(1, [1])] * 2, wrong_lines=[line(1, [1])])
    )
    assert data.numbered_lines().drop("category").distinct().count() == 3


def test_load_or_compute_reuses_completed_result_and_ignores_partial_write(
    spark, pairs, output
):
    # Simulate the partial output of an interrupted write.
    Path(output, "attempt-0").mkdir(parents=True)
    Path(output, "attempt-0", "part-0.parquet").write_bytes(b"unfinished")
    compute = mock.Mock(return_value=pairs(("a", 1)))
    assert [
        rows(workspace.load_or_compute(spark, output, compute)) for _ in range(2)
    ] == [[("a", 1)]] * 2
    assert compute.call_count == 1


def test_qualify_path_returns_absolute_path_with_scheme(spark):
    assert folders.qualify_path(spark, "/shared/two words/") == "file:/shared/two words"
    assert folders.qualify_path(spark, "relative") == f"file:{Path.cwd()}/relative"
