"""Tests for batch job outputs, failure recovery and idempotency."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from drillbook.analytics import behaviour
from drillbook.jobs import store as store_jobs
from drillbook.plans import indexes, lists, mastery, store
from drillbook.sources.readers import Dataset, ListFolders
from drillbook.sources.schemas import SchemaMismatch
from drillbook.sources.tables import Table, open_table
from drillbook.store import versions
from tests.support import (
    NOON,
    assert_tables_equal,
    run_sql_definition,
    line,
    raw_line,
    rows,
    sql,
    stopping_at,
)


def last_commit_path(spark, path) -> Path:
    return Path(Table(spark, path).commits()[-1].folder.removeprefix("file:"))


def subfolders(spark, path):
    return sorted(
        entry.name
        for entry in last_commit_path(spark, path).iterdir()
        if entry.is_dir()
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (mastery.weak_points_job, "grasp"),
        (indexes.point_questions_job, "point_question"),
        (indexes.subject_points_job, "subject_point"),
        (store.cell_store_apply_job, "store"),
        (store.cell_upsert, "current_cells"),
        (store.store_restore_job, "store"),
    ],
)
def test_job_is_idempotent_after_interruption(spark, odd_dir, output, job, table):
    with stopping_at(table):
        job(spark, odd_dir, output)
    job(spark, odd_dir, output)
    assert_tables_equal(
        job(spark, odd_dir, output), run_sql_definition(odd_dir, job.__name__)
    )


def test_weak_points_upsert_is_idempotent(spark, odd_dir, output):
    with stopping_at("grasp", after_commit=True):
        mastery.weak_points_upsert_job(spark, odd_dir, output)
    committed_rows = rows(Table(spark, f"{output}/grasp").read())
    with stopping_at("grasp"):
        mastery.weak_points_upsert_job(spark, odd_dir, output)
    assert rows(Table(spark, f"{output}/grasp").read()) == committed_rows

    first_run_df, second_run_df = (
        mastery.weak_points_upsert_job(spark, odd_dir, output) for _ in range(2)
    )
    assert_tables_equal(
        first_run_df, run_sql_definition(odd_dir, "weak_points_upsert_job")
    )
    assert_tables_equal(second_run_df.drop("outcome"), first_run_df.drop("outcome"))
    assert rows(second_run_df.select("outcome").distinct()) == [
        ("kept",),
        ("unchanged",),
    ]


@pytest.mark.parametrize(
    "table, after_commit",
    [("grasp", True), ("point_question", False), ("subject_point", True)],
)
def test_restarted_refresh_skips_committed_tables(
    spark, odd_dir, output, table, after_commit
):
    tables = ["grasp", "point_question", "subject_point"]
    with stopping_at(table, after_commit):
        store.serving_store_refresh_job(spark, odd_dir, output)
    assert_tables_equal(
        store.serving_store_refresh_job(spark, odd_dir, output),
        run_sql_definition(odd_dir, "serving_store_refresh_job"),
    )
    assert [len(Table(spark, f"{output}/{table}").commits()) for table in tables] == [
        1,
        1,
        1,
    ]


def test_refresh_writes_nothing_on_schema_mismatch(spark, dataset, output):
    data_dir = dataset()
    pq.write_table(
        pq.read_table(f"{data_dir}/questions.parquet"),
        f"{data_dir}/legacy_questions.parquet",
    )
    with pytest.raises(SchemaMismatch):
        store.serving_store_refresh_job(spark, data_dir, output)
    assert not Path(output).exists()


def test_restarted_publish_writes_puts_exactly_once_as_latest_versions(
    spark, odd_dir, output
):
    with stopping_at("store"):
        store.store_publish_job(spark, odd_dir, output)
    puts_df = store.store_publish_job(spark, odd_dir, output)
    ((last_id,),) = rows(sql(odd_dir, "SELECT max(mutation_id) FROM store_mutations"))
    assert rows(puts_df.select("mutation_id")) == [
        (last_id + 1 + n,) for n in range(puts_df.count())
    ]
    weak_puts_df = puts_df.filter("store_table = 'grasp'").selectExpr(
        "row_key", "bigint(put_no) AS put_no", "cells"
    )
    assert_tables_equal(
        weak_puts_df,
        run_sql_definition(odd_dir, "weak_point_puts").drop_columns("n_cells"),
    )
    assert [
        len(Table(spark, f"{output}/{table}").commits())
        for table in ("put_log", "store")
    ] == [1, 1]

    published_df = versions.get_latest_cells(
        Table(spark, f"{output}/store").read()
    ).join(puts_df, "version_ts", "left_semi")
    jobs = ["weak_points_job", "point_questions_job", "subject_points_job"]
    expected = sql(odd_dir, " UNION ALL ".join(f"FROM {job}" for job in jobs), *jobs)
    assert_tables_equal(published_df.select(expected.column_names), expected)


def test_restored_store_matches_point_in_time_snapshot(spark, odd_dir, output):
    store.store_restore_job(spark, odd_dir, output)
    snapshot_df = (
        Dataset(spark, odd_dir)
        .cells()
        .filter(f"version_ts <= TIMESTAMP_NTZ '{store.RESTORE_TIME}'")
    )
    restored_df = open_table(spark, f"{output}/store").read()
    assert_tables_equal(
        *(
            versions.get_latest_cells(df).drop("version_ts")
            for df in (restored_df, snapshot_df)
        )
    )


def test_restarted_erasure_removes_user_from_all_tables_and_reports_same_counts(
    spark, dataset, output
):
    deletes = [
        (1, "accuracy", "007", "delete", None, NOON),
        (2, "grasp", "8", "delete", None, NOON),
    ]
    cells = [
        (*row, "f", "q", "v", NOON)
        for row in [("grasp", " 7"), ("grasp", "8"), ("subject_point", "7")]
    ]
    finish_lines = [
        line(7, [1]),
        line(7, [1]),
        raw_line("+7_broken"),
        line(8, [1]),
        raw_line("x_0_1"),
    ]
    data_dir = dataset(
        finish_lines=finish_lines, store_cells=cells, store_mutations=deletes
    )
    with stopping_at("store_cells"):
        store.user_erasure_job(spark, data_dir, output)
    assert rows(store.user_erasure_job(spark, data_dir, output)) == [
        *[
            ("finish_lines", 7, 3, 0),
            ("finish_lines", 8, 0, 1),
            ("finish_lines", None, 0, 1),
        ],
        *[
            ("store_cells", 7, 1, 0),
            ("store_cells", 8, 0, 1),
            ("store_cells", None, 0, 1),
        ],
        *[("store_mutations", 7, 1, 0), ("store_mutations", 8, 0, 1)],
    ]
    cleaned_folders = ListFolders(
        *(f"{output}/{name}_lines" for name in ("finish", "wrong", "collect")),
        "parquet",
    )
    assert rows(cleaned_folders.read(spark)) == [
        ("finish", "8_0_1"),
        ("finish", "x_0_1"),
    ]


def test_apply_job_partitions_by_table_and_quarantines_invalid_mutations(
    spark, odd_dir, output
):
    store.cell_store_apply_job(spark, odd_dir, output)
    assert {"store_table=accuracy", "store_table=grasp"} < set(
        subfolders(spark, f"{output}/store")
    )
    reasons_df = (
        Table(spark, f"{output}/ignored_mutations").read().select("reason").distinct()
    )
    assert rows(reasons_df) == [("incomplete_entry",), ("unknown_op",)]


def test_deletes_all_versions_of_stale_cells(spark, odd_dir, output):
    mastery.stale_weak_cells(spark, odd_dir, output)
    expected_sql = """
        SELECT DISTINCT c.* FROM store_cells c
        ANTI JOIN stale_weak_cells s ON c.row_key = s.row_key AND c.qualifier = s.qualifier AND col_family = 'base_info'
        WHERE store_table = 'grasp'
    """
    assert_tables_equal(
        Table(spark, f"{output}/grasp").read().distinct(),
        sql(odd_dir, expected_sql, "stale_weak_cells"),
    )


def test_store_compaction_is_idempotent(spark, odd_dir):
    compacted_df = store.cell_retain_n(spark, odd_dir)
    assert_tables_equal(versions.compact(compacted_df), compacted_df)


def test_mastery_labels_are_partitioned_by_is_weak(spark, odd_dir, output):
    mastery.mastery_labels(spark, odd_dir, output)
    assert subfolders(spark, f"{output}/labels") == ["is_weak=0", "is_weak=1"]


def test_list_compaction_preserves_events_and_writes_no_malformed_lines(
    spark, odd_dir, output
):
    lists.list_compaction(spark, odd_dir, output)
    lines_df = ListFolders.under(str(last_commit_path(spark, f"{output}/lists"))).read(
        spark
    )
    assert behaviour.rejected_lines(lines_df).isEmpty()
    assert_tables_equal(
        behaviour.events(lines_df),
        run_sql_definition(odd_dir, "behaviour_events").select([0, 1, 2]),
    )


def test_split_keys_are_row_key_quantiles(spark, small_dir):
    cells = sql(
        small_dir, "SELECT DISTINCT * FROM store_cells WHERE store_table = 'grasp'"
    )
    keys = sorted(cells["row_key"].to_pylist())
    splits = rows(store.store_bulk_export(spark, small_dir))
    assert [split_no for split_no, _ in splits] == list(range(1, 339))
    assert all(
        bisect_left(keys, key) < len(keys) * split_no / 339 <= bisect_right(keys, key)
        for split_no, key in splits
    )


def test_exported_ranges_contain_each_row_once_in_sorted_order(spark, odd_dir, output):
    splits_df = store_jobs.export_for_bulk_load(
        Dataset(spark, odd_dir).cells(), "grasp", output, n_ranges=9
    )
    split_keys = [key for _, key in rows(splits_df)]
    exported = [
        (int(file.parent.name.removeprefix("range_no=")), row)
        for file in sorted(
            last_commit_path(spark, f"{output}/ranges").glob("*/*.parquet")
        )
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    sorted_cells_sql = """
        SELECT DISTINCT * FROM store_cells WHERE store_table = 'grasp'
        ORDER BY row_key, col_family, qualifier, version_ts DESC
    """
    assert len(set(split_keys)) < len(split_keys)
    assert exported == [
        (bisect_right(split_keys, row["row_key"]), row)
        for row in sql(odd_dir, sorted_cells_sql).to_pylist()
    ]
