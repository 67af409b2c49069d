"""Tests for shuffle counts and correctness when batching cells into puts and applying mutations."""

from datetime import datetime, timedelta
from unittest import mock

import pytest

from drillbook.jobs import publishing
from drillbook.sources import schemas
from drillbook.store import mutations
from tests.support import NOON, make_df, count_last_shuffle_rows, rows
from tests.test_shuffles import get_shuffle_keys

NEW_CELLS_SCHEMA = (
    "row_key string, col_family string, qualifier string, cell_value string"
)
VERSIONS_SCHEMA = "store_table string, row_key string, col_family string, qualifier string, version_ts timestamp_ntz"
ONE_MICROSECOND = timedelta(microseconds=1)


def apply_mutations(spark, stored_cells, mutation_log=(), max_versions=3):
    cells_df = make_df(
        spark, stored_cells, f"{VERSIONS_SCHEMA}, cell_value string"
    ).coalesce(2)
    return mutations.apply(
        cells_df, make_df(spark, mutation_log, schemas.MUTATIONS.toDDL()), max_versions
    )


def test_entries_are_globally_sorted_only_for_rows_with_multiple_puts(spark):
    entries = [("f", f"{i:04}", "v") for i in range(1001)]
    row_widths = {"a": 1, "b": 1001, "c": 1000}
    cells_df = make_df(
        spark,
        [
            (key, *entry)
            for key, n in row_widths.items()
            for entry in reversed(entries[:n])
        ],
        NEW_CELLS_SCHEMA,
    )
    with mock.patch.object(
        mutations, "with_position", wraps=mutations.with_position
    ) as with_position_spy:
        log_df = publishing.put_log({"t": cells_df}, NOON, 50)
    sorted_cells_df, sorted_puts_df = (
        call.args[0] for call in with_position_spy.call_args_list
    )
    assert rows(sorted_cells_df.select("row_key").distinct()) == [("b",)]
    assert "cells" not in sorted_puts_df.columns
    expected = [
        (51, "a", entries[:1]),
        (52, "b", entries[:1000]),
        (53, "b", entries[1000:]),
        (54, "c", entries[:1000]),
    ]
    assert (
        sorted(log_df.select("mutation_id", "row_key", "cells").collect()) == expected
    )


def test_puts_preserve_nulls_and_duplicate_cells(spark):
    duplicates = [("f", None, None)] * 2
    unique = [("f", qualifier, "v") for qualifier in "abc"]
    cells_df = make_df(
        spark,
        [("", *entry) for entry in duplicates] + [("r", *entry) for entry in unique],
        NEW_CELLS_SCHEMA,
    )
    puts_df = mutations.as_puts(
        cells_df.union(make_df(spark, [(None, *unique[0])], NEW_CELLS_SCHEMA)),
        max_entries=2,
    )
    expected = [
        (None, 0, unique[:1]),
        ("", 0, duplicates),
        ("r", 0, unique[:2]),
        ("r", 1, unique[2:]),
    ]
    assert puts_df.orderBy("row_key", "put_no").collect() == expected
    assert mutations.as_puts(cells_df.limit(0)).isEmpty()


def test_long_cell_history_is_pruned_before_single_shuffle(spark):
    history = [
        ("t", "r", "f", "q", NOON + i * ONE_MICROSECOND, str(i)) for i in range(5000)
    ]
    store_df = apply_mutations(spark, history * 2)
    assert [keys for keys in get_shuffle_keys(store_df) if "qualifier" in keys] == [
        ", ".join(mutations.CELL_KEY)
    ]
    assert count_last_shuffle_rows(store_df) < 20
    assert rows(store_df) == history[-3:]


@pytest.mark.parametrize("n_copies, n_shuffles", [(2, 1), (5000, 2)])
def test_edge_case_versions_resolve_identically_when_duplicates_are_preaggregated(
    spark, n_copies, n_shuffles
):
    cell_key = ("t", "r", "f", "q")
    null_key = ("t", None, None, None)
    min_ts = datetime(1, 1, 1)
    max_ts = datetime(9999, 12, 31, 23, 59, 59, 999999)
    expected = [
        (*cell_key, min_ts, "first"),
        (*cell_key, NOON, "later entry"),
        (*cell_key, max_ts, None),
        (*null_key, None, "undated"),
    ]
    stored_cells = [
        *[(*cell_key, NOON, "stored")] * n_copies,
        (*cell_key, None, "undated"),
        expected[0],
        expected[2],
        expected[3],
        expected[3],
    ]
    earlier_put = (1, "t", "r", "put", [("f", "q", "earlier put")], NOON)
    later_put = (
        2,
        "t",
        "r",
        "put",
        [("f", "q", "earlier entry"), ("f", "q", "later entry"), ("f", "q", None)],
        NOON,
    )
    store_df = apply_mutations(spark, stored_cells, [later_put, later_put, earlier_put])
    assert rows(store_df) == expected
    assert count_last_shuffle_rows(store_df) < 20
    assert sum("qualifier" in keys for keys in get_shuffle_keys(store_df)) == n_shuffles
