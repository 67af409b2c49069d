"""Point lookups and range scans. Single requests use pushed-down filters; request logs use joins."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.operators.joins import broadcast_if_small, explode_range, lookup_join
from drillbook.operators.running import forward_fill, running_sum
from drillbook.sources.workspace import materialize
from drillbook.store.layout import CELL_KEY, ROW, ColumnFamily
from drillbook.store.versions import get_latest_cells


def get(cells: DataFrame, table: str, row_key: str) -> DataFrame:
    """Return the latest version of each cell in a row."""
    return get_latest_cells(
        cells.filter((F.col("store_table") == table) & (F.col("row_key") == row_key))
    )


def scan(
    cells: DataFrame, family: ColumnFamily, start: str, stop: str | None = None
) -> DataFrame:
    """Return a column family's latest cells for row keys from ``start`` (inclusive) to ``stop`` (exclusive)."""
    matching_cells = cells.filter(family.holds() & (F.col("row_key") >= start))
    return get_latest_cells(
        matching_cells.filter(F.col("row_key") < stop) if stop else matching_cells
    )


def serve_gets(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the latest cells of each row requested by a 'get', with the row's request count."""
    gets = requests.filter(F.col("op") == "get")
    read_counts = broadcast_if_small(
        gets.groupBy(*ROW).agg(F.count("*").alias("n_reads")), source=gets
    )
    return get_latest_cells(
        lookup_join(cells, read_counts, ROW), F.max("n_reads").alias("n_reads")
    ).drop("version_ts")


def serve_scans(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """For each 'scan', return the in-range rows that have its column family, with its column's latest value.

    A range join on ``start <= key < stop`` would compare every request with every key. Instead, stored
    keys are numbered in byte order and each range is exploded into key numbers, so the cost is
    proportional to the output. Cells are filtered to the requested families and columns when scanned.
    """
    family_key = ["store_table", "col_family"]
    scans = requests.filter((F.col("op") == "scan") & F.col("col_family").isNotNull())
    # A missing stop key sorts after all keys in its column family.
    is_open = F.coalesce(F.col("stop_key") == "", F.lit(True))
    scans = scans.withColumns(
        {"is_open": is_open, "stop_key": F.coalesce("stop_key", F.lit(""))}
    )

    requested_columns = broadcast_if_small(
        materialize(scans.select(*family_key, "qualifier").distinct())
    )
    key_index = (
        lookup_join(cells, requested_columns, family_key, "left_semi")
        .select(
            *family_key,
            F.lit(False).alias("is_open"),
            "row_key",
            F.lit(1).alias("is_stored")
        )
        .union(scans.select(*family_key, F.lit(False), "row_key", F.lit(0)))
        .union(scans.select(*family_key, "is_open", "stop_key", F.lit(0)))
        .groupBy(*family_key, "is_open", "row_key")
        .agg(F.max("is_stored").alias("is_stored"))
    )
    key_index = running_sum(
        key_index, family_key, ["is_open", "row_key"], F.col("is_stored"), "key_no"
    )
    key_index = broadcast_if_small(
        key_index.withColumn("key_no", F.col("key_no") - F.col("is_stored"))
    )

    starts = key_index.filter(~F.col("is_open")).select(
        *family_key, "row_key", F.col("key_no").alias("start_no")
    )
    stops = key_index.select(
        *family_key,
        "is_open",
        F.col("row_key").alias("stop_key"),
        F.col("key_no").alias("stop_no")
    )
    ranges = lookup_join(
        lookup_join(scans, starts, [*family_key, "row_key"]),
        stops,
        [*family_key, "is_open", "stop_key"],
    )
    ranges = ranges.select("read_id", *family_key, "qualifier", "start_no", "stop_no")

    stored_keys = key_index.filter("is_stored = 1").select(
        "key_no", *family_key, "row_key"
    )
    key_numbers = explode_range(
        ranges, F.col("start_no"), F.col("stop_no") - 1, "key_no"
    )
    matched_rows = lookup_join(key_numbers, stored_keys, ["key_no", *family_key])
    latest_cells = get_latest_cells(
        lookup_join(cells, requested_columns, requested_columns.columns, "left_semi")
    )
    return lookup_join(matched_rows, latest_cells, CELL_KEY, "left").select(
        "read_id", "row_key", "cell_value"
    )


def serve_gets_as_of(
    cells: DataFrame, requests: DataFrame, column: ColumnFamily
) -> DataFrame:
    """For each 'get' on the table containing ``column``, return that column's version as of the request time."""
    gets = requests.filter(
        (F.col("op") == "get") & (F.col("store_table") == column.table)
    )
    events = (
        cells.filter(column.holds())
        .select("row_key", F.col("version_ts").alias("read_at"), "cell_value")
        .unionByName(gets.select("row_key", "read_at"), allowMissingColumns=True)
        .groupBy("row_key", "read_at")
        .agg(F.max("cell_value").alias("cell_value"))
    )
    version = F.when(
        F.col("cell_value").isNotNull(),
        F.struct(F.col("read_at").alias("version_ts"), "cell_value"),
    )
    timeline = forward_fill(events, ["row_key"], ["read_at"], version, "shown")
    return lookup_join(gets, timeline, ["row_key", "read_at"]).select(
        "read_id", "row_key", "shown.*"
    )


class Field(NamedTuple):
    """A field of a typed record: its column qualifier and, for non-string values, a parser."""

    qualifier: str
    parse: Callable[[Column], Column] | None = None


def read_typed_records(
    cells: DataFrame, family: ColumnFamily, fields: Mapping[str, Field]
) -> DataFrame:
    """Pivot a column family's latest cells into one record per row key. Missing or unparsable fields are null."""
    raw_columns = [
        F.max_by(
            "cell_value",
            F.when(F.col("qualifier") == field.qualifier, F.col("version_ts")),
        ).alias(name)
        for name, field in fields.items()
    ]
    parsed_columns = {
        name: field.parse(F.col(name)) for name, field in fields.items() if field.parse
    }
    return (
        cells.filter(family.holds())
        .groupBy("row_key")
        .agg(*raw_columns)
        .withColumns(parsed_columns)
    )
