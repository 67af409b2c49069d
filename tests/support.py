"""Helpers for building small test datasets and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drillbook.plans.registry import load_sql_statement
from drillbook.sources import folders, schemas

NOON = datetime(2024, 3, 4, 12)


def question(question_id, points=(1, 2, 3), exam_year=2020, area=-9, subject=1):
    return question_id, points and list(points), exam_year, area, subject


def legacy(
    question_id, points=(1, 2, 3), exam_year=2020, area=-9, subject=1, names=None
):
    return question_id, points and list(points), names, subject, exam_year, area


def line(user_id, question_ids, saved_at=NOON, exported_on=None):
    return raw_line(
        f"{user_id}_0_{','.join(map(str, question_ids))}", saved_at, exported_on
    )


def raw_line(text, saved_at=NOON, exported_on: date | None = None):
    return text, saved_at, exported_on or (saved_at or NOON).date()


def arrow_table(records, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )


def make_df(spark, records, schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(records, struct_type), struct_type)


def write_dataset(data_dir: Path, **tables) -> str:
    for name, schema in schemas.BY_TABLE.items():
        pq.write_table(
            arrow_table(tables.pop(name, []), schema), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def sql(data_dir: str, statement: str, *dependencies: str) -> pa.Table:
    """Run SQL on a dataset in DuckDB, exposing the SQL definitions named in ``dependencies`` as tables."""
    with duckdb.connect() as connection:
        for name in schemas.BY_TABLE:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name in dependencies:
            connection.execute(f"CREATE TABLE {name} AS {load_sql_statement(name)}")
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named query's SQL definition and return the result."""
    return sql(data_dir, load_sql_statement(name))


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last and floating-point columns as the final sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(rows(actual), rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-12) if both_floats else left == right


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_last_shuffle_rows(df: DataFrame) -> int:
    """Run the query and return the number of rows written by its last shuffle."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while node.nodeName() != "Exchange":
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("shuffleRecordsWritten").value()


@contextmanager
def stopping_at(table: str, after_commit: bool = False):
    """Inject a failure just before or after files written to ``table`` are committed, and expect the job to raise."""
    write_text = folders.write_text

    def fail_on_commit(spark, path, text):
        should_fail = f"/{table}/commit=" in path and path.endswith("_COMMITTED")
        if after_commit or not should_fail:
            write_text(spark, path, text)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(folders, "write_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
