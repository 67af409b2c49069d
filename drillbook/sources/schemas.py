"""Input schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


QUESTIONS = _build_schema(
    question_id=LongType(),
    points=ArrayType(LongType()),
    exam_year=IntegerType(),
    area=IntegerType(),
    subject=IntegerType(),
)

LEGACY_QUESTIONS = _build_schema(
    question_id=DoubleType(),
    points=ArrayType(DoubleType()),
    points_name=ArrayType(StringType()),
    subject=DoubleType(),
    exam_year=DoubleType(),
    area=DoubleType(),
)

LINES = _build_schema(
    line=StringType(), saved_at=TimestampNTZType(), exported_on=DateType()
)

# Date-partitioned text files, where the date comes from the partition folder name.
TEXT_LINES = _build_schema(line=StringType(), exported_on=DateType())

CELLS = _build_schema(
    store_table=StringType(),
    row_key=StringType(),
    col_family=StringType(),
    qualifier=StringType(),
    cell_value=StringType(),
    version_ts=TimestampNTZType(),
)

MUTATIONS = _build_schema(
    mutation_id=LongType(),
    store_table=StringType(),
    row_key=StringType(),
    op=StringType(),
    cells=ArrayType(
        _build_schema(
            col_family=StringType(), qualifier=StringType(), cell_value=StringType()
        )
    ),
    version_ts=TimestampNTZType(),
)

READS = _build_schema(
    read_id=LongType(),
    store_table=StringType(),
    op=StringType(),
    row_key=StringType(),
    stop_key=StringType(),
    col_family=StringType(),
    qualifier=StringType(),
    read_at=TimestampNTZType(),
)

BY_TABLE = {
    "questions": QUESTIONS,
    "legacy_questions": LEGACY_QUESTIONS,
    "finish_lines": LINES,
    "wrong_lines": LINES,
    "collect_lines": LINES,
    "store_cells": CELLS,
    "store_mutations": MUTATIONS,
    "store_reads": READS,
}

# Records are still usable without these columns, so they may be null throughout an input.
_OPTIONAL_COLUMNS = [
    (LEGACY_QUESTIONS, "points_name"),
    (LEGACY_QUESTIONS, "subject"),
    (LINES, "saved_at"),
    (MUTATIONS, "cells"),
]


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _is_compatible_type(actual: DataType | None, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    is_widened = (actual, expected) == (IntegerType(), LongType())
    return is_widened or (
        actual is not None and actual.simpleString() == expected.simpleString()
    )


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` unless ``actual`` has every expected column with a compatible type.

    Extra columns are allowed, as are 32-bit integers in place of 64-bit ones.
    """
    actual_types = {field.name: field.dataType for field in actual}
    type_names = {
        name: data_type.simpleString() for name, data_type in actual_types.items()
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {type_names.get(field.name, 'missing')}"
        for field in expected
        if not _is_compatible_type(actual_types.get(field.name), field.dataType)
    ]
    if errors:
        raise SchemaMismatch(f"{source}: {'; '.join(errors)}")


def require_values(df: DataFrame, schema: StructType, source: str) -> None:
    """Raise ``SchemaMismatch`` if ``df`` is non-empty and a required column is entirely null."""
    required_columns = [
        name for name in schema.names if (schema, name) not in _OPTIONAL_COLUMNS
    ]
    # One complete row is enough to pass and is usually found early, which avoids a full scan.
    if df.dropna(subset=required_columns).isEmpty():
        n_rows, *counts = df.agg(F.count("*"), *map(F.count, required_columns)).first()
        if missing := [
            name
            for name, count in zip(required_columns, counts)
            if n_rows and not count
        ]:
            raise SchemaMismatch(
                f"{source}: no record has a readable value for {', '.join(missing)}"
            )
