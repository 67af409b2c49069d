"""The store's key columns, tables and column families."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ROW = ["store_table", "row_key"]
COLUMN = ["col_family", "qualifier"]
CELL = [*ROW, *COLUMN]

# The CELL columns reordered for grouping. Spark sorts fastest when the leading column has high cardinality.
CELL_KEY = ["row_key", "qualifier", "col_family", "store_table"]

MAX_VERSIONS = 10


class ColumnFamily(NamedTuple):
    """A column family of a store table, with its qualifier if it has only one."""

    table: str
    name: str
    qualifier: str | None = None

    def holds(self) -> Column:
        """Return a predicate that matches cells in this family, and with its qualifier if set."""
        in_family = (F.col("store_table") == self.table) & (
            F.col("col_family") == self.name
        )
        return (
            in_family & (F.col("qualifier") == self.qualifier)
            if self.qualifier
            else in_family
        )

    def cell(
        self, row_key: Column, value: Column, qualifier: Column | None = None
    ) -> list[Column]:
        """Build the column expressions for a new cell in this family."""
        return [
            row_key.cast("string").alias("row_key"),
            F.lit(self.name).alias("col_family"),
            F.lit(self.qualifier or qualifier).alias("qualifier"),
            value.alias("cell_value"),
        ]


# Table, family and qualifier names that the product's clients read.
WEAK_POINTS = ColumnFamily("grasp", "base_info")
QUESTION_INDEX = ColumnFamily("point_question", "question_info", "questions")
POINT_INDEX = ColumnFamily("subject_point", "point_info", "points")
ACCURACY = ColumnFamily("accuracy", "accuracy_result")
