"""Readers for the question collections, the list exports and the store's tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from drillbook.functions.rates import CATEGORIES
from drillbook.operators.joins import ensure_parallelism
from drillbook.sources import folders, schemas
from drillbook.sources.tables import find_tables

log = logging.getLogger(__name__)

# Identifies a line by its position in the export. Unlike a generated ID, this is stable across task retries.
LINE_ID = ["file_id", "line_no"]

_LINE_SCHEMA = StructType([schemas.LINES["line"]])
_TYPED_FORMATS = ("parquet", "orc")
_PARSED_FORMATS = ("json", "csv")
_CORRUPT_RECORD_FIELD = StructField("_corrupt_record", StringType())


@dataclass(frozen=True)
class Source:
    """An input source: a path and file format, or an installed connector with its options.

    ``columns`` maps declared column names to source column names where they differ, e.g.
    ``{"question_id": "_id"}``.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the columns declared in ``schema``."""
        source_schema = self._as_stored(schema)
        df = spark.read.load(self.path, self.format, source_schema, **self.options)
        return df.select(source_schema.names).toDF(*schema.names)

    def read_checked(
        self, spark: SparkSession, schema: StructType, keep_unreadable: bool = False
    ) -> DataFrame:
        """Like ``read``, but fail fast on a missing column, which would otherwise read as nulls.

        For schemaless formats, a column is missing if no record has a readable value for it. For JSON and CSV,
        ``keep_unreadable`` adds a column with the raw text of each corrupt record. The path may also
        point to a table written by another job, or to a folder of such tables.
        """
        if table_dfs := (
            [table.read() for table in find_tables(spark, self.path)]
            if self.path
            else []
        ):
            for df in table_dfs:
                schemas.require_columns(df.schema, schema, self.path)
            return reduce(
                DataFrame.union, (df.select(schema.names) for df in table_dfs)
            )
        if self.format in _TYPED_FORMATS:
            actual_schema = spark.read.load(
                self.path, self.format, **self.options
            ).schema
            schemas.require_columns(actual_schema, self._as_stored(schema), self.path)
        elif self.format != "text":
            schemas.require_values(
                self.read(spark, schema), schema, self.path or self.format
            )
        keep_corrupt_records = keep_unreadable and self.format in _PARSED_FORMATS
        return self.read(
            spark,
            (
                StructType([*schema, _CORRUPT_RECORD_FIELD])
                if keep_corrupt_records
                else schema
            ),
        )

    def _as_stored(self, schema: StructType) -> StructType:
        return StructType(
            [
                StructField(self.columns.get(column.name, column.name), column.dataType)
                for column in schema
            ]
        )


@dataclass(frozen=True)
class ListFolders:
    """The folders, or globs, that contain the files of the three lists.

    Text files contain only the lines. Files of any other ``format`` follow ``schemas.LINES``.
    """

    finish: str
    wrong: str
    collect: str
    format: str = "text"

    @classmethod
    def under(cls, root: str, format: str = "text") -> "ListFolders":
        """Build the list folders from the root of a table partitioned by category."""
        return cls(*(f"{root}/category={category}" for category in CATEGORIES), format)

    def paths(self) -> list[str]:
        """Return the paths of the three lists."""
        return [getattr(self, name) for name in CATEGORIES]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all files into the columns ``category`` and ``line``."""
        dfs = {
            name: Source(getattr(self, name), self.format).read_checked(
                spark, _LINE_SCHEMA
            )
            for name in CATEGORIES
        }
        return ensure_parallelism(union_by_category(dfs))

    def read_whole(self, spark: SparkSession, category: str) -> DataFrame:
        """Read one list with all the columns available in its format."""
        schema = _LINE_SCHEMA if self.format == "text" else schemas.LINES
        return Source(getattr(self, category), self.format).read_checked(spark, schema)

    def read_since(
        self, spark: SparkSession, modified_after: datetime | None
    ) -> DataFrame:
        """Like ``read``, but limited to files newer than ``modified_after`` (UTC), if given."""
        options = (
            {"modifiedAfter": f"{modified_after:%Y-%m-%dT%H:%M:%S}", "timeZone": "UTC"}
            if modified_after
            else {}
        )
        dfs = {
            name: Source(getattr(self, name), self.format, options).read(
                spark, _LINE_SCHEMA
            )
            for name in CATEGORIES
        }
        return union_by_category(dfs)

    def days(self, spark: SparkSession) -> list[tuple[str, str]]:
        """The category and date of every daily folder, ``exported_on=<date>``."""
        partition_paths = {
            name: folders.glob_paths(spark, f"{getattr(self, name)}/exported_on=*")
            for name in CATEGORIES
        }
        return [
            (name, path.rpartition("=")[2])
            for name, paths in partition_paths.items()
            for path in paths
        ]

    def read_days(
        self, spark: SparkSession, partitions: Sequence[tuple[str, str]]
    ) -> DataFrame:
        """Read the given daily ``partitions``, with ``category`` and ``exported_on``, without listing other folders."""

        def read_category(name: str) -> DataFrame:
            root = getattr(self, name)
            paths = [
                f"{root}/exported_on={day}"
                for category, day in partitions
                if category == name
            ]
            if not paths:
                return spark.createDataFrame([], self.daily_schema()).limit(0)
            return spark.read.load(
                paths, self.format, self.daily_schema(), basePath=root
            )

        return union_by_category({name: read_category(name) for name in CATEGORIES})

    def daily_schema(self) -> StructType:
        """Return the schema of date-partitioned files in this format."""
        return schemas.TEXT_LINES if self.format == "text" else schemas.LINES


def union_by_category(dfs_by_category: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, tagging each row with its ``category``."""
    tagged_dfs = [
        df.select(F.lit(category).alias("category"), "*")
        for category, df in dfs_by_category.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Log the schema of ``df`` and register it as the temporary view ``name``."""
    log.info("View %s has the schema %s", name, df.schema.simpleString())
    df.createOrReplaceTempView(name)
    return df


@dataclass(frozen=True)
class Dataset:
    """A folder that contains the product's tables as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def source(self, table: str) -> Source:
        """Return the ``Source`` for a table."""
        return Source(f"{self.folder}/{table}.parquet")

    def lists(self) -> ListFolders:
        """Return the locations of the three lists."""
        return ListFolders(
            *(self.source(f"{category}_lines").path for category in CATEGORIES),
            "parquet",
        )

    def questions(self) -> DataFrame:
        """Read the current question documents."""
        return self._read("questions")

    def legacy_questions(self) -> DataFrame:
        """Read the legacy question documents, whose numeric fields are all doubles."""
        return self._read("legacy_questions")

    def stored_lines(self, *categories: str) -> DataFrame:
        """Read the lines of the given lists (all three by default) with their ``category``."""
        return self._read_lists(categories, "*")

    def lines(self, *categories: str) -> DataFrame:
        """Return ``stored_lines``, partitioned so that parsing uses all cores."""
        return ensure_parallelism(self.stored_lines(*categories))

    def numbered_lines(self, *categories: str) -> DataFrame:
        """Return ``lines`` with the ``LINE_ID`` columns, which distinguish duplicate lines."""
        line_id_exprs = [
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.row_index AS line_no",
        ]
        return ensure_parallelism(self._read_lists(categories, "*", *line_id_exprs))

    def cells(self) -> DataFrame:
        """Read all stored versions of every cell."""
        return self._read("store_cells")

    def mutations(self) -> DataFrame:
        """Read the puts and row deletes that the store has not applied yet."""
        return self._read("store_mutations")

    def reads(self) -> DataFrame:
        """Read the log of lookups and scans."""
        return self._read("store_reads")

    def _read(self, table: str) -> DataFrame:
        return self.source(table).read(self.spark, schemas.BY_TABLE[table])

    def _read_lists(self, categories: Sequence[str], *columns: str) -> DataFrame:
        names = categories or CATEGORIES
        return union_by_category(
            {name: self._read(f"{name}_lines").selectExpr(*columns) for name in names}
        )
