"""Output tables with atomic commits and idempotent labeled writes.

Every write goes to a new subfolder ``commit=<number>.<kind>.<label>.<attempt>`` and is visible only once
its commit marker exists. Nothing is renamed, overwritten or deleted, so this is also safe on object
stores. A table supports only one writer at a time.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.operators.ranking import max_row_per_key
from drillbook.session import parallelism
from drillbook.sources import folders
from drillbook.sources.workspace import resolve_output_folder

_COMMIT_COLUMN = "commit"
_DELETED_COLUMN = "_deleted"
_BUCKET_COLUMN = "key_bucket"
_COMMIT_MARKER = "_COMMITTED"
_METADATA_FILE = "_table.json"


class Commit(NamedTuple):
    """A completed write: a ``full`` commit replaces all earlier data, and a ``delta`` adds to it.

    A ``part`` commit replaces only the buckets for which it has rows.
    """

    number: int
    kind: str
    label: str
    folder: str

    @classmethod
    def at(cls, folder: str) -> "Commit":
        """Parse a commit from its folder name."""
        number, kind, label, _ = folder.rpartition("=")[2].split(".")
        return cls(int(number), kind, label, folder)


@dataclass(frozen=True)
class Table:
    """A table that supports full overwrites and appends.

    A write may have a label, such as its batch ID. A second write with the same label
    is skipped, which makes job restarts idempotent. The ``partition_by`` columns must not be null.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = folders.glob_paths(
            self.spark, f"{self.path}/{_COMMIT_COLUMN}=*/{_COMMIT_MARKER}"
        )
        return [
            Commit.at(marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
        ]

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(commit.label == label for commit in self.commits())

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self.commits())

    def superseded(self) -> list[str]:
        """List the obsolete commit folders that a retention policy can expire."""
        return [commit.folder for commit in self.commits()[: -len(self._live())]]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live()).drop(_COMMIT_COLUMN)

    def replace(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with ``rows``, unless a live commit has this label, and return the committed rows."""
        return self._write(rows, "full", label)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append ``rows`` and return the committed rows."""
        return self._write(rows, "delta", label)

    def _live(self) -> list[Commit]:
        commits = self.commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
        return commits[start:]

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9_-]*", label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        commits = self._live() if kind == "full" else self.commits()
        committed = [commit for commit in commits if label and commit.label == label]
        if not committed:
            number = commits[-1].number + 1 if commits else 0
            folder = f"{self.path}/{_COMMIT_COLUMN}={number:010d}.{kind}.{label}.{uuid.uuid4().hex[:8]}"
            rows.write.save(folder, self.format, partitionBy=list(self.partition_by))
            folders.write_text(
                self.spark, f"{folder}/{_METADATA_FILE}", self._describe(rows.schema)
            )
            folders.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")
            committed = [Commit.at(folder)]
        return self._scan(committed).drop(
            _COMMIT_COLUMN, _DELETED_COLUMN, _BUCKET_COLUMN
        )

    def _describe(self, schema: StructType) -> str:
        layout = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in ("spark", "path")
        }
        return json.dumps({"layout": layout, "schema": schema.jsonValue()})

    def _scan(
        self, commits: Sequence[Commit], subfolders: Sequence[str] = ()
    ) -> DataFrame:
        schema = StructType.fromJson(_read_metadata(self, commits)["schema"]).add(
            _COMMIT_COLUMN, StringType()
        )
        paths = list(subfolders) or [commit.folder for commit in commits]
        rows = self.spark.read.load(
            paths, self.format, schema, basePath=self.path
        ).select(*schema.names)
        # Spark writes empty strings and nulls to the same default partition, and reads both back as null.
        return rows.fillna("", list(self.partition_by))


@dataclass(frozen=True, kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key that supports upserts and deletes.

    A merge writes only the changed rows. A read keeps, per key, the row with the highest
    ``precedence`` values, breaking ties by latest commit. After ``max_deltas`` merges the table is
    compacted to keep reads cheap.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    max_deltas: int = 16

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which holds some or all key columns."""
        return self._current(self._scan(self._live()), matching)

    def _current(self, rows: DataFrame, matching: DataFrame | None = None) -> DataFrame:
        data_columns = [
            name
            for name in rows.columns
            if name not in (_COMMIT_COLUMN, _DELETED_COLUMN, _BUCKET_COLUMN)
        ]
        if matching is not None:
            lookup_keys = broadcast_if_small(matching.distinct(), source=matching)
            if set(matching.columns) == set(self.keys):
                # A full key has about one row per commit, so the deduplication below can reuse the join's shuffle.
                rows = rows.join(lookup_keys, matching.columns, "left_semi")
            else:
                rows = lookup_join(rows, lookup_keys, matching.columns, "left_semi")
        if _DELETED_COLUMN in rows.columns:
            order_by = [*self.precedence, _COMMIT_COLUMN, ~F.col(_DELETED_COLUMN)]
            rows = max_row_per_key(
                rows.fillna({_DELETED_COLUMN: False}), self.keys, order_by
            ).filter(~F.col(_DELETED_COLUMN))
        return rows.select(*data_columns)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert ``rows``."""
        return self.merge(rows, label)

    def merge(
        self, rows: DataFrame, label: str = "", delete_if: Column | str | None = None
    ) -> DataFrame:
        """Upsert ``rows``, treating those that match ``delete_if`` as deletes of their key.

        ``delete_if`` is a condition or the name of a boolean column, which is not stored as a data column.
        If one merge both deletes and upserts a key, the upsert takes precedence. Returns the committed rows.
        """
        if len(self._live()) > self.max_deltas and not (label and self.has(label)):
            self._compact()
        if isinstance(delete_if, str):
            changes = rows.withColumnRenamed(delete_if, _DELETED_COLUMN)
        else:
            changes = rows.withColumn(
                _DELETED_COLUMN, F.lit(False) if delete_if is None else delete_if
            )
        return self._write(changes, "delta", label)

    def _compact(self) -> None:
        self.replace(self.read())


@dataclass(frozen=True, kw_only=True)
class BucketedTable(KeyedTable):
    """A keyed table for a long history that is updated in small batches.

    Rows are hash-partitioned into bucket folders by the key column ``bucket_by`` and sorted by it. A key
    lookup scans only the matching buckets and skips pages outside the key range. Each bucket is compacted
    only after it has received ``max_deltas`` merges. For a new table, ``n_buckets`` defaults to the number of
    shuffle partitions.
    """

    bucket_by: str
    n_buckets: int | None = None

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching``, which must have the ``bucket_by`` column."""
        live_buckets = self._live_buckets()
        if matching is None:
            return self._current(self._scan_buckets(live_buckets))
        key_ranges = matching.dropna(subset=self.bucket_by).groupBy(
            self._as_written()._bucket()
        )
        key_ranges = key_ranges.agg(
            F.min(self.bucket_by), F.max(self.bucket_by)
        ).collect()
        bounds = [bound for _, *bucket_bounds in key_ranges for bound in bucket_bounds]
        in_range = F.col(self.bucket_by).between(
            F.lit(min(bounds, default=None)), F.lit(max(bounds, default=None))
        )
        pruned_df = self._scan_buckets(
            {
                bucket: live_buckets[bucket]
                for bucket, _, _ in key_ranges
                if bucket in live_buckets
            }
        )
        return self._current(pruned_df.filter(in_range), matching)

    def superseded(self) -> list[str]:
        """List the obsolete bucket folders that a retention policy can expire."""
        live_folders = {
            folder for paths in self._live_buckets().values() for folder in paths
        }
        return [
            folder
            for _, _, folder in self._bucket_folders(self.commits())
            if folder not in live_folders
        ]

    def _as_written(self) -> "BucketedTable":
        commits = self.commits()
        n_buckets = (
            _read_metadata(self, commits)["layout"]["n_buckets"]
            if commits
            else self.n_buckets
        )
        return replace(
            self,
            n_buckets=n_buckets or parallelism(self.spark),
            partition_by=[_BUCKET_COLUMN],
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.bucket_by).cast("string")), self.n_buckets)

    def _bucket_folders(
        self, commits: Sequence[Commit]
    ) -> list[tuple[Commit, int, str]]:
        committed = {commit.folder: commit for commit in commits}
        bucket_paths = folders.glob_paths(
            self.spark, f"{self.path}/{_COMMIT_COLUMN}=*/{_BUCKET_COLUMN}=*"
        )
        parsed_paths = (
            (*folder.rsplit(f"/{_BUCKET_COLUMN}=", 1), folder)
            for folder in bucket_paths
        )
        return [
            (committed[parent], int(bucket), folder)
            for parent, bucket, folder in parsed_paths
            if parent in committed
        ]

    def _live_buckets(self) -> dict[int, list[str]]:
        live_buckets = defaultdict(list)
        for commit, bucket, folder in self._bucket_folders(self._live()):
            live_buckets[bucket] = (
                [*live_buckets[bucket], folder] if commit.kind == "delta" else [folder]
            )
        return live_buckets

    def _scan_buckets(self, buckets: dict[int, list[str]]) -> DataFrame:
        subfolders = [folder for paths in buckets.values() for folder in paths]
        return self._scan(self.commits()[-1:], subfolders).filter(
            F.lit(bool(subfolders))
        )

    def _write(self, rows: DataFrame, kind: str, label: str) -> DataFrame:
        table = self._as_written()
        bucketed_df = rows.withColumn(_BUCKET_COLUMN, table._bucket()).hint(
            "rebalance", _BUCKET_COLUMN
        )
        return Table._write(
            table,
            bucketed_df.sortWithinPartitions(_BUCKET_COLUMN, self.bucket_by),
            kind,
            label,
        )

    def _compact(self) -> None:
        if to_compact := {
            bucket: paths
            for bucket, paths in self._live_buckets().items()
            if len(paths) > self.max_deltas
        }:
            self._write(
                self._current(self._scan_buckets(to_compact)).withColumn(
                    _DELETED_COLUMN, F.lit(False)
                ),
                "part",
                "",
            )


def _read_metadata(table: Table, commits: Sequence[Commit]) -> dict:
    if not commits:
        raise FileNotFoundError(f"No finished write in {table.path}")
    return json.loads(
        folders.read_text(table.spark, f"{commits[-1].folder}/{_METADATA_FILE}")
    )


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the existing table at ``path``, loading its format, partitioning and keys from its metadata."""
    table = Table(spark, path)
    layout = _read_metadata(table, table.commits())["layout"]
    table_class = (
        BucketedTable
        if "bucket_by" in layout
        else KeyedTable if "keys" in layout else Table
    )
    return table_class(spark, path, **layout)


def find_tables(spark: SparkSession, path: str) -> list[Table]:
    """Return the table at ``path`` if there is one, otherwise the tables in its immediate subfolders."""
    if Table(spark, path).exists():
        return [open_table(spark, path)]
    markers = folders.glob_paths(spark, f"{path}/*/{_COMMIT_COLUMN}=*/{_COMMIT_MARKER}")
    return [
        open_table(spark, folder)
        for folder in sorted({marker.rsplit("/", 2)[0] for marker in markers})
    ]


def publish(
    rows: DataFrame, output: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table ``<output>/<name>`` with ``rows`` and return the committed rows."""
    spark = rows.sparkSession
    return Table(
        spark, f"{resolve_output_folder(spark, output)}/{name}", partition_by
    ).replace(rows)
