"""File utilities that work on any Hadoop file system configured for the cluster."""

import hashlib
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so it resolves the same way on any node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, glob = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or [])


def get_last_modified(spark: SparkSession, pattern: str) -> datetime | None:
    """Return the latest modification time of the files that match a glob, or None if there are none."""
    fs, glob = _resolve(spark, pattern)
    mtimes = [status.getModificationTime() for status in fs.globStatus(glob) or []]
    return datetime.fromtimestamp(max(mtimes) // 1000, timezone.utc) if mtimes else None


def run_id(
    spark: SparkSession, inputs: Sequence[str | None], output: str, *settings: object
) -> str:
    """Compute a run ID by hashing the settings and each input file's path, size and modification time.

    Tables written under ``output`` are excluded, since the run itself modifies them.
    """
    if not all(inputs):
        raise ValueError(
            "A run needs an id of its own if one of its inputs is not made of files."
        )

    def is_output_table(path: str) -> bool:
        commit_paths = glob_paths(spark, f"{path}/commit=*") or glob_paths(
            spark, f"{path}/*/commit=*"
        )
        return bool(commit_paths) and f"{qualify_path(spark, path)}/".startswith(
            f"{qualify_path(spark, output)}/"
        )

    fingerprint = None
    if external_paths := [path for path in inputs if not is_output_table(path)]:
        files_df = spark.read.load(
            external_paths, "binaryFile", recursiveFileLookup=True
        )
        (fingerprint,) = files_df.agg(
            F.sum(
                F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
            )
        ).first()
    return hashlib.sha256(repr((fingerprint, *settings)).encode()).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
