"""Manifest-tracked folders of binary files, read and written directly by Spark tasks.

Each task attempt writes to unique file names, and only files listed in the folder's manifest are valid.
The manifest is committed like any other table, so output from failed or speculative attempts is never read,
and an interrupted job can be rerun on the same folder. Paths are resolved as in Spark. They must be
accessible to all executors and on a file system that PyArrow supports.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.sources import folders
from drillbook.sources.tables import Table

_MANIFEST_SCHEMA = "name string, task long, number long, n_rows long, size long"

FileWriter = Callable[
    [pa.NativeFile, pa.RecordBatch, Iterator[pa.RecordBatch]], tuple[int, int]
]


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(), re.sub("^file:/*", "/", path)
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, file_path = _resolve_filesystem(path)
    return file_system.open_input_file(file_path)


def _get_manifest_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/manifest")


def require_unwritten(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder already has a committed manifest."""
    if _get_manifest_table(spark, folder).exists():
        raise FileExistsError(f"A finished set of files already exists in {folder}.")


def write_files(
    df: DataFrame,
    folder: str,
    suffix: str,
    split_batches: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    write_file: FileWriter,
) -> None:
    """Write each partition to files in small batches from ``split_batches``. Raise if a manifest already exists.

    ``write_file`` writes the first batch and any number of subsequent batches to a single file. It returns
    the file's row count and its size in a writer-defined unit.
    """
    # Qualify the path on the driver, since tasks would treat a path without a scheme as local.
    folder = folders.qualify_path(df.sparkSession, folder)
    require_unwritten(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _resolve_filesystem(folder)
        partition_id = TaskContext.get().partitionId()
        pending_batches = split_batches(batches)
        for file_idx, first_batch in enumerate(pending_batches):
            name = f"part-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex}{suffix}"
            file_system.create_dir(root)
            with file_system.open_output_stream(
                f"{root}/{name}", compression=None, buffer_size=2**20
            ) as stream:
                n_rows, size = write_file(stream, first_batch, pending_batches)
            entry = {
                "name": name,
                "task": partition_id,
                "number": file_idx,
                "n_rows": n_rows,
                "size": size,
            }
            yield pa.RecordBatch.from_pylist([entry])

    _get_manifest_table(df.sparkSession, folder).replace(
        df.mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add each file's ``path``. ``task`` and ``number`` define the file order.

    Raises if the job writing the folder has not finished.
    """
    folder = folders.qualify_path(spark, folder)
    return (
        _get_manifest_table(spark, folder)
        .read()
        .withColumn("path", F.concat(F.lit(f"{folder}/"), "name"))
    )
