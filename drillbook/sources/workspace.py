"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from drillbook.sources import folders


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="drillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's subfolder of the shared folder."""
    app_folder = f"drillbook-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark)}/{app_folder}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the folder for a job's tables: ``output`` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back with ``spark``, which defaults to their own session.

    This truncates the lineage in a way that survives executor loss, and it gives the optimizer an
    actual size instead of an estimate when it decides what to broadcast.
    """
    spark = spark or rows.sparkSession
    return _written(spark, rows, new_scratch_path(spark, "step"))


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the result of an earlier successful attempt from ``folder``, or run ``compute`` and save it there.

    Each attempt writes to its own subfolder, and incomplete attempts are ignored.
    """
    if markers := folders.glob_paths(spark, f"{folder}/attempt-*/_SUCCESS"):
        return spark.read.parquet(markers[0].rpartition("/")[0])
    return _written(spark, compute(), f"{folder}/attempt-{uuid.uuid4().hex}")


def _written(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
