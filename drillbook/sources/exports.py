"""Export archived tables in their original file layout, for downstream consumers or backfills."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.functions.rates import CATEGORIES
from drillbook.sources import folders
from drillbook.sources.readers import ListFolders

# Parsing rows costs far more than reading them, so keep row groups small to split a file across tasks.
_ROW_GROUP_BYTES = 4 * 2**20


def create_list_folders(spark: SparkSession, root: str, format: str) -> ListFolders:
    """Create the three list folders under ``root``, so that even an empty list has a folder."""
    list_folders = ListFolders.under(root, format)
    for category in CATEGORIES:
        folders.make_dirs(spark, getattr(list_folders, category))
    return list_folders


def write_text_lists(lines: DataFrame, root: str) -> ListFolders:
    """Write lines as text files partitioned by category. ``root`` must not exist yet."""
    lines.select("category", "line").write.partitionBy("category").text(root)
    return create_list_folders(lines.sparkSession, root, "text")


def backfill(
    df: DataFrame,
    order_by: Column,
    landing_path: str,
    job: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
    n_batches: int = 3,
) -> DataFrame:
    """Append ``df`` to ``landing_path`` in batches, run ``job`` after each, and return its last result.

    Batches cover equal, ascending ranges of the integer column ``order_by``. Rows with the same value
    always land in the same batch, so ordering by date writes complete days.
    """
    # Fails if the folder was already backfilled, since a second backfill would double-count every row.
    folders.write_text(df.sparkSession, f"{landing_path}/_BACKFILL", "")
    low, high = (
        bound or 0 for bound in df.agg(F.min(order_by), F.max(order_by)).first()
    )
    stride = (high - low) // n_batches + 1
    for start in range(low, high + 1, stride):
        batch_df = df.filter(order_by.between(start, min(start + stride - 1, high)))
        if len(partition_by) > 1:
            # Rebalance so that every task does not write a small file to each of the many partitions.
            batch_df = batch_df.hint("rebalance", *partition_by)
        batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            landing_path, "append", list(partition_by)
        )
        result = job()
    return result
