"""A current-state replica of the store, maintained from its change stream of puts and deletes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.operators.joins import lookup_join
from drillbook.sources import schemas
from drillbook.sources.tables import BucketedTable
from drillbook.store import mutations, versions
from drillbook.store.layout import CELL_KEY, ROW
from drillbook.streaming import runtime


def mirror(
    spark: SparkSession, snapshot: DataFrame, landing_dir: str, output: str
) -> DataFrame:
    """Update and return ``<output>/cells``, the latest visible version of each cell.

    The replica is initialized from ``snapshot``. Conflicts are resolved by version, not arrival order:
    tombstones are persisted in ``<output>/row_deletes`` and also mask older puts that arrive late.
    """
    bucketed_table = partial(BucketedTable, spark, bucket_by="row_key")
    cells = bucketed_table(
        f"{output}/cells", keys=CELL_KEY, precedence=["version_ts", "mutation_id"]
    )
    row_deletes = bucketed_table(
        f"{output}/row_deletes", keys=ROW, precedence=["deleted_through"]
    )
    if not cells.exists():
        cells.replace(
            versions.get_latest_cells(snapshot).withColumn(
                "mutation_id", F.lit(None).cast("long")
            )
        )

    def apply_mutations(batch: DataFrame, batch_label: str) -> None:
        tombstones = row_deletes.merge(mutations.get_row_tombstones(batch), batch_label)
        deleted_cells = (
            lookup_join(cells.read(matching=tombstones.select(*ROW)), tombstones, ROW)
            .filter(F.col("version_ts") <= F.col("deleted_through"))
            .drop("deleted_through")
        )
        puts = mutations.apply_tombstones(
            mutations.get_latest_version_puts(batch),
            row_deletes.read(matching=batch.select(*ROW)),
        )
        changes = puts.withColumn("is_hidden", F.lit(False)).unionByName(
            deleted_cells.withColumn("is_hidden", F.lit(True))
        )
        cells.merge(changes, batch_label, "is_hidden")

    runtime.process_available(
        runtime.read_file_stream(spark, landing_dir, schemas.MUTATIONS),
        f"{output}/progress",
        apply_mutations,
    )
    return cells.read().drop("mutation_id")
