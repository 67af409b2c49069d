"""Exact item co-occurrence counts, computed without exploding each set into pairs.

The counts are the product of the set-item matrix with its own transpose. The product is partitioned
into tiles of bounded size, and each set is shuffled as a single array to the tiles that need it.
Each task computes its tile and emits only the counts that can affect the result.

* A *shard* owns a subset of a group's items. Expensive groups get more shards, which distributes a
  very large set across the cluster.
* A shard that receives too many sets, because it owns a very frequent item, has its sets split into
  *slices*. Slices emit partial counts, which Spark then sums.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.sources.workspace import materialize

_PAIR_COLUMNS = ["item", "other", "support", "other_support"]
_OUTPUT_COLUMNS = [*_PAIR_COLUMNS, "n_together"]

# Adjacent ids tend to co-occur, so ids that differ only in this many low bits go to the same shard.
_NEIGHBOUR_BITS = 4

# A slice emits all its cells unfiltered, so slicing only pays off if it sums this many products per cell.
_PRODUCTS_PER_CELL = 20

PruneFn = Callable[[pd.DataFrame], pd.DataFrame]


def count_pairs(
    members: DataFrame,
    set_keys: Sequence[str],
    min_count: int,
    prune: PruneFn | None = None,
    tile_size: int = 2_000_000,
) -> DataFrame:
    """Count ordered pairs of distinct items in the same group that co-occur in at least ``min_count`` sets.

    ``members`` must have the ``set_keys`` columns, a bigint ``item`` and the item's ``group``, with no
    duplicates; it is read twice. The result has ``item``, ``other``, the number of sets containing each
    (``support``, ``other_support``) and the co-occurrence count ``n_together``.

    ``prune`` is an optional filter that drops unneeded pairs before they leave a task. It receives final
    counts, including all pairs for each item passed to it, but it is not applied to every pair.
    """
    sets = materialize(_deduplicate_sets(members, set_keys, min_count))
    tile_keys = ["group", "shard", "slice"]
    counts = (
        spread(_assign_tiles(_assign_shards(sets, tile_size), tile_size), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda table: _count_tile(table, min_count, prune, tile_size),
            ", ".join(f"{name} long" for name in _OUTPUT_COLUMNS),
        )
    )
    totals = counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("n_together").alias("n_together"))
    return totals.where(F.col("n_together") >= min_count)


def _deduplicate_sets(
    members: DataFrame, set_keys: Sequence[str], min_count: int
) -> DataFrame:
    """Collect each set's frequent items into an array and merge identical sets into one row with a ``weight``."""
    supports = members.groupBy("item").agg(F.count("*").alias("support"))
    frequent_items = materialize(supports.where(F.col("support") >= min_count))
    return (
        lookup_join(members, broadcast_if_small(frequent_items), "item")
        .groupBy(*set_keys, "group")
        .agg(F.sort_array(F.collect_list(F.struct("item", "support"))).alias("members"))
        .where(F.size("members") > 1)
        .groupBy(
            "group",
            F.col("members.item").alias("items"),
            F.col("members.support").alias("supports"),
        )
        .agg(F.count("*").alias("weight"))
    )


def _assign_shards(sets: DataFrame, tile_size: int) -> DataFrame:
    """Replicate each set to every ``shard`` that owns one of its items; ``cells`` estimates the shard's output size."""
    n_cells = F.least(F.sum("size"), F.pow(F.approx_count_distinct("item"), 2))
    n_shards = F.ceil(n_cells / tile_size)
    shard_counts = materialize(
        sets.select(
            "group",
            F.size("items").cast("double").alias("size"),
            F.explode("items").alias("item"),
        )
        .groupBy("group")
        .agg(n_shards.alias("n_shards"), (n_cells / n_shards).alias("cells"))
    )
    item_shards = F.transform(
        "items",
        lambda item: F.pmod(F.hash(F.shiftright(item, _NEIGHBOUR_BITS)), "n_shards"),
    )
    return (
        lookup_join(sets, broadcast_if_small(shard_counts), "group")
        .withColumn("owners", item_shards)
        .withColumn("shard", F.explode(F.array_distinct("owners")))
    )


def _assign_tiles(shards: DataFrame, tile_size: int) -> DataFrame:
    """Assign each set in a shard to a ``slice``; ``owned`` flags the items that belong to the shard."""
    set_size = F.size("items").cast("double")
    n_products = F.sum(
        set_size * (set_size - F.size(F.array_remove("owners", F.col("shard"))))
    )
    memory_slices = F.ceil(F.sum(set_size) / (2 * tile_size))
    cpu_slices = F.floor(
        n_products / F.greatest(_PRODUCTS_PER_CELL * F.max("cells"), F.lit(tile_size))
    )
    slice_counts = materialize(
        shards.groupBy("group", "shard").agg(
            F.greatest(memory_slices, cpu_slices).alias("n_slices")
        )
    )
    return lookup_join(
        shards, broadcast_if_small(slice_counts), ["group", "shard"]
    ).select(
        "group",
        "shard",
        F.pmod(F.xxhash64("items"), "n_slices").alias("slice"),
        (F.col("n_slices") == 1).alias("is_final"),
        "items",
        "supports",
        F.transform("owners", lambda owner: owner == F.col("shard")).alias("owned"),
        "weight",
    )


def _count_tile(
    tile: pa.Table, min_count: int, prune: PruneFn | None, chunk_size: int
) -> pa.Table:
    is_final = tile["is_final"][0].as_py()
    chunks = []
    for pairs in _iter_pair_counts(tile, chunk_size):
        if is_final:
            pairs = pairs[pairs["n_together"] >= min_count]
            pairs = prune(pairs) if prune else pairs
        chunks.append(pairs)
    return pa.Table.from_pandas(
        pd.concat(chunks)[_OUTPUT_COLUMNS], preserve_index=False
    )


def _iter_pair_counts(tile: pa.Table, chunk_size: int) -> Iterator[pd.DataFrame]:
    """Yield pair counts for the tile's owned items in chunks of about ``chunk_size`` products, never splitting an item."""
    ids, supports, owned = (
        tile[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("items", "supports", "owned")
    )
    sizes = tile["items"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    weights = tile["weight"].to_numpy()
    items, first_entry, codes = np.unique(ids, return_index=True, return_inverse=True)
    supports = supports[first_entry]

    entries = np.flatnonzero(owned)
    entry_items = codes[entries]
    entry_sets = np.repeat(np.arange(len(sizes)), sizes)[entries]
    entry_chunks = (
        np.cumsum(np.bincount(entry_items, sizes[entry_sets])) // chunk_size
    )[entry_items]

    for chunk in np.unique(entry_chunks):
        row_codes = entry_items[entry_chunks == chunk]
        row_sets = entry_sets[entry_chunks == chunk]
        lengths = sizes[row_sets]
        col_codes = codes[_concatenated_ranges(starts[row_sets], lengths)]
        cell_codes, cells = pd.factorize(
            np.repeat(row_codes, lengths) * len(items) + col_codes
        )
        pair_counts = np.bincount(
            cell_codes, np.repeat(weights[row_sets], lengths)
        ).astype(np.int64)
        item, other = np.divmod(cells, len(items))
        columns = [
            items[item],
            items[other],
            supports[item],
            supports[other],
            pair_counts,
        ]
        yield pd.DataFrame(dict(zip(_OUTPUT_COLUMNS, columns)))[item != other]


def _concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
