"""Set similarity self-join on Jaccard similarity.

Identical sets are deduplicated before the search. MinHash LSH generates candidate pairs, and each bucket
is split into bounded-size blocks that are joined across tasks. A per-set bitmap prunes most false positives
early, with no false negatives (Sandes et al., "Bitmap Filter", 2020); the rest are verified exactly.
Sets are stored as one row per item throughout, so they can be of any size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.sources.workspace import materialize

_PAIR_COLUMNS = ["set_id", "size", "other_set_id", "other_size"]
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]
_ITEMS_PER_CHUNK = 4096


def find_similar_sets(
    members: DataFrame,
    min_jaccard: float,
    min_size: int = 1,
    bands: int = 40,
    band_width: int = 5,
    block_size: int = 256,
) -> DataFrame:
    """Return similar pairs (``set_id`` < ``other_set_id``) with their exact ``n_shared`` and ``jaccard``.

    ``members`` has columns ``set_id`` and ``item``; duplicates are ignored. A pair with similarity ``j`` is
    missed with probability ``(1 - j ** band_width) ** bands``: by default 3.9% at 0.6 and 0.1% at 0.7.
    """
    threshold = Fraction(str(min_jaccard))
    members = materialize(members.select("set_id", "item").distinct())
    sets = materialize(_assign_canonical_ids(members, min_size))
    members = _get_set_members(
        sets.filter("set_id = original_id").select("set_id"), members
    )
    candidates = find_candidate_pairs(
        compute_lsh_buckets(members, bands, band_width), threshold, block_size
    )
    return _expand_duplicate_sets(
        _verify_candidates(materialize(candidates), members, threshold), sets
    )


def _get_set_members(set_ids: DataFrame, members: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(
            members, broadcast_if_small(set_ids.distinct(), source=set_ids), "set_id"
        )
    )


def _ratio_at_least(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _assign_canonical_ids(members: DataFrame, min_size: int) -> DataFrame:
    """Map each set of at least ``min_size`` items to the smallest set id with the same size and 128-bit digest."""
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "item")) for salt in ("low", "high"))
    )
    sets = members.groupBy("set_id").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    sets = sets.filter(F.col("size") >= min_size)
    canonical_ids = sets.groupBy("size", "digest").agg(
        F.min("set_id").alias("original_id")
    )
    return lookup_join(sets, canonical_ids, ["size", "digest"]).drop("digest")


def compute_lsh_buckets(members: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Return one row per set and band; sets whose MinHash values all match within a band share a ``bucket``."""
    min_hashes = [
        F.min(F.xxhash64("item", "band", F.lit(seed))) for seed in range(band_width)
    ]
    bit_index = f"pmod(hash(item), {64 * len(_BITMAP_COLUMNS)})"
    bitmap = [
        F.expr(
            f"bit_or(IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, {bit_index} % 64), 0)) AS {name}"
        )
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    ]
    banded = _repartition_by_set(members, bands).withColumn(
        "band", F.explode(F.lit(list(range(bands))))
    )
    bucket = F.xxhash64(*min_hashes).alias("bucket")
    buckets = banded.groupBy("set_id", "band").agg(
        F.count("*").alias("size"), bucket, *bitmap
    )
    return materialize(buckets.drop("band"))


def _repartition_by_set(members: DataFrame, bands: int) -> DataFrame:
    """Repartition by set, salting large sets, so each set or chunk aggregates locally to one row per band."""
    chunk_counts = materialize(
        members.groupBy("set_id").agg(
            F.ceil(F.count("*") / _ITEMS_PER_CHUNK).alias("n_pieces")
        )
    )
    joined = lookup_join(
        members,
        broadcast_if_small(chunk_counts.filter("n_pieces > 1")),
        "set_id",
        "left",
    )
    salt = F.pmod(F.xxhash64("item"), F.coalesce("n_pieces", F.lit(1)))
    return spread(joined, "set_id", salt, n_rows=chunk_counts.count() * bands).drop(
        "n_pieces"
    )


def find_candidate_pairs(
    buckets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return pairs that share a ``compute_lsh_buckets`` bucket and may reach the threshold, smaller set first."""
    shared_buckets = materialize(
        buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    n_blocks = F.ceil(F.col("count") / block_size)
    left = lookup_join(buckets, broadcast_if_small(shared_buckets), "bucket").select(
        *buckets.columns,
        F.pmod(F.xxhash64("set_id"), n_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other_block"),
    )
    right_columns = [
        name if name == "bucket" else f"other_{name}" for name in buckets.columns
    ]
    right = left.toDF(*right_columns, "other_block", "block")
    join_keys = ["bucket", "block", "other_block"]

    # The Hamming distance between the bitmaps is a lower bound on the size of the symmetric difference.
    min_diff = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _BITMAP_COLUMNS
    )
    min_diff = F.greatest(min_diff, F.col("other_size") - F.col("size"))
    total_size = F.col("size") + F.col("other_size")
    return (
        spread(left, *join_keys)
        .join(spread(right, *join_keys), join_keys)
        .filter(F.struct("size", "set_id") < F.struct("other_size", "other_set_id"))
        .filter(
            _ratio_at_least(total_size - min_diff, total_size + min_diff, threshold)
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    members = _get_set_members(
        candidates.select(F.explode(F.array("set_id", "other_set_id")).alias("set_id")),
        members,
    )
    other_members = members.withColumnRenamed("set_id", "other_set_id")
    shared_items = lookup_join(candidates, members, "set_id").join(
        other_members, ["other_set_id", "item"], "left_semi"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("n_shared")
    return (
        shared_items.groupBy(*_PAIR_COLUMNS)
        .agg(F.count("*").alias("n_shared"))
        .filter(_ratio_at_least(F.col("n_shared"), union_size, threshold))
        .select(
            "set_id",
            "other_set_id",
            "n_shared",
            (F.col("n_shared") / union_size).alias("jaccard"),
        )
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets to all their duplicates, and add the pairs within each duplicate group."""
    self_pairs = (
        sets.filter("set_id != original_id").select("original_id", "size").distinct()
    )
    self_pairs = self_pairs.select(
        "original_id", F.col("original_id").alias("other"), "size", F.lit(1.0)
    )
    pairs = pairs.union(self_pairs).toDF(
        "original_id", "other_original_id", "n_shared", "jaccard"
    )
    id_mapping = broadcast_if_small(sets.select("original_id", "set_id"))
    left_expanded = spread(
        lookup_join(pairs, id_mapping, "original_id"), "set_id", "other_original_id"
    )
    return (
        lookup_join(
            left_expanded,
            id_mapping.toDF("other_original_id", "other_set_id"),
            "other_original_id",
        )
        .filter("original_id != other_original_id OR set_id < other_set_id")
        .select(
            F.least("set_id", "other_set_id").alias("set_id"),
            F.greatest("set_id", "other_set_id").alias("other_set_id"),
            "n_shared",
            "jaccard",
        )
    )
