"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming ball search.

Two fingerprints are within Hamming distance ``r`` if and only if some variant is within ``ceil(r / 2)``
bits of one and ``floor(r / 2)`` bits of the other. Each distinct fingerprint therefore emits the variants
in its Hamming ball, the variants are shuffled, and fingerprints that collide on a variant are linked.

At distance 3 a ball has 2,081 variants, about ten times the size of a typical text. To reduce shuffle
volume, the shuffle key is a prefix made of the variant's lowest bits (the ``head`` column). One row
represents all variants of a fingerprint with that prefix and is expanded after the shuffle. Skewed
prefixes are extended until their groups are small, so neither a large corpus nor a large cluster of
near-duplicates overloads a task, and no candidates are dropped.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillbook.llm.documents import annotate, filter_by_row_hash, row_hash
from drillbook.llm.hamming import to_bits, generate_flip_masks, from_bits
from drillbook.llm.words import iter_text_chunks
from drillbook.operators.graphs import connected_components, spanning_forest
from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_PREFIX_STEP_BITS = 8


def compute_simhashes(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute a 64-bit SimHash ``fingerprint`` for each document.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII
    whitespace, and only A-Z are lowercased. A text shorter than ``shingle_words`` is treated as a single
    shingle, and a text with no words has fingerprint zero.
    """

    def compute_simhash(text: bytes) -> int:
        bit_counts = np.zeros(64, np.uint32)
        n_shingles = 0
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = np.fromiter(
                map(
                    xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)
                ),
                np.uint64,
            )
            bit_counts += to_bits(hashes).sum(axis=0, dtype=np.uint32)
            n_shingles += len(hashes)
        return from_bits(bit_counts > n_shingles // 2).view(np.int64)[0]

    def fingerprint_batch(texts: pa.StringArray) -> list:
        return [[compute_simhash(text) for text in texts.cast(pa.binary()).to_pylist()]]

    return annotate(
        documents, fingerprint_batch, "fingerprint long", ["doc_id", row_hash("text")]
    )


def _iter_shingle_chunks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield shingles chunk by chunk, carrying trailing words over so that shingles can span chunk boundaries."""
    words, is_short = [], True
    for chunk in iter_text_chunks(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        is_short = is_short and len(words) < shingle_words
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if is_short and words:
        yield [words]


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_group_variants: int = 2**22,
) -> DataFrame:
    """Return ``source``, ``target`` edges between distinct fingerprints within Hamming distance ``max_distance``.

    Redundant edges may be omitted, but the connected components are the same as with all matching pairs.
    ``max_group_variants`` caps the variants a task holds in memory at once and only affects the query plan.
    """
    radius = (max_distance + 1) // 2
    prefix_df = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("head"))
    unskewed_dfs, masks = [], {}
    for prefix_bits in range(_PREFIX_STEP_BITS, 65, _PREFIX_STEP_BITS):
        masks[prefix_bits] = [
            generate_flip_masks(range(prefix_bits, 64), n_flips)
            for n_flips in range(radius + 1)
        ]
        prefix_df = _extend_prefixes(prefix_df, prefix_bits, radius)
        # A 64-bit prefix is a single variant, so its group size is bounded by the size of a Hamming ball.
        if (
            prefix_bits == 64
            or (
                skewed_prefixes := _find_skewed_prefixes(
                    prefix_df, prefix_bits, radius, max_group_variants
                )
            ).isEmpty()
        ):
            break
        skewed_prefixes = broadcast_if_small(skewed_prefixes)
        unskewed_dfs.append(lookup_join(prefix_df, skewed_prefixes, "head", "anti"))
        prefix_df = lookup_join(prefix_df, skewed_prefixes, "head", "semi")

    def link_group(group: pa.Table) -> pa.Table:
        return _link_colliding_fingerprints(group, masks, max_distance)

    shuffled = spread(
        reduce(DataFrame.unionByName, unskewed_dfs, prefix_df), "head_bits", "head"
    )
    edges = shuffled.groupBy("head_bits", "head").applyInArrow(
        link_group, "source long, target long"
    )
    return edges.filter(F.expr("bit_count(source ^ target)") <= max_distance).distinct()


def _low_bits_mask(n_bits: int) -> int:
    return (1 << n_bits) - 1 if n_bits < 64 else -1


def _remaining_flips(prefix_bits: int, radius: int) -> Column:
    original_prefix = F.col("fingerprint").bitwiseAND(
        F.lit(_low_bits_mask(prefix_bits)).cast("long")
    )
    return radius - F.bit_count(original_prefix.bitwiseXOR(F.col("head")))


def _extend_prefixes(prefix_df: DataFrame, prefix_bits: int, radius: int) -> DataFrame:
    """Extend each prefix to ``prefix_bits`` bits, emitting one row per extension within ``radius``."""
    previous_bits = prefix_bits - _PREFIX_STEP_BITS
    flip_masks = [
        generate_flip_masks(range(_PREFIX_STEP_BITS), n_flips).tolist()
        for n_flips in range(radius + 1)
    ]
    allowed_masks = F.get(
        F.array(*map(F.lit, flip_masks)), _remaining_flips(previous_bits, radius)
    )
    extension = (
        F.shiftrightunsigned("fingerprint", previous_bits)
        .bitwiseAND(_low_bits_mask(_PREFIX_STEP_BITS))
        .bitwiseXOR(F.col("flip"))
    )
    prefix = F.col("head").bitwiseOR(F.shiftleft(extension, previous_bits))
    exploded = prefix_df.withColumn("flip", F.explode(allowed_masks))
    return exploded.select(
        "fingerprint", prefix.alias("head"), F.lit(prefix_bits).alias("head_bits")
    )


def _find_skewed_prefixes(
    prefix_df: DataFrame, prefix_bits: int, radius: int, max_group_variants: int
) -> DataFrame:
    ball_sizes = np.cumsum(
        [comb(64 - prefix_bits, n_flips) for n_flips in range(radius + 1)]
    ).tolist()
    n_variants = F.sum(F.get(F.lit(ball_sizes), _remaining_flips(prefix_bits, radius)))
    return materialize(
        prefix_df.groupBy("head")
        .agg(n_variants.alias("n"))
        .filter(F.col("n") > max_group_variants)
        .select("head")
    )


def _link_colliding_fingerprints(
    group: pa.Table, masks: dict[int, list[np.ndarray]], max_distance: int
) -> pa.Table:
    """Link fingerprints that collide on a variant to a representative within ``max_distance`` of all of them."""
    prefix_bits = group["head_bits"][0].as_py()
    prefix = group["head"][0].as_py()
    fingerprints = np.sort(group["fingerprint"].to_numpy())
    centres = (fingerprints & ~_low_bits_mask(prefix_bits)) | prefix
    n_flipped = np.bitwise_count((centres ^ fingerprints).view(np.uint64))

    def expand_variants(radius: int) -> tuple[np.ndarray, np.ndarray]:
        variants, fingerprint_indices = [], []
        for n_remaining, flip_masks in enumerate(masks[prefix_bits][: radius + 1]):
            indices = np.flatnonzero(n_flipped == radius - n_remaining).astype(np.int32)
            variants.append(
                (centres[indices, None] ^ flip_masks.view(np.int64)).ravel()
            )
            fingerprint_indices.append(indices.repeat(len(flip_masks)))
        return np.concatenate(variants), np.concatenate(fingerprint_indices)

    (build_variants, build_indices), (probe_variants, probe_indices) = expand_variants(
        max_distance // 2
    ), expand_variants((max_distance + 1) // 2)
    matches = pc.index_in(probe_variants, pa.array(build_variants))
    endpoints = np.sort(
        [
            build_indices[matches.drop_null().to_numpy()],
            probe_indices[np.asarray(matches.is_valid())],
        ],
        axis=0,
    ).astype(np.int64)
    sources, targets = np.divmod(
        np.unique(
            (endpoints[0] * len(fingerprints) + endpoints[1])[
                endpoints[0] != endpoints[1]
            ]
        ),
        len(fingerprints),
    )
    forest_edges = spanning_forest(sources, targets)
    return pa.table(
        {
            "source": fingerprints[sources[forest_edges]],
            "target": fingerprints[targets[forest_edges]],
        }
    )


def find_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns the document's ``fingerprint``, its ``component_id``, the component size ``n_documents``, and
    ``is_first``, which marks the canonical row. The component id is the smallest ``doc_id`` and is null only
    if all ids are null. Ties between different texts with that id are broken deterministically, and exact
    duplicates of the canonical row are also marked ``is_first``.

    Null and empty texts are duplicates of each other. Tied SimHash bits are zero. Long texts are not
    truncated, other columns are not read, and empty input gives an empty result.
    """
    fingerprints = materialize(compute_simhashes(documents, shingle_words))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_hash"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    component_labels = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    members = lookup_join(
        distinct_fingerprints, component_labels, "fingerprint", "left"
    ).filter("n > 1 OR component IS NOT NULL")
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    components = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    component_lookup = lookup_join(
        members.select("fingerprint", "component"), components, "component"
    )
    canonical_columns = ["first.doc_id AS first_id", "first.row_hash AS first_hash"]
    component_lookup = materialize(
        component_lookup.selectExpr("fingerprint", "n", *canonical_columns)
    )
    return lookup_join(
        fingerprints, broadcast_if_small(component_lookup), "fingerprint", "left"
    ).selectExpr(
        "doc_id",
        "row_hash",
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "coalesce(n, 1) AS n_documents",
        "n IS NULL OR (doc_id <=> first_id AND row_hash = first_hash) AS is_first",
    )


def deduplicate_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one copy of the canonical row of each component from ``find_duplicate_groups``."""
    duplicates = find_duplicate_groups(documents, shingle_words, max_distance).filter(
        "n_documents > 1"
    )
    row_counts = duplicates.groupBy("doc_id", "row_hash", "is_first").count()
    duplicate_keys = materialize(row_counts.filter("NOT is_first OR count > 1"))
    unique_rows = filter_by_row_hash(documents, duplicate_keys, ["text"], "anti")
    if (repeated_canonical_keys := duplicate_keys.filter("is_first")).isEmpty():
        return unique_rows
    repeated_rows = filter_by_row_hash(
        documents, repeated_canonical_keys, ["text"], "semi"
    ).select(F.struct("*").alias("row"))
    min_row = F.min_by("row", F.col("row").cast("string")).alias("row")
    canonical_rows = repeated_rows.groupBy("row.doc_id", row_hash("row.text")).agg(
        min_row
    )
    return unique_rows.union(canonical_rows.select("row.*"))
