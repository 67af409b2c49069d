"""Benchmark decontamination using SimHash over sliding windows.

For each distinct item length, a window of that many shingles slides over each text. The window's SimHash
is looked up in a multi-index of the item fingerprints (Norouzi et al., "Fast Search in Hamming Space with
Multi-Index Hashing", 2012), which returns every item within the Hamming radius. A candidate is a match if
its weighted Jaccard similarity to the window meets the threshold.

A window's similarity to any item is bounded by the fraction of its weight that occurs anywhere in the
benchmark. Windows whose bound is below the threshold would fail verification for every item, so they are
pruned before fingerprinting. This saves most of the runtime without affecting the results.

Boilerplate shared by many items, such as an instruction, is weak evidence for any one of them. An item's shingles
are therefore downweighted by how many benchmark items contain them. Shingles not in the item get full weight.

The corpus is not shuffled. The weighted items are broadcast in size-bounded shards, with one scan per shard.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from drillbook.llm.documents import (
    annotate,
    filter_by_row_hash,
    group_by_text,
    row_hash,
    slice_by_size,
    share,
)
from drillbook.llm.hamming import to_bits, generate_flip_masks, from_bits
from drillbook.llm.words import hash_words
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.sources.workspace import materialize

_MATCHES_SCHEMA = "matches array<struct<item_id: long, start: long, end: long, similarity: double, distance: int>>"

# Integer weights keep sums exact, regardless of where a window starts.
_FULL_WEIGHT = 16
_BLOCK_RADIUS = 2
_PREFILTER_BITS = 22
_BYTES_PER_SHINGLE = 200
_WINDOW_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class SearchConfig:
    """Settings for matching benchmark items.

    At a similarity of 0.8, fingerprints differ in ten bits on average, and in more than 17 bits in about 1 in
    200 cases. Disabling ``skip_hopeless`` turns off window pruning but gives the same results. ``part_bytes``
    limits the index memory per benchmark shard.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    skip_hopeless: bool = True
    part_bytes: int = 128 * 2**20


class HammingIndex:
    """Multi-index for Hamming radius search over fingerprints with the same window size.

    The bits are split into enough blocks that any fingerprint within the radius differs by at most two bits
    in at least one block. Each block is indexed under every value within the per-block radius.
    """

    def __init__(self, fingerprints: np.ndarray, window_sizes: np.ndarray, radius: int):
        self.prints = fingerprints
        self.radius = radius
        self.tables = []
        for block in self.blocks(radius):
            flip_masks = generate_flip_masks(block, radius // len(self.blocks(radius)))
            keys = self._keys(
                fingerprints[:, None] ^ flip_masks, window_sizes[:, None], block
            ).ravel()
            order = np.argsort(keys)
            self.tables.append(
                (block, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def blocks(radius: int) -> list[range]:
        """Return the bit positions of each block."""
        n_blocks = max(radius // (_BLOCK_RADIUS + 1) + 1, 4)
        return [
            range(*bounds)
            for bounds in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
        ]

    @staticmethod
    def _keys(
        fingerprints: np.ndarray, window_sizes: np.ndarray | int, block: range
    ) -> np.ndarray:
        return ((fingerprints >> block.start) & (2 ** len(block) - 1)).astype(
            np.int64
        ) | (window_sizes << len(block))

    def near(
        self, fingerprints: np.ndarray, window_size: int
    ) -> set[tuple[int, int, int]]:
        """Return (query index, stored index, Hamming distance) for every pair within the radius."""
        pairs = set()
        for block, keys, stored_idx in self.tables:
            query_keys = self._keys(fingerprints, window_size, block)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            for batch in slice_by_size(counts, _PAIR_BATCH_SIZE):
                query_idx = np.arange(batch.start, batch.stop).repeat(counts[batch])
                hit_idx = stored_idx[
                    starts[query_idx]
                    + np.arange(len(query_idx))
                    - np.searchsorted(query_idx, query_idx)
                ]
                distances = np.bitwise_count(
                    fingerprints[query_idx] ^ self.prints[hit_idx]
                )
                in_radius = distances <= self.radius
                pairs.update(
                    zip(
                        *(
                            values[in_radius].tolist()
                            for values in (query_idx, hit_idx, distances)
                        )
                    )
                )
        return pairs


class _BenchmarkShard:
    """A benchmark shard, holding its items' shingles, shingle weights and fingerprint index."""

    def __init__(self, items: list[Row], config: SearchConfig):
        self.search = config
        self.ids = [item.item_id for item in items]
        self.shingles = [
            np.array(item.shingles, np.int64).view(np.uint64) for item in items
        ]
        sizes = np.array([len(hashes) for hashes in self.shingles], np.int64)
        self.sizes = np.unique(sizes).tolist()

        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]))
        reduced_weights = {
            shingle: weight for item in items for shingle, weight in item.lighter or []
        }
        self.weights = np.array(
            [
                reduced_weights.get(key, _FULL_WEIGHT)
                for key in self.known.view(np.int64)
            ],
            np.int32,
        )
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[self.known >> (64 - _PREFILTER_BITS)] = True

        votes = [
            _compute_simhash_votes(hashes, self._weigh(hashes)[0]).sum(axis=0)
            for hashes in self.shingles
        ]
        self.index = HammingIndex(from_bits(np.array(votes) > 0), sizes, config.radius)

    def _weigh(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's weight and whether it occurs in this benchmark shard."""
        weights = np.full(len(hashes), _FULL_WEIGHT, np.int32)
        is_known = np.zeros(len(hashes), bool)
        candidates = np.flatnonzero(self.sieve[hashes >> (64 - _PREFILTER_BITS)])
        positions = np.searchsorted(self.known[:-1], hashes[candidates])
        is_match = self.known[positions] == hashes[candidates]
        weights[candidates[is_match]], is_known[candidates[is_match]] = (
            self.weights[positions[is_match]],
            True,
        )
        return weights, is_known

    def _similarity(
        self, window_shingles: np.ndarray, item_shingles: np.ndarray
    ) -> float:
        window_counts = Counter(window_shingles.tolist())
        item_counts = Counter(item_shingles.tolist())
        union = window_counts | item_counts
        in_item = [shingle in item_counts for shingle in union]
        weights = np.where(
            in_item, self._weigh(np.fromiter(union, np.uint64))[0], _FULL_WEIGHT
        )
        intersection_weight = weights @ [
            min(window_counts[shingle], item_counts[shingle]) for shingle in union
        ]
        return float(intersection_weight / (weights @ list(union.values())))

    def _candidates(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the first and last shingle indices, item index and distance of each window-item pair in the radius."""
        max_size = max(self.sizes, default=0)
        min_overlap = self.search.min_similarity if self.search.skip_hopeless else 0
        weights, is_known = self._weigh(hashes)
        n_known = _prefix_sums(np.pad(is_known, max_size))
        is_near_known = n_known[2 * max_size + 1 :] > n_known[: len(hashes)]
        positions = np.flatnonzero(is_near_known | (min_overlap == 0))
        text_sizes = np.bincount(text_indices)

        for offset in range(0, len(positions), _WINDOW_BATCH_SIZE):
            batch = positions[offset : offset + _WINDOW_BATCH_SIZE + max_size]
            votes = _prefix_sums(_compute_simhash_votes(hashes[batch], weights[batch]))
            cum_total = _prefix_sums(weights[batch])
            cum_known = _prefix_sums(weights[batch] * is_known[batch])
            # Shingles share a run ID if there is no gap or text boundary between them.
            run_ids = batch - np.arange(len(batch)) + text_indices[batch]
            n_remaining = (
                np.searchsorted(run_ids, run_ids, "right") - np.arange(len(batch))
            )[:_WINDOW_BATCH_SIZE]
            is_whole_text = (
                n_remaining == text_sizes[text_indices[batch[:_WINDOW_BATCH_SIZE]]]
            )
            for size in self.sizes:
                starts = np.flatnonzero((n_remaining >= size) | is_whole_text)
                stops = starts + np.minimum(n_remaining[starts], size)
                can_match = (cum_known[stops] - cum_known[starts]) / (
                    cum_total[stops] - cum_total[starts]
                ) >= min_overlap
                if can_match.any():
                    starts = starts[can_match]
                    stops = stops[can_match]
                    for window_idx, item_idx, distance in self.index.near(
                        from_bits(votes[stops] > votes[starts]), size
                    ):
                        yield batch[starts[window_idx]], batch[
                            stops[window_idx] - 1
                        ], item_idx, distance

    def matches(self, texts: pa.StringArray) -> list[list[tuple]]:
        """Return the most similar window for each item found in each text."""
        words = hash_words(texts)
        first_words, hashes = words.shingles(self.search.shingle_words)
        text_indices = words.owners[first_words]
        last_words = first_words + self.search.shingle_words - 1
        best_by_text = [{} for _ in range(len(texts))]
        for first, last, item_idx, distance in sorted(
            self._candidates(hashes, text_indices)
        ):
            item_id, best = self.ids[item_idx], best_by_text[text_indices[first]]
            similarity = self._similarity(
                hashes[first : last + 1], self.shingles[item_idx]
            )
            if similarity >= self.search.min_similarity and (
                item_id not in best or similarity > best[item_id][3]
            ):
                best[item_id] = (
                    item_id,
                    *words.offsets(first_words[first], last_words[last]),
                    similarity,
                    distance,
                )
        return [list(best.values()) for best in best_by_text]


def _compute_simhash_votes(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (2 * to_bits(hashes).astype(np.int8) - 1) * weights[:, None].astype(np.int8)


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    return np.cumulative_sum(values, axis=0, dtype=np.int32, include_initial=True)


def _compute_shingle_weights(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``shingles``, with reduced weights in ``lighter`` for those shared with other items.

    Items without shingles are dropped. Items with identical shingle sets are counted once when weighting.
    """

    def extract_shingles(texts: pa.StringArray) -> list:
        words = hash_words(texts)
        first_words, hashes = words.shingles(shingle_words)
        return [
            group_by_text(hashes.view(np.int64), words.owners[first_words], len(texts))
        ]

    items = annotate(
        benchmark, extract_shingles, "shingles array<long>", ["item_id"]
    ).filter("size(shingles) > 0")
    items = materialize(
        items.withColumn(
            "set_key", F.xxhash64(F.sort_array(F.array_distinct("shingles")))
        )
    )
    shingles = items.select(
        "set_key", F.explode("shingles").alias("shingle")
    ).distinct()
    shared = shingles.groupBy("shingle").count().filter("count > 1")
    weight_entry = F.struct(
        "shingle", F.ceil(_FULL_WEIGHT / F.col("count")).alias("weight")
    )
    reduced_weights = (
        lookup_join(shingles, shared, "shingle")
        .groupBy("set_key")
        .agg(F.collect_list(weight_entry).alias("lighter"))
    )
    return materialize(
        lookup_join(items, reduced_weights, "set_key", "left").drop("set_key")
    )


def _shard_benchmark(benchmark: DataFrame, config: SearchConfig) -> Iterator[list[Row]]:
    """Split the items into one or more shards, limiting each shard's index to roughly ``part_bytes``."""
    blocks = HammingIndex.blocks(config.radius)
    index_bytes = 12 * sum(
        len(generate_flip_masks(block, config.radius // len(blocks)))
        for block in blocks
    )
    shard, n_bytes = [], 0
    for item in _compute_shingle_weights(
        benchmark, config.shingle_words
    ).toLocalIterator():
        if n_bytes >= config.part_bytes:
            yield shard
            shard, n_bytes = [], 0
        shard.append(item)
        n_bytes += index_bytes + _BYTES_PER_SHINGLE * len(item.shingles)
    yield shard


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``) whose ``text`` occurs in that document.

    ``start`` and ``end`` (code points, end exclusive), ``similarity`` and the Hamming ``distance`` describe the
    most similar window, with ties going to the earliest. Matching ignores case, punctuation and whitespace.
    Null items never match, nor do items shorter than a shingle, since short phrases can occur anywhere.
    A text shorter than an item is treated as a single window. Similarities do not depend on benchmark sharding.
    Null or empty texts have no matches, duplicate rows produce duplicate matches, and other columns are not read.
    """

    def scan_shard(items: list[Row]) -> DataFrame:
        shard = share(documents.sparkSession, _BenchmarkShard(items, config))
        return annotate(
            documents,
            lambda texts: [shard.value.matches(texts)],
            _MATCHES_SCHEMA,
            ["doc_id", row_hash("text")],
        )

    matches = reduce(
        DataFrame.union, map(scan_shard, _shard_benchmark(benchmark, config))
    )
    return matches.select("doc_id", "row_hash", F.inline("matches"))


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` and best ``find_benchmark_matches`` result, if any.

    Returns one row per input row, including duplicates and null IDs. Ties go to the smallest item ID.
    """
    sort_key = F.struct(-F.col("similarity"), "item_id", "start")
    best_match = F.min_by(F.struct("item_id", "start", "end", "similarity"), sort_key)
    per_document = find_benchmark_matches(documents, benchmark, config).groupBy(
        F.col("doc_id").alias("found_id"), "row_hash"
    )
    matches = per_document.agg(
        F.size(F.collect_set(F.struct("item_id"))).alias("n_items"),
        best_match.alias("best"),
    )
    matches = materialize(
        matches.select(
            "found_id", F.col("row_hash").alias("found_hash"), "n_items", "best.*"
        )
    )
    join_condition = F.expr("doc_id <=> found_id AND row_hash = found_hash")
    joined = documents.select("doc_id", row_hash("text")).join(
        broadcast_if_small(matches), join_condition, "left"
    )
    return joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").cast("long").alias("n_items"),
        F.zeroifnull("similarity").alias("similarity"),
        "item_id",
        "start",
        "end",
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_matches``. An empty benchmark keeps all rows."""
    return filter_by_row_hash(
        documents,
        materialize(find_benchmark_matches(documents, benchmark, config)),
        ["text"],
        "anti",
    )
