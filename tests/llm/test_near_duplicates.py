"""Test SimHash fingerprints and connected components against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from drillbook.llm import near_duplicates, queries
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    kept_records,
    make_document_rows,
    generate_prose,
)
from tests.support import make_df


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}


def test_groups_match_all_pairs_comparison(spark, mixed_dir, mixed_texts):
    fingerprints = [plain_fingerprint(text) for text in mixed_texts]
    ids = range(len(fingerprints))
    expected = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    results = index_by_doc_id(queries.near_duplicate_groups(spark, mixed_dir))
    assert results == {n: (n, f"{fingerprints[n]:016x}", expected[n]) for n in ids}


def test_shingles_span_chunk_boundaries(spark):
    gap = " " * 600_000
    texts = [
        f"a{gap}",
        f"a{gap}B",
        f"a{gap}b{gap * 2}c",
        f"a b c{gap}",
        f"a b c{gap}d e",
        f"{'x' * 600_000} y z w",
    ]
    results = index_by_doc_id(
        near_duplicates.compute_simhashes(documents(spark, make_document_rows(texts)))
    )
    assert [results[n].fingerprint % 2**64 for n in range(len(texts))] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "max_distance, group_variants",
    [(1, 2**22), (3, 2**22), (4, 2**22), (3, 5000), (2, 1)],
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, max_distance, group_variants
):
    rng = random.Random(0)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        positions = rng.choice([range(64), range(8), range(56, 64)])
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(positions, rng.randint(1, 5)))
        )
    fingerprints = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = near_duplicates.build_similarity_edges(
        fingerprints_df, max_distance, group_variants
    ).collect()
    reference_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_edges
    )


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = generate_prose("long", 5000)
    unique_rows = [
        (1, long_text),
        (5, generate_prose(5)),
        (5, generate_prose(6)),
        (7, None),
        (None, generate_prose(8)),
        (None, generate_prose(9)),
        (20, generate_prose(20)),
    ]
    duplicate_rows = [
        (2, long_text + " more"),
        (3, long_text),
        (None, long_text),
        (5, generate_prose(5)),
        (8, ""),
        (None, generate_prose(8)),
        (3, long_text),
    ]
    deduplicated_df = near_duplicates.deduplicate_documents(
        documents(spark, [(*row, None, "web") for row in duplicate_rows + unique_rows])
    )
    assert kept_records(deduplicated_df) == sorted(
        ((*row, None, "web") for row in unique_rows), key=repr
    )


def test_removes_near_duplicates_with_same_id(spark):
    records = [
        (1, "a b", "en", "web"),
        (1, "A  b", "en", "web"),
        (1, "a b", "de", "web"),
    ]
    assert (
        len(
            kept_records(
                near_duplicates.deduplicate_documents(documents(spark, records))
            )
        )
        == 1
    )
