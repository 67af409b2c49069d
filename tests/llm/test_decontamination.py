"""Test the Hamming index against brute force, and the detection of benchmark items injected into documents."""

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from drillbook.llm import decontamination, queries
from drillbook.llm.decontamination import HammingIndex, SearchConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    index_by_doc_id,
    documents,
    kept_records,
    make_document_rows,
    generate_prose,
    stored,
)
from tests.support import make_df, rows

BENCHMARK_ITEMS = [
    (item_id, generate_prose(f"item {item_id}", n_words))
    for item_id, n_words in enumerate([5, 14, 30, 60, 60, 90])
]


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def best_similarity(text, item):
    text_shingles = shingles(text)
    item_counts = Counter(shingles(item))
    windows = (
        Counter(text_shingles[start : start + item_counts.total()])
        for start in range(max(len(text_shingles) - item_counts.total(), 0) + 1)
    )
    return max(
        (window & item_counts).total() / (window | item_counts).total()
        for window in windows
    )


def generate_contaminated_texts():
    for item_id, item in BENCHMARK_ITEMS:
        words = item.split()
        middle = len(item.split()) // 2
        mutations = [
            [*words[:middle], "other", *words[middle + 1 :]],
            words[1:],
            words[:middle],
            words[::-1],
        ]
        for variant in [
            item,
            " ;\n".join(words).replace("a", "A"),
            *map(" ".join, mutations),
        ]:
            yield f"{generate_prose(item_id, 40)} {variant} {generate_prose(-item_id, 40)}"
            yield variant


@pytest.fixture
def benchmark(spark):
    return make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])


@pytest.mark.parametrize("radius", [0, 3, 10, 17, 20])
def test_hamming_index_returns_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(0)
    item_fingerprints = rng.integers(2**64, size=60, dtype=np.uint64)
    sizes = np.arange(60) % 2 + 7
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % (radius + 3), replace=False))
        for n in range(3000)
    ]
    window_fingerprints = rng.choice(item_fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    distances = np.bitwise_count(window_fingerprints[:, None] ^ item_fingerprints)
    expected = {
        (*pair, distances[pair])
        for pair in zip(*np.nonzero((distances <= radius) & (sizes == 7)))
    }
    assert (
        HammingIndex(item_fingerprints, sizes, radius).near(window_fingerprints, 7)
        == expected
    )


def test_benchmark_matches_equal_brute_force_window_search(spark, benchmark):
    texts = list(generate_contaminated_texts())
    docs_df = documents(spark, make_document_rows(texts))
    similarities = [
        (doc_id, item_id, best_similarity(text, item))
        for doc_id, text in enumerate(texts)
        for item_id, item in BENCHMARK_ITEMS
    ]
    expected = [row for row in similarities if row[2] >= 0.8]
    assert any(row[2] < 1 for row in expected)
    for config in (
        SearchConfig(),
        replace(SearchConfig(), skip_hopeless=False),
        replace(SearchConfig(), part_bytes=30_000),
    ):
        matches_df = decontamination.find_benchmark_matches(docs_df, benchmark, config)
        assert rows(matches_df.select("doc_id", "item_id", "similarity")) == expected


def test_flags_exactly_the_contaminated_documents(spark, medium_dir):
    flags = index_by_doc_id(queries.benchmark_leaks(spark, medium_dir))
    items = stored(medium_dir, "benchmark")
    texts = {row["doc_id"]: row["text"] for row in stored(medium_dir, "documents")}
    verbatim_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item["text"] in text for item in items)
    }
    flagged_ids = {doc_id for doc_id in texts if flags[doc_id].contaminated}
    assert set() < verbatim_ids <= flagged_ids
    assert all(
        max(best_similarity(texts[doc_id], item["text"]) for item in items) >= 0.8
        for doc_id in flagged_ids - verbatim_ids
    )


def test_finds_item_at_end_of_long_text_but_not_across_documents(spark, benchmark):
    item = BENCHMARK_ITEMS[2][1]
    words = BENCHMARK_ITEMS[2][1].split()
    fragments = f"{' '.join(words[:6])} x " * 12_000
    texts = [" ".join(words[:15]), " ".join(words[15:]), f"😀 {fragments}{item}"]
    flags = index_by_doc_id(
        decontamination.flag_contaminated(
            documents(spark, make_document_rows(texts)).coalesce(1), benchmark
        )
    )
    assert [flags[n].contaminated for n in range(3)] == [False, False, True]
    assert texts[2][flags[2].start : flags[2].end] == item.rstrip(".")


def test_shared_boilerplate_alone_does_not_match(spark):
    instruction = generate_prose("instruction", 60)
    benchmark_df = make_df(
        spark,
        [(n, f"{instruction} {generate_prose(n, 5)}") for n in range(20)],
        SCHEMAS["benchmark"],
    )
    docs_df = documents(
        spark,
        make_document_rows(
            [
                f"{instruction} {generate_prose('own')}",
                f"{instruction} {generate_prose(7, 5)}",
            ]
        ),
    )
    assert rows(
        decontamination.find_benchmark_matches(docs_df, benchmark_df).select(
            "doc_id", "item_id"
        )
    ) == [(1, 7)]


def test_shared_shingle_weights_are_independent_of_benchmark_sharding(spark):
    instruction = generate_prose("instruction", 60)
    items = [(n, f"{instruction} {generate_prose(n, 5)}") for n in range(4)]
    benchmark_df = make_df(spark, [*items, items[0]], SCHEMAS["benchmark"])
    docs_df = documents(
        spark,
        make_document_rows(
            [
                f"{instruction} {generate_prose('own')}",
                f"other {items[2][1].split(maxsplit=1)[1]}",
            ]
        ),
    )
    # The instruction's 56 shingles each have weight 4. The item's five unique shingles have weight 16,
    # as does the shingle containing the replaced first word.
    expected = [(1, 2, (55 * 4 + 5 * 16) / (56 * 4 + 6 * 16))]
    for config in (SearchConfig(), SearchConfig(part_bytes=1)):
        matches_df = decontamination.find_benchmark_matches(
            docs_df, benchmark_df, config
        )
        assert rows(matches_df.select("doc_id", "item_id", "similarity")) == expected


def test_ignores_null_and_short_items_and_keeps_clean_edge_case_rows(spark):
    items = [
        (None, BENCHMARK_ITEMS[1][1]),
        BENCHMARK_ITEMS[2],
        BENCHMARK_ITEMS[2],
        (8, None),
        (9, ""),
        (10, "Two words"),
    ]
    clean_rows = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (3, "one", "en", "web"),
        (None, generate_prose(1), None, None),
    ]
    contaminated_rows = [
        (3, BENCHMARK_ITEMS[1][1], "en", "web"),
        *[(None, BENCHMARK_ITEMS[2][1], None, None)] * 2,
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    for benchmark_rows, expected in (
        (items, clean_rows),
        ([], clean_rows + contaminated_rows),
    ):
        decontaminated_df = decontamination.remove_contaminated(
            docs_df, make_df(spark, benchmark_rows, SCHEMAS["benchmark"])
        )
        assert kept_records(decontaminated_df) == sorted(expected, key=repr)


def test_finds_item_spanning_chunk_boundary(spark, benchmark):
    padding, (item_id, item) = "é " * (2**19 // 3 - 20), BENCHMARK_ITEMS[3]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, make_document_rows([f"{padding}{item} {padding}"])), benchmark
    )
    end = len(padding) + len(item.rstrip("."))
    assert rows(matches_df.select("item_id", "start", "end", "similarity")) == [
        (item_id, len(padding), end, 1.0)
    ]
