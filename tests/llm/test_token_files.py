"""Round-trip tests for the block codec and token files."""

import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from drillbook.llm import patched_blocks, queries, token_files, token_ids
from drillbook.llm.files import read_manifest
from drillbook.session import temporary_settings
from tests.llm.corpus import documents, make_document_rows, generate_prose
from tests.support import rows, stopping_at


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return token_ids.Encoder(Path(tokenizer_path()).read_text())


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
@pytest.mark.parametrize("n_values", [0, 1, 256, 257, 33 * 256])
def test_blocks_round_trip_at_every_bit_width(percentile, n_values):
    bit_widths = np.arange(32, -1, -1).repeat(256)[:n_values]
    values = np.random.default_rng(0).integers(2**bit_widths).astype(np.uint32)
    values[::300] = 2**32 - 1
    assert np.array_equal(
        patched_blocks.decode(*patched_blocks.encode(values, percentile))[:n_values],
        values,
    )


def test_outliers_do_not_increase_block_bit_width():
    values = 1_000_000 + np.arange(256, dtype=np.uint32) % 8
    values[[5, 200]] += 2**18
    data, _ = patched_blocks.encode(values)
    assert data[:7].tobytes() == (1_000_000).to_bytes(4, "little") + bytes([3, 2, 2])
    assert len(data) == 7 + 256 * 3 // 8 + 2 * 3


TEXT_FRAGMENTS = [
    *"aAéÉßÿ1.,!$_' \t\n\x0b\x1c\x00 ́Σİ漢😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@settings(database=None, deadline=None, max_examples=500)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_tokenization(encoder, plain_ids, texts):
    encoded = encoder(pa.array(texts, pa.string()))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        plain_ids(text)[:-1] for text in texts
    ]


def test_all_latin_1_characters_match_full_text_tokenization(encoder, plain_ids):
    text = " ".join(
        f"{char} a{char} {char}b Ab{char}c{char}{char} the{char}'s"
        for char in map(chr, range(256))
    )
    assert (
        np.frombuffer(encoder(pa.array([text]))[0], "<u4").tolist()
        == plain_ids(text)[:-1]
    )


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = Path(tokenizer_path("byte_bpe_50k.json")).read_text()
    text = "two  words\n"
    assert not token_ids.encodes_words_independently(json.loads(tokenizer_json))
    (encoded,) = token_ids.Encoder(tokenizer_json)(pa.array([text]))
    assert (
        np.frombuffer(encoded, "<u4").tolist()
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


def test_token_files_contain_all_texts_in_doc_id_order(
    spark, corpus, mixed_texts, plain_ids
):
    expected, start = [], 0
    for doc_id, ids in enumerate(map(plain_ids, mixed_texts)):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert (
        rows(
            queries.token_blocks(
                spark, corpus(documents=make_document_rows(mixed_texts)[::-1])
            )
        )
        == expected
    )


def test_writes_null_and_duplicate_ids_across_multiple_files(spark, output, plain_ids):
    records = [
        (None, "ba"),
        (-(2**63), None),
        *[(5, generate_prose(5, 50_000))] * 3,
        (2**63 - 1, "de"),
    ]
    docs_df = documents(spark, [(*record, None, None) for record in records[::-1]])
    token_files.write_tokens(docs_df, output, tokenizer_path(), 2, file_tokens=1000)
    # Simulate an orphaned partial file left by a lost executor.
    Path(output, "part-000000-0000-lost.ids").write_bytes(b"unfinished")
    results = token_files.read_tokens(spark, output).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in results] == [
        (doc_id, plain_ids(text)) for doc_id, text in records
    ]
    assert [row.start + row.n_tokens for row in results[:-1]] == [
        row.start for row in results[1:]
    ]
    assert read_manifest(spark, output).count() >= 3
    with pytest.raises(Exception, match="already exists"):
        token_files.write_tokens(docs_df, output, tokenizer_path(), 2)


def test_reads_arbitrary_token_ranges_and_rejects_truncated_file(
    spark, output, plain_ids
):
    token_files.write_tokens(
        documents(spark, make_document_rows([generate_prose(0, 900)])),
        output,
        tokenizer_path(),
        2,
    )
    data = next(Path(output).glob("*.ids")).read_bytes()
    token_file = token_files.TokenFile(pa.BufferReader(data))
    expected_ids = plain_ids(generate_prose(0, 900))
    for start, stop in ((0, 1), (255, 257), (256, 512), (700, len(expected_ids))):
        assert token_file.ids(start, stop).tolist() == expected_ids[start:stop]
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenFile(pa.BufferReader(data[:-1]))


def test_interrupted_export_is_unreadable_and_can_be_retried(spark, output, plain_ids):
    docs_df = documents(spark, make_document_rows(["ba de"]))
    export_dir = f"{output}/two words"
    with stopping_at("manifest"):
        token_files.write_tokens(docs_df, export_dir, tokenizer_path(), 2)
    with pytest.raises(FileNotFoundError, match="No finished write"):
        token_files.read_tokens(spark, export_dir)
    token_files.write_tokens(docs_df, os.path.relpath(export_dir), tokenizer_path(), 2)
    assert [
        row.ids for row in token_files.read_tokens(spark, export_dir).collect()
    ] == [plain_ids("ba de")]
    assert (
        read_manifest(spark, os.path.relpath(export_dir))
        .first()
        .path.startswith(f"file:{export_dir}/part-")
    )


def test_duplicate_rows_are_distributed_across_tasks(spark, output, plain_ids):
    docs_df = spark.range(400, numPartitions=8).selectExpr(
        "7 AS doc_id", "'ba de' AS text"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        token_files.write_tokens(docs_df, output, tokenizer_path(), 2)
    assert max(entry.n_rows for entry in read_manifest(spark, output).collect()) <= 200
    starts = rows(token_files.read_tokens(spark, output).select("start"))
    assert starts == [(i * len(plain_ids("ba de")),) for i in range(400)]
