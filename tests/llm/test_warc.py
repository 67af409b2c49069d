"""Test WARC round trips and the parsing of hand-built and deliberately corrupted files."""

import hashlib
import io
import struct
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from drillbook.llm import queries, warc, warc_format
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMAS, generate_prose, stored
from tests.support import assert_tables_equal, make_df, rows


def record(body=b"text", version="WARC/1.0", **header_overrides):
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:example:1>",
        "WARC_Date": "2024-01-01T00:00:00Z",
        "WARC_Target_URI": "http://example.org/",
        "WARC_Block_Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Content_Length": len(body),
        **header_overrides,
    }
    lines = [
        version,
        *(
            f"{name.replace('_', '-')}: {value}"
            for name, value in headers.items()
            if value is not None
        ),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def compress_frame(content):
    return zstandard.ZstdCompressor(write_checksum=True).compress(content)


def read(data):
    return list(warc_format.read_file(io.BytesIO(data)))


def test_archived_pages_matches_reference_sql(spark, corpus, small_dir):
    texts = [row["html"] for row in stored(small_dir, "pages")] + EDGE_CASE_TEXTS
    texts += [*texts[::3], *["é" * 500, "x" * 999] * 3, "\r\n\r\nWARC/1.1\r\n\r\n"]
    data_dir = corpus(
        pages=[
            (n - 20, f"http://example.org/{n}", text) for n, text in enumerate(texts)
        ]
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{data_dir}/pages.parquet'"
        )
        assert_tables_equal(
            queries.archived_pages(spark, data_dir),
            pa.table(connection.sql(queries.ARCHIVED_PAGES_SQL)),
        )


def test_payloads_round_trip_through_dictionary_compressed_frames(spark, output):
    pages = [
        (n, f"http://example.org/{n}", f"<p>{generate_prose(n, 1500)}</p>")
        for n in range(500)
    ]
    files_df = warc.write_pages(
        make_df(spark, pages, SCHEMAS["pages"]).coalesce(1), output, file_bytes=1000
    )
    records_df = warc.read_records(warc.list_archives(spark, output))
    assert (
        rows(
            records_df.select(
                warc.parse_page_id("record_id").alias("id"),
                "url",
                F.col("payload").cast("string"),
            )
        )
        == pages
    )
    assert files_df.count() > 1

    last_record = records_df.orderBy(F.desc("offset")).first()
    data = Path(last_record.path.removeprefix("file:")).read_bytes()
    magic, n_bytes = struct.unpack("<II", data[:8])
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + n_bytes])
    )
    record_frame = data[last_record.offset : last_record.offset + last_record.length]
    assert magic == 0x184D2A5D
    assert (
        zstandard.ZstdDecompressor(dictionary)
        .decompress(record_frame)
        .endswith(last_record.payload + b"\r\n\r\n")
    )
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(record_frame)


def test_writes_all_null_and_duplicate_pages(spark, output):
    pages = [
        (None, None, "x" * 1000),
        *[(1, "http://example.org/é\r\nWARC-Type: x", "x" * 1000)] * 2,
    ]
    pages_df = make_df(spark, pages, SCHEMAS["pages"]).withColumns(
        {name: F.lit(0) for name in ("text", "content_key")}
    )
    results = (
        warc.read_records(warc.write_pages(pages_df, output))
        .orderBy("record_type")
        .collect()
    )
    assert [(row.error, row.record_type) for row in results] == [
        (None, "response")
    ] * 2 + [(None, "revisit")]
    assert results[0].url == "http://example.org/%C3%A9%0D%0AWARC-Type:%20x"
    assert (results[2].refers_to, results[2].payload_bytes, results[2].payload) == (
        results[0].record_id,
        1000,
        None,
    )


def test_empty_input_returns_no_records(spark, corpus):
    assert queries.archived_pages(spark, corpus()).isEmpty()


def test_supports_uncompressed_dictionary_and_other_skippable_frames():
    records = [record(generate_prose(n).encode()) for n in range(100)]
    dictionary = zstandard.train_dictionary(2048, records)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    dictionary_frame = (
        struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    )
    results = read(
        dictionary_frame
        + (struct.pack("<II", 0x184D2A50, 3) + b"any").join(map(compress, records))
    )
    assert [row.payload for row in results] == [
        generate_prose(n).encode() for n in range(100)
    ]


@pytest.mark.parametrize(
    "damaged, error",
    [
        (compress_frame(record(version="WARC/9")), "version"),
        (compress_frame(record(WARC_Date=None)), "missing header warc-date"),
        (
            compress_frame(record(WARC_Target_URI=None)),
            "missing header warc-target-uri",
        ),
        (
            compress_frame(record(WARC_Date="1 January 2024")),
            "malformed header warc-date",
        ),
        (
            compress_frame(record(WARC_Record_ID="record 1")),
            "malformed header warc-record-id",
        ),
        (compress_frame(record(Content_Length=3)), "content-length"),
        (compress_frame(record(Content_Length="four")), "content-length"),
        (compress_frame(record() * 2), "content-length"),
        (compress_frame(record().replace(b"text", b"next")), "digest"),
        (compress_frame(record(WARC_Payload_Digest="sha1:" + "A" * 32)), "digest"),
        (compress_frame(record())[:-4] + b"0000", "bad frame"),
        (compress_frame(record())[:40], "bad frame"),
        (b"noise" * 5000, "bad frame"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_reads_adjacent_records(damaged, error):
    valid_frame = compress_frame(record())
    first, corrupt, last = read(valid_frame + damaged + valid_frame)
    assert first.payload == last.payload == b"text"
    assert error in corrupt.error and (corrupt.offset, corrupt.length) == (
        len(valid_frame),
        len(damaged),
    )


@pytest.mark.parametrize(
    "date",
    ["2024", "2024-01-31", "2024-01-31T08:15Z", "2024-01-31T08:15:00.123456789Z"],
)
def test_accepts_dates_of_any_precision(date):
    assert read(compress_frame(record(WARC_Date=date)))[0].date == date


def test_handles_empty_and_truncated_files():
    assert read(b"") == []
    assert "ends within" in read(compress_frame(record())[:-1])[0].error
