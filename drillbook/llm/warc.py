"""Write web pages to Zstandard-compressed WARC archives, and read such archives into a DataFrame.

Each file is streamed by a single task, which holds only a few records in memory regardless of the file size.
"""

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from drillbook.llm import warc_format
from drillbook.llm.documents import text_slices, to_valid_utf8
from drillbook.llm.files import open_file, write_files, read_manifest
from drillbook.operators.joins import broadcast_if_small, lookup_join, spread
from drillbook.sources.workspace import materialize

_RECORD_SCHEMA = (
    "path string, offset long, length long, error string, record_type string, record_id string, refers_to string, "
    "url string, date string, payload_bytes long, payload_digest string"
)
_BATCH_BYTES = 2**21


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 2**30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new ``output_dir`` and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID is written as a response and the others as revisit records.
    A null ID sorts lowest, and all rows tied for the largest ID are responses. The record ID identifies the
    page and payload, and is the fallback for a missing URL. Other columns are ignored, and empty input
    produces no archives.
    """
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    df = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url"),
        to_valid_utf8("html").alias("text"),
    )
    df = df.withColumn("content_key", F.sha2("text", 256))
    duplicates = df.where(F.octet_length("text") >= min_revisit_bytes).groupBy(
        "content_key"
    )
    duplicates = duplicates.agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_pages")
    ).where("n_pages > 1")
    df = lookup_join(
        df, broadcast_if_small(materialize(duplicates)), "content_key", "left"
    )
    refers_to = F.when(
        F.expr("n_pages > 1 AND NOT page_id <=> response_id"),
        _build_record_id("response_id"),
    )

    def serialize_batch(batch: pa.RecordBatch) -> list[bytes]:
        payloads = batch["text"].cast(pa.binary()).to_pylist()
        headers = (
            _build_headers(date, **row)
            for row in batch.drop_columns(["text"]).to_pylist()
        )
        return list(map(warc_format.format_record, headers, payloads))

    def write_archive(
        stream: pa.NativeFile, first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]
    ) -> tuple[int, int]:
        samples, n_records = serialize_batch(first), 0
        compressor = warc_format.initialize_archive(stream, samples, compression_level)
        for records in chain([samples], map(serialize_batch, rest)):
            stream.write(b"".join(map(compressor.compress, records)))
            n_records += len(records)
            if stream.tell() >= file_bytes:
                break
        return n_records, stream.tell()

    df = df.select(
        _build_record_id("page_id").alias("record_id"),
        refers_to.alias("refers_to"),
        "url",
        "text",
    )
    write_files(
        df,
        output_dir,
        ".warc.zst",
        lambda batches: text_slices(batches, _BATCH_BYTES),
        write_archive,
    )
    return read_manifest(pages.sparkSession, output_dir)


def _build_record_id(page_id_col: str) -> Column:
    return F.expr(
        f"concat('<urn:page:', coalesce(string({page_id_col}), ''), ':', left(content_key, 16), '>')"
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page ID from a record ID written by ``write_pages``; return null for any other ID."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("long")


def _build_headers(
    date: str, record_id: str, refers_to: str | None, url: str
) -> dict[str, str]:
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": refers_to,
        "WARC-Profile": warc_format.REVISIT_PROFILE,
    }
    target_uri = quote(url, safe=punctuation) or record_id.strip("<>")
    common_headers = {
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
    }
    return {
        **(revisit_headers if refers_to else {"WARC-Type": "response"}),
        **common_headers,
    }


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each externally written archive under a directory or glob."""
    return spark.read.load(
        pattern, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    ).select("path")


def read_records(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the archives at ``path`` into one row per record, with the fields of ``warc_format.Record``.

    Each record's checksum, version, required headers, length and digests are validated, even if the payload
    is not returned. An invalid record yields a row with its location and an ``error`` instead of failing the job.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA + ", payload binary" * with_payload)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with io.BufferedReader(open_file(path), _BATCH_BYTES) as stream:
                for record in warc_format.read_file(stream):
                    rows.append({"path": path, **vars(record)})
                    n_bytes += record.length + len(record.payload or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return spread(files.select("path").dropna()).mapInArrow(read_partition, schema)
