"""Read and write compact binary files of token ids, sorted by ascending document id.

Documents are range-partitioned by id, and each task tokenizes its partition and streams it to files.
The file layout is as follows (all numbers are little-endian):

    data            concatenated token ids of all documents, encoded with ``patched_blocks``
    block index     int64 start offset of each block, followed by the end offset of the last block
    document index  for each document: int64 id, uint8 null flag for the id, int64 token count
    footer          int64 block count, int64 document count, and the eight ``MAGIC`` bytes

The two indexes allow random access to any document without decoding unrelated blocks.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drillbook.llm import patched_blocks
from drillbook.llm.documents import (
    row_hash,
    slice_by_size,
    share,
    text_slices,
    to_valid_utf8,
)
from drillbook.llm.files import open_file, write_files, read_manifest
from drillbook.llm.patched_blocks import BLOCK_SIZE
from drillbook.llm.token_ids import Encoder
from drillbook.operators.joins import spread

MAGIC = b"PFORIDS1"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])
_FOOTER_FORMAT = "<qq8s"
_TOKEN_BATCH_SIZE = 1024 * BLOCK_SIZE


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    percentile: float = 90.0,
    file_tokens: int = 2**27,
) -> None:
    """Tokenize each text without truncation, append ``eos_token_id``, and write the token ids to a new ``folder``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that is only read on the driver. ``percentile`` controls the
    bit width of each block, and a file rolls over once it reaches ``file_tokens`` tokens. A null or empty text
    yields only the EOS token. Null ids sort first, and rows with the same id are all written, ordered by text hash.
    """
    encoder = share(
        documents.sparkSession,
        Encoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    eos_bytes = struct.pack("<I", eos_token_id)

    def write_file(
        stream: pa.NativeFile,
        first_batch: pa.RecordBatch,
        remaining: Iterator[pa.RecordBatch],
    ) -> tuple[int, int]:
        writer = _FileWriter(stream, percentile)
        for batch in chain([first_batch], remaining):
            writer.add(
                batch["doc_id"],
                [ids + eos_bytes for ids in encoder.value(batch["text"])],
            )
            if writer.n_tokens >= file_tokens:
                break
        return writer.finish()

    rows = documents.select(
        F.col("doc_id").cast("long"), row_hash("text"), to_valid_utf8()
    )
    # The order of identical rows is irrelevant, so salt the sort key with the input partition id to spread them across tasks.
    sorted_rows = rows.withColumn("origin", F.spark_partition_id()).orderBy(
        "doc_id", "row_hash", "origin"
    )
    write_files(
        sorted_rows.select("doc_id", "text"), folder, ".ids", text_slices, write_file
    )


class _FileWriter:
    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.stream, self.percentile = stream, percentile
        self.n_tokens = self.n_bytes = 0
        self.block_starts = []
        self.documents = []
        self.pending = b""

    def add(self, doc_ids: pa.Array, encoded: list[bytes]) -> None:
        entries = np.zeros(len(encoded), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["is_null"] = doc_ids.fill_null(0), doc_ids.is_null()
        entries["n_tokens"] = [len(ids) // 4 for ids in encoded]
        self.documents.append(entries)
        self.n_tokens += int(entries["n_tokens"].sum())

        ids = np.frombuffer(b"".join([self.pending, *encoded]), "<u4")
        aligned_length = len(ids) - len(ids) % BLOCK_SIZE
        self._write_blocks(ids[:aligned_length])
        self.pending = ids[aligned_length:].tobytes()

    def _write_blocks(self, ids: np.ndarray) -> None:
        for offset in range(0, len(ids), _TOKEN_BATCH_SIZE):
            data, starts = patched_blocks.encode(
                ids[offset : offset + _TOKEN_BATCH_SIZE], self.percentile
            )
            self.block_starts.append(starts + self.n_bytes)
            self.n_bytes += self.stream.write(data.tobytes())

    def finish(self) -> tuple[int, int]:
        self._write_blocks(np.frombuffer(self.pending, "<u4"))
        starts = np.concatenate([*self.block_starts, [self.n_bytes]])
        entries = np.concatenate(self.documents)
        self.stream.write(starts.astype("<i8").tobytes() + entries.tobytes())
        self.stream.write(
            struct.pack(_FOOTER_FORMAT, len(starts) - 1, len(entries), MAGIC)
        )
        return len(entries), self.n_tokens


class TokenFile:
    """Random-access reader for a token file. ``offsets`` holds the token boundaries of the entries in ``documents``."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        footer_start = stream.size() - struct.calcsize(_FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(_FOOTER_FORMAT), max(footer_start, 0))
        if footer_start < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is not a complete file of token ids.")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER_FORMAT, footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_DTYPE.itemsize * n_documents
        indexes = stream.read_at(index_size, footer_start - index_size)
        self._block_starts = np.frombuffer(indexes, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.offsets = np.cumulative_sum(
            self.documents["n_tokens"], include_initial=True
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        ids = np.empty(stop - start, "<u4")
        for offset in range(start, stop, _TOKEN_BATCH_SIZE):
            ids[offset - start :][:_TOKEN_BATCH_SIZE] = self._decode(
                offset, min(offset + _TOKEN_BATCH_SIZE, stop)
            )
        return ids

    def _decode(self, start: int, stop: int) -> np.ndarray:
        starts = self._block_starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._stream.read_at(starts[-1] - starts[0], starts[0]), np.uint8
        )
        return patched_blocks.decode(data, starts[:-1] - starts[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` from token files.

    ``ids`` is an array, or a binary column of little-endian uint32 values if ``as_bytes`` is set.
    """
    # An unpartitioned window is safe here because the manifest has only one row per file.
    preceding_files = Window.orderBy("task", "number").rowsBetween(
        Window.unboundedPreceding, -1
    )
    files = read_manifest(spark, folder).select(
        "path", F.zeroifnull(F.sum("size").over(preceding_files)).alias("start")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(entry["path"]) as stream:
                yield from _read_documents(TokenFile(stream), entry["start"], as_bytes)

    ids_type = "binary" if as_bytes else "array<long>"
    return spread(files).mapInArrow(
        read_partition, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _read_documents(
    file: TokenFile, base_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for doc_slice in slice_by_size(file.documents["n_tokens"], _TOKEN_BATCH_SIZE):
        entries = file.documents[doc_slice]
        offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
        ids_per_doc = np.split(
            file.ids(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        columns = {
            "doc_id": pa.array(
                entries["doc_id"].copy(), mask=entries["is_null"].copy()
            ),
            "start": offsets[:-1] + base_offset,
            "n_tokens": np.diff(offsets),
            "ids": [
                ids.tobytes() if as_bytes else ids.astype(np.int64)
                for ids in ids_per_doc
            ],
        }
        yield pa.record_batch(columns)
