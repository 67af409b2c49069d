"""Helpers for applying vectorized functions to document text and filtering rows by the results."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from drillbook.operators.joins import broadcast_if_small
from drillbook.session import configure, get_unset_settings

_SLICE_BYTES = 2**19

# Both the executor and its Python workers hold each batch off-heap and retain that memory afterwards.
_TEXT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply ``session.configure`` and use small Arrow batches, unless the batch size is already set."""
    for name, value in get_unset_settings(spark, _TEXT_SPARK_CONF).items():
        spark.conf.set(name, value)
    return configure(spark)


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def to_valid_utf8(name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid byte sequences, so tasks can assume valid UTF-8."""
    return F.make_valid_utf8(text_or_empty(name)).alias(name)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized element gets its own slice."""
    cum_sizes = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_sizes, cum_sizes[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(
    batches: Iterator[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to keep derived arrays small."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), n_bytes
        ):
            yield batch[row_slice]


def annotate(
    documents: DataFrame,
    annotate_fn: Callable[[pa.StringArray], Sequence],
    annotation_ddl: str,
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``passthrough_cols`` plus the columns that ``annotate_fn`` computes from its text.

    ``annotate_fn`` runs on executors. It takes one or more texts and returns a sequence of values for each
    column in ``annotation_ddl``.
    """
    df = documents.select(*passthrough_cols, to_valid_utf8())
    passthrough_fields = [
        StructField(field.name, field.dataType) for field in df.schema.fields[:-1]
    ]
    annotation_schema = StructType.fromDDL(annotation_ddl)
    schema = StructType(passthrough_fields + annotation_schema.fields)
    types = to_arrow_schema(annotation_schema).types

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(annotate_fn(batch["text"]), types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[:-1], *arrays], schema.names)

    return df.mapInArrow(annotate_batches, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with cloudpickle to include its code, which Spark's default pickling omits."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def group_by_text(
    values: np.ndarray | pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Group ``values`` into one list per text. ``text_indices`` gives each value's text and must be ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )


def row_hash(*columns: str) -> Column:
    """Hash the text columns that a result depends on, to distinguish rows with duplicate or null IDs."""
    return F.xxhash64(*(text_or_empty(name) for name in columns)).alias("row_hash")


def filter_by_row_hash(
    documents: DataFrame, row_keys: DataFrame, hash_cols: Sequence[str], how: str
) -> DataFrame:
    """Semi- or anti-join documents to materialized ``row_keys`` on ``doc_id`` and the ``row_hash`` of ``hash_cols``.

    The keys are broadcast if their measured size is small enough, which avoids shuffling the text.
    """
    join_keys = broadcast_if_small(
        row_keys.select("doc_id", "row_hash").toDF("listed_id", "listed_hash")
    )
    df = documents.select(
        F.struct("*").alias("document"), "doc_id", row_hash(*hash_cols)
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("listed_id")) & (
        F.col("row_hash") == F.col("listed_hash")
    )
    return df.join(join_keys, join_condition, how).select("document.*")
