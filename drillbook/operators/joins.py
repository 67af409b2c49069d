"""Skew-resistant joins and row expansions that distribute hot keys across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from drillbook.operators.running import with_position
from drillbook.session import parallelism
from drillbook.sources.workspace import materialize

BROADCAST_LIMIT = "spark.drillbook.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 128 * 2**20

# Estimated size of a row in a broadcast hash table, excluding string data.
_BYTES_PER_ROW = 24
_BYTES_PER_COLUMN = 8

# Estimated broadcast size of a dictionary-encoded table: a byte and an integer per id, in one map per id block.
_BYTES_PER_PACKED_ID = 5
_BYTES_PER_PACKED_BLOCK = 112

ROWS_PER_TASK = "spark.drillbook.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000

_SALT_RUN_LENGTH = 4096
_ID_BLOCK_BITS = 7


def fits_broadcast(table: DataFrame, n_rows: int, string_bytes: int = 0) -> bool:
    """Return whether a table of the given size fits the broadcast limit. Assumes numeric, datetime or string columns."""
    limit = int(
        table.sparkSession.conf.get(BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_LIMIT))
    )
    return (
        n_rows * (_BYTES_PER_ROW + _BYTES_PER_COLUMN * len(table.columns))
        + string_bytes
        <= limit
    )


def is_broadcastable(table: DataFrame, source: DataFrame | None = None) -> bool:
    """Measure a table and return whether it fits the broadcast limit.

    If ``source`` is given, it is measured instead to avoid computing the table twice. The table must
    have no more rows than ``source`` and no additional string data.
    """
    return fits_broadcast(table, *_measure_size(table, source))


def _measure_size(table: DataFrame, source: DataFrame | None = None) -> tuple[int, int]:
    size_exprs = [
        F.sum(F.octet_length(name)) for name, dtype in table.dtypes if dtype == "string"
    ]
    n_rows, *string_bytes = (
        (table if source is None else source).agg(F.count("*"), *size_exprs).first()
    )
    return n_rows, sum(filter(None, string_bytes))


def broadcast_if_small(table: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the table fits the broadcast limit, to avoid shuffling the other side of the join."""
    return F.broadcast(table) if is_broadcastable(table, source) else table


def lookup_join(
    df: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup ``table`` to a possibly skewed ``df`` with an inner, left, semi or anti join.

    Unless the table has a broadcast hint, both sides are shuffled, and adaptive query execution (AQE)
    either broadcasts a side that turns out to be small or splits skewed partitions. AQE cannot split a
    side that comes directly from an aggregation on the same keys, so the first join key is compared
    through an equivalent expression to force a separate shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in key_aliases.items()]
    if isinstance(df.schema[keys[0]].dataType, IntegralType):
        key_pairs[0] = tuple(F.bitwise_not(key_col) for key_col in key_pairs[0])
    else:
        key_pairs.append(tuple(F.hash(key_col) for key_col in key_pairs[0]))
    condition = [left == right for left, right in key_pairs]
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def id_block(key: str) -> Column:
    """Return an id's block index, where each block covers 128 consecutive integers."""
    return F.shiftright(key, _ID_BLOCK_BITS)


def lookup_join_by_id(
    df: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left ``lookup_join`` against a table with at most a few rows per integer ``key``.

    If the table fits the broadcast limit, either as is or dictionary-encoded, it is broadcast and ``df`` is not
    shuffled. Otherwise the join key is ``id_block``, which co-locates adjacent ids to improve shuffle compression
    and downstream partial aggregation. Sparse ids simply get one block each.
    """
    if is_broadcastable(table, source):
        return lookup_join(df, F.broadcast(table), key, how)
    matches = F.sort_array(F.collect_list(F.struct(*table.drop(key).columns)))
    matches_by_id = materialize(
        table.dropna(subset=key).groupBy(key).agg(matches.alias("_matches"))
    )
    inline_fn = {"inner": F.inline, "left": F.inline_outer}[how]

    if encoded := _dictionary_encode(matches_by_id, key):
        codes, dictionary = map(F.broadcast, encoded)
        with_codes = df.join(codes, id_block(key) == F.col("_block"), how)
        with_codes = with_codes.select(
            *df.columns,
            F.try_element_at("_by_id", _offset_in_block(key)).alias("_code"),
        )
        return with_codes.join(dictionary, "_code", how).select(
            *df.columns, inline_fn("_matches")
        )

    # As in ``lookup_join``, force a separate shuffle so that AQE can split a skewed block.
    joined = df.join(
        _group_into_blocks(matches_by_id, key, "_matches"),
        F.bitwise_not(id_block(key)) == F.bitwise_not("_block"),
        how,
    )
    return joined.select(
        *df.columns, inline_fn(F.try_element_at("_by_id", _offset_in_block(key)))
    )


def _offset_in_block(key: str) -> Column:
    return F.col(key).bitwiseAND(2**_ID_BLOCK_BITS - 1).cast("byte")


def _group_into_blocks(df: DataFrame, key: str, value_col: str) -> DataFrame:
    entries = F.collect_list(F.struct(_offset_in_block(key), value_col))
    return df.groupBy(id_block(key).alias("_block")).agg(
        F.map_from_entries(entries).alias("_by_id")
    )


def _dictionary_encode(
    matches_by_id: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Return per-block id-to-``_code`` maps and a ``_code``-to-``_matches`` dictionary, or None if too large to broadcast.

    Ids with identical matches, such as questions on the same point, share a code, so each takes only a few bytes.
    """
    n_ids, n_blocks = matches_by_id.agg(
        F.count("*"), F.count_distinct(id_block(key))
    ).first()
    code_bytes = n_ids * _BYTES_PER_PACKED_ID + n_blocks * _BYTES_PER_PACKED_BLOCK
    if not fits_broadcast(matches_by_id, 0, code_bytes):
        return None
    distinct_matches = materialize(matches_by_id.select("_matches").distinct())
    values = distinct_matches.select(F.inline("_matches"))
    n_values, string_bytes = _measure_size(values)
    # A row nested in an array takes up to twice its usual size.
    if not fits_broadcast(values, 2 * n_values, string_bytes + code_bytes):
        return None
    dictionary = with_position(distinct_matches, [], ["_matches"], "_code").withColumn(
        "_code", F.col("_code").cast("int")
    )
    return (
        _group_into_blocks(
            matches_by_id.join(F.broadcast(dictionary), "_matches"), key, "_code"
        ),
        dictionary,
    )


def salted_lookup_join(
    df: DataFrame, table: DataFrame, key: str, sample: DataFrame, fraction: float = 1.0
) -> DataFrame:
    """Perform a salted inner lookup join, for rows read directly from files in a plan without AQE.

    Each key gets salts in proportion to its frequency in ``sample``, which holds a ``fraction`` of the rows.
    The sample affects only load balancing, not the result. The salt is derived from the input partition id,
    so it also distributes duplicate rows and is deterministic across task retries.
    """
    key_counts = materialize(sample.groupBy(key).count())
    n_sampled = key_counts.agg(F.sum("count")).first()[0] or 1
    n_tasks = get_task_count(df.sparkSession, n_sampled / fraction)
    salt_counts = key_counts.select(
        key, F.ceil(F.col("count") * n_tasks / n_sampled).alias("_n_salts")
    )
    # Safe to broadcast: there are fewer keys with multiple salts than there are tasks.
    hot_keys = F.broadcast(salt_counts.filter(F.col("_n_salts") > 1))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted = df.withColumn("_salt", F.spark_partition_id()).join(hot_keys, key, "left")
    salted = salted.withColumn("_salt", F.col("_salt") % n_salts).drop("_n_salts")
    replicated = table.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.drop("_n_salts"), [key, "_salt"]).drop("_salt")


def get_task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the task count needed to stay within ``ROWS_PER_TASK``, but at least the session's ``parallelism``."""
    limit = int(spark.conf.get(ROWS_PER_TASK, str(_DEFAULT_ROWS_PER_TASK)))
    return max(parallelism(spark), math.ceil(n_rows / limit))


def spread(df: DataFrame, *columns: str | Column, n_rows: float = 0) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce small but compute-heavy partitions.

    The partition count scales with ``n_rows``, the total number of rows the tasks will hold in memory.
    """
    return df.repartition(get_task_count(df.sparkSession, n_rows), *columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan only if it would leave at least half the cores idle, e.g. when reading a few gzip files."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode the inclusive range ``first`` to ``last`` into column ``name``, dropping rows with an empty range.

    Ranges are split into chunks and repartitioned before being expanded, so a very long range does
    not create a straggler task.
    """
    chunk_start = F.col("_stretch")
    chunks = df.filter(first <= last).withColumn(
        "_stretch",
        F.explode(
            F.sequence(
                first.cast("long"),
                last.cast("long"),
                F.lit(_SALT_RUN_LENGTH).cast("long"),
            )
        ),
    )
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (_SALT_RUN_LENGTH - 1), last)
    )
    return (
        spread(chunks, *chunks.columns)
        .withColumn(name, F.explode(chunk_values))
        .drop("_stretch")
    )
