"""Erase deleted accounts from the event lists, the store and its pending mutations so later runs cannot restore them."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drillbook.analytics import behaviour
from drillbook.functions.numbers import parse_integer
from drillbook.functions.rates import CATEGORIES, sum_columns
from drillbook.operators.joins import broadcast_if_small, lookup_join
from drillbook.session import run_concurrently
from drillbook.sources import folders, schemas
from drillbook.sources.readers import ListFolders, Source
from drillbook.sources.tables import Table
from drillbook.store.layout import ACCURACY, WEAK_POINTS


def _extract_user_id(df: DataFrame) -> Column:
    """Extract the user ID from a line, cell or mutation; return null if there is none."""
    if "line" in df.columns:
        return behaviour.parse_line_user_id()
    return F.when(
        F.col("store_table").isin(ACCURACY.table, WEAK_POINTS.table),
        parse_integer(F.col("row_key")),
    )


def _count_rows_by_table_and_user(
    tables: dict[str, DataFrame], count_column: str
) -> DataFrame:
    user_id_dfs = (
        df.select(F.lit(table), _extract_user_id(df)).toDF("source_table", "user_id")
        for table, df in tables.items()
    )
    return (
        reduce(DataFrame.union, user_id_dfs)
        .groupBy("source_table", "user_id")
        .agg(F.count("*").alias(count_column))
    )


def run(
    spark: SparkSession,
    lists: ListFolders,
    store: Source,
    mutation_log: Source,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write the five inputs to ``<output>/<table>``, excluding users whose accuracy row has a delete mutation.

    The deleted accounts and their row counts are persisted first, so a restart with the same ``run_id``
    (default: a digest of the input files) erases the same rows and reports the same counts. The inputs are not
    modified; their owner must expire them. Returns ``n_removed`` and ``n_left`` per table and user. Rows that
    belong to no user are counted under a null ``user_id``.
    """
    inputs = {f"{name}_lines": lists.read_whole(spark, name) for name in CATEGORIES}
    inputs["store_cells"] = store.read_checked(spark, schemas.CELLS)
    pending_mutations = inputs["store_mutations"] = mutation_log.read_checked(
        spark, schemas.MUTATIONS
    )
    run_id = run_id or folders.run_id(
        spark, [*lists.paths(), store.path, mutation_log.path], output
    )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{output}/{name}").replace(df, run_id)

    deletes = pending_mutations.filter(
        (F.col("op") == "delete") & (F.col("store_table") == ACCURACY.table)
    )
    deleted_accounts = (
        deletes.select(_extract_user_id(deletes).alias("user_id")).dropna().distinct()
    )
    deleted_accounts = broadcast_if_small(
        write_table("erased_accounts", deleted_accounts)
    )

    def join_deleted_accounts(how: str) -> dict[str, DataFrame]:
        keyed_inputs = {
            name: df.withColumn("user_id", _extract_user_id(df))
            for name, df in inputs.items()
        }
        return {
            name: lookup_join(df, deleted_accounts, "user_id", how).drop("user_id")
            for name, df in keyed_inputs.items()
        }

    removed_counts = write_table(
        "removed_counts",
        _count_rows_by_table_and_user(join_deleted_accounts("left_semi"), "n_removed"),
    )
    cleaned_dfs = run_concurrently(
        spark,
        *(
            partial(write_table, name, df)
            for name, df in join_deleted_accounts("left_anti").items()
        ),
    )
    counts = removed_counts.unionByName(
        _count_rows_by_table_and_user(dict(zip(inputs, cleaned_dfs)), "n_left"),
        allowMissingColumns=True,
    )
    count_columns = ["n_removed", "n_left"]
    return (
        counts.groupBy("source_table", "user_id")
        .agg(*sum_columns(*count_columns))
        .fillna(0, count_columns)
    )
