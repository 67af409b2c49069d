"""Tests for query plan properties that only matter on large or skewed data, triggered here by low thresholds."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from drillbook.analytics import associations, behaviour
from drillbook.operators import joins
from drillbook.operators.ranking import top_n
from drillbook.plans.registry import named_queries
from drillbook.session import JOIN_SETTINGS, configure, temporary_settings
from drillbook.sources.readers import Dataset
from drillbook.store import reads
from drillbook.store.layout import ACCURACY
from tests.support import (
    assert_tables_equal,
    run_sql_definition,
    executed_plan,
    make_df,
    rows,
)

QUERIES = named_queries()


@pytest.fixture
def nothing_is_small(spark):
    settings = {
        joins.BROADCAST_LIMIT: "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(60_000, numPartitions=6).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )


@pytest.mark.parametrize("heavy_above", [0, 300])
def test_list_compaction_result_is_independent_of_skew_threshold(
    spark, odd_dir, heavy_above
):
    compacted_df = behaviour.compact_lines(
        Dataset(spark, odd_dir).lines(), heavy_above=heavy_above
    )
    assert_tables_equal(
        compacted_df,
        run_sql_definition(odd_dir, "list_compaction").select(["category", "line"]),
    )


def test_very_long_line_is_fully_validated(spark):
    # Synthetic lines, one with a malformed last token.
    text = "7_0_" + ",".join(["123456"] * 300_000)
    lines_df = make_df(spark, [(text,), (f"{text}x",)], "line string")
    validated_df = lines_df.select(
        behaviour.count_line_events().alias("n_events"),
        behaviour.get_quarantine_reason().alias("reason"),
    )
    assert rows(validated_df) == [(299_999, "bad_question_id"), (300_000, None)]
    assert behaviour.events(lines_df).count() == 599_999


def test_large_catalogue_is_not_broadcast(spark, small_dir, nothing_is_small):
    assert "Broadcast" not in executed_plan(QUERIES["weak_points"](spark, small_dir))


def test_is_broadcastable_accounts_for_string_length(spark):
    with temporary_settings(spark, {joins.BROADCAST_LIMIT: "1000"}):
        assert joins.is_broadcastable(spark.range(10).withColumn("text", F.lit("x")))
        assert not joins.is_broadcastable(
            spark.range(10).withColumn("text", F.lit("x" * 100))
        )


@pytest.mark.parametrize("key_type", ["long", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_join_splits_hot_key_joined_to_its_own_aggregate(
    spark, skewed, nothing_is_small, how, key_type
):
    df = skewed.withColumn("key", F.col("key").cast(key_type))
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    with temporary_settings(spark, settings):
        assert "skew=true" in executed_plan(
            joins.lookup_join(df, df.groupBy("key").count(), "key", how)
        )


def test_salted_join_spreads_duplicate_hot_key_rows_without_data_loss(
    spark, skewed, nothing_is_small
):
    keys_df = skewed.select("key")
    lookup_df = spark.range(60_000).toDF("key")
    with temporary_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"},
    ):
        joined_df = joins.salted_lookup_join(
            keys_df, lookup_df, "key", keys_df.sample(0.05, seed=0)
        )
        partition_sizes = [
            n_rows
            for _, n_rows in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert rows(joined_df) == rows(keys_df)
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(top_n(skewed, ["key"], ["id"], 3).where("key = 0")),
    )


def test_weak_points_parses_each_line_once_and_shuffles_only_counts(spark, small_dir):
    plan = executed_plan(QUERIES["weak_points"](spark, small_dir))
    assert plan.count("RLIKE") == 1
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == [
        "user_id",
        "question_id",
    ]
    assert plan.count("ReadSchema: struct<line:string>") == 3


@pytest.mark.parametrize(
    "name, first_keys",
    [
        ("behaviour_events", []),
        ("question_narrow", []),
        ("question_point_map", ["question_id"]),
        ("list_rate", ["user_id"]),
        ("user_point_rates", ["user_id", "question_id"]),
        ("record_point_counts", ["category", "question_id"]),
        ("cell_latest", ["row_key"]),
        ("cell_typed_record", ["row_key"]),
        ("cell_point_get", ["row_key", "store_table"]),
    ],
)
def test_query_shuffles_by_key_once_per_grouping(spark, small_dir, name, first_keys):
    plan = executed_plan(QUERIES[name](spark, small_dir))
    assert re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", plan) == first_keys


def test_range_scans_aggregate_only_requested_columns(spark, small_dir):
    plan = executed_plan(QUERIES["cell_range_scan"](spark, small_dir))
    assert re.search(
        r"partial_max_by.*\n(.*\n){0,3}.*BroadcastHashJoin.*qualifier.*LeftSemi", plan
    )


def test_weak_point_rules_use_no_python_udfs(spark, small_dir):
    plans = []

    def capture_plan(df):
        plans.append(executed_plan(df))
        return df

    with mock.patch.object(associations, "materialize", capture_plan):
        capture_plan(QUERIES["weak_point_rules"](spark, small_dir))
    assert len(plans) == 3 and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_ensure_parallelism_repartitions_only_inputs_with_few_partitions(spark):
    n_cores = spark.sparkContext.defaultParallelism
    parallel_df = spark.range(100, numPartitions=n_cores)
    assert joins.ensure_parallelism(parallel_df) is parallel_df
    assert (
        joins.ensure_parallelism(parallel_df.coalesce(1))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == n_cores
    )


def test_scan_pushes_down_row_key_bounds(spark, small_dir):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(
            reads.scan(Dataset(spark, small_dir).cells(), ACCURACY, "2", "3")
        )
    assert "GreaterThanOrEqual(row_key,2)" in plan and "LessThan(row_key,3)" in plan


def test_configure_preserves_user_overrides(spark):
    session = spark.newSession()
    overridden_key = "spark.sql.autoBroadcastJoinThreshold"
    unset_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    session.conf.set(overridden_key, "5m")
    configure(session)
    assert (session.conf.get(overridden_key), session.conf.get(unset_key)) == (
        "5m",
        JOIN_SETTINGS[unset_key],
    )
