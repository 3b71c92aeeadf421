"""Tests for the utilities that handle large, skewed data and for the physical plans of key queries."""

from __future__ import annotations

import random
import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridegrid.cli import available_queries
from ridegrid.operators.snapshots import parse_snapshot_events
from ridegrid.plans.joins import BROADCAST_LIMIT_KEY, fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import (
    checkpoint,
    checkpoint_iterations,
    checkpoint_with_stats,
    checkpoint_small_partitions,
    get_shared_dir,
)
from ridegrid.plans.ordered import with_previous, with_previous_chunked, with_rank
from ridegrid.plans.quantiles import compute_exact_quantiles
from ridegrid.session import overriding
from ridegrid.sources.snapshot_folders import load_snapshots
from ridegrid.sources.warehouse import read_table
from tests.building import make_df
from tests.comparing import assert_same_rows

QUERIES = available_queries()


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id"))
    return spark.range(4000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = make_df(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    assert_same_rows(
        skew_safe_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcast):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(
            skewed, make_df(spark, "key bigint", [(0,)]), ["key"]
        )
        assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


def test_fits_broadcast_uses_measured_size_in_bytes(spark):
    with overriding(spark, {BROADCAST_LIMIT_KEY: "1000"}):
        assert fits_broadcast(make_df(spark, "text string", [("x" * 900,)]))
        assert not fits_broadcast(make_df(spark, "text string", [("x" * 1000,)]))
        long_array = F.sequence("id", F.lit(500)).alias("cells")
        assert not fits_broadcast(spark.range(1).select(long_array))
        assert not fits_broadcast(spark.range(100))


def test_with_previous_finds_rows_across_empty_chunks(spark):
    rng = random.Random(3)
    sizes = [1, 9, 300]
    times = {
        key: sorted(rng.sample(range(-500, 500), size))
        for key, size in enumerate(sizes)
    }
    df = make_df(
        spark, "key bigint, at bigint", [(k, ts) for k in times for ts in times[k]]
    )
    result = with_previous(df, ["key"], ["at"], [], F.floor(F.col("at") / 10))
    expected = [
        (key, *pair)
        for key, values in times.items()
        for pair in zip(values, [None, *values])
    ]
    assert_same_rows(
        result.select("key", "at", F.col("previous.at").alias("before")), expected
    )


def test_rows_with_same_key_and_timestamp_are_chunked_by_count(spark):
    df = spark.range(1000).select(
        F.lit(999_999).alias("key"), F.lit(0).alias("at"), "id"
    )
    result = with_previous_chunked(df, ["key"], ["at", "id"], [], stretch_rows=64)
    assert (
        max(row["count"] for row in result.groupBy("stretch").count().collect()) <= 64
    )
    previous_id = F.col("previous.id").alias("before")
    assert_same_rows(
        result.select("id", previous_id), zip(range(1000), [None, *range(999)])
    )


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
@pytest.mark.parametrize("sizes", [{None: 200, 1: 20, 2: 21}, {None: 3, 1: 1, 2: 200}])
def test_small_groups_are_not_chunked_and_duplicates_are_dropped(
    spark, sizes, broadcast_bytes
):
    times = {key: [None, *range(size - 1)] for key, size in sizes.items()}
    df = make_df(
        spark, "key bigint, at bigint", [(k, ts) for k in times for ts in times[k]] * 2
    )
    options = {"stretch_rows": 64, "whole_rows": 40, "drop_copies": True}
    with overriding(spark, {BROADCAST_LIMIT_KEY: broadcast_bytes}):
        result = checkpoint(with_previous_chunked(df, ["key"], ["at"], [], **options))
    assert (
        max(row["count"] for row in result.groupBy("key", "stretch").count().collect())
        <= 64
    )
    previous_at = F.col("previous.at").alias("before")
    is_first = F.col("previous").isNull()
    pairs = [
        (key, *pair)
        for key, values in times.items()
        for pair in zip(values, [None, *values])
    ]
    expected = [(key, ts, previous_ts, ts is None) for key, ts, previous_ts in pairs]
    assert_same_rows(result.select("key", "at", previous_at, is_first), expected)


def test_checkpoint_iterations_does_not_modify_session_config(spark, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "set", lambda *_: pytest.fail("a setting was changed")
    )
    counts_df = (
        checkpoint_iterations(spark.range(10).repartition(2)).groupBy("id").count()
    )
    assert "AdaptiveSparkPlan" in get_final_plan(counts_df)


def test_checkpoint_small_partitions_coalesces_only_tiny_partitions(spark):
    def make_shuffled(num_rows):
        return (
            spark.range(num_rows)
            .select(F.xxhash64("id").alias("key"))
            .repartition("key")
        )

    with overriding(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
    ):
        checkpointed = (
            checkpoint(make_shuffled(10**6)),
            checkpoint_small_partitions(make_shuffled(10**6)),
            checkpoint_small_partitions(make_shuffled(100)),
        )
    assert [
        df.select(F.spark_partition_id()).distinct().count() for df in checkpointed
    ] == [1, 8, 1]


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(900).select(
        (F.col("id") % 9 == 0).alias("key"), (-F.col("id")).alias("at")
    )
    expected_rank = F.row_number().over(Window.partitionBy("key").orderBy("at")) - 1
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(
            with_rank(df, ["key"], "at"), df.withColumn("rank", expected_rank)
        )


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = [[5.0], [-1.0, 1e9], [2.0] * 50 + [3.0]]
    groups += [rng.normal(0, 99, 999), rng.random(500) / 99]
    quantiles = {"low": 0.0, "quarter": 0.25, "half": 0.5, "tail": 0.95, "high": 1.0}
    rows = [
        (key, float(value)) for key, values in enumerate(groups) for value in values
    ]
    result = compute_exact_quantiles(
        make_df(spark, "key bigint, x double", rows), ["key"], "x", quantiles
    )
    expected = [
        (
            key,
            len(values),
            np.mean(values),
            *np.quantile(values, list(quantiles.values())),
        )
        for key, values in enumerate(groups)
    ]
    assert_same_rows(result, expected)


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(100)
    for _ in range(4):
        df = checkpoint_with_stats(df.join(df, "id"))
    assert df.count() == 100
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/work"})
        )
        == "hdfs:/work"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session("yarn", {}))


def test_congestion_plan_parses_computes_cells_and_shuffles_once(spark, tables):
    plan = get_final_plan(QUERIES["cell_congestion"](spark, tables))
    assert plan.count("Exchange ") == 1
    assert plan.count("array_distinct") == 1
    assert plan.count("RLIKE") == 6
    assert "partial_avg" in plan
    assert re.search(r"FileScan parquet \[([^\]]*)\]", plan)[1].count(",") == 5


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("trip_cell_times", 1, 0),
        ("trip_cells_exact", 1, 0),
        ("congestion_by_calendar_slot", 1, 1),
        ("supply_demand_ratio", 2, 1),
        ("neighbourhood_ratio", 2, 2),
        ("cell_net_flow", 1, 2),
        ("driver_tracks", 1, 4),
        ("driver_cell_visits", 1, 5),
    ],
)
def test_tables_are_scanned_once_without_python_udfs(
    spark, tables, name, scans, shuffles
):
    plan = get_final_plan(QUERIES[name](spark, tables))
    assert plan.count("FileScan") == scans
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name", ["area_supply_demand", "congestion_requests", "order_nearest_driver"]
)
def test_range_joins_are_planned_as_equi_joins(spark, tables, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_final_plan(QUERIES[name](spark, tables))
    )


@pytest.mark.parametrize(
    "name", ["filter_date_range", "congestion_requests", "cell_congestion"]
)
def test_date_range_filter_is_pushed_down_to_trip_scan(spark, tables, name):
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(QUERIES[name](spark, tables))
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(tpep_pickup_datetime", plan
    )


def test_batch_path_filter_is_pushed_down_to_snapshot_scan(spark, tables):
    batch_df = parse_snapshot_events(
        read_table(spark, tables, "file_events")
    ).distinct()
    snapshots_df = load_snapshots(batch_df, read_table(spark, tables, "snapshot_lines"))
    with overriding(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(file_path",
            get_final_plan(snapshots_df),
        )
