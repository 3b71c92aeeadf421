"""Tests for table storage: atomic commits, idempotent reruns and out-of-order incremental loads."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ridegrid.jobs.feed_check import check_feeds
from ridegrid.jobs.snapshot_history import SnapshotHistory
from ridegrid.jobs.trip_tables import (
    CleanTrips,
    DailyCongestion,
    MergedTrips,
    quarantine_trips,
)
from ridegrid.operators.snapshots import parse_snapshot_events
from ridegrid.operators.trips import filter_date_range
from ridegrid.parameters import REPORT_YEAR, Period
from ridegrid.queries import inputs
from ridegrid.queries.congestion_sql import DAILY_CONGESTION_UPSERT
from ridegrid.queries.snapshots_sql import SNAPSHOT_HISTORY_UPSERT
from ridegrid.queries.trips_sql import TRIPS_CLEAN, TRIPS_MERGE_DELIVERIES
from ridegrid.session import overriding
from ridegrid.sources.files import HadoopFolder
from ridegrid.sources.tables import (
    READER_GRACE_SETTING,
    RETIRED_MARKER,
    AppendTable,
    Commit,
    PartitionOverwriteTable,
    OverwriteTable,
    UpsertTable,
)
from ridegrid.sources.warehouse import read_table
from tests.building import make_df, message
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

SCHEMA = "value bigint, part bigint"


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (AppendTable, [(1, 1), (2, 2), (3, 2)]),
        (OverwriteTable, [(3, 2)]),
        (PartitionOverwriteTable, [(1, 1), (3, 2)]),
    ],
)
def test_incomplete_and_duplicate_commits_are_ignored(spark, tmp_path, kind, expected):
    path = f"{tmp_path}/odd [name]/"
    table = kind(spark, path, SCHEMA, "part")
    assert table.read().collect() == []
    table.write(make_df(spark, SCHEMA, [(1, 1), (2, 2)]), 0)
    table.write(make_df(spark, SCHEMA, [(7, 1)]), 1)
    next(tmp_path.glob(f"*/{table.commits()[1]}/_SUCCESS")).unlink()

    reopened = kind(spark, path, SCHEMA, "part")
    reopened.write(make_df(spark, SCHEMA, [(3, 2)]), 1)
    reopened.write(make_df(spark, SCHEMA, [(8, 1)]), 1)
    assert_same_rows(table.read(), expected)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(spark, str(tmp_path), SCHEMA, "part")
    table.write(make_df(spark, SCHEMA, [(1, 1), (2, 2)]))
    original_paths = set(table.folders())
    table.merge(
        make_df(spark, SCHEMA, [(3, 2)]),
        lambda existing_df, new_df: existing_df.union(new_df),
    )
    assert [path[-6:] for path in original_paths & set(table.folders())] == ["part=1"]
    assert_same_rows(table.read(), [(1, 1), (2, 2), (3, 2)])


def test_writer_deletes_own_superseded_commits_and_tombstones_others(spark, tmp_path):
    PartitionOverwriteTable(spark, str(tmp_path), SCHEMA, "part").write(
        make_df(spark, SCHEMA, [(0, 1)])
    )
    table = PartitionOverwriteTable(spark, str(tmp_path), SCHEMA, "part")
    with overriding(spark, {READER_GRACE_SETTING: "0"}):
        for rows in ([(1, 1), (1, 2)], [(2, 1)], [(3, 1)]):
            table.write(make_df(spark, SCHEMA, rows))
    assert [Commit.named(name).number for name in table.commits()] == [1, 3]
    assert [
        Commit.named(marker.name).number
        for marker in (tmp_path / RETIRED_MARKER).iterdir()
    ] == [0]
    assert_same_rows(table.read(), [(1, 2), (3, 1)])
    with pytest.raises(PermissionError):
        HadoopFolder(spark, str(tmp_path)).discard(table.commits()[0])


@pytest.mark.parametrize("store", ["mounted", "other"])
def test_put_fully_replaces_file_on_any_filesystem(spark, tmp_path, store):
    with overriding(spark, {"fs.viewfs.mounttable.swap.link./maps": tmp_path.as_uri()}):
        folder = HadoopFolder(
            spark, str(tmp_path) if store == "mounted" else "viewfs://swap/maps"
        )
    for content in (b"old map", b"new"):
        folder.put("ratio.txt", content)
    assert {file.name: file.read_text() for file in tmp_path.glob("*.txt")} == {
        "ratio.txt": "new"
    }
    assert not list(tmp_path.glob(".draft-*"))


def test_append_table_compacts_and_lists_commits_once_per_run(
    spark, tmp_path, monkeypatch
):
    find_calls, original_find = [], HadoopFolder.find
    monkeypatch.setattr(
        HadoopFolder, "find", lambda *args: find_calls.append(1) or original_find(*args)
    )
    with overriding(spark, {READER_GRACE_SETTING: "0"}):
        for batch_ids in (range(5), range(4, 17)):
            table = AppendTable(spark, str(tmp_path), SCHEMA)
            for batch_id in batch_ids:
                table.write(make_df(spark, SCHEMA, [(batch_id, 0)]), batch_id)
    assert len(find_calls) == 2
    assert [Commit.named(name).writes for name in table.commits()] == [8, 8, 1]
    assert_same_rows(table.read(), [(batch_id, 0) for batch_id in range(17)])


def test_upsert_writes_only_updated_keys_until_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "part", ["value"])
    table.write(make_df(spark, SCHEMA, [(3, key) for key in range(100)]))
    row_counts = []
    for value in (4, 9, 5, 1, 2, 6, 7):
        table.write(make_df(spark, SCHEMA, [(value, 0), (value - 1, 0)]))
        row_counts.append(spark.read.parquet(table.folders()[-1]).count())
    assert row_counts == [1] * 6 + [100] and len(table.folders()) == 1
    assert_same_rows(table.read(), [(9, 0), *((3, key) for key in range(1, 100))])


def test_clean_trips_rebuild_overwrites_and_date_reads_prune_partitions(
    spark, tables, tmp_path
):
    raw_df = inputs.load_raw_trips(spark, tables)
    spring = Period(date(2024, 3, 5), date(2024, 5, 1))
    for period in (Period(date(1960, 1, 1), date(2030, 1, 1)), spring, REPORT_YEAR):
        table = CleanTrips(spark, str(tmp_path))
        table.rebuild(raw_df, period)
    assert_matches_sql(table.read(), tables, TRIPS_CLEAN)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("commit", "month"), table.read()
    )
    assert_same_rows(table.read(spring), filter_date_range(table.read(), spring))
    plan = table.read(spring)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan


@pytest.mark.parametrize(
    ("kind", "statement"),
    [(MergedTrips, TRIPS_MERGE_DELIVERIES), (DailyCongestion, DAILY_CONGESTION_UPSERT)],
    ids=["trips", "congestion"],
)
def test_handles_out_of_order_and_duplicate_deliveries(
    spark, tables, tmp_path, kind, statement
):
    raw_df = inputs.load_raw_trips(spark, tables)
    month = F.month("delivered_on")
    for batch_filter in (month >= 9, month.between(4, 9), month > 12, month <= 4):
        kind(spark, str(tmp_path)).apply(raw_df.filter(batch_filter))
    expected = run_sql(tables, statement)
    result = kind(spark, str(tmp_path)).read()
    assert_same_rows(result.select(*expected.column_names), expected)
    if kind is MergedTrips:
        assert result.select(*raw_df.columns).exceptAll(raw_df).isEmpty()


def test_older_snapshot_run_never_overwrites_newer_run(spark, tables, tmp_path):
    events_df = parse_snapshot_events(read_table(spark, tables, "file_events"))
    lines_df = read_table(spark, tables, "snapshot_lines")
    history = SnapshotHistory(spark, str(tmp_path))
    is_odd_run = F.col("run_ms") % 2 == 1
    for batch_filter in (is_odd_run, ~is_odd_run, ~is_odd_run):
        history.load(events_df.filter(batch_filter), lines_df)
    assert_matches_sql(history.read(), tables, SNAPSHOT_HISTORY_UPSERT)


def test_quarantine_contains_exactly_the_raw_trips_without_cells(
    spark, tables, tmp_path
):
    raw_df = inputs.load_raw_trips(spark, tables)
    quarantine_trips(raw_df, f"{tmp_path}/rejects")
    unmatched_df = raw_df.join(
        inputs.load_cell_times(spark, tables), "trip_id", "left_anti"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").drop("verdict"), unmatched_df
    )


def test_malformed_messages_are_quarantined_unmodified(spark, tmp_path):
    # Synthetic messages: the second is a valid order but has too few fields for a ping.
    raw_df = make_df(
        spark,
        "ping_messages",
        [message(payload) for payload in ("1,2,3,4", "1,2,3", None)],
    )
    health_df = check_feeds(raw_df, raw_df, f"{tmp_path}/malformed")
    assert_same_rows(
        health_df.select("feed", "malformed"), [("pings", 2), ("orders", 1)]
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/malformed").select(
        "feed", "msg_value"
    )
    assert_same_rows(
        quarantined_df, [("pings", "1,2,3"), ("pings", None), ("orders", None)]
    )
