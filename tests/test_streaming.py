"""Tests for streaming jobs under simulated stops, crashes, lagging feeds and malformed messages."""

from __future__ import annotations

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ridegrid.cli import parse_arguments, run
from ridegrid.parameters import DRIVER_TOPICS
from ridegrid.queries import (
    congestion_sql,
    inputs,
    maps_sql,
    snapshots_sql,
    streams_sql,
    trips_sql,
)
from ridegrid.sources.brokers import (
    ORDERS,
    PINGS,
    InboxSource,
    HeartbeatSource,
    read_order_stream,
    read_ping_stream,
)
from ridegrid.sources.replay import ArchiveReplay
from ridegrid.sources.snapshot_folders import SnapshotWriter, read_file_event_stream
from ridegrid.sources.warehouse import read_table
from ridegrid.streaming import (
    deliveries,
    drivers,
    metrics,
    orders,
    service,
    snapshot_watch,
)
from ridegrid.streaming.running import start_foreach_batch
from tests.building import (
    BASE_TIME,
    BASE_TIME_MS,
    make_arrow_table,
    make_df,
    message,
    order,
    ping,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_sorted_lines,
    run_sql,
)
from tests.crashing import replay_with_crashes

HOME = (-73.98, 40.75)
EAST = (-73.96, 40.75)
NORTH = (-73.98, 40.76)
WINDOW_PINGS = [
    *[ping(1, HOME, seconds) for seconds in (0, 20, 59.999, 60)],
    ping(2, HOME, 30),
    *[ping(3, EAST, seconds) for seconds in (0, 10)],
    message("3,east,40.75,0"),
]
WINDOW_ORDERS = [order(HOME, 0), order(HOME, 100), order(NORTH, 200)]
HEARTBEAT = [(None, None, BASE_TIME.replace(hour=23), None, None)]


def drop(inbox: Path, name: str, **feeds) -> None:
    staging_dir = inbox.parent / f"staged-{name}"
    for feed, rows in feeds.items():
        (staging_dir / f"feed={feed}").mkdir(parents=True)
        pq.write_table(
            make_arrow_table("ping_messages", rows),
            staging_dir / f"feed={feed}" / "0.parquet",
        )
    inbox.mkdir(exist_ok=True)
    staging_dir.rename(inbox / name)


@pytest.mark.parametrize(
    ("start", "needs", "statement"),
    [
        (metrics.start_ratio_stream, "pings orders", streams_sql.STREAM_RATIO),
        (
            metrics.start_event_time_congestion_stream,
            "pings",
            streams_sql.STREAM_EVENT_TIME_CONGESTION,
        ),
        (metrics.start_congestion_stream, "pings", streams_sql.STREAM_CONGESTION),
        (
            metrics.start_sliding_ratio_stream,
            "pings orders",
            streams_sql.STREAM_SLIDING_RATIO,
        ),
        (
            metrics.start_history_comparison,
            "pings times",
            streams_sql.STREAM_LIVE_VS_HISTORY,
        ),
        (service.start_live_metrics, "source topics", streams_sql.LIVE_METRICS_JOB),
        (service.start_live_map, "source topics", maps_sql.LIVE_MAP_JOB),
        (drivers.start_ping_archive, "pings", streams_sql.STREAM_PING_DEDUP),
        (drivers.start_driver_positions, "pings", streams_sql.STREAM_DRIVER_POSITIONS),
        (drivers.start_driver_sessions, "pings", streams_sql.STREAM_DRIVER_SESSIONS),
        (
            drivers.start_area_crossings,
            "pings areas",
            streams_sql.STREAM_AREA_CROSSINGS,
        ),
        (
            orders.start_unserved_orders,
            "pings orders",
            streams_sql.STREAM_UNSERVED_ORDERS,
        ),
        (orders.start_demand_spikes, "orders", streams_sql.STREAM_DEMAND_SPIKES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_message_jobs_recover_from_crashes(
    spark, tables, tmp_path, start, needs, statement
):
    replay = inputs.build_message_replay(spark, tables, PINGS, ORDERS)
    job_inputs = {
        "pings": replay.stream(PINGS),
        "orders": replay.stream(ORDERS),
        "areas": read_table(spark, tables, "service_areas"),
        "times": inputs.load_cell_times(spark, tables),
        "source": replay.inbox,
        "topics": DRIVER_TOPICS,
    }
    args = [job_inputs[name] for name in needs.split()]
    result = replay_with_crashes(replay, lambda: start(*args, str(tmp_path)), tmp_path)
    assert_matches_sql(result, tables, statement)


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (snapshot_watch.start_snapshot_stream, snapshots_sql.SNAPSHOT_STREAM),
        (snapshot_watch.start_map_refresh, snapshots_sql.MAP_REFRESH_JOB),
    ],
    ids=["rows", "maps"],
)
def test_snapshot_jobs_handle_crashes_and_out_of_order_events(
    spark, tables, tmp_path, start, statement
):
    newest_first = -F.unix_seconds("event_ts")
    replay = ArchiveReplay(
        {"events": read_table(spark, tables, "file_events")}, newest_first, slices=2
    )
    event_stream = replay.stream("events")
    lines_df = read_table(spark, tables, "snapshot_lines")
    result = replay_with_crashes(
        replay, lambda: start(event_stream, str(tmp_path), lines_df), tmp_path
    )
    assert_matches_sql(result, tables, statement)


def test_daily_congestion_recovers_from_crashes(spark, tables, tmp_path):
    replay = ArchiveReplay.of_deliveries(inputs.load_raw_trips(spark, tables), slices=2)
    stream = replay.stream("trips")
    result = replay_with_crashes(
        replay,
        lambda: deliveries.start_daily_congestion(stream, str(tmp_path)),
        tmp_path,
    )
    assert_matches_sql(result, tables, congestion_sql.DAILY_CONGESTION_UPSERT)


@pytest.mark.parametrize(
    ("start", "statement"),
    [
        (deliveries.start_daily_congestion, congestion_sql.DAILY_CONGESTION_UPSERT),
        (deliveries.start_trip_merge, trips_sql.TRIPS_MERGE_DELIVERIES),
    ],
    ids=["congestion", "trips"],
)
def test_deliveries_split_across_batches_then_resent_are_deduplicated(
    spark, tables, tmp_path, start, statement
):
    raw_df = inputs.load_raw_trips(spark, tables)
    duplicated_df = raw_df.withColumn(
        "turn", F.explode(F.array(F.pmod("trip_id", F.lit(3)), F.lit(3)))
    )
    replay = ArchiveReplay({"trips": duplicated_df}, F.col("turn"), slices=4)
    stream = replay.stream("trips").drop("turn")
    result = replay_with_crashes(replay, lambda: start(stream, str(tmp_path)), tmp_path)
    expected = run_sql(tables, statement)
    assert len(list(tmp_path.glob("_checkpoint/offsets/[0-9]*"))) == 4
    assert_same_rows(result.select(*expected.column_names), expected)


def test_late_ping_is_counted_and_logged(spark, tmp_path, caplog):
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(PINGS)
    with metrics.start_congestion_stream(stream, f"{tmp_path}/out") as job:
        for name, rows in (
            ("1", [ping(1, HOME, 730)]),
            ("2", [ping(2, HOME, 599), message("?")]),
        ):
            drop(tmp_path / "inbox", name, pings=rows)
            job.catch_up()
    assert job.counts == {"pings.messages": 3, "pings.malformed": 1, "late": 1}
    assert "'late': 1" in caplog.text


def test_spike_requires_cell_history_and_demand_above_three_times_baseline(
    spark, tmp_path
):
    orders_per_window = {
        HOME: [1] * 6 + [4],
        EAST: [1] * 6 + [3],
        NORTH: [0] + [1] * 5 + [9],
    }
    rows = [
        order(location, 600 * window)
        for location, counts in orders_per_window.items()
        for window, count in enumerate(counts)
        for _ in range(count)
    ]
    drop(tmp_path / "inbox", "1", orders=rows + HEARTBEAT)
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(ORDERS)
    with orders.start_demand_spikes(stream, f"{tmp_path}/out") as job:
        job.catch_up()
    assert_same_rows(job.read().drop("window_start"), [("dr5rud", 4, 1.0)])


def test_driver_positions_upsert_writes_only_updated_drivers(spark, tmp_path):
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(PINGS)
    with drivers.start_driver_positions(stream, f"{tmp_path}/out") as job:
        for name, rows in (
            ("1", [ping(n, HOME) for n in range(50)]),
            ("2", [ping(7, EAST, 5)]),
        ):
            drop(tmp_path / "inbox", name, pings=rows)
            job.catch_up()
    commits = sorted(tmp_path.glob("out/table/commit=*"))
    assert [spark.read.parquet(str(commit)).count() for commit in commits] == [50, 1]
    assert_same_rows(
        job.read().groupBy("geohash_code").count(), [("dr5rud", 49), ("dr5ruf", 1)]
    )


def test_area_crossings_evict_each_ping_from_state_once(spark, tmp_path):
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(PINGS)
    area_rows = [
        (1, "home", -73.99, -73.97, 40.745, 40.755),
        (2, None, None, -73.0, 40.0, 41.0),
    ]
    areas_df = make_df(spark, "service_areas", area_rows)
    driver1_entry = ping(1, HOME)
    driver2_entry = ping(2, HOME, 10)
    driver1_exit = ping(1, EAST, 600)
    driver1_reentry = ping(1, HOME, 1200)
    driver2_exit = ping(2, NORTH, 1200)
    input_batches = [
        [
            driver1_entry,
            driver1_entry,
            driver2_entry,
            message(None),
            message(""),
            driver1_exit,
        ],
        [
            driver1_exit,
            message(f",{HOME[0]},{HOME[1]},0", 700),
            driver1_reentry,
            driver2_exit,
        ],
        HEARTBEAT,
    ]
    with drivers.start_area_crossings(stream, areas_df, f"{tmp_path}/out") as job:
        for batch_id, rows in enumerate(input_batches):
            drop(tmp_path / "inbox", str(batch_id), pings=rows)
            job.catch_up()
    batches = [
        progress
        for progress in job.queries[0].recentProgress
        if "addBatch" in progress.durationMs
    ]
    assert sum(batch.stateOperators[0].numRowsRemoved for batch in batches) == 5
    expected = [
        (row[0], 1, "enter") for row in (driver1_entry, driver2_entry, driver1_reentry)
    ]
    expected += [(row[0], 1, "exit") for row in (driver1_exit, driver2_exit)]
    assert_same_rows(job.read().select("record_id", "area_id", "crossing"), expected)


def test_map_service_auto_refreshes_and_publishes_events_once_across_crashes(
    spark, tmp_path, monkeypatch
):
    inbox, site_dir, render_dir = (tmp_path / name for name in ("in", "a site", "draw"))

    def start_service():
        source = InboxSource(spark, str(inbox))
        return service.start_map_service(
            source, "driver_car", str(site_dir), str(render_dir)
        )

    def fail(*_):
        raise OSError("made-up crash between finishing and announcing")

    next_window = {"pings": [ping(4, NORTH, 800)], "orders": [order(NORTH, 800)]}
    drop(inbox, "1", pings=WINDOW_PINGS, orders=WINDOW_ORDERS)
    drop(inbox, "2", **next_window)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(SnapshotWriter, "_announce", fail)
        with start_service() as job:
            job.catch_up()
    with start_service() as job:
        job.catch_up()
        assert len((render_dir / "maps" / "ratio.txt").read_text().splitlines()) == 3
        drop(inbox, "3", pings=HEARTBEAT, orders=HEARTBEAT)
        job.catch_up()
    assert len(list(site_dir.glob("*/*-*/_SUCCESS"))) == 4
    assert_same_rows(
        job.read().drop("window_start"),
        [
            ("congestion", 1, 2, 5 / 12, "maps/congestion.txt", 0),
            ("congestion", 1, 1, 0.0, "maps/congestion.txt", 1),
            ("ratio", 1, 3, 1.01 / 3, "maps/ratio.txt", 0),
            ("ratio", 1, 1, 0.0, "maps/ratio.txt", 1),
        ],
    )


def test_window_waits_for_slower_feed_and_malformed_messages_are_counted(
    spark, tmp_path
):
    source = InboxSource(spark, str(tmp_path / "inbox"))
    drop(tmp_path / "inbox", "1", pings=WINDOW_PINGS + HEARTBEAT)
    streams = source.stream(PINGS), source.stream(ORDERS)
    with metrics.start_ratio_stream(*streams, f"{tmp_path}/out") as job:
        job.catch_up()
        assert job.read().isEmpty()
        ping_metrics = job.queries[0].recentProgress[0].observedMetrics["pings"]
        assert (ping_metrics["messages"], ping_metrics["malformed"]) == (8, 1)
        drop(tmp_path / "inbox", "2", orders=WINDOW_ORDERS + HEARTBEAT)
        job.catch_up()
    expected = [("dr5rud", 5, 2, 2.5), ("dr5ruf", 2, 0, 2.0), ("dr5rus", 0, 1, 0.0)]
    assert_same_rows(job.read().drop("window_start"), expected)
    assert (tmp_path / "out" / "table" / f"period={BASE_TIME_MS // 1000}").is_dir()


def test_heartbeats_close_windows_while_feed_is_idle(spark, tmp_path):
    source = HeartbeatSource(InboxSource(spark, str(tmp_path / "inbox")))
    drop(tmp_path / "inbox", "1", pings=WINDOW_PINGS)
    streams = read_ping_stream(source), read_order_stream(source)
    with metrics.start_ratio_stream(*streams, f"{tmp_path}/out") as job:
        deadline = time.monotonic() + 120
        while job.read().isEmpty() and time.monotonic() < deadline:
            job.queries[0].awaitTermination(1)
    assert_same_rows(
        job.read().select("geohash_code", "supply"), [("dr5rud", 5), ("dr5ruf", 2)]
    )


def test_wait_returns_on_stop_and_raises_on_failure(spark, tmp_path):
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(PINGS)
    with metrics.start_congestion_stream(stream, f"{tmp_path}/stopped") as job:
        job.queries[0].stop()
        job.wait()

    def fail(batch_df, batch_id):
        raise OSError("made-up full disk")

    drop(tmp_path / "inbox", "1", pings=WINDOW_PINGS)
    with start_foreach_batch(stream, f"{tmp_path}/failed", fail, lambda: None) as job:
        with pytest.raises(StreamingQueryException, match="made-up full disk"):
            job.wait()


def test_clock_skewed_pings_are_quarantined_without_dropping_valid_pings(
    spark, tmp_path
):
    stream = InboxSource(spark, str(tmp_path / "inbox")).stream(PINGS)
    input_batches = [
        [
            ping(1, HOME, 710, sent=830),
            ping(2, HOME, 710, sent=3e7),
            message("broken", 710),
        ],
        [ping(3, HOME, 715, sent=595), ping(4, HOME, 715, sent=594.999), *HEARTBEAT],
    ]
    congestion_job = metrics.start_event_time_congestion_stream(
        stream, f"{tmp_path}/index"
    )
    with congestion_job, drivers.start_ping_archive(
        stream, f"{tmp_path}/archive"
    ) as archive_job:
        for batch_id, rows in enumerate(input_batches):
            drop(tmp_path / "inbox", str(batch_id), pings=rows)
            congestion_job.catch_up()
            archive_job.catch_up()
    assert [row.drivers for row in congestion_job.read().collect()] == [1, 1]
    assert sorted(row.driver_id for row in archive_job.read().collect()) == [1, 3, 4]
    for subdir, expected in (
        ("index/untimely", [(2, "early"), (4, "late")]),
        ("archive/quarantine", [(2, "early"), (None, "malformed")]),
    ):
        quarantined_df = spark.read.parquet(f"{tmp_path}/{subdir}/table")
        assert_same_rows(quarantined_df.select("driver_id", "reason"), expected)


def test_live_table_can_be_backfilled_from_archive(spark, tmp_path):
    archive_dir = write_tables(tmp_path / "tables", ping_messages=WINDOW_PINGS)
    args = [
        "congestion-table",
        f"archive://{archive_dir}",
        "driver_car",
        f"{tmp_path}/out",
    ]
    run(spark, parse_arguments(args))
    result = spark.read.parquet(f"{tmp_path}/out/table").drop("window_start", "period")
    assert_same_rows(result, [("dr5rud", 2, 2 / 3), ("dr5ruf", 1, 0.5)])


def test_end_to_end_from_messages_to_snapshots_to_rendered_maps(spark, tmp_path):
    inbox, site_dir, events_dir, render_dir = (
        tmp_path / name for name in ("in", "a site", "events", "draw")
    )
    other_topic_ping = message(f"9,0,0,{BASE_TIME_MS}", topic="driver_bus")
    drop(
        inbox,
        "1",
        pings=[*WINDOW_PINGS, other_topic_ping, *HEARTBEAT],
        orders=WINDOW_ORDERS + HEARTBEAT,
    )
    run(
        spark,
        parse_arguments(
            ["live-metrics", str(inbox), "driver_car", f"{site_dir}/", "--once"]
        ),
    )

    (ratio_dir,), (congestion_dir,) = (site_dir / "ratio").iterdir(), (
        site_dir / "congestion"
    ).iterdir()
    assert re.fullmatch(rf"\d{{13}}-{BASE_TIME_MS + 600_000}", ratio_dir.name)
    assert read_sorted_lines(ratio_dir) == [
        "(dr5rud,2.5)",
        "(dr5ruf,2.0)",
        "(dr5rus,0.0)",
    ]
    assert read_sorted_lines(congestion_dir) == [f"(dr5rud,{2 / 3})", "(dr5ruf,0.5)"]
    assert sorted(entry.name for entry in site_dir.iterdir()) == [
        "_checkpoint",
        "congestion",
        "ratio",
    ]

    def refresh_maps():
        run(spark, parse_arguments(["announce", str(site_dir), str(events_dir)]))
        with snapshot_watch.start_map_refresh(
            read_file_event_stream(spark, str(events_dir)), str(render_dir)
        ) as job:
            job.catch_up()
        return job.read().select("metric", "geohash_code", "opacity")

    def read_latest_ratio_map():
        (map_file,) = render_dir.glob("maps/ratio-*.txt")
        return map_file.read_text().splitlines()

    congestion_map = [("congestion", "dr5rud", 1 / 3), ("congestion", "dr5ruf", 0.5)]
    ratio_map = [
        ("ratio", "dr5rud", 0.01),
        ("ratio", "dr5ruf", 0.01),
        ("ratio", "dr5rus", 0.99),
    ]
    assert_same_rows(refresh_maps(), congestion_map + ratio_map)
    assert len(read_latest_ratio_map()) == 3

    next_snapshot = f"{BASE_TIME_MS}-{BASE_TIME_MS + 1_200_000}"
    for metric, name in (("ratio", "_SUCCESS"), ("congestion", "part-unfinished")):
        (site_dir / metric / next_snapshot).mkdir()
        (site_dir / metric / next_snapshot / name).touch()
    (congestion_file,) = render_dir.glob("maps/congestion-*.txt")
    original_mtime_ns = congestion_file.stat().st_mtime_ns
    assert_same_rows(refresh_maps(), congestion_map)
    assert congestion_file.stat().st_mtime_ns == original_mtime_ns
    assert read_latest_ratio_map() == [""]
    assert len(read_sorted_lines(ratio_dir)) == 3
