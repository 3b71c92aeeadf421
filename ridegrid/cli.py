"""The command line: ``python -m ridegrid <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from ridegrid.jobs.congestion_maps import write_congestion_map, write_slot_maps
from ridegrid.parameters import (
    CITY_BOUNDS,
    Box,
    Period,
    Slot,
    parse_threshold,
    parse_topics,
)
from ridegrid.queries import (
    congestion,
    drivers,
    geography,
    inputs,
    learned,
    maps,
    messages,
    snapshots,
    streams,
    trips,
)
from ridegrid.session import build_session
from ridegrid.sources import brokers
from ridegrid.sources.snapshot_folders import (
    read_file_event_stream,
    create_events_from_markers,
)
from ridegrid.streaming.metrics import start_congestion_stream, start_ratio_stream
from ridegrid.streaming.running import RunningJob
from ridegrid.streaming.service import (
    start_live_map,
    start_live_metrics,
    start_map_service,
)
from ridegrid.streaming.snapshot_watch import start_map_refresh

KAFKA_SCHEME = "kafka://"
ARCHIVE_SCHEME = "archive://"

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """The public functions of the query modules, by name."""

    def defined_in(module: ModuleType) -> dict[str, Query]:
        functions = inspect.getmembers(module, inspect.isfunction)
        own = ((name, f) for name, f in functions if f.__module__ == module.__name__)
        return {name: function for name, function in own if not name.startswith("_")}

    modules = (
        trips,
        congestion,
        maps,
        messages,
        streams,
        snapshots,
        drivers,
        geography,
        learned,
    )
    return {
        name: query for module in modules for name, query in defined_in(module).items()
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridegrid", description="Ride-hailing map analytics."
    )
    jobs = parser.add_subparsers(dest="job", required=True)

    for name, purpose in (
        ("congestion-map", "write the congestion map of a date range"),
        ("slot-maps", "write congestion maps for recurring calendar slots"),
    ):
        job = jobs.add_parser(name, help=purpose)
        job.add_argument("input", help="trip CSV file, folder or pattern")
        job.add_argument("start", help="first day, yyyy-MM-dd")
        job.add_argument("end", help="day after the last, yyyy-MM-dd")
        if name == "slot-maps":
            job.add_argument("slots", help="comma-separated, such as 1m,1md,1wd,19h")
        job.add_argument(
            "threshold", help="seconds per cell at which the map turns solid"
        )
        job.add_argument("out", help="folder in which the map's folder is made")
        job.add_argument(
            "--box", nargs=4, type=float, metavar=("WEST", "EAST", "SOUTH", "NORTH")
        )

    for name, purpose in (
        ("live-metrics", "write ratio and congestion snapshots every ten minutes"),
        ("map-service", "write snapshots and redraw the maps from each one"),
        ("live-map", "keep the ratio and congestion map layers up to date"),
        ("ratio-table", "keep a table of supply, demand and their ratio"),
        ("congestion-table", "keep a table of the congestion index"),
    ):
        job = jobs.add_parser(name, help=purpose)
        sources = f"{KAFKA_SCHEME}<brokers>, {ARCHIVE_SCHEME}<folder of tables> or an inbox folder"
        job.add_argument("source", help=sources)
        job.add_argument("topics", help="comma-separated driver topics")
        job.add_argument("out", help="output folder; use the same one again to resume")
        if name == "live-metrics":
            job.add_argument(
                "--announce", metavar="WATCH", help="folder that map-refresh watches"
            )
        if name == "map-service":
            job.add_argument(
                "draw", help="folder in which maps/<metric>.txt are kept current"
            )
        pace = job.add_mutually_exclusive_group()
        pace.add_argument(
            "--once", action="store_true", help="stop after what has arrived"
        )
        pace.add_argument(
            "--wall-clock", action="store_true", help="close windows on silent feeds"
        )

    job = jobs.add_parser(
        "map-refresh", help="redraw each site's maps from its newest snapshots"
    )
    job.add_argument("watch", help="folder in which file events arrive as Parquet")
    job.add_argument(
        "out", help="folder to draw into; use the same one again to resume"
    )
    job.add_argument("--once", action="store_true", help="stop after what has arrived")

    job = jobs.add_parser(
        "announce", help="send file events for snapshots that never had any"
    )
    job.add_argument("root", help="the site's output folder")
    job.add_argument("watch", help="folder that map-refresh watches")

    job = jobs.add_parser(
        "query", help="run a ready-made analysis and store it as Parquet"
    )
    job.add_argument(
        "name", choices=available_queries(), metavar="name", help="see list"
    )
    job.add_argument("data_dir", help="folder that holds the raw tables")
    job.add_argument("out", help="new folder for the result")

    jobs.add_parser("list", help="show the ready-made analyses")
    return parser


def parse_arguments(arguments: Sequence[str] | None = None) -> argparse.Namespace:
    """Read the command line, and refuse bad values before a session is started for them."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        if "threshold" in options:
            Period.parse(options.start, options.end)
            options.threshold = parse_threshold(options.threshold)
            options.box = Box(*options.box) if options.box else CITY_BOUNDS
        if "slots" in options:
            options.slots = [Slot.parse(slot).text for slot in options.slots.split(",")]
        if "topics" in options:
            parse_topics(options.topics)
            if options.wall_clock and options.source.startswith(ARCHIVE_SCHEME):
                raise ValueError(
                    "an archive runs on its own time, not on the wall clock"
                )
    except ValueError as error:
        parser.error(str(error))
    return options


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job that ``parse_arguments`` has read."""
    match options.job:
        case "congestion-map":
            dates = options.start, options.end
            write_congestion_map(
                spark,
                options.input,
                *dates,
                options.threshold,
                options.out,
                options.box,
            )
        case "slot-maps":
            dates = options.start, options.end, options.slots
            write_slot_maps(
                spark,
                options.input,
                *dates,
                options.threshold,
                options.out,
                options.box,
            )
        case "announce":
            create_events_from_markers(spark, options.root).write.mode(
                "append"
            ).parquet(options.watch)
        case "query":
            available_queries()[options.name](spark, options.data_dir).write.parquet(
                options.out
            )
        case "map-refresh":
            _run_job(
                start_map_refresh(
                    read_file_event_stream(spark, options.watch), options.out
                ),
                options,
            )
        case _ if options.source.startswith(ARCHIVE_SCHEME):
            data_dir = options.source.removeprefix(ARCHIVE_SCHEME)
            replay = inputs.build_message_replay(
                spark, data_dir, brokers.PINGS, brokers.ORDERS
            )
            replay.play(_start_job(replay.inbox, options))
        case _ if options.source.startswith(KAFKA_SCHEME):
            kafka = brokers.KafkaSource(
                spark, options.source.removeprefix(KAFKA_SCHEME)
            )
            _run_job(_start_job(kafka, options), options)
        case _:
            _run_job(
                _start_job(brokers.InboxSource(spark, options.source), options), options
            )


def main(arguments: Sequence[str] | None = None) -> None:
    options = parse_arguments(arguments)
    if options.job == "list":
        for name, query in available_queries().items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridegrid").setLevel(logging.INFO)
    try:
        run(build_session(f"ridegrid {options.job}"), options)
    except FileExistsError as error:
        raise SystemExit(f"ridegrid: {error}") from error


def _start_job(
    source: brokers.MessageSource, options: argparse.Namespace
) -> RunningJob:
    if options.wall_clock:
        source = brokers.HeartbeatSource(source)
    if options.job == "live-metrics":
        return start_live_metrics(source, options.topics, options.out, options.announce)
    if options.job == "map-service":
        return start_map_service(source, options.topics, options.out, options.draw)
    if options.job == "live-map":
        return start_live_map(source, options.topics, options.out)
    pings = brokers.read_ping_stream(source, options.topics)
    if options.job == "ratio-table":
        return start_ratio_stream(pings, brokers.read_order_stream(source), options.out)
    return start_congestion_stream(pings, options.out)


def _run_job(job: RunningJob, options: argparse.Namespace) -> None:
    with job:
        if options.once:
            job.catch_up()
        else:
            job.wait()
