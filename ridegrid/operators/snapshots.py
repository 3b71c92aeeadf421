"""Format, parse and compare snapshots of the live metrics.

A snapshot is a folder ``<root>/<metric>/<run_ms>-<end_ms>`` of ``(cell,value)`` lines. It is
complete once the file system reports that its ``_SUCCESS`` marker was closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_DAY, floor_div
from ridegrid.functions.text import to_decimal
from ridegrid.operators.live import METRICS
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.joins import skew_safe_join
from ridegrid.plans.lineage import checkpoint, with_columns_no_pushdown
from ridegrid.plans.ordered import with_previous

WINDOW_MS = WINDOW_SECONDS * 1000
SITE_METRIC_KEYS = ("root", "metric")
SITE_WINDOW_KEYS = (*SITE_METRIC_KEYS, "window_start")

_SUCCESS_MARKER_PATTERN = (
    rf"(?s)\A((.+)/({'|'.join(METRICS)})/([0-9]{{13}})-([0-9]{{13}}))/_SUCCESS\z"
)
_TIME_BUCKET_MS = 30 * SECONDS_PER_DAY * 1000
_MAX_PATH_RANGES = 64


def format_snapshot_line(code: Column, value: Column) -> Column:
    """Format one cell as a snapshot line, keeping the value's full precision."""
    return F.concat(F.lit("("), code, F.lit(","), value.cast("string"), F.lit(")"))


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``geohash_code`` and ``value``, skipping markers and malformed lines.

    Geohash codes are not validated.
    """
    is_marker = F.substring_index("file_path", "/", -1).contains("SUCCESS")
    stripped_text = F.replace(F.replace("line_text", F.lit("(")), F.lit(")"))
    split_lines = lines.filter(~is_marker).withColumn(
        "fields", F.split(stripped_text, ",", 2)
    )
    fields = {
        "geohash_code": F.get("fields", 0),
        "value": to_decimal(F.get("fields", 1)),
    }
    return (
        with_columns_no_pushdown(split_lines, fields)
        .filter((F.col("geohash_code") != "") & F.col("value").isNotNull())
        .drop("line_text", "fields")
    )


def parse_snapshot_events(events: DataFrame) -> DataFrame:
    """Return one row per file event that marks a snapshot complete, for batch or streaming input."""

    def extract_group(index: int) -> Column:
        return F.regexp_extract("file_path", _SUCCESS_MARKER_PATTERN, index)

    path = F.col("file_path")
    is_marker_closed = (F.col("event_type") == "CLOSE") & path.endswith("/_SUCCESS")
    return events.filter(is_marker_closed & path.rlike(_SUCCESS_MARKER_PATTERN)).select(
        extract_group(1).alias("folder"),
        extract_group(2).alias("root"),
        extract_group(3).alias("metric"),
        extract_group(4).try_cast("bigint").alias("run_ms"),
        F.timestamp_millis(extract_group(5).try_cast("bigint") - WINDOW_MS).alias(
            "window_start"
        ),
    )


def prefilter_snapshot_lines(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep lines whose path may belong to one of the snapshots, using a pushdown-friendly filter.

    Each site and metric gives one path range. Adjacent ranges are merged if there are too many.
    """
    bounds = F.min("first").alias("first"), F.max("last").alias("last")
    # "0" sorts right after "/", so folder + "0" is an upper bound for every path in the folder.
    folder_bounds = {"first": F.col("folder"), "last": F.concat("folder", F.lit("0"))}
    ranges = (
        snapshots.withColumns(folder_bounds)
        .groupBy(*SITE_METRIC_KEYS)
        .agg(*bounds)
        .withColumn("range", F.ntile(_MAX_PATH_RANGES).over(Window.orderBy("first")))
        .groupBy("range")
        .agg(*bounds)
    )
    path, predicate = F.col("file_path"), F.lit(False)
    for _, lower, upper in ranges.collect():
        predicate |= path.between(lower, upper)
    return lines.filter(predicate)


def snapshot_rows(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the well-formed lines directly under each snapshot folder, with the snapshot's metadata.

    ``snapshots`` must not contain duplicates.
    """
    path = F.col("file_path")
    folder = F.left(
        path, F.length(path) - F.length(F.substring_index(path, "/", -1)) - 1
    )
    joined = skew_safe_join(lines.withColumn("folder", folder), snapshots, ["folder"])
    return parse_snapshot_lines(joined).drop("folder")


def select_latest_runs(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot from the latest run for each site, metric and window."""
    latest_run = F.max(F.struct("run_ms", "folder")).alias("newest")
    return (
        snapshots.groupBy(*SITE_WINDOW_KEYS)
        .agg(latest_run)
        .select(*SITE_WINDOW_KEYS, "newest.*")
    )


def deduplicate_snapshot_values(rows: DataFrame) -> DataFrame:
    """Keep the ``value`` from the last line for each snapshot and geohash code."""
    last_value = F.max_by("value", F.struct("file_path", "line_no")).alias("value")
    return rows.groupBy(*SITE_WINDOW_KEYS, "geohash_code", "run_ms").agg(last_value)


def find_snapshot_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the time ranges missing between completed snapshots, per site and metric."""
    windows = snapshots.groupBy(
        *SITE_METRIC_KEYS, F.unix_millis("window_start").alias("start_ms")
    ).agg(F.max("run_ms").alias("run_ms"))
    start = F.col("start_ms")
    previous_end = F.col("previous.start_ms") + WINDOW_MS
    return (
        with_previous(
            windows,
            SITE_METRIC_KEYS,
            ["start_ms"],
            ["run_ms"],
            floor_div(start, _TIME_BUCKET_MS),
        )
        .filter(start > previous_end)
        .select(
            *SITE_METRIC_KEYS,
            F.timestamp_millis(previous_end).alias("gap_start"),
            F.timestamp_millis(start).alias("gap_end"),
            F.ceil((start - previous_end) / WINDOW_MS).alias("missing_batches"),
            (F.col("run_ms") != F.col("previous.run_ms")).alias("restarted"),
        )
    )


def layer_changes(history: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed between a site's consecutive windows.

    ``history`` has one ``value`` per site, metric, window and code, and is read twice. Each row is
    the new value of its own window and the old value of the next; one aggregation pairs them up.
    """
    time_bucket = floor_div(F.unix_millis("window_start"), _TIME_BUCKET_MS)
    windows = history.select(*SITE_WINDOW_KEYS).distinct()
    next_windows = checkpoint(
        with_previous(
            windows, SITE_METRIC_KEYS, ["window_start"], [], time_bucket
        ).select(
            *SITE_METRIC_KEYS,
            "previous.window_start",
            F.col("window_start").alias("next_start"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        skew_safe_join(history, next_windows, SITE_WINDOW_KEYS, "left")
        .select(
            *SITE_METRIC_KEYS,
            F.posexplode(F.array("window_start", "next_start")).alias(
                "age", "window_start"
            ),
            "geohash_code",
            "value",
        )
        .filter(F.col("window_start").isNotNull())
        .groupBy(*SITE_WINDOW_KEYS, "geohash_code")
        .agg(
            F.max(F.when(F.col("age") == 1, F.col("value"))).alias("old_value"),
            F.max(F.when(F.col("age") == 0, F.col("value"))).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *SITE_WINDOW_KEYS, "geohash_code", change_type.alias("change"), old, new
        )
    )
