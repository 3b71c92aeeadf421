"""Batch jobs that generate congestion maps from trip CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import calendar_slot
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.congestion import cell_congestion
from ridegrid.operators.covers import compute_cell_times
from ridegrid.operators.layers import build_congestion_layer, with_overlay_statement
from ridegrid.operators.trips import clean_trips
from ridegrid.parameters import (
    CITY_BOUNDS,
    Box,
    Period,
    Slot,
    parse_threshold,
    require_path,
)
from ridegrid.plans.lineage import checkpoint
from ridegrid.sources.maps import new_overlay_path, write_overlay
from ridegrid.sources.trip_files import read_trip_files

log = logging.getLogger("ridegrid")


def write_congestion_map(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    threshold: int | str,
    out: str,
    box: Box = CITY_BOUNDS,
) -> DataFrame:
    """Write the map for a date range to ``<out>/congestion-<start>to<end>`` and return its layer.

    A cell is fully opaque when its crossing time reaches ``threshold`` seconds. Before reading any
    data, raises ``ValueError`` for invalid arguments or ``FileExistsError`` if the map exists.
    """
    period = Period.parse(start, end)
    threshold = parse_threshold(threshold)
    path = new_overlay_path(spark, require_path(out, "output folder"), period)
    congestion = cell_congestion(
        compute_cell_times(_read_trips(spark, input_path, period, box))
    )
    layer = _build_map_layer(congestion, threshold)
    write_overlay(layer, path)
    return with_overlay_statement(layer)


def write_slot_maps(
    spark: SparkSession,
    input_path: str,
    start: str,
    end: str,
    slots: str | Sequence[str],
    threshold: int | str,
    out: str,
    box: Box = CITY_BOUNDS,
) -> DataFrame:
    """Write one map per calendar slot to ``<out>/congestion-<start>to<end>-<slot>``.

    All slots are computed in a single pass over the trips. Returns their layers and raises the
    same errors as ``write_congestion_map``.
    """
    period = Period.parse(start, end)
    threshold = parse_threshold(threshold)
    out = require_path(out, "output folder")
    parsed_slots = map(
        Slot.parse, [slots] if isinstance(slots, str) or not slots else slots
    )
    paths = {slot: new_overlay_path(spark, out, period, slot) for slot in parsed_slots}
    pickup_time = F.col("pickup_time")
    slot_labels = [
        F.when(calendar_slot(pickup_time, s.unit) == s.number, s.text) for s in paths
    ]
    trips = (
        _read_trips(spark, input_path, period, box)
        .withColumn("slot", F.explode(F.array(*slot_labels)))
        .dropna(subset=["slot"])
    )
    layers = _build_map_layer(
        cell_congestion(compute_cell_times(trips), "slot"), threshold
    )
    for slot, path in paths.items():
        write_overlay(layers.filter(F.col("slot") == slot.text), path)
    return layers


def _read_trips(
    spark: SparkSession, input_path: str, period: Period, box: Box
) -> DataFrame:
    files = read_trip_files(spark, require_path(input_path, "input path"))
    rejected_count, example = files.refused.agg(
        F.count("*"), F.min(F.struct("*"))
    ).first()
    if rejected_count and files.trips.isEmpty():
        raise ValueError(f"no trips in {input_path}: {example[0]} lacks {example[1]}")
    if rejected_count:
        log.warning(
            "skipped %d files without the trip columns; %s lacks %s",
            rejected_count,
            *example,
        )
    return clean_trips(files.trips, period, box)


def _build_map_layer(congestion: DataFrame, threshold: int) -> DataFrame:
    return checkpoint(
        cells_to_geohashes(build_congestion_layer(congestion.drop("trips"), threshold))
    )
