"""Exact nearest-neighbour join of each order to the closest driver at the time it arrived.

A driver's position is valid until it is superseded or expires. Positions are grouped into bounding
*boxes* by minute and location. An order is compared with a box's positions only if the box is
small; a dense box is split, and the order descends only into the child boxes that could still
contain its nearest driver. Dense areas therefore cost a few extra levels rather than a cross join
of their orders and drivers.

A *district* is a partition covering one minute and a few kilometres. Positions and orders are
shuffled by district once, and all levels are searched within one task, so a denser fleet adds no
shuffles. Only orders in a district or box too large for one task fall back to distributed joins,
one level at a time.

Locations are 3D Cartesian points, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    floor_div,
    truncating_div,
)
from ridegrid.functions.sphere import (
    chord_to_arc_metres,
    to_cartesian,
    great_circle_metres,
    to_millimetres,
    is_valid_coordinate,
)
from ridegrid.operators.shortlists import (
    ROUNDING_TOLERANCE_METRES,
    SHORTLIST_SCHEMA,
    COLOCATION_METRES,
    build_shortlist,
)
from ridegrid.operators.supply import deduplicate_orders
from ridegrid.operators.tracks import TRACK_BUCKET_MS, clean_track_points
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint, checkpoint_with_stats
from ridegrid.plans.ordered import with_previous
from ridegrid.plans.workers import apply_per_group
from ridegrid.session import get_shuffle_partition_count

AXES = ("x", "y", "z")
BOX = ("minute", "box")
SEARCH = ("record_id", "order_lon", "order_lat", "at")
BUNDLE_POINTS = 65_536
BUNDLES_PER_TASK = 8
CUTS_PER_AXIS = 4
CUTS_PER_SPOT = 32
REACHES_PER_DISTRICT = 8


def find_nearest_driver(
    pings: DataFrame,
    orders: DataFrame,
    radius: float = 500.0,
    max_age: int = SECONDS_PER_MINUTE,
    box_capacity: int = 64,
    pair_budget: int = 250_000,
    task_points: int = 1_000_000,
) -> DataFrame:
    """Return each order's nearest ``driver_id`` within ``radius`` metres, and the ``metres`` to it.

    A position is valid for ``max_age`` seconds. Distances are compared in whole millimetres and
    ties are broken by lowest driver id. A box that needs more than ``pair_budget`` comparisons is
    split if it has more than ``box_capacity`` positions; otherwise its orders are salted across
    enough join keys to stay within the budget. A district with more than ``task_points`` positions
    and orders is searched across many tasks. These three parameters affect only performance, never
    the result.
    """
    lon, lat = F.col("lon"), F.col("lat")
    reach = radius + COLOCATION_METRES
    limit_mm = to_millimetres(F.lit(radius))
    orders = checkpoint(deduplicate_orders(orders))
    positions = checkpoint(_build_position_intervals(pings, max_age))
    searches = orders.where(is_valid_coordinate(lon, lat))
    searches = searches.select("record_id", lon, lat, F.unix_micros("record_ts")).toDF(
        *SEARCH
    )
    pairs, unresolved = _search_districts(
        searches, positions, reach, box_capacity, pair_budget, task_points
    )
    candidate_dfs = [
        orders.select("record_id"),
        _with_candidate_distance(pairs.withColumn("limit", limit_mm)),
    ]
    if not unresolved.isEmpty():
        unresolved = unresolved.withColumn("limit", limit_mm)
        candidate_dfs.extend(
            _search_dense_areas(unresolved, positions, reach, box_capacity, pair_budget)
        )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            candidate_dfs,
        )
        .groupBy("record_id")
        .agg(F.min("candidate").alias("best"))
        .select("record_id", "best.driver_id", "best.metres")
    )


def _search_districts(
    searches: DataFrame,
    positions: DataFrame,
    reach: float,
    box_capacity: int,
    pair_budget: int,
    task_points: int,
) -> tuple[DataFrame, DataFrame]:
    """Return searches paired with their districts' best positions, and the unresolved searches."""
    district_size = REACHES_PER_DISTRICT * reach
    district = F.xxhash64("minute", "parent").alias("district")
    # Pandas casts an integer column containing nulls to float, which loses precision on large ids.
    has_id = F.col("record_id").isNotNull()
    search_points = _assign_searches_to_cubes(
        searches.where(has_id), reach, district_size
    )
    search_points = search_points.select(
        district, F.lit(True), *SEARCH, F.col("at").alias("until")
    )
    points = (
        _assign_positions_to_cubes(positions, district_size)
        .select(district, F.lit(False), "driver_id", "lon", "lat", "since", "until")
        .union(search_points)
        .toDF("district", "is_order", "id", "lon", "lat", "since", "until")
    )
    oversized = checkpoint(
        points.groupBy("district").count().where(F.col("count") > task_points)
    )
    can_broadcast = fits_broadcast(oversized)
    num_bundles = max(
        (positions.count() + searches.count()) // BUNDLE_POINTS,
        BUNDLES_PER_TASK * get_shuffle_partition_count(points.sparkSession),
    )
    points = skew_safe_join(points, oversized, ["district"], "left_anti", can_broadcast)
    points = points.withColumn("bundle", F.pmod("district", F.lit(num_bundles)))

    def search_bundle(bundle: pd.DataFrame) -> pd.DataFrame:
        return build_shortlist(bundle, reach, box_capacity, pair_budget)

    pairs = checkpoint(
        apply_per_group(points, ["bundle"], search_bundle, SHORTLIST_SCHEMA)
    )
    unresolved = (
        searches.where(~has_id)
        .union(
            skew_safe_join(
                search_points, oversized, ["district"], "left_semi", can_broadcast
            ).select(*SEARCH)
        )
        .union(pairs.where("crowded").select(*SEARCH))
    )
    return pairs.where(~F.col("crowded")), checkpoint(unresolved.distinct())


def _search_dense_areas(
    searches: DataFrame,
    positions: DataFrame,
    reach: float,
    box_capacity: int,
    pair_budget: int,
) -> Iterator[DataFrame]:
    """Yield the candidates at each level of boxes by joining searches to nearby positions."""
    cube_keys = ["minute", "parent"]
    searches = _assign_searches_to_cubes(searches, reach, 2 * reach)
    searched_cubes = checkpoint(searches.select(*cube_keys).distinct())
    positions = checkpoint(
        skew_safe_join(
            _assign_positions_to_cubes(positions, 2 * reach),
            searched_cubes,
            cube_keys,
            "left_semi",
        )
    )
    search_columns = [name for name in searches.columns if name != "parent"]
    box_size = F.col("size")
    num_salts = F.ceil(
        F.count("*") / F.greatest(F.floor(pair_budget / box_size), F.lit(1))
    )
    exceeds_limits = (box_size > box_capacity) & (F.col("pairs") > pair_budget)
    while True:
        boxes = checkpoint_with_stats(_summarize_boxes(positions))
        probes = _prune_boxes(skew_safe_join(searches, boxes, cube_keys))
        probes = checkpoint(probes.select(*search_columns, "box", "size"))
        hot_boxes = checkpoint_with_stats(
            probes.groupBy(*BOX, "size")
            .agg(F.sum(box_size).alias("pairs"), num_salts.alias("salts"))
            .where(F.col("pairs") > pair_budget)
            .select(*BOX, "salts", exceeds_limits.alias("crowded"))
        )
        can_broadcast, needs_split = fits_broadcast(hot_boxes), F.coalesce(
            "crowded", F.lit(False)
        )
        probes, flagged_positions = (
            skew_safe_join(df, hot_boxes, BOX, "left", can_broadcast)
            for df in (probes, positions)
        )
        yield _find_candidates(
            probes.where(~needs_split), flagged_positions.where(~needs_split)
        )
        if hot_boxes.where(needs_split).isEmpty():
            return
        to_split = skew_safe_join(
            boxes.drop("parent"),
            hot_boxes.where(needs_split),
            BOX,
            "left_semi",
            can_broadcast,
        )
        positions = checkpoint(
            _split_boxes(skew_safe_join(positions, to_split, BOX)).select(
                *positions.columns
            )
        )
        searches = probes.where(needs_split).select(
            *search_columns, F.col("box").alias("parent")
        )


def _build_position_intervals(pings: DataFrame, max_age: int) -> DataFrame:
    """Return each driver position with its validity interval, ``since`` to ``until`` inclusive."""
    points = clean_track_points(pings).withColumn("countdown", -F.col("ts_ms"))
    time_bucket = floor_div(F.col("countdown"), TRACK_BUCKET_MS)
    since = F.col("ts_ms") * 1000
    superseded_at = -F.col("previous.countdown") * 1000
    # Carrying lon and lat makes both reads of the points identical, so they share one scan.
    return (
        with_previous(points, ["driver_id"], ["countdown"], ["lon", "lat"], time_bucket)
        .withColumns(
            {
                "since": since,
                "until": F.least(
                    superseded_at - 1, since + max_age * MICROS_PER_SECOND
                ),
            }
        )
        .select("driver_id", "lon", "lat", "since", "until")
    )


def _assign_positions_to_cubes(positions: DataFrame, cube_size: float) -> DataFrame:
    """Explode positions to one row per minute spanned, with the cube as ``parent`` and ``box``."""
    minute_bounds = [
        floor_div(F.col(bound), SECONDS_PER_MINUTE * MICROS_PER_SECOND)
        for bound in ("since", "until")
    ]
    cube_id = F.xxhash64(*[F.floor(F.col(axis) / cube_size) for axis in AXES])
    return (
        positions.withColumns(to_cartesian(F.col("lon"), F.col("lat")))
        .withColumns({"parent": cube_id, "box": cube_id})
        .withColumn("minute", F.explode(F.sequence(*minute_bounds)))
    )


def _assign_searches_to_cubes(
    searches: DataFrame, reach: float, cube_size: float
) -> DataFrame:
    """Explode searches to one row per cube within ``reach``, with the cube as ``parent``."""
    points = searches.withColumns(to_cartesian(F.col("order_lon"), F.col("order_lat")))
    for axis in AXES:
        bounds = [
            F.floor((F.col(axis) + offset) / cube_size) for offset in (-reach, reach)
        ]
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(*bounds)))
    return points.select(
        *searches.columns,
        *AXES,
        floor_div(F.col("at"), SECONDS_PER_MINUTE * MICROS_PER_SECOND).alias("minute"),
        F.xxhash64(*[f"cube_{axis}" for axis in AXES]).alias("parent"),
    )


def _second_of_minute(micros: Column) -> Column:
    """Return a timestamp's offset in whole seconds from the start of the row's ``minute``."""
    return floor_div(micros, MICROS_PER_SECOND) - F.col("minute") * SECONDS_PER_MINUTE


def _seconds_mask(first: Column, stop: Column) -> Column:
    """Return a bitmask of the minute's seconds from ``first`` inclusive to ``stop`` exclusive."""

    def to_bit(second: Column) -> Column:
        clamped = F.least(F.greatest(second, F.lit(0)), F.lit(SECONDS_PER_MINUTE)).cast(
            "int"
        )
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), clamped)

    return F.greatest(to_bit(stop) - to_bit(first), F.lit(0))


def _summarize_boxes(positions: DataFrame) -> DataFrame:
    """Compute each box's size, bounds, and the seconds it may or must contain a valid position."""
    since, until = F.col("since"), F.col("until")
    bound_columns = (*AXES, "driver_id", "since")
    return positions.groupBy(*BOX, "parent").agg(
        F.count("*").alias("size"),
        *[F.min(name).alias(f"min_{name}") for name in bound_columns],
        *[F.max(name).alias(f"max_{name}") for name in bound_columns],
        F.bit_or(
            _seconds_mask(_second_of_minute(since), _second_of_minute(until) + 1)
        ).alias("maybe"),
        F.bit_or(
            _seconds_mask(
                _second_of_minute(since - 1) + 1, _second_of_minute(until + 1)
            )
        ).alias("surely"),
    )


def _prune_boxes(probes: DataFrame) -> DataFrame:
    """Drop boxes whose lower distance bound exceeds another box's upper bound for the same order.

    Also tightens ``limit``, the upper bound in millimetres on the distance to the nearest driver.
    """
    min_sq_chord = max_sq_chord = F.lit(0.0)
    for axis in AXES:
        below_min = F.col(f"min_{axis}") - F.col(axis)
        above_max = F.col(axis) - F.col(f"max_{axis}")
        min_sq_chord += F.pow(F.greatest(below_min, above_max, F.lit(0.0)), 2)
        max_sq_chord += F.pow(F.least(below_min, above_max), 2)

    def build_bound(squared_chord: Column, tolerance: float, driver_col: str) -> Column:
        distance_mm = to_millimetres(
            chord_to_arc_metres(F.sqrt(squared_chord)) + tolerance
        )
        return F.struct(
            distance_mm.alias("distance"), F.col(driver_col).alias("driver_id")
        )

    def covers_order_time(mask_col: str) -> Column:
        return F.getbit(mask_col, _second_of_minute(F.col("at")).cast("int")) == 1

    lower_bound = build_bound(min_sq_chord, -ROUNDING_TOLERANCE_METRES, "min_driver_id")
    upper_bound = F.when(
        covers_order_time("surely"),
        build_bound(max_sq_chord, ROUNDING_TOLERANCE_METRES, "max_driver_id"),
    )
    return (
        probes.where(covers_order_time("maybe") & _within_limit(min_sq_chord))
        .withColumns({"at_best": lower_bound, "at_worst": upper_bound})
        .withColumn("assured", F.min("at_worst").over(Window.partitionBy("record_id")))
        .where(F.col("assured").isNull() | (F.col("at_best") <= F.col("assured")))
        .withColumn("limit", F.least("assured.distance", "limit"))
    )


def _within_limit(squared_chord: Column) -> Column:
    """Cheaply pre-filter on chord length, which never exceeds the great-circle distance."""
    return squared_chord <= F.pow((F.col("limit") + 1) / 1000, 2)


def _split_boxes(positions: DataFrame) -> DataFrame:
    """Assign positions to child boxes by location or, if colocated, by driver and then by time."""
    extent = F.greatest(*[F.col(f"max_{axis}") - F.col(f"min_{axis}") for axis in AXES])

    def bucket_by_axis(axis: str) -> Column:
        bucket = F.floor((F.col(axis) - F.col(f"min_{axis}")) / extent * CUTS_PER_AXIS)
        return F.least(bucket, F.lit(CUTS_PER_AXIS - 1))

    def bucket_by_value(name: str) -> Column:
        low = truncating_div(F.col(f"min_{name}"), CUTS_PER_SPOT)
        high = truncating_div(F.col(f"max_{name}"), CUTS_PER_SPOT)
        return truncating_div(F.col(name), F.greatest(high - low, F.lit(1)))

    has_multiple_drivers = F.col("min_driver_id") < F.col("max_driver_id")
    child_box = (
        F.when(
            extent > COLOCATION_METRES, F.xxhash64("box", *map(bucket_by_axis, AXES))
        )
        .when(has_multiple_drivers, F.xxhash64("box", bucket_by_value("driver_id")))
        .otherwise(F.xxhash64("box", bucket_by_value("since")))
    )
    return positions.withColumns({"parent": F.col("box"), "box": child_box})


def _meetings(probes: DataFrame, positions: DataFrame) -> DataFrame:
    """Join salted order probes to their box's positions, which are replicated to every salt."""
    num_salts = F.coalesce("salts", F.lit(1))
    salted = probes.withColumn("salt", F.pmod(F.xxhash64("record_id"), num_salts))
    replicated = positions.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("salts", "crowded"), [*BOX, "salt"])


def _find_candidates(probes: DataFrame, positions: DataFrame) -> DataFrame:
    """Return positions in the probed boxes that were valid at order time and within ``limit``."""
    squared_chord = sum(F.pow(F.col(axis) - F.col(f"order_{axis}"), 2) for axis in AXES)
    return _with_candidate_distance(
        _meetings(
            probes.withColumnsRenamed({axis: f"order_{axis}" for axis in AXES}),
            positions,
        )
        .where(F.col("at").between(F.col("since"), F.col("until")))
        .where(_within_limit(squared_chord))
    )


def _with_candidate_distance(pairs: DataFrame) -> DataFrame:
    """Convert each (search, position) pair to a ``candidate`` struct, or null beyond ``limit``."""
    lon, lat = F.col("lon"), F.col("lat")
    metres = great_circle_metres(F.col("order_lon"), F.col("order_lat"), lon, lat)
    distance_mm = to_millimetres(F.col("metres"))
    candidate = F.struct(distance_mm.alias("distance"), "driver_id", "metres")
    return pairs.withColumn("metres", metres).select(
        "record_id", F.when(distance_mm <= F.col("limit"), candidate).alias("candidate")
    )
