"""Greedy one-to-one matching of orders to drivers, closest pair first, per minute and cell.

Each (minute, cell) group is a *market*. Most markets are tiny and are matched in a single task.
Oversized markets are first reduced across many tasks, using strategies that preserve the result:

- If each side has a single location, as happens with devices that lack a position, all distances
  are equal and the two sides are matched in id order.
- If one side is small, the large side is salted and the small side is replicated to every salt.
  A point unmatched within its salt would also be unmatched in the full market, so it is dropped.
- Otherwise the market is range-partitioned into strips. Each strip keeps the pairs that no outside
  point could affect, and the remaining points are repartitioned along another axis.
- If matches are too far apart for strips, the *frontier* of each side (the points nearest to the
  other side) is matched in one task. Each frontier point's best candidate outside the frontier is
  first computed across many tasks, and only pairs that beat those candidates are kept.

No task holds more than ``FRONT_TASKS`` times ``task_points`` points of an oversized market.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_MINUTE, truncating_div, window_start
from ridegrid.functions.sphere import (
    EARTH_RADIUS_METRES,
    chord_to_arc_metres,
    to_cartesian,
    is_valid_coordinate,
)
from ridegrid.operators.cells import assign_cells
from ridegrid.operators.live import DEMAND, SUPPLY, union_pings_and_orders
from ridegrid.operators.supply import deduplicate_orders, get_latest_positions
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint, checkpoint_with_stats
from ridegrid.plans.ordered import with_rank
from ridegrid.plans.workers import apply_per_group

MARKET = ("minute", "cell")
SMALL_SIDE_SHARE = 1 / 4
MIN_STRIP_PROGRESS = 1 / 8
FRONT_TASKS = 4

_POINT = (*MARKET, "side", "id", "x", "y", "z")
_PAIR_SCHEMA = "minute bigint, record_id bigint, driver_id bigint, metres double"
_RIVAL_SCHEMA = "minute bigint, side int, id bigint, rival_mm bigint, rival_id bigint"
_DISTANCES_AT_ONCE = 1 << 20


def match_orders(
    pings: DataFrame, orders: DataFrame, task_points: int = 8192
) -> DataFrame:
    """Return one row per order with its ``cell`` and, if matched, ``driver_id`` and ``metres``.

    Uses each driver's latest position in the minute. Distances are compared in whole millimetres;
    ties are broken by lowest order id, then lowest driver id. ``task_points`` affects only
    performance, never the result.
    """
    lon, lat = F.col("lon"), F.col("lat")
    minute_start = window_start(F.col("record_ts"), SECONDS_PER_MINUTE).alias(
        "window_start"
    )
    driver_points = get_latest_positions(pings, SECONDS_PER_MINUTE).withColumnRenamed(
        "driver_id", "id"
    )
    order_points = deduplicate_orders(orders).select(
        minute_start, F.col("record_id").alias("id"), lon, lat
    )
    all_points = checkpoint(
        assign_cells(union_pings_and_orders(driver_points, order_points))
    )
    valid_points = (
        all_points.where(is_valid_coordinate(lon, lat))
        .withColumns(
            {"minute": F.unix_seconds("window_start"), **to_cartesian(lon, lat)}
        )
        .select(*_POINT)
    )
    pairs = reduce(DataFrame.unionByName, _match_iteratively(valid_points, task_points))
    return (
        all_points.where(F.col("side") == DEMAND)
        .select(F.col("id").alias("record_id"), "cell")
        .join(pairs.drop("minute"), "record_id", "left")
    )


def _match_iteratively(points: DataFrame, task_points: int) -> Iterator[DataFrame]:
    bundle_id = F.pmod(F.xxhash64(*MARKET), F.lit(points.count() // task_points + 1))
    # Escalates when progress stalls: 0 uses strips, 1 sampled frontiers, 2 or more exact frontiers.
    fallback_level = 0
    for axis in cycle("xyz"):
        oversized = checkpoint(_find_oversized_markets(points, axis, task_points))
        can_broadcast = fits_broadcast(oversized)
        small_market_points = skew_safe_join(
            points, oversized.select(*MARKET), MARKET, "left_anti", can_broadcast
        )
        yield _match_bundles(small_market_points.withColumn("bundle", bundle_id))

        oversized = oversized.where(F.col("pairs_due") > 0)
        expected_pairs = dict(oversized.groupBy("method").sum("pairs_due").collect())
        points_by_method = {
            method: skew_safe_join(
                points,
                oversized.where(F.col("method") == method),
                MARKET,
                small=can_broadcast,
            )
            for method in expected_pairs
        }
        remaining = []
        if "line up" in points_by_method:
            yield _match_by_id_order(points_by_method["line up"])
        if "heats" in points_by_method:
            candidate_pairs = _match_bundles(
                _salt_markets(points_by_method["heats"], task_points)
            )
            remaining.append(
                _filter_by_pairs(
                    points_by_method["heats"], candidate_pairs, "left_semi"
                )
            )
        if "strips" in points_by_method:
            if fallback_level:
                dense_points = checkpoint(points_by_method["strips"])
                pairs = checkpoint(
                    _match_bundles(
                        _select_frontier_points(
                            dense_points, task_points, exact=fallback_level > 1
                        )
                    )
                )
            else:
                dense_points = _partition_into_strips(
                    points_by_method["strips"], axis, task_points
                )
                pairs = checkpoint(_match_bundles(dense_points, axis))
            yield pairs
            remaining.append(_filter_by_pairs(dense_points, pairs, "left_anti"))
            target_pairs = min(
                expected_pairs["strips"],
                (1 if fallback_level else FRONT_TASKS) * task_points,
            )
            stalled = pairs.count() < MIN_STRIP_PROGRESS * target_pairs
            fallback_level = fallback_level + 1 if stalled else min(fallback_level, 1)
        if not remaining:
            return
        points = checkpoint_with_stats(reduce(DataFrame.union, remaining))


def _find_oversized_markets(
    points: DataFrame, axis: str, task_points: int
) -> DataFrame:
    """Return markets too large for one task, with a matching ``method`` and the stats it needs."""
    sort_key = F.struct(axis, "side", "id")
    is_driver = F.col("side") == SUPPLY
    is_order = F.col("side") == DEMAND
    driver_count = F.count_if(is_driver)
    order_count = F.count_if(is_order)

    def has_single_location(side_filter: Column) -> Column:
        location = F.when(side_filter, F.struct("x", "y", "z"))
        return F.min(location) == F.max(location)

    method = (
        F.when(
            has_single_location(is_driver) & has_single_location(is_order), "line up"
        )
        .when(
            F.least(driver_count, order_count) <= SMALL_SIDE_SHARE * task_points,
            "heats",
        )
        .otherwise("strips")
    )
    market_sizes = points.groupBy(*MARKET).agg(F.count("*").alias("size"))
    return (
        skew_safe_join(
            points, checkpoint(market_sizes.where(F.col("size") > task_points)), MARKET
        )
        .groupBy(*MARKET, "size")
        .agg(
            method.alias("method"),
            F.least(driver_count, order_count).alias("pairs_due"),
            (driver_count > order_count).alias("few_orders"),
            F.min(sort_key).alias("lowest"),
            F.max(sort_key).alias("highest"),
        )
    )


def _match_by_id_order(points: DataFrame) -> DataFrame:
    """Match the n-th order to the n-th driver of each market, with both sides sorted by id."""
    ranked = with_rank(points.select(*_POINT), [*MARKET, "side"], "id")
    orders, drivers = (
        ranked.where(F.col("side") == side).select(
            *MARKET, "rank", F.struct(*_POINT).alias(name)
        )
        for side, name in ((DEMAND, "rider"), (SUPPLY, "driver"))
    )
    chord = F.sqrt(
        sum((F.col("rider")[axis] - F.col("driver")[axis]) ** 2 for axis in "xyz")
    )
    return orders.join(drivers, [*MARKET, "rank"]).select(
        "minute",
        F.col("rider.id").alias("record_id"),
        F.col("driver.id").alias("driver_id"),
        chord_to_arc_metres(chord).alias("metres"),
    )


def _salt_markets(points: DataFrame, task_points: int) -> DataFrame:
    """Salt each market's large side and replicate its small side to every salt."""
    num_salts = F.ceil(F.col("size") / task_points)
    on_small_side = (F.col("side") == DEMAND) == F.col("few_orders")
    hashed_salt = F.array(F.pmod(F.xxhash64("id", "size"), num_salts))
    salts = F.when(on_small_side, F.sequence(F.lit(0), num_salts - 1)).otherwise(
        hashed_salt
    )
    salted = points.withColumn("heat", F.explode(salts))
    return salted.select(*_POINT, F.xxhash64(*MARKET, "heat").alias("bundle"))


def _partition_into_strips(points: DataFrame, axis: str, task_points: int) -> DataFrame:
    """Range-partition points along an axis, flagging whether the market extends past each point."""
    sort_key = F.struct(axis, "side", "id")
    return checkpoint(
        points.select(
            *_POINT,
            (sort_key > F.col("lowest")).alias("more_below"),
            (sort_key < F.col("highest")).alias("more_above"),
        )
        .sort(*MARKET, axis, "side", "id")
        .withColumn(
            "bundle", truncating_div(F.monotonically_increasing_id(), task_points)
        )
    )


def _select_frontier_points(
    points: DataFrame, task_points: int, exact: bool
) -> DataFrame:
    """Select each market's points nearest to the other side, with their best outside candidates.

    Distances are measured against a sample of the other side unless ``exact`` is set. An exact
    frontier contains the market's closest pair, so it always produces at least one match.
    """
    num_blocks = F.ceil(F.col("size") / task_points)
    points = points.select(*_POINT, num_blocks.alias("blocks"))
    num_target_blocks = F.col("blocks") if exact else F.lit(1)
    targets = (
        points
        if exact
        else points.where(F.pmod(F.xxhash64("id"), F.col("blocks")) == 0)
    )
    scored = _with_best_match(points, targets, F.col("blocks"), num_target_blocks)
    best_match = F.col("rival")
    ids = F.array("id", best_match[1])
    pair_ids = F.when(F.col("side") == DEMAND, ids).otherwise(F.reverse(ids))
    sort_key = F.struct(best_match.isNull(), best_match[0], pair_ids)
    scored = checkpoint(scored.select(*points.columns, sort_key.alias("nearness")))
    ranked = with_rank(scored, [*MARKET, "side"], "nearness")
    in_frontier = F.col("rank") < FRONT_TASKS * task_points // 2
    frontier, non_frontier = (
        ranked.where(cond).select(*points.columns)
        for cond in (in_frontier, ~in_frontier)
    )
    scored_frontier = _with_best_match(
        frontier, non_frontier, F.lit(FRONT_TASKS), F.col("blocks")
    )
    return scored_frontier.withColumn("bundle", F.xxhash64(*MARKET))


def _with_best_match(
    queries: DataFrame,
    targets: DataFrame,
    num_query_blocks: Column,
    num_target_blocks: Column,
) -> DataFrame:
    """Add ``rival``: millimetres and id of each query's nearest opposite-side target, if any.

    Both inputs are hashed into blocks, and each pair of blocks in a market (a tile) is compared
    independently.
    """

    def assign_tiles(
        points: DataFrame, num_blocks: Column, num_other_blocks: Column, is_query: bool
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "side"), num_blocks)
        tile = F.array(block, "other") if is_query else F.array("other", block)
        other_block = F.explode(
            F.sequence(F.lit(0), num_other_blocks.cast("bigint") - 1)
        )
        return points.withColumn("other", other_block).select(
            *_POINT, tile.alias("tile"), F.lit(is_query).alias("seeks")
        )

    tiles = assign_tiles(queries, num_query_blocks, num_target_blocks, True).union(
        assign_tiles(targets, num_target_blocks, num_query_blocks, False)
    )
    join_keys = ["minute", "side", "id"]
    best_matches = (
        apply_per_group(
            tiles, [*MARKET, "tile"], _find_best_matches_in_tile, _RIVAL_SCHEMA
        )
        .groupBy(*join_keys)
        .agg(F.min(F.array("rival_mm", "rival_id")).alias("rival"))
    )
    return queries.join(best_matches, join_keys, "left")


def _find_best_matches_in_tile(rows: pd.DataFrame) -> pd.DataFrame:
    axes, results = ["x", "y", "z"], [pd.DataFrame()]
    for side, queries in rows[rows["seeks"]].groupby("side"):
        targets = rows[~rows["seeks"] & (rows["side"] != side)].sort_values("id")
        targets = targets.drop_duplicates(axes)
        if targets.empty:
            continue
        batch_size = max(_DISTANCES_AT_ONCE // len(targets), 1)
        for start in range(0, len(queries), batch_size):
            batch = queries.iloc[start : start + batch_size]
            distance_mm, nearest_idx = _find_nearest_neighbours(
                batch[axes].to_numpy(), targets[axes].to_numpy()
            )
            match_columns = {
                "rival_mm": distance_mm,
                "rival_id": targets["id"].to_numpy()[nearest_idx],
            }
            results.append(batch[["minute", "side", "id"]].assign(**match_columns))
    return pd.concat(results[1:] or results)


def _find_nearest_neighbours(
    queries: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the millimetres to each query's nearest target, and its index (lowest on ties)."""
    rel_queries = queries - targets[0]
    rel_targets = targets - targets[0]
    approx_sq_dist = (
        (rel_queries**2).sum(axis=1)[:, None]
        - 2 * rel_queries @ rel_targets.T
        + (rel_targets**2).sum(axis=1)
    )
    # Compute exact distances only for targets within a few millimetres of the minimum.
    threshold = (np.sqrt(np.maximum(approx_sq_dist.min(axis=1), 0)) + 0.003) ** 2
    query_idx, target_idx = np.nonzero(approx_sq_dist <= threshold[:, None])
    distance_mm = _offsets_to_millimetres(
        targets[target_idx] - queries[query_idx]
    ).astype(np.int64)
    group_starts = np.searchsorted(query_idx, np.arange(len(queries)))
    return np.divmod(
        np.minimum.reduceat(distance_mm * len(targets) + target_idx, group_starts),
        len(targets),
    )


def _filter_by_pairs(points: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Return the matched (``left_semi``) or unmatched (``left_anti``) points."""
    id_by_side = F.create_map(F.lit(SUPPLY), "driver_id", F.lit(DEMAND), "record_id")
    matched_keys = pairs.select("minute", F.explode(id_by_side).alias("side", "id"))
    return points.join(matched_keys, matched_keys.columns, how).select(*_POINT)


def _match_bundles(points: DataFrame, strip_axis: str | None = None) -> DataFrame:
    """Match the markets in each ``bundle``, or their strips if ``strip_axis`` is given."""

    def match_bundle(rows: pd.DataFrame) -> pd.DataFrame:
        return _BundleMatcher(rows, strip_axis).pairs()

    return apply_per_group(points, ["bundle"], match_bundle, _PAIR_SCHEMA)


def _offsets_to_metres(offsets: np.ndarray) -> np.ndarray:
    chord = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
    return 2 * EARTH_RADIUS_METRES * np.arcsin(chord / (2 * EARTH_RADIUS_METRES))


def _offsets_to_millimetres(offsets: np.ndarray) -> np.ndarray:
    return np.floor(_offsets_to_metres(offsets) * 1000 + 0.5)


class _BundleMatcher:
    """Matches the markets of one task. Rows are sorted by id, so the lower index wins a tie.

    Orders or drivers with identical coordinates form a queue, and only its head can be matched.
    """

    def __init__(self, rows: pd.DataFrame, strip_axis: str | None) -> None:
        self._rows = rows = rows.sort_values([*MARKET, "side", "id"], ignore_index=True)
        self._place = rows[["x", "y", "z"]].to_numpy()
        self._is_order = rows["side"].to_numpy() == DEMAND

        queues = rows.assign(row=rows.index).groupby([*MARKET, "side", "x", "y", "z"])[
            "row"
        ]
        self._behind = queues.shift(-1).fillna(np.inf).to_numpy()
        self._is_front = queues.cumcount().to_numpy() == 0

        markets = rows.groupby(list(MARKET))
        self._markets = markets.indices.values()
        self._margin = np.full(len(rows), np.inf)
        for flag_col, edge_agg in (
            (("more_below", "min"), ("more_above", "max")) if strip_axis else ()
        ):
            edge_distance = (
                (rows[strip_axis] - markets[strip_axis].transform(edge_agg))
                .abs()
                .to_numpy()
            )
            is_split = markets[flag_col].transform("all").to_numpy()
            np.minimum(self._margin, edge_distance, out=self._margin, where=is_split)
        self._ids = rows["id"].tolist()
        # Each row's best candidate outside the frontier, as (millimetres, id).
        self._rivals = rows["rival"].tolist() if "rival" in rows else [None] * len(rows)

    def _is_outbid(self, pair_rows: tuple[int, int], distance_mm: float) -> bool:
        """Return whether either row of a pair has a better candidate outside the bundle."""
        return any(
            self._rivals[row] is not None
            and tuple(self._rivals[row]) < (distance_mm, self._ids[partner])
            for row, partner in (pair_rows, pair_rows[::-1])
        )

    def pairs(self) -> pd.DataFrame:
        heads_by_market = (rows[self._is_front[rows]] for rows in self._markets)
        matches = [
            pair
            for queue_heads in heads_by_market
            for pair in self._settle(queue_heads)
        ]
        order_idx, driver_idx = np.array(matches, dtype=int).reshape(-1, 2).T
        ids = self._rows["id"].to_numpy()
        return pd.DataFrame(
            {
                "minute": self._rows["minute"].to_numpy()[order_idx],
                "record_id": ids[order_idx],
                "driver_id": ids[driver_idx],
                "metres": _offsets_to_metres(
                    self._place[order_idx] - self._place[driver_idx]
                ),
            }
        )

    def _settle(self, queue_heads: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield one market's (order row, driver row) matches without a full distance matrix.

        Uses a nearest-neighbour chain: following each queue to the nearest one on the other side
        always ends at mutual nearest neighbours, whose heads are matched. The match is deferred if
        either head is no closer to the other than to the strip boundary or to its best outside
        candidate, and so is every queue in the chain leading to it.
        """
        rows_by_side = (
            queue_heads[self._is_order[queue_heads]],
            queue_heads[~self._is_order[queue_heads]],
        )
        if not len(rows_by_side[1]):
            return
        coords = [self._place[side_rows] for side_rows in rows_by_side]
        heads = [side_rows.astype(float) for side_rows in rows_by_side]
        deferred: set[tuple[int, int]] = set()
        for start in range(len(rows_by_side[0])):
            chain = []
            while heads[0][start] < np.inf and (0, start) not in deferred:
                chain = chain or [(0, start)]
                side, current = chain[-1]
                other_side = 1 - side
                distances_mm = _offsets_to_millimetres(
                    coords[other_side] - coords[side][current]
                )
                nearest = int(
                    (distances_mm * len(self._place) + heads[other_side]).argmin()
                )
                if heads[other_side][nearest] == np.inf:
                    return
                is_mutual = chain[-2:-1] == [(other_side, nearest)]
                margin = min(
                    self._margin[rows_by_side[side][current]],
                    self._margin[rows_by_side[other_side][nearest]],
                )
                pair_rows = int(heads[side][current]), int(heads[other_side][nearest])
                is_uncertain = distances_mm[nearest] + 1 >= 1000 * margin
                is_uncertain = is_uncertain or self._is_outbid(
                    pair_rows, distances_mm[nearest]
                )
                if (other_side, nearest) in deferred or (is_mutual and is_uncertain):
                    deferred.update(chain)
                elif is_mutual:
                    order_queue, driver_queue = (
                        (current, nearest) if side == 0 else (nearest, current)
                    )
                    pair = int(heads[0][order_queue]), int(heads[1][driver_queue])
                    heads[0][order_queue], heads[1][driver_queue] = self._behind[
                        list(pair)
                    ]
                    del chain[-2:]
                    yield pair
                else:
                    chain.append((other_side, nearest))
