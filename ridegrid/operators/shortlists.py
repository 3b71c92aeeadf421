"""Task-local step of the nearest-driver search, run on districts of bounded size.

Driver positions are sorted along a Z-order curve and indexed as an octree, so every box and each of
its eight children is a contiguous row range. The search prunes boxes that are farther from an order
than its best candidate so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from ridegrid.functions.sphere import EARTH_RADIUS_METRES

SHORTLIST_SCHEMA = (
    "record_id bigint, order_lon double, order_lat double, at bigint, crowded boolean, "
    "driver_id bigint, lon double, lat double"
)
ROUNDING_TOLERANCE_METRES = 1e-7
COLOCATION_METRES = 0.001

_AXIS_BITS = 13
_CURVE_NEIGHBOURS = 8
_MAX_OPEN_BOXES = 512
_ORDER_BATCH_SIZE = 4096
_PAIR_BATCH_SIZE = 1 << 18


class _Points(NamedTuple):
    key: np.ndarray
    place: np.ndarray
    id: np.ndarray
    since: np.ndarray
    until: np.ndarray


class _Boxes(NamedTuple):
    start: np.ndarray
    stop: np.ndarray
    low: np.ndarray
    high: np.ndarray
    split: np.ndarray


def build_shortlist(
    pdf: pd.DataFrame, reach: float, box_capacity: int, pair_budget: int
) -> pd.DataFrame:
    """Pair each order with the nearest driver in its district, keeping ties that depend on rounding.

    An order that would need too many comparisons is flagged as ``crowded``; the driver columns of
    that row are placeholders and must be ignored.
    """
    is_order, ids, lon, lat, since, until = (
        pdf[name].to_numpy()
        for name in ("is_order", "id", "lon", "lat", "since", "until")
    )
    lon_rad = np.radians(lon)
    lat_rad = np.radians(lat)
    cos_lat = np.cos(lat_rad)
    xyz = (
        EARTH_RADIUS_METRES
        * np.c_[cos_lat * np.cos(lon_rad), cos_lat * np.sin(lon_rad), np.sin(lat_rad)]
    )
    keys = _compute_z_order_keys(pdf["district"], xyz)

    def select_points(rows: np.ndarray) -> _Points:
        return _Points(keys[rows], xyz[rows], ids[rows], since[rows], until[rows])

    sorted_rows = np.argsort(keys)
    order_rows = sorted_rows[is_order[sorted_rows]]
    position_rows = sorted_rows[~is_order[sorted_rows]]
    positions = select_points(position_rows)
    levels = list(_levels(positions, box_capacity))
    pairs = [np.empty((2, 0), dtype=np.int64)]
    for batch_start in range(0, len(order_rows) if levels else 0, _ORDER_BATCH_SIZE):
        rows = order_rows[batch_start : batch_start + _ORDER_BATCH_SIZE]
        order_idx, pos_idx, crowded = _traverse_box_tree(
            select_points(rows), positions, levels, reach, pair_budget
        )
        pairs += [
            (rows[order_idx], position_rows[pos_idx]),
            (rows[crowded], rows[crowded]),
        ]
    order_idx, pos_idx = np.hstack(pairs)
    return pd.DataFrame(
        {
            "record_id": ids[order_idx],
            "order_lon": lon[order_idx],
            "order_lat": lat[order_idx],
            "at": since[order_idx],
            "crowded": order_idx == pos_idx,
            "driver_id": ids[pos_idx],
            "lon": lon[pos_idx],
            "lat": lat[pos_idx],
        }
    )


def _compute_z_order_keys(districts: pd.Series, xyz: np.ndarray) -> np.ndarray:
    """Return sort keys: the district index followed by the Morton code of the point within it."""
    district_idx, unique_districts = pd.factorize(districts)
    min_corner = np.full((3, len(unique_districts)), np.inf)
    for axis_min, values in zip(min_corner, xyz.T):
        np.minimum.at(axis_min, district_idx, values)
    offset = xyz.T - min_corner[:, district_idx]
    steps = np.arange(1 << _AXIS_BITS)
    morton_table = sum((steps >> bit & 1) << 3 * bit for bit in range(_AXIS_BITS))
    x, y, z = morton_table[
        (offset * (steps[-1] / max(offset.max(), COLOCATION_METRES))).astype(np.int64)
    ]
    return district_idx << 3 * _AXIS_BITS | x << 2 | y << 1 | z


def _levels(positions: _Points, box_capacity: int) -> Iterator[_Boxes]:
    """Yield the octree levels, starting with one box per district and splitting boxes over capacity."""
    rows = np.arange(len(positions.key))
    for shift in range(3 * _AXIS_BITS, -1, -3):
        if not len(rows):
            return
        starts = np.flatnonzero(np.diff(positions.key[rows] >> shift, prepend=-1))
        sizes = np.diff(starts, append=len(rows))
        split = (sizes > box_capacity) & (shift > 0)
        xyz = positions.place.take(rows, axis=0)
        low = np.minimum.reduceat(xyz, starts)
        high = np.maximum.reduceat(xyz, starts)
        yield _Boxes(rows[starts], rows[starts] + sizes, low, high, split)
        rows = rows[np.repeat(split, sizes)]


def _traverse_box_tree(
    orders: _Points,
    positions: _Points,
    levels: list[_Boxes],
    reach: float,
    pair_budget: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the order and position indices of the candidate pairs, and a mask of crowded orders."""
    order_idx = np.arange(len(orders.key))
    radius = np.full(len(order_idx), reach)
    crowded = np.zeros(len(order_idx), dtype=bool)

    def evaluate_pairs(
        order_idx: np.ndarray, pos_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Shrink each search radius using the pairs valid at order time, and return those in range."""
        order_time = orders.since[order_idx]
        valid = np.flatnonzero(
            (positions.since[pos_idx] <= order_time)
            & (order_time <= positions.until[pos_idx])
        )
        order_idx = order_idx[valid]
        pos_idx = pos_idx[valid]
        chord = _vector_norms(
            orders.place.take(order_idx, axis=0) - positions.place.take(pos_idx, axis=0)
        )
        np.minimum.at(
            radius, order_idx, chord + COLOCATION_METRES + ROUNDING_TOLERANCE_METRES
        )
        in_range = chord <= radius[order_idx]
        return order_idx[in_range], pos_idx[in_range], chord[in_range]

    # Z-order neighbours, and later each box's middle row, are probed only to shrink the search radius.
    insert_idx = np.searchsorted(positions.key, orders.key)
    probe_range = [
        np.clip(insert_idx + sign * _CURVE_NEIGHBOURS, 0, len(positions.key))
        for sign in (-1, 1)
    ]
    evaluate_pairs(*_expand_ranges(order_idx, *probe_range))
    district = orders.key >> 3 * _AXIS_BITS
    start, stop = np.searchsorted(
        positions.key, np.array([district, district + 1]) << 3 * _AXIS_BITS
    )
    candidates = []
    for boxes in levels:
        box_start, box_stop = np.searchsorted(boxes.start, [start, stop])
        crowded |= (
            np.bincount(order_idx, box_stop - box_start, len(crowded)) > _MAX_OPEN_BOXES
        )
        order_idx, box_idx = _expand_ranges(
            order_idx, box_start, np.where(crowded[order_idx], box_start, box_stop)
        )
        xyz = orders.place.take(order_idx, axis=0)
        closest = np.clip(
            xyz, boxes.low.take(box_idx, axis=0), boxes.high.take(box_idx, axis=0)
        )
        evaluate_pairs(order_idx, (boxes.start[box_idx] + boxes.stop[box_idx]) // 2)
        box_in_range = _vector_norms(closest - xyz) <= radius[order_idx]
        order_idx, box_idx = order_idx[box_in_range], box_idx[box_in_range]
        start = boxes.start[box_idx]
        stop = boxes.stop[box_idx]
        split = boxes.split[box_idx]
        crowded[
            order_idx[
                ~split & (np.bincount(box_idx)[box_idx] * (stop - start) > pair_budget)
            ]
        ] = True
        leaves = np.flatnonzero(~split & ~crowded[order_idx])
        batch_ids = np.cumsum(stop[leaves] - start[leaves]) // _PAIR_BATCH_SIZE
        for batch in np.split(leaves, np.flatnonzero(np.diff(batch_ids)) + 1):
            pairs = evaluate_pairs(
                *_expand_ranges(order_idx[batch], start[batch], stop[batch])
            )
            candidates.append(_prune_dominated_pairs(*pairs, positions.id))
        order_idx, start, stop = order_idx[split], start[split], stop[split]
    order_idx, pos_idx, _ = _prune_dominated_pairs(
        *map(np.concatenate, zip(*candidates)), positions.id
    )
    return order_idx, pos_idx, crowded


def _prune_dominated_pairs(
    order_idx: np.ndarray,
    pos_idx: np.ndarray,
    chord: np.ndarray,
    driver_ids: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Drop pairs whose lower distance bound exceeds the smallest upper bound for the same order.

    Bounds are rounded to millimetres, and ties go to the lowest driver id.
    """
    metres = (
        2
        * EARTH_RADIUS_METRES
        * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_METRES), 1))
    )
    lower_mm, upper_mm = (
        np.floor((metres + sign * ROUNDING_TOLERANCE_METRES) * 1000 + 0.5)
        for sign in (-1, 1)
    )
    driver = driver_ids[pos_idx]
    ranked = np.lexsort((driver, upper_mm, order_idx))
    best = ranked[np.searchsorted(order_idx[ranked], order_idx)]
    keep = (lower_mm < upper_mm[best]) | (lower_mm == upper_mm[best]) & (
        driver <= driver[best]
    )
    return order_idx[keep], pos_idx[keep], chord[keep]


def _expand_ranges(
    order_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Pair each order with every index in its half-open range ``[start, stop)``."""
    sizes = stop - start
    return np.repeat(order_idx, sizes), np.repeat(
        stop - np.cumsum(sizes), sizes
    ) + np.arange(sizes.sum())


def _vector_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
