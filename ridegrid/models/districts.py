"""Detect travel districts (communities of cells) by maximizing the modularity of the trip graph."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.grid import CELLS, DISTRICTS
from ridegrid.operators.trips import with_origin_destination
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint, checkpoint_with_stats

MOVE_FRACTION = 0.8
MIN_MOVE_FRACTION = 0.1
SIGNIFICANT_GAIN = 0.05
GAIN_EPSILON = 1e-12

log = logging.getLogger("ridegrid")


def detect_travel_districts(
    trips: DataFrame, min_gain: float = 0.003, target_gain: float = 0.03
) -> DataFrame:
    """Return each cell in the trip graph with its ``district`` and the overall modularity.

    Each district is named after its lowest geohash. The search is initialized from five-character
    geohashes. If it cannot significantly improve on that baseline, e.g. when the real districts are
    smaller, it restarts with one district per cell and keeps the better result.

    The search converges once neither moving cells nor merging districts adds ``min_gain``. If it
    has not beaten the baseline by ``target_gain`` at that point, it continues until modularity
    stops improving, and logs a warning if the target is still not met.
    """
    endpoints = F.array("origin", "destination")
    edges = checkpoint(
        with_origin_destination(trips)
        .filter(F.col("origin") != F.col("destination"))
        .select(
            F.inline(
                F.arrays_zip(
                    endpoints.alias("cell"), F.reverse(endpoints).alias("other")
                )
            )
        )
        .groupBy("cell", "other")
        .agg(F.count("*").alias("weight"))
    )
    cells = checkpoint(edges.select("cell").distinct())
    small = fits_broadcast(cells)
    total = edges.agg(F.sum("weight")).first()[0] or 1
    edges = edges.withColumn("weight", F.col("weight").cast("double"))

    def build_assignment(district: Column) -> _DistrictAssignment:
        return _DistrictAssignment(
            edges, total, cells.withColumn("district", district), small
        )

    baseline = build_assignment(CELLS.parent(F.col("cell"), DISTRICTS))
    best = _optimize_modularity(baseline, min_gain)
    if best.modularity < baseline.modularity + SIGNIFICANT_GAIN:
        best = _select_best_assignment(
            best, _optimize_modularity(build_assignment(F.col("cell")), min_gain)
        )
    if best.modularity < baseline.modularity + target_gain:
        best = _optimize_modularity(best, GAIN_EPSILON)
        if (gain := best.modularity - baseline.modularity) < target_gain:
            log.warning(
                "districts beat geohashes by only %.3f; the goal was %.3f",
                gain,
                target_gain,
            )
    district_names = best.members.groupBy("district").agg(
        F.min(CELLS.code(F.col("cell"))).alias("name")
    )
    return skew_safe_join(
        best.members, district_names, ["district"], small=small
    ).select(
        "cell",
        F.col("name").alias("district"),
        F.lit(best.modularity).alias("modularity"),
    )


def _select_best_assignment(
    current: _DistrictAssignment, candidate: _DistrictAssignment
) -> _DistrictAssignment:
    return candidate if candidate.modularity > current.modularity else current


def _optimize_modularity(
    assignment: _DistrictAssignment, min_gain: float
) -> _DistrictAssignment:
    """Move cells and merge districts until modularity improves by less than ``min_gain``.

    Simultaneous moves can cancel each other out, so fewer cells move after modularity drops.
    """
    move_fraction = MOVE_FRACTION
    for iteration in count():
        previous_modularity = assignment.modularity
        candidate = assignment.with_cells_moved(move_fraction, iteration)
        assignment = _select_best_assignment(assignment, candidate)
        if (
            candidate.modularity < previous_modularity
            and move_fraction > MIN_MOVE_FRACTION
        ):
            move_fraction /= 2
        elif assignment.modularity < previous_modularity + min_gain:
            assignment = _select_best_assignment(
                assignment, assignment.with_districts_merged()
            )
            if assignment.modularity < previous_modularity + min_gain:
                return assignment


class _DistrictAssignment:
    """A cell-to-district assignment with its modularity and methods to generate new candidates.

    Every edge is listed in both directions, so ``total`` is twice the number of trips. ``small``
    indicates whether a table with one row per cell, and hence one per district, can be broadcast.
    """

    def __init__(
        self, edges: DataFrame, total: int, members: DataFrame, small: bool
    ) -> None:
        self._links = edges
        self._total = total
        self._small = small
        self.members = checkpoint_with_stats(members)
        neighbour_districts = self.members.select(
            F.col("cell").alias("other"), F.col("district").alias("to")
        )
        self._ties = checkpoint(
            self._lookup(
                self._lookup(edges, self.members, "cell"), neighbour_districts, "other"
            )
            .groupBy("cell", "district", "to")
            .agg(F.sum("weight").alias("weight"))
        )
        self._volumes = self._ties.groupBy("district").agg(
            F.sum("weight").alias("volume"), F.sum(self._at_home()).alias("inner")
        )
        # Integer values sum exactly, so identical assignments always get the same modularity.
        volume = F.col("volume").cast("decimal(18, 0)")
        internal_weight, sum_of_squares = self._volumes.agg(
            F.sum("inner"), F.sum(volume * volume)
        ).first()
        self.modularity = (internal_weight or 0) / total - int(
            sum_of_squares or 0
        ) / total**2

    def with_cells_moved(
        self, move_fraction: float, iteration: int
    ) -> _DistrictAssignment:
        """Sample ``move_fraction`` of the cells by hash and move each to its highest-gain district."""
        cell_window = Window.partitionBy("cell")
        degree = F.sum("weight").over(cell_window)
        volume_penalty = (
            degree * (F.col("to_volume") - F.col("volume") + degree) / self._total
        )
        gain = (
            F.col("weight") - F.sum(self._at_home()).over(cell_window) - volume_penalty
        )
        is_sampled = (
            F.pmod(F.xxhash64("cell", F.lit(iteration)), F.lit(1000))
            < 1000 * move_fraction
        )
        target_district = F.when(
            is_sampled & (F.col("best.gain") > 0), F.col("best.to")
        )
        return self._with_members(
            self._with_volumes(self._ties)
            .withColumn("gain", gain)
            .groupBy("cell", "district")
            .agg(F.max(F.struct("gain", "to")).alias("best"))
            .select("cell", F.coalesce(target_district, "district").alias("district"))
        )

    def with_districts_merged(self) -> _DistrictAssignment:
        """Merge all pairs of districts that are each other's best match by modularity gain."""
        gain = F.col("weight") - F.col("volume") * F.col("to_volume") / self._total
        district_edges = self._ties.groupBy("district", "to").agg(
            F.sum("weight").alias("weight")
        )
        merge_pairs = (
            self._with_volumes(district_edges)
            .filter((F.col("district") != F.col("to")) & (gain > 0))
            .groupBy("district")
            .agg(F.max_by("to", F.struct(gain, "to")).alias("to"))
            .groupBy(
                F.greatest("district", "to").alias("district"),
                F.least("district", "to").alias("to"),
            )
            .count()
            .filter(F.col("count") == 2)
        )
        merged = self._lookup(self.members, merge_pairs, "district", "left")
        district = F.coalesce("to", "district").alias("district")
        return self._with_members(merged.select("cell", district))

    @staticmethod
    def _at_home() -> Column:
        return F.when(F.col("to") == F.col("district"), F.col("weight")).otherwise(0)

    def _with_volumes(self, edges: DataFrame) -> DataFrame:
        volumes = self._volumes.drop("inner")
        with_source_volume = self._lookup(edges, volumes, "district")
        return self._lookup(with_source_volume, volumes.toDF("to", "to_volume"), "to")

    def _with_members(self, members: DataFrame) -> _DistrictAssignment:
        return _DistrictAssignment(self._links, self._total, members, self._small)

    def _lookup(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
    ) -> DataFrame:
        return skew_safe_join(df, lookup_df, [join_key], how, self._small)
