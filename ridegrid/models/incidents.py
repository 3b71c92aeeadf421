"""Detect accidents and closures as anomalies in live traffic relative to a historical baseline.

An *accident* appears as a cell with far more slow drivers than is usual for that hour. A *closure*
appears as a cell with almost no traffic that normally carries a substantial share of its zone's.
Evidence is based on driver counts, so neither a few parked cars nor one high-frequency device can
confirm an incident. Counts are tested against the baseline plus a tolerance margin, not against the
mean, so a larger fleet does not turn small deviations into alerts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.functions.clock import SECONDS_PER_MINUTE, floor_div, utc_hour
from ridegrid.functions.grid import CELLS, ZONES
from ridegrid.functions.sphere import great_circle_metres
from ridegrid.operators.live import flatten_window
from ridegrid.parameters import WINDOW_SECONDS
from ridegrid.plans.blocks import with_connected_component
from ridegrid.plans.joins import fits_broadcast, skew_safe_join
from ridegrid.plans.lineage import checkpoint

MIN_OBSERVED_SECONDS = 20
MIN_BASELINE_PASSES = 10
PRIOR_DRIVERS = 200


@dataclass(frozen=True)
class DetectionThresholds:
    """Thresholds for flagging a cell and for confirming an incident from its flags.

    A driver is slow (a "crawler") below ``crawl_speed_share`` of the cell's usual speed. The null
    hypothesis allows a ``tolerance`` fraction of the normally unaffected drivers to be slow or
    absent. A cell is flagged only if that fraction is at least ``min_affected``. Evidence is the
    log-likelihood ratio against the null hypothesis.
    """

    crawl_speed_share: float = 0.4
    tolerance: float = 0.2
    min_affected: float = 0.65
    flagging_evidence: float = 2.0
    confirming_evidence: float = 10.0


def compute_driver_passes(pings: DataFrame) -> DataFrame:
    """Estimate each driver's speed per window and cell from the bounding box of their pings.

    Accepts windowed pings as a batch or streaming DataFrame. The speed is null if the driver was
    observed for less than ``MIN_OBSERVED_SECONDS``.
    """
    bounds = [agg_func(axis) for agg_func in (F.min, F.max) for axis in ("lon", "lat")]
    observed_seconds = (F.max("ts_ms") - F.min("ts_ms")) / 1000
    speed = F.when(
        observed_seconds >= MIN_OBSERVED_SECONDS,
        great_circle_metres(*bounds) / observed_seconds,
    )
    return flatten_window(
        pings.groupBy("window", "cell", "driver_id").agg(speed.alias("speed"))
    )


class TrafficBaseline:
    """Per-cell statistics from historical ``compute_driver_passes`` output for the same fleet.

    Holds each cell's median speed, its share of its zone's passes, the dispersion of its pass
    counts, and the fraction of slow drivers per hour of day, smoothed toward the all-day rate.
    """

    def __init__(
        self,
        history: DataFrame,
        thresholds: DetectionThresholds = DetectionThresholds(),
    ) -> None:
        self._sensitivity = thresholds
        history = checkpoint(history)
        slow_count = F.col("crawlers")
        timed_count = F.col("timed")
        self._cells = checkpoint(_build_cell_profiles(history))
        self._small = fits_broadcast(self._cells)
        cell_window = Window.partitionBy("cell")
        overall_rate = F.sum(slow_count).over(cell_window) / F.sum(timed_count).over(
            cell_window
        )
        hourly_rate = (slow_count + PRIOR_DRIVERS * F.col("overall")) / (
            timed_count + PRIOR_DRIVERS
        )
        self._crawling = checkpoint(
            self._count_crawlers(history, _window_hour().alias("hour"))
            .withColumn("overall", overall_rate)
            .groupBy("cell", "overall")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("hour", hourly_rate))).alias(
                    "hourly"
                )
            )
        )

    def flag(self, passes: DataFrame) -> DataFrame:
        """Return the anomalous cells in complete windows of ``compute_driver_passes`` output."""
        thresholds = self._sensitivity
        return (
            self._accidents(passes)
            .union(self._closures(passes))
            .toDF("window_start", "cell", "kind", "affected", "evidence")
            .filter(F.col("affected") >= thresholds.min_affected)
            .filter(F.col("evidence") >= thresholds.flagging_evidence)
        )

    def _count_crawlers(self, passes: DataFrame, time_col: Column | str) -> DataFrame:
        is_slow = F.col("speed") < self._sensitivity.crawl_speed_share * F.col(
            "usual_speed"
        )
        return (
            skew_safe_join(
                passes.dropna(subset=["speed"]),
                self._cells,
                ["cell"],
                small=self._small,
            )
            .groupBy("cell", time_col)
            .agg(F.count("*").alias("timed"), F.count_if(is_slow).alias("crawlers"))
        )

    def _accidents(self, passes: DataFrame) -> DataFrame:
        timed_count = F.col("timed")
        slow_count = F.col("crawlers")
        expected_free_flow = timed_count * (
            1 - F.coalesce(F.try_element_at("hourly", _window_hour()), "overall")
        )
        min_free_flow = expected_free_flow * (1 - self._sensitivity.tolerance)
        evidence = _poisson_log_likelihood_ratio(
            timed_count - slow_count, min_free_flow
        ) + _poisson_log_likelihood_ratio(slow_count, timed_count - min_free_flow)
        affected_fraction = 1 - F.try_divide(
            timed_count - slow_count, expected_free_flow
        )
        counts = self._count_crawlers(passes, "window_start").join(
            self._crawling, "cell"
        )
        return counts.select(
            "window_start", "cell", F.lit("accident"), affected_fraction, evidence
        )

    def _closures(self, passes: DataFrame) -> DataFrame:
        observed = F.zeroifnull("count")
        expected = F.col("usual_share") * F.col("in_zone")
        evidence = _poisson_log_likelihood_ratio(
            observed, expected * (1 - self._sensitivity.tolerance)
        ) / F.col("dispersion")
        return (
            passes.groupBy("window_start", _parent_zone())
            .agg(F.count("*").alias("in_zone"))
            .join(self._cells, "zone")
            .join(
                passes.groupBy("window_start", "cell").count(),
                ["window_start", "cell"],
                "left",
            )
            .select(
                "window_start",
                "cell",
                F.lit("closure"),
                1 - observed / expected,
                evidence,
            )
        )


def group_incidents(
    flags: DataFrame, thresholds: DetectionThresholds = DetectionThresholds()
) -> DataFrame:
    """One row per incident: flags that touch in space and time, with their extent and duration.

    An incident with a closed cell is a closure; the crawling around it is its queue. Neighbouring
    cells see the same drivers, so each window adds the evidence of its strongest flag. Until there
    is enough, the incident is not ``confirmed``.
    """
    start_seconds = F.unix_seconds("window_start")
    cell = F.col("cell")
    bounds = CELLS.bounds(cell)
    is_closure = F.bool_or(F.col("kind") == "closure")
    end_seconds = F.max(start_seconds) + WINDOW_SECONDS
    window_spec = Window.partitionBy("component", "window_start")
    return (
        with_connected_component(flags, floor_div(start_seconds, WINDOW_SECONDS))
        .withColumn(
            "share",
            F.max("evidence").over(window_spec) / F.count("*").over(window_spec),
        )
        .groupBy(F.col("component").alias("incident_id"))
        .agg(
            F.when(is_closure, "closure").otherwise("accident").alias("kind"),
            CELLS.code(F.max_by(cell, F.struct("evidence", cell))).alias(
                "geohash_code"
            ),
            F.min("window_start").alias("started"),
            F.timestamp_seconds(end_seconds).alias("ended"),
            floor_div(end_seconds - F.min(start_seconds), SECONDS_PER_MINUTE).alias(
                "minutes"
            ),
            F.count_distinct(cell).alias("cells"),
            F.max(bounds["north"]).alias("north"),
            F.min(bounds["south"]).alias("south"),
            F.max(bounds["east"]).alias("east"),
            F.min(bounds["west"]).alias("west"),
            F.sum("share").alias("evidence"),
            (F.sum("share") >= thresholds.confirming_evidence).alias("confirmed"),
        )
    )


def _build_cell_profiles(history: DataFrame) -> DataFrame:
    """Compute ``usual_speed``, ``usual_share`` and ``dispersion`` for cells with enough history.

    Dispersion is the variance of the passes per window relative to the Poisson variance. It uses
    only windows above the expected count, so that historical closures do not count as normal.
    """
    pass_count = F.col("passes")
    zone_window = Window.partitionBy("zone")
    cell_stats = (
        history.groupBy("cell", _parent_zone())
        .agg(
            F.count("*").alias("passes"),
            F.percentile_approx("speed", 0.5).alias("usual_speed"),
        )
        .withColumn("usual_share", pass_count / F.sum(pass_count).over(zone_window))
        .filter(pass_count >= MIN_BASELINE_PASSES)
    )
    zone_total = F.sum("count").over(Window.partitionBy("window_start", "zone"))
    excess = F.greatest(
        F.col("count") - F.col("usual_share") * F.col("in_zone"), F.lit(0)
    )
    return (
        history.groupBy("window_start", "cell", _parent_zone())
        .count()
        .withColumn("in_zone", zone_total)
        .join(cell_stats, ["cell", "zone"])
        .groupBy(*cell_stats.columns)
        .agg(
            F.greatest(2 * F.sum(excess**2) / pass_count, F.lit(1)).alias("dispersion")
        )
    )


def _parent_zone() -> Column:
    return CELLS.parent(F.col("cell"), ZONES).alias("zone")


def _window_hour() -> Column:
    return utc_hour(F.unix_seconds("window_start"))


def _poisson_log_likelihood_ratio(observed: Column, expected: Column) -> Column:
    """Return the log-likelihood ratio of an observed Poisson count against its expected value."""
    return (
        F.zeroifnull(observed * F.log(F.try_divide(observed, expected)))
        + expected
        - observed
    )
