"""Stored tables derived from the trip deliveries.

The two incremental tables deduplicate on ``trip_id``, so deliveries can arrive in any order, be
split into arbitrary batches and be replayed safely. Each batch rewrites only the affected month
partitions.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.functions.clock import utc_date
from ridegrid.operators.cells import cells_to_geohashes
from ridegrid.operators.congestion import pickup_date
from ridegrid.operators.covers import compute_cell_times
from ridegrid.operators.trip_audits import (
    VERDICT_USED,
    compute_verdict_shares,
    with_verdict,
)
from ridegrid.operators.trips import (
    COORDINATE_FIELDS,
    TIME_FIELDS,
    TYPED_COLUMNS,
    clean_trips,
    filter_date_range,
)
from ridegrid.parameters import REPORT_YEAR, CITY_BOUNDS, Box, Period
from ridegrid.sources.tables import PartitionOverwriteTable, OverwriteTable
from ridegrid.sources.warehouse import SCHEMAS

TRIP_DEDUP_KEY = ("vendorid", *TIME_FIELDS.values(), *COORDINATE_FIELDS.values())


class CleanTrips:
    """Table of valid trips with typed columns, so downstream jobs can skip text parsing."""

    SCHEMA = (
        "trip_id bigint, pickup_time bigint, dropoff_time bigint, duration bigint, "
        "pu_lon double, pu_lat double, do_lon double, do_lat double, month date"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = OverwriteTable(spark, path, self.SCHEMA, "month")

    def rebuild(
        self, raw_trips: DataFrame, period: Period = REPORT_YEAR, box: Box = CITY_BOUNDS
    ) -> None:
        """Overwrite the table with the valid trips from ``raw_trips``.

        Afterwards, a plain Parquet read of the directory returns each trip once. Earlier output is
        moved to the ``_retired`` subdirectory, which readers ignore and which is safe to delete.
        """
        self._table.write(
            clean_trips(raw_trips, period, box).withColumn("month", _pickup_month())
        )
        self._table.expire()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read all trips, or only those in ``period`` using partition pruning on month."""
        trips = self._table.read()
        if period is not None:
            month_filter = (F.col("month") >= period.start.replace(day=1)) & (
                F.col("month") < period.end
            )
            trips = filter_date_range(trips.filter(month_filter), period)
        return trips.drop("month")


class _IncrementalTable(ABC):
    """Base class for tables that merge each trip exactly once.

    Alongside its data rows, each month partition stores the processed trip ids as bitmaps of 64
    ids per row. Both are written in the same commit, so a crash cannot leave them inconsistent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        schema = f"{schema}, id_group bigint, id_bits bigint, month date"
        self._table = PartitionOverwriteTable(spark, path, schema, "month")

    def read(self) -> DataFrame:
        return self._own_rows(self._table.read()).drop("month")

    def _merge(self, trips: DataFrame) -> None:
        """Merge unprocessed trips. The input must have ``trip_id`` and ``month`` columns."""
        bitmap_keys = ["month", "id_group"]
        bit_position = F.col("trip_id").bitwiseAND(63).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

        def merge_partitions(existing: DataFrame, updates: DataFrame) -> DataFrame:
            seen_ids = existing.filter(F.col("id_group").isNotNull()).select(
                *bitmap_keys, "id_bits"
            )
            is_new = F.zeroifnull("id_bits").bitwiseAND(bit_mask) == 0
            new_trips = (
                updates.join(seen_ids, bitmap_keys, "left")
                .filter(is_new)
                .select(*trips.columns)
            )
            grouped_ids = seen_ids.union(
                updates.select(*bitmap_keys, bit_mask)
            ).groupBy(*bitmap_keys)
            merged = self._fold(self._own_rows(existing), new_trips).unionByName(
                grouped_ids.agg(F.bit_or("id_bits").alias("id_bits")),
                allowMissingColumns=True,
            )
            return merged.hint("rebalance", "month")

        deduplicated = trips.dropDuplicates(["trip_id"])
        self._table.merge(
            deduplicated.withColumn("id_group", F.shiftright("trip_id", 6)),
            merge_partitions,
        )

    @staticmethod
    def _own_rows(df: DataFrame) -> DataFrame:
        return df.filter(F.col("id_group").isNull()).drop("id_group", "id_bits")

    @abstractmethod
    def _fold(self, existing: DataFrame, new_trips: DataFrame) -> DataFrame:
        """Combine the existing rows of the affected months with previously unprocessed trips."""


class MergedTrips(_IncrementalTable):
    """Deduplicated raw trips, where a trip resent under a new id replaces its earlier version.

    Each row has the latest version's fields, ``first_delivered_on`` and the number of ``copies``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['taxi_trips']}, first_delivered_on date, copies bigint"
        super().__init__(spark, path, schema)

    def apply(self, raw_trips: DataFrame) -> None:
        """Upsert a batch of raw trips into the table."""
        # Duplicates share a pickup string, so they land in the same partition even if it is invalid.
        month = F.regexp_extract(
            "tpep_pickup_datetime", "^20[0-9]{2}-[0-9]{2}", 0
        ).try_cast("date")
        self._merge(
            raw_trips.withColumn(
                "month", F.coalesce(month, F.date_from_unix_date(F.lit(0)))
            )
        )

    def _fold(self, existing: DataFrame, new_trips: DataFrame) -> DataFrame:
        order_cols = ["delivered_on", "trip_id"]
        value_cols = [
            name
            for name in new_trips.columns
            if name not in (*order_cols, *TRIP_DEDUP_KEY, "month")
        ]
        audit_cols = {"first_delivered_on": F.col("delivered_on"), "copies": F.lit(1)}
        return (
            existing.unionByName(new_trips.withColumns(audit_cols))
            .groupBy(*TRIP_DEDUP_KEY, "month")
            .agg(
                F.max(F.struct(*order_cols, *value_cols)).alias("winner"),
                F.min("first_delivered_on").alias("first_delivered_on"),
                F.sum("copies").alias("copies"),
            )
            .select(*TRIP_DEDUP_KEY, "month", "winner.*", *audit_cols)
        )


class DailyCongestion(_IncrementalTable):
    """Incremental congestion aggregates per pickup date and cell, including late-arriving trips."""

    SCHEMA = (
        "pickup_date date, geohash_code string, trips bigint, total_block_time double, "
        "avg_block_time double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period = REPORT_YEAR,
        box: Box = CITY_BOUNDS,
    ) -> None:
        super().__init__(spark, path, self.SCHEMA)
        self._period, self._box = period, box

    def apply(self, raw_trips: DataFrame) -> None:
        """Clean a batch of raw trips and merge it into the aggregates."""
        valid_trips = clean_trips(raw_trips, self._period, self._box)
        self._merge(
            valid_trips.select(
                "trip_id", *TYPED_COLUMNS, _pickup_month().alias("month")
            )
        )

    def _fold(self, existing: DataFrame, new_trips: DataFrame) -> DataFrame:
        agg_exprs = F.count("*").alias("trips"), F.sum("block_time").alias(
            "total_block_time"
        )
        new_totals = cells_to_geohashes(
            compute_cell_times(new_trips)
            .groupBy("month", pickup_date(), "cell")
            .agg(*agg_exprs)
        )
        return (
            existing.unionByName(new_totals, allowMissingColumns=True)
            .groupBy("month", "pickup_date", "geohash_code")
            .agg(*[F.sum(name).alias(name) for name in ("trips", "total_block_time")])
            .withColumn("avg_block_time", F.col("total_block_time") / F.col("trips"))
        )


def quarantine_trips(
    raw_trips: DataFrame,
    path: str,
    period: Period = REPORT_YEAR,
    box: Box = CITY_BOUNDS,
) -> DataFrame:
    """Write the raw trips excluded from the map to ``path`` and return the count per verdict.

    The input is parsed only once: any trip in a delivery that is not quarantined counts as used.
    """
    validated = with_verdict(raw_trips, period, box)
    validated.filter(F.col("verdict") != VERDICT_USED).write.parquet(path)
    rejected = raw_trips.sparkSession.read.schema(validated.schema).parquet(path)
    return compute_verdict_shares(raw_trips, rejected)


def _pickup_month() -> Column:
    return F.trunc(utc_date(F.col("pickup_time")), "month")
