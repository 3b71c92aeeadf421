"""Skew-safe joins between a lookup table and a fact table with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from ridegrid.plans.lineage import checkpoint
from ridegrid.session import get_shuffle_partition_count

BROADCAST_LIMIT_KEY = "spark.ridegrid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast threshold."""
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += 4 * F.zeroifnull(F.octet_length(F.to_json(field.name)))
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES)
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(max_bytes)


def skew_safe_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``facts_df`` without sending all rows of a hot key to one task.

    The lookup table is broadcast if it is small enough. Otherwise, fact rows are counted per join
    key, each hot key is salted across as many partitions as its rows would fill, and only the lookup
    rows for hot keys are replicated.

    The size check evaluates ``lookup_df`` once, so it should be checkpointed or cheap to compute.
    To skip the check, pass an earlier ``fits_broadcast`` result as ``small``. ``how`` must be an
    inner or left (outer, semi or anti) join type.
    """
    on = list(on)
    if fits_broadcast(lookup_df) if small is None else small:
        return facts_df.join(F.broadcast(lookup_df), on, how)
    hot_keys_df = F.broadcast(_find_hot_keys(facts_df, on))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Derive the salt from a row hash so that partitioning is deterministic across task retries.
    salted_df = facts_df.join(hot_keys_df, on, "left").withColumn(
        "_salt", F.pmod(F.hash(*facts_df.columns), num_salts)
    )
    exploded_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys_df, on, "left").withColumn(
        "_salt", exploded_salt
    )
    joined_df = salted_df.drop("_salts").join(
        replicated_df.drop("_salts").hint("merge"), [*on, "_salt"], how
    )
    return joined_df.drop("_salt")


def _find_hot_keys(facts_df: DataFrame, on: list[str]) -> DataFrame:
    """Return keys that exceed one partition's share of rows; there are fewer of them than partitions."""
    key_counts_df = checkpoint(facts_df.groupBy(*on).agg(F.count("*").alias("_rows")))
    row_fraction = F.col("_rows") / key_counts_df.agg(F.sum("_rows")).scalar()
    num_salts = F.ceil(
        row_fraction * get_shuffle_partition_count(facts_df.sparkSession)
    ).cast("int")
    return key_counts_df.select(*on, num_salts.alias("_salts")).filter(
        F.col("_salts") > 1
    )
