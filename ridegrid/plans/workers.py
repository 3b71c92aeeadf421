"""Pandas UDF helpers that run NumPy on bounded-size groups where column expressions fall short."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import ridegrid
from ridegrid.session import get_shuffle_partition_count


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group using ``applyInPandas``. ``keys`` must bound the group size.

    This package's code is pickled by value, so it need not be installed on the executors.
    """
    cloudpickle.register_pickle_by_value(ridegrid)
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    num_partitions = get_shuffle_partition_count(rows.sparkSession)
    return (
        rows.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(func, schema)
    )


def apply_per_batch(
    rows: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch using ``mapInPandas``, pickling this package's code by value."""
    cloudpickle.register_pickle_by_value(ridegrid)
    return rows.mapInPandas(lambda batches: map(func, batches), schema)
