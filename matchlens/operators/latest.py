"""Keep the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order`` (give descending columns).

    Written as ``row_number() = 1`` so the optimizer inserts a partial
    group-limit before the shuffle: each map task keeps one row per key, so a
    key written millions of times (a hot id, a replayed batch) never sends
    more than one row per task across the network.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__rank", rank).where(F.col("__rank") == 1).drop("__rank")
