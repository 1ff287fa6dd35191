"""Number rows within a batch without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_ordinal(df: DataFrame, batch: str, unit: Sequence[str], order: str,
                  out: str = "ordinal") -> DataFrame:
    """Number each batch's rows from 0, ordered by ``unit`` columns then ``order``.

    Rows are ranked within each (batch, unit) slice, and each slice is
    offset by the sizes of the slices before it in the same batch.  A hot
    batch is thus split over its units instead of landing in one task, and
    the offsets come from a small per-slice table.  Rows equal in batch,
    unit and ``order`` (repeated deliveries) share an ordinal, so callers
    can deduplicate afterwards.
    """
    keys = [batch, *unit]
    local = F.dense_rank().over(Window.partitionBy(*keys).orderBy(order)) - 1
    ranked = df.withColumn("__local", local.cast("bigint"))
    sizes = df.select(*keys, order).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("__size"))
    before = F.sum("__size").over(
        Window.partitionBy(batch).orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.withColumn("__offset", F.coalesce(before, F.lit(0)).cast("bigint")).drop("__size")
    joined = ranked.join(offsets, on=keys, how="inner")
    return joined.withColumn(out, F.col("__offset") + F.col("__local")).drop("__offset", "__local")
