"""Time and numeric buckets: widths, histograms, gap filling, last values.

Bucket keys are whole numbers (microseconds since the epoch for time, the bin
start for numbers), so the same gap-filling and windowing code serves both.
Buckets are half-open and aligned to zero, which for time means the Unix
epoch in UTC.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000

# Candidate widths, in seconds, for automatic time buckets: 1 s, 5 s, 10 s,
# 30 s, 1 min, 5 min, 10 min, 30 min, 1 h, 3 h, 12 h, 1 d, 7 d, 30 d, 365 d.
AUTO_TIME_WIDTHS_SECONDS: tuple[int, ...] = (
    1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400,
    604800, 2592000, 31536000,
)

# Buckets of a group that are written out at once when gaps are filled.
BUCKETS_AT_ONCE = 50_000


def auto_time_width(span_seconds: float | None, target: int = 100) -> int:
    """Smallest candidate width with ``span / width <= target``, else the largest."""
    span = float(span_seconds or 0.0)
    for width in AUTO_TIME_WIDTHS_SECONDS:
        if span / width <= target:
            return width
    return AUTO_TIME_WIDTHS_SECONDS[-1]


def nice_width(lo: float | None, hi: float | None, max_bars: int = 100, minimum: float = 1.0) -> float:
    """Smallest ``{1, 2, 5} x 10^k`` at least ``(hi - lo) / max_bars``.

    At least ``minimum`` (1 for integer columns), and ``minimum`` when the
    column is constant or empty.
    """
    if lo is None or hi is None or hi == lo:
        return minimum
    raw = (float(hi) - float(lo)) / max_bars
    exp = math.floor(math.log10(raw)) - 1
    while True:
        for mult in (1, 2, 5):
            width = mult * 10.0 ** exp
            if width >= raw * (1 - 1e-12):
                return max(width, minimum)
        exp += 1


def time_span_seconds(df: DataFrame, ts: str) -> tuple[int | None, int | None]:
    """Min and max of a timestamp column, in microseconds (one small job)."""
    row = df.agg(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi")).first()
    return row["lo"], row["hi"]


def time_bucket_key(ts: Column | str, width_seconds: int) -> Column:
    """Epoch-aligned bucket start of a timestamp, as microseconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    w = F.lit(int(width_seconds) * MICROS)
    return F.floor(F.unix_micros(c) / w).cast("bigint") * w


def key_to_timestamp(key: Column | str) -> Column:
    """Turn a microsecond bucket key back into a timestamp."""
    c = F.col(key) if isinstance(key, str) else key
    return F.timestamp_micros(c)


def numeric_bin(col: Column | str, width: float | Column) -> Column:
    """Bin start ``floor(x / width) * width`` of a numeric column, as bigint."""
    c = F.col(col) if isinstance(col, str) else col
    w = width if isinstance(width, Column) else F.lit(width)
    return (F.floor(c / w) * w).cast("bigint")


def fill_gaps(agg: DataFrame, key: str, step: int | str, by: Sequence[str] = (),
              fill: dict[str, object] | None = None) -> DataFrame:
    """Add the missing buckets between each group's first and last bucket.

    ``agg`` holds one row per group and occupied bucket.  The range of each
    group is cut into blocks of ``BUCKETS_AT_ONCE`` buckets, which are written
    out one after the other and left-joined to ``agg``, so a range may be as
    long as its first and last bucket ask for.  ``step`` is a width, or the
    name of a column of ``agg`` holding each group's width.  Missing metrics
    are null unless ``fill`` gives a value (0 for counts).  Group columns are
    matched null-safely, so a null group (such as the "other" term) keeps its
    own range.
    """
    by = list(by)
    group_cols = by + ([step] if isinstance(step, str) and step not in by else [])
    ranges = agg.groupBy(*group_cols).agg(F.min(key).alias("__lo"), F.max(key).alias("__hi"))
    step_value = (F.col(step) if isinstance(step, str) else F.lit(int(step))).cast("bigint")
    block = step_value * BUCKETS_AT_ONCE
    blocks = ranges.where(F.col("__lo").isNotNull()).select(
        *group_cols, "__hi", F.explode(F.sequence("__lo", "__hi", block)).alias("__from"))
    until = F.least(F.col("__from") + block - step_value, F.col("__hi"))
    grid = blocks.select(*group_cols, F.explode(F.sequence("__from", until, step_value)).alias(key))
    right = agg.select(*[F.col(c).alias(f"__r_{c}") for c in agg.columns])
    cond = [grid[key] == right[f"__r_{key}"]] + [grid[c].eqNullSafe(right[f"__r_{c}"]) for c in group_cols]
    metrics = [c for c in agg.columns if c != key and c not in group_cols]
    joined = grid.join(right, on=cond, how="left")
    cols = [grid[c] for c in group_cols] + [grid[key]]
    for m in metrics:
        value = right[f"__r_{m}"]
        if fill and m in fill:
            value = F.coalesce(value, F.lit(fill[m]))
        cols.append(value.alias(m))
    return joined.select(*cols)


def last_value_per_bucket(df: DataFrame, bucket: str, value: str, order: Sequence[str],
                          out: str) -> DataFrame:
    """Per bucket, the ``value`` of the greatest row by ``order`` among non-null values.

    A bucket whose values are all null still appears, with a null result.
    The filter keeps a null from winning just because it is latest.
    """
    ordering = ", ".join(f"`{c}`" for c in order)
    expr = f"max_by(`{value}`, struct({ordering})) FILTER (WHERE `{value}` IS NOT NULL)"
    return df.groupBy(bucket).agg(F.expr(expr).alias(out))


def moving_average(df: DataFrame, key: str, value: str, out: str, window: int = 5,
                   by: Sequence[str] = (), include_current: bool = False) -> DataFrame:
    """Unweighted mean of ``value`` over up to ``window`` preceding non-empty rows.

    Rows with a null ``value`` are empty: they get a null average and are
    skipped when counting preceding rows.  Run this on per-bucket aggregates
    before filling gaps, so the window spans only occupied buckets.  The
    input is one row per bucket, so a window over it is small even without
    a partitioning column.
    """
    spec = Window.partitionBy(*by).orderBy(key)
    spec = spec.rowsBetween(-(window - 1), 0) if include_current else spec.rowsBetween(-window, -1)
    nonempty = df.where(F.col(value).isNotNull())
    averaged = nonempty.withColumn(out, F.avg(value).over(spec))
    empty = df.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("double"))
    return averaged.unionByName(empty)
