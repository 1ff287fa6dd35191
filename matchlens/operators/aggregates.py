"""Counts and time-bucketed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.buckets import MICROS, auto_time_width, key_to_timestamp, time_bucket_key, time_span_seconds


def record_count(df: DataFrame, by: Sequence[str] = (), empty_as_null: bool = True,
                 out: str = "n_matches") -> DataFrame:
    """Number of records, overall or per group.

    Overall, no records gives null with ``empty_as_null`` (as a dashboard
    shows an empty count) and 0 without it.
    """
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias(out))
    if by or not empty_as_null:
        return counts.withColumn(out, F.col(out).cast("bigint"))
    return counts.select(F.when(F.col(out) > 0, F.col(out)).cast("bigint").alias(out))


def date_histogram(df: DataFrame, ts: str, width_seconds: int, metrics: Sequence[Column],
                   by: Sequence[str] = (), bucket: str = "bucket_start") -> DataFrame:
    """Aggregate ``metrics`` per epoch-aligned time bucket of ``width_seconds`` (and ``by``).

    Buckets are half-open and aligned to the Unix epoch in UTC.  Only
    occupied buckets appear; see :func:`matchlens.operators.buckets.fill_gaps`.
    The bucket key stays a whole number (``__b``) alongside the timestamp so
    gaps can be filled afterwards.
    """
    keyed = df.withColumn("__b", time_bucket_key(ts, width_seconds))
    agg = keyed.groupBy(*by, "__b").agg(*metrics)
    return agg.withColumn(bucket, key_to_timestamp("__b"))


def auto_date_histogram(df: DataFrame, ts: str, metrics: Sequence[Column], by: Sequence[str] = (),
                        target: int = 100, bucket: str = "bucket_start") -> tuple[DataFrame, int]:
    """:func:`date_histogram` with the width picked from the time span; returns (result, width)."""
    lo, hi = time_span_seconds(df, ts)
    width = auto_time_width(((hi or 0) - (lo or 0)) / MICROS, target)
    return date_histogram(df, ts, width, metrics, by, bucket), width
