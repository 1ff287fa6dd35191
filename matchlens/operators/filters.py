"""Projections and filters shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.schema import FEATURES

# Columns the model adds while scoring: the assembled vector, the scaled
# vector and the raw margins.
ML_COLUMNS: tuple[str, ...] = ("features", "scaled_features", "rawPrediction")

# Fields an HTTP poller adds to each event it lands.
POLLER_METADATA: tuple[str, ...] = ("@version", "@timestamp")


def payload_projection(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Keep only the published fields: ``keep`` plus the features (no tag or battle time)."""
    return df.select(*keep, *features)


def drop_metadata(df: DataFrame, fields: Sequence[str] = POLLER_METADATA) -> DataFrame:
    """Remove poller metadata columns; the event's own ``timestamp`` stays."""
    return df.drop(*fields)


def flatten_struct(df: DataFrame, col: str) -> DataFrame:
    """Lift a struct column's fields to top-level columns, keeping the other columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, f"{col}.*")


def drop_ml_columns(df: DataFrame) -> DataFrame:
    """Remove the model's vector columns, leaving the event fields and the prediction."""
    return df.drop(*ML_COLUMNS)


def exists_filter(df: DataFrame, field: str) -> DataFrame:
    """Keep rows where ``field`` is present (not null)."""
    return df.where(F.col(field).isNotNull())


def utc_instant(text: str) -> Column:
    """A zone-less date-time literal read as a UTC instant."""
    return F.lit(text.replace(" ", "T") + "Z").try_cast("timestamp")


def time_range_filter(df: DataFrame, ts: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows with ``start <= ts < end`` (UTC, either bound optional); null times never match."""
    cond = F.col(ts).isNotNull()
    if start is not None:
        cond = cond & (F.col(ts) >= utc_instant(start))
    if end is not None:
        cond = cond & (F.col(ts) < utc_instant(end))
    return df.where(cond)
