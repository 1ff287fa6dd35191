"""SQL fragments for the expected-result queries that check the jobs in DuckDB.

They state the jobs' rules (automatic widths, event-time parsing, current
documents, gap filling) in plain SQL over the input tables.
"""

from __future__ import annotations

from matchlens.operators.buckets import AUTO_TIME_WIDTHS_SECONDS

EVENT_TIME_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def event_time(col: str) -> str:
    """Zone-less ISO text as a UTC timestamp, else null."""
    return f"CASE WHEN regexp_full_match({col}, '{EVENT_TIME_RE}') THEN TRY_CAST({col} AS TIMESTAMP) END"


def epoch_micros(ts: str) -> str:
    return f"epoch_us({ts})"


def to_timestamp(micros: str) -> str:
    """Microseconds since the epoch as a UTC instant."""
    return f"(make_timestamp(CAST({micros} AS BIGINT)) AT TIME ZONE 'UTC')"


def auto_width(lo_us: str, hi_us: str) -> str:
    """Automatic time width in seconds from a span given in microseconds."""
    span = f"(({hi_us}) - ({lo_us})) / 1000000.0"
    whens = " ".join(f"WHEN {span} / {w} <= 100 THEN {w}" for w in AUTO_TIME_WIDTHS_SECONDS)
    return f"CAST(CASE {whens} ELSE {AUTO_TIME_WIDTHS_SECONDS[-1]} END AS BIGINT)"


def nice_width(lo: str, hi: str) -> str:
    """Smallest {1,2,5} x 10^k at least (hi - lo)/100, at least 1, 1 when constant."""
    r = f"((({hi}) - ({lo})) / 100.0)"
    k = f"floor(log10({r}))"
    p = f"pow(10, {k})"
    pick = (f"CASE WHEN {p} >= {r} THEN {p} WHEN 2 * {p} >= {r} THEN 2 * {p} "
            f"WHEN 5 * {p} >= {r} THEN 5 * {p} ELSE 10 * {p} END")
    return f"CAST(CASE WHEN ({hi}) IS NULL OR ({hi}) = ({lo}) THEN 1 ELSE greatest(1, {pick}) END AS BIGINT)"


CURRENT_DOCUMENTS_CTE = (
    "cur AS (SELECT * FROM index_writes QUALIFY row_number() OVER "
    "(PARTITION BY doc_id ORDER BY batch_id DESC, written_at DESC) = 1)"
)
