"""Compare a Spark result with the same query written in SQL and run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "documents", "labelled_battles", "battle_archives", "feed_messages", "poll_records", "index_writes",
    "graph_nodes", "graph_edges", "cluster_points",
)


def data_root(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    """Normalize a cell so Spark and DuckDB values compare equal.

    Nulls, NaN and NaT all become None (pandas turns nullable integers into
    floats with NaN on both sides alike); whole floats become ints; other
    floats are rounded; timestamps become naive UTC ISO text.
    """
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


# DuckDB column types and the Spark types they correspond to.
DUCKDB_TO_SPARK = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "FLOAT": "float", "VARCHAR": "string",
    "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp", "BLOB": "binary", "DATE": "date",
    "DOUBLE[]": "array<double>",
}


def duckdb_types(root: str, sql: str) -> list[tuple[str, str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [(row[0], DUCKDB_TO_SPARK.get(row[1], row[1])) for row in con.execute(f"DESCRIBE {sql}").fetchall()]


def assert_same(df, root: str, sql: str) -> int:
    """Assert equal column names and types, and equal rows (order-insensitive, doubles rounded).

    Returns the row count.
    """
    spark_types = [(f.name, f.dataType.simpleString()) for f in df.schema]
    assert spark_types == duckdb_types(root, sql), (spark_types, duckdb_types(root, sql))
    columns, got = spark_rows(df)
    expected_frame = duckdb_frame(root, sql)
    assert list(expected_frame.columns) == columns, (list(expected_frame.columns), columns)
    want = rows_of(expected_frame, columns)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
    return len(got)
