"""Parquet tables, read in batch or as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


# The file stream skips files older than this against the newest one; archives
# and landed files keep their old times, so no file may be too old.
MAX_FILE_AGE = "100000d"


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; filters and projections push down into the scan."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream: each new file is new input.

    The path is given as a one-alternative glob (``name.parquet{,}``), which
    the file stream source accepts whether the table is a single file or a
    folder of part files.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path + "{,}")
