"""The labelled training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header; every column stays text.

    No schema is passed: a supplied schema binds by position, so columns are
    selected by name afterwards instead.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)
