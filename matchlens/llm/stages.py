"""Intermediate tables of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchlens.session import run_folder


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within this block, what a query shuffled leaves the disks as soon as the query has ended.

    Otherwise it stays until the driver collects garbage, so that a job of many
    steps holds the shuffles of all of them.  The setting counts for tables
    that are defined inside the block; collect or write them once.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and go on from there.

    Like a checkpoint it is computed once and outlives lost executors, but it is compressed.
    """
    path = run_folder(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
