"""Running totals along a column, without putting all rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import materialize


def running_totals(df: DataFrame, along: str, sums: Sequence[str], by: Sequence[str] = (), descending: bool = False) -> DataFrame:
    """Replace each of ``sums`` by its total over the rows up to and including this one, in the order of ``along``.

    ``along`` is a number that no two rows of a group share.  Rows are cut into
    stretches of about the same length at quantiles of ``along``; each is summed by
    itself, on top of the totals of those before it.
    """
    rows = materialize(df)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(rows.approxQuantile(along, [part / parts for part in range(1, parts)], 0.01))) if parts > 1 else []
    passed = F.size(F.filter(F.array(*[F.lit(float(cut)) for cut in cuts]), lambda cut: cut <= F.col(along))) if cuts else F.lit(0)
    cut_up = rows.withColumn("stretch", -passed if descending else passed)
    before = Window.partitionBy(*by).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "stretch").orderBy(F.desc(along) if descending else F.asc(along)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    starts = cut_up.groupBy(*by, "stretch").agg(*[F.sum(name).alias(name) for name in sums]).select(
        *by, "stretch", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums])
    summed = cut_up.withColumns({name: F.sum(name).over(within) for name in sums}).join(starts, [*by, "stretch"])
    return summed.withColumns({name: F.col(name) + F.col(f"{name}_before") for name in sums}).select(*df.columns)


def numbered(df: DataFrame, along: str, name: str = "number") -> DataFrame:
    """Number the rows from 0 in the order of ``along``, which may be text; no two rows share a value."""
    rows = materialize(df.repartitionByRange(along).withColumn("stretch", F.spark_partition_id()))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("stretch").orderBy(along)) - 1
    return rows.withColumn(name, within).join(starts, "stretch").withColumn(name, F.col(name) + F.col("start")).select(*df.columns, name)
