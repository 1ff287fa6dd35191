"""Equal-width histograms with automatic widths, flat and nested.

Documents are counted once, by their values as they are.  The counts are few
and can be merged, so widths, bins and subtotals all follow from them, and no
second pass over the documents is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.operators.buckets import fill_gaps, nice_width, numeric_bin
from matchlens.session import materialize


def histograms(df: DataFrame, cols: Sequence[str], max_bars: int = 100,
               name_col: str = "feature", count_col: str = "n_docs",
               widths: dict[str, float] | None = None) -> DataFrame:
    """Counts per equal-width bin for each column, empty bins included.

    Widths are automatic unless given per column.  The columns are unpivoted
    to (feature, value) pairs so one count covers them all; each map task
    sends one row per distinct value.  Nulls fall in no bin.  Output columns:
    ``feature, width, bin_start, n_docs``.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).alias("value")) for c in cols])).alias("pair")).select("pair.*")
    values = stacked.where(F.col("value").isNotNull()).groupBy(name_col, "value").agg(F.count(F.lit(1)).alias(count_col))
    if not widths:
        values = materialize(values)
        spans = {row[name_col]: row for row in values.groupBy(name_col).agg(
            F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
        widths = {c: nice_width(spans[c]["lo"], spans[c]["hi"], max_bars) for c in cols if c in spans}
    if not widths:  # no column holds a value
        return values.select(name_col, F.lit(1).cast("bigint").alias("width"), F.col("value").cast("bigint").alias("bin_start"), count_col)
    width = F.create_map(*[item for c, value in widths.items() for item in (F.lit(c), F.lit(float(value)))])[F.col(name_col)]
    counts = values.groupBy(name_col, width.cast("bigint").alias("width"), numeric_bin("value", width).alias("bin_start")).agg(
        F.sum(count_col).alias(count_col))
    return fill_gaps(counts, "bin_start", "width", by=[name_col], fill={count_col: 0})


def nested_breakdown(df: DataFrame, levels: Sequence[str], max_bars: int = 100,
                     count_col: str = "n_matches", float_levels: Sequence[str] = ()) -> DataFrame:
    """Counts by nested bins: level 1 by the first column, level 2 by the first
    two, and so on, with empty bins filled within each occupied parent.

    A row with a null at some level counts at the levels above it only.  The
    big input is aggregated once, by its values at all levels; widths, bins and
    every level are then derived from that small result.  Output: ``level``, one column per level
    (null below the row's level) and the count.  Columns named in
    ``float_levels`` keep their bins as doubles.
    """
    levels = list(levels)
    values = materialize(df.groupBy(*levels).agg(F.count(F.lit(1)).alias(count_col)))
    spans = values.agg(*[end(c).alias(f"{name}_{c}") for c in levels for name, end in (("lo", F.min), ("hi", F.max))]).first()
    widths = {c: nice_width(spans[f"lo_{c}"], spans[f"hi_{c}"], max_bars) for c in levels}
    finest = values.select(*[numeric_bin(c, widths[c]).alias(c) for c in levels], count_col)
    outputs = []
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        present = F.lit(True)
        for k in keys:
            present = present & F.col(k).isNotNull()
        level = finest.where(present).groupBy(*keys).agg(F.sum(count_col).cast("bigint").alias(count_col))
        level = fill_gaps(level, keys[-1], int(widths[keys[-1]]), by=keys[:-1], fill={count_col: 0})
        cols = [F.lit(depth).cast("int").alias("level")]
        for k in levels:
            dtype = "double" if k in float_levels else "bigint"
            cols.append((F.col(k) if k in keys else F.lit(None)).cast(dtype).alias(k))
        cols.append(F.col(count_col).cast("bigint"))
        outputs.append(level.select(*cols))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
