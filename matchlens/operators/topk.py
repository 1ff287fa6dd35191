"""Most frequent terms, with all other terms as one group.

Texts are counted once, and both the top terms and what is left follow from
those counts.  Counting combines on each map task first, so a term holding a
third of all rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.operators.buckets import MICROS, auto_time_width, fill_gaps, key_to_timestamp, time_bucket_key
from matchlens.session import materialize

# Groups in which terms are ranked first, so that no task ranks all of them.
RANKED_APART = 64


def top_terms(df: DataFrame, term: str, k: int = 3, count_col: str = "n_docs", other: bool = True,
              missing: bool = False) -> DataFrame:
    """The ``k`` most frequent terms, then one "other" row for all the rest.

    Ties go to the smaller term by code point.  Output ``term, is_other,
    n_docs``; the other row has a null term and appears only when there are
    other texts (and ``other`` is set).  With ``missing``, null terms count as
    one more row (null term, ``is_other`` false).  Counts then add up to the
    number of texts counted.
    """
    texts = df if missing else df.where(F.col(term).isNotNull())
    counts = texts.groupBy(F.col(term).alias("term")).agg(F.count(F.lit(1)).alias("n"))
    apart = Window.partitionBy(F.pmod(F.xxhash64("term"), F.lit(RANKED_APART))).orderBy(F.desc("n"), "term")
    known, entry = F.col("term").isNotNull(), F.struct((-F.col("n")).alias("order"), F.col("term"))
    # Nulls come last in each group, unless they are frequent, so one more is kept.
    whole = counts.withColumn("rank", F.row_number().over(apart)).agg(
        F.collect_list(F.when(known & (F.col("rank") <= k + 1), entry)).alias("best"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("total"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unknown"))
    ranked = whole.select(F.slice(F.array_sort("best"), 1, k).alias("top"), "total", "unknown")
    rest = F.aggregate("top", F.col("total"), lambda left, item: left + item["order"])

    def row(name, is_other: bool, count) -> Column:
        return F.struct(name.cast("string").alias("term"), F.lit(is_other).alias("is_other"), count.alias(count_col))

    groups = [F.transform("top", lambda item: row(item["term"], False, -item["order"]))]
    groups += [F.array(row(F.lit(None), True, rest))] if other else []
    groups += [F.array(row(F.lit(None), False, F.col("unknown")))] if missing else []
    return ranked.select(F.inline(F.concat(*groups))).where(F.col(count_col) > 0)


def top_terms_by_time(df: DataFrame, term: str, ts: str, width_seconds: int | None = None, k: int = 3,
                      count_col: str = "n_docs") -> DataFrame:
    """Counts of the top ``k`` terms and of "other" per time bucket.

    The top terms are chosen once over the whole input, and without a width the
    automatic one for the time that the input spans is taken.  Each group
    spans its own first to last occupied bucket; empty buckets have a null count.
    """
    # Every automatic width is a whole number of seconds, so seconds can be merged to any of them.
    second = time_bucket_key(ts, width_seconds or 1)
    counts = materialize(df.groupBy(F.col(term).alias("term"), second.alias("bucket")).agg(F.count(F.lit(1)).alias("n")))
    if width_seconds is None:
        span = counts.agg(F.min("bucket"), F.max("bucket")).first()
        width_seconds = auto_time_width(((span[1] or 0) - (span[0] or 0)) / MICROS)
    known = counts.where("term IS NOT NULL")
    top = [row["term"] for row in known.groupBy("term").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "term").limit(k).collect()]
    is_other = ~F.col("term").isin(top) if top else F.lit(True)
    merged = known.groupBy(
        F.when(~is_other, F.col("term")).alias("term"), is_other.alias("is_other"),
        time_bucket_key(key_to_timestamp("bucket"), width_seconds).alias("bucket")).agg(F.sum("n").alias(count_col))
    filled = fill_gaps(merged, "bucket", width_seconds * MICROS, by=["term", "is_other"])
    return filled.select("term", "is_other", key_to_timestamp("bucket").alias("bucket_start"), F.col(count_col).cast("bigint"))
