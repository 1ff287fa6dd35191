"""Dashboard and audit jobs over the scored-document store's write log.

The store keeps every write; dashboards see the *current* documents: per
document id, the write with the greatest batch id, then the latest write
time.  Every panel starts from that set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.events import parse_event_time
from matchlens.functions.scoring import fixed_scorer
from matchlens.operators import buckets as B
from matchlens.operators.aggregates import date_histogram, record_count
from matchlens.operators.histograms import histograms, nested_breakdown
from matchlens.operators.filters import exists_filter, time_range_filter
from matchlens.operators.latest import latest_per_key
from matchlens.plans import sqlparts as S
from matchlens.plans.training import _sql_margin
from matchlens.schema import FEATURES, TOWER_FEATURES
from matchlens.session import ensure_utc, materialize
from matchlens.sources.tables import read_table

TABLE = "index_writes"


def current_documents(writes: DataFrame) -> DataFrame:
    """Latest write per doc_id: greatest batch_id, then greatest written_at."""
    return latest_per_key(writes, ["doc_id"], [F.desc("batch_id"), F.desc("written_at")])


def _current(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return current_documents(read_table(spark, root, TABLE))


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", parse_event_time("timestamp"))


# --- scored_match_count ---------------------------------------------------------

def count_panel(cur: DataFrame) -> DataFrame:
    """Number of current documents, null when there are none."""
    return record_count(cur)


def scored_match_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of documents in the store (distinct ids), null when empty."""
    ensure_utc(spark)
    return record_count(read_table(spark, root, TABLE).select("doc_id").distinct())


SCORED_MATCH_COUNT_SQL = (
    "SELECT CAST(nullif(count(DISTINCT doc_id), 0) AS BIGINT) AS n_matches FROM index_writes"
)


# --- crown / king tower breakdowns ---------------------------------------------------

def crown_panel(cur: DataFrame) -> DataFrame:
    """Counts by prediction, then player crowns, then opponent crowns, with subtotals."""
    levels = ["prediction", "Crown", "CrownOpponent"]
    return nested_breakdown(cur, levels, float_levels=["prediction"])


def king_tower_panel(cur: DataFrame) -> DataFrame:
    """Counts by prediction, then binned player and opponent king-tower points."""
    levels = ["prediction", "KingTower", "KingTowerOpponent"]
    return nested_breakdown(cur, levels, float_levels=["prediction"])


def crown_interest_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Counts by prediction, then player crowns, then opponent crowns, with subtotals."""
    return crown_panel(_current(spark, root))


def king_tower_damage_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Counts by prediction, then binned player and opponent king-tower points."""
    return king_tower_panel(_current(spark, root))


def _breakdown_sql(a: str, b: str, c: str) -> str:
    w = (f"w AS (SELECT {S.nice_width(f'min({a})', f'max({a})')} AS wa, "
         f"{S.nice_width(f'min({b})', f'max({b})')} AS wb, "
         f"{S.nice_width(f'min({c})', f'max({c})')} AS wc FROM cur)")
    bins = (f"b AS (SELECT CAST(floor({a} / wa) * wa AS BIGINT) AS a, CAST(floor({b} / wb) * wb AS BIGINT) AS b, "
            f"CAST(floor({c} / wc) * wc AS BIGINT) AS c FROM cur, w)")
    ctes = [S.CURRENT_DOCUMENTS_CTE, w, bins,
            "l1 AS (SELECT a, count(*) AS n FROM b WHERE a IS NOT NULL GROUP BY a)",
            "g1 AS (SELECT unnest(generate_series(min(a), max(a), (SELECT wa FROM w))) AS a FROM l1)",
            "f1 AS (SELECT g1.a, coalesce(l1.n, 0) AS n FROM g1 LEFT JOIN l1 USING (a))",
            "l2 AS (SELECT a, b, count(*) AS n FROM b WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY a, b)",
            "r2 AS (SELECT a, min(b) AS lo, max(b) AS hi FROM l2 GROUP BY a)",
            "g2 AS (SELECT a, unnest(generate_series(lo, hi, (SELECT wb FROM w))) AS b FROM r2)",
            "f2 AS (SELECT g2.a, g2.b, coalesce(l2.n, 0) AS n FROM g2 LEFT JOIN l2 USING (a, b))",
            "l3 AS (SELECT a, b, c, count(*) AS n FROM b WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL GROUP BY a, b, c)",
            "r3 AS (SELECT a, b, min(c) AS lo, max(c) AS hi FROM l3 GROUP BY a, b)",
            "g3 AS (SELECT a, b, unnest(generate_series(lo, hi, (SELECT wc FROM w))) AS c FROM r3)",
            "f3 AS (SELECT g3.a, g3.b, g3.c, coalesce(l3.n, 0) AS n FROM g3 LEFT JOIN l3 USING (a, b, c))"]
    sel = (f"SELECT 1 AS level, CAST(a AS DOUBLE) AS {a}, CAST(NULL AS BIGINT) AS {b}, CAST(NULL AS BIGINT) AS {c}, "
           f"CAST(n AS BIGINT) AS n_matches FROM f1 UNION ALL "
           f"SELECT 2, CAST(a AS DOUBLE), b, CAST(NULL AS BIGINT), CAST(n AS BIGINT) FROM f2 UNION ALL "
           f"SELECT 3, CAST(a AS DOUBLE), b, c, CAST(n AS BIGINT) FROM f3")
    return "WITH " + ", ".join(ctes) + " " + sel


CROWN_INTEREST_BREAKDOWN_SQL = _breakdown_sql("prediction", "Crown", "CrownOpponent")
KING_TOWER_DAMAGE_BREAKDOWN_SQL = _breakdown_sql("prediction", "KingTower", "KingTowerOpponent")


def match_counts(cur: DataFrame) -> DataFrame:
    """Number of documents per prediction and crowns of both sides, as they occur."""
    return cur.groupBy("prediction", "Crown", "CrownOpponent").agg(F.count(F.lit(1)).alias("n_matches"))


# --- tower_points_histograms ---------------------------------------------------------

def tower_points_panel(cur: DataFrame) -> DataFrame:
    """Histogram of each tower-point column with an automatic width; empty bins are 0."""
    return histograms(cur, list(TOWER_FEATURES), name_col="feature", count_col="n_docs")


def tower_points_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of each tower-point column with an automatic width; empty bins are 0."""
    return tower_points_panel(_current(spark, root))


def _histograms_sql() -> str:
    parts = []
    for f in TOWER_FEATURES:
        parts.append(
            f"(WITH w AS (SELECT {S.nice_width(f'min({f})', f'max({f})')} AS w FROM cur), "
            f"b AS (SELECT CAST(floor({f} / w) * w AS BIGINT) AS bin_start FROM cur, w WHERE {f} IS NOT NULL), "
            "c AS (SELECT bin_start, count(*) AS n FROM b GROUP BY bin_start), "
            "g AS (SELECT unnest(generate_series(min(bin_start), max(bin_start), (SELECT w FROM w))) AS bin_start FROM c) "
            f"SELECT '{f}' AS feature, (SELECT w FROM w) AS width, g.bin_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_docs "
            "FROM g LEFT JOIN c USING (bin_start))")
    return f"WITH {S.CURRENT_DOCUMENTS_CTE} " + " UNION ALL ".join(f"SELECT * FROM {p}" for p in parts)


TOWER_POINTS_HISTOGRAMS_SQL = _histograms_sql()


# --- prediction_last_by_time ------------------------------------------------------------

def last_by_auto_bucket(df: DataFrame, ts: str, value: str, tiebreak: str, out: str) -> DataFrame:
    """Latest non-null ``value`` per automatic time bucket, empty buckets included."""
    lo, hi = B.time_span_seconds(df, ts)
    if lo is None:
        spark = df.sparkSession
        return spark.createDataFrame([], f"bucket_start timestamp, {out} double")
    width = B.auto_time_width((hi - lo) / B.MICROS)
    keyed = df.withColumn("__b", B.time_bucket_key(ts, width))
    last = B.last_value_per_bucket(keyed, "__b", value, [ts, tiebreak], out)
    filled = B.fill_gaps(last, "__b", width * B.MICROS)
    return filled.select(B.key_to_timestamp("__b").alias("bucket_start"), F.col(out).cast("double"))


def prediction_last_panel(cur: DataFrame) -> DataFrame:
    """Latest predicted class per automatic event-time bucket, with empty buckets."""
    timed = exists_filter(_with_event_time(cur), "event_time")
    # The width needs a first pass over the times; the narrow projection is
    # stored once, so that finding each document's latest write runs once.
    kept = materialize(timed.select("doc_id", "event_time", "prediction"))
    return last_by_auto_bucket(kept, "event_time", "prediction", "doc_id", "last_prediction")


def prediction_last_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Latest predicted class per automatic event-time bucket, with empty buckets."""
    return prediction_last_panel(_current(spark, root))


def last_by_time_sql(source: str, ts: str, value: str, tiebreak: str, out: str) -> str:
    """Expected-result SQL for the latest value per automatic bucket; ``source`` is a CTE body."""
    return (
        f"WITH src AS ({source}), "
        f"w AS (SELECT {S.auto_width(f'min(epoch_us({ts}))', f'max(epoch_us({ts}))')} * 1000000 AS us FROM src), "
        f"b AS (SELECT *, CAST(floor(epoch_us({ts}) / (SELECT us FROM w)) AS BIGINT) * (SELECT us FROM w) AS bk FROM src), "
        f"l AS (SELECT bk, {value} AS v FROM b WHERE {value} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY bk ORDER BY {ts} DESC, {tiebreak} DESC) = 1), "
        "g AS (SELECT unnest(generate_series(min(bk), max(bk), (SELECT us FROM w))) AS bk FROM b) "
        f"SELECT {S.to_timestamp('g.bk')} AS bucket_start, CAST(l.v AS DOUBLE) AS {out} FROM g LEFT JOIN l USING (bk)"
    )


PREDICTION_LAST_BY_TIME_SQL = last_by_time_sql(
    f"WITH {S.CURRENT_DOCUMENTS_CTE} SELECT doc_id, prediction, {S.event_time('timestamp')} AS et FROM cur "
    f"WHERE {S.event_time('timestamp')} IS NOT NULL", "et", "prediction", "doc_id", "last_prediction")


# --- time_range_match_counts -------------------------------------------------------------

def time_range_match_counts(spark: SparkSession, root: str, start: str = "2025-02-10T00:00:00",
                            end: str = "2025-02-17T00:00:00") -> DataFrame:
    """Current documents by prediction within ``start <= event time < end`` (UTC)."""
    cur = _with_event_time(_current(spark, root))
    inside = time_range_filter(cur, "event_time", start, end)
    return inside.groupBy("prediction").agg(F.count(F.lit(1)).cast("bigint").alias("n_matches"))


TIME_RANGE_MATCH_COUNTS_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, e AS (SELECT prediction, {S.event_time('timestamp')} AS et FROM cur) "
    "SELECT prediction, CAST(count(*) AS BIGINT) AS n_matches FROM e "
    "WHERE et >= TIMESTAMP '2025-02-10 00:00:00' AND et < TIMESTAMP '2025-02-17 00:00:00' GROUP BY prediction"
)


# --- scored_matches_per_interval ------------------------------------------------------------

def scored_matches_per_interval(spark: SparkSession, root: str, interval_seconds: int = 600) -> DataFrame:
    """Per prediction, documents per fixed event-time bucket, empty buckets as 0."""
    cur = _with_event_time(_current(spark, root))
    rows = cur.where(F.col("event_time").isNotNull() & F.col("prediction").isNotNull())
    keyed = rows.select("prediction", B.time_bucket_key("event_time", interval_seconds).alias("__b"))
    counts = keyed.groupBy("prediction", "__b").agg(F.count(F.lit(1)).alias("n_matches"))
    filled = B.fill_gaps(counts, "__b", interval_seconds * B.MICROS, by=["prediction"], fill={"n_matches": 0})
    return filled.select("prediction", B.key_to_timestamp("__b").alias("bucket_start"),
                         F.col("n_matches").cast("bigint"))


SCORED_MATCHES_PER_INTERVAL_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, "
    f"e AS (SELECT prediction, CAST(floor(epoch_us({S.event_time('timestamp')}) / 600000000) AS BIGINT) * 600000000 AS bk "
    f"FROM cur WHERE {S.event_time('timestamp')} IS NOT NULL AND prediction IS NOT NULL), "
    "c AS (SELECT prediction, bk, count(*) AS n FROM e GROUP BY prediction, bk), "
    "r AS (SELECT prediction, min(bk) AS lo, max(bk) AS hi FROM c GROUP BY prediction), "
    "g AS (SELECT prediction, unnest(generate_series(lo, hi, 600000000)) AS bk FROM r) "
    f"SELECT g.prediction, {S.to_timestamp('g.bk')} AS bucket_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_matches "
    "FROM g LEFT JOIN c USING (prediction, bk)"
)


# --- hourly_interest_rate ------------------------------------------------------------------

def hourly_interest_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of current documents predicted interesting, per UTC hour of event time."""
    cur = _with_event_time(_current(spark, root))
    rows = cur.where(F.col("event_time").isNotNull() & F.col("prediction").isNotNull())
    hourly = date_histogram(rows, "event_time", 3600, [
        F.count(F.lit(1)).alias("n_scored"),
        F.sum((F.col("prediction") == 1.0).cast("int")).alias("n_interesting")], bucket="hour_start")
    return hourly.select(
        "hour_start", F.col("n_scored").cast("bigint"),
        F.col("n_interesting").cast("bigint"),
        (F.col("n_interesting") / F.col("n_scored")).alias("interest_rate"))


HOURLY_INTEREST_RATE_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, "
    f"e AS (SELECT prediction, CAST(floor(epoch_us({S.event_time('timestamp')}) / 3600000000) AS BIGINT) * 3600000000 AS bk "
    f"FROM cur WHERE {S.event_time('timestamp')} IS NOT NULL AND prediction IS NOT NULL) "
    f"SELECT {S.to_timestamp('bk')} AS hour_start, CAST(count(*) AS BIGINT) AS n_scored, "
    "CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS n_interesting, "
    "count(*) FILTER (WHERE prediction = 1.0) / count(*) AS interest_rate FROM e GROUP BY bk"
)


# --- interesting_match_highlights ------------------------------------------------------------

def interesting_match_highlights(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` stored interesting documents with the greatest recomputed margin.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged on one task,
    so only ``k`` rows per partition move; the final ranking is over ``k``
    rows.
    """
    from pyspark.sql import Window

    scorer = fixed_scorer()
    cur = _current(spark, root).where(F.col("prediction") == 1.0)
    scored = cur.select("doc_id", scorer.margin().alias("margin")).where(F.col("margin").isNotNull())
    top = scored.orderBy(F.desc("margin"), F.asc("doc_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("margin"), F.asc("doc_id")))
    return top.select(rank.cast("int").alias("rank"), "doc_id", "margin")


INTERESTING_MATCH_HIGHLIGHTS_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, m AS (SELECT doc_id, {_sql_margin()} AS margin FROM cur WHERE prediction = 1.0) "
    "SELECT CAST(row_number() OVER (ORDER BY margin DESC, doc_id ASC) AS INTEGER) AS rank, doc_id, margin "
    "FROM m WHERE margin IS NOT NULL ORDER BY margin DESC, doc_id ASC LIMIT 100"
)


# --- rescore_store_disagreements ---------------------------------------------------------------

def rescore_store_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Current documents whose stored class differs from the fixed model's."""
    scorer = fixed_scorer()
    cur = _current(spark, root).where(F.col("prediction").isNotNull())
    margin = scorer.margin()
    scored = cur.select("doc_id", F.col("prediction").alias("stored_prediction"), margin.alias("margin"))
    scored = scored.where(F.col("margin").isNotNull()).withColumn(
        "new_prediction", scorer.prediction(F.col("margin")))
    return scored.where(F.col("stored_prediction") != F.col("new_prediction")).select(
        "doc_id", "stored_prediction", "new_prediction", "margin")


RESCORE_STORE_DISAGREEMENTS_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, m AS (SELECT doc_id, prediction AS stored_prediction, {_sql_margin()} AS margin "
    "FROM cur WHERE prediction IS NOT NULL), p AS (SELECT *, CAST(CASE WHEN margin > 0 THEN 1 ELSE 0 END AS DOUBLE) AS new_prediction "
    "FROM m WHERE margin IS NOT NULL) SELECT doc_id, stored_prediction, new_prediction, margin FROM p "
    "WHERE stored_prediction <> new_prediction"
)


# --- store_rewrite_audit --------------------------------------------------------------------------

def store_rewrite_audit(spark: SparkSession, root: str) -> DataFrame:
    """Ids written more than once: writes, distinct batches, and whether the class changed.

    A null prediction counts as a value of its own.  Everything is a plain
    aggregate per id, so the map side combines a hot id before the shuffle.
    """
    ensure_utc(spark)
    writes = read_table(spark, root, TABLE)
    agg = writes.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_writes"),
        F.count_distinct("batch_id").alias("n_batches"),
        F.min("prediction").alias("__lo"), F.max("prediction").alias("__hi"),
        F.count("prediction").alias("__nonnull"))
    changed = (F.col("__lo") != F.col("__hi")) | (
        (F.col("__nonnull") > 0) & (F.col("__nonnull") < F.col("n_writes")))
    return agg.where(F.col("n_writes") >= 2).select(
        "doc_id", F.col("n_writes").cast("bigint"), F.col("n_batches").cast("bigint"),
        F.coalesce(changed, F.lit(False)).alias("prediction_changed"))


STORE_REWRITE_AUDIT_SQL = (
    "SELECT doc_id, CAST(count(*) AS BIGINT) AS n_writes, CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches, "
    "(count(DISTINCT coalesce(CAST(prediction AS VARCHAR), 'null')) > 1) AS prediction_changed "
    "FROM index_writes GROUP BY doc_id HAVING count(*) >= 2"
)


# --- interest_by_crown_difference ------------------------------------------------------------------

def interest_by_crown_difference(spark: SparkSession, root: str) -> DataFrame:
    """Share of current documents predicted interesting, by crown difference (player minus opponent).

    Documents with a null prediction or crown count are left out.  Shows
    how strongly the classifier follows the crown balance of a match.
    """
    cur = _current(spark, root).where(
        F.col("prediction").isNotNull() & F.col("Crown").isNotNull() & F.col("CrownOpponent").isNotNull())
    diff = (F.col("Crown") - F.col("CrownOpponent")).cast("int").alias("crown_difference")
    agg = cur.groupBy(diff).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.sum((F.col("prediction") == 1.0).cast("int")).cast("bigint").alias("n_interesting"))
    return agg.withColumn("interest_rate", F.col("n_interesting") / F.col("n_matches"))


INTEREST_BY_CROWN_DIFFERENCE_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE} SELECT CAST(Crown - CrownOpponent AS INTEGER) AS crown_difference, "
    "CAST(count(*) AS BIGINT) AS n_matches, CAST(count(*) FILTER (WHERE prediction = 1.0) AS BIGINT) AS n_interesting, "
    "count(*) FILTER (WHERE prediction = 1.0) / count(*) AS interest_rate FROM cur "
    "WHERE prediction IS NOT NULL AND Crown IS NOT NULL AND CrownOpponent IS NOT NULL GROUP BY ALL"
)


# --- store_write_latency ------------------------------------------------------------------------------

def store_write_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of write time: writes, and the mean and largest delay from event time to write.

    Every write counts once (a retried batch's copies collapse); writes of
    documents without a readable event time are left out.  Rewrites after a
    restart show up as long delays, which is what this watches for.
    """
    ensure_utc(spark)
    writes = read_table(spark, root, TABLE).select("doc_id", "batch_id", "written_at", "timestamp").distinct()
    timed = _with_event_time(writes).where(F.col("event_time").isNotNull())
    # Delays are summed as whole microseconds, so the mean does not depend on
    # the order rows are added in; seconds come after aggregating.
    delay = F.unix_micros("written_at") - F.unix_micros("event_time")
    hourly = date_histogram(timed.withColumn("__delay", delay), "written_at", 3600, [
        F.count(F.lit(1)).cast("bigint").alias("n_writes"),
        F.sum("__delay").alias("__total"),
        F.max("__delay").alias("__max")], bucket="hour_start")
    return hourly.select(
        "hour_start", "n_writes",
        (F.col("__total") / F.col("n_writes") / F.lit(1_000_000.0)).alias("mean_delay_seconds"),
        (F.col("__max") / F.lit(1_000_000.0)).alias("max_delay_seconds"))


STORE_WRITE_LATENCY_SQL = (
    f"WITH w AS (SELECT DISTINCT doc_id, batch_id, written_at, timestamp FROM index_writes), "
    f"t AS (SELECT written_at, epoch_us(written_at) - epoch_us({S.event_time('timestamp')}) AS d "
    f"FROM w WHERE {S.event_time('timestamp')} IS NOT NULL) "
    f"SELECT {S.to_timestamp('CAST(floor(epoch_us(written_at) / 3600000000) AS BIGINT) * 3600000000')} AS hour_start, "
    "CAST(count(*) AS BIGINT) AS n_writes, CAST(sum(d) AS DOUBLE) / count(*) / 1000000.0 AS mean_delay_seconds, "
    "max(d) / 1000000.0 AS max_delay_seconds FROM t GROUP BY 1"
)


# --- approx_tower_point_quantiles ------------------------------------------------------------------

QUANTILES = (0.5, 0.9, 0.99)


def approx_tower_point_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of each tower column (rank error about 1/accuracy).

    ``percentile_approx`` keeps a mergeable sketch per column, so one pass
    over the current documents answers all eighteen quantiles.
    """
    cur = _current(spark, root)
    aggs = [F.percentile_approx(c, list(QUANTILES), accuracy).alias(c) for c in TOWER_FEATURES]
    wide = cur.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(q).alias("q"), F.col(c)[i].cast("bigint").alias("value"))
        for c in TOWER_FEATURES for i, q in enumerate(QUANTILES)]))
    return wide.select(rows.alias("r")).select("r.*")


# --- current_scored_documents (batch form) -------------------------------------------------------

CURRENT_SCORED_DOCUMENTS_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE} SELECT doc_id, batch_id, written_at, timestamp, "
    + ", ".join(FEATURES) + ", prediction FROM cur"
)


# Panels of the scored-match dashboard, each a function of the current documents.
PANELS = {
    "scored_match_count": count_panel,
    "prediction_last_by_time": prediction_last_panel,
    "crown_interest_breakdown": crown_panel,
    "king_tower_damage_breakdown": king_tower_panel,
    "tower_points_histograms": tower_points_panel,
}
