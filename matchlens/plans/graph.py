"""Dashboard panels over the node, edge and cluster indexes.

Each index family is selected by its name prefix; ``nodes`` does not match
``global_nodes``.  Time is the document's ``doc_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import buckets as B
from matchlens.operators.aggregates import auto_date_histogram
from matchlens.operators.topk import top_terms, top_terms_by_time
from matchlens.plans import sqlparts as S
from matchlens.plans.store import last_by_auto_bucket, last_by_time_sql
from matchlens.session import ensure_utc, materialize
from matchlens.sources.tables import read_table


def _docs(spark: SparkSession, root: str, table: str, prefix: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, table).where(F.col("index_name").startswith(prefix))


def average_by_auto_bucket(df: DataFrame, ts: str, value: str, out: str,
                           moving: str | None = None, window: int = 5) -> DataFrame:
    """Mean of ``value`` per automatic time bucket, empty buckets included.

    With ``moving``, also the unweighted mean of up to ``window`` preceding
    non-empty bucket means.  The moving average runs on the per-bucket
    result, before gaps are filled, so empty buckets never enter the frame.
    """
    per_bucket, width = auto_date_histogram(df, ts, [F.avg(value).alias(out)])
    per_bucket = per_bucket.drop("bucket_start")
    if moving:
        per_bucket = B.moving_average(per_bucket, "__b", out, moving, window)
    filled = B.fill_gaps(per_bucket, "__b", width * B.MICROS)
    cols = [B.key_to_timestamp("__b").alias("bucket_start"), F.col(out).cast("double")]
    if moving:
        cols.append(F.col(moving).cast("double"))
    return filled.select(*cols)


# --- top terms -------------------------------------------------------------------

def node_text_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The three most common node texts, then all others as one group."""
    return top_terms(_docs(spark, root, "graph_nodes", "global_nodes"), "text", 3)


def edge_text_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """The three most common edge texts, then all others as one group."""
    return top_terms(_docs(spark, root, "graph_edges", "global_edges_index"), "text", 3)


def node_text_top_terms_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the top three node texts and of all others, per automatic bucket."""
    docs = _docs(spark, root, "graph_nodes", "global_nodes")
    return top_terms_by_time(docs, "text", "doc_time", k=3)


def edge_text_top_terms_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the top three edge texts and of all others, per automatic bucket."""
    docs = _docs(spark, root, "graph_edges", "global_edges_index")
    return top_terms_by_time(docs, "text", "doc_time", k=3)


def _top_terms_sql(table: str, prefix: str) -> str:
    return (
        f"WITH d AS (SELECT text FROM {table} WHERE starts_with(index_name, '{prefix}') AND text IS NOT NULL), "
        "c AS (SELECT text, count(*) AS n FROM d GROUP BY text), "
        "t AS (SELECT text FROM c ORDER BY n DESC, text ASC LIMIT 3) "
        "SELECT CASE WHEN text IN (SELECT text FROM t) THEN text END AS term, "
        "text NOT IN (SELECT text FROM t) AS is_other, CAST(count(*) AS BIGINT) AS n_docs FROM d "
        "GROUP BY ALL"
    )


def _top_terms_by_time_sql(table: str, prefix: str) -> str:
    return (
        f"WITH a AS (SELECT text, doc_time FROM {table} WHERE starts_with(index_name, '{prefix}')), "
        f"w AS (SELECT {S.auto_width('min(epoch_us(doc_time))', 'max(epoch_us(doc_time))')} * 1000000 AS us FROM a), "
        "d AS (SELECT * FROM a WHERE text IS NOT NULL), "
        "c AS (SELECT text, count(*) AS n FROM d GROUP BY text), "
        "t AS (SELECT text FROM c ORDER BY n DESC, text ASC LIMIT 3), "
        "l AS (SELECT CASE WHEN text IN (SELECT text FROM t) THEN text END AS term, "
        "text NOT IN (SELECT text FROM t) AS is_other, "
        "CAST(floor(epoch_us(doc_time) / (SELECT us FROM w)) AS BIGINT) * (SELECT us FROM w) AS bk FROM d), "
        "n AS (SELECT term, is_other, bk, count(*) AS n FROM l GROUP BY ALL), "
        "r AS (SELECT term, is_other, min(bk) AS lo, max(bk) AS hi FROM n GROUP BY ALL), "
        "g AS (SELECT term, is_other, unnest(generate_series(lo, hi, (SELECT us FROM w))) AS bk FROM r) "
        f"SELECT g.term, g.is_other, {S.to_timestamp('g.bk')} AS bucket_start, CAST(n.n AS BIGINT) AS n_docs "
        "FROM g LEFT JOIN n ON g.term IS NOT DISTINCT FROM n.term AND g.is_other = n.is_other AND g.bk = n.bk"
    )


NODE_TEXT_TOP_TERMS_SQL = _top_terms_sql("graph_nodes", "global_nodes")
EDGE_TEXT_TOP_TERMS_SQL = _top_terms_sql("graph_edges", "global_edges_index")
NODE_TEXT_TOP_TERMS_BY_TIME_SQL = _top_terms_by_time_sql("graph_nodes", "global_nodes")
EDGE_TEXT_TOP_TERMS_BY_TIME_SQL = _top_terms_by_time_sql("graph_edges", "global_edges_index")


# --- averages and moving averages --------------------------------------------------------

def node_rho_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean node rho per automatic bucket and its five-bucket moving average."""
    docs = _docs(spark, root, "graph_nodes", "nodes").select("doc_time", "rho")
    return average_by_auto_bucket(docs, "doc_time", "rho", "avg_rho", "moving_avg_rho")


def node_wid_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean node wid per automatic bucket and its five-bucket moving average."""
    docs = _docs(spark, root, "graph_nodes", "nodes").select("doc_time", "wid")
    return average_by_auto_bucket(docs, "doc_time", "wid", "avg_wid", "moving_avg_wid")


def edge_dst_pos_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean edge destination position per automatic bucket."""
    docs = _docs(spark, root, "graph_edges", "edges").select("doc_time", "dst_pos")
    return average_by_auto_bucket(docs, "doc_time", "dst_pos", "avg_dst_pos")


def edge_src_pos_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean edge source position per automatic bucket."""
    docs = _docs(spark, root, "graph_edges", "edges").select("doc_time", "src_pos")
    return average_by_auto_bucket(docs, "doc_time", "src_pos", "avg_src_pos")


def _average_sql(table: str, prefix: str, value: str, out: str, moving: str | None = None) -> str:
    mov = ""
    if moving:
        mov = (f", CASE WHEN a.v IS NOT NULL THEN avg(a.v) OVER (ORDER BY a.bk ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) "
               f"END AS mv")
    body = (
        f"WITH s AS (SELECT doc_time, {value} AS v FROM {table} WHERE starts_with(index_name, '{prefix}')), "
        f"w AS (SELECT {S.auto_width('min(epoch_us(doc_time))', 'max(epoch_us(doc_time))')} * 1000000 AS us FROM s), "
        "b AS (SELECT CAST(floor(epoch_us(doc_time) / (SELECT us FROM w)) AS BIGINT) * (SELECT us FROM w) AS bk, v FROM s), "
        "a AS (SELECT bk, avg(v) AS v FROM b GROUP BY bk), "
        f"m AS (SELECT a.bk, a.v{mov} FROM a WHERE a.v IS NOT NULL), "
        "g AS (SELECT unnest(generate_series(min(bk), max(bk), (SELECT us FROM w))) AS bk FROM b) "
        f"SELECT {S.to_timestamp('g.bk')} AS bucket_start, CAST(m.v AS DOUBLE) AS {out}"
        + (f", CAST(m.mv AS DOUBLE) AS {moving}" if moving else "")
        + " FROM g LEFT JOIN m USING (bk)"
    )
    return body


NODE_RHO_MOVING_AVERAGE_SQL = _average_sql("graph_nodes", "nodes", "rho", "avg_rho", "moving_avg_rho")
NODE_WID_MOVING_AVERAGE_SQL = _average_sql("graph_nodes", "nodes", "wid", "avg_wid", "moving_avg_wid")
EDGE_DST_POS_AVERAGE_SQL = _average_sql("graph_edges", "edges", "dst_pos", "avg_dst_pos")
EDGE_SRC_POS_AVERAGE_SQL = _average_sql("graph_edges", "edges", "src_pos", "avg_src_pos")


# --- cluster_prediction_last_by_time ---------------------------------------------------------

def cluster_prediction_last_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Latest cluster number per automatic bucket, empty buckets included."""
    docs = _docs(spark, root, "cluster_points", "clusteringgroupby").select("point_id", "doc_time", "prediction")
    return last_by_auto_bucket(docs, "doc_time", "prediction", "point_id", "last_prediction")


CLUSTER_PREDICTION_LAST_BY_TIME_SQL = last_by_time_sql(
    "SELECT point_id, doc_time, prediction FROM cluster_points WHERE starts_with(index_name, 'clusteringgroupby')",
    "doc_time", "prediction", "point_id", "last_prediction")


# --- approx_node_term_heavy_hitters ------------------------------------------------------------

def approx_node_term_heavy_hitters(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Node texts making up at least ``support`` of all node texts.

    The input is scanned once: per-term counts are combined map-side and
    merged, which is exact (well within the allowed count error) and sends
    at most one row per term per task.  The total is summed from that
    per-term result, written once to the checkpoint folder, rather than
    rescanning the input.
    """
    docs = _docs(spark, root, "graph_nodes", "global_nodes").where(F.col("text").isNotNull())
    counts = materialize(docs.groupBy(F.col("text").alias("term")).agg(F.count(F.lit(1)).alias("n_docs")))
    total = counts.agg(F.sum("n_docs").alias("n")).first()["n"] or 0
    return counts.where(F.col("n_docs") >= F.lit(support * total)).select(
        "term", F.col("n_docs").cast("bigint"))
