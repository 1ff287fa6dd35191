"""Jobs over column-oriented match archives: unpivot, quality, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.scoring import fixed_scorer
from matchlens.plans.training import _sql_margin
from matchlens.schema import ARCHIVE_COLUMNS, FEATURES
from matchlens.session import ensure_utc, materialize
from matchlens.sources.archives import parse_archive, row_indexes, unpivot_archives
from matchlens.sources.tables import read_table

TABLE = "battle_archives"


def _archives(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, TABLE)


def rows_from_archives(archives: DataFrame) -> DataFrame:
    """One typed row per archived match, from ``archive_id, file_name, body`` rows.

    ``archives`` may be the archive table or :func:`read_archive_folder`'s
    files; each body is unpivoted within its own row.
    """
    return unpivot_archives(archives.select("archive_id", "file_name", "body"), keep=("archive_id", "file_name"))


def archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per archived match (archive id and numeric row index)."""
    return rows_from_archives(_archives(spark, root))


def score_archive_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every archived match scored by the fixed model, with player tag and battle time."""
    scorer = fixed_scorer()
    rows = unpivot_archives(_archives(spark, root), keep=("archive_id",))
    return rows.select("archive_id", "row_index", "TagPlayer", "BattleTime",
                       scorer.margin().alias("margin")).withColumn(
        "prediction", scorer.prediction(F.col("margin")))


def player_interest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per player, archived matches and how many the fixed model finds interesting.

    Rows with a null tag or feature are left out.  The count per tag is
    combined on each map task first, so a hot tag costs one row per task.
    """
    scorer = fixed_scorer()
    rows = unpivot_archives(_archives(spark, root), keep=("archive_id",))
    complete = rows.where(F.col("TagPlayer").isNotNull())
    for f in FEATURES:
        complete = complete.where(F.col(f).isNotNull())
    scored = complete.select("TagPlayer", scorer.prediction().alias("prediction"))
    agg = scored.groupBy("TagPlayer").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_matches"),
        F.sum((F.col("prediction") == 1.0).cast("int")).cast("bigint").alias("n_interesting"))
    return agg.withColumn("interest_rate", F.col("n_interesting") / F.col("n_matches"))


def player_highlight_candidates(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per player, the ``k`` archived matches the fixed model finds most interesting.

    Only matches predicted interesting count; ties go to the lower archive
    id, then row index.  ``row_number() <= k`` per player is planned with a
    partial group limit before the shuffle, so a player holding a third of
    all matches sends at most ``k`` rows per map task.
    """
    from pyspark.sql import Window

    scorer = fixed_scorer()
    rows = unpivot_archives(_archives(spark, root), keep=("archive_id",)).where(F.col("TagPlayer").isNotNull())
    scored = rows.select("TagPlayer", "archive_id", "row_index", scorer.margin().alias("margin"))
    interesting = scored.where(F.col("margin") > F.lit(scorer.threshold))
    order = Window.partitionBy("TagPlayer").orderBy(F.desc("margin"), F.asc("archive_id"), F.asc("row_index"))
    ranked = interesting.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "TagPlayer", F.col("rank").cast("int"), "archive_id", "row_index", "margin")


def archive_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive: rows, missing / null / float-written cells, and the file it repeats.

    Cell counts come from each archive's own row, with no shuffle.  Repeats
    are found by a SHA-256 of the body: the smallest archive id per digest
    is a small aggregate joined back (broadcast when its size allows).
    """
    parsed = parse_archive(_archives(spark, root).select("archive_id", "body"))
    cells = F.col("cells")
    n_rows = F.size(row_indexes(cells)).cast("bigint")
    present = [F.coalesce(F.size(cells[c]), F.lit(0)) for c in ARCHIVE_COLUMNS]
    nulls = [F.coalesce(F.size(F.filter(F.map_values(cells[c]), lambda v: v.isNull())), F.lit(0))
             for c in ARCHIVE_COLUMNS]
    floats = [F.coalesce(F.size(F.filter(F.map_values(cells[c]), lambda v: v.rlike("[.eE]"))), F.lit(0))
              for c in FEATURES]
    stats = parsed.select(
        "archive_id",
        n_rows.alias("n_rows"),
        (n_rows * len(ARCHIVE_COLUMNS) - sum(present)).cast("bigint").alias("n_missing_cells"),
        sum(nulls).cast("bigint").alias("n_null_cells"),
        sum(floats).cast("bigint").alias("n_float_cells"),
        F.sha2(F.col("body"), 256).alias("digest"),
    )
    stats = materialize(stats)
    first = stats.groupBy("digest").agg(F.min("archive_id").alias("__first"))
    joined = stats.join(first, ["digest"], "left")
    return joined.select(
        "archive_id", "n_rows", "n_missing_cells", "n_null_cells", "n_float_cells",
        F.when(F.col("__first") < F.col("archive_id"), F.col("__first")).alias("duplicate_of"))


# --- expected-result SQL-----------------------------------------------------------------

def _cells_sql() -> str:
    spec = "{" + ", ".join(f'"{c}": "MAP(VARCHAR, JSON)"' for c in ARCHIVE_COLUMNS) + "}"
    unions = " UNION ALL ".join(
        f"SELECT archive_id, file_name, '{c}' AS col, unnest(map_entries(j.\"{c}\")) AS kv FROM p" for c in ARCHIVE_COLUMNS)
    return (f"p AS (SELECT archive_id, file_name, body, json_transform(body, '{spec}') AS j FROM battle_archives), "
            f"e AS ({unions}), "
            "cells AS (SELECT archive_id, file_name, col, CAST(kv.key AS BIGINT) AS idx, kv.value AS v FROM e), "
            "every AS (SELECT archive_id, file_name, unnest(json_keys(body)) AS col, body FROM battle_archives), "
            "keys AS (SELECT archive_id, file_name, unnest(json_keys(json_extract(body, '$.\"' || col || '\"'))) AS key FROM every), "
            "idx AS (SELECT DISTINCT archive_id, file_name, CAST(key AS BIGINT) AS idx FROM keys)")


def _feature_sql(col: str) -> str:
    return (f"max(CASE WHEN c.col = '{col}' AND CAST(c.v AS VARCHAR) <> 'null' "
            f"THEN TRY_CAST(TRY_CAST(CAST(c.v AS VARCHAR) AS DOUBLE) AS INTEGER) END)")


def _text_sql(col: str) -> str:
    return (f"max(CASE WHEN c.col = '{col}' AND CAST(c.v AS VARCHAR) <> 'null' "
            f"THEN json_extract_string(c.v, '$') END)")


def _rows_sql() -> str:
    feats = ", ".join(f"{_feature_sql(f)} AS {f}" for f in FEATURES)
    return (f"WITH {_cells_sql()}, r AS (SELECT i.archive_id, i.file_name, i.idx AS row_index, "
            f"{_text_sql('TagPlayer')} AS TagPlayer, {_text_sql('BattleTime')} AS BattleTime, {feats} "
            "FROM idx i LEFT JOIN cells c ON c.archive_id = i.archive_id AND c.idx = i.idx "
            "GROUP BY i.archive_id, i.file_name, i.idx)")


ARCHIVE_ROWS_SQL = (
    _rows_sql() + " SELECT archive_id, file_name, row_index, TagPlayer, BattleTime, " + ", ".join(FEATURES) + " FROM r"
)

SCORE_ARCHIVE_MATCHES_SQL = (
    _rows_sql() + f", m AS (SELECT archive_id, row_index, TagPlayer, BattleTime, {_sql_margin()} AS margin FROM r) "
    "SELECT archive_id, row_index, TagPlayer, BattleTime, margin, "
    "CASE WHEN margin > 0 THEN CAST(1 AS DOUBLE) WHEN margin IS NOT NULL THEN CAST(0 AS DOUBLE) END AS prediction FROM m"
)

PLAYER_INTEREST_RATES_SQL = (
    _rows_sql() + f", m AS (SELECT TagPlayer, {_sql_margin()} AS margin FROM r WHERE TagPlayer IS NOT NULL AND "
    + " AND ".join(f"{f} IS NOT NULL" for f in FEATURES)
    + ") SELECT TagPlayer, CAST(count(*) AS BIGINT) AS n_matches, "
    "CAST(count(*) FILTER (WHERE margin > 0) AS BIGINT) AS n_interesting, "
    "count(*) FILTER (WHERE margin > 0) / count(*) AS interest_rate FROM m GROUP BY TagPlayer"
)

ARCHIVE_QUALITY_REPORT_SQL = (
    f"WITH {_cells_sql()}, "
    "n AS (SELECT archive_id, count(*) AS n_rows FROM idx GROUP BY archive_id), "
    "s AS (SELECT archive_id, count(*) AS n_cells, "
    "count(*) FILTER (WHERE v IS NULL OR CAST(v AS VARCHAR) = 'null') AS n_null, "
    "count(*) FILTER (WHERE col NOT IN ('TagPlayer', 'BattleTime') AND regexp_matches(CAST(v AS VARCHAR), '[.eE]')) AS n_float "
    "FROM cells GROUP BY archive_id), "
    "d AS (SELECT a.archive_id, (SELECT min(b.archive_id) FROM battle_archives b WHERE b.body = a.body "
    "AND b.archive_id < a.archive_id) AS duplicate_of FROM battle_archives a) "
    f"SELECT d.archive_id, CAST(coalesce(n.n_rows, 0) AS BIGINT) AS n_rows, "
    f"CAST(coalesce(n.n_rows, 0) * {len(ARCHIVE_COLUMNS)} - coalesce(s.n_cells, 0) AS BIGINT) AS n_missing_cells, "
    "CAST(coalesce(s.n_null, 0) AS BIGINT) AS n_null_cells, CAST(coalesce(s.n_float, 0) AS BIGINT) AS n_float_cells, "
    "d.duplicate_of FROM d LEFT JOIN n USING (archive_id) LEFT JOIN s USING (archive_id)"
)

PLAYER_HIGHLIGHT_CANDIDATES_SQL = (
    _rows_sql() + f", m AS (SELECT TagPlayer, archive_id, row_index, {_sql_margin()} AS margin FROM r "
    "WHERE TagPlayer IS NOT NULL) SELECT TagPlayer, CAST(rank AS INTEGER) AS rank, archive_id, row_index, margin "
    "FROM (SELECT *, row_number() OVER (PARTITION BY TagPlayer ORDER BY margin DESC, archive_id ASC, row_index ASC) "
    "AS rank FROM m WHERE margin > 0) WHERE rank <= 3"
)
