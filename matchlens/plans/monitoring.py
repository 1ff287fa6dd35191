"""Jobs that watch the classifier in use: where to cut off, when to retrain, which battles its picks were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.functions.numeric import is_finite, parse_decimal
from matchlens.functions.scoring import LinearScorer, fixed_scorer
from matchlens.operators.running import running_totals
from matchlens.plans import sqlparts as S
from matchlens.plans.archives import _rows_sql
from matchlens.plans.store import current_documents
from matchlens.plans.training import _sql_finite, _sql_margin, _sql_num, _sql_usable
from matchlens.schema import FEATURES, LABEL
from matchlens.session import ensure_utc, materialize
from matchlens.sources.archives import unpivot_archives
from matchlens.sources.store import BATCH_COLUMN, DocumentStore
from matchlens.sources.tables import read_table


def highlight_threshold_curve(spark: SparkSession, root: str) -> DataFrame:
    """For every margin that occurs among held-out rows, how precise and complete the picks from there on are.

    ``threshold, n_picked, n_interesting, precision, recall``: choose the
    threshold that gives enough highlights of enough quality.
    """
    rows = mdl.labelled_frame(read_table(spark, root, "labelled_battles")).where("usable AND is_test")
    interesting = (F.col(LABEL) == 1).cast("long")
    margins = rows.groupBy(fixed_scorer().margin().alias("threshold")).agg(
        F.count(F.lit(1)).alias("n_picked"), F.sum(interesting).alias("n_interesting"))
    picked = running_totals(margins, "threshold", ["n_picked", "n_interesting"], descending=True)
    total = F.lit(rows.agg(F.sum(interesting)).first()[0])
    return picked.select(
        "threshold", "n_picked", "n_interesting", (F.col("n_interesting") / F.col("n_picked")).alias("precision"),
        F.when(total > 0, F.col("n_interesting") / total).alias("recall"))


HIGHLIGHT_THRESHOLD_CURVE_SQL = (
    "WITH c AS (SELECT row_index, " + ", ".join(f"{_sql_num(f)} AS {f}" for f in FEATURES) + f", {_sql_num(LABEL)} AS label "
    f"FROM labelled_battles WHERE {_sql_usable()} AND TRY_CAST(trim(row_index) AS BIGINT) % 5 = 0), "
    f"m AS (SELECT {_sql_margin()} AS threshold, label FROM c), "
    "g AS (SELECT threshold, count(*) AS n, count(*) FILTER (WHERE label = 1) AS i FROM m GROUP BY threshold), "
    "r AS (SELECT threshold, CAST(sum(n) OVER w AS BIGINT) AS n_picked, CAST(sum(i) OVER w AS BIGINT) AS n_interesting FROM g "
    "WINDOW w AS (ORDER BY threshold DESC)) "
    "SELECT threshold, n_picked, n_interesting, n_interesting / n_picked AS precision, "
    "n_interesting / nullif((SELECT max(n_interesting) FROM r), 0) AS recall FROM r"
)


def training_live_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far the live matches' features have moved from those the classifier learned from.

    ``feature, n_training, n_live, distance``: the greatest difference between
    the shares of training and live values up to any number, from 0 to 1.
    """
    ensure_utc(spark)
    cells = read_table(spark, root, "labelled_battles").select(*[parse_decimal(f, "double").alias(f) for f in FEATURES])
    live = current_documents(read_table(spark, root, "index_writes"))

    def values(df: DataFrame, side: str) -> DataFrame:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in FEATURES])).alias("pair")).select("pair.*")
        return pairs.where(is_finite("value")).groupBy("feature", "value").agg(F.count(F.lit(1)).alias(side))

    both = values(cells, "n_training").join(values(live, "n_live"), ["feature", "value"], "full").fillna(0, ["n_training", "n_live"])
    reached = running_totals(both, "value", ["n_training", "n_live"], by=["feature"])
    totals = reached.groupBy("feature").agg(F.max("n_training").alias("training"), F.max("n_live").alias("live"))
    apart = F.abs(F.col("n_training") / F.nullif("training", F.lit(0)) - F.col("n_live") / F.nullif("live", F.lit(0)))
    found = reached.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.max("n_training").alias("n_training"), F.max("n_live").alias("n_live"), F.max(apart).alias("distance"))
    names = spark.createDataFrame([(f,) for f in FEATURES], "feature string")
    return names.join(found, "feature", "left").fillna(0, ["n_training", "n_live"])


def _drift_sql() -> str:
    def side(feature: str, value: str, source: str) -> str:
        return f"SELECT '{feature}' AS feature, {value} AS value FROM {source}"

    training = " UNION ALL ".join(side(f, _sql_num(f), f"labelled_battles WHERE {_sql_finite(f)}") for f in FEATURES)
    live = " UNION ALL ".join(side(f, f"CAST({f} AS DOUBLE)", f"cur WHERE {f} IS NOT NULL") for f in FEATURES)
    return (
        f"WITH {S.CURRENT_DOCUMENTS_CTE}, t AS ({training}), l AS ({live}), "
        "v AS (SELECT feature, value, 1 AS t, 0 AS l FROM t UNION ALL SELECT feature, value, 0, 1 FROM l), "
        "g AS (SELECT feature, value, sum(t) AS t, sum(l) AS l FROM v GROUP BY feature, value), "
        "n AS (SELECT feature, sum(t) AS nt, sum(l) AS nl FROM g GROUP BY feature), "
        "r AS (SELECT feature, sum(t) OVER w AS t, sum(l) OVER w AS l FROM g WINDOW w AS (PARTITION BY feature ORDER BY value)) "
        "SELECT feature, CAST(any_value(nt) AS BIGINT) AS n_training, CAST(any_value(nl) AS BIGINT) AS n_live, "
        "max(abs(t / nullif(nt, 0) - l / nullif(nl, 0))) AS distance FROM r JOIN n USING (feature) GROUP BY feature"
    )


TRAINING_LIVE_DRIFT_SQL = _drift_sql()


def trace_highlights_to_battles(spark: SparkSession, root: str) -> DataFrame:
    """Which archived battle each stored interesting match was: ``doc_id, n_battles, TagPlayer, BattleTime``.

    Stored matches name no player, so they are matched by all eight features.
    Battles are counted per combination of features before the join, so a
    common result (many battles, many matches) makes no pairs.
    """
    ensure_utc(spark)
    picked = current_documents(read_table(spark, root, "index_writes")).where("prediction = 1").select("doc_id", *FEATURES)
    rows = unpivot_archives(read_table(spark, root, "battle_archives").select("body"))
    battles = rows.select("TagPlayer", "BattleTime", *FEATURES).dropna().distinct()
    fitting = battles.groupBy(*FEATURES).agg(
        F.count(F.lit(1)).alias("n"), F.min("TagPlayer").alias("tag"), F.min("BattleTime").alias("time"))
    only = F.col("n") == 1
    return picked.join(fitting, list(FEATURES), "left").select(
        "doc_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_battles"), F.when(only, F.col("tag")).alias("TagPlayer"),
        F.when(only, F.col("time")).alias("BattleTime"))


TRACE_HIGHLIGHTS_TO_BATTLES_SQL = (
    _rows_sql() + f", {S.CURRENT_DOCUMENTS_CTE}, b AS (SELECT DISTINCT TagPlayer, BattleTime, {', '.join(FEATURES)} FROM r "
    "WHERE TagPlayer IS NOT NULL AND BattleTime IS NOT NULL), "
    "j AS (SELECT doc_id, b.TagPlayer AS tag, b.BattleTime AS time FROM cur LEFT JOIN b ON "
    + " AND ".join(f"cur.{f} = b.{f}" for f in FEATURES) + " WHERE cur.prediction = 1) "
    "SELECT doc_id, CAST(count(tag) AS BIGINT) AS n_battles, CASE WHEN count(tag) = 1 THEN min(tag) END AS TagPlayer, "
    "CASE WHEN count(tag) = 1 THEN min(time) END AS BattleTime FROM j GROUP BY doc_id"
)


def apply_model_to_store(spark: SparkSession, store: DocumentStore, scorer: LinearScorer) -> DataFrame:
    """Write the stored documents whose prediction ``scorer`` changes again, under their id, as the store's next batch.

    Returns ``doc_id, prediction, rewritten`` for every document.  A document
    with a null feature keeps its prediction.  What is written depends on the
    store alone, so a run that broke off can be repeated, and a second run
    writes nothing.  Run it while no stream writes to the store.
    """
    margin = scorer.margin()
    scored = store.current(spark).withColumn("new", F.when(margin.isNotNull(), scorer.prediction(margin)).otherwise(F.col("prediction")))
    # Stored first, since the store answers differently once it is written to.
    scored = materialize(scored.withColumn("rewritten", ~F.col("new").eqNullSafe(F.col("prediction"))).withColumn("prediction", F.col("new")).drop("new"))
    changed = scored.where("rewritten").drop("rewritten")
    if not changed.isEmpty():
        last = store.log(spark).agg(F.max(BATCH_COLUMN)).first()[0]
        store.write_batch(changed, last + 1)
    return scored.select("doc_id", "prediction", "rewritten")


# Expected where the store holds the current documents of the write log.
APPLY_MODEL_TO_STORE_SQL = (
    f"WITH {S.CURRENT_DOCUMENTS_CTE}, m AS (SELECT doc_id, prediction AS old, {_sql_margin()} AS margin FROM cur), "
    "p AS (SELECT doc_id, old, CASE WHEN margin IS NULL THEN old WHEN margin > 0 THEN 1.0 ELSE 0.0 END AS new FROM m) "
    "SELECT doc_id, CAST(new AS DOUBLE) AS prediction, new IS DISTINCT FROM old AS rewritten FROM p"
)
