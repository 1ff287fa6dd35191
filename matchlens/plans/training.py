"""Jobs over the labelled training table: cleaning, splitting, training, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.functions.numeric import integer_text, is_blank, is_finite, parse_decimal
from matchlens.functions.scoring import fixed_scorer
from matchlens.schema import FEATURES, LABEL
from matchlens.session import ensure_utc, run_folder
from matchlens.sources.tables import read_table

TABLE = "labelled_battles"


def _raw(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, TABLE)


def _sql_num(col: str, dtype: str = "DOUBLE") -> str:
    return f"TRY_CAST(trim({col}) AS {dtype})"


def _sql_finite(col: str) -> str:
    return f"({_sql_num(col)} IS NOT NULL AND isfinite({_sql_num(col)}))"


def _sql_usable() -> str:
    parts = [_sql_finite(c) for c in FEATURES] + [f"{_sql_num(LABEL)} IN (0, 1)"]
    return "(" + " AND ".join(parts) + ")"


_SQL_IS_TEST = "(CAST(trim(row_index) AS HUGEINT) % 5 = 0)"


def _sql_margin(cast: str = "DOUBLE", src: str = "") -> str:
    """The fixed scorer's margin in SQL; null when a feature is null or NaN."""
    p = {"Crown": (1.5, 1, 1), "CrownOpponent": (1.5, 1, 1),
         "KingTower": (2048, 2048, -0.125), "KingTowerOpponent": (2048, 2048, -0.125)}
    terms, guards = [], []
    for f in FEATURES:
        mean, std, w = p.get(f, (512, 1024, -0.0625))
        x = f"CAST({src}{f} AS {cast})"
        guards.append(f"{x} IS NOT NULL AND NOT isnan({x})")
        terms.append(f"{w} * (({x} - {mean}) / {std})")
    return f"CASE WHEN {' AND '.join(guards)} THEN 0.25 + " + " + ".join(terms) + " END"


# --- cast_training_rows -------------------------------------------------------

def cast_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Eight features and the label as 32-bit floats, bad text as null, every row kept."""
    return mdl.cast_training_rows(_raw(spark, root))


CAST_TRAINING_ROWS_SQL = (
    "SELECT row_index, "
    + ", ".join(f"{_sql_num(c, 'FLOAT')} AS {c}" for c in (*FEATURES, LABEL))
    + " FROM labelled_battles"
)


# --- labelled_rows_validation ---------------------------------------------------

def labelled_rows_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per training column: cells missing, malformed, or valid.

    One scan computes all 27 counts as a single global aggregate; the one
    result row is then unpivoted.
    """
    raw = _raw(spark, root)
    aggs = []
    for c in (*FEATURES, LABEL):
        value = parse_decimal(c, "double")
        ok = is_finite(value)
        if c == LABEL:
            ok = ok & value.isin(0.0, 1.0)
        missing = is_blank(c)
        aggs += [
            F.sum(F.when(missing, 1).otherwise(0)).alias(f"m_{c}"),
            F.sum(F.when(~missing & ~F.coalesce(ok, F.lit(False)), 1).otherwise(0)).alias(f"i_{c}"),
            F.sum(F.when(~missing & F.coalesce(ok, F.lit(False)), 1).otherwise(0)).alias(f"v_{c}"),
        ]
    wide = raw.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"m_{c}"), F.lit(0)).cast("bigint").alias("n_missing"),
                 F.coalesce(F.col(f"i_{c}"), F.lit(0)).cast("bigint").alias("n_invalid"),
                 F.coalesce(F.col(f"v_{c}"), F.lit(0)).cast("bigint").alias("n_valid"))
        for c in (*FEATURES, LABEL)
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def _validation_sql() -> str:
    parts = []
    for c in (*FEATURES, LABEL):
        ok = _sql_finite(c) + (f" AND {_sql_num(c)} IN (0, 1)" if c == LABEL else "")
        miss = f"({c} IS NULL OR trim({c}) = '')"
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {miss}) AS BIGINT) AS n_missing, "
            f"CAST(count(*) FILTER (WHERE NOT {miss} AND NOT ({ok})) AS BIGINT) AS n_invalid, "
            f"CAST(count(*) FILTER (WHERE NOT {miss} AND ({ok})) AS BIGINT) AS n_valid "
            "FROM labelled_battles")
    return " UNION ALL ".join(parts)


LABELLED_ROWS_VALIDATION_SQL = _validation_sql()


# --- holdout_split_assignment ---------------------------------------------------

def holdout_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training or held-out split per row, keyed on the row index (about 80/20)."""
    raw = _raw(spark, root)
    return raw.select("row_index", F.coalesce(mdl.holdout_flag(), F.lit(False)).alias("is_test"))


HOLDOUT_SPLIT_ASSIGNMENT_SQL = f"SELECT row_index, {_SQL_IS_TEST} AS is_test FROM labelled_battles"


# --- feature_standardization_stats ----------------------------------------------

def _training_rows(spark: SparkSession, root: str) -> DataFrame:
    frame = mdl.labelled_frame(_raw(spark, root))
    return frame.where(F.col("usable") & ~F.col("is_test"))


def standardization_stats(train: DataFrame) -> DataFrame:
    """Mean and sample standard deviation per feature, one row per feature."""
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}")]
    wide = train.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).cast("int").alias("position"),
                 F.col(f"mean_{c}").alias("mean"), F.col(f"std_{c}").alias("std"))
        for i, c in enumerate(FEATURES)
    ]))
    return wide.select(rows.alias("r")).select("r.*")


def feature_standardization_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's mean and sample deviation over the training split."""
    return standardization_stats(_training_rows(spark, root))


def _stats_sql() -> str:
    parts = []
    for i, c in enumerate(FEATURES):
        parts.append(
            f"SELECT '{c}' AS feature, CAST({i} AS INTEGER) AS position, "
            f"avg({_sql_num(c)}) AS mean, stddev_samp({_sql_num(c)}) AS std "
            f"FROM labelled_battles WHERE {_sql_usable()} AND NOT {_SQL_IS_TEST}")
    return " UNION ALL ".join(parts)


FEATURE_STANDARDIZATION_STATS_SQL = _stats_sql()


# --- standardized_training_features ---------------------------------------------

def standardized_training_features(spark: SparkSession, root: str) -> DataFrame:
    """z-scores of every usable row with the training split's statistics.

    The 16 statistics are computed in one aggregate and brought back as
    scalars, then applied as literals, so scoring is a narrow projection.
    """
    frame = mdl.labelled_frame(_raw(spark, root))
    usable = frame.where("usable")
    stats = {r["feature"]: (r["mean"], r["std"])
             for r in standardization_stats(usable.where(~F.col("is_test"))).collect()}
    cols = []
    for c in FEATURES:
        mean, std = stats[c]
        if std is None or std == 0 or mean is None:
            z = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(std)
        cols.append(z.alias(f"z_{c}"))
    return usable.select("row_index", *cols)


def _standardized_sql() -> str:
    stats = ", ".join(
        f"avg({_sql_num(c)}) AS m_{c}, stddev_samp({_sql_num(c)}) AS s_{c}" for c in FEATURES)
    zs = ", ".join(
        f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({_sql_num(c)} - m_{c}) / s_{c} END AS z_{c}" for c in FEATURES)
    return (f"WITH st AS (SELECT {stats} FROM labelled_battles WHERE {_sql_usable()} AND NOT {_SQL_IS_TEST}) "
            f"SELECT row_index, {zs} FROM labelled_battles, st WHERE {_sql_usable()}")


STANDARDIZED_TRAINING_FEATURES_SQL = _standardized_sql()


# --- assemble_feature_vectors -----------------------------------------------------

def assemble_feature_vectors(spark: SparkSession, root: str, handle_invalid: str = "skip") -> DataFrame:
    """The eight cast features of each row packed into one vector (as an array).

    ``skip`` drops rows with a null or NaN feature; ``error`` fails on the
    first such row.
    """
    from pyspark.ml.functions import vector_to_array

    cast = mdl.cast_training_rows(_raw(spark, root))
    vectors = mdl.assemble_features(cast, FEATURES, handle_invalid)
    return vectors.select("row_index", vector_to_array("features").alias("features"))


ASSEMBLE_FEATURE_VECTORS_SQL = (
    "SELECT row_index, ["
    + ", ".join(f"CAST({_sql_num(c, 'FLOAT')} AS DOUBLE)" for c in FEATURES)
    + "] AS features FROM labelled_battles WHERE "
    + " AND ".join(f"{_sql_num(c, 'FLOAT')} IS NOT NULL AND NOT isnan({_sql_num(c, 'FLOAT')})"
                   for c in FEATURES)
)


# --- batch_score_matches ------------------------------------------------------------

def batch_score_matches(spark: SparkSession, root: str) -> DataFrame:
    """Margin and class of every labelled row under the fixed linear model."""
    scorer = fixed_scorer()
    cast = mdl.cast_training_rows(_raw(spark, root))
    margin = scorer.margin()
    return cast.select("row_index", margin.alias("margin")).withColumn(
        "prediction", scorer.prediction(F.col("margin")))


def _batch_score_sql() -> str:
    src = "SELECT row_index, " + ", ".join(
        f"{_sql_num(c, 'FLOAT')} AS {c}" for c in FEATURES) + " FROM labelled_battles"
    return (f"WITH c AS ({src}), m AS (SELECT row_index, {_sql_margin()} AS margin FROM c) "
            "SELECT row_index, margin, CASE WHEN margin > 0 THEN CAST(1 AS DOUBLE) WHEN margin IS NOT NULL "
            "THEN CAST(0 AS DOUBLE) END AS prediction FROM m")


BATCH_SCORE_MATCHES_SQL = _batch_score_sql()


# --- fixed_weight_accuracy ------------------------------------------------------------

def fixed_weight_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """The fixed model's accuracy on the held-out usable rows."""
    scorer = fixed_scorer()
    test = mdl.labelled_frame(_raw(spark, root)).where(F.col("usable") & F.col("is_test"))
    scored = test.select(LABEL, scorer.prediction().alias("prediction"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sum((F.col("prediction") == F.col(LABEL)).cast("int")).alias("n_correct"))
    return agg.select(
        F.col("n_test").cast("bigint"),
        F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint").alias("n_correct"),
        F.when(F.col("n_test") > 0, F.coalesce(F.col("n_correct"), F.lit(0)) / F.col("n_test"))
        .alias("accuracy"))


def _fixed_accuracy_sql() -> str:
    src = (f"SELECT {', '.join(f'{_sql_num(c)} AS {c}' for c in FEATURES)}, {_sql_num(LABEL)} AS y "
           f"FROM labelled_battles WHERE {_sql_usable()} AND {_SQL_IS_TEST}")
    return (f"WITH t AS ({src}), m AS (SELECT y, {_sql_margin()} AS margin FROM t), "
            "p AS (SELECT y, CAST(CASE WHEN margin > 0 THEN 1 ELSE 0 END AS DOUBLE) AS pred FROM m) "
            "SELECT CAST(count(*) AS BIGINT) AS n_test, "
            "CAST(count(*) FILTER (WHERE pred = y) AS BIGINT) AS n_correct, "
            "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pred = y) / count(*) END AS accuracy FROM p")


FIXED_WEIGHT_ACCURACY_SQL = _fixed_accuracy_sql()


# --- train_interest_classifier, svm_coefficients, holdout_confusion_matrix -------------

def train_interest_classifier(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Fit the classifier on the training split, save it, report counts and accuracy."""
    path = model_path or run_folder(spark, "model") + "/pipeline"
    result = mdl.train_classifier(_raw(spark, root), model_path=path)
    row = (result.n_train, result.n_test, result.n_skipped, result.accuracy)
    return spark.createDataFrame(
        [row], "n_train bigint, n_test bigint, n_skipped bigint, accuracy double")


def svm_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """The fitted classifier's weights (standardized space) and intercept."""
    svm = mdl.fit_classifier(_raw(spark, root)).stages[-1]
    rows = [(f, i, float(w)) for i, (f, w) in enumerate(zip(FEATURES, svm.coefficients))]
    rows.append(("intercept", len(FEATURES), float(svm.intercept)))
    return spark.createDataFrame(rows, "term string, position int, weight double")


def holdout_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Held-out counts by true label and predicted class, all four cells present."""
    raw = _raw(spark, root)
    fitted = mdl.fit_classifier(raw)
    test = mdl.labelled_frame(raw).where(F.col("usable") & F.col("is_test"))
    scorer = mdl.scorer_from_pipeline(fitted)
    scored = test.select(F.col(LABEL).cast("int").alias("label"),
                         scorer.prediction().cast("int").alias("prediction"))
    cells = [(y, p) for y in (0, 1) for p in (0, 1)]
    wide = scored.agg(*[
        F.sum(((F.col("label") == y) & (F.col("prediction") == p)).cast("int")).alias(f"c{y}{p}")
        for y, p in cells])
    rows = F.explode(F.array(*[
        F.struct(F.lit(y).cast("int").alias("label"), F.lit(p).cast("int").alias("prediction"),
                 F.coalesce(F.col(f"c{y}{p}"), F.lit(0)).cast("bigint").alias("n_rows"))
        for y, p in cells]))
    return wide.select(rows.alias("r")).select("r.*")


def model_save_load_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted model, reload it in a new session, and compare scores.

    One row: rows scored, rows whose class differs between the fitted and
    the reloaded pipeline, and the largest difference in margin.
    """
    from pyspark.ml.functions import vector_to_array

    folder = run_folder(spark, "model")
    path = folder + "/pipeline"
    result = mdl.train_classifier(_raw(spark, root), model_path=path)
    fresh = spark.newSession()
    ensure_utc(fresh)
    reloaded = mdl.load_model(path, fresh)

    def scored(m, session, tag):
        rows = mdl.labelled_frame(read_table(session, root, TABLE)).where("usable")
        out = m.transform(rows.select("row_index", *FEATURES, LABEL))
        return out.select("row_index", F.col("prediction").alias(f"p_{tag}"),
                          vector_to_array("rawPrediction")[1].alias(f"m_{tag}"))

    scored(reloaded, fresh, "load").write.parquet(folder + "/reloaded_scores")
    reloaded_scores = spark.read.parquet(folder + "/reloaded_scores")
    both = scored(result.model, spark, "fit").join(reloaded_scores, "row_index")
    return both.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum((F.col("p_fit") != F.col("p_load")).cast("int")), F.lit(0))
        .cast("bigint").alias("n_changed"),
        F.max(F.abs(F.col("m_fit") - F.col("m_load"))).alias("max_margin_diff"),
    )


# --- duplicate_battles_report ------------------------------------------------------------

def duplicate_battles_report(spark: SparkSession, root: str) -> DataFrame:
    """Battles stored more than once under different row numbers.

    Rows are grouped on every column except the row index (nulls equal);
    the partial aggregate collapses copies on each map task first.  Keeping
    the first index's text (``min_by``) makes this a sort-based aggregate,
    which was cheaper than a hash aggregate plus a join back for the text.
    """
    raw = _raw(spark, root)
    others = [c for c in raw.columns if c != "row_index"]
    idx = integer_text("row_index")
    keyed = raw.select(*others, "row_index", idx.alias("__idx"))
    groups = keyed.groupBy(*others).agg(
        F.min_by("row_index", "__idx").alias("first_row_index"),
        F.count(F.lit(1)).alias("n_copies"),
        F.max((F.col("__idx") % 5 == 0).cast("int")).alias("__has_test"),
        F.max((F.col("__idx") % 5 != 0).cast("int")).alias("__has_train"),
    )
    return groups.where(F.col("n_copies") >= 2).select(
        "first_row_index", F.col("n_copies").cast("bigint"),
        ((F.col("__has_test") == 1) & (F.col("__has_train") == 1)).alias("crosses_split"))


_BATTLE_COLUMNS = ("TagPlayer", "BattleTime", *FEATURES, LABEL, "DeckCards", "GameMode", "Arena",
                   "TrophyChange")

DUPLICATE_BATTLES_REPORT_SQL = (
    "SELECT min_by(row_index, CAST(trim(row_index) AS HUGEINT)) AS first_row_index, "
    "CAST(count(*) AS BIGINT) AS n_copies, "
    "(bool_or(CAST(trim(row_index) AS HUGEINT) % 5 = 0) AND bool_or(CAST(trim(row_index) AS HUGEINT) % 5 <> 0)) "
    f"AS crosses_split FROM labelled_battles GROUP BY {', '.join(_BATTLE_COLUMNS)} HAVING count(*) >= 2"
)


# --- player_label_profile ---------------------------------------------------------------

def player_label_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per player: battles, labelled battles and the share labelled interesting.

    A hot player tag is harmless: counts are combined on each map task
    before the shuffle, so each task sends one row per tag.
    """
    raw = _raw(spark, root)
    label = parse_decimal(LABEL, "double")
    agg = raw.groupBy("TagPlayer").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_battles"),
        F.sum(label.isin(0.0, 1.0).cast("int")).cast("bigint").alias("n_labelled"),
        F.sum((label == 1.0).cast("int")).cast("bigint").alias("n_interesting"),
    )
    agg = agg.fillna(0, ["n_labelled", "n_interesting"])
    return agg.withColumn(
        "interesting_share",
        F.when(F.col("n_labelled") > 0, F.col("n_interesting") / F.col("n_labelled")))


PLAYER_LABEL_PROFILE_SQL = (
    "SELECT TagPlayer, CAST(count(*) AS BIGINT) AS n_battles, "
    f"CAST(count(*) FILTER (WHERE {_sql_num(LABEL)} IN (0, 1)) AS BIGINT) AS n_labelled, "
    f"CAST(count(*) FILTER (WHERE {_sql_num(LABEL)} = 1) AS BIGINT) AS n_interesting, "
    f"CASE WHEN count(*) FILTER (WHERE {_sql_num(LABEL)} IN (0, 1)) > 0 THEN "
    f"count(*) FILTER (WHERE {_sql_num(LABEL)} = 1) / count(*) FILTER (WHERE {_sql_num(LABEL)} IN (0, 1)) END "
    "AS interesting_share FROM labelled_battles GROUP BY TagPlayer"
)


# --- approx_distinct_players_by_day -----------------------------------------------------

BATTLE_TIME_FORMAT = "yyyyMMdd'T'HHmmss.SSS'Z'"


def approx_distinct_players_by_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per UTC battle day (HyperLogLog++).

    The sketch merges partially on each map task, so a hot tag or a busy day
    costs one small sketch per task; with ``rsd=0.01`` estimates stay well
    within 5% of the exact count.
    """
    raw = _raw(spark, root)
    ts = F.try_to_timestamp(F.col("BattleTime"), F.lit(BATTLE_TIME_FORMAT))
    days = raw.select(F.to_date(ts).alias("day"), "TagPlayer").where(F.col("day").isNotNull())
    return days.groupBy("day").agg(
        F.approx_count_distinct("TagPlayer", rsd).cast("bigint").alias("n_players"))
