"""Jobs that judge the classifier on rows it did not learn from: to choose its penalty, and for new players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.folds import fit_without_folds
from matchlens.functions.numeric import integer_text
from matchlens.functions.scoring import LinearScorer
from matchlens.operators.running import numbered
from matchlens.schema import LABEL
from matchlens.session import ensure_utc, materialize, run_folder
from matchlens.sources.tables import read_table

PENALTIES = (0.001, 0.01, 0.1)
PLAYER_FOLDS = 5
NEW_PLAYER_PENALTY = 0.1


def predicted_by_others(models: dict[tuple[float, int], LinearScorer], penalty: float) -> Column:
    """The class of a row by the model that was fitted without the row's fold; null where there is none."""
    prediction = F.lit(None).cast("double")
    for (used, fold), scorer in models.items():
        if used == penalty:
            prediction = F.when(F.col("fold") == fold, scorer.prediction()).otherwise(prediction)
    return prediction


def tune_interest_classifier(spark: SparkSession, root: str, model_path: str | None = None, max_iter: int = 100) -> DataFrame:
    """Choose the penalty by cross-validation, refit with the best one, test that model and save it.

    ``reg_param, cv_accuracy, is_best, test_accuracy``, a row for each penalty.
    The held-out fifth of the rows takes no part in the choice; the remainders
    of the row index deal the others into four folds, so a rerun chooses
    alike.  Of equally good penalties the greatest wins.  The model is saved as
    the newest version under ``model_path`` once all fits have succeeded.
    """
    ensure_utc(spark)
    fold = F.coalesce(integer_text("row_index") % mdl.HOLDOUT_MODULUS, F.lit(1)).cast("int") - 1
    usable = materialize(mdl.labelled_frame(read_table(spark, root, "labelled_battles")).where("usable").withColumn("fold", fold))
    learning = usable.where(~F.col("is_test"))
    models = fit_without_folds(learning, PENALTIES, max_iter=max_iter)
    by_fold = learning.groupBy("fold").agg(*[
        F.avg((predicted_by_others(models, penalty) == F.col(LABEL)).cast("int")).alias(str(number))
        for number, penalty in enumerate(PENALTIES)]).drop("fold")
    scores = by_fold.agg(*[F.avg(F.col(f"`{name}`")) for name in by_fold.columns]).first()
    if None in scores:
        raise ValueError("cross-validation needs usable rows in two folds at least")
    _, best = max(zip(scores, PENALTIES, strict=True))
    model = mdl.build_pipeline(max_iter=max_iter, reg_param=best).fit(learning)
    accuracy = mdl.accuracy_of(model.transform(usable.where("is_test"))).first()["accuracy"]
    mdl.save_model(model, model_path or run_folder(spark, "model") + "/pipeline")
    rows = [(penalty, score, penalty == best, accuracy if penalty == best else None)
            for penalty, score in zip(PENALTIES, scores, strict=True)]
    return spark.createDataFrame(rows, "reg_param double, cv_accuracy double, is_best boolean, test_accuracy double")


def unseen_player_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's accuracy on players it never saw: ``fold, n_players, n_battles, accuracy``.

    Players are dealt into folds in the order of their tags, and each fold is
    predicted by a model fitted on all others.  A battle that was fetched
    several times counts once, so no copy of it lies on both sides.  With
    players in one fold only there is nothing to learn from, and accuracy is null.
    """
    ensure_utc(spark)
    raw = read_table(spark, root, "labelled_battles")
    battles = materialize(mdl.labelled_frame(
        raw.dropDuplicates([name for name in raw.columns if name != "row_index"]), keep=["TagPlayer"]).where("usable"))
    players = numbered(battles.select("TagPlayer").distinct(), "TagPlayer")
    dealt = materialize(battles.join(
        players.select("TagPlayer", (F.col("number") % PLAYER_FOLDS).cast("int").alias("fold")), "TagPlayer"))
    prediction = predicted_by_others(fit_without_folds(dealt, [NEW_PLAYER_PENALTY]), NEW_PLAYER_PENALTY)
    scored = dealt.select("fold", "TagPlayer", (prediction == F.col(LABEL)).cast("int").alias("right"))
    by_player = scored.groupBy("fold", "TagPlayer").agg(F.count(F.lit(1)).alias("n"), F.sum("right").alias("right"))
    return by_player.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_players"), F.sum("n").alias("n_battles"), (F.sum("right") / F.sum("n")).alias("accuracy"))
