"""Training, evaluating, saving and loading the match-interest classifier.

The model is a three-stage pipeline: assemble the eight features into a
vector, standardize them (mean and sample standard deviation of the training
rows), and fit a linear support-vector classifier (hinge loss, L2 penalty).
Every step is an MLlib estimator, so statistics and gradient steps are
computed on the executors with tree aggregation; only the 8 + 8 + 9 model
numbers reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.functions.numeric import integer_text, is_finite, parse_decimal
from matchlens.functions.scoring import LinearScorer
from matchlens.schema import FEATURES, LABEL

VERSION_MARKER = "number bigint, folder string"

HOLDOUT_MODULUS = 5


def cast_training_rows(raw: DataFrame, features: Sequence[str] = FEATURES,
                       label: str = LABEL, keep: Sequence[str] = ("row_index",)) -> DataFrame:
    """Keep the features and the label, read as 32-bit floats; bad text gives null."""
    return raw.select(*keep, *[parse_decimal(c, "float").alias(c) for c in (*features, label)])


def holdout_flag(row_index: str = "row_index", modulus: int = HOLDOUT_MODULUS):
    """True for held-out rows: row index, as an integer, divisible by ``modulus``.

    Keyed on the row index rather than a random draw, so the split does not
    change with partitioning, retries or reruns.
    """
    return (integer_text(row_index) % F.lit(modulus)) == 0


def train_test_split(df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int | None = None,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into disjoint training and held-out sets of about ``weights``.

    Without ``key`` this is ``randomSplit``, which can pick different rows
    on a different partitioning even with a seed.  With ``key`` each row
    goes by a hash of that column, so the split repeats on any partitioning
    and rerun.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed)
        return train, test
    share = weights[0] / (weights[0] + weights[1])
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(seed or 0)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.where(bucket < share), df.where(bucket >= share)


def labelled_frame(raw: DataFrame, features: Sequence[str] = FEATURES,
                   label: str = LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """Cast rows plus ``usable`` and ``is_test`` flags, and the columns to ``keep`` as they are.

    A row is usable when its features and label read as finite numbers and
    the label is 0 or 1.  Features are doubles read from the text, the label
    a double as the classifier requires.
    """
    cast = raw.select(
        "row_index", *keep,
        *[parse_decimal(c, "float").cast("double").alias(c) for c in features],
        parse_decimal(label, "double").alias(label),
    )
    usable = F.lit(True)
    for c in features:
        usable = usable & is_finite(c)
    usable = usable & F.col(label).isin(0.0, 1.0)
    return cast.withColumn("usable", F.coalesce(usable, F.lit(False))).withColumn(
        "is_test", F.coalesce(holdout_flag(), F.lit(False)))


def assemble_features(df: DataFrame, features: Sequence[str] = FEATURES,
                      handle_invalid: str = "error", out: str = "features") -> DataFrame:
    """Pack the features into one vector in the given order.

    ``error`` fails on the first null or NaN feature, ``skip`` drops such
    rows, ``keep`` keeps them with NaN slots.
    """
    cast = df
    for c in features:
        cast = cast.withColumn(c, F.col(c).cast("double"))
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid=handle_invalid).transform(cast)


def build_pipeline(features: Sequence[str] = FEATURES, label: str = LABEL,
                   max_iter: int = 100, reg_param: float = 0.1) -> Pipeline:
    """Assembler, standard scaler and linear SVM as one estimator."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    scaler = StandardScaler(inputCol="features", outputCol="scaled_features", withMean=True, withStd=True)
    svm = LinearSVC(labelCol=label, featuresCol="scaled_features", maxIter=max_iter, regParam=reg_param)
    return Pipeline(stages=[assembler, scaler, svm])


@dataclass
class TrainingResult:
    model: PipelineModel
    n_train: int
    n_test: int
    n_skipped: int
    accuracy: float | None


def fit_classifier(raw: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                   max_iter: int = 100, reg_param: float = 0.1) -> PipelineModel:
    """Fit the pipeline on the usable training split only (no report, no save)."""
    frame = labelled_frame(raw, features, label)
    train = frame.where(F.col("usable") & ~F.col("is_test"))
    return build_pipeline(features, label, max_iter, reg_param).fit(train)


def train_classifier(raw: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL,
                     max_iter: int = 100, reg_param: float = 0.1,
                     model_path: str | None = None) -> TrainingResult:
    """Fit on the training split, measure held-out accuracy, then save.

    Unusable rows are counted, not fatal.  The stored model is replaced only
    after the fit has succeeded.  The cast input is persisted while the
    iterative fit scans it.
    """
    frame = labelled_frame(raw, features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = frame.agg(
            F.sum(F.when(F.col("usable") & ~F.col("is_test"), 1).otherwise(0)).alias("n_train"),
            F.sum(F.when(F.col("usable") & F.col("is_test"), 1).otherwise(0)).alias("n_test"),
            F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("n_skipped"),
        ).first()
        train = frame.where(F.col("usable") & ~F.col("is_test"))
        model = build_pipeline(features, label, max_iter, reg_param).fit(train)
        test = frame.where(F.col("usable") & F.col("is_test"))
        accuracy = accuracy_of(model.transform(test), label).first()["accuracy"]
    finally:
        frame.unpersist()
    if model_path:
        save_model(model, model_path)
    return TrainingResult(model, int(counts["n_train"] or 0), int(counts["n_test"] or 0),
                          int(counts["n_skipped"] or 0), accuracy)


def score_with_pipeline(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Score with the fitted pipeline itself and drop its three vector columns.

    Adds ``prediction`` (1.0 when the margin is above the threshold).  The
    column-expression scorer from :func:`scorer_from_pipeline` gives the same
    classes without the vector UDFs.
    """
    from matchlens.operators.filters import drop_ml_columns

    return drop_ml_columns(model.transform(df))


def accuracy_of(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, as a one-row DataFrame."""
    correct = (F.col(label) == F.col(prediction)).cast("int")
    return scored.agg(F.avg(correct).alias("accuracy"))


def save_model(model: PipelineModel, path: str) -> str:
    """Store the pipeline as a new version under ``path``; return the version folder.

    Versions are numbered, and the highest number is loaded.  A version becomes the stored model
    only once its marker is written, after the save has finished, so a save
    that fails part-way never replaces the model in use; earlier versions
    are kept, never deleted.
    """
    spark = SparkSession.active()
    newest = _newest_marker(spark, path)
    number = (newest["number"] or 0) + 1 if newest else 1
    version = f"{path.rstrip('/')}/version={number}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    marker = spark.createDataFrame([(number, version)], VERSION_MARKER)
    marker.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/markers")
    return version


def _newest_marker(spark: SparkSession, path: str) -> Row | None:
    from matchlens.sources.store import has_files

    markers = f"{path.rstrip('/')}/markers"
    if not has_files(spark, markers):
        return None
    return spark.read.schema(VERSION_MARKER).parquet(markers).orderBy(F.desc_nulls_last("number"), F.desc("folder")).first()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest fully saved version folder under ``path``, if any."""
    newest = _newest_marker(spark, path)
    return newest["folder"] if newest else None


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Restore the newest stored pipeline under ``path`` (or the pipeline at ``path``) with ``spark``."""
    spark = spark or SparkSession.active()
    return PipelineModel.read().session(spark).load(latest_version(spark, path) or path)


def scorer_from_pipeline(model: PipelineModel) -> LinearScorer:
    """The fitted pipeline's statistics and weights as a column-expression scorer."""
    assembler, scaler, svm = model.stages
    return LinearScorer(
        features=tuple(assembler.getInputCols()),
        means=tuple(float(x) for x in scaler.mean),
        stds=tuple(float(x) for x in scaler.std),
        weights=tuple(float(x) for x in svm.coefficients),
        intercept=float(svm.intercept),
        threshold=float(svm.getThreshold()),
    )


_SCORER_SCHEMA = T.StructType([
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("stds", T.ArrayType(T.DoubleType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])


def save_scorer(spark: SparkSession, scorer: LinearScorer, path: str) -> None:
    """Store a linear scorer's parameters as a one-row Parquet table."""
    row = (list(scorer.features), list(scorer.means), list(scorer.stds), list(scorer.weights),
           float(scorer.intercept), float(scorer.threshold))
    spark.createDataFrame([row], _SCORER_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)


def load_scorer(spark: SparkSession, path: str) -> LinearScorer:
    """Load a scorer stored by :func:`save_scorer`, or the newest pipeline saved under ``path``."""
    from matchlens.sources.store import has_files

    pipeline = latest_version(spark, path)
    if pipeline is None and has_files(spark, f"{path.rstrip('/')}/metadata"):
        pipeline = path
    if pipeline is not None:
        return scorer_from_pipeline(PipelineModel.load(pipeline))
    row = spark.read.parquet(path).first()
    return LinearScorer(tuple(row["features"]), tuple(row["means"]), tuple(row["stds"]),
                        tuple(row["weights"]), row["intercept"], row["threshold"])
