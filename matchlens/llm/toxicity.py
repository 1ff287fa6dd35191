"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression fitted by the follow-the-regularized-leader
method: each coordinate has its own learning rate, and an L1 penalty leaves
most weights at zero, so that the fitted weights are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.kept import let_go
from matchlens.llm.words import distinct, mix, owners, slices, word_hashes

FEATURE_BITS = 20
SLICE = 1 << 20  # characters of text whose features are held at a time


@dataclass(frozen=True)
class FitSettings:
    """How the model is fitted."""

    examples: int = 20_000   # labelled texts used at most, chosen by the hash of their id
    passes: int = 8
    rate: float = 2.0        # larger: faster first steps of each coordinate
    damping: float = 1.0     # larger: smaller first steps
    l1: float = 16.0
    l2: float = 0.1
    least: int = 3           # a feature in fewer examples is left out
    toxic_weight: float = 6.0  # toxic texts are rare; each counts as so many
    seed: int = 11


@dataclass(frozen=True)
class SparseWeights:
    """The weights that are not zero, by feature, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS)
        table[self.features] = self.weights
        return table


def text_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature of every word, word pair, and pair with one word between them."""
    hashes, bounds = word_hashes(texts)
    text = owners(bounds)
    found, where = [hashes], [text]
    for distance in (1, 2):
        if len(hashes) > distance:
            near = text[distance:] == text[:-distance]
            pairs = mix(hashes[:-distance] * np.uint64(3) + np.uint64(distance)) + hashes[distance:]
            found.append(mix(pairs[near]))
            where.append(text[distance:][near])
    return np.concatenate(where), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature once per text, ordered by text."""
    codes = distinct((text.astype(np.int64) << FEATURE_BITS) | feature)
    return codes >> FEATURE_BITS, (codes & ((1 << FEATURE_BITS) - 1)).astype(np.int32)


def _squash(margin: np.ndarray | float) -> np.ndarray | float:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -35.0, 35.0)))


def fit_examples(examples: list[np.ndarray], labels: np.ndarray, settings: FitSettings) -> SparseWeights:
    """Fit on the distinct features of each example; rare features are taken out of the given list."""
    size = (1 << FEATURE_BITS) + 1
    pull, squares = np.zeros(size), np.zeros(size)
    always = np.array([size - 1], dtype=np.int32)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z, rest = pull[at], (settings.damping + np.sqrt(squares[at])) / settings.rate + settings.l2
        return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0.0) / rest

    if examples:
        counts = np.zeros(size, dtype=np.int64)
        for example in examples:
            counts[example] += 1  # no feature stands twice in an example
        frequent = counts >= settings.least
        for number, example in enumerate(examples):
            examples[number] = example[frequent[example]]
    order = np.random.RandomState(settings.seed)
    for _ in range(settings.passes):
        for number in order.permutation(len(examples)):
            at = np.concatenate([examples[number], always])
            now = weights(at)
            slope = _squash(now.sum()) - labels[number]
            if labels[number]:
                slope *= settings.toxic_weight
            before = squares[at]
            squares[at] = before + slope * slope
            pull[at] += slope - (np.sqrt(squares[at]) - np.sqrt(before)) / settings.rate * now
    fitted = weights(slice(None))
    kept = np.flatnonzero(fitted[:-1])
    return SparseWeights(kept.astype(np.int32), fitted[kept], float(fitted[-1]))


def fit(docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()) -> SparseWeights:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1.

    Reads every labelled text up to ``settings.examples``; beyond that, those
    whose id has the lowest hash.  Rows with a null id or label are ignored,
    and of several labels for one id the largest counts.  Without any labelled
    text all scores are 0.5.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.examples))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        for frame in slices(frames, limit=SLICE):
            text, feature = _distinct(*text_features(frame["text"].tolist()))
            parts = np.split(feature, np.searchsorted(text, np.arange(1, len(frame))))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"],
                                "features": [part.tobytes() for part in parts]})

    def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "features": []}), *frames])
        rows = rows.sort_values(["doc_id", "features"])
        labels = rows["toxic"].to_numpy(dtype=float)
        examples = [np.frombuffer(part, dtype=np.int32) for part in rows["features"]]
        del rows  # else every example stays beside its shorter form
        model = fit_examples(examples, labels, settings)
        yield pd.DataFrame({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()],
                            "intercept": [model.intercept]})

    examples = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
                .join(F.broadcast(chosen), "doc_id")
                .mapInPandas(features, docs.select("doc_id").withColumns(
                    {"toxic": F.lit(0), "features": F.lit(b"")}).schema))
    row = examples.repartition(1).mapInPandas(
        learn, "features binary, weights binary, intercept double").first()
    return SparseWeights(np.frombuffer(row["features"], dtype=np.int32), np.frombuffer(row["weights"]),
                         row["intercept"])


def score(df: DataFrame, model: SparseWeights, text: str = "text", target: str = "score") -> DataFrame:
    """Add ``target``: how likely the whole text is toxic, from 0 to 1.

    Null and empty texts get the score of a text without known features.
    Every row stays; an existing column named ``target`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    schema = df.withColumn(target, F.lit(0.0)).schema
    if df.schema[text].dataType.simpleString() == "string" and text != target:
        source, given = df.drop(target), text  # the text is sent to Python once
    else:
        source, given = df.withColumn(target, F.col(text).cast("string")), target
    names = schema.names

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        let_go()
        table = None
        for frame in slices(frames, given, SLICE):
            table = shared.value.dense() if table is None else table
            where, feature = text_features(frame[given].tolist())
            weighty = table[feature] != 0
            where, feature = _distinct(where[weighty], feature[weighty])
            sums = np.bincount(where, table[feature], len(frame))
            yield frame.assign(**{target: _squash(sums + shared.value.intercept)})[names]

    return source.mapInPandas(run, schema)
