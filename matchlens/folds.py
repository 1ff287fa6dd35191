"""Fit the classifier once without each fold of the rows, for all folds and penalties in the same passes.

One fit after another would read the rows anew for each of its iterations.
Here one pass over the rows serves every model.  Newton's method needs few
passes, and has a second derivative to work with because the corner of the
hinge loss is rounded off, less and less as a model settles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.scoring import LinearScorer
from matchlens.schema import FEATURES, LABEL

ROUNDED = (1.0, 0.2, 0.04)  # half the width of the rounded corner; the loss changes by a quarter of the last at most
SETTLED = 1e-5  # what a further step would take off the loss


def _spreads(rows: DataFrame, features: Sequence[str]) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray, dict[int, int]]:
    """Sample deviations of the rows outside each fold, mean and deviation of all rows, and the rows outside each fold."""
    found = rows.groupBy("fold").agg(F.count(F.lit(1)), *[F.avg(c) for c in features], *[F.var_pop(c) for c in features]).collect()
    width = len(features)
    folds, table = [row[0] for row in found], np.array([row[1:] for row in found], dtype=float)

    def joined(part: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        n, means, variances = part[:, :1], part[:, 1:width + 1], part[:, width + 1:]
        total = n.sum()
        mean = (n * means).sum(axis=0) / max(total, 1)
        return int(total), mean, np.sqrt((n * (variances + (means - mean) ** 2)).sum(axis=0) / max(total - 1, 1))

    others = {fold: joined(table[[other != fold for other in folds]]) for fold in folds}
    _, mean, deviation = joined(table)
    return {fold: part[2] for fold, part in others.items()}, mean, deviation, {fold: part[0] for fold, part in others.items()}


def _derivatives(rows: DataFrame, features: Sequence[str], label: str, mean: np.ndarray, scale: np.ndarray,
                 left_out: np.ndarray, weights: np.ndarray, rounded: np.ndarray) -> np.ndarray:
    """Total rounded hinge loss of each model, its gradient and its second derivatives, in one pass."""
    models, width = weights.shape
    columns = [*features, label, "fold"]

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((models, 1 + width + width * width))
        for frame in frames:
            x = np.column_stack([(frame[list(features)].to_numpy(dtype=float) - mean) / scale, np.ones(len(frame))])
            sign = 2 * frame[label].to_numpy(dtype=float)[:, None] - 1
            excess = 1 - sign * (x @ weights.T) + rounded
            slope = np.clip(excess / (2 * rounded), 0, 1) * (frame["fold"].to_numpy()[:, None] != left_out)
            total[:, 0] += (slope * excess - rounded * slope ** 2).sum(axis=0)
            total[:, 1:width + 1] -= (sign * slope).T @ x
            for number in range(models):
                corner = x[(slope[:, number] > 0) & (slope[:, number] < 1)]
                total[number, width + 1:] += (corner.T @ corner).ravel() / (2 * rounded[number])
        yield pd.DataFrame({"place": np.arange(total.size), "amount": total.ravel()})

    sums = (rows.select(columns).mapInPandas(add, "place int, amount double")
            .groupBy("place").agg(F.sum("amount").alias("amount")).collect())
    result = np.zeros(models * (1 + width + width * width))
    for place, amount in sums:
        result[place] = amount
    return result.reshape(models, -1)


def fit_without_folds(rows: DataFrame, penalties: Sequence[float], features: Sequence[str] = FEATURES, label: str = LABEL,
                      max_iter: int = 100) -> dict[tuple[float, int], LinearScorer]:
    """For each penalty and fold, the classifier that the rows of all other folds give.

    ``rows`` has finite features, a label of 0 or 1 and an integer ``fold``; it
    is read once for each iteration, so store it first.  The models minimize
    what :func:`matchlens.model.build_pipeline` does: mean hinge loss and half
    the penalty times the squared weights of the features, standardized on the
    model's own rows.  A fold that holds all rows has no model.
    """
    deviations, mean, deviation, n_others = _spreads(rows, features)
    scale = np.where(deviation > 0, deviation, 1.0)
    models = [(penalty, fold) for penalty in penalties for fold in sorted(deviations) if n_others[fold]]
    if not models:
        return {}
    left_out, n = np.array([fold for _, fold in models]), np.array([n_others[fold] for _, fold in models])[:, None]
    # A feature that never varies in a model's rows gets no weight, as the intercept can do its work for nothing.
    ratio = np.array([np.where(deviations[fold] > 0, deviations[fold] / scale, 1.0) for _, fold in models])
    ridge = np.column_stack([np.array([[penalty] for penalty, _ in models]) * ratio ** 2, np.zeros(len(models))])
    width = len(features) + 1
    weights, step = np.zeros((len(models), width)), np.zeros((len(models), width))
    stage, loss, expected = np.zeros(len(models), dtype=int), np.full(len(models), np.inf), np.zeros(len(models))
    for _ in range(max_iter):
        running = np.flatnonzero(stage < len(ROUNDED))
        if not len(running):
            break
        trial = weights[running] + step[running]
        sums = _derivatives(rows, features, label, mean, scale, left_out[running], trial,
                            np.array(ROUNDED)[stage[running]]) / n[running]
        for number, point, found in zip(running, trial, sums, strict=True):
            value = found[0] + (ridge[number] * point ** 2).sum() / 2
            if value > loss[number] - 1e-4 * expected[number] + 1e-12:  # too far: try half of the step
                step[number] /= 2
                expected[number] /= 2
                continue
            gradient = found[1:width + 1] + ridge[number] * point
            curve = found[width + 1:].reshape(width, width) + np.diag(ridge[number] + 1e-8)
            weights[number], loss[number] = point, value
            step[number] = -np.linalg.solve(curve, gradient)
            expected[number] = -gradient @ step[number]
            if expected[number] < SETTLED:
                stage[number] += 1
                step[number], loss[number], expected[number] = 0, np.inf, 0
    return {model: LinearScorer(tuple(features), tuple(mean.tolist()), tuple(deviation.tolist()),
                                tuple(found[:-1].tolist()), float(found[-1])) for model, found in zip(models, weights, strict=True)}
