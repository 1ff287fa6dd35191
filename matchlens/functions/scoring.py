"""The linear scorer as a column expression.

A fitted pipeline (assemble, standardize, linear SVM) scores a row with
``margin = b + sum_i w_i * (x_i - mean_i) / std_i`` and predicts 1.0 when the
margin exceeds the threshold.  Writing that as one arithmetic expression keeps
scoring inside whole-stage code generation instead of going through the ML
vector UDFs, and lets a null or NaN feature give a null score instead of an
error.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.schema import FEATURES


@dataclass(frozen=True)
class LinearScorer:
    """Standardization statistics plus linear weights, one per feature."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float
    threshold: float = 0.0

    def margin(self) -> Column:
        """``intercept + sum(weight * (x - mean) / std)``; null on null or NaN input.

        A feature with standard deviation 0 contributes nothing, as in the
        standard scaler.
        """
        total = F.lit(float(self.intercept))
        guard = F.lit(True)
        for name, mean, std, weight in zip(self.features, self.means, self.stds, self.weights):
            x = F.col(name).cast("double")
            guard = guard & x.isNotNull() & ~F.isnan(x)
            if std == 0:
                continue
            z = (x - F.lit(float(mean))) / F.lit(float(std))
            total = total + F.lit(float(weight)) * z
        return F.when(guard, total)

    def prediction(self, margin: Column | None = None) -> Column:
        """1.0 when the margin is above the threshold, 0.0 otherwise, null if unscored."""
        m = margin if margin is not None else self.margin()
        return F.when(m > F.lit(float(self.threshold)), F.lit(1.0)).when(m.isNotNull(), F.lit(0.0))


def fixed_scorer(features: Sequence[str] = FEATURES) -> LinearScorer:
    """A fixed model with hand-picked weights, used to check scoring paths.

    Both crown fields: mean 1.5, std 1, weight 1.  Both king towers: mean
    2048, std 2048, weight -0.125.  The four princess towers: mean 512,
    std 1024, weight -0.0625.  Intercept 0.25, threshold 0.
    """
    params = {
        "Crown": (1.5, 1.0, 1.0),
        "CrownOpponent": (1.5, 1.0, 1.0),
        "KingTower": (2048.0, 2048.0, -0.125),
        "KingTowerOpponent": (2048.0, 2048.0, -0.125),
        "LeftPrincess": (512.0, 1024.0, -0.0625),
        "RigthPrincess": (512.0, 1024.0, -0.0625),
        "LeftPrincessOpponent": (512.0, 1024.0, -0.0625),
        "RigthPrincessOpponent": (512.0, 1024.0, -0.0625),
    }
    feats = tuple(features)
    return LinearScorer(
        features=feats,
        means=tuple(params[f][0] for f in feats),
        stds=tuple(params[f][1] for f in feats),
        weights=tuple(params[f][2] for f in feats),
        intercept=0.25,
        threshold=0.0,
    )
