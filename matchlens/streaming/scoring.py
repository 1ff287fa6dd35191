"""Score parsed events and split valid from invalid ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.events import parse_event_columns
from matchlens.functions.scoring import LinearScorer
from matchlens.schema import FEATURES


def parse_and_score(df: DataFrame, text_col: str, scorer: LinearScorer,
                    features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse event text, then add ``margin`` and ``prediction`` for valid events.

    Stateless and one row out per row in: it runs the same on a batch table
    and on a stream.  Invalid events keep a null score and their ``reason``.
    """
    parsed = parse_event_columns(df, text_col, features)
    margin = F.when(F.col("reason").isNull(), scorer.margin())
    return parsed.withColumn("margin", margin).withColumn("prediction", scorer.prediction(F.col("margin")))


def check_invalid(batch: DataFrame, on_invalid: str) -> None:
    """With ``on_invalid="error"``, fail the batch on the first invalid event."""
    if on_invalid == "error":
        bad = batch.where(F.col("reason").isNotNull()).select("reason").limit(1).collect()
        if bad:
            raise ValueError(f"invalid event in stream: {bad[0]['reason']}")
    elif on_invalid != "quarantine":
        raise ValueError(f"unknown on_invalid mode {on_invalid!r}")
