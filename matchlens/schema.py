"""Field names, types and schemas shared by every job.

The feature names keep the wire format's spelling ``Rigth``: parsing is by
exact key, so a corrected spelling would silently read as missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight model features, in the model's vector order.
FEATURES: tuple[str, ...] = (
    "Crown",
    "KingTower",
    "LeftPrincess",
    "RigthPrincess",
    "CrownOpponent",
    "KingTowerOpponent",
    "LeftPrincessOpponent",
    "RigthPrincessOpponent",
)

# The six tower-point features (all features except the two crown counts).
TOWER_FEATURES: tuple[str, ...] = (
    "KingTower",
    "LeftPrincess",
    "RigthPrincess",
    "KingTowerOpponent",
    "LeftPrincessOpponent",
    "RigthPrincessOpponent",
)

LABEL = "Cluster"

# Columns of a match archive body: player tag, battle time and the features.
ARCHIVE_COLUMNS: tuple[str, ...] = ("TagPlayer", "BattleTime") + FEATURES

# A match event as published on the topic: event time text plus features.
EVENT_SCHEMA = T.StructType(
    [T.StructField("timestamp", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in FEATURES]
)

# The record envelope a Kafka consumer sees.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A scored document as stored: id, event time text, features, class.
DOCUMENT_COLUMNS: tuple[str, ...] = ("doc_id", "timestamp") + FEATURES + ("prediction",)

DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType()), T.StructField("timestamp", T.StringType())]
    + [T.StructField(f, T.IntegerType()) for f in FEATURES]
    + [T.StructField("prediction", T.DoubleType())]
)
