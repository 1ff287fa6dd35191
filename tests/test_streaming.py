"""Streaming jobs: restarts and replays add no rows, new files are picked up, guards hold."""

import json
import os

import pytest
from pyspark.sql import functions as F
from matchlens.schema import ENVELOPE_SCHEMA
from matchlens.sources.landing import read_landing_folder

ONCE = {"availableNow": True}


def _event(i):
    # Made-up match event.
    return {"timestamp": f"2025-02-01T00:00:{i:02d}.000001", "Crown": i % 4, "KingTower": 100 * i,
            "LeftPrincess": 0, "RigthPrincess": 7, "CrownOpponent": (i + 1) % 3,
            "KingTowerOpponent": 50 * i, "LeftPrincessOpponent": 1, "RigthPrincessOpponent": 0}


def _write_feed_file(spark, folder, name, rows):
    import datetime

    data = [(None, None if v is None else v.encode(), "matchevents", p, o,
             datetime.datetime(2025, 2, 1, 0, 0, o % 60), 0) for p, o, v in rows]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder + "/*")


def test_landing_reader_keeps_a_trailing_empty_line(spark, scratch):
    folder = os.path.join(scratch, "landing", "host-000")
    os.makedirs(folder)
    # Made-up poller files: one ends with an empty line, one holds only an empty line.
    with open(os.path.join(folder, "poll-01.json"), "w") as fh:
        fh.write("a\nb\n\n")
    with open(os.path.join(folder, "poll-02.json"), "w") as fh:
        fh.write("\n")
    rows = read_landing_folder(spark, os.path.join(scratch, "landing"), stream=False).collect()
    got = sorted((r["file_name"], r["line_no"], r["line"]) for r in rows)
    assert got == [("host-000/poll-01.json", 1, "a"), ("host-000/poll-01.json", 2, "b"),
                   ("host-000/poll-01.json", 3, ""), ("host-000/poll-02.json", 1, "")]


def test_stream_table_reads_a_folder_of_parts(spark, scratch):
    from matchlens.sources.tables import stream_table

    # Made-up table stored as several part files.
    spark.range(50).withColumnRenamed("id", "n").repartition(5).write.parquet(os.path.join(scratch, "t.parquet"))
    q = (stream_table(spark, scratch, "t").writeStream.format("memory").queryName("parts_table")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert spark.table("parts_table").count() == 50
