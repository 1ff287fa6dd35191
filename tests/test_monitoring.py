"""Monitoring jobs against plain versions, on small made-up matches."""

import datetime
import json
import os
import random

import pytest
from matchlens.operators.running import running_totals
from matchlens.plans import monitoring
from matchlens.schema import FEATURES

WRITES = ("doc_id string, batch_id long, written_at timestamp, timestamp string, "
          + ", ".join(f"{name} int" for name in FEATURES) + ", prediction double")


@pytest.fixture()
def tables(spark, scratch):
    """Made-up tables: labelled rows with dirty cells, stored matches with a null feature, and an archive."""
    chosen = random.Random(7)
    values = [[chosen.choice([0, 1, 2]) for _ in FEATURES] for _ in range(60)]
    labelled = [(str(n), *[str(x) for x in row], chosen.choice(["0", "1", "n/a"])) for n, row in enumerate(values)]
    labelled += [("60", "NaN", *["1"] * 8), ("65", None, *["2.5"] * 7, "1")]
    spark.createDataFrame(labelled, ["row_index", *FEATURES, "Cluster"]).write.parquet(f"{scratch}/labelled_battles.parquet")
    when = datetime.datetime(2025, 2, 1)
    writes = [(f"d{n}", 0, when, None, *row, float(n % 2)) for n, row in enumerate(values[:20])] + [("d1", 1, when, None, None, *[1] * 7, 1.0)]
    spark.createDataFrame(writes, WRITES).write.parquet(f"{scratch}/index_writes.parquet")
    rows = [("p", "t1", values[3]), ("p", "t1", values[3]), ("q", "t2", values[5]), ("r", "t3", values[5]), (None, "t4", values[7])]
    columns = {"TagPlayer": 0, "BattleTime": 1}
    body = {name: {str(i): row[at] for i, row in enumerate(rows)} for name, at in columns.items()}
    body |= {name: {str(i): float(row[2][at]) for i, row in enumerate(rows)} for at, name in enumerate(FEATURES)}
    spark.createDataFrame([(1, "a", json.dumps(body)), (2, "b", json.dumps(body))], "archive_id long, file_name string, body string").write.parquet(
        f"{scratch}/battle_archives.parquet")
    return scratch, values, labelled, {row[0]: row for row in writes}, rows


def test_highlights_are_traced_to_battles(spark, tables):
    folder, _, _, current, rows = tables
    expected = {}
    for doc, row in current.items():
        if row[-1] == 1:
            fits = {(tag, time) for tag, time, features in rows if tag and features == list(row[4:12])}
            expected[doc] = (len(fits), *(fits.pop() if len(fits) == 1 else (None, None)))
    found = {row[0]: tuple(row)[1:] for row in monitoring.trace_highlights_to_battles(spark, folder).collect()}
    assert found == expected and {row[0] for row in found.values()} >= {0, 1, 2}


def test_drift_is_the_greatest_difference_of_shares(spark, tables):
    folder, _, labelled, current, _ = tables
    for row in monitoring.training_live_drift(spark, folder).collect():
        at = FEATURES.index(row["feature"])
        cells = [float(text[at + 1]) for text in labelled if text[at + 1] not in (None, "NaN", "n/a")]
        live = [document[at + 4] for document in current.values() if document[at + 4] is not None]
        apart = max(abs(sum(x <= v for x in cells) / len(cells) - sum(x <= v for x in live) / len(live)) for v in cells + live)
        assert (row["n_training"], row["n_live"]) == (len(cells), len(live)) and row["distance"] == pytest.approx(apart)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_over_stretches(spark, descending):
    chosen = random.Random(2)
    rows = [(group, x / 7, chosen.randint(0, 9)) for group in "ab" for x in chosen.sample(range(1000), 200)]
    found = running_totals(spark.createDataFrame(rows, "g string, x double, n long"), "x", ["n"], ["g"], descending).collect()
    assert {tuple(row) for row in found} == {
        (g, x, sum(n for other, y, n in rows if other == g and (y >= x if descending else y <= x))) for g, x, _ in rows}
