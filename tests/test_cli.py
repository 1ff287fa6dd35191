"""The command line runs jobs, trains from CSV, and drives the scoring stream."""

import json
import os

from matchlens import cli
from matchlens.functions.scoring import fixed_scorer
from matchlens.model import save_scorer


def test_run_writes_output(spark, data_dir, scratch):
    out = os.path.join(scratch, "out")
    cli.main(["run", "node_text_top_terms", os.path.join(data_dir, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() >= 1


def test_train_from_csv(spark, data_dir, scratch, capsys):
    table = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labelled_battles.parquet"))
    table.write.option("header", True).csv(os.path.join(scratch, "labelled.csv"))
    cli.main(["train", os.path.join(scratch, "labelled.csv"), os.path.join(scratch, "model"), "--max-iter", "20"])
    assert "accuracy=" in capsys.readouterr().out


def test_publish_score_and_ask_a_panel(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    # Made-up poller line.
    event = {"timestamp": "2025-02-01T00:00:01", "Crown": 3, "KingTower": 4000, "LeftPrincess": 1, "RigthPrincess": 1,
             "CrownOpponent": 0, "KingTowerOpponent": 0, "LeftPrincessOpponent": 0, "RigthPrincessOpponent": 0}
    with open(os.path.join(landing, "poll-00.json"), "w") as fh:
        fh.write(json.dumps(event) + "\n" + json.dumps(event) + "\n")
    model, topic, store = (os.path.join(scratch, name) for name in ("model", "topic", "store"))
    save_scorer(spark, fixed_scorer(), model)
    cli.main(["publish", "--landing", landing, "--topic-folder", topic, "--checkpoint", os.path.join(scratch, "p"), "--once"])
    cli.main(["score-feed", "--model", model, "--store", store, "--quarantine", os.path.join(scratch, "q"),
              "--checkpoint", os.path.join(scratch, "s"), "--topic-folder", topic, "--per-batch", "1", "--once"])
    for panel, expected in (("scored_match_count", [2]), ("crown_interest_breakdown", [2, 2, 2])):
        cli.main(["panel", panel, "--store", store, "--output", os.path.join(scratch, panel)])
        assert [row["n_matches"] for row in spark.read.parquet(os.path.join(scratch, panel)).collect()] == expected
