"""Judging new players, on small made-up battles whose label follows the crowns."""

import random

import numpy as np
import pytest

from matchlens import folds
from matchlens.plans import validation
from matchlens.schema import FEATURES


@pytest.fixture()
def battles(spark, scratch):
    chosen = random.Random(3)
    rows = []
    for number in range(200):
        values = {name: chosen.randrange(4) for name in FEATURES}
        values["Crown"], values["CrownOpponent"] = chosen.choice([(3, 0), (0, 3)])
        row = [f"#{chosen.choice('aZ9é')}{chosen.randrange(3)}", *[str(values[name]) for name in FEATURES], str(int(values["Crown"] > 0))]
        rows.append(row)
    rows += rows[:20] + [["#only", "n/a", *["1"] * 8]]
    spark.createDataFrame([[str(number), *row] for number, row in enumerate(rows)],
                          ["row_index", "TagPlayer", *FEATURES, "Cluster"]).write.parquet(f"{scratch}/labelled_battles.parquet")
    return scratch, rows


def test_players_are_judged_by_models_that_never_saw_them(spark, battles):
    folder, rows = battles
    usable = {tuple(row) for row in rows if row[1] != "n/a"}
    players = sorted({row[0] for row in usable})
    expected = {fold: (len(players[fold::5]), sum(row[0] in players[fold::5] for row in usable), 1.0) for fold in range(5)}
    assert {row[0]: tuple(row[1:]) for row in validation.unseen_player_accuracy(spark, folder).collect()} == expected


def test_penalty_search_fits_all_folds_in_the_same_passes(spark, battles, monkeypatch):
    folder, _ = battles
    passes, derivatives = [], folds._derivatives
    monkeypatch.setattr(folds, "_derivatives", lambda *given: passes.append(len(given[6])) or derivatives(*given))
    found = {row.reg_param: row for row in validation.tune_interest_classifier(spark, folder, max_iter=40).collect()}
    assert {penalty: (row.cv_accuracy, row.is_best, row.test_accuracy) for penalty, row in found.items()} == {
        0.001: (1.0, False, None), 0.01: (1.0, False, None), 0.1: (1.0, True, 1.0)}
    assert passes[0] == 12 and len(passes) <= 40


def test_models_without_a_fold_have_the_least_loss(spark):
    chosen = np.random.RandomState(4)
    x = np.column_stack([chosen.normal(size=(300, 2)) * [1, 900] + [0, 5000], np.full(300, 7.0)])
    label = (x[:, 0] + chosen.normal(size=300) > 0.3).astype(float)
    fold = np.arange(300) % 3
    rows = spark.createDataFrame([(*map(float, row), float(one), int(part)) for row, one, part in zip(x, label, fold, strict=True)],
                                 "a double, b double, c double, label double, fold int").repartition(3)
    models = folds.fit_without_folds(rows, [0.01, 0.1], features=["a", "b", "c"], label="label")
    assert sorted(models) == [(penalty, part) for penalty in (0.01, 0.1) for part in range(3)]
    for (penalty, part), model in models.items():
        own, sign = x[fold != part][:, :2], 2 * label[fold != part] - 1
        mean, deviation = own.mean(axis=0), own.std(axis=0, ddof=1)
        ratio = deviation / np.array(model.stds[:2])
        weights = np.array(model.weights[:2]) * ratio
        intercept = model.intercept + (np.array(model.weights[:2]) * (mean - np.array(model.means[:2])) / np.array(model.stds[:2])).sum()

        def loss(weights, intercept):
            return np.maximum(0, 1 - sign * ((own - mean) / deviation @ weights + intercept)).mean() + penalty / 2 * (weights ** 2).sum()

        tried = [loss(weights + chosen.normal(size=2) * size, intercept + chosen.normal() * size)
                 for size in (0.01, 0.1, 0.5) for _ in range(300)]
        assert loss(weights, intercept) < min(tried) + 0.01
