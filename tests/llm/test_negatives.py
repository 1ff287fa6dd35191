"""Hard negatives and the cover tree against looking at every vector."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import negatives
from matchlens.llm.covertree import CoverTree

SCHEMA = "key long, kind string, vector array<double>, label int, score string, anchor string"  # some names clash with names used inside
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def plain_negatives(rows, scale):
    usable = [(key, kind, [math.floor(scale * x) for x in vector]) for key, kind, vector, *_ in rows
              if key is not None and kind is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    result = []
    for anchor, kind, query in usable:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, vector)), key, other) for key, other, vector in usable if key != anchor)
        for score, positive, _ in [row for row in scored if row[2] == kind][:5]:
            hard = [row for row in scored if row[2] != kind and 50 * -score <= 100 * -row[0] <= 95 * -score][:3]
            result.extend((anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(hard, 1))
    return sorted(result)


def mined(spark, rows, scale):
    df = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(df, "key", "kind", "vector", F.col("key") % 5 == 0, scale).select(*COLUMNS)
    return sorted(tuple(row) for row in found.collect())


def test_negatives_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 90)
    monkeypatch.setattr(negatives, "QUERIES", 30)
    chosen = random.Random(3)
    groups = [[chosen.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = []
    for key in range(400):
        spread = chosen.choice([0, 0.05, 0.5])
        rows.append((key, chosen.choice("aaab"), [x + chosen.gauss(0, spread) for x in chosen.choice(groups)], 1, None, None))
    rows += [(500, "a", None, 1, "s", None), (505, None, [1.0] * 6, 1, "s", None), (510, "a", [1.0, None], 1, "s", None),
             (515, "b", [math.nan] * 6, 1, "s", None), (520, "a", [math.inf] * 6, 1, "s", None), (None, "a", [1.0] * 6, 1, "s", None),
             (525, "b", [], 1, "s", None), (530, "b", [0.5, 2.0], 1, "s", None), (535, "lone", [3.0] * 6, 1, "s", None)]
    expected = plain_negatives(rows, 100)
    assert len(expected) > 300
    assert mined(spark, rows + rows[:20], 100) == expected


def test_no_vectors(spark):
    assert mined(spark, [], 1) == []


def test_tree_finds_all_in_window():
    numbers = np.random.default_rng(1)
    middle = numbers.integers(-300, 300, (40, 16))
    vectors = np.concatenate([middle[numbers.integers(0, 40, 3000)] + numbers.integers(-9, 9, (3000, 16)), np.repeat(middle[:1], 200, axis=0),
                              numbers.integers(-300, 300, (500, 16))])
    ids, tree = numbers.permutation(len(vectors)), CoverTree(vectors)
    for query in vectors[::97]:
        scores, allowed = vectors @ query, ids % 3 > 0
        windows = [(-np.inf, np.inf), (0, int(query @ query) // 2), (10, 5)]
        expected = [sorted(((int(score), int(name)) for score, name in zip(scores[allowed], ids[allowed]) if low <= score <= high),
                           key=lambda pair: (-pair[0], pair[1]))[:4] for low, high in windows]
        assert tree.search(query, windows, allowed, ids, 4) == expected


def test_large_numbers_stay_exact():
    vectors = np.array([[2 ** 27, 1, k] for k in range(100)] + [[-2 ** 27, 0, 0]])
    found = CoverTree(vectors).search(vectors[0] + [0, 0, 1], [(-np.inf, np.inf)], np.ones(101, dtype=bool), np.arange(101), 2)
    assert found == [[(2 ** 54 + 100, 99), (2 ** 54 + 99, 98)]]
