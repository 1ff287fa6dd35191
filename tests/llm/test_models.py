"""Language model, toxicity, fingerprints, licences and sharding."""

import math
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import licenses, lm, shards, spots, toxicity
from matchlens.llm.trie import EliasFano, Level
from tests.llm.rows import SCHEMA, documents, passage, words


def test_compact_sequences_find_every_number():
    for count, top in ((0, 1), (1, 5), (10, 3), (1000, 50), (1000, 10**9)):
        values = np.sort(np.random.RandomState(count).randint(0, top, count))
        packed = EliasFano(values)
        assert (packed.get(np.arange(count)) == values).all()
        asked = np.arange(0, top + 10, max(1, top // 300))
        assert (packed.successor(asked) == np.searchsorted(values, asked)).all()
    level = Level.build(np.array([0, 0, 3]), np.array([2, 5, 2]), 4, -np.ones(3), -np.ones(3))
    assert level.find(np.array([0, 0, 0, 1, 3, -1]), np.array([2, 5, 4, 2, 2, 2])).tolist() == [0, 1, -1, -1, 2, -1]


def test_scores_use_exact_counts(spark):
    rows = documents()
    scored = lm.score(spark.createDataFrame(rows, SCHEMA), "doc_id % 2 = 0").collect()
    tokens = {row[0]: words(row[1]) + [None] for row in rows}
    counts = Counter(word for number, text in tokens.items() if number % 2 for word in text)
    total = sum(counts.values())
    assert len(scored) == len(rows)
    for row in scored:
        text = tokens[row["doc_id"]]
        assert (row["n_tokens"], row["train_tokens"]) == (len(text), total)
        assert row["n_known"] == sum(word in counts for word in text)
        base = sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in text)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert row["score"] < 0


def test_sequences_improve_held_out_scores(spark):
    # Made-up texts in which words follow each other in fixed pairs.
    pairs = [passage(seed, 2) for seed in range(20)]
    rows = [(number, " ".join(pairs[(number // 5 + step * step) % 20] for step in range(60)), None, None) for number in range(60)]
    scored = lm.score(spark.createDataFrame(rows, SCHEMA), "doc_id % 5 = 0").where("held_out").collect()
    assert len(scored) == 12
    assert all(row["score"] > 0.8 * row["base_score"] for row in scored)


def test_ordered_hashes_pack_below_whole_bytes():
    values = np.sort(np.random.RandomState(3).randint(0, 1 << 54, 5000).astype(np.uint64))
    width = (int(np.diff(values).max()).bit_length() + 7) // 8
    assert (lm.unpack_rising(lm.pack_rising(values)) == values).all()
    assert len(lm.pack_rising(values)) < 0.95 * width * len(values)
    assert len(lm.unpack_rising(lm.pack_rising(values[:0]))) == 0


def test_words_of_a_slice_pack_into_less_than_their_hashes():
    words, _ = lm.tokens_of([passage(seed, 3_000) for seed in range(10)])
    codes, counts = lm._pack_words(words)
    assert (lm._unpack_words(codes, counts) == words).all()
    assert len(codes) < 6.5 * len(np.unique(words))


def test_a_large_first_hash_does_not_widen_the_differences():
    values = np.sort(np.random.RandomState(3).randint(1 << 54, (1 << 54) + (1 << 46), 5000).astype(np.uint64))
    packed = lm.pack_rising(values)
    assert (lm.unpack_rising(packed) == values).all()
    assert len(packed) < 5.1 * len(values)
    assert (lm.unpack_rising(lm.pack_rising(values[:1])) == values[:1]).all()


def test_equal_texts_score_alike(spark):
    text = passage(5, 60)
    df = spark.createDataFrame([(number, text if number % 3 else passage(number, 40)) for number in range(30)], "doc_id long, text string")
    scored = lm.score(df, "doc_id % 2 = 0").where("doc_id % 3 > 0").collect()
    assert {row["held_out"] for row in scored} == {True, False}
    assert max(row["score"] for row in scored) - min(row["score"] for row in scored) < 1e-6


def test_every_pair_and_triple_counts(spark):
    # "karvo timul osk" is made up; it is rare among very many other words.
    texts = ["karvo timul osk"] * 3 + ["filler " * 150_000, "karvo timul osk", "osk timul karvo", None, "timul osk new"]
    df = spark.createDataFrame([(number, text) for number, text in enumerate(texts)], "doc_id long, text string")
    scored = {row["doc_id"]: row["score"] for row in lm.score(df.repartition(3), "doc_id >= 4").collect()}
    tokens = [words(text) + [None] for text in texts]
    counts = Counter(tuple(text[at:at + size]) for text in tokens[:4] for size in (1, 2, 3) for at in range(len(text) - size + 1))
    total = sum(number for run, number in counts.items() if len(run) == 1) + sum(len(run) == 1 for run in counts) + 1
    for number, text in enumerate(tokens):
        expected = 0.0
        for at in range(len(text)):
            chance = (counts[text[at],] + 1) / total
            for first in range(at - 1, max(at - 3, -1), -1):
                seen = counts[tuple(text[first:at])]
                prior = lm.PRIOR * (seen + 1) ** lm.GROWTH
                chance = (counts[tuple(text[first:at + 1])] + prior * chance) / (seen + prior)
            expected += math.log10(chance)
        assert math.isclose(scored[number], expected, rel_tol=1e-9)
    assert scored[4] > scored[5] + 0.5


def test_toxic_words_are_learned(spark):
    # "grobnik" and "vash mol" stand for insults; both are made up.
    rows = [(number, passage(number, 60) + (" grobnik vash mol " if number % 4 == 0 else " ") + passage(number + 500, 60),
             None, None) for number in range(240)]
    df = spark.createDataFrame(rows + [(9000, None, None, None), (9001, "", None, None)], SCHEMA)
    labels = df.where("doc_id < 160").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    labels = labels.union(spark.createDataFrame([(None, 1), (3, None)], labels.schema))
    found = {row["doc_id"]: row["score"] for row in toxicity.score(df, toxicity.fit(df, labels)).collect()}
    assert len(found) == 242
    assert all((found[number] >= 0.7) == (number % 4 == 0) for number in range(160, 240))
    assert found[9000] == found[9001] < 0.7
    blank = toxicity.fit(df, labels.limit(0))
    assert {row["score"] for row in toxicity.score(df, blank).collect()} == {0.5}


def test_fitting_holds_examples_about_once():
    examples = [np.arange(number, 1_000_000, 20, dtype=np.int32) for number in range(20)] * 20  # 80 MB
    tracemalloc.start()
    toxicity.fit_examples(examples, np.zeros(len(examples)), toxicity.FitSettings(passes=0))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 180e6


def test_fingerprints_follow_likeness(spark):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    near = spots.with_next(df, F.col("text"), rows_per_group=7).collect()
    order = sorted(((row[0], row[1] or "") for row in rows), reverse=True)
    assert {(row["doc_id"], row["next"]) for row in near} == {
        (number, text) for (number, _), (_, text) in zip(order, order[1:] + order[:1], strict=True)}
    marked = df.withColumn("signatures", spots.signatures(F.col("text")))
    found = {row["doc_id"]: row["signatures"] for row in marked.collect()}
    assert found[0] == found[3] == found[6] == []
    assert found[21] == found[24] and len(found[21]) > 10
    pairs = {(row["left_id"], row["right_id"]) for row in spots.similar_pairs(marked).collect()}
    names = {number: min(other for other, same in found.items() if same == spots_) for number, spots_ in found.items()}
    expected = set()
    for one, left in found.items():
        for other, right in found.items():
            small, large = sorted((set(left), set(right)), key=len)
            if one < other and small and left != right and len(small & large) >= 0.75 * len(small | large):
                expected.add(tuple(sorted((names[one], names[other]))))
    assert pairs == expected and expected


def test_licence_rules(spark):
    texts = {
        1: "# Licensed under the Apache License,\n# Version 2.0.", 2: "Released under the MIT License.",
        3: "This work is licensed under the GNU General Public License, version 3. You may use it or any later version.",
        4: None, 5: "the licence of the driver", 6: "Licensed under CC BY-NC 4.0. " + passage(1, 50) + " All rights reserved."}
    df = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {row["doc_id"]: row["licenses"] for row in licenses.license_scan(df).collect()}
    assert found == {1: ["Apache-2.0"], 2: ["MIT"], 3: ["GPL-3.0-or-later"], 4: [], 5: [], 6: ["CC-BY-NC-4.0", "Proprietary"]}


def test_official_notices(spark):
    gpl = """
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details."""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    texts = {
        gpl.format(2): ["GPL-2.0-or-later"], gpl.format(3): ["GPL-3.0-or-later"], mpl: ["MPL-2.0"],
        "// SPDX-License-Identifier: MIT\n// more": ["MIT"], "SPDX-License-Identifier: GPL-2.0-only.": ["GPL-2.0"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"], "Shared under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.":
            ["CC-BY-NC-ND-4.0"]}
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {row["text"]: row["licenses"] for row in licenses.license_scan(df).collect()} == texts


def test_resharding_moves_little_and_balances(spark, scratch):
    rows = [(number, passage(number % 300, 20), None, None) for number in range(400)] + [(1000, None, None, None)]
    placed = shards.reshard(spark.createDataFrame(rows, SCHEMA), shards.hashed_shard("text", 3), 4).drop("node")
    found = placed.collect()
    assert len(found) == 401
    sizes, slots, texts = Counter(), {}, {}
    for row in found:
        sizes[row["shard"]] += row["size"]
        slots.setdefault(row["shard"], []).append(row["slot"])
        texts.setdefault(row["text"], set()).add(row["shard"])
    assert max(sizes.values()) - min(sizes.values()) < 300
    assert all(sorted(part) == list(range(len(part))) for part in slots.values())
    assert all(len(part) == 1 for part in texts.values())
    moved = sum(row["size"] for row in found if row["shard"] != row["old_shard"])
    assert moved <= sum(sizes.values()) / 4 * 1.1
    assert spark.read.parquet(shards.rewrite_changed(placed, scratch)).count() == 401


def test_flow_prefers_staying():
    flows = shards.least_moves({0: 10, 1: 2}, {0: 4, 1: 4, 2: 4})
    assert sum(flow.amount for flow in flows if flow.source != flow.target) == 6
    assert sum(flow.amount for flow in flows) == 12


def test_a_text_heavier_than_a_shard_is_split(spark):
    rows = [(number, "same text", None, None) for number in range(600)]
    sizes = shards.reshard(spark.createDataFrame(rows, SCHEMA), shards.hashed_shard("text", 2), 3).groupBy("shard").count().collect()
    assert len(sizes) == 3 and max(row["count"] for row in sizes) < 300


def test_resharding_starts_from_where_rows_lie(spark, scratch):
    rows = [(number, passage(number, 20), number % 3 if number < 590 else None) for number in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, home int")
    once = shards.reshard(df, "home", [2, 1, 1])
    sizes = {row["shard"]: row["size"] for row in once.groupBy("shard").agg(F.sum("size").alias("size")).collect()}
    total = sum(sizes.values())
    assert abs(sizes[0] - total / 2) < 0.03 * total and abs(sizes[1] - sizes[2]) < 0.03 * total
    assert once.where("shard <> old_shard").agg(F.sum("size")).first()[0] < 0.2 * total
    layout = shards.current_layout(once, shards.rewrite_changed(once, scratch)).select("doc_id", "text", "shard")
    assert {row["doc_id"]: row["text"] for row in layout.collect()} == {row[0]: row[1] for row in rows}
    again = shards.reshard(layout.withColumnRenamed("shard", "lies"), "lies", [2, 1, 1])
    assert again.where("shard <> old_shard").agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0] < 0.03 * total
    assert shards.current_layout(again, shards.rewrite_changed(again, scratch)).count() == 600


def test_only_texts_heavier_than_a_shard_are_split(spark):
    rows = [(number, "same text " * 5 if number % 2 else passage(number // 8, 8)) for number in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    placed = shards.reshard(df, shards.hashed_shard("text", 2), 60)
    found = placed.groupBy("text").agg(F.countDistinct("shard").alias("shards")).where("shards > 1").collect()
    assert [row["text"] for row in found] == ["same text " * 5]
    sizes = [row[1] for row in placed.groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 60 and max(sizes) < 1.3 * sum(sizes) / 60
