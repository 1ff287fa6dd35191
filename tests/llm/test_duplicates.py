"""Exact copies, near copies and repeated passages against brute force."""

import hashlib
import tracemalloc
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from matchlens.llm import exact, jaccard, repeats
from matchlens.session import materialize
from tests.llm.rows import SCHEMA, documents, passage, words


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(documents(), SCHEMA)


@pytest.mark.parametrize("digest", [None, "same"])
def test_the_largest_id_of_equal_texts_stays(df, digest):
    groups = defaultdict(list)
    for number, text, *_ in documents():
        groups[text or ""].append(number)
    rows = exact.mark_copies(df, digest=digest and F.lit(digest)).collect()
    assert len(rows) == len(documents())
    texts = {row[0]: row[1] or "" for row in documents()}
    for row in rows:
        same = groups[texts[row["doc_id"]]]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(same), len(same), row["doc_id"] == max(same))
        if digest is None:
            assert row["text_digest"] == hashlib.sha256(texts[row["doc_id"]].encode()).hexdigest()
    assert {row["doc_id"] for row in exact.drop_copies(df).collect()} == {max(same) for same in groups.values()}


def test_copies_of_earlier_jobs_go(spark, scratch):
    schema = "doc_id long, text string"
    exact.mark_copies(spark.createDataFrame([(5, "same"), (6, "other")], schema), folder=scratch).collect()
    later = exact.mark_copies(spark.createDataFrame([(3, "same"), (4, "new")], schema), folder=scratch).collect()
    assert {row[:4] for row in later} == {(3, 5, 2, False), (4, 4, 1, True)}


def test_state_outlives_the_job(spark, scratch):
    first = exact.SeenDocuments(spark, scratch)
    first.add(spark.createDataFrame([(1, "a", ""), (2, "b", "")], "doc_id long, digest string, locator string"))
    later = exact.SeenDocuments(spark, scratch)
    later.add(spark.createDataFrame([(7, "a", "")], "doc_id long, digest string, locator string"))
    found = {row["digest"]: (row["keeper"]["doc_id"], row["group_size"]) for row in later.groups().collect()}
    assert found == {"a": (7, 2), "b": (2, 1)}


def components(texts, percent=75):
    sets = {}
    for number, text in texts.items():
        run = words(text)
        sets[number] = {tuple(run[at:at + 5]) for at in range(max(1, len(run) - 4))} if run else set()
    group = {number: number for number in texts}
    for one in texts:
        for other in texts:
            shared = len(sets[one] & sets[other])
            if shared and 100 * shared >= percent * len(sets[one] | sets[other]):
                low, high = sorted((group[one], group[other]))
                group = {number: low if name == high else name for number, name in group.items()}
    return sets, group


def test_near_copies_match_all_comparisons(spark):
    # A chain in which each text is near the next one only, next to the odd rows.
    chain = passage(9, 100).split()
    rows = documents()
    for step in range(12):
        chain[step * 8:step * 8 + 2] = [f"new{step}", f"more{step}"]
        rows.append((1000 - step, " ".join(chain), None, None))
    texts = {row[0]: row[1] for row in rows}
    sets, group = components(texts)
    found = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in found} == {
        number: (len(sets[number]), group[number]) for number in texts}


def test_repeated_passages_match_all_windows(df):
    texts = {row[0]: (row[1] or "").encode() for row in documents()}
    first = {}
    for number, data in sorted(texts.items()):
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], number)
    rows = repeats.remove_repeats(df).collect()
    assert len(rows) == len(texts)
    for row in rows:
        data = texts[row["doc_id"]]
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at:at + 50]] < row["doc_id"]:
                gone[at:at + 50] = b"\1" * 50
        assert bytes(row["kept"]) == bytes(byte for byte, cut in zip(data, gone, strict=True) if not cut)
        assert (row["n_removed"], row["n_spans"]) == (sum(gone), len([run for run in bytes(gone).split(b"\0") if run]))


def test_passages_with_very_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE_GROUP", 3)
    monkeypatch.setattr(repeats, "SNIPPETS_AT_ONCE", 5)
    shared = passage(5, 12)
    rows = [(number, passage(100 + number, 8) + " " + shared + " " + passage(200 + number, 8), "", "") for number in range(9)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    for row in found:
        assert (shared.encode() in bytes(row["kept"])) == (row["doc_id"] == 0)
        assert row["n_spans"] == int(row["doc_id"] > 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact.mark_copies(empty).count() == 0
    assert jaccard.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0


def test_shingles_of_many_texts_need_little_more_than_the_sets():
    texts = [passage(number, 2_000) for number in range(40)] * 20
    tracemalloc.start()
    sets = jaccard.shingle_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * sum(found.nbytes for found in sets)
    assert all((one == other).all() for one, other in zip(sets[:40], sets[-40:], strict=True))


def test_only_nodes_that_meet_another_component_are_compared(spark):
    rows = [(1, 10, 1, 3, 4), (1, 11, 2, 4, 3),   # of two components, each in the other's range
            (2, 12, 1, 3, 3), (2, 13, 1, 3, 3),   # of one component
            (3, 14, 5, 3, 4), (3, 15, 6, 3, 4),   # both look for larger sets
            (4, 16, 7, 3, 3), (4, 17, 8, 3, 3)]
    held = spark.createDataFrame(rows, "shingle long, node long, component long, range int, other_range int")
    assert {row["node"] for row in jaccard._meeting(held).collect()} == {10, 11, 16, 17}


def test_each_candidate_pair_is_compared_once(spark):
    sets = spark.createDataFrame([(node, list(range(-1 << 62, 1 << 62, 1 << 58))[node:]) for node in range(3)],
                                 "node long, shingles array<long>")
    pairs = spark.createDataFrame([(0, 1, 32, 31), (1, 2, 31, 30)], "a long, b long, a_size int, b_size int")
    links = jaccard._links(sets, pairs, 75)
    assert {tuple(row) for row in links.collect()} == {(0, 1), (1, 2)}
    assert "Aggregate" not in links._jdf.queryExecution().optimizedPlan().toString()


def test_comparisons_leave_no_shuffled_data(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(jaccard, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    jaccard.near_duplicates(spark.createDataFrame(documents(), SCHEMA)).collect()
    assert kept == [["doc_id", "n_shingles", "node"]]   # computed without a shuffle
