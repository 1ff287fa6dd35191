"""Invariants that hold for any input: round trips, completeness, sums, partitioning independence."""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.functions.events import encode_event, parse_event_columns
from matchlens.operators import buckets as B
from matchlens.operators.topk import top_terms
from matchlens.plans import graph, store, training
from matchlens.schema import FEATURES

INT32 = st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)
EVENTS = st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), *[st.one_of(st.none(), INT32)] * 8),
                  min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=EVENTS)
def test_encode_then_parse_is_identity(spark, rows):
    schema = "timestamp string, " + ", ".join(f"{f} int" for f in FEATURES)
    df = spark.createDataFrame(rows, schema)
    encoded = df.select("*", encode_event("timestamp").alias("value"))
    parsed = parse_event_columns(encoded.select("value"), "value").collect()
    back = {r["value"]: (r["timestamp"], *[r[f] for f in FEATURES]) for r in parsed}
    for r in encoded.collect():
        assert back[r["value"]] == tuple(r[c] for c in ["timestamp", *FEATURES])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(terms=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "B", " b", "", "ç", "d", "e"])),
                      min_size=1, max_size=40), k=st.integers(min_value=1, max_value=4))
def test_top_terms_and_other_sum_to_non_null_count(spark, terms, k):
    df = spark.createDataFrame([(t,) for t in terms], "text string")
    rows = top_terms(df, "text", k).collect()
    assert sum(r["n_docs"] for r in rows) == sum(1 for t in terms if t is not None)
    assert sum(1 for r in rows if not r["is_other"]) <= k
    assert all(r["term"] is None for r in rows if r["is_other"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(min_value=-500, max_value=500)), min_size=1, max_size=40),
       width=st.sampled_from([1, 2, 5, 10, 50]))
def test_filled_bins_sum_to_non_null_count(spark, values, width):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    counts = df.where("x IS NOT NULL").groupBy(B.numeric_bin("x", width).alias("b")).agg(F.count("*").alias("n"))
    non_null = [v for v in values if v is not None]
    if not non_null:
        return
    filled = B.fill_gaps(counts, "b", width, fill={"n": 0}).collect()
    assert sum(r["n"] for r in filled) == len(non_null)
    keys = sorted(r["b"] for r in filled)
    assert keys == list(range(keys[0], keys[-1] + width, width))


def test_split_is_disjoint_complete_and_partition_free(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(os.path.join(root, "labelled_battles.parquet"))
    a = training.holdout_split_assignment(spark, root)
    b = raw.repartition(13).select("row_index", F.coalesce(mdl.holdout_flag(), F.lit(False)).alias("is_test"))
    assert a.count() == raw.count() == a.select("row_index").distinct().count()
    assert a.exceptAll(b).count() == 0
    share = a.where("is_test").count() / a.count()
    assert 0.15 < share < 0.25


def test_scaled_training_features_have_unit_moments(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    z = training.standardized_training_features(spark, root)
    train = z.join(training.holdout_split_assignment(spark, root).where("NOT is_test"), "row_index")
    stats = train.agg(*[F.avg(f"z_{f}").alias(f"m_{f}") for f in FEATURES],
                      *[F.stddev_samp(f"z_{f}").alias(f"s_{f}") for f in FEATURES]).first()
    for f in FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert abs(stats[f"s_{f}"] - 1) < 1e-9


def test_panels_survive_repartitioning(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    copy = os.path.join(scratch, "tables")
    for name in ("index_writes", "graph_nodes"):
        spark.read.parquet(os.path.join(root, f"{name}.parquet")).repartition(11).write.parquet(
            os.path.join(copy, f"{name}.parquet"))
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))

    def close(a, b):
        # Sums of doubles depend on the order rows meet, so doubles compare with a tolerance.
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    for job in (store.crown_interest_breakdown, store.prediction_last_by_time, graph.node_text_top_terms_by_time,
                graph.node_rho_moving_average):
        a, b = rows(job(spark, root)), rows(job(spark, copy))
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all(close(p, q) for p, q in zip(x, y)), (x, y)


def _reference_reason(text):
    """Plain-Python statement of the event rules, for comparison."""
    import json as js

    if text is None or text.strip(" \t\n\r") == "":
        return "empty", {}
    try:
        value = js.loads(text)
    except ValueError:
        return "unparseable", {}
    if not isinstance(value, dict):
        return "unparseable", {}
    ints, bad, missing = {}, False, False
    for f in FEATURES:
        if f not in value or value[f] is None:
            missing = True
            continue
        v = value[f]
        if isinstance(v, int) and not isinstance(v, bool) and -(2 ** 31) <= v < 2 ** 31:
            ints[f] = v
        else:
            bad = True
    if bad:
        return "bad_type", ints
    if missing:
        return "missing_feature", ints
    return None, ints


FEATURE_VALUES = st.one_of(
    INT32, st.integers(min_value=2 ** 31, max_value=2 ** 40), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=4), st.none(), st.booleans(), st.lists(st.integers(), max_size=2))
EVENT_OBJECTS = st.dictionaries(
    st.sampled_from([*FEATURES, "crown", "timestamp", "@version", "extra"]), FEATURE_VALUES, max_size=11)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(objects=st.lists(st.tuples(EVENT_OBJECTS, st.integers(min_value=0, max_value=6)), min_size=1, max_size=12))
def test_event_rules_match_a_plain_python_reading(spark, objects):
    import json as js

    from matchlens.functions.events import parse_event_columns

    texts = []
    for obj, cut in objects:
        text = js.dumps(obj, separators=(",", ":"))
        texts.append(text[:-cut] if cut and cut < len(text) else text)  # made-up, sometimes truncated
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = {r["s"]: r for r in parse_event_columns(df, "s").collect()}
    for text in texts:
        reason, ints = _reference_reason(text)
        row = got[text]
        assert row["reason"] == reason, (text, row["reason"], reason)
        if reason not in ("empty", "unparseable"):
            assert {f: row[f] for f in FEATURES if row[f] is not None} == ints, text


CELL = st.one_of(st.integers(min_value=0, max_value=7000), st.floats(min_value=0, max_value=7000).map(
    lambda x: float(int(x))), st.none())
ARCHIVE = st.dictionaries(
    st.sampled_from(["TagPlayer", "BattleTime", *FEATURES, "Unnamed: 0"]),
    st.dictionaries(st.integers(min_value=0, max_value=40).map(str), CELL, max_size=6), max_size=11)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bodies=st.lists(ARCHIVE, min_size=1, max_size=5))
def test_archive_unpivot_matches_a_plain_python_reading(spark, bodies):
    import json as js

    from matchlens.sources.archives import unpivot_archives

    # Made-up archives; tag and time columns get text cells.
    for body in bodies:
        for col in ("TagPlayer", "BattleTime"):
            if col in body:
                body[col] = {k: (None if v is None else f"#{int(v)}") for k, v in body[col].items()}
    df = spark.createDataFrame([(i, js.dumps(b)) for i, b in enumerate(bodies)], "archive_id bigint, body string")
    got = {(r["archive_id"], r["row_index"]): r for r in unpivot_archives(df, keep=("archive_id",)).collect()}
    want = {}
    for i, body in enumerate(bodies):
        known = {c: v for c, v in body.items() if c != "Unnamed: 0"}
        indexes = {int(k) for cells in body.values() for k in cells}
        for idx in indexes:
            row = {}
            for c in ("TagPlayer", "BattleTime", *FEATURES):
                v = known.get(c, {}).get(str(idx))
                row[c] = None if v is None else (v if c in ("TagPlayer", "BattleTime") else int(v))
            want[(i, idx)] = row
    assert set(got) == set(want)
    for key, row in want.items():
        assert {c: got[key][c] for c in row} == row, key
