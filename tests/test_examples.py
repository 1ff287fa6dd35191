"""Small hand-built inputs, including nulls, ties and malformed rows, with known answers."""

import json
import math

import pytest
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.functions.events import encode_event, parse_event_columns, parse_event_time
from matchlens.functions.numeric import parse_decimal
from matchlens.functions.scoring import fixed_scorer
from matchlens.operators import buckets as B
from matchlens.operators.ordinals import batch_ordinal
from matchlens.operators.topk import top_terms
from matchlens.schema import FEATURES
from matchlens.sources.archives import unpivot_archives


def test_event_json_typing(spark):
    rows = [
        ('{"a":1,"b":2,"z":9}', 1, 2, None), ('{"a":1}', 1, None, "missing_feature"),
        ('{"A":1,"b":2}', None, 2, "missing_feature"), ('{"a":1.0,"b":2}', None, 2, "bad_type"),
        ('{"a":"1","b":2}', None, 2, "bad_type"), ('{"a":3000000000,"b":2}', None, 2, "bad_type"),
        ('{bad', None, None, "unparseable"), ('[{"a":1,"b":2}]', None, None, "unparseable"),
        ('', None, None, "empty"), (None, None, None, "empty"), ('  ', None, None, "empty"),
        ('{"a":null,"b":-2147483648}', None, -2147483648, "missing_feature"),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    out = parse_event_columns(df, "s", features=("a", "b")).collect()
    got = {r["s"]: (r["a"], r["b"], r["reason"], r["corrupt"]) for r in out}
    for text, a, b, reason in rows:
        corrupt = reason in ("unparseable", "bad_type")
        assert got[text] == (a, b, reason, corrupt), text


def test_decimal_cast(spark):
    df = spark.createDataFrame([("x",), (" 3 ",), ("NaN",), ("",), ("3.0",), (None,)], "s string")
    vals = [r[0] for r in df.select(parse_decimal("s")).collect()]
    assert vals[0] is None and vals[1] == 3.0 and math.isnan(vals[2]) and vals[3] is None
    assert vals[4] == 3.0 and vals[5] is None


def test_encode_keeps_nulls_and_order(spark):
    df = spark.createDataFrame([(None, *range(8))], "timestamp string, " + ", ".join(f"{f} int" for f in FEATURES))
    text = df.select(encode_event("timestamp").alias("v")).first()["v"]
    assert text.startswith('{"timestamp":null,"Crown":0,')
    assert list(json.loads(text)) == ["timestamp", *FEATURES]


def test_event_time(spark):
    df = spark.createDataFrame([("2024-01-01T00:00:07",), ("2024-01-01T00:00:07.179575",), ("x",),
                                ("2024-01-01 00:00:07",), (None,)], "s string")
    vals = [r[0] for r in df.select(F.unix_micros(parse_event_time("s"))).collect()]
    assert vals[0] == 1704067207000000 and vals[1] == 1704067207179575
    assert vals[2:] == [None, None, None]


def test_assemble_error_and_skip(spark):
    df = spark.createDataFrame([(1.0, None), (1.0, 2.0), (float("nan"), 1.0)], "a double, b double")
    kept = mdl.assemble_features(df, ["a", "b"], "skip").collect()
    assert [list(r["features"]) for r in kept] == [[1.0, 2.0]]
    with pytest.raises(Exception):
        mdl.assemble_features(df, ["a", "b"], "error").collect()


def test_scaler_statistics_and_constant_feature(spark):
    from pyspark.ml.feature import StandardScaler

    df = mdl.assemble_features(spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double"),
                               ["a", "b"], "error")
    m = StandardScaler(inputCol="features", outputCol="z", withMean=True, withStd=True).fit(df)
    assert list(m.mean) == [2.0, 5.0] and list(m.std) == [1.0, 0.0]
    assert [list(r["z"]) for r in m.transform(df).orderBy("a").collect()] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]


def test_fixed_scorer_tie_and_null(spark):
    scorer = fixed_scorer()
    # Made-up feature rows: a zero-margin tie, a null feature and a NaN feature.
    base = {"Crown": 1, "CrownOpponent": 1, "KingTower": 2048, "KingTowerOpponent": 2048,
            "LeftPrincess": 512, "RigthPrincess": 512, "LeftPrincessOpponent": 512, "RigthPrincessOpponent": 512}
    rows = [tuple(float(base[f]) for f in FEATURES),
            tuple(None if f == "Crown" else float(base[f]) for f in FEATURES),
            tuple(float("nan") if f == "Crown" else float(base[f]) for f in FEATURES)]
    df = spark.createDataFrame(rows, ", ".join(f"{f} double" for f in FEATURES))
    out = df.select(scorer.margin().alias("m")).select("m", scorer.prediction(F.col("m")).alias("p")).collect()
    assert out[0]["m"] == -0.75 and out[0]["p"] == 0.0
    assert out[1]["m"] is None and out[1]["p"] is None and out[2]["m"] is None


def test_scorer_matches_pipeline_transform(spark):
    # Made-up labelled rows: the label is 1 when the player took more crowns.
    rows = [(str(i), *(str((i * k) % 4 if f.startswith("Crown") else (i * 37 * (k + 1)) % 5000)
                       for k, f in enumerate(FEATURES)), str(int((i % 4) > ((i * 4) % 4)))) for i in range(200)]
    raw = spark.createDataFrame(rows, "row_index string, " + ", ".join(f"{f} string" for f in FEATURES)
                                + ", Cluster string")
    result = mdl.train_classifier(raw, max_iter=20)
    scorer = mdl.scorer_from_pipeline(result.model)
    frame = mdl.labelled_frame(raw).where("usable")
    by_model = result.model.transform(frame.select("row_index", *FEATURES, "Cluster"))
    joined = by_model.select("row_index", "prediction").join(
        frame.select("row_index", scorer.prediction().alias("p2")), "row_index")
    assert joined.where(F.col("prediction") != F.col("p2")).count() == 0


def test_split_is_keyed_and_complete(spark):
    df = spark.createDataFrame([(str(i),) for i in range(100)] + [(" 15 ",)], "row_index string")
    flags = df.repartition(7).select("row_index", mdl.holdout_flag().alias("t")).collect()
    assert sum(1 for r in flags if r["t"]) == 21 and len(flags) == 101


def test_archive_unpivot_matches_by_number(spark):
    # Made-up archive: row indexes out of text order, a gap, a missing cell, a float and a null.
    body = json.dumps({"TagPlayer": {"0": "x", "1": "y", "10": "z"}, "Crown": {"0": 1, "10": 3.0},
                       "KingTower": {"1": None}, "Unnamed: 0": {"0": 0}})
    df = spark.createDataFrame([(7, body)], "archive_id bigint, body string")
    rows = unpivot_archives(df, keep=("archive_id",)).orderBy("row_index").collect()
    assert [(r["row_index"], r["TagPlayer"], r["Crown"], r["KingTower"]) for r in rows] == [
        (0, "x", 1, None), (1, "y", None, None), (10, "z", 3, None)]


def test_count_of_nothing_is_null(spark):
    from matchlens.plans.store import count_panel

    empty = spark.createDataFrame([], "doc_id string")
    assert count_panel(empty).first()["n_matches"] is None


def test_last_value_ignores_nulls_and_breaks_ties(spark):
    df = spark.createDataFrame([(1, 1, 0.0), (1, 2, 1.0), (2, 3, None)], "t long, id long, v double")
    keyed = df.withColumn("b", F.lit(0))
    row = B.last_value_per_bucket(keyed, "b", "v", ["t", "id"], "last").first()
    assert row["last"] == 1.0


def test_histogram_bins_and_gaps(spark):
    df = spark.createDataFrame([(-1,), (0,), (9,), (30,), (None,)], "x long")
    counts = df.where("x IS NOT NULL").groupBy(B.numeric_bin("x", 10).alias("b")).agg(F.count("*").alias("n"))
    filled = B.fill_gaps(counts, "b", 10, fill={"n": 0})
    assert sorted((r["b"], r["n"]) for r in filled.collect()) == [(-10, 1), (0, 2), (10, 0), (20, 0), (30, 1)]


def test_moving_average_skips_empty_buckets(spark):
    means = [10, 20, None, 30, 40, 50, 60, 70]
    df = spark.createDataFrame([(i, None if m is None else float(m)) for i, m in enumerate(means)], "b long, v double")
    out = {r["b"]: r["mv"] for r in B.moving_average(df, "b", "v", "mv").collect()}
    assert [out[i] for i in range(8)] == [None, 10.0, None, 15.0, 20.0, 25.0, 30.0, 40.0]


def test_top_terms_with_other(spark):
    df = spark.createDataFrame([(t,) for t in ["a", "a", "a", "b", "b", "c", "d", "e", None]], "text string")
    got = {(r["term"], r["is_other"]): r["n_docs"] for r in top_terms(df, "text", 3).collect()}
    assert got == {("a", False): 3, ("b", False): 2, ("c", False): 1, (None, True): 2}


def test_batch_ordinals(spark):
    df = spark.createDataFrame([(7, 0, 5), (7, 0, 6), (7, 1, 2), (7, 1, 2), (8, 1, 9)],
                               "batch long, partition int, offset long")
    out = batch_ordinal(df, "batch", ["partition"], "offset").distinct().collect()
    got = sorted((r["batch"], r["partition"], r["offset"], r["ordinal"]) for r in out)
    assert got == [(7, 0, 5, 0), (7, 0, 6, 1), (7, 1, 2, 2), (8, 1, 9, 0)]


def test_widths():
    assert B.auto_time_width(0) == 1 and B.auto_time_width(100) == 1 and B.auto_time_width(101) == 5
    assert B.auto_time_width(28 * 86400) == 43200 and B.auto_time_width(10 ** 12) == 31536000
    assert B.nice_width(0, 6120) == 100 and B.nice_width(0, 3) == 1 and B.nice_width(5, 5) == 1
    assert B.nice_width(0, 1000) == 10 and B.nice_width(0, 1001) == 20


def test_gap_filling_covers_huge_ranges(spark):
    counts = spark.createDataFrame([(0, 1), (3_000_000, 1)], "b long, n long")
    filled = B.fill_gaps(counts, "b", 1, fill={"n": 0})
    assert filled.agg(F.count("b"), F.countDistinct("b"), F.sum("n")).first()[:] == (3_000_001, 3_000_001, 2)


def test_only_decimal_text_is_a_number(spark):
    from matchlens.functions.numeric import parse_decimal

    texts = ["3", " 3.0 ", "-.5", "1e2", "3d", "3f", "0x1p3", "Infinity", "n/a", ""]
    df = spark.createDataFrame([(number, text) for number, text in enumerate(texts)], "i int, t string")
    assert [row[0] for row in df.orderBy("i").select(parse_decimal("t")).collect()] == [3, 3, -0.5, 100] + [None] * 6


def test_only_one_json_object_is_an_event(spark):
    from matchlens.functions.events import parse_event_columns
    from matchlens.schema import FEATURES

    good = "{" + ", ".join(f'"{name}": 1' for name in FEATURES) + "}"
    # Damaged on purpose.
    texts = [good, f" {good}\n", good + " junk", good + good, good + "]", good + "}", good.replace('"', "'"),
             good.replace(": 1}", ": NaN}")]
    df = spark.createDataFrame([(number, text) for number, text in enumerate(texts)], "i int, t string")
    valid = [row["reason"] is None for row in parse_event_columns(df, "t").orderBy("i").collect()]
    assert valid == [True, True] + [False] * 6


def test_gap_filling_with_per_group_width(spark):
    counts = spark.createDataFrame([("a", 10, 0, 1), ("a", 10, 30, 2), ("b", 5, 5, 3)],
                                   "g string, width long, b long, n long")
    out = sorted(tuple(r) for r in B.fill_gaps(counts, "b", "width", by=["g"], fill={"n": 0}).collect())
    assert out == [("a", 10, 0, 1), ("a", 10, 10, 0), ("a", 10, 20, 0), ("a", 10, 30, 2), ("b", 5, 5, 3)]


def test_csv_scan_reads_text_and_casts_like_the_table(spark, data_dir, scratch):
    import os

    from matchlens.sources.training import csv_scan

    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "labelled_battles.parquet"))
    table.write.option("header", True).csv(os.path.join(scratch, "csv"))
    read = csv_scan(spark, os.path.join(scratch, "csv"))
    assert all(t == "string" for _, t in read.dtypes)
    from_csv = mdl.cast_training_rows(read).exceptAll(mdl.cast_training_rows(table.fillna("")))
    assert from_csv.count() == 0


def test_archive_folder_is_read_whole(spark, scratch):
    import os

    from matchlens.sources.archives import read_archive_folder

    os.makedirs(os.path.join(scratch, "archive", "host-000"))
    # Made-up archives: a multi-line body and a second file.
    bodies = {"a.json": json.dumps({"TagPlayer": {"0": "p", "1": "q"}, "Crown": {"1": 2}}, indent=2),
              "b.json": json.dumps({"TagPlayer": {"5": "r"}, "Crown": {"5": 1}})}
    for name, body in bodies.items():
        with open(os.path.join(scratch, "archive", "host-000", name), "w") as fh:
            fh.write(body)
    files = read_archive_folder(spark, os.path.join(scratch, "archive"))
    rows = unpivot_archives(files, keep=("file_name",)).collect()
    got = sorted((os.path.basename(r["file_name"]), r["row_index"], r["TagPlayer"], r["Crown"]) for r in rows)
    assert got == [("a.json", 0, "p", None), ("a.json", 1, "q", 2), ("b.json", 5, "r", 1)]


def test_pipeline_scoring_drops_vectors(spark):
    rows = [(str(i), *[str((i * (k + 3)) % 7) for k in range(8)], str(i % 2)) for i in range(40)]
    raw = spark.createDataFrame(rows, "row_index string, " + ", ".join(f"{f} string" for f in FEATURES)
                                + ", Cluster string")
    result = mdl.train_classifier(raw, max_iter=5)
    frame = mdl.labelled_frame(raw).where("usable").select("row_index", *FEATURES, "Cluster")
    scored = mdl.score_with_pipeline(frame, result.model)
    assert "features" not in scored.columns and "rawPrediction" not in scored.columns
    assert set(r[0] for r in scored.select("prediction").distinct().collect()) <= {0.0, 1.0}


def test_filters_and_projections(spark):
    from matchlens.operators.filters import drop_metadata, flatten_struct, time_range_filter

    df = spark.createDataFrame([("2025-02-10T00:00:00", 1), ("2025-02-16T23:59:59.999999", 2),
                                ("2025-02-17T00:00:00", 3), (None, 4)], "t string, n int")
    timed = df.withColumn("ts", parse_event_time("t"))
    kept = [r["n"] for r in time_range_filter(timed, "ts", "2025-02-10T00:00:00", "2025-02-17T00:00:00").collect()]
    assert sorted(kept) == [1, 2]
    meta = spark.createDataFrame([("1", "x", "t")], "`@version` string, `@timestamp` string, timestamp string")
    assert drop_metadata(meta).columns == ["timestamp"]
    nested = spark.createDataFrame([(1, (2, 3))], "id int, s struct<a:int,b:int>")
    assert flatten_struct(nested, "s").columns == ["id", "a", "b"]


def test_panels_on_empty_tables(spark, data_dir, scratch):
    import os

    from matchlens.plans import graph, store

    root = os.path.join(data_dir, "sf0.001")
    for name in ("index_writes", "graph_nodes", "graph_edges", "cluster_points"):
        table = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        table.limit(0).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert store.scored_match_count(spark, scratch).first()["n_matches"] is None
    for job in (store.crown_interest_breakdown, store.king_tower_damage_breakdown, store.tower_points_histograms,
                store.prediction_last_by_time, store.scored_matches_per_interval, store.hourly_interest_rate,
                store.interesting_match_highlights, store.store_rewrite_audit, store.time_range_match_counts,
                graph.node_text_top_terms, graph.node_text_top_terms_by_time, graph.node_rho_moving_average,
                graph.edge_dst_pos_average, graph.cluster_prediction_last_by_time,
                graph.approx_node_term_heavy_hitters):
        assert job(spark, scratch).count() == 0, job.__name__


def test_record_count_and_date_histogram(spark):
    import datetime

    from matchlens.operators.aggregates import auto_date_histogram, date_histogram, record_count

    empty = spark.createDataFrame([], "k string")
    assert record_count(empty).first()[0] is None
    assert record_count(empty, empty_as_null=False).first()[0] == 0
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    assert sorted(tuple(r) for r in record_count(df, by=["k"]).collect()) == [("a", 2), ("b", 1)]

    utc = datetime.timezone.utc
    times = [datetime.datetime(2025, 2, 1, 0, 0, s, tzinfo=utc) for s in (0, 4, 5, 59)]
    tdf = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    rows = date_histogram(tdf, "ts", 5, [F.count("*").alias("n")]).collect()
    got = sorted((r["bucket_start"].astimezone(utc).second, r["n"]) for r in rows)
    assert got == [(0, 2), (5, 1), (55, 1)]
    auto, width = auto_date_histogram(tdf, "ts", [F.count("*").alias("n")])
    assert width == 1 and auto.count() == 4


def test_histogram_with_given_width_and_top_terms_options(spark):
    from matchlens.operators.histograms import histograms

    df = spark.createDataFrame([(-1,), (0,), (9,), (30,), (None,)], "x long")
    got = sorted((r["bin_start"], r["n_docs"]) for r in histograms(df, ["x"], widths={"x": 10}).collect())
    assert got == [(-10, 1), (0, 2), (10, 0), (20, 0), (30, 1)]

    terms = spark.createDataFrame([(t,) for t in ["a", "a", "a", "b", "b", "c", "d", "e", None]], "text string")
    no_other = {(r["term"], r["is_other"]): r["n_docs"] for r in top_terms(terms, "text", 3, other=False).collect()}
    assert no_other == {("a", False): 3, ("b", False): 2, ("c", False): 1}
    with_missing = {(r["term"], r["is_other"]): r["n_docs"] for r in top_terms(terms, "text", 3, missing=True).collect()}
    assert with_missing[(None, False)] == 1 and with_missing[(None, True)] == 2


def test_keyed_train_test_split_is_disjoint_complete_and_repeatable(spark):
    df = spark.range(2000).withColumn("k", F.col("id").cast("string"))
    train, test = mdl.train_test_split(df, (0.8, 0.2), key="k")
    a, b = train.count(), test.count()
    assert a + b == 2000 and train.join(test, "id").count() == 0
    assert 0.15 < b / 2000 < 0.25
    again = mdl.train_test_split(df.repartition(7), (0.8, 0.2), key="k")[1]
    assert test.exceptAll(again).count() == 0 and again.exceptAll(test).count() == 0
    r_train, r_test = mdl.train_test_split(df, (0.8, 0.2), seed=3)
    assert r_train.count() + r_test.count() == 2000


def test_event_time_and_stamps_do_not_depend_on_the_session_zone(spark):
    from matchlens.functions.events import stamp_time

    df = spark.createDataFrame([("2025-02-01T10:00:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(F.unix_micros(parse_event_time("t")).alias("us"),
                        stamp_time(parse_event_time("t")).alias("stamp")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["us"] == 1738404000000000
    assert row["stamp"] == "2025-02-01T10:00:00.000000"


def test_time_range_filter_with_open_bounds(spark):
    from matchlens.operators.filters import time_range_filter

    df = spark.createDataFrame([("2025-02-09T23:59:59",), ("2025-02-10T00:00:00",), (None,)], "t string")
    timed = df.withColumn("ts", parse_event_time("t"))
    assert time_range_filter(timed, "ts", start="2025-02-10T00:00:00").count() == 1
    assert time_range_filter(timed, "ts", end="2025-02-10T00:00:00").count() == 1
    assert time_range_filter(timed, "ts").count() == 2


def test_text_around_an_object_is_unparseable(spark):
    # Made-up messages: a whole event with something before or after it.
    event = json.dumps({name: 1 for name in FEATURES})
    texts = [event, f" {event}\n", event + " junk", event + event, event + "]", "[" + event + "]", event + ", 1", "junk" + event]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = [tuple(row) for row in parse_event_columns(df, "text").orderBy("n").select("reason", "corrupt").collect()]
    assert found == [(None, False)] * 2 + [("unparseable", True)] * 6


def test_archive_rows_come_from_every_column(spark):
    # Made-up archive: row 3 is known to a column that is otherwise ignored, and one entry is no column at all.
    body = json.dumps({"TagPlayer": {"1": "p", "10": "q"}, "Crown": {"10": 2.0, "2": None}, "Deck: Cards": {"3": "a;b"}, "rows": 4})
    df = spark.createDataFrame([(1, body), (2, None), (3, "[1"), (4, "{}")], "archive_id bigint, body string")
    rows = unpivot_archives(df, keep=("archive_id",)).orderBy("row_index").collect()
    assert [(r["archive_id"], r["row_index"], r["TagPlayer"], r["Crown"]) for r in rows] == [
        (1, 1, "p", None), (1, 2, None, None), (1, 3, None, None), (1, 10, "q", 2)]


def test_the_later_of_two_quick_saves_is_loaded(spark, scratch):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler

    for name in "abcdefghijkl":  # more than nine, so that numbers do not sort as text
        mdl.save_model(PipelineModel([VectorAssembler(inputCols=[name], outputCol="v")]), scratch + "/model")
    assert mdl.load_model(scratch + "/model", spark).stages[0].getInputCols() == ["l"]
