"""Jobs whose results are estimates or model fits, checked by the laws they must obey."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens import model as mdl
from matchlens.plans import graph, store, training
from matchlens.schema import FEATURES, TOWER_FEATURES
from tests import oracle


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_players_within_five_percent(spark, root):
    got = {r["day"]: r["n_players"] for r in training.approx_distinct_players_by_day(spark, root).collect()}
    exact = oracle.duckdb_frame(root, (
        "SELECT CAST(try_strptime(BattleTime, '%Y%m%dT%H%M%S.%gZ') AS DATE) AS day, count(DISTINCT TagPlayer) AS n "
        "FROM labelled_battles WHERE try_strptime(BattleTime, '%Y%m%dT%H%M%S.%gZ') IS NOT NULL GROUP BY ALL"))
    want = {r.day.date() if hasattr(r.day, "date") else r.day: r.n for r in exact.itertuples()}
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, root):
    got = {(r["feature"], r["q"]): r["value"] for r in store.approx_tower_point_quantiles(spark, root).collect()}
    assert len(got) == 18
    for f in TOWER_FEATURES:
        frame = oracle.duckdb_frame(root, (
            f"WITH cur AS (SELECT * FROM index_writes QUALIFY row_number() OVER (PARTITION BY doc_id "
            f"ORDER BY batch_id DESC, written_at DESC) = 1) SELECT {f} AS v FROM cur WHERE {f} IS NOT NULL"))
        values = np.sort(frame["v"].to_numpy())
        n = len(values)
        for q in (0.5, 0.9, 0.99):
            v = got[(f, q)]
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert lo <= hi, (f, q, v)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1, (f, q, v, lo, hi, n)


def test_heavy_hitters_bounds(spark, root):
    got = {r["term"]: r["n_docs"] for r in graph.approx_node_term_heavy_hitters(spark, root).collect()}
    exact = oracle.duckdb_frame(root, (
        "SELECT text, count(*) AS n FROM graph_nodes WHERE starts_with(index_name, 'global_nodes') "
        "AND text IS NOT NULL GROUP BY text"))
    total = int(exact["n"].sum())
    counts = dict(zip(exact["text"], exact["n"]))
    for term, n in counts.items():
        if n >= 0.01 * total:
            assert term in got
        if n < 0.009 * total:
            assert term not in got
    for term, n in got.items():
        assert abs(n - counts[term]) <= 0.001 * total


def _standardized_training(spark, root):
    frame = mdl.labelled_frame(spark.read.parquet(os.path.join(root, "labelled_battles.parquet")))
    train = frame.where(F.col("usable") & ~F.col("is_test")).select(*FEATURES, "Cluster").toPandas()
    x = train[list(FEATURES)].to_numpy(dtype=float)
    y = 2 * train["Cluster"].to_numpy(dtype=float) - 1
    mean, std = x.mean(axis=0), x.std(axis=0, ddof=1)
    return (x - mean) / np.where(std == 0, 1, std), y


def _objective(z, y, w, b):
    return float(np.mean(np.maximum(0, 1 - y * (z @ w + b))) + 0.05 * np.dot(w, w))


def test_svm_objective_near_its_minimum(spark, root):
    rows = training.svm_coefficients(spark, root).orderBy("position").collect()
    assert [r["term"] for r in rows] == [*FEATURES, "intercept"]
    w = np.array([r["weight"] for r in rows[:8]])
    b = rows[8]["weight"]
    assert w[0] > 0 and w[4] > 0
    z, y = _standardized_training(spark, root)
    # A long subgradient descent on the same objective gives an upper bound on its minimum.
    best_w, best_b, best = w.copy(), b, _objective(z, y, w, b)
    cw, cb = w.copy(), b
    for step in range(1, 3001):
        margin = y * (z @ cw + cb)
        active = margin < 1
        gw = -(y[active][:, None] * z[active]).sum(axis=0) / len(y) + 0.1 * cw
        gb = -y[active].sum() / len(y)
        lr = 0.5 / np.sqrt(step)
        cw, cb = cw - lr * gw, cb - lr * gb
        value = _objective(z, y, cw, cb)
        if value < best:
            best, best_w, best_b = value, cw.copy(), cb
    assert _objective(z, y, w, b) <= 1.02 * best


def test_confusion_matrix_laws(spark, root):
    rows = {(r["label"], r["prediction"]): r["n_rows"] for r in training.holdout_confusion_matrix(spark, root).collect()}
    assert set(rows) == {(0, 0), (0, 1), (1, 0), (1, 1)}
    n_test = training.fixed_weight_accuracy(spark, root).first()["n_test"]
    assert sum(rows.values()) == n_test
    assert rows[(0, 0)] + rows[(1, 1)] >= 0.88 * n_test


def test_training_counts_accuracy_and_saved_model(spark, root, scratch):
    path = os.path.join(scratch, "model")
    row = training.train_interest_classifier(spark, root, model_path=path).first()
    total = spark.read.parquet(os.path.join(root, "labelled_battles.parquet")).count()
    assert row["n_train"] + row["n_test"] + row["n_skipped"] == total
    assert row["accuracy"] >= 0.88
    loaded = mdl.load_model(path)
    assert len(loaded.stages) == 3
    training.train_interest_classifier(spark, root, model_path=path)
    assert mdl.latest_version(spark, path) is not None


def test_save_load_round_trip_is_exact(spark, root):
    row = training.model_save_load_roundtrip(spark, root).first()
    assert row["n_rows"] > 0 and row["n_changed"] == 0 and row["max_margin_diff"] == 0.0


def test_assembling_in_error_mode_fails_on_dirty_rows(spark, root):
    with pytest.raises(Exception):
        training.assemble_feature_vectors(spark, root, handle_invalid="error").collect()


def test_a_failed_fit_keeps_the_stored_model(spark, root, scratch):
    path = os.path.join(scratch, "model")
    raw = spark.read.parquet(os.path.join(root, "labelled_battles.parquet"))
    mdl.train_classifier(raw, max_iter=10, model_path=path)
    kept = mdl.latest_version(spark, path)
    unusable = raw.withColumn("Cluster", F.lit("n/a"))  # no row has a usable label
    with pytest.raises(Exception):
        mdl.train_classifier(unusable, max_iter=10, model_path=path)
    assert mdl.latest_version(spark, path) == kept


def test_an_unfinished_model_version_is_not_loaded(spark, root, scratch):
    path = os.path.join(scratch, "model")
    raw = spark.read.parquet(os.path.join(root, "labelled_battles.parquet"))
    mdl.train_classifier(raw, max_iter=10, model_path=path)
    kept = mdl.latest_version(spark, path)
    # A save that stopped part-way: a newer version folder without its marker.
    spark.createDataFrame([("x",)], "v string").write.text(os.path.join(path, "version=99999999T000000-unfinished"))
    assert mdl.latest_version(spark, path) == kept
    assert len(mdl.load_model(path).stages) == 3


def test_validation_counts_add_up_to_the_rows(spark, root):
    total = spark.read.parquet(os.path.join(root, "labelled_battles.parquet")).count()
    for r in training.labelled_rows_validation(spark, root).collect():
        assert r["n_missing"] + r["n_invalid"] + r["n_valid"] == total, r["column_name"]


def test_top_terms_add_up_to_the_non_null_texts(spark, root):
    nodes = spark.read.parquet(os.path.join(root, "graph_nodes.parquet"))
    texts = nodes.where(F.col("index_name").startswith("global_nodes") & F.col("text").isNotNull()).count()
    rows = graph.node_text_top_terms(spark, root).collect()
    assert sum(r["n_docs"] for r in rows) == texts
    assert sum(1 for r in rows if not r["is_other"]) == 3


def test_bucket_counts_sum_to_the_counted_documents(spark, root):
    cur = store.current_documents(spark.read.parquet(os.path.join(root, "index_writes.parquet"))).persist()
    levels = store.crown_interest_breakdown(spark, root).collect()
    assert sum(r["n_matches"] for r in levels if r["level"] == 1) == cur.where("prediction IS NOT NULL").count()
    both = cur.where("prediction IS NOT NULL AND Crown IS NOT NULL AND CrownOpponent IS NOT NULL").count()
    assert sum(r["n_matches"] for r in levels if r["level"] == 3) == both
    hist = store.tower_points_histograms(spark, root).collect()
    for f in TOWER_FEATURES:
        assert sum(r["n_docs"] for r in hist if r["feature"] == f) == cur.where(F.col(f).isNotNull()).count()
    cur.unpersist()
