"""Plan shape: no Python in the hot path, pruned scans, map-side combining before shuffles."""

import os

import pytest

from matchlens.plans import archives, graph, store, training


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    training.batch_score_matches, training.player_label_profile, store.crown_interest_breakdown,
    store.interesting_match_highlights,
    archives.archive_rows, graph.node_text_top_terms,
])
def test_no_python_udfs(spark, data_dir, fn):
    plan = _plan(fn(spark, os.path.join(data_dir, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = store.hourly_interest_rate(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "DeckCards" not in plan
    assert "ReadSchema: struct<doc_id:string,batch_id:bigint,written_at:timestamp,timestamp:string,prediction:double>" in plan


def test_prefix_filter_reaches_the_scan(spark, data_dir):
    df = graph.node_text_top_terms(spark, os.path.join(data_dir, "sf0.001"))
    assert "PushedFilters: [IsNotNull(index_name), StringStartsWith(index_name,global_nodes)" in _plan(df)


def test_hot_key_aggregations_combine_map_side(spark, data_dir):
    plan = _plan(training.player_label_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan and "Exchange hashpartitioning(TagPlayer" in plan


def test_latest_document_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(store._current(spark, os.path.join(data_dir, "sf0.001")))
    partial = plan.index("WindowGroupLimit")
    assert "Partial" in plan and plan.rindex("Exchange") < plan.rindex("WindowGroupLimit")
    assert partial >= 0


def test_top_k_per_player_limits_before_the_shuffle(spark, data_dir):
    plan = _plan(archives.player_highlight_candidates(spark, os.path.join(data_dir, "sf0.001")))
    lines = [line.strip() for line in plan.splitlines()]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(TagPlayer" in line)
    assert any("WindowGroupLimit" in line for line in lines[exchange + 1:])


def test_top_terms_scan_their_table_once(spark, data_dir):
    for query in (graph.node_text_top_terms, graph.edge_text_top_terms):
        assert _plan(query(spark, os.path.join(data_dir, "sf0.001"))).count("PushedFilters") == 1
