"""Command line: run a job over a tables folder, train from a CSV, or run the scoring stream.

    python -m matchlens run crown_interest_breakdown /data/tables --output /data/out/crowns
    python -m matchlens train /data/labelled.csv /models/interest
    python -m matchlens score-feed --model /models/interest --store /data/store \\
        --quarantine /data/quarantine --checkpoint /chk/score-feed --kafka host:9092 --topic matchevents
    python -m matchlens score-lines --landing /data/landing --model /models/interest --store /data/store \\
        --quarantine /data/quarantine --checkpoint /chk/score-lines
    python -m matchlens publish --landing /data/landing --topic-folder /data/topic --checkpoint /checkpoints/publish
    python -m matchlens panel crown_interest_breakdown --store /data/store
    python -m matchlens compact --store /data/store
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlens.plans import archives, feed, graph, monitoring, store, streams, training

Job = Callable[[SparkSession, str], DataFrame]

# Every job that runs over a folder of input tables, by name.
JOBS: dict[str, Job] = {
    "cast_training_rows": training.cast_training_rows,
    "labelled_rows_validation": training.labelled_rows_validation,
    "holdout_split_assignment": training.holdout_split_assignment,
    "feature_standardization_stats": training.feature_standardization_stats,
    "standardized_training_features": training.standardized_training_features,
    "assemble_feature_vectors": training.assemble_feature_vectors,
    "batch_score_matches": training.batch_score_matches,
    "fixed_weight_accuracy": training.fixed_weight_accuracy,
    "train_interest_classifier": training.train_interest_classifier,
    "svm_coefficients": training.svm_coefficients,
    "holdout_confusion_matrix": training.holdout_confusion_matrix,
    "model_save_load_roundtrip": training.model_save_load_roundtrip,
    "duplicate_battles_report": training.duplicate_battles_report,
    "player_label_profile": training.player_label_profile,
    "approx_distinct_players_by_day": training.approx_distinct_players_by_day,
    "archive_rows": archives.archive_rows,
    "archive_quality_report": archives.archive_quality_report,
    "score_archive_matches": archives.score_archive_matches,
    "player_interest_rates": archives.player_interest_rates,
    "player_highlight_candidates": archives.player_highlight_candidates,
    "decode_feed_events": feed.decode_feed_events,
    "quarantine_invalid_feed_events": feed.quarantine_invalid_feed_events,
    "feed_partition_lag": feed.feed_partition_lag,
    "reference_document_ids": feed.reference_document_ids,
    "feed_event_lag_histogram": feed.feed_event_lag_histogram,
    "scored_match_count": store.scored_match_count,
    "crown_interest_breakdown": store.crown_interest_breakdown,
    "king_tower_damage_breakdown": store.king_tower_damage_breakdown,
    "tower_points_histograms": store.tower_points_histograms,
    "prediction_last_by_time": store.prediction_last_by_time,
    "time_range_match_counts": store.time_range_match_counts,
    "scored_matches_per_interval": store.scored_matches_per_interval,
    "hourly_interest_rate": store.hourly_interest_rate,
    "interesting_match_highlights": store.interesting_match_highlights,
    "rescore_store_disagreements": store.rescore_store_disagreements,
    "store_rewrite_audit": store.store_rewrite_audit,
    "store_write_latency": store.store_write_latency,
    "approx_tower_point_quantiles": store.approx_tower_point_quantiles,
    "interest_by_crown_difference": store.interest_by_crown_difference,
    "highlight_threshold_curve": monitoring.highlight_threshold_curve,
    "training_live_drift": monitoring.training_live_drift,
    "trace_highlights_to_battles": monitoring.trace_highlights_to_battles,
    "node_text_top_terms": graph.node_text_top_terms,
    "edge_text_top_terms": graph.edge_text_top_terms,
    "node_text_top_terms_by_time": graph.node_text_top_terms_by_time,
    "edge_text_top_terms_by_time": graph.edge_text_top_terms_by_time,
    "node_rho_moving_average": graph.node_rho_moving_average,
    "node_wid_moving_average": graph.node_wid_moving_average,
    "edge_dst_pos_average": graph.edge_dst_pos_average,
    "edge_src_pos_average": graph.edge_src_pos_average,
    "cluster_prediction_last_by_time": graph.cluster_prediction_last_by_time,
    "approx_node_term_heavy_hitters": graph.approx_node_term_heavy_hitters,
    "score_feed_to_store": streams.score_feed_to_store,
    "score_landed_lines": streams.score_landed_lines,
    "land_poll_records_to_feed": streams.land_poll_records_to_feed,
    "landing_to_live_dashboard": streams.landing_to_live_dashboard,
    "replay_archives_to_feed": streams.replay_archives_to_feed,
    "dedup_feed_messages": streams.dedup_feed_messages,
    "current_scored_documents": streams.current_scored_documents,
    "compact_scored_documents": streams.compact_scored_documents,
    "stream_prediction_totals": streams.stream_prediction_totals,
    "stream_interest_counts_by_window": streams.stream_interest_counts_by_window,
    "archive_to_dashboard_end_to_end": streams.archive_to_dashboard_end_to_end,
}


def _session(master: str | None) -> SparkSession:
    from matchlens.session import build_session

    if master:
        return build_session(master)
    return SparkSession.builder.getOrCreate()


def _run(args: argparse.Namespace) -> None:
    spark = _session(args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _train(args: argparse.Namespace) -> None:
    from matchlens import model as mdl
    from matchlens.sources.training import csv_scan

    spark = _session(args.master)
    raw = csv_scan(spark, args.data) if args.data.endswith(".csv") else spark.read.parquet(args.data)
    result = mdl.train_classifier(raw, max_iter=args.max_iter, reg_param=args.reg_param, model_path=args.model)
    print(f"n_train={result.n_train} n_test={result.n_test} n_skipped={result.n_skipped} "
          f"accuracy={result.accuracy}")


def _score_feed(args: argparse.Namespace) -> None:
    from matchlens.sources.feed import kafka_source, topic_folder_source
    from matchlens.sources.store import DocumentStore
    from matchlens.streaming import jobs

    spark = _session(args.master)
    if args.kafka:
        source = kafka_source(spark, args.kafka, args.topic, args.per_batch)
    else:
        source = topic_folder_source(spark, args.topic_folder, args.per_batch)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    query = jobs.score_feed_to_store(spark, source, args.model, DocumentStore(args.store),
                                     DocumentStore(args.quarantine), args.checkpoint, trigger, args.on_invalid,
                                     args.compact_every)
    query.awaitTermination()


def _score_lines(args: argparse.Namespace) -> None:
    from matchlens.sources.landing import read_landing_folder
    from matchlens.sources.store import DocumentStore
    from matchlens.streaming import jobs

    spark = _session(args.master)
    lines = read_landing_folder(spark, args.landing, stream=True)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    query = jobs.score_text_stream(spark, lines, "line", ["file_name", "line_no"], ":", args.model,
                                   DocumentStore(args.store), DocumentStore(args.quarantine), args.checkpoint,
                                   trigger, args.on_invalid, args.compact_every)
    query.awaitTermination()


def _publish(args: argparse.Namespace) -> None:
    from matchlens.sources.feed import TopicFolder, kafka_sink
    from matchlens.sources.landing import read_landing_folder
    from matchlens.streaming import jobs

    spark = _session(args.master)
    topic = TopicFolder(args.topic_folder, args.topic)
    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
    query = jobs.land_poll_records_to_feed(read_landing_folder(spark, args.landing), topic, args.checkpoint, trigger)
    if args.kafka:
        kafka_sink(topic.stream(spark), args.kafka, args.topic, f"{args.checkpoint}-kafka")
        spark.streams.awaitAnyTermination()
    query.awaitTermination()


def _panel(args: argparse.Namespace) -> None:
    from matchlens.schema import DOCUMENT_SCHEMA
    from matchlens.session import ensure_utc
    from matchlens.sources.store import DocumentStore

    spark = _session(args.master)
    ensure_utc(spark)
    result = store.PANELS[args.panel](DocumentStore(args.store, schema=DOCUMENT_SCHEMA).current(spark))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _compact(args: argparse.Namespace) -> None:
    from matchlens.sources.store import DocumentStore

    spark = _session(args.master)
    upto = DocumentStore(args.store, key=args.key).compact(spark, args.upto)
    print(f"compacted up to batch {upto}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", help="Spark master for a new local session (default: the ambient session)")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("--output", help="write the result as Parquet here (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    run.set_defaults(func=_run)

    train = sub.add_parser("train", help="fit the classifier on labelled rows (CSV with header, or Parquet)")
    train.add_argument("data")
    train.add_argument("model", help="folder to store the fitted pipeline in (a new version is added)")
    train.add_argument("--max-iter", type=int, default=100)
    train.add_argument("--reg-param", type=float, default=0.1)
    train.set_defaults(func=_train)

    score = sub.add_parser("score-feed", help="score the match topic into the document store")
    score.add_argument("--model", required=True)
    score.add_argument("--store", required=True)
    score.add_argument("--quarantine", required=True)
    score.add_argument("--checkpoint", required=True)
    source = score.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers")
    source.add_argument("--topic-folder", help="folder of envelope records instead of a broker")
    score.add_argument("--topic", default="matchevents")
    score.add_argument("--per-batch", type=int, help="most messages (or files of a topic folder) in one batch")
    score.add_argument("--trigger-seconds", type=int, default=5)
    score.add_argument("--once", action="store_true", help="process what is available and stop")
    score.add_argument("--on-invalid", choices=["quarantine", "error"], default="quarantine")
    score.add_argument("--compact-every", type=int, help="fold the store into a snapshot every N batches")
    score.set_defaults(func=_score_feed)

    lines = sub.add_parser("score-lines", help="score the poller's landing folder into the document store")
    lines.add_argument("--landing", required=True, help="landing folder of JSON-lines files")
    for name in ("--model", "--store", "--quarantine", "--checkpoint"):
        lines.add_argument(name, required=True)
    lines.add_argument("--trigger-seconds", type=int, default=5)
    lines.add_argument("--once", action="store_true", help="process what is available and stop")
    lines.add_argument("--on-invalid", choices=["quarantine", "error"], default="quarantine")
    lines.add_argument("--compact-every", type=int, help="fold the store into a snapshot every N batches")
    lines.set_defaults(func=_score_lines)

    publish = sub.add_parser("publish", help="publish landed lines to the match topic until stopped")
    publish.add_argument("--landing", required=True, help="landing folder of JSON-lines files")
    publish.add_argument("--topic-folder", required=True, help="folder that keeps the messages, each once")
    publish.add_argument("--checkpoint", required=True)
    publish.add_argument("--kafka", help="bootstrap servers of a broker to pass the messages on to")
    publish.add_argument("--topic", default="matchevents")
    publish.add_argument("--trigger-seconds", type=int, default=5)
    publish.add_argument("--once", action="store_true", help="publish what is available and stop")
    publish.set_defaults(func=_publish)

    panel = sub.add_parser("panel", help="answer a dashboard panel from the document store")
    panel.add_argument("panel", choices=sorted(store.PANELS))
    panel.add_argument("--store", required=True)
    panel.add_argument("--output", help="write the result as Parquet here (must not exist)")
    panel.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    panel.set_defaults(func=_panel)

    compact = sub.add_parser("compact", help="fold a document store's write log into a snapshot")
    compact.add_argument("--store", required=True)
    compact.add_argument("--key", default="doc_id", help="document key column")
    compact.add_argument("--upto", type=int, help="last batch to fold (default: the latest)")
    compact.set_defaults(func=_compact)

    args = parser.parse_args(argv)
    args.func(args)


if __name__ == "__main__":
    main(sys.argv[1:])
