"""Run one leaderboard job from the command line and store its result.

    python -m hitparade JOB TABLES_DIR OUTPUT [--master URL] [--conf key=value ...]

``JOB`` is a job name below; ``TABLES_DIR`` holds the Parquet tables; the
result is written to ``OUTPUT`` as Parquet (the folder must not exist yet).
State, checkpoints and intermediate tables go under ``spark.checkpoint.dir``.

    python -m hitparade live ROOT --brokers HOST:PORT [--topic NAME] [--group NAME] [--from latest|earliest|OFFSETS]

runs the live leaderboard until it is stopped: it prints each board as its window
closes and keeps boards, counts, quarantined records and metrics under ``ROOT``.
Started again with the same ``ROOT`` it carries on where it stopped. With
``--landed TABLE`` instead of ``--brokers`` it replays landed records and ends.
"""

from __future__ import annotations

import argparse
import sys

from hitparade.plans import charts, corrections, monitoring, outputs, refresh, streams, topic
from hitparade.session import build_session
from hitparade.sources.replay import land_in_order, read_in_order
from hitparade.sources.tables import read_topic_records
from hitparade.sources.topic import DEFAULT_GROUP, DEFAULT_TOPIC, decode_values, kafka_options, read_kafka_stream
from hitparade.streaming.jobs import run_live_board
from hitparade.streaming.pipeline import StreamLayout

JOBS = {
    "window-counts": charts.archive_window_counts,
    "window-chart": charts.archive_window_chart,
    "hour-chart": charts.archive_tumbling_hour_chart,
    "daily-chart": charts.archive_daily_chart,
    "listener-chart": charts.archive_listener_chart,
    "artist-chart": charts.archive_artist_chart,
    "approx-chart": charts.archive_approx_chart,
    "peak-counts": charts.archive_peak_counts,
    "peak-board": charts.archive_peak_top_k,
    "board-history": charts.archive_board_history,
    "artist-board": charts.archive_artist_board,
    "board-changes": outputs.board_changes,
    "seeded-board": charts.seeded_peak_top_k,
    "peak-state-upsert": outputs.peak_state_upsert_job,
    "chart-backfill": outputs.chart_backfill_job,
    "board-reports": outputs.render_board_reports,
    "chart-reports": outputs.render_chart_reports,
    "topic-plays": topic.topic_plays,
    "topic-quarantine": topic.quarantine_topic,
    "topic-window-counts": topic.topic_window_counts,
    "topic-backfill": topic.topic_backfill_job,
    "chart-audit": monitoring.chart_audit_job,
    "chart-refresh": refresh.chart_refresh_job,
    "late-corrections": corrections.late_correction_job,
    "stream-counts": streams.watermarked_counts,
    "stream-board": streams.stream_peak_board,
    "stream-reports": streams.peak_board_stream_job,
    "stream-charts": streams.window_chart_stream_job,
    "live-board": streams.live_board_job,
    "late-plays": streams.late_plays,
    "backfill-then-stream": streams.backfill_then_stream_job,
}


def live(argv: list[str]) -> None:
    """Run the live leaderboard on a Kafka topic, or over landed records."""
    parser = argparse.ArgumentParser(prog="hitparade live", description=live.__doc__)
    parser.add_argument("root", help="folder on shared storage for checkpoints and results")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--landed", help="a Parquet table of landed records to replay")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--group", default=DEFAULT_GROUP, help="consumer group, used as given")
    parser.add_argument("--from", dest="start", default="latest", help="where a first start begins")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, app_name=args.group, **dict(item.split("=", 1) for item in args.conf))
    if args.brokers:
        records = read_kafka_stream(spark, kafka_options(args.brokers, args.topic, args.group, args.start))
    else:
        arrived = StreamLayout(args.root).arrived
        land_in_order(decode_values(read_topic_records(spark, args.landed)), arrived)
        records = read_in_order(spark, arrived)
    run_live_board(spark, records, args.root, available_now=args.landed is not None)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["live"]:
        return live(argv[1:])
    parser = argparse.ArgumentParser(prog="hitparade", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, app_name=f"hitparade-{args.job}", **conf)
    JOBS[args.job](spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
