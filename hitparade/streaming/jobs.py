"""Starting the leaderboard as long-running streaming jobs.

``start_peak_board_job`` wires a stream of topic records (Kafka, or landed
files) to the peak board: optional record de-duplication, validation with an
error mode, watermarked window counts and the board writer. Live, it
micro-batches every checkpoint interval (30 s by default); with
``available_now`` it drains the input and stops, which is how backfills and
tests replay a landed topic through the very same queries.

A Kafka source already delivers each offset once per checkpointed query, so
``dedupe=False`` skips the clean-topic stage there; landed files, which can
hold copies of a record, keep it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.streaming import board as B
from hitparade.streaming import pipeline as S
from hitparade.streaming.metrics import BatchMetrics


def _plays_source(
    spark: SparkSession,
    records: DataFrame,
    layout: S.StreamLayout,
    cfg: LeaderboardConfig,
    available_now: bool,
    dedupe: bool,
) -> tuple[list[StreamingQuery], Callable[[], DataFrame]]:
    started: list[StreamingQuery] = []
    if dedupe:
        started.append(S.start_clean_topic(records, layout, cfg, available_now=available_now))
        if available_now:
            S.await_all(*started)

        def source() -> DataFrame:
            return S.read_clean_topic(spark, layout)

    else:

        def source() -> DataFrame:
            return records

    return started, source


def start_peak_board_job(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    cfg: LeaderboardConfig = DEFAULT,
    error_mode: str = "quarantine",
    dedupe: bool = True,
    render: bool = True,
    console: bool = False,
    available_now: bool = False,
    keep_counts: bool = False,
) -> list[StreamingQuery]:
    """Start the peak-board job under ``root``; returns its running queries.

    Outputs under ``root/output``: ``charts``, ``boards`` and (with ``render``)
    ``reports``, one ``batch=<id>`` folder per micro-batch; invalid records go
    to ``root/quarantine`` in quarantine mode. ``console`` also prints each
    report where the job was started. ``keep_counts`` stores the counts of
    all songs in closed windows under ``root/output/counts``.
    """
    S.configure_streaming(spark)
    layout = S.StreamLayout(root)
    started, source = _plays_source(spark, records, layout, cfg, available_now, dedupe)
    if error_mode == "quarantine":
        started.append(S.start_quarantine(source(), layout, cfg, available_now=available_now))
    counts = S.closed_window_counts(S.stream_plays(source(), error_mode), cfg)
    sink = B.board_writer(layout.output, layout.board_state, cfg, render=render, console=console, keep_counts=keep_counts)
    started.append(S.start_counts(counts, layout, cfg, available_now=available_now, sink=sink))
    return started


def start_window_chart_job(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    cfg: LeaderboardConfig = DEFAULT,
    error_mode: str = "quarantine",
    dedupe: bool = True,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the window-chart job: each closed window's top K, written once under ``root/output/charts``."""
    S.configure_streaming(spark)
    layout = S.StreamLayout(root)
    started, source = _plays_source(spark, records, layout, cfg, available_now, dedupe)
    if error_mode == "quarantine":
        started.append(S.start_quarantine(source(), layout, cfg, available_now=available_now))
    counts = S.closed_window_counts(S.stream_plays(source(), error_mode), cfg)
    sink = B.chart_writer(f"{layout.output}/charts", cfg)
    started.append(S.start_counts(counts, layout, cfg, available_now=available_now, sink=sink))
    return started


def run_live_board(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    cfg: LeaderboardConfig = DEFAULT,
    console: bool = True,
    available_now: bool = False,
) -> StreamingQuery:
    """Run the live leaderboard until it is stopped, or until ``available_now`` has drained the input.

    Prints each board as its window closes, quarantines invalid records, and stores
    the metrics of every micro-batch under ``root/metrics``, late plays included.
    Started again with the same ``root``, it carries on where it stopped: offsets,
    open windows and the board are kept there. ``records`` deliver every offset once.
    Returns the counting query, stopped.
    """
    layout, metrics = S.StreamLayout(root), BatchMetrics(spark)
    for name in ("quarantine", "window_counts"):
        metrics.follow(name, layout.metrics(name))
    queries = start_peak_board_job(
        spark, records, root, cfg, dedupe=False, console=console, available_now=available_now, keep_counts=True
    )
    try:
        if not available_now:
            # If one query fails, the other must not run on alone.
            spark.streams.awaitAnyTermination()
    finally:
        if not available_now:
            for query in queries:
                query.stop()
    S.await_all(*queries)
    for query in queries:
        metrics.wait_for(query)
    metrics.close()
    return queries[-1]
