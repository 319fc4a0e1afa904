"""Streaming jobs, run as replays of the landed topic.

Each function replays landed records through the same streaming queries a live
deployment runs (with ``availableNow`` instead of a 30-second trigger), waits
until the input is drained, and returns what the sinks stored. Run folders
come from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.operators import ranking, windows
from hitparade.operators.emission import board_per_count
from hitparade.plans.topic import WHOLE_TOPIC_TABLES, topic_records
from hitparade.schemas import CHART_COLUMNS, PLAY, RANKED_PEAK_COLUMNS
from hitparade.session import run_folder
from hitparade.sources.group import ConsumerGroup
from hitparade.sources.replay import land_in_order, read_in_order
from hitparade.sources.tables import read_archive, read_topic_records, table_path
from hitparade.sources.topic import DEFAULT_GROUP, decode_values, read_landed_stream
from hitparade.streaming import board as B
from hitparade.streaming import pipeline as S
from hitparade.streaming.jobs import run_live_board, start_peak_board_job, start_window_chart_job
from hitparade.streaming.metrics import BatchMetrics

_COUNT_OUT = ["window_start", "window_end", "song_id", "play_count"]

# The live subscription to landed files reads at most this many per micro-batch.
FILES_PER_BATCH = 64


def _layout(spark: SparkSession, job: str) -> S.StreamLayout:
    S.configure_streaming(spark)
    return S.StreamLayout(run_folder(spark, job))


def _land(spark: SparkSession, layout: S.StreamLayout, tables_dir: str, table: str = "play_messages") -> DataFrame:
    """Deal a landed table out in order of arrival and return the stream of all records dealt so far."""
    land_in_order(decode_values(read_topic_records(spark, table_path(tables_dir, table))), layout.arrived)
    return read_in_order(spark, layout.arrived)


def _replay_counts(spark: SparkSession, layout: S.StreamLayout, records: DataFrame, cfg: LeaderboardConfig, sink=None):
    """Count a replay's windows as they close, and store the metrics of every micro-batch."""
    metrics = BatchMetrics(spark)
    metrics.follow("window_counts", layout.metrics("window_counts"))
    query = S.start_counts(S.closed_window_counts(S.stream_plays(records), cfg), layout, cfg, available_now=True, sink=sink)
    S.await_all(query)
    metrics.wait_for(query)
    metrics.close()
    return query


def stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribe to the topic (here its landed records) and deliver every record once."""
    layout = _layout(spark, "stream_source")
    # A file stream takes a pattern, not the name of a single table.
    records = read_landed_stream(spark, f"{tables_dir}/{{play_messages}}.parquet", max_files_per_trigger=FILES_PER_BATCH)
    S.await_all(S.start_clean_topic(records, layout, available_now=True))
    return spark.read.parquet(layout.clean_topic).select("topic_partition", "record_offset", "record_time", "value")


def kafka_stream_source(spark: SparkSession, tables_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Deliver the topic to a consumer group in two runs, the second from the offsets that the first committed.

    The runs share no checkpoint, only the group. Here they read landed records;
    on Kafka, ``ConsumerGroup.starting_offsets`` gives a new query its start position.
    """
    root = run_folder(spark, "consumer_groups")
    consumers = ConsumerGroup(spark, root, group)
    for run, table in enumerate(WHOLE_TOPIC_TABLES, 1):
        layout = _layout(spark, "kafka_stream_source")
        records = _land(spark, layout, tables_dir, table)
        writer = records.writeStream.queryName(f"{group}-{run}").option("checkpointLocation", layout.checkpoint("delivery"))
        S.await_all(writer.foreachBatch(lambda batch, _, run=run: consumers.deliver(batch, run)).trigger(availableNow=True).start())
    return consumers.delivered().select("run", "topic_partition", "record_offset", "record_time", "value")


def watermarked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding hour counts on the stream, each closed window emitted once (10 s delay)."""
    layout = _layout(spark, "watermarked_counts")
    _replay_counts(spark, layout, _land(spark, layout, tables_dir), DEFAULT)
    return spark.read.parquet(f"{layout.output}/window_counts").select(*_COUNT_OUT)


def plays_per_closed_window(
    arrivals: DataFrame, counts: DataFrame, watermark: int | None, cfg: LeaderboardConfig = DEFAULT
) -> DataFrame:
    """Per closed window: plays counted by a stream (``counts``) and its other plays, dropped as late.

    ``arrivals`` holds the stream's plays per pane, so no play is read again.
    """
    panes = arrivals.groupBy("pane_start").agg(F.sum("play_count").alias("play_count"))
    plays = windows.sliding_windows(panes, cfg, "pane_start")
    both = plays.select("window_start", "window_end", F.col("play_count").alias("all_plays"), F.lit(0).alias("counted_plays")).union(
        counts.select("window_start", "window_end", F.lit(0), "play_count")
    )
    totals = both.groupBy("window_start", "window_end").agg(
        F.sum("counted_plays").alias("counted_plays"), (F.sum("all_plays") - F.sum("counted_plays")).alias("dropped_plays")
    )
    return totals.where(F.col("window_end") <= F.lit(watermark).cast("long"))


def late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per closed window: plays counted by the stream and plays dropped as late.

    Late rows per micro-batch, as the stream reports them, are stored with the run's metrics.
    """
    layout = _layout(spark, "late_plays")
    _replay_counts(spark, layout, _land(spark, layout, tables_dir), DEFAULT)
    emitted = spark.read.parquet(f"{layout.output}/window_counts")
    arrivals = spark.read.parquet(layout.arrivals("window_counts"))
    return plays_per_closed_window(arrivals, emitted, S.final_watermark_ms(spark, layout))


def stream_peak_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-100 peak board emitted as each window of the stream closes."""
    cfg = DEFAULT
    layout = _layout(spark, "stream_peak_board")
    sink = B.board_writer(layout.output, layout.board_state, cfg)
    _replay_counts(spark, layout, _land(spark, layout, tables_dir), cfg, sink=sink)
    return B.read_board_history(spark, layout.output)


def restart_from_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop after the first landed table, restart from the checkpoint on the resumed one.

    Run 2 reuses run 1's checkpoint: it skips the records it has read and keeps its
    open windows. The union of both runs' output is returned.
    """
    layout = _layout(spark, "restart_from_checkpoint")
    for table in WHOLE_TOPIC_TABLES:
        _replay_counts(spark, layout, _land(spark, layout, tables_dir, table), DEFAULT)
    return spark.read.parquet(f"{layout.output}/window_counts").select(*_COUNT_OUT)


def peak_board_stream_job(spark: SparkSession, tables_dir: str, console: bool = True) -> DataFrame:
    """The peak-board job end to end: topic, parse (quarantine), counts, peak board, text reports.

    Live, ``streaming.jobs.start_peak_board_job`` runs the same queries with a
    30-second trigger; here they replay the landed topic. Each report is
    printed on standard output (unless ``console`` is off), and the stored
    reports are returned.
    """
    layout = _layout(spark, "peak_board_stream_job")
    records = _land(spark, layout, tables_dir)
    queries = start_peak_board_job(spark, records, layout.root, dedupe=False, console=console, available_now=True)
    S.await_all(*queries)
    return B.read_reports(spark, layout.output)


def live_board_job(spark: SparkSession, tables_dir: str, console: bool = True) -> DataFrame:
    """The live leaderboard over two runs: per closed window, its counted and dropped plays and the board's report.

    The second run restarts from the first one's checkpoint, as
    ``python -m hitparade live`` does after a stop.
    """
    layout = _layout(spark, "live_board_job")
    for table in WHOLE_TOPIC_TABLES:
        run_live_board(spark, _land(spark, layout, tables_dir, table), layout.root, console=console, available_now=True)
    counts = spark.read.parquet(f"{layout.output}/counts")
    arrivals = spark.read.parquet(layout.arrivals("window_counts"))
    totals = plays_per_closed_window(arrivals, counts, S.final_watermark_ms(spark, layout))
    reports = B.read_reports(spark, layout.output).select("window_end", "report")
    return totals.join(reports, "window_end", "left").select("window_start", "window_end", "counted_plays", "dropped_plays", "report")


def window_chart_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The window-chart job: each closed window's top-100 chart, written once."""
    layout = _layout(spark, "window_chart_stream_job")
    records = _land(spark, layout, tables_dir)
    queries = start_window_chart_job(spark, records, layout.root, dedupe=False, available_now=True)
    S.await_all(*queries)
    return B.read_batches(spark, f"{layout.output}/charts", CHART_COLUMNS)


def backfill_then_stream(
    spark: SparkSession,
    archive: DataFrame,
    records: DataFrame,
    layout: S.StreamLayout,
    cfg: LeaderboardConfig = DEFAULT,
) -> DataFrame:
    """Seed the peak board from an archive backfill, continue it on the stream, return the final board.

    1. Backfill: the archive is counted in batch. Its watermark at hand-over is
       its latest play less the delay; windows ending by then are closed, and
       their peaks seed the board (version -1 of the board state).
    2. Hand-over: plays of the windows still open are written to a hand-over
       table that the stream reads first, so those windows count archive and
       stream plays together.
    3. Stream: the topic continues; emitted windows that were already closed at
       hand-over hold only late plays and are skipped.
    4. End of input: windows the stream still holds open are counted in batch
       and merged, so the final board covers every window.
    """
    size = cfg.size_ms
    last = archive.agg(F.max("timestamp").alias("last")).first()["last"]
    handover_mark = (last if last is not None else -(2**62)) - cfg.delay_ms

    counts = windows.latest_attributes(archive, cfg)
    closed = counts.where(F.col("window_end") <= F.lit(handover_mark))
    seed = ranking.top_k_peaks(ranking.peak_counts(closed), cfg.k).drop("rank")
    B.VersionedTable(spark, layout.board_state, B.PEAK_DDL).write(seed, -1)

    handover = f"{layout.root}/handover_plays"
    open_plays = archive.where(F.col("timestamp") > F.lit(handover_mark - size))
    open_plays.select(*[f.name for f in PLAY.fields], P.event_time(F.col("timestamp")).alias("event_time")).write.parquet(
        handover
    )

    plays_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PLAY.fields) + ", event_time timestamp"
    handed = spark.readStream.schema(plays_schema).parquet(handover)
    stream = handed.unionByName(S.stream_plays(records))

    def after_handover(batch: DataFrame) -> DataFrame:
        return batch.where(F.col("window_end") > F.lit(handover_mark))

    sink = B.board_writer(layout.output, layout.board_state, cfg, window_filter=after_handover)
    query = S.start_counts(S.closed_window_counts(stream, cfg), layout, cfg, available_now=True, sink=sink)
    S.await_all(query)

    watermark = S.final_watermark_ms(spark, layout, cfg)
    board = B.latest_board(spark, layout.board_state)
    everything = spark.read.parquet(handover).select(*[f.name for f in PLAY.fields]).unionByName(
        P.parse_plays(spark.read.parquet(layout.arrived), keep=()).select(*[f.name for f in PLAY.fields])
    )
    still_open = windows.latest_attributes(everything, cfg).where(
        F.col("window_end") > F.lit(max(handover_mark, watermark if watermark is not None else handover_mark))
    )
    merged = ranking.merge_peaks(board, ranking.peak_counts(still_open))
    return ranking.top_k_peaks(merged, cfg.k).select(*RANKED_PEAK_COLUMNS)


def backfill_then_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the board with the archive backfill, then continue it on the topic stream."""
    layout = _layout(spark, "backfill_then_stream")
    archive = read_archive(spark, table_path(tables_dir, "play_archive"))
    return backfill_then_stream(spark, archive, _land(spark, layout, tables_dir), layout)


def board_per_window_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-count emission: the whole board after each (window, song) count."""
    plays = P.parse_plays(topic_records(spark, tables_dir), keep=())
    counts = windows.latest_attributes(plays, DEFAULT)
    return board_per_count(counts, DEFAULT)
