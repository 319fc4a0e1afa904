"""The state of the play topic and the history of its charts, rebuilt in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitparade.config import DAILY, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.operators import ranking, windows
from hitparade.plans import charts, topic
from hitparade.session import materialize, run_folder
from hitparade.sources import sinks

METRICS_INTERVAL_MS = 300_000
# Offsets that one task numbers together.
OFFSET_BLOCK = 1 << 16


def skipped_offsets(records: DataFrame) -> DataFrame:
    """``records`` with ``skipped``: the offsets between each record and the one before it in its partition.

    Records are compared inside blocks of offsets; only a block's first record
    looks back, at the block before it, so no task holds a whole partition.
    """
    blocked = records.withColumn("_block", F.floor(F.col("record_offset") / OFFSET_BLOCK))
    ends = blocked.groupBy("topic_partition", "_block").agg(F.max("record_offset").alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("topic_partition").orderBy("_block"))
    ends = ends.select("topic_partition", "_block", before.alias("_earlier"))
    inside = F.lag("record_offset").over(Window.partitionBy("topic_partition", "_block").orderBy("record_offset"))
    previous = F.coalesce("_inside", "_earlier")
    return (
        blocked.withColumn("_inside", inside)
        .join(ends, ["topic_partition", "_block"])
        .withColumn("skipped", F.coalesce(F.col("record_offset") - previous - 1, F.lit(0)))
        .drop("_block", "_inside", "_earlier")
    )


def topic_metrics(records: DataFrame, interval_ms: int = METRICS_INTERVAL_MS) -> DataFrame:
    """Throughput, invalid messages, skipped offsets and latency per partition and interval of broker time.

    ``records`` are distinct. A play's latency is its broker time less its own
    time, in milliseconds; the percentiles are latencies that occur, null where an
    interval has no play.
    """
    arrived = F.unix_millis("record_time")
    is_play = F.col("reason").isNull()
    sent = P.coerce_millis(F.col("_payload.timestamp"))
    narrow = P.classify(records).select(
        "topic_partition",
        "record_offset",
        windows.pane_start(arrived, interval_ms).alias("interval_start"),
        is_play.alias("is_play"),
        F.when(is_play, F.try_subtract(arrived, sent)).alias("latency"),
    )
    # Stored, so that payloads are parsed once for both the counts and the offsets' blocks.
    counted = skipped_offsets(materialize(narrow, "topic_metrics"))
    percentile = lambda share: F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY latency)").cast("bigint")
    return counted.groupBy("topic_partition", "interval_start").agg(
        F.count("*").alias("records"),
        F.count_if("is_play").alias("plays"),
        F.count_if(~F.col("is_play")).alias("invalid"),
        F.sum("skipped").alias("missing_offsets"),
        percentile(0.5).alias("latency_p50"),
        percentile(0.99).alias("latency_p99"),
    )


def topic_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the whole landed topic, every five minutes."""
    return topic_metrics(topic.topic_records(spark, tables_dir, topic.WHOLE_TOPIC_TABLES))


def with_chart_runs(chart: DataFrame) -> DataFrame:
    """A chart of adjoining windows with each song's ``previous_rank``, ``best_rank`` and ``days_running``.

    A run is an unbroken row of windows in which the song is charted; the best
    rank is that of the run so far.
    """
    song = Window.partitionBy("song_id").orderBy("window_start")
    run = Window.partitionBy("song_id", "_run").orderBy("window_start")
    adjoins = F.coalesce(F.lag("window_end").over(song) == F.col("window_start"), F.lit(False))
    rows = chart.withColumn("_adjoins", adjoins).withColumn("previous_rank", F.when(F.col("_adjoins"), F.lag("rank").over(song)))
    rows = rows.withColumn("_run", F.count_if(~F.col("_adjoins")).over(song))
    rows = rows.withColumn("best_rank", F.min("rank").over(run)).withColumn("days_running", F.row_number().over(run).cast("bigint"))
    return rows.drop("_adjoins", "_run")


def play_history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """All plays of the archive and of the whole topic."""
    return charts.archive(spark, tables_dir).select(*columns).union(topic.whole_topic_plays(spark, tables_dir).select(*columns))


def chart_audit(plays: DataFrame, cfg: LeaderboardConfig = DAILY) -> DataFrame:
    """Each window's chart with the listeners behind every song, to find entries inflated by a few of them.

    ``listeners`` counts distinct listeners, ``top_listener_plays`` is the most plays
    by one of them, and ``listener_rank`` the song's rank among all songs of the window
    if every listener counted once. Plays without a listener count as plays only. A
    song's plays are counted by listener first, so no task meets all plays of a hit.
    """
    heard = windows.sliding_windows(plays.select("song_id", "user_id", "timestamp"), cfg)
    heard = heard.groupBy("window_start", "window_end", "song_id", "user_id").agg(F.count("*").alias("n"))
    known = F.col("user_id").isNotNull()
    songs = heard.groupBy("window_start", "window_end", "song_id").agg(
        F.sum("n").alias("play_count"),
        F.count_if(known).alias("listeners"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("top_listener_plays"),
    )
    songs = materialize(songs, "song_listeners")
    by_listeners = ranking.all_positions(songs.select("window_end", "song_id", F.col("listeners").alias("play_count")))
    by_listeners = by_listeners.select("window_end", "song_id", F.col("rank").alias("listener_rank"))
    return ranking.top_k_per_window(songs, cfg.k).join(by_listeners, ["window_end", "song_id"]).select(
        "window_start", "window_end", "rank", "song_id", "play_count", "listeners", "top_listener_plays", "listener_rank"
    )


def chart_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the audit of every daily chart over archive and topic; return the stored table."""
    audit = chart_audit(play_history(spark, tables_dir, "song_id", "user_id", "timestamp"))
    path = run_folder(spark, "chart_audit")
    sinks.write_chart_table(audit, path)
    return spark.read.parquet(path).select(audit.columns)


def chart_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily top 100 over archive and topic, with each song's run in the chart; return the stored table."""
    plays = play_history(spark, tables_dir, "song_id", "timestamp", "song_name", "artist")
    history = with_chart_runs(ranking.window_top_k(windows.latest_attributes(plays, DAILY), DAILY))
    path = run_folder(spark, "chart_history")
    sinks.write_chart_table(history, path)
    return spark.read.parquet(path).select(history.columns)
