"""Batch charts and boards over an archive of typed plays.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected. The archive is read with its
declared schema, and only the columns a result needs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.config import DAILY, DEFAULT, LISTENER_DAY, TUMBLING_HOUR, LeaderboardConfig
from hitparade.operators import ranking, windows
from hitparade.operators.approx import approx_window_top_k
from hitparade.session import run_folder
from hitparade.sources.tables import read_archive, read_peak_state, table_path


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_archive(spark, table_path(tables_dir, "play_archive"))


def archive_sliding_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archive play once per sliding hour window holding it (12 rows per play)."""
    plays = archive(spark, tables_dir).select("song_id", "timestamp")
    return windows.sliding_windows(plays, DEFAULT).select("song_id", "timestamp", "window_start", "window_end")


def archive_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (sliding hour window, song)."""
    return windows.window_counts(archive(spark, tables_dir), DEFAULT).select(
        "window_start", "window_end", "song_id", "play_count"
    )


def archive_latest_attributes(spark: SparkSession, tables_dir: str, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Window counts labelled with the name and artist of each window's latest play."""
    return windows.latest_attributes(archive(spark, tables_dir), cfg)


def archive_window_chart(spark: SparkSession, tables_dir: str, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """The K most played songs of each window, one row per (window, rank)."""
    return ranking.window_top_k(archive_latest_attributes(spark, tables_dir, cfg), cfg)


def archive_rank_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every song's position within each window's chart, none cut."""
    counts = archive_latest_attributes(spark, tables_dir)
    return ranking.all_positions(counts).select(
        "window_start", "window_end", "rank", "song_id", "song_name", "artist", "play_count"
    )


def archive_tumbling_hour_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 of each clock hour."""
    return archive_window_chart(spark, tables_dir, TUMBLING_HOUR)


def archive_daily_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 of each UTC day."""
    return archive_window_chart(spark, tables_dir, DAILY)


def archive_listener_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 listeners of each day-long window sliding by two hours."""
    plays = archive(spark, tables_dir).select("user_id", "timestamp").where(F.col("user_id").isNotNull())
    counts = windows.window_counts(plays, LISTENER_DAY, key="user_id")
    return ranking.top_k_per_window(counts, LISTENER_DAY.k, key="user_id").select(
        "window_start", "window_end", "rank", "user_id", "play_count"
    )


def archive_artist_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 100 artists of each sliding hour window."""
    plays = archive(spark, tables_dir).select("artist", "timestamp").where(F.col("artist").isNotNull())
    counts = windows.window_counts(plays, DEFAULT, key="artist")
    return ranking.top_k_per_window(counts, DEFAULT.k, key="artist").select(
        "window_start", "window_end", "rank", "artist", "play_count"
    )


def archive_pane_rollup(spark: SparkSession, tables_dir: str, pane_table: str | None = None) -> DataFrame:
    """Window counts and labels rolled up from per-five-minute partial counts.

    The partial counts are written as a table first (``pane_table``, which must
    not exist yet, or a fresh folder under the checkpoint root), so other windows or reruns can roll up
    from them without reading the archive again.
    """
    path = pane_table or run_folder(spark, "pane_counts")
    windows.pane_counts(archive(spark, tables_dir)).write.parquet(path)
    return windows.roll_up_panes(spark.read.parquet(path))


def archive_peak_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each song's highest single-window count and the first window reaching it."""
    return ranking.peak_counts(archive_latest_attributes(spark, tables_dir))


def archive_peak_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final leaderboard of the archive: the K highest single-window peaks."""
    return ranking.top_k_peaks(archive_peak_counts(spark, tables_dir), DEFAULT.k)


def archive_board_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running peak board after every window of the archive."""
    return ranking.board_history(archive_window_chart(spark, tables_dir), DEFAULT)


def archive_artist_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running peak board of artists: the 100 highest single-window counts so far, after every window."""
    none = F.lit(None).cast("string")
    chart = archive_artist_chart(spark, tables_dir).withColumnRenamed("artist", "song_id")
    boards = ranking.board_history(chart.withColumns({"song_name": none, "artist": none}), DEFAULT)
    return boards.select("window_start", "window_end", "rank", F.col("song_id").alias("artist"), "play_count")


def archive_approx_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-window top 100 with counts off by at most 0.5% of the window's plays."""
    plays = archive(spark, tables_dir).select("song_id", "timestamp")
    return approx_window_top_k(plays, DEFAULT, error=0.005)


def seeded_peak_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart the leaderboard from stored peaks: stored peaks merged with the archive's, top K."""
    stored = read_peak_state(spark, table_path(tables_dir, "peak_state"))
    merged = ranking.merge_peaks(stored, archive_peak_counts(spark, tables_dir))
    return ranking.top_k_peaks(merged, DEFAULT.k)
