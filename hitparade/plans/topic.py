"""Batch jobs over the landed play topic.

The topic is replayed from its landed records: ``play_messages`` and, after a
consumer restart, ``resumed_messages``. Together they hold each record at
least once; records are de-duplicated by ``(topic_partition, record_offset)``
before anything is parsed or counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.operators import ranking, windows
from hitparade.schemas import CHART_COLUMNS
from hitparade.session import run_folder
from hitparade.sources.tables import read_topic_records, table_path
from hitparade.sources.topic import decode_values, distinct_records

TOPIC_TABLES = ("play_messages",)
WHOLE_TOPIC_TABLES = ("play_messages", "resumed_messages")


def topic_records(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = TOPIC_TABLES) -> DataFrame:
    """Distinct records of the landed topic tables, as one topic."""
    paths = [table_path(tables_dir, t) for t in tables]
    return distinct_records(decode_values(read_topic_records(spark, *paths)))


def parsed_records(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> DataFrame:
    """Plays of the topic's distinct records.

    Payloads are parsed where they are read, and copies of a record removed after
    that, so only the fields that a job uses are shuffled.
    """
    records = decode_values(read_topic_records(spark, *[table_path(tables_dir, t) for t in tables]))
    return distinct_records(P.parse_plays(records))


def topic_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload as text; producer retries at new offsets stay separate."""
    return topic_records(spark, tables_dir).select("value")


def topic_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed plays of the topic, one per valid record, with event time."""
    return parsed_records(spark, tables_dir, TOPIC_TABLES)


def topic_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play's coerced payload timestamp and its UTC instant; broker time plays no part."""
    return topic_plays(spark, tables_dir).select("topic_partition", "record_offset", "timestamp", "event_time")


def quarantine_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run validation in quarantine mode and return the quarantined records, read back.

    Valid plays would continue unchanged; here the side table is the result.
    """
    side = run_folder(spark, "quarantine")
    P.apply_error_mode(topic_records(spark, tables_dir), "quarantine", quarantine_path=side)
    return spark.read.parquet(side).select("topic_partition", "record_offset", "record_time", "value", "reason")


def whole_topic_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays of every distinct record of both landed tables; invalid records skipped."""
    return parsed_records(spark, tables_dir, WHOLE_TOPIC_TABLES)


def topic_window_counts(spark: SparkSession, tables_dir: str, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Batch window counts over the whole topic; nothing is late in batch."""
    plays = whole_topic_plays(spark, tables_dir)
    return windows.latest_attributes(plays, cfg)


def topic_backfill(
    spark: SparkSession,
    records: DataFrame,
    out: str,
    cfg: LeaderboardConfig = DEFAULT,
) -> dict[str, str]:
    """Replay a topic in batch: quarantine bad records, rebuild the board history.

    Writes under ``out``, which must not exist yet: ``classified`` (every
    record once, with its reason and parsed fields), ``quarantine`` (invalid records with reason),
    ``board_history`` (one row per board window and rank) and ``final_board``
    (the last board, as the peak top K). Returns the table paths.
    """
    paths = {name: f"{out}/{name}" for name in ("classified", "quarantine", "board_history", "final_board")}
    # Classify every record once and store the result, so the topic is scanned
    # and de-duplicated once for both the quarantine table and the plays.
    classified = P.classify(records).select(
        "topic_partition",
        "record_offset",
        "record_time",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        "reason",
        *P.play_columns(),
    )
    classified.write.parquet(paths["classified"])
    stored = spark.read.parquet(paths["classified"])
    stored.where(F.col("reason").isNotNull()).select(
        "topic_partition", "record_offset", "record_time", "value", "reason"
    ).write.parquet(paths["quarantine"])
    plays = stored.where(F.col("reason").isNull())
    counts = windows.latest_attributes(plays, cfg)
    chart = ranking.window_top_k(counts, cfg)
    history = ranking.board_history(chart, cfg)
    history.write.parquet(paths["board_history"])
    # The final board is the top K of peaks among chart entries: a song's first
    # peak window always has the song in its own top K.
    ranking.top_k_peaks(ranking.peak_counts(chart), cfg.k).write.parquet(paths["final_board"])
    return paths


def topic_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole topic in batch and return the rebuilt board history."""
    records = topic_records(spark, tables_dir, WHOLE_TOPIC_TABLES)
    paths = topic_backfill(spark, records, run_folder(spark, "topic_backfill"))
    return spark.read.parquet(paths["board_history"]).select(*CHART_COLUMNS)


def topic_final_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final peak board of the whole topic, without lateness losses."""
    counts = topic_window_counts(spark, tables_dir)
    return ranking.peak_top_k(counts)
