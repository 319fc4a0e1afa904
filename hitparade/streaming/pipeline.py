"""Structured Streaming form of the leaderboard.

The stream runs as two chained queries:

1. **clean topic**: records are de-duplicated by ``(topic_partition,
   record_offset)``, however late they come, and appended to a record table by
   the exactly-once file sink. Copies landed twice, and the tail a
   restarted consumer reads again, count once. (A Kafka source tracks offsets
   in its checkpoint and can feed step 2 directly.)
2. **window counts**: the clean records are parsed, given a watermark on
   event time (10 s by default) and counted per song in sliding windows (see
   ``closing``). A window is emitted once, when the watermark passes its end;
   later plays are late for it but still count in windows that are open.

Closed windows then reach batch operators: a window
closes for all songs in the same micro-batch, so its chart is complete, and the
peak board is advanced from the previous batch's board (see ``board``).

Every query checkpoints its offsets and state under the run folder, so a
restart resumes after the last processed record with its open windows intact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.schemas import TOPIC_RECORD
from hitparade.sources.state_store import VersionedTable
from hitparade.sources.topic import distinct_stream_records
from hitparade.streaming.closing import BATCH_FIGURES, ClosedWindowCounts, watermark

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_streaming(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so large window state spills to disk instead of the heap.

    Changelog checkpointing commits each micro-batch's state changes instead of
    uploading a snapshot every time, which shortens every trigger.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@dataclass(frozen=True)
class StreamLayout:
    """Folders of one streaming deployment, all under one shared root."""

    root: str

    @property
    def clean_topic(self) -> str:
        return f"{self.root}/clean_topic"

    @property
    def arrived(self) -> str:
        """Records of a replay, in order of arrival."""
        return f"{self.root}/arrived"

    def metrics(self, query: str) -> str:
        return f"{self.root}/metrics/{query}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def open_panes(self, query: str) -> str:
        """Partial counts of the windows that a counting query holds open."""
        return f"{self.root}/open_panes/{query}"

    def arrivals(self, query: str) -> str:
        """Plays per pane of every micro-batch of a counting query, late ones included."""
        return f"{self.root}/arrivals/{query}"

    @property
    def board_state(self) -> str:
        return f"{self.root}/board_state"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"


def trigger_options(cfg: LeaderboardConfig, available_now: bool) -> dict:
    """Run until the input is drained (a replay), or micro-batch every checkpoint interval."""
    if available_now:
        return {"availableNow": True}
    return {"processingTime": cfg.checkpoint_interval}


def start_clean_topic(
    records: DataFrame,
    layout: StreamLayout,
    cfg: LeaderboardConfig = DEFAULT,
    available_now: bool = False,
    name: str = "clean_topic",
) -> StreamingQuery:
    """Start query 1: distinct records appended to the clean record table."""
    distinct = distinct_stream_records(records)
    return (
        distinct.writeStream.queryName(name)
        .format("parquet")
        .option("path", layout.clean_topic)
        .option("checkpointLocation", layout.checkpoint(name))
        .outputMode("append")
        .trigger(**trigger_options(cfg, available_now))
        .start()
    )


def read_clean_topic(spark: SparkSession, layout: StreamLayout, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean record table as a stream, in the order its files were committed.

    Leave ``max_files_per_trigger`` unset for counting: each clean-topic batch
    is one file per hash partition, and a limit that splits a batch reorders
    its records, making on-time plays late. Without a limit every trigger reads
    whole committed batches.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(layout.clean_topic)


def start_quarantine(
    clean: DataFrame,
    layout: StreamLayout,
    cfg: LeaderboardConfig = DEFAULT,
    available_now: bool = False,
    name: str = "quarantine",
) -> StreamingQuery:
    """Side query: invalid records, with their reason, appended to the quarantine table."""
    return (
        P.invalid_records(clean)
        .writeStream.queryName(name)
        .format("parquet")
        .option("path", layout.quarantine)
        .option("checkpointLocation", layout.checkpoint(name))
        .outputMode("append")
        .trigger(**trigger_options(cfg, available_now))
        .start()
    )


def stream_plays(clean: DataFrame, error_mode: str = "quarantine") -> DataFrame:
    """Typed plays of the clean stream.

    ``fail`` stops the query at the first invalid record; ``drop`` and
    ``quarantine`` skip it (quarantine's side query stores it).
    """
    if error_mode == "fail":
        return P.fail_on_invalid(clean).select(*P.play_columns())
    if error_mode in ("drop", "quarantine"):
        return P.parse_plays(clean, keep=())
    raise ValueError(f"error mode must be one of {P.ERROR_MODES}, not {error_mode!r}")


def closed_window_counts(
    plays: DataFrame,
    cfg: LeaderboardConfig = DEFAULT,
    key: str = "song_id",
    labels: tuple[str, ...] = ("song_name", "artist"),
) -> ClosedWindowCounts:
    """Per (window, key) counts, emitted once per window when the watermark passes its end.

    Columns: ``window_start, window_end`` (epoch ms), ``key``, the labels of the
    window's latest counted play and ``play_count``. Plays are combined where they are
    read, and kept by pane only while a window that holds them is open.
    """
    return ClosedWindowCounts(plays.withWatermark("event_time", cfg.delay), cfg, key, labels)


def start_counts(
    counts: ClosedWindowCounts,
    layout: StreamLayout,
    cfg: LeaderboardConfig = DEFAULT,
    available_now: bool = False,
    name: str = "window_counts",
    sink=None,
) -> StreamingQuery:
    """Start query 2: closed window counts to a Parquet table, or to ``sink``, a function of (counts, batch id)."""

    def store(closed: DataFrame, batch_id: int) -> None:
        closed.write.mode("overwrite").parquet(f"{layout.output}/{name}/batch={batch_id}")

    return (
        counts.plays.writeStream.queryName(name)
        .option("checkpointLocation", layout.checkpoint(name))
        .trigger(**trigger_options(cfg, available_now))
        .foreachBatch(counts.writer(name, layout.open_panes(name), layout.arrivals(name), sink or store))
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for replay queries to drain their input; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        error = q.exception()
        if error is not None:
            raise error


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Plays that came late in a counting query's last run, once for each window they missed."""
    return sum(batch["dropped_by_watermark"] for batch in BATCH_FIGURES.get(query.name, {}).values())


def final_watermark_ms(
    spark: SparkSession, layout: StreamLayout, cfg: LeaderboardConfig = DEFAULT, name: str = "window_counts"
) -> int | None:
    """The event-time watermark after a counting query's last batch, in epoch ms."""
    table = VersionedTable(spark, layout.open_panes(name))
    last = table.latest()
    return None if last is None else watermark(table.read(last), cfg)
