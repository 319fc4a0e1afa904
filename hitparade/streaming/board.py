"""Micro-batch writers that advance charts and the peak board as windows close.

Each writer is a ``foreachBatch`` function. Within a micro-batch, every window
that closed is complete for all songs, so batch operators rank it. The board
is state between batches, kept as a versioned table of at most K rows:

* batch ``b`` reads the newest complete board with a version below ``b``, so a
  retried batch sees the same seed and writes the same result;
* it writes its outputs under ``batch=b`` with overwrite, so a retry replaces
  rather than duplicates them;
* it writes board version ``b`` last; that version becomes visible only once
  complete, and versions older than ``b``'s seed that this writer wrote in the
  same run are then removed.

K rows of state are enough: the K-th count on the board only ever rises, so a
song that falls off can come back only with a count above its forgotten peak.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import report
from hitparade.operators import ranking
from hitparade.schemas import CHART_COLUMNS, PEAK, PEAK_COLUMNS
from hitparade.sources.state_store import VersionedTable

PEAK_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PEAK.fields)


def chart_writer(out: str, cfg: LeaderboardConfig = DEFAULT) -> Callable[[DataFrame, int], None]:
    """Write each closed window's top-K chart under ``out/batch=<id>``."""

    def write(counts: DataFrame, batch_id: int) -> None:
        chart = ranking.window_top_k(counts, cfg)
        chart.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return write


def board_writer(
    out: str,
    state_root: str,
    cfg: LeaderboardConfig = DEFAULT,
    render: bool = False,
    console: bool = False,
    window_filter: Callable[[DataFrame], DataFrame] | None = None,
    keep_counts: bool = False,
) -> Callable[[DataFrame, int], None]:
    """Advance the peak board over each micro-batch's closed windows.

    Writes ``charts``, ``boards`` (one row per board window and rank) and, with
    ``render``, ``reports`` under ``out``; ``console`` also prints every report
    where the job was started.
    ``window_filter`` may adjust the closed counts first (for a handed-over
    backfill). ``keep_counts`` also stores the counts of all songs, charted or not,
    under ``counts``.
    """
    # Board versions this writer has written in this run, oldest first.
    written: list[int] = []

    def write(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        table = VersionedTable(spark, state_root, PEAK_DDL)
        closed = counts if window_filter is None else window_filter(counts)
        if keep_counts:
            closed.write.mode("overwrite").parquet(f"{out}/counts/batch={batch_id}")
            closed = spark.read.parquet(f"{out}/counts/batch={batch_id}")
        chart_path = f"{out}/charts/batch={batch_id}"
        ranking.window_top_k(closed, cfg).write.mode("overwrite").parquet(chart_path)
        # Read the chart back: later steps start from the written table, not the micro-batch lineage.
        chart = spark.read.parquet(chart_path)
        previous = table.latest(below=batch_id)
        seed = table.read(previous) if previous is not None else None
        if chart.isEmpty():
            return
        history = ranking.board_history(chart, cfg, seed=seed)
        history.write.mode("overwrite").parquet(f"{out}/boards/batch={batch_id}")
        if render:
            boards = spark.read.parquet(f"{out}/boards/batch={batch_id}")
            reports = report.render(report.nest(boards))
            reports.write.mode("overwrite").json(f"{out}/reports/batch={batch_id}")
            if console:
                stored = spark.read.json(f"{out}/reports/batch={batch_id}").orderBy("window_end")
                for row in stored.toLocalIterator():  # a few kilobytes for each window that has closed
                    print(row["report"], end="", flush=True)
        peaks = ranking.peak_counts(chart)
        merged = peaks if seed is None else ranking.merge_peaks(seed, peaks)
        board = ranking.top_k_peaks(merged, cfg.k).select(*PEAK_COLUMNS)
        table.write(board, batch_id)
        # Keep this batch's seed for a retry of this batch; older versions this
        # run wrote are no longer read, so the state folder stays small.
        if batch_id not in written:
            written.append(batch_id)
        for old in [v for v in written if previous is not None and v < previous]:
            table.remove(old)
            written.remove(old)

    return write


def read_batches(spark, path: str, columns: list[str] | None = None) -> DataFrame:
    """All micro-batch outputs under ``path`` (``batch=<id>`` folders) as one table."""
    df = spark.read.parquet(path)
    return df.select(*(columns or [c for c in df.columns if c != "batch"]))


def read_board_history(spark, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/boards", CHART_COLUMNS)


def read_reports(spark, out: str) -> DataFrame:
    return (
        spark.read.schema("window_start bigint, window_end bigint, report string")
        .json(f"{out}/reports")
        .select("window_start", "window_end", "report")
    )


def latest_board(spark, state_root: str) -> DataFrame | None:
    """The newest complete board, or None before the first batch."""
    table = VersionedTable(spark, state_root, PEAK_DDL)
    version = table.latest()
    return None if version is None else table.read(version)
