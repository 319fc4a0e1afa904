"""Window counts on a stream: each play is kept once, by pane, until all its windows have closed.

A play lies in twelve sliding windows, and a streaming aggregation keeps a state row
for each of them. Here a micro-batch adds its partial counts per (pane, key) to those
of panes that are still open, and the windows that the watermark passes are rolled up
from them. A late play is missing only from the windows that had closed before.

The open panes are a versioned table, one version a micro-batch:

* batch ``b`` starts from the newest complete version below ``b`` and writes version
  ``b`` once, so a batch that is run again sees the same panes and gives the same counts;
* the latest play's pane is always open, so the watermark can be read from the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.operators import windows
from hitparade.sources.state_store import VersionedTable


# Figures of each counting query's last micro-batches, by its name: the late plays, once
# for each window they missed, and the partial counts kept. Spark reports neither.
BATCH_FIGURES: dict[str, dict[int, dict[str, int]]] = {}
FIGURES_KEPT = 1000


@dataclass(frozen=True)
class ClosedWindowCounts:
    """Counts of a stream of plays per (window, key), handed on once per window, when it closes."""

    plays: DataFrame
    cfg: LeaderboardConfig = DEFAULT
    key: str = "song_id"
    labels: tuple[str, ...] = ("song_name", "artist")

    def writer(
        self, name: str, state_root: str, arrivals: str, sink: Callable[[DataFrame, int], None]
    ) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` function that adds a micro-batch and gives ``sink`` the windows it closes.

        ``arrivals`` gets the number of plays per pane in each micro-batch, late ones included.
        """
        cfg, labels = self.cfg.panes, self.labels or (self.key,)
        figures = BATCH_FIGURES[name] = {}
        # The watermark after each version written in this run, oldest first.
        marks: dict[int, int | None] = {}

        def write(plays: DataFrame, batch_id: int) -> None:
            table = VersionedTable(plays.sparkSession, state_root)
            previous = table.latest(below=batch_id)
            before = None
            if previous is not None:
                before = marks[previous] if previous in marks else watermark(table.read(previous), self.cfg)
            # An event time too far ahead for a timestamp closes no window, and its own never close.
            fresh = windows.spelled_counts(plays.where("event_time is not null or timestamp < 0"), self.key, labels, cfg)
            counted = fresh.where("pane_start is not null").withColumn("arrived_in", F.lit(batch_id))
            if before is not None:
                counted = counted.unionByName(table.read(previous).where(F.col("pane_start") > F.lit(before - cfg.size_ms)))
            table.write(counted, batch_id)
            panes = table.read(batch_id)
            marks[batch_id] = after = watermark(panes, self.cfg)
            arrived = panes.where(F.col("arrived_in") == batch_id).groupBy("pane_start").agg(
                F.sum("play_count").alias("play_count"), F.sum(F.col("play_count") * self._closed_windows(before)).alias("late")
            )
            arrived.write.mode("overwrite").parquet(f"{arrivals}/batch={batch_id}")
            late = plays.sparkSession.read.parquet(f"{arrivals}/batch={batch_id}").agg(F.sum("late")).first()[0]
            figures[batch_id] = {"dropped_by_watermark": late or 0, "state_rows": panes.count()}
            figures.pop(batch_id - FIGURES_KEPT, None)
            if before is not None:
                panes = panes.where(F.col("pane_start") > F.lit(before - cfg.size_ms))
            # Only panes of windows that have closed are rolled up.
            counts = windows.roll_up_panes(
                panes.where(F.col("pane_start") <= F.lit(after) - F.lit(cfg.slide_ms)), self.key, self.labels, cfg
            )
            closing = F.col("window_end") <= F.lit(after)
            if before is not None:
                closing &= F.col("window_end") > F.lit(before)
            if cfg != self.cfg:
                closing &= F.pmod("window_start", F.lit(self.cfg.slide_ms)) == 0
            sink(counts.where(closing), batch_id)
            # This batch's start is kept for a retry; older versions of this run are no longer read.
            for old in [v for v in marks if previous is not None and v < previous]:
                table.remove(old)
                del marks[old]

        return write

    def _closed_windows(self, mark: int | None) -> Column:
        """How many of the windows that hold a pane had closed at a watermark."""
        if mark is None:
            return F.lit(0)
        size, slide, pane = self.cfg.size_ms, self.cfg.slide_ms, self.cfg.panes.slide_ms
        last = F.floor(F.least(F.col("pane_start"), F.lit(mark - size)) / slide)
        first = F.ceil(F.try_subtract("pane_start", F.lit(size - pane)) / slide)
        return F.greatest(last - first + 1, F.lit(0))


def watermark(panes: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> int | None:
    """The latest event time less the delay, in epoch ms; None before the first play."""
    last = panes.agg(F.max("latest.ts")).first()[0]
    return None if last is None else last - cfg.delay_ms
