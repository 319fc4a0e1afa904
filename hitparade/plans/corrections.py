"""Published charts that are put right when late plays turn up.

A live job leaves late plays out of windows that it has closed. These jobs keep its
charts, and the counts behind them, as tables whose windows can be replaced one by
one, count closed windows again with every play, and rewrite the charts that change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.operators import lateness, ranking, windows
from hitparade.plans.topic import WHOLE_TOPIC_TABLES, topic_records
from hitparade.schemas import CHART_DDL, COUNT_COLUMNS, COUNT_DDL, PLAY_FIELDS
from hitparade.session import materialize, run_folder
from hitparade.sources.state_store import RevisedTable

CORRECTION_COLUMNS = ["window_start", "window_end", "song_id", "live_count", "full_count", "live_rank", "full_rank"]


@dataclass
class ChartStore:
    """Published charts under ``root``, with the counts of all songs that they were made from."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.counts = RevisedTable(self.spark, f"{self.root}/counts", COUNT_DDL)
        self.charts = RevisedTable(self.spark, f"{self.root}/charts", CHART_DDL)

    def publish(self, counts: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> None:
        """Replace the charts and counts of all windows in ``counts``, a stored table.

        Counts come last: if the job stops in between, its next run finds them
        unchanged and writes the charts again.
        """
        self.charts.revise(ranking.window_top_k(counts, cfg).select(*COUNT_COLUMNS, "rank"))
        self.counts.revise(counts.select(COUNT_COLUMNS))


def chart_changes(counts: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Songs whose count or rank differs between two charts of the same windows.

    ``counts`` has ``live_count`` and ``full_count`` per window and song. Each chart is
    the first K songs with a play; ranks are null outside it.
    """
    sides = []
    for side, other in (("live", "full"), ("full", "live")):
        played = counts.where(F.col(f"{side}_count") > 0).withColumn("play_count", F.col(f"{side}_count"))
        top = ranking.top_k_per_window(played, cfg.k).withColumnRenamed("rank", f"{side}_rank")
        sides.append(top.withColumn(f"{other}_rank", F.lit(None).cast("long")).select(CORRECTION_COLUMNS))
    both = sides[0].union(sides[1]).groupBy(CORRECTION_COLUMNS[:5]).agg(
        F.max("live_rank").alias("live_rank"), F.max("full_rank").alias("full_rank")
    )
    return both.where((F.col("live_count") != F.col("full_count")) | ~F.col("live_rank").eqNullSafe(F.col("full_rank")))


def correct_charts(store: ChartStore, full: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Bring published charts up to ``full`` counts of the same windows; returns each chart entry that changes.

    Only windows in which a count differs are written again, so a second run with
    the same counts writes and returns nothing. ``full`` is a stored table.
    """
    key = ["window_start", "window_end", "song_id"]
    none = F.lit(0).cast("long")
    published = store.counts.current().select(*key, F.col("play_count").alias("live_count"), none.alias("full_count"))
    counted = full.select(*key, none.alias("live_count"), F.col("play_count").alias("full_count"))
    both = published.union(counted).groupBy(key).agg(F.sum("live_count").alias("live_count"), F.sum("full_count").alias("full_count"))
    both = materialize(both, "chart_counts")
    changed = materialize(both.where("live_count != full_count").select("window_end").distinct(), "changed_windows")
    changes = materialize(chart_changes(both.join(changed, "window_end", "left_semi"), cfg), "chart_changes")
    store.publish(materialize(full.join(changed, "window_end", "left_semi"), "corrected_counts"), cfg)
    return changes


def arrived_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play of the whole topic with its place in the order of arrival, parsed once and stored."""
    records = topic_records(spark, tables_dir, WHOLE_TOPIC_TABLES)
    return materialize(P.parse_plays(records, keep=tuple(lateness.ARRIVAL)).select(*lateness.ARRIVAL, *PLAY_FIELDS), "arrived_plays")


def late_correction_job(spark: SparkSession, tables_dir: str, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Publish the charts of closed windows as a live job would, then correct them for late plays."""
    plays = arrived_plays(spark, tables_dir)
    closings = materialize(lateness.window_closings(plays, cfg), "window_closings")
    store = ChartStore(spark, run_folder(spark, "published_charts"))
    store.publish(materialize(lateness.live_window_counts(plays, closings, cfg), "live_counts"), cfg)
    closed = closings.where("closed_at is not null").select("window_end")
    full = materialize(windows.latest_attributes(plays, cfg).join(closed, "window_end", "left_semi"), "full_counts")
    return correct_charts(store, full, cfg)
