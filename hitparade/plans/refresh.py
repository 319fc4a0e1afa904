"""Charts kept current as new records are delivered, without counting old plays again.

Partial counts per five-minute pane add up, so a delivery's plays are counted once and
stored beside the earlier ones. Only windows that hold a new play are rolled up again,
from the panes they cover, and only their charts are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.functions import plays as P
from hitparade.operators import ranking, windows
from hitparade.plans.topic import WHOLE_TOPIC_TABLES
from hitparade.schemas import CHART_COLUMNS, CHART_DDL
from hitparade.session import materialize, run_folder
from hitparade.sources.state_store import RevisedTable, VersionedTable
from hitparade.sources.tables import read_topic_records, table_path
from hitparade.sources.topic import RECORD_KEY, decode_values

PANE_DDL = "pane_start long, song_id string, play_count long, latest struct<ts: long, song_name: string, artist: string>"


def undelivered(delivery: DataFrame, records: VersionedTable) -> DataFrame:
    """The delivery's records that no version of ``records`` holds, each once."""
    paths = [records.path(v) for v in records.versions()]
    if not paths:
        return delivery.dropDuplicates(RECORD_KEY)
    # Deliveries overlap at their ends only: earlier records below the new ones need no look.
    first = delivery.agg(F.min("record_offset")).first()[0]
    known = records.spark.read.schema(records.schema).parquet(*paths).where(F.col("record_offset") >= F.lit(first))
    return delivery.dropDuplicates(RECORD_KEY).join(known, RECORD_KEY, "left_anti")


@dataclass
class CurrentCharts:
    """Charts under ``root`` with what their next refresh needs: partial counts and the records counted so far.

    Each delivery has a version of its own in every table. Its records are written
    last; a refresh that failed before that is done again under the same version.
    """

    spark: SparkSession
    root: str
    cfg: LeaderboardConfig = DEFAULT

    def __post_init__(self):
        self.charts = RevisedTable(self.spark, f"{self.root}/charts", CHART_DDL)
        self.panes = VersionedTable(self.spark, f"{self.root}/panes", PANE_DDL)
        self.records = VersionedTable(self.spark, f"{self.root}/records", "topic_partition int, record_offset long")

    def refresh(self, delivery: DataFrame) -> DataFrame:
        """Add a delivery of topic records; returns the charts of the windows it touches.

        ``new_plays`` tells how many of a song's plays in the window are new.
        Delivering the same records again touches no window.
        """
        plays = P.classify(delivery).select(*RECORD_KEY, F.col("reason").isNull().alias("is_play"), *P.play_columns())
        fresh = materialize(undelivered(plays, self.records), "delivered_records")
        version = (self.records.latest() or 0) + 1
        earlier = [self.panes.path(v) for v in self.records.versions()]
        self.panes.write(windows.pane_counts(fresh.where("is_play"), cfg=self.cfg), version)
        added = self.panes.read(version)
        new = materialize(windows.roll_up_panes(added, cfg=self.cfg), "new_window_counts")
        touched = new.select("window_start").distinct()
        spans = touched.select(F.explode(F.sequence(F.lit(0), F.lit(self.cfg.windows_per_event - 1))).alias("i"), "window_start")
        covered = spans.select((F.col("window_start") + F.col("i") * self.cfg.slide_ms).alias("pane_start")).distinct()
        panes = self.spark.read.schema(PANE_DDL).parquet(*earlier, self.panes.path(version)).join(covered, "pane_start", "left_semi")
        counts = windows.roll_up_panes(panes, cfg=self.cfg).join(touched, "window_start", "left_semi")
        chart = ranking.window_top_k(counts, self.cfg)
        news = new.select("window_end", "song_id", F.col("play_count").alias("new_plays"))
        chart = chart.join(news, ["window_end", "song_id"], "left").select(*CHART_COLUMNS, F.coalesce("new_plays", F.lit(0)).alias("new_plays"))
        chart = materialize(chart, "refreshed_charts")
        self.charts.revise(chart.drop("new_plays"))
        self.records.write(fresh.select(RECORD_KEY), version)
        return chart


def chart_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the charts of the first landed table, then refresh them with the second; returns the refreshed charts."""
    charts = CurrentCharts(spark, run_folder(spark, "current_charts"))
    for table in WHOLE_TOPIC_TABLES:
        refreshed = charts.refresh(decode_values(read_topic_records(spark, table_path(tables_dir, table))))
    return refreshed
