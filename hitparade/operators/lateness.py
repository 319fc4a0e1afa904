"""Which plays come too late for which windows, judged play by play in order of arrival.

A window closes when a play arrives whose event time is at least the window's end
plus the watermark delay. A play that arrives later is late for the window, but
still counts in windows that are open. As a play closes all windows up to a
certain end, closing times are minima over plays, taken before anything is
shuffled; no step puts all plays in one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.operators import windows

# A record's place in the order of arrival.
ARRIVAL = ["record_time", "topic_partition", "record_offset"]
# So many window ends have their closing times worked out by one task.
ENDS_PER_BLOCK = 4096


def window_closings(plays: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """When each window that holds plays closes: ``window_end`` and ``closed_at``, null while it is open.

    ``plays`` has ``timestamp`` and the columns of ``ARRIVAL``; ``closed_at`` is the
    arrival of the play that closes the window. Window ends are worked through in
    blocks, and each block learns from the later ones only when their first closing came.
    """
    arrival = F.struct(*ARRIVAL)
    closes = windows.pane_start(F.try_subtract("timestamp", F.lit(cfg.delay_ms)), cfg.slide_ms)
    closing = plays.groupBy(closes.alias("window_end")).agg(F.min(arrival).alias("at")).where("window_end is not null")
    panes = plays.select(windows.pane_start("timestamp", cfg.slide_ms).alias("timestamp")).distinct()
    ends = windows.sliding_windows(panes, cfg).select("window_end").distinct()
    steps = closing.withColumn("asked", F.lit(False)).union(ends.select("window_end", F.lit(None), F.lit(True)))
    steps = steps.withColumn("block", F.floor(F.col("window_end") / (cfg.slide_ms * ENDS_PER_BLOCK)))
    later_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = steps.groupBy("block").agg(F.min("at").alias("at")).select("block", F.min("at").over(later_blocks).alias("later"))
    later_ends = Window.partitionBy("block").orderBy(F.desc("window_end")).rangeBetween(Window.unboundedPreceding, 0)
    inside = steps.withColumn("inside", F.min("at").over(later_ends)).where("asked")
    return inside.join(blocks, "block").select("window_end", F.least("inside", "later").alias("closed_at"))


def live_window_counts(plays: DataFrame, closings: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Counts of closed windows as a live job publishes them: without the plays that were late for a window.

    Plays on time for their first window, nearly all, are counted by panes. Only
    the others are dealt out to single windows. ``plays`` and ``closings`` are read
    several times, so pass stored tables.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL])
    first_end = windows.pane_start("timestamp", cfg.slide_ms) + F.lit(cfg.slide_ms)
    met = plays.withColumn("window_end", first_end).join(closings, "window_end", "left")
    late = F.coalesce(arrival > F.col("closed_at"), F.lit(False))
    on_time, others = (met.where(part).drop("window_end", "closed_at") for part in (~late, late))
    dealt = windows.sliding_windows(others, cfg).join(closings, "window_end").where(~late)
    dealt = dealt.groupBy("window_start", "song_id").agg(
        F.count("*").alias("play_count"), windows.latest_label("song_name", "artist").alias("latest")
    )
    counts = windows.roll_up_panes(windows.pane_counts(on_time, cfg=cfg), cfg=cfg, also=dealt)
    return counts.join(closings.where("closed_at is not null").select("window_end"), "window_end", "left_semi")
