"""Approximate per-window top K for very large catalogues.

Exact charts shuffle one row per (window, song). When the catalogue's long tail
makes that too large, Spark's sketches of frequent items bound the work per pane:
each five-minute pane is summarised once, before the shuffle, and a window combines
the sketches of its panes.

A sketch that tracks n items is off by at most 3.5 / n of what it counted. Tracking
7 / e items leaves half of the allowed error ``e`` for songs that a sketch drops.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.operators.ranking import top_k_per_window
from hitparade.operators.windows import pane_start


def approx_window_top_k(
    plays: DataFrame,
    cfg: LeaderboardConfig = DEFAULT,
    error: float = 0.005,
    key: str = "song_id",
    time_col: str = "timestamp",
) -> DataFrame:
    """Per-window top K with counts within ``error * N`` of the truth for ``N`` plays in the window.

    Any song whose true count exceeds the K-th largest by more than ``2 * error * N``
    is listed, and every window with plays has a row. Returns ``window_start,
    window_end, rank, key, play_count``; rows without a key are not counted.
    """
    if not 0 < error < 1:
        raise ValueError("error must lie strictly between 0 and 1")
    if not cfg.panes_align:
        raise ValueError("approximate charts need the window size to be a multiple of the slide")
    tracked = max(cfg.k, math.ceil(7 / error))
    sketch, merged, found = (
        F.call_function(f"approx_top_k_{step}", F.col(column), F.lit(tracked))
        for step, column in (("accumulate", key), ("combine", "sketch"), ("estimate", "sketch"))
    )
    panes = plays.where(F.col(key).isNotNull()).groupBy(pane_start(time_col, cfg.slide_ms).alias("pane"))
    panes = panes.agg(sketch.alias("sketch"), F.min(key).alias("any"))
    offsets = F.explode(F.sequence(F.lit(0), F.lit(cfg.windows_per_event - 1)))
    spread = panes.withColumn("i", offsets).withColumn("window_start", F.col("pane") - F.col("i") * cfg.slide_ms)
    windows = spread.groupBy("window_start").agg(merged.alias("sketch"), F.min("any").alias("any"))
    # Where no song stands out, all counts lie within the error; one song then shows that there were plays.
    alone = F.array(F.struct(F.col("any").alias("item"), F.lit(1).cast("long").alias("count")))
    listed = windows.withColumn("found", found).select(
        "window_start", F.explode(F.when(F.size("found") > 0, F.col("found")).otherwise(alone)).alias("x")
    )
    counts = listed.select(
        "window_start", (F.col("window_start") + cfg.size_ms).alias("window_end"), F.col("x.item").alias(key), F.col("x.count").alias("play_count")
    )
    return top_k_per_window(counts, cfg.k, key=key).select("window_start", "window_end", "rank", key, "play_count")
