"""The approximate chart keeps its error and listing guarantees, also when counters are evicted."""

from __future__ import annotations

import random

import pandas as pd

from hitparade.config import LeaderboardConfig
from hitparade.operators import windows
from hitparade.operators.approx import approx_window_top_k

T10 = 1_705_312_800_000


def test_windows_without_a_frequent_song_keep_a_row(spark):
    """Made-up plays of 5,000 songs, each played once."""
    plays = spark.createDataFrame([(f"s{i}", T10 + i) for i in range(5000)], "song_id string, timestamp bigint")
    got = approx_window_top_k(plays, LeaderboardConfig(k=3), error=0.1).toPandas()
    assert got.window_end.nunique() == 12 and (abs(got.play_count - 1) <= 500).all()


def test_guarantees_with_few_counters(spark):
    rng = random.Random(3)
    songs = [f"s{i:04d}" for i in range(2000)]
    weights = [1.0 / (i + 1) for i in range(2000)]
    rows = [(rng.choices(songs, weights)[0], T10 + rng.randint(0, 3 * 3_600_000)) for _ in range(20000)]
    plays = spark.createDataFrame(rows, "song_id string, timestamp bigint").repartition(6)
    cfg = LeaderboardConfig(k=10)
    error = 0.05
    got = approx_window_top_k(plays, cfg, error=error).toPandas()
    exact = windows.window_counts(plays, cfg).toPandas()
    totals = exact.groupby("window_end").play_count.sum()
    kth = exact.groupby("window_end").play_count.apply(lambda s: s.nlargest(cfg.k).iloc[-1] if len(s) >= cfg.k else 0)
    joined = got.merge(exact, on=["window_start", "window_end", "song_id"], suffixes=("", "_true"))
    assert len(joined) == len(got)
    n = joined.window_end.map(totals)
    assert ((joined.play_count_true - joined.play_count).abs() <= error * n).all()
    assert (joined.play_count_true != joined.play_count).any(), "expected some songs to be dropped from a sketch"
    must = exact[exact.play_count > exact.window_end.map(kth) + 2 * error * exact.window_end.map(totals)]
    listed = set(zip(got.window_end, got.song_id))
    assert all((w, s) in listed for w, s in zip(must.window_end, must.song_id))
    assert set(got.window_end) == set(exact.window_end)
    assert got.groupby("window_end").size().max() <= cfg.k
    ordered = got.sort_values(["window_end", "rank"])
    for _, g in ordered.groupby("window_end"):
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert list(zip(-g.play_count, g.song_id)) == sorted(zip(-g.play_count, g.song_id))
