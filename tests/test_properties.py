"""Properties that hold whatever the input order, partitioning or retries."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows
from hitparade.config import DEFAULT
from hitparade.operators import ranking, windows
from hitparade.plans import charts
from hitparade.streaming import board as B


def test_counts_sum_to_twelve_per_play(spark, odd_dir):
    plays = charts.archive(spark, odd_dir)
    total = windows.window_counts(plays).agg(F.sum("play_count")).first()[0]
    assert total == 12 * plays.count()


def test_partitioning_and_order_do_not_change_charts(spark, small_dir):
    plays = charts.archive(spark, small_dir)
    base = ranking.window_top_k(windows.latest_attributes(plays)).toPandas()
    shuffled = plays.repartition(7).orderBy(F.rand(5))
    again = ranking.window_top_k(windows.latest_attributes(shuffled)).toPandas()
    assert_same_rows(again, base)
    single = ranking.window_top_k(windows.latest_attributes(plays.coalesce(1))).toPandas()
    assert_same_rows(single, base)


def test_pane_roll_up_equals_direct_windows(spark, odd_dir):
    plays = charts.archive(spark, odd_dir)
    direct = windows.sliding_windows(plays).groupBy("window_start", "window_end", "song_id").agg(
        F.count(F.lit(1)).alias("play_count")
    )
    assert_same_rows(windows.window_counts(plays).toPandas(), direct.toPandas())


def test_retried_micro_batch_rewrites_not_duplicates(spark, small_dir, tmp_path):
    counts = windows.latest_attributes(charts.archive(spark, small_dir))
    ends = sorted(r[0] for r in counts.select("window_end").distinct().collect())
    cut = ends[len(ends) // 2]
    first = counts.where(F.col("window_end") <= cut)
    second = counts.where(F.col("window_end") > cut)
    out, state = str(tmp_path / "out"), str(tmp_path / "state")
    write = B.board_writer(out, state, DEFAULT)
    write(first, 0)
    write(second, 1)
    write(second, 1)  # the same micro-batch delivered again after a failure
    streamed = B.read_board_history(spark, out).toPandas()
    batch = ranking.board_history(ranking.window_top_k(counts), DEFAULT).toPandas()
    assert_same_rows(streamed, batch)
    write(first, 0)  # an old batch replayed must not see later boards
    assert_same_rows(B.read_board_history(spark, out).toPandas(), batch)


def test_only_partial_counts_are_shuffled_for_windows(spark, small_dir):
    counts = windows.latest_attributes(charts.archive(spark, small_dir))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(song_id" in plan and "hashpartitioning(window_start" not in plan


def test_partial_counts_of_one_pane_add_up(spark):
    """Made-up deliveries: two rows for one pane, and the latest label in the earlier row."""
    schema = "pane_start long, song_id string, play_count long, latest struct<ts: long, song_name: string, artist: string>"
    rows = [(0, "a", 2, (9, "New", "Ann")), (0, "a", 1, (5, "Old", "Ann")), (3_600_000, "a", 4, (3_600_001, "Newest", "Ann"))]
    got = windows.roll_up_panes(spark.createDataFrame(rows, schema)).toPandas().sort_values("window_start")
    assert list(got.window_start) == [300_000 * i for i in range(-11, 13)]
    assert list(got.play_count) == [3] * 12 + [4] * 12 and list(got.song_name) == ["New"] * 12 + ["Newest"] * 12
