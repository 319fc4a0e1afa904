"""Refreshed charts equal charts counted afresh, and only touched windows are written."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from hitparade.operators import ranking, windows
from hitparade.plans import charts, refresh, topic
from helpers import assert_same_rows
from plain_parser import parse
from test_monitoring import distinct_messages

SIZE, SLIDE = 3_600_000, 300_000


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_charts_match_a_full_count(spark, data_root, folder, tmp_path):
    tables = data_root / folder
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    store = refresh.CurrentCharts(spark, str(tmp_path))
    store.refresh(read("play_messages"))
    got = store.refresh(read("resumed_messages")).toPandas()

    old = set(map(tuple, read("play_messages").select("topic_partition", "record_offset").distinct().collect()))
    new = defaultdict(Counter)
    for key, (_, value) in distinct_messages(tables).items():
        play = parse(value)[1]
        if play and key not in old:
            for i in range(SIZE // SLIDE):
                new[play["timestamp"] - play["timestamp"] % SLIDE - i * SLIDE + SIZE][play["song_id"]] += 1
    everything = ranking.window_top_k(windows.latest_attributes(topic.whole_topic_plays(spark, str(tables)))).toPandas()
    want = everything[everything.window_end.isin(list(new))].copy()
    want["new_plays"] = [new[end][song] for end, song in zip(want.window_end, want.song_id, strict=True)]
    assert len(want) > 20
    assert_same_rows(got, want)
    assert_same_rows(store.charts.current().select(*everything.columns).toPandas(), everything)

    for table in ("resumed_messages", "play_messages"):
        assert store.refresh(read(table)).count() == 0
    assert store.charts.versions() == [1, 2]


def test_ranks_across_tasks(spark, small_dir):
    """Many small tasks, so that windows are cut between them."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        counts = charts.archive_latest_attributes(spark, small_dir, charts.DAILY)
        assert_same_rows(ranking.all_positions(counts).toPandas(), ranking.rank_positions(counts).toPandas())
    finally:
        for key, value in kept.items():
            spark.conf.set(key, value)


def test_report_text_is_the_whole_print_out(spark, tmp_path):
    """Made-up reports, one with a blank line at its end."""
    from hitparade.sources import sinks

    reports = [(i, i + 1, f"Ünit {i}:\n  1. a\n" + "\n" * (i == 3)) for i in range(40)]
    frame = spark.createDataFrame(reports, "window_start long, window_end long, report string").repartition(5)
    sinks.write_report_text(frame, str(tmp_path / "text"))
    text = b"".join(p.read_bytes() for p in sorted((tmp_path / "text").glob("part-*")))
    assert text.decode() == "".join(r[2] for r in reports)
