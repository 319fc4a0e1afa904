"""Charts corrected for late plays equal a plain walk over plays in order of arrival."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest

from hitparade.config import DEFAULT
from hitparade.operators import lateness, ranking, windows
from hitparade.plans import corrections
from hitparade.session import materialize
from helpers import assert_same_rows
from lateness_model import DELAY, SIZE, SLIDE, arrival_plays


def topic(data_root, folder):
    return pd.concat([pd.read_parquet(data_root / folder / f"{t}.parquet") for t in ("play_messages", "resumed_messages")])


def ranked(counts: Counter) -> dict[str, int]:
    order = sorted(((-n, song.encode(), song) for song, n in counts.items() if n))
    return {song: rank for rank, (_, _, song) in enumerate(order[: DEFAULT.k], 1)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_a_walk_in_order_of_arrival(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(lateness, "ENDS_PER_BLOCK", 7)
    plays = arrival_plays(topic(data_root, folder))
    live, full = defaultdict(Counter), defaultdict(Counter)
    for song, ts, seen in zip(plays.song_id, plays.ts, plays.seen_max, strict=True):
        for i in range(SIZE // SLIDE):
            end = ts - ts % SLIDE - i * SLIDE + SIZE
            full[end][song] += 1
            live[end][song] += not seen >= end + DELAY
    expected = []
    for end, counts in full.items():
        if end + DELAY <= plays.ts.max() and live[end] != counts:
            before, after = ranked(live[end]), ranked(counts)
            for song in before.keys() | after.keys():
                row = (live[end][song], counts[song], before.get(song), after.get(song))
                if row[0] != row[1] or row[2] != row[3]:
                    expected.append((end - SIZE, end, song, *row))
    actual = corrections.late_correction_job(spark, str(data_root / folder))
    assert actual.columns == corrections.CORRECTION_COLUMNS
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)
    assert len(expected) > 50


def test_a_second_correction_changes_nothing(spark, small_dir, tmp_path):
    plays = corrections.arrived_plays(spark, small_dir)
    closings = materialize(lateness.window_closings(plays), "closings")
    store = corrections.ChartStore(spark, str(tmp_path))
    store.publish(materialize(lateness.live_window_counts(plays, closings), "live"))
    closed = closings.where("closed_at is not null")
    full = materialize(windows.latest_attributes(plays).join(closed, "window_end", "left_semi"), "full")
    first = corrections.correct_charts(store, full)
    assert store.counts.versions() == store.charts.versions() == [1, 2]
    rewritten = {r[0] for r in store.charts.read(2).select("window_end").distinct().collect()}
    assert {r[0] for r in first.select("window_end").distinct().collect()} <= rewritten
    assert len(rewritten) < store.charts.current().select("window_end").distinct().count()
    assert corrections.correct_charts(store, full).count() == 0
    assert store.counts.versions() == store.charts.versions() == [1, 2]
    chart = ranking.window_top_k(full)
    assert_same_rows(store.charts.current().select(chart.columns).toPandas(), chart.toPandas())
