"""Hand-sized cases: window edges, chart versus board, ties and changing labels.

Times are UTC on 2024-01-15; 10:00:00 is 1705312800000. Song names and
artists are made up for the tests.
"""

from __future__ import annotations

import pandas as pd

from hitparade.config import LeaderboardConfig
from hitparade.operators import ranking, windows

T10 = 1_705_312_800_000
MIN = 60_000
K2 = LeaderboardConfig(k=2)


def plays_frame(spark, rows):
    return spark.createDataFrame(
        rows, "song_id string, user_id string, timestamp bigint, song_name string, artist string"
    )


def play(song, at, name=None, artist="Ann", user="u1"):
    return (song, user, at, name or f"Song {song}", artist)


def test_window_edges(spark):
    df = plays_frame(spark, [play("A", T10), play("B", T10 - 1)])
    out = windows.sliding_windows(df).toPandas()
    a = out[out.song_id == "A"]
    b = out[out.song_id == "B"]
    assert len(a) == len(b) == 12
    assert a.window_end.min() == T10 + 5 * MIN and a.window_end.max() == T10 + 60 * MIN
    assert b.window_end.min() == T10 and b.window_end.max() == T10 + 55 * MIN
    assert (a.window_start <= a.timestamp).all() and (a.timestamp < a.window_end).all()


def test_tumbling_windows_hold_one_window_per_play(spark):
    df = plays_frame(spark, [play("A", T10 + 59 * MIN), play("A", T10 + 60 * MIN)])
    out = windows.sliding_windows(df, LeaderboardConfig(slide_ms=60 * MIN)).toPandas()
    assert sorted(out.window_start) == [T10, T10 + 60 * MIN]


def chart_board_plays(spark):
    rows = [play("A", T10 + 1 * MIN)] * 3 + [play("B", T10 + 2 * MIN)] * 2 + [play("C", T10 + 3 * MIN)]
    rows += [play("C", T10 + 121 * MIN)] * 2 + [play("D", T10 + 241 * MIN)] * 4
    return plays_frame(spark, rows)


def test_chart_versus_board(spark):
    counts = windows.latest_attributes(chart_board_plays(spark), K2)
    assert counts.count() == 60
    assert counts.select("window_end").distinct().count() == 36
    chart = ranking.window_top_k(counts, K2).toPandas()
    board = ranking.board_history(ranking.window_top_k(counts, K2), K2).toPandas()
    assert len(chart) == 48 and len(board) == 72

    def at(frame, hour):
        rows = frame[frame.window_end == T10 + hour * 60 * MIN].sort_values("rank")
        return list(zip(rows.song_id, rows.play_count))

    assert at(chart, 1) == [("A", 3), ("B", 2)]
    assert at(board, 1) == [("A", 3), ("B", 2)]
    assert at(chart, 3) == [("C", 2)]
    assert at(board, 3) == [("A", 3), ("B", 2)]
    assert at(chart, 5) == [("D", 4)]
    assert at(board, 5) == [("D", 4), ("A", 3)]
    top = ranking.peak_top_k(counts, K2).toPandas()
    assert list(zip(top["rank"], top.song_id, top.play_count)) == [(1, "D", 4), (2, "A", 3)]


def test_changing_labels(spark):
    rows = [
        play("A", T10 + 1 * MIN, "Old"),
        play("A", T10 + 2 * MIN, "New"),
        play("A", T10 + 121 * MIN, "Newer"),
        play("A", T10 + 122 * MIN, "Newer"),
    ]
    counts = windows.latest_attributes(plays_frame(spark, rows)).toPandas().set_index("window_end")
    assert (counts.loc[T10 + 60 * MIN, "song_name"], counts.loc[T10 + 60 * MIN, "play_count"]) == ("New", 2)
    assert (counts.loc[T10 + 180 * MIN, "song_name"], counts.loc[T10 + 180 * MIN, "play_count"]) == ("Newer", 2)
    peak = ranking.peak_counts(windows.latest_attributes(plays_frame(spark, rows))).toPandas()
    assert (peak.song_name[0], peak.play_count[0]) == ("New", 2)


def test_simultaneous_plays_take_greatest_labels_nulls_lowest(spark):
    rows = [
        ("A", "u", T10, None, "Zed"),
        ("A", "u", T10, "Beta", None),
        ("A", "u", T10, "Beta", "Ann"),
        ("A", "u", T10 - 1, "Zulu", "Zed"),
    ]
    counts = windows.latest_attributes(plays_frame(spark, rows)).toPandas()
    last = counts[counts.window_end == T10 + 5 * MIN].iloc[0]
    assert (last.song_name, last.artist, last.play_count) == ("Beta", "Ann", 4)


def test_ties_split_by_song_id(spark):
    rows = [play(s, T10) for s in ["b", "a", "C", "song_10", "song_9"]]
    counts = windows.latest_attributes(plays_frame(spark, rows))
    ranked = ranking.rank_positions(counts).where("window_end = %d" % (T10 + 5 * MIN)).toPandas()
    assert list(ranked.sort_values("rank").song_id) == ["C", "a", "b", "song_10", "song_9"]


def brute_force_boards(counts: pd.DataFrame, k: int, seed: pd.DataFrame | None = None) -> pd.DataFrame:
    """Every board by definition: each song's best count up to the window, earliest window on ties."""
    out = []
    base = [] if seed is None else [tuple(r) for r in seed[["song_id", "play_count", "window_end"]].itertuples(index=False)]
    for (ws, we) in sorted(set(zip(counts.window_start, counts.window_end)), key=lambda x: x[1]):
        best = {}
        entries = base + [
            tuple(r) for r in counts[counts.window_end <= we][["song_id", "play_count", "window_end"]].itertuples(index=False)
        ]
        for song, count, end in entries:
            if song not in best or count > best[song][0]:
                best[song] = (count, end)
        ranked = sorted(best.items(), key=lambda kv: (-kv[1][0], kv[0]))[:k]
        for rank, (song, (count, _)) in enumerate(ranked, start=1):
            out.append((ws, we, rank, song, count))
    return pd.DataFrame(out, columns=["window_start", "window_end", "rank", "song_id", "play_count"])


def test_board_history_small_buckets_with_seed(spark):
    import random

    rng = random.Random(7)
    rows = [play(f"s{rng.randint(0, 30):02d}", T10 + rng.randint(0, 36 * 60) * MIN) for _ in range(600)]
    rows += [play("s01", 1_000 * rng.randint(0, 5000)) for _ in range(5)]
    cfg = LeaderboardConfig(k=5, board_bucket_ms=15 * MIN)
    counts = windows.latest_attributes(plays_frame(spark, rows), cfg)
    seed = spark.createDataFrame(
        [("s03", "Seeded", "Ann", 6, 0, 3_600_000), ("zz", "Old", "Bob", 2, 0, 3_600_000)],
        "song_id string, song_name string, artist string, play_count bigint, window_start bigint, window_end bigint",
    )
    got = ranking.board_history(ranking.window_top_k(counts, cfg), cfg, seed=seed).toPandas()
    want = brute_force_boards(counts.toPandas(), cfg.k, seed.toPandas().assign(window_end=-1))
    from helpers import assert_same_rows

    assert_same_rows(got, want, ["window_start", "window_end", "rank", "song_id", "play_count"])


def test_windows_when_size_is_not_a_multiple_of_the_slide(spark):
    cfg = LeaderboardConfig(size_ms=60 * MIN, slide_ms=25 * MIN, board_bucket_ms=50 * MIN)
    stamps = [T10, T10 + 7 * MIN, T10 + 49 * MIN + 59_999, T10 + 50 * MIN, T10 - 1]
    out = windows.sliding_windows(plays_frame(spark, [play("A", t) for t in stamps]), cfg).toPandas()
    for t in stamps:
        got = sorted(out[out.timestamp == t].window_start)
        want = [s for s in range((t // (25 * MIN) - 3) * 25 * MIN, t + 1, 25 * MIN) if s <= t < s + 60 * MIN]
        assert got == want
    counts = windows.window_counts(plays_frame(spark, [play("A", t) for t in stamps]), cfg).toPandas()
    assert counts.play_count.sum() == len(out)
