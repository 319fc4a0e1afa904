"""Topic metrics and chart history equal a plain statement of them over the same tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from hitparade.plans import monitoring
from plain_parser import parse

DAY = 86_400_000


def distinct_messages(tables):
    found = {}
    for name in ("play_messages", "resumed_messages"):
        rows = pq.read_table(tables / f"{name}.parquet").to_pandas(integer_object_nulls=True)
        for row in rows.itertuples():
            found[row.topic_partition, row.record_offset] = (row.record_time.value // 1_000_000, row.value)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [1 << 16, 7])
def test_topic_metrics_match_a_plain_count(spark, data_root, folder, block, monkeypatch):
    monkeypatch.setattr(monitoring, "OFFSET_BLOCK", block)
    groups, last = defaultdict(lambda: [0, 0, 0, []]), {}
    for (partition, offset), (arrived, value) in sorted(distinct_messages(data_root / folder).items()):
        group = groups[partition, arrived // 300_000 * 300_000]
        reason, play = parse(value)
        group[0] += 1
        group[1] += reason is not None
        group[2] += offset - last.get(partition, offset - 1) - 1
        last[partition] = offset
        if play:
            group[3].append(arrived - play["timestamp"])
    expected = []
    for key, (records, invalid, skipped, latencies) in groups.items():
        ordered, n = sorted(latencies), len(latencies)
        middle, high = (ordered[-(-n // 2) - 1], ordered[-(-99 * n // 100) - 1]) if n else (None, None)
        expected.append((*key, records, n, invalid, skipped, middle, high))
    actual = monitoring.topic_metrics_job(spark, str(data_root / folder))
    rows = sorted(map(tuple, actual.collect()))
    assert rows == sorted(expected)
    assert len(rows) > 10


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_history_matches_a_plain_count(spark, data_root, folder):
    archive = pq.read_table(data_root / folder / "play_archive.parquet").to_pylist()
    parsed = [parse(value)[1] for _, value in distinct_messages(data_root / folder).values()]
    counts, latest = defaultdict(Counter), {}
    for play in [*archive, *filter(None, parsed)]:
        day, song = play["timestamp"] // DAY * DAY, play["song_id"]
        counts[day][song] += 1
        label = (play["timestamp"], *((x is not None, x or "") for x in (play["song_name"], play["artist"])))
        latest[day, song] = max(latest.get((day, song), label), label)
    expected, runs = [], {}
    for day in sorted(counts):
        charted = sorted(counts[day].items(), key=lambda x: (-x[1], x[0].encode()))[:100]
        for rank, (song, plays) in enumerate(charted, 1):
            before = runs.get((day - DAY, song))
            best, days = (min(before[1], rank), before[2] + 1) if before else (rank, 1)
            runs[day, song] = (rank, best, days)
            _, (named, name), (credited, artist) = latest[day, song]
            expected.append((day, day + DAY, rank, song, name if named else None, artist if credited else None, plays, before and before[0], best, days))
    actual = monitoring.chart_history_job(spark, str(data_root / folder))
    assert sorted(map(tuple, actual.collect()), key=lambda r: r[1:3]) == expected
    assert max(r[-1] for r in expected) > 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_chart_audit_matches_a_plain_count(spark, data_root, folder):
    archive = pq.read_table(data_root / folder / "play_archive.parquet").to_pylist()
    parsed = [parse(value)[1] for _, value in distinct_messages(data_root / folder).values()]
    heard = defaultdict(lambda: defaultdict(Counter))
    for play in [*archive, *filter(None, parsed)]:
        heard[play["timestamp"] // DAY * DAY][play["song_id"]][play["user_id"]] += 1
    expected = []
    for day, songs in heard.items():
        known = {song: {u: n for u, n in users.items() if u is not None} for song, users in songs.items()}
        ranks = {song: i for i, song in enumerate(sorted(songs, key=lambda s: (-len(known[s]), s.encode())), 1)}
        charted = sorted(songs, key=lambda s: (-songs[s].total(), s.encode()))[:100]
        for rank, song in enumerate(charted, 1):
            most = max(known[song].values(), default=0)
            expected.append((day, day + DAY, rank, song, songs[song].total(), len(known[song]), most, ranks[song]))
    actual = monitoring.chart_audit_job(spark, str(data_root / folder))
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
    assert any(r[2] != r[7] for r in expected)
