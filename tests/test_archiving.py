"""The play archive and the song catalogue equal plain statements of them over the same tables."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hitparade.plans import archiving, catalogue
from hitparade.schemas import PLAY_FIELDS
from plain_parser import parse
from test_monitoring import distinct_messages


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_holds_each_play_once(spark, data_root, folder, tmp_path):
    tables = data_root / folder
    sent, invalid = defaultdict(list), {}
    for key, (arrived, value) in distinct_messages(tables).items():
        reason, play = parse(value)
        if play:
            sent[tuple(play[f] for f in PLAY_FIELDS)].append(arrived)
        else:
            invalid[key] = reason
    want = sorted((*play, min(times), len(times)) for play, times in sent.items())
    assert any(row[-1] > 1 for row in want)

    rows = lambda archive: sorted(map(tuple, archive.withColumn("first_sent", F.unix_millis("first_sent")).collect()))
    assert rows(archiving.topic_archive_job(spark, str(tables))) == want

    both = spark.read.parquet(*[f"{tables}/{t}.parquet" for t in ("play_messages", "resumed_messages")])
    archive = archiving.PlayArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.add(both)
        assert rows(archive.current()) == want
    assert archive.records.versions() == [1]
    assert {(r[0], r[1]): r["reason"] for r in archive.invalid().collect()} == invalid


def periods(plays):
    """The catalogue of (song, timestamp, name, artist) plays, as a plain statement."""
    moments = defaultdict(lambda: defaultdict(list))
    for song, at, *label in plays:
        if all(label):
            moments[song][at].append(tuple(unicodedata.normalize("NFC", x) for x in label))
    for song, labels in moments.items():
        runs = [list(run) for _, run in groupby(sorted(labels), key=lambda at: max(labels[at]))]
        for run, after in zip(runs, [*runs[1:], [None]], strict=True):
            yield (song, run[0], after[0], *max(labels[run[0]]), sum(len(labels[at]) for at in run))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_matches_a_plain_statement(spark, data_root, folder):
    archive = pq.read_table(data_root / folder / "play_archive.parquet").to_pylist()
    parsed = [parse(value)[1] for _, value in distinct_messages(data_root / folder).values()]
    fields = ("song_id", "timestamp", "song_name", "artist")
    want = list(periods([p[f] for f in fields] for p in [*archive, *filter(None, parsed)]))
    got = catalogue.song_catalogue_job(spark, str(data_root / folder)).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_a_label_that_returns_starts_a_new_period(spark):
    """Made-up plays of one song over several hours, with both spellings of an accent."""
    names = ["Café", "Café", "Bar", "Bar", "Café", None, "", "Café"]
    plays = [("s", i * 1_800_000 - 3_600_000, name, "A") for i, name in enumerate(names)]
    got = catalogue.song_catalogue(spark.createDataFrame(plays, "song_id string, timestamp long, song_name string, artist string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == list(periods(plays))
    assert got.count() == 3
