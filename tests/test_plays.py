"""Parsing, validation and event time of topic payloads."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hitparade.functions import plays as P
from hitparade.operators import windows
from hitparade.plans import charts, topic
from hitparade.sources.topic import from_kafka_rows
from plain_parser import FIELDS, parse

GOOD = '{"song_id": "song_001", "user_id": "user_042", "timestamp": 1705312800000, "song_name": "Alpha", "artist": "Ann"}'

# Made-up messages, each changing one thing in a valid one.
CASES = [
    ("extra field", GOOD[:-1] + ', "device": "tv"}', None, {"song_id": "song_001"}),
    ("number id", GOOD.replace('"song_001"', "7"), None, {"song_id": "7"}),
    ("null id", GOOD.replace('"song_001"', "null"), None, {"song_id": "null"}),
    ("object id", GOOD.replace('"song_001"', '{"a": 1}'), None, {"song_id": '{"a":1}'}),
    ("id twice", GOOD.replace('{"song_id": "song_001"', '{"song_id": "x", "song_id": "y"'), None, {"song_id": "y"}),
    ("missing id", GOOD.replace('"song_id": "song_001", ', ""), "missing_field", None),
    ("string time", GOOD.replace("1705312800000", '"5"'), None, {"timestamp": 5}),
    ("decimal time", GOOD.replace("1705312800000", "5.9"), None, {"timestamp": 5}),
    ("negative decimal time", GOOD.replace("1705312800000", "-5.9"), None, {"timestamp": -5}),
    ("junk time", GOOD.replace("1705312800000", '"abc"'), None, {"timestamp": 0}),
    ("null time", GOOD.replace("1705312800000", "null"), None, {"timestamp": 0}),
    ("date text time", GOOD.replace("1705312800000", '"2026-03-04T10:00:00Z"'), None, {"timestamp": 0}),
    ("escaped unicode", GOOD.replace('"Alpha"', '"Ni\\u00f1o \\ud83c\\udfb5"'), None, {"song_name": "Niño 🎵"}),
    ("padded", "  \n" + GOOD + "\n", None, {"song_id": "song_001"}),
    ("keys reordered", '{"artist": "Ann", "song_name": "Alpha", "timestamp": 1, "user_id": "u", "song_id": "s"}', None,
     {"song_id": "s", "timestamp": 1}),
    ("not json", "play song_001 user_042 1705312800000", "malformed", None),
    ("empty", "", "malformed", None),
    ("null literal", "null", "malformed", None),
    ("array", "[" + GOOD + "]", "malformed", None),
    ("single quotes", GOOD.replace('"', "'"), "malformed", None),
    ("unquoted keys", GOOD.replace('"song_id"', "song_id"), "malformed", None),
    ("cut off", GOOD[:40], "malformed", None),
    ("trailing text", GOOD + " trailing", "malformed", None),
    ("missing value", None, "malformed", None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, 0, None, value) for i, (_, value, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "record_offset bigint, topic_partition int, record_time timestamp, value string")
    out = P.classify(records).select("record_offset", "reason", *P.play_columns()).toPandas()
    return out.set_index("record_offset")


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[0] for c in CASES])
def test_coercion_and_rejection(classified, i):
    _, value, reason, expect = CASES[i]
    row = classified.loc[i]
    assert row.reason == reason or (reason is None and row.reason is None)
    for field, want in (expect or {}).items():
        assert row[field] == want
    assert parse(value)[0] == reason


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_plain_python_rules(spark, data_root, folder):
    records = topic.topic_records(spark, str(data_root / folder))
    got = P.classify(records).select("value", "reason", *P.play_columns()).toPandas()
    for row in got.itertuples(index=False):
        reason, play = parse(row.value)
        assert row.reason == reason, row.value
        if play:
            assert {f: getattr(row, f) for f in FIELDS} == play, row.value


def test_event_time_is_payload_millis(spark, small_dir):
    out = topic.topic_event_times(spark, small_dir).toPandas()
    assert len(out) > 0
    for ts, at in zip(out.timestamp, out.event_time):
        want = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ts))
        assert at.replace(tzinfo=None) == want


def test_fail_mode_stops_at_invalid_record(spark, small_dir):
    records = topic.topic_records(spark, small_dir)
    with pytest.raises(PySparkException, match="invalid play message"):
        P.apply_error_mode(records, "fail").count()


def test_fail_mode_passes_clean_input(spark, small_dir, tmp_path):
    records = topic.topic_records(spark, small_dir)
    # Store the valid records first: a filter on the same plan could be reordered
    # around the check that fails the job.
    path = str(tmp_path / "clean")
    P.classify(records).where("reason IS NULL").select(*records.columns).write.parquet(path)
    clean = spark.read.parquet(path)
    assert P.apply_error_mode(clean, "fail").count() == P.parse_plays(records).count()


def test_quarantine_mode_writes_invalid_records(spark, small_dir, tmp_path):
    records = topic.topic_records(spark, small_dir)
    side = str(tmp_path / "quarantine")
    valid = P.apply_error_mode(records, "quarantine", quarantine_path=side)
    stored = spark.read.parquet(side).toPandas()
    assert set(stored.reason) <= {"malformed", "missing_field"} and len(stored) > 0
    assert valid.count() + len(stored) == records.count()
    assert P.apply_error_mode(records, "drop").count() == valid.count()


def test_records_count_once(spark, data_root):
    tables = str(data_root / "odd")
    records = topic.topic_records(spark, tables, topic.WHOLE_TOPIC_TABLES)
    assert records.count() == records.select("topic_partition", "record_offset").distinct().count()


def test_fallback_time_only_reaches_unreadable_records(spark, classified):
    from pyspark.sql import functions as F

    rows = [(i, 0, None, value) for i, (_, value, _, _) in enumerate(CASES)]
    records = spark.createDataFrame(rows, "record_offset bigint, topic_partition int, record_time timestamp, value string")
    fallback = dt.datetime(2030, 1, 1)
    out = P.record_event_time(records, F.lit(fallback)).toPandas().set_index("record_offset")
    for i, (_, value, reason, _) in enumerate(CASES):
        stamped = out.loc[i, "event_time"].replace(tzinfo=None)
        if reason is None:
            assert stamped == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(classified.loc[i, "timestamp"]))
        elif reason == "malformed":
            assert stamped == fallback


_PLAY = '{"song_id": "s", "user_id": "u", "timestamp": %s, "song_name": "n", "artist": "a"}'


@pytest.mark.parametrize("value", [_PLAY % 1 + _PLAY % 2, _PLAY % 1 + " x}", _PLAY % 1 + ",", _PLAY % 1 + "," + _PLAY % 2])
def test_more_than_one_object_is_malformed(spark, value):
    """Values made up to hold text after a complete object."""
    row = P.classify(spark.createDataFrame([(value,)], "value string")).first()
    assert row["reason"] == P.MALFORMED


@pytest.mark.parametrize(
    ("text", "millis"),
    [('"5.9999999999"', 5), ('"-5.9999999999"', -5), ("-9223372036854775808", -(2**63)), ("9223372036854775807", 2**63 - 1)],
)
def test_timestamps_are_cut_and_extremes_pass(spark, text, millis):
    records = spark.createDataFrame([(0, 0, _PLAY % text)], "topic_partition int, record_offset bigint, value string")
    plays = P.parse_plays(records)
    assert plays.first()["timestamp"] == millis
    assert windows.latest_attributes(plays).count() in (0, 11, 12)


def test_a_payload_that_is_not_text_is_quarantined(spark):
    """One made-up byte that no UTF-8 text holds."""
    kafka = spark.createDataFrame([(0, 7, bytearray(b"\xff{}"))], "partition int, offset bigint, value binary")
    records = from_kafka_rows(kafka.withColumn("timestamp", F.current_timestamp()))
    bad = P.invalid_records(records).first()
    assert (bad["record_offset"], bad["reason"]) == (7, P.MALFORMED)


def test_keys_are_read_only_where_a_field_is_null(spark):
    plays = P.parse_plays(spark.createDataFrame([(0, 1, GOOD)], "topic_partition int, record_offset long, value string"))
    plan = plays._jdf.queryExecution().optimizedPlan().toString()
    reads = re.findall(r"(\S+) \S*json_?object_?keys", plan, re.IGNORECASE)
    assert reads and set(reads) == {"THEN"}
