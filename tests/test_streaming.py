"""The streaming jobs: watermark, lateness, restarts and the incremental board."""

from __future__ import annotations

import pandas as pd
import pytest

from hitparade.config import DEFAULT
from hitparade.operators import ranking, windows
from hitparade.plans import streams
from hitparade.sources.topic import read_landed_stream
from hitparade.streaming import board as B
from hitparade.streaming import pipeline as S
from hitparade.streaming.closing import BATCH_FIGURES
from lateness_model import arrival_plays, bounds

T10 = 1_705_312_800_000
MIN = 60_000


def check_within_bounds(emitted: pd.DataFrame, model: pd.DataFrame, watermark: int) -> None:
    merged = emitted.merge(model, on=["window_end", "song_id"], how="left")
    assert merged.hi.notna().all(), "emitted a (window, song) without plays"
    assert (merged.window_end <= watermark).all(), "emitted a window that is still open"
    assert ((merged.play_count >= merged.lo) & (merged.play_count <= merged.hi)).all()
    assert not emitted.duplicated(["window_end", "song_id"]).any()
    must = model[(model.window_end <= watermark) & (model.lo > 0)]
    assert len(must.merge(emitted, on=["window_end", "song_id"])) == len(must), "a closed pair with plays is missing"


def test_watermarked_counts_within_lateness_bounds(spark, small_dir):
    emitted = streams.watermarked_counts(spark, small_dir).toPandas()
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet").toPandas()
    model, watermark = bounds(arrival_plays(records))
    check_within_bounds(emitted, model, watermark)


def test_restart_acts_as_one_stream(spark, small_dir):
    emitted = streams.restart_from_checkpoint(spark, small_dir).toPandas()
    records = pd.concat(
        [spark.read.parquet(f"{small_dir}/{t}.parquet").toPandas() for t in ("play_messages", "resumed_messages")]
    )
    model, watermark = bounds(arrival_plays(records))
    check_within_bounds(emitted, model, watermark)


def test_late_plays_add_up(spark, small_dir):
    report = streams.late_plays(spark, small_dir).toPandas()
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet").toPandas()
    model, watermark = bounds(arrival_plays(records))
    per_window = model.groupby("window_end").agg(hi=("hi", "sum"), lo=("lo", "sum")).reset_index()
    closed = per_window[per_window.window_end <= watermark]
    merged = closed.merge(report, on="window_end", how="left")
    assert len(report) == len(closed) and merged.counted_plays.notna().all()
    assert (merged.counted_plays + merged.dropped_plays == merged.hi).all()
    assert (merged.dropped_plays <= merged.hi - merged.lo).all()
    # The replay is dealt out in order of arrival, so plays are late on it as they were on the topic.
    assert merged.dropped_plays.sum() > 0


def _record(offset, event_ms, arrival_ms, song):
    value = (
        f'{{"song_id": "{song}", "user_id": "u", "timestamp": {event_ms}, '
        f'"song_name": "Song {song}", "artist": "Ann"}}'
    )
    return (0, offset, pd.Timestamp(arrival_ms, unit="ms", tz="UTC").to_pydatetime(), value)


def test_watermark_steps_each_in_its_own_run(spark, tmp_path):
    # Made-up plays delivered one file per run; broker time follows arrival.
    steps = [
        (T10 + 1 * MIN, "A"),
        (T10 + 5 * MIN + 9_999, "B"),
        (T10 + 5 * MIN + 10_000, "B"),
        (T10 + 2 * MIN, "A"),
        (T10 - 120 * MIN, "A"),
        (T10 + 180 * MIN, "Z"),
    ]
    landing = tmp_path / "landing"
    layout = S.StreamLayout(str(tmp_path / "run"))
    seen = []
    drops = []
    for i, (event, song) in enumerate(steps):
        rows = [_record(i, event, T10 + 200 * MIN + i * MIN, song)]
        frame = spark.createDataFrame(rows, "topic_partition int, record_offset bigint, record_time timestamp, value string")
        frame.coalesce(1).write.parquet(str(landing / f"step={i}"))
        S.await_all(S.start_clean_topic(read_landed_stream(spark, str(landing / "*")), layout, available_now=True))
        counts = S.closed_window_counts(S.stream_plays(S.read_clean_topic(spark, layout)))
        query = S.start_counts(counts, layout, available_now=True)
        S.await_all(query)
        drops.append(S.dropped_by_watermark(query))
        out = spark.read.parquet(f"{layout.output}/window_counts").toPandas()
        seen.append(set(zip(out.window_end, out.song_id, out.play_count)))
    assert seen[0] == seen[1] == set()
    assert seen[2] == {(T10 + 5 * MIN, "A", 1)}
    assert seen[3] == seen[2] and drops[3] == 1
    assert seen[4] == seen[2] and drops[4] == 12
    new = seen[5] - seen[4]
    want = {(T10 + m * MIN, s, 2) for m in range(10, 65, 5) for s in "AB"} | {(T10 + 65 * MIN, "B", 2)}
    assert new == want


def test_stream_board_equals_batch_board_over_emitted_windows(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet")
    landing = tmp_path / "landing"
    # The landed topic split by broker time into four files, replayed one per micro-batch.
    bounds_ = records.selectExpr("min(record_time) lo", "max(record_time) hi").first()
    span = (bounds_.hi - bounds_.lo) / 4
    for i in range(4):
        part = records.where((records.record_time >= bounds_.lo + span * i) & (records.record_time < bounds_.lo + span * (i + 1))) \
            if i < 3 else records.where(records.record_time >= bounds_.lo + span * 3)
        part.coalesce(1).write.parquet(str(landing / f"part={i}"))
    layout = S.StreamLayout(str(tmp_path / "run"))
    S.await_all(S.start_clean_topic(read_landed_stream(spark, str(landing / "*"), max_files_per_trigger=1), layout,
                                    available_now=True))
    counts = S.closed_window_counts(S.stream_plays(S.read_clean_topic(spark, layout, max_files_per_trigger=1)))
    sink = B.board_writer(layout.output, layout.board_state, DEFAULT, render=True)
    query = S.start_counts(counts, layout, available_now=True, sink=sink)
    S.await_all(query)
    batches = spark.read.parquet(f"{layout.output}/boards").select("batch").distinct().count()
    assert batches >= 2, "expected boards from several micro-batches"
    streamed = B.read_board_history(spark, layout.output).toPandas()
    charts = spark.read.parquet(f"{layout.output}/charts").drop("batch")
    batch = ranking.board_history(charts, DEFAULT).toPandas()
    from helpers import assert_same_rows

    assert_same_rows(streamed, batch)
    reports = B.read_reports(spark, layout.output).toPandas()
    assert set(reports.window_end) == set(streamed.window_end)
    last = streamed[streamed.window_end == streamed.window_end.max()]
    final = B.latest_board(spark, layout.board_state).toPandas()
    assert sorted(zip(last.song_id, last.play_count)) == sorted(zip(final.song_id, final.play_count))


def test_backfill_then_stream_final_board_bounds(spark, small_dir):
    board = streams.backfill_then_stream_job(spark, small_dir).toPandas()
    archive = spark.read.parquet(f"{small_dir}/play_archive.parquet").toPandas()
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet").toPandas()
    stream_plays = arrival_plays(records)
    # Archive plays come first and are never late.
    first = pd.DataFrame({"song_id": archive.song_id, "ts": archive.timestamp})
    combined = pd.concat([first, stream_plays[["song_id", "ts"]]], ignore_index=True)
    combined["seen_max"] = pd.concat(
        [pd.Series([None] * len(first), dtype="float"), stream_plays.seen_max.combine(first.ts.max(), max)],
        ignore_index=True,
    )
    model, _ = bounds_from(combined)
    peaks = model.groupby("song_id").agg(lo=("lo", "max"), hi=("hi", "max"))
    merged = board.merge(peaks, left_on="song_id", right_index=True, how="left")
    assert len(board) == min(100, len(peaks))
    assert ((merged.play_count >= merged.lo) & (merged.play_count <= merged.hi)).all()
    assert list(board["rank"]) == list(range(1, len(board) + 1))


def bounds_from(plays):
    from lateness_model import bounds as _bounds

    return _bounds(plays)


def test_kafka_shaped_records_feed_the_job_without_dedup(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from hitparade.sources.topic import distinct_records, from_kafka_rows
    from hitparade.streaming.jobs import start_peak_board_job

    # Kafka-shaped rows built from the landed records: each offset once, payload as bytes.
    landed = distinct_records(spark.read.parquet(f"{small_dir}/play_messages.parquet"))
    kafka_like = landed.select(
        F.lit("song-plays").alias("topic"),
        F.col("topic_partition").alias("partition"),
        F.col("record_offset").alias("offset"),
        F.col("record_time").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
    )
    kafka_like.write.parquet(str(tmp_path / "kafka"))
    raw = spark.readStream.schema(kafka_like.schema).parquet(str(tmp_path / "kafka"))
    records = from_kafka_rows(raw)
    assert dict(records.dtypes)["value"] == "string"
    root = str(tmp_path / "job")
    S.await_all(*start_peak_board_job(spark, records, root, dedupe=False, available_now=True))
    streamed = B.read_board_history(spark, f"{root}/output").toPandas()
    reports = B.read_reports(spark, f"{root}/output").toPandas()
    assert len(streamed) > 0 and set(reports.window_end) == set(streamed.window_end)
    quarantined = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantined == topic_invalid(spark, small_dir)


def topic_invalid(spark, tables_dir):
    from hitparade.plans import topic

    return topic.quarantine_topic(spark, tables_dir).count()


def test_no_record_is_lost_however_the_topic_is_split(spark, small_dir, tmp_path, monkeypatch):
    """Files hashed by record mix old and new records, so most micro-batches bring late ones."""
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet")
    records.repartition(40, "topic_partition", "record_offset").write.parquet(f"{tmp_path}/play_messages.parquet")
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 8)
    got = streams.stream_source(spark, str(tmp_path)).toPandas()
    key = ["topic_partition", "record_offset"]
    want = records.dropDuplicates(key).toPandas()
    assert not got.duplicated(key).any()
    pd.testing.assert_frame_equal(
        got.sort_values(key, ignore_index=True)[list(want.columns)], want.sort_values(key, ignore_index=True), check_dtype=False
    )


@pytest.mark.parametrize("slide", [5 * MIN, 7 * MIN])
def test_a_play_is_kept_once_for_all_its_windows(spark, tmp_path, slide):
    """Made-up plays in three micro-batches; 60 minutes are no whole number of 7-minute slides."""
    cfg = DEFAULT.with_(slide_ms=slide, board_bucket_ms=12 * slide)
    plays = [(T10 + i * MIN, "AB"[i % 2]) for i in range(0, 300, 3)]
    landing = tmp_path / "landing"
    schema = "topic_partition int, record_offset bigint, record_time timestamp, value string"
    for i in range(3):
        rows = [_record(n, event, event, song) for n, (event, song) in enumerate(plays) if n * 3 // len(plays) == i]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(landing / f"step={i}"))
    layout = S.StreamLayout(str(tmp_path / "run"))
    records = read_landed_stream(spark, str(landing / "*"), max_files_per_trigger=1)
    query = S.start_counts(S.closed_window_counts(S.stream_plays(records), cfg), layout, cfg, available_now=True)
    S.await_all(query)
    kept = [batch["state_rows"] for batch in BATCH_FIGURES[query.name].values()]
    assert len(kept) == 3 and max(kept) < len(plays)
    emitted = spark.read.parquet(f"{layout.output}/window_counts").drop("batch").toPandas()
    frame = spark.createDataFrame([(t, s, f"Song {s}", "Ann") for t, s in plays], "timestamp long, song_id string, song_name string, artist string")
    every = windows.latest_attributes(frame, cfg).where(f"window_end <= {plays[-1][0] - cfg.delay_ms}").toPandas()
    order = ["window_end", "song_id"]
    pd.testing.assert_frame_equal(
        emitted.sort_values(order, ignore_index=True)[list(every.columns)], every.sort_values(order, ignore_index=True)
    )
