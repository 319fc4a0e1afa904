"""The live leaderboard from one command, its metrics, restarts, and consumer groups."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from hitparade.__main__ import main
from hitparade.plans import streams
from hitparade.sources.group import ConsumerGroup
from hitparade.streaming import pipeline as S
from hitparade.streaming.metrics import BatchMetrics, read_metrics
from lateness_model import arrival_plays, bounds

KEY = ["topic_partition", "record_offset"]


def topic(folder: str) -> pd.DataFrame:
    return pd.concat([pd.read_parquet(f"{folder}/{t}.parquet") for t in ("play_messages", "resumed_messages")])


def test_two_runs_report_every_closed_window_once(spark, small_dir):
    got = streams.live_board_job(spark, small_dir, console=False).toPandas()
    model, watermark = bounds(arrival_plays(topic(small_dir)))
    closed = model[model.window_end <= watermark].groupby("window_end")[["lo", "hi"]].sum()
    assert not got.window_end.duplicated().any() and set(got.window_end) == set(closed.index)
    want = closed.loc[got.window_end]
    assert (got.counted_plays + got.dropped_plays == want.hi.to_numpy()).all()
    assert (got.dropped_plays <= (want.hi - want.lo).to_numpy()).all() and got.dropped_plays.sum() > 0
    assert (got.report.isna() == (got.counted_plays == 0)).all()
    assert got.report.dropna().str.startswith("TopK Result [").all()


def test_the_command_runs_and_carries_on(spark, small_dir, tmp_path, capfd):
    for table in ("play_messages", "resumed_messages"):
        main(["live", str(tmp_path), "--landed", f"{small_dir}/{table}.parquet"])
    assert "TopK Result [" in capfd.readouterr().out
    reports = spark.read.json(f"{tmp_path}/output/reports").select("window_end").toPandas()
    assert len(reports) > 1000 and not reports.window_end.duplicated().any()
    arrived = topic(small_dir).drop_duplicates(KEY)
    for query in ("window_counts", "quarantine"):
        metrics = read_metrics(spark, f"{tmp_path}/metrics/{query}").toPandas()
        assert sorted(metrics.batch_id) == list(range(len(metrics))) and metrics.input_rows.sum() == len(arrived)
    late = read_metrics(spark, f"{tmp_path}/metrics/window_counts").agg({"dropped_by_watermark": "sum"}).first()[0]
    assert late > 0
    with pytest.raises(SystemExit):
        main(["live", str(tmp_path)])


def test_metrics_outlast_what_spark_remembers(spark, small_dir, tmp_path):
    records = spark.read.parquet(f"{small_dir}/play_messages.parquet").limit(200)
    records.repartition(12).write.parquet(str(tmp_path / "records"))
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "records"))
        metrics = BatchMetrics(spark)
        metrics.follow("copied", str(tmp_path / "metrics"))
        writer = stream.writeStream.queryName("copied").format("noop").option("checkpointLocation", str(tmp_path / "cp"))
        query = writer.trigger(availableNow=True).start()
        S.await_all(query)
        metrics.wait_for(query)
        metrics.close()
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert len(query.recentProgress) <= 3
    assert sorted(r["batch_id"] for r in read_metrics(spark, str(tmp_path / "metrics")).collect()) == list(range(12))


def test_a_group_carries_on_from_its_offsets(spark, small_dir, tmp_path):
    got = streams.kafka_stream_source(spark, small_dir).toPandas()
    first = pd.read_parquet(f"{small_dir}/play_messages.parquet").drop_duplicates(KEY)
    committed = first.groupby("topic_partition").record_offset.max()
    second = pd.read_parquet(f"{small_dir}/resumed_messages.parquet").drop_duplicates(KEY)
    second = second[second.record_offset > second.topic_partition.map(committed).fillna(-1)]
    want = pd.concat([first.assign(run=1), second.assign(run=2)])
    columns = ["run", *KEY, "value"]
    order = lambda df: df.sort_values(columns[:3]).reset_index(drop=True)[columns]
    pd.testing.assert_frame_equal(order(got), order(want), check_dtype=False)


def test_offsets_become_a_start_position(spark, tmp_path):
    """Made-up records, delivered twice."""
    schema = "topic_partition int, record_offset long, record_time timestamp, value string"
    batch = spark.createDataFrame([(0, 5, None, "a"), (0, 6, None, None), (2, 0, None, "b")], schema)
    group = ConsumerGroup(spark, str(tmp_path), "listeners")
    assert group.starting_offsets("plays") is None and group.delivered().count() == 0
    for run in (1, 2):
        group.deliver(batch, run)
        assert json.loads(group.starting_offsets("plays")) == {"plays": {"0": 7, "2": 1}}
    assert sorted((r["topic_partition"], r["record_offset"], r["run"]) for r in group.delivered().collect()) == [(0, 5, 1), (0, 6, 1), (2, 0, 1)]
