"""The command line runs a named job and stores its result."""

from __future__ import annotations

from hitparade.__main__ import JOBS, main
from hitparade.plans import charts


def test_cli_writes_the_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "board")
    main(["peak-board", small_dir, out])
    stored = spark.read.parquet(out).toPandas()
    direct = charts.archive_peak_top_k(spark, small_dir).toPandas()
    assert list(stored["rank"]) == list(range(1, len(direct) + 1))
    assert sorted(zip(stored.song_id, stored.play_count)) == sorted(zip(direct.song_id, direct.play_count))


def test_cli_names_every_job_once():
    assert len(set(JOBS.values())) == len(JOBS)
