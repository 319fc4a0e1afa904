"""Sinks write folders once, and the chart table replaces only the dates it rewrites."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hitparade.plans import charts
from hitparade.sources import sinks


def test_folders_are_never_replaced(spark, small_dir, tmp_path):
    path = str(tmp_path / "plays")
    messages = sinks.encode_plays(charts.archive(spark, small_dir))
    sinks.publish_to_folder(messages, path)
    with pytest.raises(AnalysisException):
        sinks.publish_to_folder(messages, path)
    assert spark.read.text(path).count() == messages.count()


def test_chart_table_rerun_replaces_only_its_dates(spark, small_dir, tmp_path):
    path = str(tmp_path / "chart")
    chart = charts.archive_window_chart(spark, small_dir)
    sinks.write_chart_table(chart, path)
    full = spark.read.parquet(path)
    last_day = full.agg(F.max("chart_date")).first()[0]

    def day_sums(df):
        on_day = F.col("chart_date") == F.lit(last_day)
        row = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(on_day, F.col("play_count"))).alias("day"),
            F.sum(F.when(~on_day, F.col("play_count"))).alias("others"),
        ).first()
        return row["rows"], row["day"], row["others"]

    rows, day, others = day_sums(full)
    # Rerun one day only, with every count doubled: that day changes, the others stay.
    one_day = chart.where(F.date_from_unix_date(F.floor(F.col("window_end") / 86_400_000).cast("int")) == F.lit(last_day))
    sinks.write_chart_table(one_day.withColumn("play_count", F.col("play_count") * 2), path)
    assert day_sums(spark.read.parquet(path)) == (rows, 2 * day, others)
