"""Where results go: the topic, text folders, tables and the console.

Batch writes go through Spark's file committer, so a retried task never leaves
a second copy. Folders are written once and must not exist yet; only the chart
table replaces data on purpose, one date partition at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.schemas import PLAY_FIELDS


def encode_plays(plays: DataFrame) -> DataFrame:
    """Five-field JSON messages without a key: one ``value`` per play.

    ``timestamp`` stays a JSON integer, and a null column is written as JSON
    null instead of being left out, so every message carries all five keys.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in PLAY_FIELDS]), {"ignoreNullFields": "false"})
    return plays.select(body.alias("value"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``value`` rows to a topic as keyless records (needs the Kafka package)."""
    (
        messages.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Write ``value`` rows as UTF-8 text lines, one message per line.

    JSON escapes line breaks inside strings, so a message never spans lines.
    """
    messages.select("value").write.text(path)


def write_reports(reports: DataFrame, path: str) -> None:
    """Store rendered reports as JSON lines ``{window_start, window_end, report}``.

    The folder is written once by one job, so a retried task never stores a
    report twice, and the text round-trips exactly, line breaks included.
    """
    reports.select("window_start", "window_end", "report").write.json(path)


def write_report_text(reports: DataFrame, path: str) -> None:
    """Store rendered reports as plain UTF-8 text, as a console shows them: one after the other in window order.

    Files sort by name in that order, so reading all of them gives the whole print-out.
    """
    # The text writer ends each row with the line break that a report ends with.
    lines = reports.repartitionByRange("window_end").sortWithinPartitions("window_end")
    lines.select(F.regexp_replace("report", r"\n\z", "").alias("value")).write.text(path)


def read_reports(spark, path: str) -> DataFrame:
    return spark.read.schema("window_start bigint, window_end bigint, report string").json(path)


def write_messages(messages: DataFrame, path: str) -> None:
    """Store ``window_end, value`` messages as JSON lines."""
    messages.select("window_end", "value").write.json(path)


def read_messages(spark, path: str) -> DataFrame:
    return spark.read.schema("window_end bigint, value string").json(path)


def write_chart_table(chart: DataFrame, path: str) -> None:
    """Write chart rows to a table partitioned by the UTC date of ``window_end``.

    Dynamic partition overwrite replaces exactly the dates being written, so a
    rerun over the same input replaces its windows instead of appending to them.
    """
    dated = chart.withColumn(
        "chart_date", F.date_from_unix_date(F.floor(F.col("window_end") / F.lit(86_400_000)).cast("int"))
    )
    (
        dated.repartition("chart_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("chart_date")
        .parquet(path)
    )
