"""Delivering a topic to a named consumer group, which carries on from its committed offsets.

Spark keeps a query's offsets in the query's own checkpoint; a job that starts with a
new checkpoint knows nothing of them. A group's offsets are stored apart from any
query: per partition, the offset after the last one delivered. Records and offsets
of a batch are stored under one number, the offsets last, so a batch that fails
half-way is delivered again and replaces what it left.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.schemas import TOPIC_RECORD
from hitparade.sources.state_store import VersionedTable
from hitparade.sources.topic import RECORD_COLUMNS, distinct_records


class ConsumerGroup:
    """One group's committed offsets and delivered records, under ``root/<name>``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name = spark, name
        record = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_RECORD.fields)
        self.offsets = VersionedTable(spark, f"{root}/{name}/offsets", "topic_partition int, next_offset long")
        self.records = VersionedTable(spark, f"{root}/{name}/records", f"{record}, run int")

    def committed(self) -> DataFrame:
        """The next offset of each partition that the group has read from."""
        version = self.offsets.latest()
        return self.spark.createDataFrame([], self.offsets.schema) if version is None else self.offsets.read(version)

    def starting_offsets(self, topic: str) -> str | None:
        """The committed offsets as a start position for Spark's Kafka source, None before the first commit."""
        found = {str(partition): offset for partition, offset in self.committed().collect()}
        return json.dumps({topic: found}, sort_keys=True) if found else None

    def deliver(self, batch: DataFrame, run: int) -> None:
        """Store the records of a batch from the committed offsets on, then commit.

        Offsets of a partition must rise from batch to batch, as a topic delivers them.
        """
        committed = self.committed()
        fresh = distinct_records(batch.select(RECORD_COLUMNS)).join(F.broadcast(committed), "topic_partition", "left")
        fresh = fresh.where("next_offset is null or record_offset >= next_offset")
        version = (self.offsets.latest() or 0) + 1
        self.records.write(fresh.select(*RECORD_COLUMNS, F.lit(run).alias("run")), version)
        read = self.records.read(version).select("topic_partition", (F.col("record_offset") + 1).alias("next_offset"))
        newest = committed.union(read).groupBy("topic_partition").agg(F.max("next_offset").alias("next_offset"))
        self.offsets.write(newest.coalesce(1), version)

    def delivered(self) -> DataFrame:
        """All records whose offsets are committed, with the run that delivered them."""
        paths = [self.records.path(v) for v in self.offsets.versions()]
        if not paths:
            return self.spark.createDataFrame([], self.records.schema)
        return self.spark.read.schema(self.records.schema).parquet(*paths)
