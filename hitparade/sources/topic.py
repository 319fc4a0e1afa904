"""The play topic: subscribing, decoding and de-duplicating records.

In production the topic is Kafka (``read_kafka_stream``). Records landed to
Parquet (``topic_partition, record_offset, record_time, value``) can be read
the same way, as a batch or as a file stream, which is also how jobs replay a
topic for backfills and tests.

A record is identified by ``(topic_partition, record_offset)``. Landing can
write a record twice, and a restarted consumer may read the end of the topic
again; both copies are the same record and count once. A producer retry, by
contrast, is a new record at a new offset and counts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from hitparade.schemas import TOPIC_RECORD

RECORD_KEY = ["topic_partition", "record_offset"]
RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]

# Offsets whose deliveries one state entry of a stream remembers.
OFFSET_BLOCK = 4096

DEFAULT_TOPIC = "song-plays"
DEFAULT_GROUP = "hitparade-leaderboard"


def kafka_options(
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    group: str = DEFAULT_GROUP,
    starting_offsets: str = "latest",
    **extra: str,
) -> dict[str, str]:
    """Options for Spark's Kafka source: one topic, a named consumer group, a start position.

    Spark tracks offsets in the query checkpoint; the group is the one the broker
    sees, so run one query per group.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "kafka.group.id": group,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
        **extra,
    }


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Subscribe to the topic as a stream of records in the landed record layout.

    Needs the ``spark-sql-kafka`` package on the cluster's class path.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return from_kafka_rows(raw)


def from_kafka_rows(raw: DataFrame) -> DataFrame:
    """Map Kafka source rows to ``topic_partition, record_offset, record_time, value``."""
    return raw.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("value"),
    ).transform(decode_values)


def read_landed_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed topic records (Parquet files under ``path``, or a glob) as a stream.

    New files are picked up in modification order; the checkpoint remembers
    which files were read, so a restarted query continues after them.
    """
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def decode_values(records: DataFrame) -> DataFrame:
    """Payloads as UTF-8 text, byte for byte: no trimming, case change or normalisation.

    A payload that is not UTF-8 becomes null, so it is quarantined as malformed
    under its partition and offset instead of stopping the job.
    """
    if isinstance(records.schema["value"].dataType, T.BinaryType):
        return records.withColumn("value", F.try_validate_utf8(F.col("value").cast("string")))
    return records


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record ``(topic_partition, record_offset)`` of a batch.

    Copies of a record are identical, so any survivor is the record. The
    shuffle is keyed on the record id, which no hot song or partition can skew.
    """
    return records.dropDuplicates(RECORD_KEY)


def distinct_stream_records(records: DataFrame) -> DataFrame:
    """One row per record of a stream, however late a record or its copy arrives.

    Offsets of a partition are dense, so delivered ones are remembered as one bit
    each, in blocks of ``OFFSET_BLOCK`` offsets. Nothing expires and no watermark
    is involved: the first copy of a record always passes.
    """
    keyed = records.select(*RECORD_COLUMNS).withColumns(
        {
            # As a number, so that no time zone comes into play on the way through pandas.
            "record_time": F.unix_micros("record_time"),
            "offset_block": F.shiftright("record_offset", OFFSET_BLOCK.bit_length() - 1),
        }
    )
    fresh = keyed.groupBy("topic_partition", "offset_block").applyInPandasWithState(
        _first_deliveries,
        outputStructType="topic_partition int, record_offset bigint, record_time bigint, value string",
        stateStructType="delivered binary",
        outputMode="append",
        timeoutConf="NoTimeout",
    )
    return fresh.withColumn("record_time", F.timestamp_micros("record_time"))


def _first_deliveries(_: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows whose offset is delivered for the first time; ``state`` holds a bit per offset of the block."""
    packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(OFFSET_BLOCK // 8, np.uint8)
    delivered = np.unpackbits(packed).astype(bool)
    for frame in frames:
        place = frame["record_offset"].to_numpy() % OFFSET_BLOCK
        new = ~delivered[place] & ~frame["record_offset"].duplicated().to_numpy()
        delivered[place] = True
        yield frame.loc[new, RECORD_COLUMNS]
    state.update((np.packbits(delivered).tobytes(),))
