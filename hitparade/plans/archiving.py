"""An archive of typed plays that grows with each delivery of topic records.

Producers send a play again when they miss its acknowledgement, so one play can lie
at several offsets. The archive holds it once, with the number of its records and the
time of the first. Records that are not plays go to a quarantine table beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.functions import plays as P
from hitparade.plans.refresh import undelivered
from hitparade.plans.topic import WHOLE_TOPIC_TABLES
from hitparade.schemas import PLAY_FIELDS
from hitparade.session import materialize, run_folder
from hitparade.sources.state_store import VersionedTable
from hitparade.sources.tables import read_topic_records, table_path
from hitparade.sources.topic import RECORD_KEY, decode_values

ARCHIVE_DDL = (
    "song_id string, user_id string, timestamp long, song_name string, artist string, first_sent timestamp, times_sent long"
)
QUARANTINE_DDL = "topic_partition int, record_offset long, record_time timestamp, value string, reason string"


@dataclass
class PlayArchive:
    """The archive under ``root``: each delivery adds a version to every table and leaves earlier ones as they are.

    A delivery's records are written last; one that failed before that is done again
    under the same version.
    """

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.plays = VersionedTable(self.spark, f"{self.root}/plays", ARCHIVE_DDL)
        self.quarantine = VersionedTable(self.spark, f"{self.root}/quarantine", QUARANTINE_DDL)
        self.records = VersionedTable(self.spark, f"{self.root}/records", "topic_partition int, record_offset long")

    def add(self, delivery: DataFrame) -> None:
        """Archive the records that no earlier delivery held; plays are partitioned by the UTC date of their timestamp."""
        value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        rows = P.classify(delivery).select(*RECORD_KEY, "record_time", value, "reason", *P.play_columns())
        fresh = materialize(undelivered(rows, self.records), "delivered_records")
        if fresh.isEmpty():
            return
        version = (self.records.latest() or 0) + 1
        sent = fresh.where("reason is null").groupBy(*PLAY_FIELDS, "event_time").agg(
            F.min("record_time").alias("first_sent"), F.count("*").alias("times_sent")
        )
        # Ranges put a date into few files and still split a busy one.
        dated = sent.withColumn("date", F.date_format("event_time", "yyyy-MM-dd")).drop("event_time")
        dated = dated.repartitionByRange("date", "song_id", "user_id", "timestamp")
        dated.write.mode("overwrite").partitionBy("date").parquet(self.plays.path(version))
        self.quarantine.write(fresh.where("reason is not null").select(*RECORD_KEY, "record_time", "value", "reason"), version)
        self.records.write(fresh.select(RECORD_KEY), version)

    def _stored(self, table: VersionedTable) -> DataFrame:
        paths = [table.path(v) for v in self.records.versions()]
        empty = self.spark.createDataFrame([], table.schema)
        if not paths:
            return empty
        return self.spark.read.schema(table.schema).option("basePath", table.root).parquet(*paths).select(empty.columns)

    def current(self) -> DataFrame:
        """Every archived play once, over all deliveries."""
        return self._stored(self.plays).groupBy(*PLAY_FIELDS).agg(
            F.min("first_sent").alias("first_sent"), F.sum("times_sent").alias("times_sent")
        )

    def invalid(self) -> DataFrame:
        """The quarantined records of all deliveries, with reason."""
        return self._stored(self.quarantine)


def topic_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the landed topic tables one after the other; returns the archive."""
    archive = PlayArchive(spark, run_folder(spark, "topic_archive"))
    for table in WHOLE_TOPIC_TABLES:
        archive.add(decode_values(read_topic_records(spark, table_path(tables_dir, table))))
    return archive.current()
