"""Metrics of every micro-batch, kept for as long as a job runs and after.

Spark remembers the progress of a query's last batches only, and forgets it when the
query stops. A listener stores each batch's figures under the job's root the moment
Spark reports them: one small file a batch, under the batch's number, so a batch that
is run again after a failure replaces its own figures.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from hitparade.streaming.closing import BATCH_FIGURES

METRICS_DDL = (
    "query string, batch_id long, started_at string, duration_ms long, input_rows long, "
    "dropped_by_watermark long, state_rows long, watermark string, end_offsets string"
)


def batch_metrics(progress: dict) -> dict:
    """The stored figures of one batch, from Spark's report of its progress."""
    operators = progress.get("stateOperators", [])
    return {
        "query": progress.get("name"),
        "batch_id": progress["batchId"],
        "started_at": progress["timestamp"],
        "duration_ms": progress.get("batchDuration"),
        "input_rows": progress.get("numInputRows"),
        # Late rows: the plays that came after their windows had closed, once for each such window.
        "dropped_by_watermark": sum(op.get("numRowsDroppedByWatermark", 0) for op in operators),
        "state_rows": sum(op.get("numRowsTotal", 0) for op in operators),
        "watermark": progress.get("eventTime", {}).get("watermark"),
        "end_offsets": json.dumps([source.get("endOffset") for source in progress.get("sources", [])]),
    }


class BatchMetrics(StreamingQueryListener):
    """Stores the metrics of the queries it is told to ``follow``, each in a folder of its own."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[str, str] = {}
        self.ended: dict[str, threading.Event] = {}
        spark.streams.addListener(self)

    def follow(self, name: str, folder: str) -> None:
        """Store metrics of the query called ``name`` under ``folder``; call it before the query starts."""
        self.folders[name] = folder

    def wait_for(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Wait until all metrics of a query that has stopped are stored; Spark reports them a moment later."""
        if not self.ended.setdefault(str(query.runId), threading.Event()).wait(seconds):
            raise TimeoutError(f"no end reported for query {query.name}")

    def close(self) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        row = batch_metrics(json.loads(event.progress.json))
        row |= BATCH_FIGURES.get(row["query"], {}).get(row["batch_id"], {})
        if row["query"] in self.folders:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folders[row['query']]}/batch-{row['batch_id']:09d}.json")
            out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True)
            out.write(bytearray(json.dumps(row).encode()))
            out.close()

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event()).set()


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per micro-batch that ran so far."""
    return spark.read.schema(METRICS_DDL).json(folder)
