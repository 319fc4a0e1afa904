"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs expect: UTC for any timestamp text, and adaptive execution
# to coalesce small shuffles and split skewed ones.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "hitparade", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's settings plus ``conf``.

    The web UI stays off unless ``conf`` turns it on: batch jobs and replays do
    not need a server, and monitoring reads the stored progress metrics.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_required_conf(spark: SparkSession) -> None:
    """Set the runtime settings the jobs rely on, on an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, board state and lineage cuts all live under it, so
    they survive the loss of any executor. A cluster must name it; only a
    local-mode session, whose one machine is the whole cluster, gets a fresh
    folder of its own when it names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
        root = tempfile.mkdtemp(prefix="hitparade-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage: later steps that use the result several times start from
    the stored table instead of recomputing it, and a lost executor costs a
    re-read, not a recomputation of everything upstream.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)
