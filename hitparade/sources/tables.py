"""Batch readers for the stored play tables, each with its declared schema.

Reading with a declared schema (rather than inferring one) keeps jobs stable
when a file carries extra columns, and lets Parquet prune every column a query
does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hitparade.schemas import PEAK, PLAY, TOPIC_RECORD


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Typed plays: ``song_id, user_id, timestamp (epoch ms), song_name, artist``."""
    return spark.read.schema(PLAY).parquet(path)


def read_peak_state(spark: SparkSession, path: str) -> DataFrame:
    """Stored per-song peaks: one row per song with its peak window's labels and bounds."""
    return spark.read.schema(PEAK).parquet(path)


def read_topic_records(spark: SparkSession, *paths: str) -> DataFrame:
    """Landed topic records, ``topic_partition, record_offset, record_time, value``, as a batch."""
    return spark.read.schema(TOPIC_RECORD).parquet(*paths)
