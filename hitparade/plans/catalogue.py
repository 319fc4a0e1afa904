"""The song catalogue: every name and artist a song has had, with the period in which each held."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hitparade.plans.monitoring import play_history
from hitparade.session import run_folder

# Plays of a song that one task puts in order together.
BLOCK_MS = 3_600_000


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC, which Spark has no function for."""
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _runs(rows: DataFrame, *keys: str) -> DataFrame:
    """Fold each key's successive rows with equal ``label`` into one, with the first ``valid_from`` and all ``plays``."""
    in_order = Window.partitionBy(*keys).orderBy("valid_from")
    changes = F.coalesce(F.col("label") != F.lag("label").over(in_order), F.lit(True))
    numbered = rows.withColumn("changes", changes).withColumn("run", F.count_if("changes").over(in_order))
    return numbered.groupBy(*keys, "run").agg(
        F.min("valid_from").alias("valid_from"), F.max("label").alias("label"), F.sum("plays").alias("plays")
    )


def song_catalogue(plays: DataFrame) -> DataFrame:
    """One row per song and period with one label; a label that returns later starts a new period.

    Plays without a name or artist are skipped. Where a song's plays at one
    timestamp differ, the greatest (name, artist) by code point holds. The last
    period of a song has no ``valid_to``. Periods are found by hour first, and
    only those are put in order per song, so no task meets all plays of a hit.
    """
    named = plays.where("song_name != '' and artist != ''")
    # Equal spellings are counted before they leave the JVM.
    spelt = named.groupBy("song_id", "timestamp", "song_name", "artist").agg(F.count("*").alias("plays"))
    label = F.struct(composed("song_name").alias("song_name"), composed("artist").alias("artist"))
    labelled = spelt.select("song_id", F.col("timestamp").alias("valid_from"), label.alias("label"), "plays")
    moments = labelled.groupBy("song_id", "valid_from").agg(F.max("label").alias("label"), F.sum("plays").alias("plays"))
    by_hour = _runs(moments.withColumn("block", F.floor(F.col("valid_from") / BLOCK_MS)), "song_id", "block")
    periods = _runs(by_hour.drop("run", "block"), "song_id")
    next_from = F.lead("valid_from").over(Window.partitionBy("song_id").orderBy("valid_from"))
    return periods.select("song_id", "valid_from", next_from.alias("valid_to"), "label.song_name", "label.artist", "plays")


def song_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalogue of all songs in archive and topic; return the stored table."""
    path = run_folder(spark, "song_catalogue")
    song_catalogue(play_history(spark, tables_dir, "song_id", "timestamp", "song_name", "artist")).write.parquet(path)
    return spark.read.parquet(path)
