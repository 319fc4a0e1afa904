"""Declared schemas of the records the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# A record landed from the play topic.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A typed play, as the archive stores it and as parsing produces it.
PLAY = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist", T.StringType()),
    ]
)

PLAY_FIELDS = [f.name for f in PLAY.fields]

# One stored per-song peak: the song's highest single-window count.
PEAK = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("play_count", T.LongType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
    ]
)

PEAK_COLUMNS = [f.name for f in PEAK.fields]

# Flat chart or board row: one ranked song in one window.
CHART_COLUMNS = ["window_start", "window_end", "rank", "song_id", "song_name", "artist", "play_count"]
COUNT_COLUMNS = ["window_start", "window_end", "song_id", "song_name", "artist", "play_count"]
COUNT_DDL = "window_start long, window_end long, song_id string, song_name string, artist string, play_count long"
CHART_DDL = f"{COUNT_DDL}, rank long"
RANKED_PEAK_COLUMNS = ["rank", "song_id", "song_name", "artist", "play_count", "window_start", "window_end"]

CHART_ENTRY = T.StructType(
    [
        T.StructField("rank", T.LongType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("song_name", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("play_count", T.LongType()),
    ]
)
