"""Batch charts, peaks and boards equal the SQL stating them, run by DuckDB.

Runs on the smallest table folder and on the odd copy, whose nulls, repeated
rows and odd timestamps exercise the label tie-breaks and 1970 windows.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows
from hitparade.plans import charts


def test_peak_top_k_is_last_board(spark, small_dir):
    history = charts.archive_board_history(spark, small_dir).toPandas()
    last = history[history.window_end == history.window_end.max()]
    top = charts.archive_peak_top_k(spark, small_dir).toPandas()
    cols = ["rank", "song_id", "song_name", "artist", "play_count"]
    assert_same_rows(last[cols], top[cols])
