"""A plain-pandas model of watermark lateness, to bound what a stream may emit.

Records arrive in (record_time, topic_partition, record_offset) order, each
counted once. A window closes once a play with event time at least its end
plus the delay has arrived; later plays are late for it. For each (window,
song), ``lo`` counts the plays that were not late and ``hi`` all plays.
"""

from __future__ import annotations

import pandas as pd

from plain_parser import parse

SIZE, SLIDE, DELAY = 3_600_000, 300_000, 10_000


def arrival_plays(records: pd.DataFrame) -> pd.DataFrame:
    distinct = records.drop_duplicates(["topic_partition", "record_offset"])
    ordered = distinct.sort_values(["record_time", "topic_partition", "record_offset"], kind="mergesort")
    rows = []
    for value in ordered.value:
        reason, play = parse(value)
        if reason is None:
            rows.append((play["song_id"], play["timestamp"]))
    plays = pd.DataFrame(rows, columns=["song_id", "ts"])
    plays["seen_max"] = plays.ts.cummax().shift(1)
    return plays


def bounds(plays: pd.DataFrame) -> tuple[pd.DataFrame, int]:
    """Per (window_end, song_id): lo and hi; and the final watermark (max event time less delay)."""
    spread = []
    for i in range(SIZE // SLIDE):
        start = plays.ts - (plays.ts % SLIDE) - i * SLIDE
        spread.append(plays.assign(window_end=start + SIZE))
    expanded = pd.concat(spread)
    expanded["late"] = expanded.seen_max.notna() & (expanded.seen_max >= expanded.window_end + DELAY)
    grouped = expanded.groupby(["window_end", "song_id"])
    result = pd.DataFrame({"hi": grouped.size(), "lo": grouped.late.apply(lambda s: int((~s).sum()))}).reset_index()
    return result, int(plays.ts.max()) - DELAY
