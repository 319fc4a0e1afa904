"""Event-time window assignment and counting.

Windows are epoch-aligned and half-open: a window of ``size`` starting every
``slide`` holds the instants ``t`` with ``start <= t < start + size``. Bounds
are epoch milliseconds (``bigint``) so batch results never depend on the session
time zone.

Counting is done pane-first: plays are counted per (slide-long pane, key) and
the panes are then rolled up into the windows that cover them. Each play is
touched once instead of once per overlapping window, and the partial
aggregation before each shuffle collapses hot keys on the map side, so a song
with a third of all plays never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig


def pane_start(ts: Column | str, slide_ms: int) -> Column:
    """Start of the epoch-aligned slide-long pane holding ``ts`` (floor, also for negatives); null if it fits no bigint."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.try_subtract(ts, F.pmod(ts, F.lit(slide_ms)))


def _window_offsets(cfg: LeaderboardConfig) -> Column:
    """Offsets from the last window start back to the first window holding an instant."""
    return F.explode(F.sequence(F.lit(0), F.lit(cfg.windows_per_event - 1)))


def sliding_windows(
    plays: DataFrame,
    cfg: LeaderboardConfig = DEFAULT,
    time_col: str = "timestamp",
) -> DataFrame:
    """Assign every row to each window that contains its ``time_col`` (epoch ms).

    Returns the input columns plus ``window_start`` and ``window_end``; one row
    per (input row, window), so ``windows_per_event`` rows per input row when
    the size is a multiple of the slide.
    """
    last = pane_start(time_col, cfg.slide_ms)
    out = plays.withColumn("_i", _window_offsets(cfg)).withColumn(
        "window_start", F.try_subtract(last, F.col("_i") * F.lit(cfg.slide_ms))
    )
    out = out.withColumn("window_end", F.try_add("window_start", F.lit(cfg.size_ms))).where("window_end is not null")
    if not cfg.panes_align:
        out = out.where(F.col(time_col) < F.col("window_end"))
    return out.drop("_i")


def latest_label(*fields: str, time_col: str = "timestamp") -> Column:
    """Aggregate keeping the labels of the latest row.

    Orders rows by time, then by the label fields themselves (code point order,
    null lowest), so ties between simultaneous rows resolve the same way on every
    run and in every partitioning.
    """
    return F.max(F.struct(F.col(time_col).alias("ts"), *[F.col(f) for f in fields]))


def spelled_counts(
    plays: DataFrame,
    key: str = "song_id",
    labels: tuple[str, ...] = ("song_name", "artist"),
    cfg: LeaderboardConfig = DEFAULT,
    time_col: str = "timestamp",
) -> DataFrame:
    """Partial counts per (pane, key, spelling of the labels), with the columns of :func:`pane_counts`.

    Labels hardly change, so these are nearly as few as the counts per pane, and a hash
    aggregate makes them, as only numbers are combined.
    """
    pane = pane_start(time_col, cfg.slide_ms).alias("pane_start")
    if not labels:
        return plays.groupBy(pane, F.col(key)).agg(F.count(F.lit(1)).alias("play_count"))
    spelled = plays.groupBy(pane, F.col(key).alias("_key"), *[F.col(f).alias(f"_{f}") for f in labels]).agg(
        F.count(F.lit(1)).alias("play_count"), F.max(time_col).alias("_ts")
    )
    latest = F.struct(F.col("_ts").alias("ts"), *[F.col(f"_{f}").alias(f) for f in labels]).alias("latest")
    return spelled.select("pane_start", F.col("_key").alias(key), "play_count", latest)


def pane_counts(
    plays: DataFrame,
    key: str = "song_id",
    labels: tuple[str, ...] = ("song_name", "artist"),
    cfg: LeaderboardConfig = DEFAULT,
    time_col: str = "timestamp",
) -> DataFrame:
    """Partial counts per (pane, key): ``pane_start, key, play_count, latest``.

    ``latest`` is a struct ``(ts, *labels)`` of the pane's latest play; rolling
    panes up with :func:`roll_up_panes` gives the same counts and labels as
    counting each window directly. This is the reusable partial-count table.
    """
    spelled = spelled_counts(plays, key, labels, cfg, time_col)
    if not labels:
        return spelled
    return spelled.groupBy("pane_start", key).agg(F.sum("play_count").alias("play_count"), F.max("latest").alias("latest"))


def roll_up_panes(
    panes: DataFrame,
    key: str = "song_id",
    labels: tuple[str, ...] = ("song_name", "artist"),
    cfg: LeaderboardConfig = DEFAULT,
    also: DataFrame | None = None,
) -> DataFrame:
    """Roll pane partial counts up into the sliding windows covering each pane.

    Sums counts and keeps the labels of the latest play; a pane may have several
    rows for a key. Needs the window size to be a whole number of panes. ``also``
    adds partial counts that belong to single windows: rows like those of panes,
    with ``window_start``. A play must be in all windows from the first it is given
    for to the last that holds it.

    Only partial counts are shuffled, by key. Seen from one window to the next, a pane
    enters with the first window that covers it and leaves after the last. A running
    sum over a key's entries and exits is therefore the count of every window up to
    the next change, and no row per (pane, window) is ever made, sorted or combined.
    """
    if not cfg.panes_align:
        raise ValueError("pane roll-up needs the window size to be a multiple of the slide")
    latest = ["latest"] if labels else []
    # Windows and panes go by number: no bound can overflow.
    pane = F.expr(f"pane_start div {cfg.slide_ms}")
    spans = panes.where("pane_start is not null").select(
        key, "play_count", *latest, (pane - (cfg.windows_per_event - 1)).alias("_first"), (pane + 1).alias("_end")
    )
    if also is not None:
        window = F.expr(f"window_start div {cfg.slide_ms}")
        spans = spans.unionByName(also.select(key, "play_count", *latest, window.alias("_first"), (window + 1).alias("_end")))
    enters = F.struct(F.col("_first").alias("at"), F.col("play_count").alias("n"), *latest)
    leaves = F.struct(F.col("_end").alias("at"), (-F.col("play_count")).alias("n"), *[F.lit(None).alias(c) for c in latest])
    changes = spans.repartition(key).select(key, F.inline(F.array(enters, leaves)))
    in_order = Window.partitionBy(key).orderBy("at")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # While any play is in the window, the latest one that has entered is: it leaves last.
    running = changes.select(
        key,
        "at",
        F.lead("at").over(in_order).alias("_next"),
        F.sum("n").over(so_far).alias("play_count"),
        *[F.max(c).over(so_far).alias(c) for c in latest],
    ).where("play_count > 0 and _next > at")
    counted = running.withColumn("_window", F.explode(F.sequence("at", F.col("_next") - 1)))
    start = F.try_multiply("_window", F.lit(cfg.slide_ms))
    cols = [start.alias("window_start"), F.try_add(start, F.lit(cfg.size_ms)).alias("window_end"), F.col(key)]
    cols += [F.col("latest")[f].alias(f) for f in labels]
    cols.append(F.col("play_count").cast("bigint").alias("play_count"))
    # Windows whose bounds fit no bigint are left out.
    return counted.select(*cols).where("window_start is not null and window_end is not null")


def window_counts_with_labels(
    plays: DataFrame,
    key: str = "song_id",
    labels: tuple[str, ...] = ("song_name", "artist"),
    cfg: LeaderboardConfig = DEFAULT,
    time_col: str = "timestamp",
) -> DataFrame:
    """Count rows per (window, key) for every window holding at least one row of the key.

    Returns ``window_start, window_end, key, *labels, play_count``; labels come
    from the window's latest row (greatest time, then greatest labels, null
    lowest). Uses pane pre-aggregation when the window is a whole number of
    slides, and direct window expansion otherwise.
    """
    if cfg.panes_align:
        return roll_up_panes(spelled_counts(plays, key, labels, cfg, time_col), key, labels, cfg)
    windowed = sliding_windows(plays.select(time_col, key, *labels), cfg, time_col)
    aggs = [F.count(F.lit(1)).alias("play_count")]
    if labels:
        aggs.append(latest_label(*labels, time_col=time_col).alias("latest"))
    counted = windowed.groupBy("window_start", "window_end", key).agg(*aggs)
    cols = [F.col("window_start"), F.col("window_end"), F.col(key)]
    cols += [F.col("latest")[f].alias(f) for f in labels]
    cols.append(F.col("play_count").cast("bigint").alias("play_count"))
    return counted.select(*cols)


def window_counts(plays: DataFrame, cfg: LeaderboardConfig = DEFAULT, key: str = "song_id") -> DataFrame:
    """Plays per (window, key), without labels: ``window_start, window_end, key, play_count``."""
    return window_counts_with_labels(plays, key=key, labels=(), cfg=cfg)


def latest_attributes(plays: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """Song counts per window labelled with the name and artist of the window's latest play."""
    return window_counts_with_labels(plays, "song_id", ("song_name", "artist"), cfg)
