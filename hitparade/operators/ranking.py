"""Charts, per-song peaks and the running peak board.

Rank order is always ``play_count`` descending, then the key ascending by code
point (Spark compares strings as UTF-8 bytes, which is code point order), so
ties never depend on arrival order or partitioning.

Two results come out of the same window counts:

* the window chart: the K most played songs *within* each window;
* the peak board: the K songs with the highest count in *any single window so
  far*. A song's board entry only changes when it beats its own record, and an
  equal later count never replaces the earlier window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.config import DEFAULT, LeaderboardConfig
from hitparade.schemas import CHART_COLUMNS, PEAK_COLUMNS, RANKED_PEAK_COLUMNS
from hitparade.session import materialize


def rank_order(key: str = "song_id") -> list[Column]:
    """Rank order: count descending, then key ascending."""
    return [F.col("play_count").desc(), F.col(key).asc()]


def rank_positions(counts: DataFrame, key: str = "song_id", partition: tuple[str, ...] = ("window_end",)) -> DataFrame:
    """Number each row within its window, 1, 2, 3 without gaps or ties."""
    w = Window.partitionBy(*partition).orderBy(*rank_order(key))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def all_positions(counts: DataFrame, key: str = "song_id") -> DataFrame:
    """``rank_positions`` for windows of any size: no task holds a whole window.

    Rows are sorted across tasks by window and rank order. A row's rank is its place in
    its task plus the number of rows that earlier tasks hold of its window.
    """
    order = [F.col("window_end").asc(), *rank_order(key)]
    placed = counts.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the task's number in its upper bits and the row's place in the lower 33.
    placed = materialize(placed.withColumn("_place", F.monotonically_increasing_id()), "sorted_counts")
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    runs = placed.groupBy("window_end", "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("window_end").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) + 1 - F.col("_first")
    shifts = runs.select("window_end", "_task", before.alias("_shift"))
    # There are hardly more shifts than windows and tasks together, so the counts stay where they are.
    ranked = placed.join(F.broadcast(shifts), ["window_end", "_task"]).withColumn("rank", F.col("_place") + F.col("_shift"))
    return ranked.select(*counts.columns, "rank")


def top_k_per_window(
    counts: DataFrame,
    k: int,
    key: str = "song_id",
    partition: tuple[str, ...] = ("window_end",),
) -> DataFrame:
    """Keep the first ``k`` rows of each window in rank order, with their rank.

    Written as ``row_number() <= k`` so the planner inserts a partial
    ``WindowGroupLimit`` before the shuffle: at most ``k`` rows per window
    leave each map task, however many songs a window holds.
    """
    return rank_positions(counts, key, partition).where(F.col("rank") <= F.lit(k))


def window_top_k(counts: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """The window chart in flat form: one row per (window, rank)."""
    return top_k_per_window(counts, cfg.k).select(*CHART_COLUMNS)


def _peak_key() -> Column:
    """Orders one song's candidate peaks: higher count first, then the earlier window."""
    return F.struct(
        F.col("play_count"),
        (-F.col("window_end")).alias("neg_end"),
        F.col("window_start"),
        F.col("song_name"),
        F.col("artist"),
    )


def _unpack_peak(col: str = "best") -> list[Column]:
    return [
        F.col(f"{col}.song_name").alias("song_name"),
        F.col(f"{col}.artist").alias("artist"),
        F.col(f"{col}.play_count").alias("play_count"),
        F.col(f"{col}.window_start").alias("window_start"),
        (-F.col(f"{col}.neg_end")).alias("window_end"),
    ]


def peak_counts(counts: DataFrame) -> DataFrame:
    """Each song's highest window count, labelled by the earliest window reaching it.

    One row per song: ``song_id, song_name, artist, play_count, window_start,
    window_end``. A map-side partial aggregate runs before the shuffle on
    ``song_id``, so a hot song sends one row per map task.
    """
    best = counts.groupBy("song_id").agg(F.max(_peak_key()).alias("best"))
    return best.select(F.col("song_id"), *_unpack_peak()).select(*PEAK_COLUMNS)


def merge_peaks(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new per-song peaks into stored ones.

    Per song the stored row stays unless the new peak is strictly greater, in
    which case the new row replaces it whole. Songs in only one input keep
    their row. Implemented as a union and a per-song arg-max rather than a join:
    one shuffle on ``song_id`` with map-side combining.
    """
    tagged = stored.select(*PEAK_COLUMNS).withColumn("_new", F.lit(0)).unionByName(
        new.select(*PEAK_COLUMNS).withColumn("_new", F.lit(1))
    )
    # On equal counts the stored row wins: its -0 beats the new row's -1.
    key = F.struct(
        F.col("play_count"),
        (-F.col("_new")).alias("neg_new"),
        F.col("song_name"),
        F.col("artist"),
        F.col("window_start"),
        F.col("window_end"),
    )
    best = tagged.groupBy("song_id").agg(F.max(key).alias("best"))
    return best.select(
        "song_id",
        F.col("best.song_name").alias("song_name"),
        F.col("best.artist").alias("artist"),
        F.col("best.play_count").alias("play_count"),
        F.col("best.window_start").alias("window_start"),
        F.col("best.window_end").alias("window_end"),
    )


def top_k_peaks(peaks: DataFrame, k: int) -> DataFrame:
    """The first ``k`` peaks in rank order, with ``rank``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: a top-k per
    partition and a merge of k-row lists, never a global sort. The rank is then
    numbered over those k rows only.
    """
    top = peaks.orderBy(*rank_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order())).cast("bigint"))
    return ranked.select(*RANKED_PEAK_COLUMNS)


def peak_top_k(counts: DataFrame, cfg: LeaderboardConfig = DEFAULT) -> DataFrame:
    """The final leaderboard: the K songs with the highest single-window peaks."""
    return top_k_peaks(peak_counts(counts), cfg.k)


# ---------------------------------------------------------------------------
# Board history
# ---------------------------------------------------------------------------


def best_per_song_top_k(entries: DataFrame, group: list[str], k: int) -> DataFrame:
    """Per group: keep each song's best entry, then the first ``k`` songs in rank order."""
    best = entries.groupBy(*group, "song_id").agg(F.max(_peak_key()).alias("best"))
    flat = best.select(*group, "song_id", *_unpack_peak())
    return top_k_per_window(flat, k, partition=tuple(group))


def record_entries(charts: DataFrame, seed: DataFrame | None) -> DataFrame:
    """Chart entries that beat every earlier count of the same song.

    Only these can ever change a board. ``order_key`` is the entry's window end;
    seed rows, known before every window, take the lowest key.
    """
    entries = charts.select(*PEAK_COLUMNS).withColumn("order_key", F.col("window_end"))
    if seed is not None:
        entries = seed.select(*PEAK_COLUMNS).withColumn("order_key", F.lit(-(2**62)).cast("bigint")).unionByName(
            entries
        )
    w = (
        Window.partitionBy("song_id")
        .orderBy("order_key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev = F.max("play_count").over(w)
    return entries.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("play_count") > F.col("_prev"))
    ).drop("_prev")


def board_history(
    charts: DataFrame,
    cfg: LeaderboardConfig = DEFAULT,
    seed: DataFrame | None = None,
    keep_peak_bounds: bool = False,
    points: DataFrame | None = None,
) -> DataFrame:
    """The running peak board after each window, labelled by that window.

    ``charts`` holds each window's top-K counts (``window_start, window_end,
    song_id, song_name, artist, play_count``); a count outside its own window's
    top K can never reach a board, so the chart is the exact candidate set.
    ``seed`` is an optional earlier board or peak table (``PEAK`` columns) that
    precedes every window.

    Plan, all of it bounded by K and the number of windows, never by plays:

    1. keep the entries that beat the song's earlier record (per-song window);
    2. cut time into buckets of ``cfg.board_bucket_ms``; the board at the start
       of bucket ``b`` is the top K of all entries in earlier buckets. It is
       assembled from power-of-two block summaries (a Fenwick decomposition):
       each entry joins the top-K summary of every block holding it, and each
       bucket unions the at most log2(#buckets) blocks covering ``[0, b)``;
    3. within a bucket, each window takes that seed plus the bucket's entries up
       to its own end, keeps each song's best entry and ranks the first K.

    ``points`` optionally says when each board is read: rows ``window_start,
    window_end, point`` give the board over entries of windows ending at or
    before ``point``, labelled by that window. By default every chart window is
    read at its own end.

    Returns ``window_start, window_end, rank, song_id, song_name, artist,
    play_count`` (plus ``peak_start, peak_end`` with ``keep_peak_bounds``).
    """
    k = cfg.k
    spark = charts.sparkSession
    # The chart is read several times below; start each read from one stored copy.
    charts = materialize(charts.select(*PEAK_COLUMNS), "board_candidates")
    records = materialize(record_entries(charts, seed), "board_records")
    if points is None:
        windows = charts.select("window_start", "window_end").distinct().withColumn("point", F.col("window_end"))
    else:
        windows = points.select("window_start", "window_end", "point")

    bounds = windows.agg(F.min("point").alias("lo"), F.max("point").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return _empty_board(spark, keep_peak_bounds)
    lo_bucket = bounds["lo"] // cfg.board_bucket_ms
    hi_bucket = bounds["hi"] // cfg.board_bucket_ms
    # Bucket 0 is reserved for the seed, so real buckets start at 1.
    levels = max(1, int(hi_bucket - lo_bucket + 2).bit_length())

    def bucket_of(col: str) -> Column:
        return F.floor(F.col(col) / F.lit(cfg.board_bucket_ms)).cast("bigint") - F.lit(lo_bucket - 1)

    records = records.withColumn(
        "bucket",
        F.when(F.col("order_key") < F.lit(-(2**61)), F.lit(0).cast("bigint")).otherwise(bucket_of("order_key")),
    )
    windows = windows.withColumn("bucket", bucket_of("point"))

    # Step 2a: block summaries. Level L, block j covers buckets [j * 2^L, (j + 1) * 2^L).
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    leveled = records.select("*", level).withColumn("block", F.expr("bucket >> level"))
    blocks = best_per_song_top_k(leveled, ["level", "block"], k).drop("rank")

    # Step 2b: each bucket's covering blocks, one per set bit of b.
    need = windows.select("bucket").distinct()
    cover = (
        need.select("bucket", level)
        .where(F.expr("(bucket >> level) & 1 = 1"))
        .withColumn("block", F.expr("(bucket >> level) - 1"))
    )
    seeds = cover.join(blocks, ["level", "block"]).drop("level", "block")
    seeds = best_per_song_top_k(seeds, ["bucket"], k).drop("rank")

    # Step 3: per window, the bucket seed plus this bucket's entries so far.
    wins = windows.select(
        "bucket", F.col("window_start").alias("w_start"), F.col("window_end").alias("w_end"), "point"
    )
    from_seed = wins.join(seeds, "bucket").select("bucket", "w_start", "w_end", *PEAK_COLUMNS)
    # Entries in a point's own bucket are chart rows, so their window end is their time.
    in_bucket = records.select(F.col("bucket").alias("r_bucket"), *PEAK_COLUMNS)
    from_bucket = wins.join(
        in_bucket, (F.col("bucket") == F.col("r_bucket")) & (F.col("window_end") <= F.col("point"))
    ).select("bucket", "w_start", "w_end", *PEAK_COLUMNS)
    boards = best_per_song_top_k(from_seed.unionByName(from_bucket), ["bucket", "w_start", "w_end"], k)
    cols = [
        F.col("w_start").alias("window_start"),
        F.col("w_end").alias("window_end"),
        "rank",
        "song_id",
        "song_name",
        "artist",
        "play_count",
    ]
    if keep_peak_bounds:
        cols += [F.col("window_start").alias("peak_start"), F.col("window_end").alias("peak_end")]
    return boards.select(*cols)


def board_changes(boards: DataFrame) -> DataFrame:
    """What changes from each board to the next: songs that ``entered``, ``left`` or ``raised`` their count.

    ``boards`` is read twice, so pass a stored table. Each board is joined with the
    one before it, moved to the next window; only the windows themselves, one row
    each, are put in one order. Labels come from the new board, for songs that left
    from the one before. The first board is compared with an empty one.
    """
    order = Window.orderBy("window_end")
    windows = boards.select("window_start", "window_end").distinct()
    following = windows.select(
        F.col("window_end").alias("old_end"),
        F.lead("window_start").over(order).alias("next_start"),
        F.lead("window_end").over(order).alias("next_end"),
    ).where("next_end is not null")
    old = boards.withColumnRenamed("window_end", "old_end").join(following, "old_end").alias("old")
    new = boards.alias("new")
    same_song = F.col("new.song_id").eqNullSafe(F.col("old.song_id"))
    both = new.join(old, (F.col("new.window_end") == F.col("old.next_end")) & same_song, "full")
    left = F.col("new.play_count").isNull()
    entered = F.col("old.play_count").isNull()
    label = lambda name: F.when(left, F.col(f"old.{name}")).otherwise(F.col(f"new.{name}")).alias(name)
    return both.where(left | entered | (F.col("new.play_count") > F.col("old.play_count"))).select(
        F.coalesce("new.window_start", "old.next_start").alias("window_start"),
        F.coalesce("new.window_end", "old.next_end").alias("window_end"),
        label("song_id"),
        F.when(entered, "entered").when(left, "left").otherwise("raised").alias("change"),
        *map(label, ["song_name", "artist", "play_count"]),
        F.col("old.play_count").alias("previous_count"),
    )


def _empty_board(spark, keep_peak_bounds: bool) -> DataFrame:
    schema = (
        "window_start bigint, window_end bigint, rank bigint, song_id string, "
        "song_name string, artist string, play_count bigint"
    )
    if keep_peak_bounds:
        schema += ", peak_start bigint, peak_end bigint"
    return spark.createDataFrame([], schema)
