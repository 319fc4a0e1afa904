"""Removing runs of lines that were already seen, with DataFrame functions only.

Every document is a sequence of line ids. Prefix doubling names all stretches of
1, 2, 4, ... lines: the name of a stretch is made from the names of its halves, so
suffixes that agree on their first lines share a name, and the suffixes with one
name are an interval of the suffix array with that common prefix. Only which
suffixes share an interval, and the first of them, matters here, so the array is
never put in order.

A stretch counts from ``min_words`` words. For each line the shortest such
stretch that starts, and the shortest that ends, with it is looked up; a repeated
run of lines is exactly the union of its repeated shortest stretches. Lines in
the later copies are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.session import materialize


def _power_of_two(exponent: Column) -> Column:
    return F.get(F.array(*(F.lit(1 << k) for k in range(31))), exponent)


def _doubled(names: Column, words: Column, levels: int) -> Column:
    """Per level the names and word counts of the stretches of 2 ** level lines from each line on."""

    def double(done: Column, level: Column) -> Column:
        last = F.element_at(done, -1)
        step = _power_of_two(level)
        # Past the last line there is no second half, and get() gives null.
        return F.concat(
            done,
            F.array(
                F.transform(
                    last,
                    lambda x, i: F.struct(
                        F.when(F.get(last, i + step).isNotNull(), F.xxhash64(x["name"], F.get(last, i + step)["name"])).alias("name"),
                        (x["words"] + F.get(last, i + step)["words"]).alias("words"),
                    ),
                )
            ),
        )

    first = F.array(F.transform(names, lambda x, i: F.struct(x.alias("name"), F.get(words, i).alias("words"))))
    return F.aggregate(F.sequence(F.lit(0), F.lit(levels - 2)), first, double)


def _shortest(levels: Column, n: int, i: Column, min_words: int) -> Column:
    """End and name of the shortest stretch from line ``i`` with ``min_words`` words; null if there is none.

    Stretches of falling power-of-two lengths are appended while the words stay
    below the minimum; one more line then reaches it.
    """
    start = F.struct(i.cast("int").alias("end"), F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("name"))

    def extend(at: Column, level: Column) -> Column:
        block = F.get(F.get(levels, level), at["end"])
        longer = F.struct(
            (at["end"] + _power_of_two(level)).cast("int").alias("end"),
            (at["words"] + block["words"]).alias("words"),
            F.xxhash64(at["name"], block["name"]).alias("name"),
        )
        return F.when(at["words"] + block["words"] < min_words, longer).otherwise(at)

    below = F.aggregate(F.sequence(F.lit(n - 1), F.lit(0), F.lit(-1)), start, extend)
    return F.transform(
        F.array(below),
        lambda at: F.when(
            F.get(F.get(levels, F.lit(0)), at["end"]).isNotNull(),
            F.struct(
                (at["end"] + 1).alias("end"),
                F.xxhash64(at["name"], F.get(F.get(levels, F.lit(0)), at["end"])["name"]).alias("name"),
            ),
        ),
    )[0]


def _listed(lines: Column, levels: Column, n: int, min_words: int, backward: bool) -> Column:
    """Name, first line and end of the shortest stretch from each of ``lines``, which are reversed for ``backward``."""
    found = F.transform(lines, lambda x, i: F.struct(i.alias("at"), _shortest(levels, n, i, min_words).alias("to")))
    # A line that is long enough alone is the same stretch either way, so it is listed once.
    found = F.filter(found, lambda x: F.coalesce(x["to"]["end"] - x["at"] > int(backward), F.lit(False)))

    def place(x: Column) -> Column:
        a, b = F.get(lines, x["at"])["line"], F.get(lines, x["to"]["end"] - 1)["line"]
        begin, end = (b, a) if backward else (a, b)
        return F.struct(F.xxhash64(x["to"]["name"], F.lit(backward)).alias("name"), begin.alias("start"), (end + 1).alias("end"))

    return F.transform(found, place)


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """(name, doc_id, text_hash, start, end) of the shortest stretches that start or end with each line that has a word."""
    n = max(2, min_words.bit_length() + 1)
    lines = F.filter(
        F.transform(
            F.split("text", "\n"),
            lambda x, i: F.struct(
                i.alias("line"), F.xxhash64(x).alias("name"), F.regexp_count(x, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")
            ),
        ),
        lambda x: x["words"] > 0,
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("ahead"))
    rows = rows.withColumn("back", F.reverse("ahead"))
    levels = lambda side: _doubled(F.col(f"{side}.name"), F.col(f"{side}.words"), n)
    rows = rows.withColumns({"ahead_levels": levels("ahead"), "back_levels": levels("back")})
    both = F.concat(
        _listed(F.col("ahead"), F.col("ahead_levels"), n, min_words, False),
        _listed(F.col("back"), F.col("back_levels"), n, min_words, True),
    )
    return rows.select("doc_id", "text_hash", F.explode(both).alias("s")).select(
        "s.name", "doc_id", "text_hash", "s.start", "s.end"
    )


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines to delete: ``doc_id``, ``text_hash`` and ``runs``, an array of (start, end) line numbers, end exclusive.

    Documents are read in order of ``doc_id``; of copies within one document, which
    may overlap, the lines of the first stay. Documents without a repeated run are
    not listed. Equal rows count as one document, different texts under one id as
    several.
    """
    stretches = materialize(_stretches(docs.where("doc_id is not null"), min_words), "line_stretches")
    place = F.struct("doc_id", "text_hash", "start", "end")
    firsts = stretches.groupBy("name").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    # Stored, so that a line that many documents have can be split over tasks in the join.
    firsts = materialize(firsts.select("name", "first"), "line_firsts")
    later = stretches.join(firsts, "name").where(
        F.struct("doc_id", "text_hash", "start") > F.struct("first.doc_id", "first.text_hash", "first.start")
    )
    own = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(own, F.greatest("start", "first.end")).otherwise(F.col("start"))
    document = ["doc_id", "text_hash"]
    runs = later.select(*document, start.cast("int").alias("start"), F.col("end").cast("int").alias("end")).where("start < end")
    # Overlapping and touching runs become one.
    order = Window.partitionBy(*document).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*document, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy(*document).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50, counts_col: str = "line_dedup") -> DataFrame:
    """``docs`` with later copies of repeated runs of lines deleted from ``text``.

    Runs count from ``min_words`` words. All columns of ``docs`` stay; ``n_lines``
    and ``n_removed_lines`` are added in a struct named ``counts_col``. Null texts
    stay null and have no lines; a text of which nothing is left becomes empty.
    Equal rows are treated alike.
    """
    runs = repeated_lines(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), min_words)
    runs = materialize(runs.toDF("run_doc_id", "run_text_hash", "runs"), "line_runs")
    # The documents' own columns travel in one struct, so none can clash. Texts are shuffled
    # once to meet their runs, at every size: how many runs there are depends on the data.
    rows = docs.select(F.struct("*").alias("row"))
    same = (F.col("row.doc_id") == F.col("run_doc_id")) & (F.xxhash64("row.text") == F.col("run_text_hash"))
    joined = rows.join(runs.hint("merge"), same, "left")
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: (r["start"] <= i) & (i < r["end"])))
    cleaned = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    n_lines = F.when(F.col("row.text").isNull(), 0).otherwise(F.size(lines))
    n_kept = F.when(F.col("runs").isNull() | F.col("row.text").isNull(), n_lines).otherwise(F.size(kept))
    counts = F.struct(n_lines.alias("n_lines"), (n_lines - n_kept).alias("n_removed_lines"))
    # In a step of its own, since an alias of the last one may be called like a column used here.
    done = joined.select("row", cleaned.alias("cleaned"), counts.alias("counts"))
    own = [F.col("cleaned" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns]
    return done.select(*own, F.col("counts").alias(counts_col))
