"""Personal data in texts: fixed patterns, and identifiers learnt from their contexts.

E-mail and IP addresses, card numbers and telephone numbers are found by fixed
patterns with checks. They then serve as seeds: the words before them are
contexts, a context is trusted when nearly all identifier-like values that
follow it anywhere are known, and every value after a trusted context becomes
known as well, wherever else it stands. Repeated over the graph of contexts and
values until nothing new is found, this finds identifiers that no fixed pattern
describes. All work is done by DataFrame functions.

Positions are code points, ends exclusive. The expressions match what their plain
forms match; possessive repeats and look-behinds only keep them from trying a long
run of characters again from each of its places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitparade.session import materialize

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
# Kind and expression, in the order in which results list them.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Values with a digit that may be identifiers of another kind.
VALUE = r"(?<![\p{L}0-9._@-])(?:[A-Za-z]++[._@-])*+[A-Za-z]*+[0-9][A-Za-z0-9]*+(?:[._@-][A-Za-z0-9]++)*+"
KINDS = [*PATTERNS, "id"]


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: Column, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (
        F.when(kind == "ip", found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "id", (F.length(found) >= 6) & (F.length(digits) >= 4))
        .otherwise(True)
    )


def _matches(kind: str, pattern: str) -> Column:
    """All matches of a pattern in ``text``, each with the length of the gap before it and the words that end there."""
    # An array of one element binds what is found, so that each text is searched once and not once for each match.
    parts = F.struct(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("values"), F.split("text", pattern, -1).alias("gaps")
    )
    ends = lambda gaps: F.transform(gaps, _last_words)
    bound = F.transform(F.array(parts), lambda p: F.struct(p["values"].alias("values"), p["gaps"].alias("gaps"), ends(p["gaps"]).alias("ends")))

    def listed(p: Column) -> Column:
        # The two words before a match may be, or hold, earlier matches.
        earlier = lambda i: F.coalesce(F.concat(F.get(p["ends"], i), F.get(p["values"], i)), F.lit(""))
        return F.transform(
            p["values"],
            lambda found, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("i"),
                found.alias("value"),
                F.length(F.get(p["gaps"], i)).alias("gap"),
                F.concat(earlier(i - 2), earlier(i - 1), F.get(p["ends"], i)).alias("before"),
            ),
        )

    return F.transform(bound, listed)[0]


def _last_words(text: Column) -> Column:
    """The last two words of a text, whole, with the white space around them."""
    return F.transform(
        F.array(F.split(text, r"[\x20\x09-\x0D]+")),
        lambda words: F.array_join(F.slice(words, F.greatest(F.lit(1), F.size(words) - 2), F.lit(3)), " "),
    )[0]


def find_values(docs: DataFrame) -> DataFrame:
    """Every valid match per (doc_id, text_hash): ``kind``, ``start``, ``end``, ``value``, ``before``."""
    # Few texts hold any candidate, and only matches travel on.
    texts = docs.where(F.col("text").rlike("[0-9@]"))
    arrays = [
        F.when(F.col("text").contains("@"), _matches(kind, pattern)) if kind == "email" else _matches(kind, pattern)
        for kind, pattern in [*PATTERNS.items(), ("id", VALUE)]
    ]
    every = F.explode(F.flatten(F.array_compact(F.array(*arrays)))).alias("m")
    rows = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), every)
    rows = rows.select("doc_id", "text_hash", "m.*").dropDuplicates(["doc_id", "text_hash", "kind", "i"])
    order = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(order)
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
    return rows.where(_valid(F.col("kind"), F.col("value"))).select(
        "doc_id", "text_hash", "kind", "start", "end", "value", "before"
    )


def _unclaimed(values: DataFrame) -> DataFrame:
    """Without the candidates of kind ``id`` that overlap a span of a fixed pattern."""
    own = Window.partitionBy("doc_id", "text_hash")
    fixed_end, fixed_start = F.when(F.col("kind") != "id", F.col("end")), F.when(F.col("kind") != "id", F.col("start"))
    before = F.max(fixed_end).over(own.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    # Of the spans that start later, the nearest is the smallest seen from the end.
    after = F.min(fixed_start).over(own.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0))
    marked = values.withColumn("before_end", before).withColumn("after_start", after)
    free = (F.coalesce("before_end", F.lit(0)) <= F.col("start")) & (F.coalesce("after_start", F.col("end")) >= F.col("end"))
    return marked.where((F.col("kind") != "id") | free).drop("before_end", "after_start")


def learn_identifiers(values: DataFrame, min_known: int = 10, min_share: float = 0.9) -> DataFrame:
    """Values of kind ``id`` that trusted contexts disclose, one column ``value``.

    A context is the one or two words before a value. It is trusted when at least
    ``min_known`` distinct values after it are known and these are ``min_share`` of
    all distinct values after it. Known values only become more, so the search ends.
    """
    words = F.filter(F.split(F.lower("before"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    last = lambda n: F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " "))
    graph = values.select(F.explode(F.array_compact(F.array(last(1), last(2)))).alias("context"), "value", (F.col("kind") != "id").alias("known"))
    graph = materialize(graph.groupBy("context", "value").agg(F.max("known").alias("known")), "context_values")
    learnt = graph.select("value").limit(0)
    while True:
        marked = graph.join(learnt.withColumn("new", F.lit(True)), "value", "left")
        known = F.col("known") | F.coalesce("new", F.lit(False))
        scored = marked.groupBy("context").agg(F.sum(known.cast("long")).alias("known"), F.count("*").alias("n"))
        trusted = materialize(scored.where((F.col("known") >= min_known) & (F.col("known") >= min_share * F.col("n"))).select("context"), "trusted_contexts")
        found = materialize(graph.where("not known").join(trusted, "context").select("value").union(learnt).distinct(), "learnt_values")
        if found.count() == learnt.count():
            return learnt
        learnt = found


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data per row of ``docs``.

    Returns ``doc_id``, ``text_hash``, and ``found``: an array of (kind number, start,
    end) in order, where numbers index ``KINDS``. Null and empty texts have none;
    rows that repeat an id and a text are reported each.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    values = materialize(_unclaimed(find_values(docs)), "personal_values")
    learnt = learn_identifiers(values).withColumn("learnt", F.lit(True))
    spans = values.join(learnt, "value", "left").where("kind != 'id' or learnt")
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    place = F.struct(number.alias("kind"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    spans = spans.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(place)).alias("found"))
    spans = materialize(spans.toDF("span_doc_id", "span_hash", "found"), "personal_spans")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows["doc_id"].eqNullSafe(spans["span_doc_id"]) & (rows["text_hash"] == spans["span_hash"])
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.join(spans, same, "left").select("doc_id", "text_hash", F.coalesce("found", none).alias("found"))


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    kinds = F.array(*(F.lit(f"<{kind.upper()}>") for kind in KINDS))
    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        new = F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.get(kinds, s["kind"])).alias("out"))
        longer = F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
        return F.when(s["start"] >= done["at"], new).otherwise(longer)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(by_start, start, replace, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, whole).otherwise(text)
