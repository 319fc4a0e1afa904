"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Two texts link when the sets of their distinct n-word shingles overlap enough.
Equal sets are folded into one representative; the others are found by
T-occurrence search, first on sketches, then on whole texts:

* **Sketches.** Of each set the ``SKETCH`` lowest hashes are kept. The lowest hashes
  of a pair's union are a random sample of it, so the sketches of a linked pair
  share at least ``least_shared`` hashes, except with a probability of at most
  ``MISS`` (and without any such chance where the union is no larger than a
  sketch). A text with fewer hashes that others have too is done. The rest meet in
  blocks: sketches that share T hashes also share one among all but the last T - 1
  of each, in whatever global order; rare ones come first, so that a common passage
  seldom makes a block. Components of sketches that share T hashes are the
  candidate groups.
* **Texts.** Only texts of candidate groups move, each to its one group, where
  overlaps are exact.

Either search goes through the inverted lists of a block for the sets that occur on
at least T lists of a query set: the short lists are merged, through a heap unless
they are large, and the long ones are only probed for what the merge found
(DivideSkip). Only components are asked for, so sets known to be connected are not
compared again.

Blocks above ``PART_BYTES`` are split: first each part is searched together with the
block's first text, which joins most of a large group of near copies at a cost in
proportion to it; what is then still apart is compared part by part, so no link is
lost and no task holds a whole group.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import sorted_groups, texts_of
from hitparade.llm.components import connected_components
from hitparade.session import materialize

# Lowest hashes kept of a set, and the chance at which the sketches of a linked pair may share too few of them.
SKETCH, MISS = 32, 1e-9
# Bytes of texts or sketches in one part of a block, which a task holds at a time.
PART_BYTES = 16 << 20
# DivideSkip's weight of merging against probing.
MU = 0.002
# Entries up to which short lists are merged through a heap in Python.
HEAP_ENTRIES = 256
# More lists than any text can be on.
NEVER = 1 << 40


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a text.

    Words are what ASCII white space separates; A to Z count as lower case. A
    text of fewer words is one shingle; a null or wordless text has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def least_shared(percent: int) -> int:
    """How many shingles two full sketches share at a similarity of ``percent`` / 100, but for a chance of ``MISS``."""
    share, below = percent / 100, 0.0
    for shared in range(SKETCH):
        below += math.comb(SKETCH, shared) * share**shared * (1 - share) ** (SKETCH - shared)
        if below > MISS:
            return shared
    return SKETCH


def set_sketches(docs: DataFrame, size: int) -> DataFrame:
    """Of each (id, text): the set's size, two 64-bit fingerprints of it, and its lowest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, size) for text in texts_of(batch.column(1))]
            with np.errstate(over="ignore"):
                sums = [int((s * (s >> 7 | 1)).sum()) for s in sets]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "print_a": pa.array([int(np.bitwise_xor.reduce(s)) if len(s) else 0 for s in sets], pa.int64()),
                    "print_b": pa.array(sums, pa.int64()),
                    "sketch": pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print_a long, print_b long, sketch array<long>")


def merged(lists: list[np.ndarray]) -> np.ndarray:
    """Sorted lists as one sorted list, through a heap, or by numpy's merging of sorted runs where they are large."""
    if sum(map(len, lists)) <= HEAP_ENTRIES:
        return np.fromiter(heapq.merge(*(x.tolist() for x in lists)), np.int64)
    return np.sort(np.concatenate(lists), kind="stable")


class InvertedLists:
    """The texts of a block by shingle, searched for texts on at least T lists of a query text."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = len(sets)
        owners = np.repeat(np.arange(self.n), [len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        shingles, self.owners = shingles[order], owners[order]
        self.starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
        self.counts = np.diff(np.r_[self.starts, len(shingles)])
        self.heads = shingles[self.starts]
        # List number and text in one integer: sorted, so any list can be probed by binary search.
        self.entries = np.repeat(np.arange(len(self.starts)), self.counts) * self.n + self.owners

    def shared(self) -> np.ndarray:
        """How many shingles of each text another text has too."""
        return np.bincount(self.owners[np.repeat(self.counts > 1, self.counts)], minlength=self.n)

    def search(self, query: np.ndarray, least: int, needed: np.ndarray) -> np.ndarray:
        """The texts that are on at least ``needed`` lists (a number per text) of the shingles ``query``.

        The longest lists, fewer than ``least``, are set aside and the others
        merged. A text can only be found if the merge meets it on all but the
        number of lists set aside; such texts are then looked up in the long
        lists. ``least`` is a lower bound of what any text needs.
        """
        lists = np.searchsorted(self.heads, query)
        lists = lists[self.counts[lists] > 1]
        if len(lists) < least:
            return np.empty(0, np.int64)
        lists = lists[np.argsort(self.counts[lists], kind="stable")]
        aside = min(least - 1, int(least / (MU * np.log2(self.counts[lists[-1]] + 1) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        run = merged([self.owners[self.starts[k] : self.starts[k] + self.counts[k]] for k in short.tolist()])
        heads = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        texts, times = run[heads], np.diff(np.r_[heads, len(run)])
        likely = times >= needed[texts] - aside
        texts, times = texts[likely], times[likely]
        found = [np.empty(0, np.int64)]
        for at in range(0, len(texts), 256):
            some = texts[at : at + 256]
            wanted = long[:, None] * self.n + some
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            total = times[at : at + 256] + (self.entries[place] == wanted).sum(axis=0)
            found.append(some[total >= needed[some]])
        return np.concatenate(found)


def joined_in_block(sets: list[np.ndarray], percent: int, shares: np.ndarray | None = None) -> list[int]:
    """For each set the index of its component's first set, linked where 100 x overlap >= percent x union.

    With ``shares``, sets link that have in common the larger of their two numbers in it.
    """
    first = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    lists = InvertedLists(sets)
    least = -(-percent * sizes // 100) if shares is None else shares
    # A text can only link if others share enough of its shingles.
    likely = lists.shared() >= least
    done = np.zeros(len(sets), bool)
    top, most = 0, 1
    # The largest component need not be asked: any pair across components has a text outside of it.
    while len(waiting := np.flatnonzero(likely & ~done & (first != top))):
        for asked in waiting.tolist():
            if first[asked] == top:
                continue
            done[asked] = True
            if shares is None:
                needed = -(-percent * (sizes + sizes[asked]) // (100 + percent))
            else:
                needed = np.maximum(shares, shares[asked])
            needed[done | (first == first[asked])] = NEVER
            found = lists.search(sets[asked], int(least[asked]), needed)
            if not len(found):
                continue
            linked = np.unique(first[[asked, *found]])
            both = np.isin(first, linked)
            first[both] = linked[0]
            if (texts := int(both.sum())) > most or top in linked:
                top, most = linked[0], texts
    return first.tolist()


def _search(members: DataFrame, joined: Callable[[pa.Table], list[int]]) -> DataFrame:
    """Edges found in the parts of blocks, stored; ``joined`` gives each row of a part the first row of its component."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in sorted_groups(batches, 4):
            if rows.num_rows > 1:
                rows = rows.combine_chunks()
                ids, roots = rows["doc_id"].to_numpy(), np.array(joined(rows))
                linked = ids != ids[roots]
                yield pa.record_batch({"a": ids[linked], "b": ids[roots][linked]})

    keys = ["block", "kind", "part_a", "part_b"]
    rows = members.select(*keys, "doc_id", "shares", "load").repartition(*keys).sortWithinPartitions(*keys, "doc_id")
    return materialize(rows.mapInArrow(run, "a long, b long"), "shingle_links")


def _parts(weight: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(weight / PART_BYTES)).cast("long")


def _linked(rows: DataFrame, joined: Callable[[pa.Table], list[int]]) -> DataFrame:
    """Edges that connect what is linked inside each block.

    ``rows`` is a stored table of ``block``, ``doc_id``, ``weight`` (bytes),
    ``shares`` and ``load``. Blocks above ``PART_BYTES`` are searched in parts.
    """
    zero = F.lit(0).cast("long")
    whole = {"kind": zero, "part_a": zero, "part_b": zero}
    blocks = rows.groupBy("block").agg(F.sum("weight").alias("weight"), F.min("doc_id").alias("hub"))
    large = blocks.where(F.col("weight") > PART_BYTES).select("block", "hub", _parts(F.col("weight")).alias("parts"))
    large = materialize(large, "large_blocks")
    if large.isEmpty():
        return _search(rows.withColumns(whole), joined)
    split = rows.join(large, "block")
    dealt = split.where("doc_id != hub").withColumns(whole | {"part_b": F.pmod(F.xxhash64("doc_id"), "parts")})
    hubs = split.where("doc_id = hub").withColumns(whole | {"part_b": F.explode(F.sequence(zero, F.col("parts") - 1))})
    small = rows.join(large, "block", "left_anti").withColumns(whole)
    found = _search(small.unionByName(dealt.union(hubs).drop("hub", "parts")), joined)
    return found.union(_search(_still_apart(split.drop("hub", "parts"), found), joined))


def _still_apart(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of split blocks to compare again: those of different components, part against part.

    A block's largest component needs no comparison within itself, so its parts
    only meet the parts of the block's other texts, which also meet each other.
    """
    nodes = connected_components(found).withColumnRenamed("node", "doc_id")
    placed = rows.join(nodes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = materialize(placed, "split_blocks")
    by_component = placed.groupBy("block", "component").agg(F.sum("weight").alias("weight"))
    totals = by_component.groupBy("block").agg(
        F.sum("weight").alias("weight"), F.max(F.struct("weight", "component")).alias("top"), F.count("*").alias("components")
    )
    totals = totals.where("components > 1").select(
        "block", F.col("top.component").alias("top"), _parts(F.col("top.weight")).alias("top_parts"),
        _parts(F.col("weight") - F.col("top.weight")).alias("parts"),
    )
    split = placed.join(materialize(totals, "split_totals"), "block")
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    one, two = F.lit(1).cast("long"), F.lit(2).cast("long")
    digest = F.xxhash64("doc_id")
    top = split.where("component = top").withColumns(
        {"kind": one, "part_a": spread("parts"), "part_b": F.pmod(digest, "top_parts")}
    )
    others = split.where("component != top").withColumn("part", F.pmod(digest, "parts"))
    against = others.withColumns({"kind": one, "part_a": F.col("part"), "part_b": spread("top_parts")})
    among = others.where("parts > 1").withColumn("other", spread("parts")).withColumns(
        {"kind": two, "part_a": F.least("part", "other"), "part_b": F.greatest("part", "other")}
    )
    columns = ["block", "kind", "part_a", "part_b", "doc_id", "shares", "load"]
    return top.select(columns).union(against.select(columns)).union(among.select(columns))


def _sketch_rows(firsts: DataFrame, percent: int) -> DataFrame:
    """Each text's shared sketch hashes, once for each hash that leads it to a block.

    Only texts whose sketch has enough hashes in common with others get a row.
    """
    # A small set is its own sketch, of which a linked one shares its part.
    shares = F.least(F.lit(least_shared(percent)), F.ceil(F.size("sketch") * percent / 100)).cast("long")
    every = firsts.select("doc_id", shares.alias("shares"), F.explode("sketch").alias("token"))
    common = every.groupBy("token").agg(F.count("*").alias("texts")).where("texts > 1")
    # One plan at every size: the shared hashes grow with the texts.
    held = every.join(common.hint("merge"), "token").groupBy("doc_id").agg(
        F.min("shares").alias("shares"), F.sort_array(F.collect_set(F.struct("texts", "token")))["token"].alias("common")
    )
    leading = F.slice("common", F.lit(1), (F.size("common") - F.col("shares") + 1).cast("int"))
    # 31 bits of a hash are enough to find candidates; an accidental match only adds one.
    short = F.transform("common", lambda token: token.bitwiseAND(0x7FFFFFFF).cast("int"))
    return held.where("size(common) >= shares").select(
        F.explode(leading).alias("block"), "doc_id", (F.size("common") * 8).alias("weight"), "shares", short.alias("load")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, percent: int = 85
) -> DataFrame:
    """Components of texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links. Null, empty and
    wordless texts link with nothing. Rows with a null id have a null component;
    rows that repeat an id count as one node. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = materialize(set_sketches(docs, size), "shingle_sketches")
    same = ["n_shingles", "print_a", "print_b"]
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy(*same).agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
    classes = materialize(classes.select(*same, "first.*").withColumnRenamed("doc_id", "first_id"), "shingle_classes")
    copies = full.select("doc_id", *same).join(classes.select("first_id", *same), same)
    copies = copies.where("doc_id != first_id").select("doc_id", "first_id")

    def alike(rows: pa.Table) -> list[int]:
        load = rows["load"].combine_chunks()
        ends = np.cumsum(load.value_lengths().to_numpy())
        sketches = [np.unique(s) for s in np.split(load.flatten().to_numpy(), ends[:-1])]
        return joined_in_block(sketches, percent, rows["shares"].to_numpy())

    def similar(rows: pa.Table) -> list[int]:
        return joined_in_block([shingle_set(t, size) for t in texts_of(rows["load"].combine_chunks())], percent)

    firsts = classes.select(F.col("first_id").alias("doc_id"), "sketch")
    candidates = connected_components(_linked(materialize(_sketch_rows(firsts, percent), "sketch_blocks"), alike))
    groups = candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    texts = docs.join(groups.hint("merge"), "doc_id").distinct().select(
        "block", "doc_id", F.octet_length("text").alias("weight"), F.lit(0).cast("long").alias("shares"), F.col("text").alias("load")
    )
    found = _linked(materialize(texts.where("load is not null"), "candidate_texts"), similar)
    nodes = connected_components(found.union(copies)).withColumnRenamed("node", "doc_id")
    return sets.select("doc_id", "n_shingles").join(nodes, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
