"""Packing tokenized documents into training sequences without padding.

Documents are dealt into groups of about ``GROUP_DOCS``, which tasks pack on
their own. Of each document, whole windows fill sequences alone. The rest is cut
to a multiple of ``UNIT`` ids; combinations of two or three such lengths that
fill a window exactly are enumerated, and non-negative least squares finds how
often to repeat each so that together they use up the group's length histogram.
The counts are rounded down to what the histogram holds, further combinations are
taken greedily, and what remains is laid end to end and cut at the windows'
edges. The last, unfilled window is cut into sequences whose lengths are powers
of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import sorted_groups, texts_of
from hitparade.llm.tokens import encoder, slices

GROUP_DOCS, UNIT = 4096, 32


@lru_cache(maxsize=4)
def combinations(units: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill ``units`` with two or three lengths, and how often each uses each length."""
    parts = [(a, b, 0) for a in range(1, units) for b in range(a, units) if a + b == units]
    parts += [(a, b, units - a - b) for a in range(1, units) for b in range(a, units) if units - a - b >= b]
    parts = np.array(parts, np.int64).reshape(-1, 3)
    uses = np.zeros((units, len(parts)))
    for column in parts.T:
        np.add.at(uses, (column, np.arange(len(parts))), 1)
    uses[0] = 0
    return parts, uses


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings a @ x nearest to b, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        if slope.max(initial=-np.inf) <= tolerance:
            break
        active[slope.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (best <= 0)
            if not low.any():
                x = best
                break
            share = (x[low] / np.maximum(x[low] - best[low], 1e-300)).min()
            x = x + share * (best - x)
            active &= x > tolerance
            x[~active] = 0
    return x


def repeats(histogram: np.ndarray) -> np.ndarray:
    """How often to use each combination without using any length more often than it occurs."""
    parts, uses = combinations(len(histogram))
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    wanted = np.floor(non_negative_least_squares(uses, left.astype(float)) + 1e-6).astype(np.int64)
    times = np.zeros(len(parts), np.int64)
    # First the solution, then whatever else still fits, long pieces first.
    for order, limit in ((np.argsort(-wanted, kind="stable"), wanted), (np.argsort(-parts.max(axis=1), kind="stable"), None)):
        for c in order.tolist():
            need = uses[:, c]
            some = int((left[need > 0] // need[need > 0]).min())
            some = some if limit is None else min(some, int(limit[c]))
            if some > 0:
                times[c] += some
                left -= (some * need).astype(np.int64)
    return times


def pack(lengths: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Place documents of these lengths: arrays ``doc``, ``start``, ``length``, ``sequence``, ``offset`` of pieces."""
    pieces: list[tuple[np.ndarray, ...]] = []
    doc = np.arange(len(lengths))
    whole = lengths // window
    owner = np.repeat(doc, whole)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
    pieces.append((owner, number * window, np.full(len(owner), window), np.arange(len(owner)), np.zeros(len(owner), np.int64)))
    sequences = len(owner)

    rest = lengths - whole * window
    unit = min(UNIT, window)
    bins = rest // unit
    times = repeats(np.bincount(bins, minlength=window // unit))
    queues = {u: doc[bins == u] for u in range(1, window // unit)}
    taken = dict.fromkeys(queues, 0)
    placed = np.zeros(len(lengths), np.int64)
    for c in np.flatnonzero(times).tolist():
        offset, ids = 0, sequences + np.arange(times[c])
        for u in combinations(window // unit)[0][c].tolist():
            if u:
                docs = queues[u][taken[u] : taken[u] + times[c]]
                taken[u] += int(times[c])
                placed[docs] = u * unit
                pieces.append((docs, whole[docs] * window, placed[docs], ids, np.full(len(docs), offset)))
                offset += u * unit
        sequences += int(times[c])

    loose = rest - placed
    docs = np.flatnonzero(loose)
    ends = np.cumsum(loose[docs])
    total = int(ends[-1]) if len(ends) else 0
    edges = list(range(0, total + 1, window))
    while edges[-1] < total:
        edges.append(edges[-1] + (1 << ((total - edges[-1]).bit_length() - 1)))
    cuts = np.unique(np.concatenate([[0], ends, edges]).astype(np.int64))
    begin, size = cuts[:-1], np.diff(cuts)
    at = np.searchsorted(ends, begin, side="right")
    inside = begin - (ends[at] - loose[docs][at]) if len(begin) else begin
    sequence = np.searchsorted(edges, begin, side="right") - 1
    owner = docs[at] if len(begin) else begin
    start = whole[owner] * window + placed[owner] + inside
    pieces.append((owner, start, size, sequences + sequence, begin - np.array(edges)[sequence]))
    names = ("doc", "start", "length", "sequence", "offset")
    return {name: np.concatenate(column).astype(np.int64) for name, column in zip(names, zip(*pieces, strict=True), strict=True)}


def packed_pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048) -> DataFrame:
    """Tokenize and pack the texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per piece of a document: ``doc_id``, ``start``, ``length``,
    ``ids_crc32`` (of its ids as little-endian u32), ``doc_tokens``,
    ``sequence_id``, ``offset`` and ``ids``. Pieces of a sequence lie gapless from
    0; sequences hold ``window`` ids or a power of two. A null or empty text has
    the end id alone; repeated rows are packed each.
    """
    if window < 2 or window & (window - 1):
        raise ValueError("the window must be a power of two")
    groups = max(1, -(-docs.count() // GROUP_DOCS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        end = np.array([end_id], tokens.dtype).tobytes()
        for batch in batches:
            begin = 0
            for texts in slices(texts_of(batch.column(2))):
                ids = [x + end for x in tokens.encode(texts)]
                yield pa.record_batch(
                    {
                        "pack_group": batch.column(0).slice(begin, len(ids)),
                        "doc_id": batch.column(1).slice(begin, len(ids)),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                begin += len(ids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = encoder(tokenizer).dtype
        for (group,), rows in sorted_groups(batches, 1):
            ids = [np.frombuffer(x, dtype) for x in rows.column(2).to_pylist()]
            lengths = np.array([len(x) for x in ids])
            found = pack(lengths, window)
            order = np.lexsort((found["start"], found["doc"]))
            for some in np.array_split(order, 1 + int(lengths.sum()) // (1 << 22)):
                piece = {k: v[some] for k, v in found.items()}
                own = [ids[d][s : s + n].astype("<u4") for d, s, n in zip(piece["doc"], piece["start"], piece["length"], strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column(1).take(piece["doc"]).combine_chunks(),
                        "start": piece["start"],
                        "length": piece["length"],
                        "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64()),
                        "doc_tokens": lengths[piece["doc"]],
                        "sequence_id": (group << 32) + piece["sequence"],
                        "offset": piece["offset"],
                        "ids": pa.array([x.tobytes() for x in own], pa.binary()),
                    }
                )

    group = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("long")
    encoded = docs.select(group.alias("pack_group"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "pack_group long, doc_id long, ids binary"
    )
    return encoded.repartition("pack_group").sortWithinPartitions("pack_group", "doc_id", "ids").mapInArrow(
        place,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
