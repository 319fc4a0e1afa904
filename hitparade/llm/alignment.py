"""Which tokens of two tokenizers cover the same bytes of a text.

Tokens of both tokenizers overlap in chains. Every token points to the token of the
other side that reaches farthest right among those it overlaps; following the
pointers, doubled in each step for all texts of a batch at once, ends at the token
where both sides stop together. Tokens with the same end form a group.

The last tokens of a group's sides end together and are linked. How often two ids
are linked in the whole corpus tells how usual each link is.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.tokens import slices
from hitparade.session import materialize

# At most this many id pairs can each hold more than this part of all links.
FREQUENT_PAIRS = 1 << 18
# The pattern that parts words in byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary from a ``tokenizers`` file; special tokens in a text are plain text.

    Where ids follow the order of merges, the faster ``tiktoken`` library gives the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = True
        letters, settings = byte_letters(), json.loads(self.library.to_str())
        special = {token["content"] for token in settings["added_tokens"]}
        vocabulary = settings["model"]["vocab"]
        self.bytes = [b""] * self.library.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in special else bytes(map(letters.__getitem__, token))
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in settings["model"]["merges"]]
        splits = settings["pre_tokenizer"] or {}
        self.ranked = None
        if merged == sorted(merged) and splits.get("use_regex") and not splits["add_prefix_space"] and not settings["normalizer"]:
            import tiktoken

            ranks = {self.bytes[i]: i for token, i in vocabulary.items() if token not in special}
            self.ranked = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        if self.ranked:
            return [self.ranked.encode_ordinary(t) for t in texts]
        return [x.ids for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """A SentencePiece vocabulary; pieces stand for their text's bytes, with spaces for U+2581."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        return self.library.encode(texts, num_threads=1)


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last A token of each A and each B token's group, from the rising byte offsets where tokens end.

    Both sides must end at the same offset.
    """
    own, n = np.arange(len(a_ends)), len(a_ends)
    over = np.searchsorted(b_ends, a_ends)
    successor = np.where(b_ends[over] > a_ends, n + over, own) if n else own
    successor = np.concatenate([successor, np.searchsorted(a_ends, b_ends)])
    while True:
        further = successor[successor]
        if (further == successor).all():
            return successor[:n], successor[n:]
        successor = further


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece one (B)."""

    def __init__(self, bytes_path: str, pieces_path: str):
        self.a, self.b = ByteTokens(bytes_path), PieceTokens(pieces_path)
        self.a_sizes = np.array([len(x) for x in self.a.bytes])
        self.b_sizes = np.array([len(x) for x in self.b.bytes])
        # Every id as text, first before "," and then before the mark that ends its side of a group.
        sides = ((self.a, (b",", b"|")), (self.b, (b",", b";")))
        self.written = [b"%d%b" % (i, mark) for side, marks in sides for mark in marks for i in range(len(side.bytes))]

    def tokens(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids on both sides, or none if the text is null, empty or not kept byte for byte."""
        if not text:
            return [], []
        a, b, whole = self.a.encode([" " + text])[0], self.b.encode([text])[0], b" " + text.encode()
        if b"".join(map(self.a.bytes.__getitem__, a)) != whole or b"".join(map(self.b.bytes.__getitem__, b)) != whole:
            return [], []
        return a, b

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, bytes, np.ndarray]]:
        """Per text: tokens of A and B, groups, the groups as text, and each group's linked ids as one number."""
        pairs = [self.tokens(t) for t in texts]
        a = np.array([i for ids, _ in pairs for i in ids], np.int64)
        b = np.array([i for _, ids in pairs for i in ids], np.int64)
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        a_last, b_last = group_ends(a_ends, b_ends)
        a_closes, b_closes = a_last == np.arange(len(a)), b_ends == a_ends[b_last]
        links = a[a_closes] << 32 | b[b_closes]
        # Tokens in the order in which groups are written: A's, then B's.
        places = np.concatenate([np.arange(len(a)) + np.searchsorted(b_last, a_last), np.arange(len(b)) + b_last + 1])
        written = np.empty(len(places), np.int64)
        n_a, n_b = len(self.a.bytes), len(self.b.bytes)
        written[places] = np.concatenate([a + n_a * a_closes, 2 * n_a + b + n_b * b_closes])
        before, out, at, token = np.append(0, a_closes.cumsum()), [], 0, 0
        for a_ids, b_ids in pairs:
            groups = b"".join(map(self.written.__getitem__, written[at : at + len(a_ids) + len(b_ids)].tolist()))
            first, end = before[token], before[token + len(a_ids)]
            out.append((len(a_ids), len(b_ids), int(end - first), groups[:-1], links[first:end]))
            at, token = at + len(a_ids) + len(b_ids), token + len(a_ids)
        return out


@lru_cache(maxsize=2)
def aligner(bytes_path: str, pieces_path: str) -> Aligner:
    """The worker's aligner for two tokenizer files."""
    return Aligner(bytes_path, pieces_path)


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of every text and store the result.

    Returns per row ``row`` (its number), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and the distinct
    linked ids, ``pairs`` (A's id times 2^32 plus B's), with how often each occurs,
    ``times``. Texts that are null, empty or not kept byte for byte by both
    tokenizers have no tokens and '' for a hash. Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(bytes_path, pieces_path)
        for batch in batches:
            begin = 0
            for texts in slices(batch.column(1).to_pylist()):
                found = both.align(texts)
                counted = [np.unique(x[4], return_counts=True) for x in found]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(begin, len(found)),
                        "n_a": pa.array([x[0] for x in found], pa.int64()),
                        "n_b": pa.array([x[1] for x in found], pa.int64()),
                        "n_groups": pa.array([x[2] for x in found], pa.int64()),
                        "groups_sha256": [hashlib.sha256(x[3]).hexdigest() if x[0] else "" for x in found],
                        "pairs": pa.array([x for x, _ in counted], pa.list_(pa.int64())),
                        "times": pa.array([x for _, x in counted], pa.list_(pa.int64())),
                    }
                )
                begin += len(found)

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<long>"
    aligned = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, schema)
    return materialize(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked: ``pair``, ``count``, and whether that is the most for its B id, ``best``."""
    single = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.*")
    counts = materialize(single.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")), "pair_counts")
    b_id = F.col("pair").bitwiseAND(0xFFFFFFFF)
    highest = counts.groupBy(b_id.alias("b")).agg(F.max("count").alias("highest"))
    return counts.join(highest, b_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add how usual each document's links are: ``n_links``, ``n_best`` and ``count_sum``.

    Pairs that hold more than one in ``FREQUENT_PAIRS`` of all links, which are
    fewer than that, are looked up where the documents lie; only the others are
    shuffled to meet their counts, so no pair is ever hot.
    """
    counts = materialize(counts, "pair_scores")
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") > total / FREQUENT_PAIRS).orderBy("pair").toPandas()
    known = [frequent[c].to_numpy() for c in ("pair", "count", "best")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, values, best = known
        for batch in batches:
            lists = batch.column(1)
            owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            pair, times = lists.flatten().to_numpy(), batch.column(2).flatten().to_numpy()
            place = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            found = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], owner[found], times[found] * best[place[found]])
            np.add.at(sums[1], owner[found], times[found] * values[place[found]])
            rare = np.append(0, np.bincount(owner[~found], minlength=batch.num_rows).cumsum())
            split = lambda x: pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(x[~found], pa.int64()))
            yield pa.record_batch(
                {"row": batch.column(0), "best": sums[0], "sum": sums[1], "pairs": split(pair), "times": split(times)}
            )

    schema = "row long, best long, sum long, pairs array<long>, times array<long>"
    partial = materialize(aligned.select("row", "pairs", "times").mapInArrow(run, schema), "link_scores")
    rare = partial.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.*")
    rare = rare.join(counts, rare["pairs"] == counts["pair"])
    parts = partial.select("row", "best", "sum").union(
        rare.select("row", F.when(F.col("best"), F.col("times")).otherwise(0), F.col("times") * F.col("count"))
    )
    scores = parts.groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("sum").alias("count_sum"))
    return aligned.join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
