"""SentencePiece ids of whole texts for merge-type (BPE) vocabularies.

A text becomes a row of characters. An agenda holds every adjacent pair whose
union is a vocabulary piece, ordered by the piece's score and then by position;
the best pair is merged and its new neighbours join the agenda, until none is
left. Characters without a piece become their UTF-8 bytes' pieces.

Short words are merged many at a time, as rows of one array: each round merges the
best pair of every row. In other words, two adjacent characters that no piece holds
side by side can never merge, so they are cut there, each part has an agenda of its
own, and the ids of the parts are kept for later texts. The
distinct words of each Arrow batch are also encoded by the ``sentencepiece``
library, whose ids stand wherever the two should differ.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.tokens import slices

SPACE = "▁"
KEPT_WORDS = 300_000
# Words of at most so many characters are merged together, so many at a time.
SHORT_WORD, WORDS_AT_ONCE = 48, 2048
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def words_of(text: str) -> list[str]:
    """The words of a text, each with the white space before it."""
    if not text:
        return []
    if "  " in text or SPACE in text or text[0] == " " or text[-1] == " ":
        return _WORD.findall(SPACE + text.replace(" ", SPACE))
    return (SPACE + text.replace(" ", f" {SPACE}")).split(" ")


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model file."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.library.get_piece_size()
        special = [
            self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)
        ]
        self.pieces = {self.library.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {piece: -self.library.get_score(i) for piece, i in self.pieces.items()}
        self.byte_ids = {self.library.id_to_piece(i): i for i in range(size) if self.library.is_byte(i)}
        self.byte_ids = [self.byte_ids.get(f"<0x{b:02X}>", self.library.unk_id()) for b in range(256)]
        self.neighbours = {piece[k : k + 2] for piece in self.pieces for k in range(len(piece) - 1)}
        self.names = [str(i) for i in range(size)]
        self.words: dict[str, tuple[int, ...]] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        # Symbols of short words are piece ids; the id after the last stands for none.
        self.none = size
        self.characters = np.full(0x110000, size)
        self.symbol_scores = np.full(size + 1, np.inf)
        unions = {}
        for piece, i in self.pieces.items():
            self.symbol_scores[i] = self.scores[piece]
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            for k in range(1, len(piece)):
                if piece[:k] in self.pieces and piece[k:] in self.pieces:
                    unions[self.pieces[piece[:k]] * (size + 1) + self.pieces[piece[k:]]] = i
        # The last key is no pair's, so a search never ends behind the table.
        self.pairs = np.array([*sorted(unions), np.iinfo(np.int64).max])
        self.unions = np.array([*(unions[pair] for pair in sorted(unions)), size])

    def _union(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols makes, or ``none``."""
        pair = left * (self.none + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.unions[at], self.none)

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of short words, by merging the best adjacent pair of each word again and again."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Every row ends with at least one empty place.
        inside = np.arange(sizes.max() + 1) < sizes[:, None]
        symbols = np.full(inside.shape, self.none)
        symbols[inside] = self.characters[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        unknown = np.flatnonzero((inside & (symbols == self.none)).any(axis=1))
        merged, rows = np.full(inside.shape, self.none), np.arange(len(words))
        agenda = self.symbol_scores[self._union(symbols[:, :-1], symbols[:, 1:])]
        while len(rows):
            left = agenda.argmin(axis=1)
            going = agenda[np.arange(len(rows)), left] < np.inf
            if not going.all():
                merged[rows[~going], : symbols.shape[1]] = symbols[~going]
                rows, left, symbols, agenda = rows[going], left[going], symbols[going], agenda[going]
                if not len(rows):
                    break
            each = np.arange(len(rows))
            union = self._union(symbols[each, left], symbols[each, left + 1])
            places = np.arange(symbols.shape[1])
            symbols = symbols[places != left[:, None] + 1].reshape(len(rows), -1)
            agenda = agenda[places[:-1] != left[:, None]].reshape(len(rows), -1)
            symbols[each, left] = union
            follows = np.flatnonzero(left < agenda.shape[1])
            at = left[follows]
            agenda[follows, at] = self.symbol_scores[self._union(union[follows], symbols[follows, at + 1])]
            follows = np.flatnonzero(left > 0)
            at = left[follows] - 1
            agenda[follows, at] = self.symbol_scores[self._union(symbols[follows, at], union[follows])]
        found = merged != self.none
        ids, ends = merged[found].tolist(), found.sum(axis=1).cumsum().tolist()
        out = [tuple(ids[a:b]) for a, b in pairwise([0, *ends])]
        for row in unknown.tolist():
            out[row] = self._word(words[row])
        return out

    def merge(self, part: str) -> tuple[int, ...]:
        """The ids of a part, by merging its best adjacent pair again and again."""
        if part in self.pieces and len(part) == 1:
            return (self.pieces[part],)
        symbols = list(part)
        before, after = list(range(-1, len(part) - 1)), list(range(1, len(part) + 1))
        scores = self.scores
        agenda = [(scores[pair], k, pair) for k in range(len(part) - 1) if (pair := part[k : k + 2]) in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, union = heapq.heappop(agenda)
            right = after[left]
            # A pair is stale once either side has merged otherwise.
            if not symbols[left] or right >= len(part) or symbols[left] + symbols[right] != union:
                continue
            symbols[left], symbols[right] = union, ""
            after[left] = right = after[right]
            if right < len(part):
                before[right] = left
                if (pair := union + symbols[right]) in scores:
                    heapq.heappush(agenda, (scores[pair], left, pair))
            if (far := before[left]) >= 0 and (pair := symbols[far] + union) in scores:
                heapq.heappush(agenda, (scores[pair], far, pair))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            found = self.pieces.get(symbol)
            ids += [found] if found is not None else [self.byte_ids[b] for b in symbol.encode()]
        return tuple(ids)

    def _word(self, word: str) -> tuple[int, ...]:
        ids, begin = (), 0
        for k in range(1, len(word) + 1):
            if k == len(word) or word[k - 1 : k + 1] not in self.neighbours:
                part = word[begin:k]
                if part not in self.parts:
                    if len(self.parts) > KEPT_WORDS:
                        self.parts.clear()
                    self.parts[part] = self.merge(part)
                ids += self.parts[part]
                begin = k
        return ids

    def learn(self, words: set[str]) -> int:
        """Encode new words, each with the white space before it; returns on how many the library differed."""
        listed = sorted(words, key=len)
        checked = self.library.encode([w[1:].replace(SPACE, " ") for w in listed], num_threads=1)
        n_short = bisect_right(listed, SHORT_WORD, key=len)
        merged = [self.merge_words(listed[k : min(k + WORDS_AT_ONCE, n_short)]) for k in range(0, n_short, WORDS_AT_ONCE)]
        merged.append([self._word(word) for word in listed[n_short:]])
        differed = 0
        for word, ids, right in zip(listed, chain.from_iterable(merged), checked, strict=True):
            if list(ids) != right and word != SPACE:
                ids, differed = tuple(right), differed + 1
            self.words[word] = ids
        return differed

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text."""
        split = [words_of(t) for t in texts]
        new = set().union(*split).difference(self.words)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*split)
        self.learn(new)
        return [list(chain.from_iterable(map(self.words.__getitem__, words))) for words in split]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file."""
    return PieceEncoder(path)


def piece_round_trip(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text with an end id and decode it again.

    Returns per row ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by spaces), ``decoded_sha256`` and ``ids``. A null text counts as empty
    and has the end id alone; repeated rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        end = pieces.library.eos_id()
        for batch in batches:
            begin = 0
            for texts in slices(batch.column(1).to_pylist()):
                ids = [x + [end] for x in pieces.encode([t or "" for t in texts])]
                listed = [" ".join(map(pieces.names.__getitem__, x)) for x in ids]
                decoded = [pieces.library.decode(x) for x in ids]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(begin, len(ids)),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in listed],
                        "decoded_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in decoded],
                        "ids": pa.array(ids, pa.list_(pa.int32())),
                    }
                )
                begin += len(ids)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>"
    )
