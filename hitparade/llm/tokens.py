"""Token ids of whole texts from a tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import texts_of
from hitparade.session import run_folder

# Words whose ids a worker keeps; bytes of text it splits at a time.
KEPT_WORDS, SLICE_BYTES = 1_000_000, 1 << 20
# Punctuation between a plain letter and white space: a token of its own in any tokenizer that parts letters from it.
_TAIL = re.compile(rb"(?<=[a-z])[!),.:;?]++(?![^\x20\x09-\x0D])")


class TextEncoder:
    """Encodes UTF-8 texts as a ``tokenizers`` file does without adding special tokens.

    A tokenizer that drops white space encodes a text as its words one by one, so
    the ids of words are kept and only new words reach the library. Other
    tokenizers encode whole texts.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        alone = self._each(["ab", "cd"])
        self.by_word = b"".join(alone) == self._each([" ab \t\r\n\v\f cd\n"])[0]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(size, bool)
        if suffix:
            self.ends[[i for piece, i in self.tokenizer.get_vocab().items() if piece.endswith(suffix)]] = True
        self.marks_ends = bool(self.ends.any())
        # Whether case does not matter and punctuation may be set off from a word.
        self.any_case = self.by_word and len(set(self._each(["Ab, cD?)", "ab , cd ?)"]))) == 1
        self.known: dict[bytes, bytes] = {}

    def _each(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def _letters(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of letters only, many in one call, cut where a word's last token stands."""
        out: list[bytes] = []
        for at in range(0, len(words), 500):
            some = [w.decode() for w in words[at : at + 500]]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, self.dtype)
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) == len(some):
                raw = ids.tobytes()
                out += [raw[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]
            else:
                out += self._each(some)
        return out

    def _learn(self, words: Iterable[bytes]) -> None:
        plain, other = [], []
        for word in words:
            # A letter may become a letter and a mark in lower case, so words beyond ASCII are looked at in lower case.
            letters = word.isalpha() or not word.isascii() and word.decode().lower().isalpha()
            (plain if letters and self.marks_ends else other).append(word)
        self.known.update(zip(plain, self._letters(plain), strict=True))
        self.known.update(zip(other, self._each([w.decode() for w in other]), strict=True))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian bytes of ``dtype``; a null text has none."""
        if not self.by_word:
            return self._each([(t or b"").decode() for t in texts])
        if self.any_case:
            texts = [_TAIL.sub(rb" \g<0>", t.lower()) if t else t for t in texts]
        words = [t.split() if t else [] for t in texts]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known.clear()
            new = set().union(*words)
        self._learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """Runs of texts of about ``SLICE_BYTES``."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or b"")
        if size > SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def stored_tokens(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode each (doc_id, text) once and store the ids, ``end_id`` after each document.

    ``ids`` holds unsigned little-endian integers of two bytes, or of four for
    vocabularies beyond 65,536 ids; ``n_tokens`` counts them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        end = np.array([end_id], tokens.dtype).tobytes()
        for batch in batches:
            begin = 0
            for texts in slices(texts_of(batch.column(1))):
                ids = [x + end for x in tokens.encode(texts)]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(begin, len(ids)),
                        "n_tokens": pa.array([len(x) // tokens.dtype.itemsize for x in ids], pa.int64()),
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                begin += len(ids)

    path = run_folder(docs.sparkSession, "document_tokens")
    encoded = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary")
    encoded.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def id_type(ids: bytes, n_tokens: int) -> str:
    """The numpy type of stored ids."""
    return "<u2" if len(ids) == 2 * n_tokens else "<u4"
