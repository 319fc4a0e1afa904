"""Language identification by the nearest centroid of n-gram vectors.

A text becomes a vector of its one- to three-byte letter n-grams: counts on a log
scale, weighted by how rare an n-gram is, scaled to length one. Each language has
several centroids, since its texts come in several styles; a text takes the
language of the centroid at the smallest cosine distance and is rejected if even
that is far, measured by how near labelled texts come to centroids fitted without
them. Short texts fill few cells and come less near, so less is asked of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitparade.llm.batches import texts_of

CELLS = 2048
# A text is far if its cosine is below this share of what labelled texts of its length reach.
MARGIN = 0.45
# Letters in lower case and all bytes of other scripts stay; anything else separates words.
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: bytes | None) -> np.ndarray:
    """Counts of a text's n-grams, hashed to ``CELLS`` cells."""
    codes = np.frombuffer(b" " + (text or b"").translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    two = codes[:-1] << 8 | codes[1:]
    three = two[:-1] << 8 | codes[2:]
    kept = [codes[codes != 32], two[(codes[:-1] != 32) & (codes[1:] != 32)] | 1 << 24, three[codes[1:-1] != 32] | 1 << 25]
    mixed = np.concatenate(kept) * np.uint32(2654435761)
    return np.bincount(mixed >> np.uint32(21), minlength=CELLS)


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter."""
    return text is not None and any(map(str.isalpha, text))


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Log counts times rarity, scaled to length one; a zero row stays zero."""
    rows = np.log1p(counts) * rarity
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """What a fit leaves: n-gram rarities, unit centroids with their languages, and the median cosine and filled cells of labelled texts."""

    rarity: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray
    usual_cosine: float
    usual_cells: float

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each unit vector's nearest centroid, and the cosine to it."""
        cosines = rows @ self.vectors.T
        best = cosines.argmax(axis=1)
        return self.languages[best], np.clip(cosines[np.arange(len(rows)), best], 0, 1)

    def least_cosine(self, counts: np.ndarray) -> np.ndarray:
        """The cosine below which texts with these n-gram counts are far; it falls with the root of the cells they fill."""
        filled = (counts > 0).sum(axis=1)
        return MARGIN * self.usual_cosine * np.sqrt(np.minimum(1, filled / self.usual_cells))


def cluster(rows: np.ndarray, k: int, passes: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors; the first starts at the mean, each next at the worst served vector."""
    centres = rows.mean(axis=0, keepdims=True)
    for _ in range(k - 1):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(passes):
        own = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([rows[own == j].mean(axis=0) for j in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit_centroids(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id", per_language: int = 1000, k: int = 4
) -> Centroids:
    """Fit on the rows with text and language.

    N-gram rarities come from all rows; centroids from up to ``per_language`` rows
    of each language, chosen by a hash of ``key_col``. One half of these, held
    against centroids of the other half, shows how near texts usually come. Without any row
    the model knows no language.
    """

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for text in texts_of(batch.column(0)):
                total += gram_counts(text) > 0
                n += 1
        yield pa.record_batch({"cell": np.arange(CELLS + 1), "n": np.append(total, n)})

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(texts_of(batch.column(1))):
                yield pa.record_batch(
                    {"lang": batch.column(0).slice(i, 1), "counts": [gram_counts(text).astype(np.float32).tobytes()]}
                )

    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(key_col).alias("h"))
    known = known.where("lang is not null and text is not null")
    seen = np.zeros(CELLS + 1)
    for row in known.select("text").mapInArrow(presence, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        seen[row[0]] = row[1]
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    ranked = known.withColumn("r", F.row_number().over(Window.partitionBy("lang").orderBy("h", "text")))
    sample = ranked.where(F.col("r") <= per_language).select("lang", "text").mapInArrow(counted, "lang string, counts binary")
    sample = sample.toPandas()
    vectors, languages, cosines, filled = [np.empty((0, CELLS))], [], [], []
    for lang, group in sorted(sample.groupby("lang")["counts"]):
        rows = np.stack([np.frombuffer(c, np.float32) for c in sorted(group)])
        rows = weighted(rows[rows.any(axis=1)], rarity)
        if len(rows):
            vectors.append(cluster(rows, k))
            languages += [lang] * len(vectors[-1])
        if len(rows) > 1:
            mixed = np.random.default_rng(0).permutation(rows)
            cosines += (mixed[1::2] @ cluster(mixed[::2], k).T).max(axis=1).tolist()
            filled += (mixed[1::2] > 0).sum(axis=1).tolist()
    usual = (float(np.median(cosines)), float(np.median(filled))) if cosines else (0.0, 1.0)
    return Centroids(rarity, np.vstack(vectors), np.array(languages, object), *usual)


def find_languages(texts: pa.Array, model: Centroids, max_distance: float | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language of each text, the cosine to its nearest centroid, and whether it is rejected."""
    lettered = np.array([has_letter(t) for t in texts.to_pylist()])
    counts = np.stack([gram_counts(t) for t in texts_of(texts)])
    languages, score = np.full(len(counts), "und", object), np.zeros(len(counts))
    if len(model.vectors):
        found, cosine = model.nearest(weighted(counts, model.rarity))
        languages, score = np.where(lettered, found, "und"), np.where(lettered, cosine, 0.0)
    least = model.least_cosine(counts) if max_distance is None else 1 - max_distance
    return languages, score, (languages == "und") | (score < least)


def known_languages(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, unchanged; each is decided where it lies."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                some = batch.slice(begin, 500)
                yield some.filter(pa.array(~find_languages(some.column(at), model)[2].astype(bool)))

    return docs.mapInArrow(run, docs.schema)


def identify(
    docs: DataFrame, model: Centroids, max_distance: float | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of each text: ``doc_id``, ``lang_pred``, ``score`` (cosine to the nearest centroid), ``rejected``.

    Texts that are null or have no letter get ``und`` and a score of 0; they, and
    texts farther than ``max_distance`` (the model's own limit, if not given) from
    every centroid, are ``rejected``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                languages, score, rejected = find_languages(some.column(1), model, max_distance)
                yield pa.record_batch(
                    {
                        "doc_id": some.column(0),
                        "lang_pred": pa.array(languages.tolist(), pa.string()),
                        "score": score,
                        "rejected": rejected,
                    }
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean"
    )
