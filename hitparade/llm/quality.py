"""Quality rules for documents: fixed base rules, then gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents. Chosen statistics
may only push the score one way: more symbols or repetition never helps. A fitted
model is a handful of flat node arrays, so a whole Arrow batch is scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import texts_of

SYMBOLS = b"#*$%&|<>"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics that the trees see, each with the only direction in which it may move the score (0: any).
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "duplicate_lines_per_word": -1,
    "repeated_words_share": -1,
    "upper_case_share": -1,
    "exclamations_per_word": -1,
    "digits_share": 0,
    "stops_per_word": 0,
}
_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:", "exclamation": b"!"}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    n = len(numbers)
    pairs = ids[:-2] * n + ids[1:-1]
    if n > 1 << 20:  # three ids would not fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, inverse, counts = np.unique(pairs * n + ids[2:], return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def text_statistics(texts: list[bytes | None], code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The base statistics and the trees' features of each text, one row each."""
    base, features = np.zeros((len(texts), len(BASE)), np.int64), np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(texts):
        if not text:
            continue
        words = text.split()
        in_words = sum(map(len, words))
        lines = [line for line in text.split(b"\n") if line.strip()]
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        chars = int(code_points[i]) - (len(text) - in_words)
        base[i] = len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)
        amount = {k: len(text) - len(text.translate(None, chars)) for k, chars in _CLASSES.items()}
        n = max(1, len(words))
        features[i] = (
            np.log1p(len(words)), base[i, 1] / n, symbols / n, base[i, 3] / n, base[i, 4] / n,
            amount["upper"] / max(1, in_words), amount["exclamation"] / n, amount["digit"] / max(1, in_words), amount["stop"] / n,
        )
    return base, features


@dataclass
class Trees:
    """Trees as flat node arrays; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row of features."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        for _ in range(self.depth):
            go_left = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(go_left, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.bias + self.value[at].sum(axis=1))))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, directions: list[int], n_trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64
) -> Trees:
    """Fit boosted trees for the logistic loss on binned features.

    ``directions`` holds 1, -1 or 0 per feature: the score never falls, never
    rises, or moves freely as the feature grows. Splits against a direction are
    refused, and the halves' values stay on their sides of the split's middle.
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    bias = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in rows.T] if len(rows) else []
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=False)]
    nodes: list[list[float]] = []  # feature, threshold, left, right, value
    roots, margin = [], np.full(len(rows), bias)

    def grow(members: np.ndarray, slope: np.ndarray, curve: np.ndarray, level: int, low: float, high: float) -> int:
        total_g, total_h = slope[members].sum(), curve[members].sum()
        own, best = float(np.clip(total_g / (total_h + 1), low, high)), (1e-6, -1, 0, 0.0, 0.0)
        for f, column in enumerate(binned if level else []):
            g = np.bincount(column[members], slope[members], len(cuts[f]) + 1).cumsum()[:-1]
            h = np.bincount(column[members], curve[members], len(cuts[f]) + 1).cumsum()[:-1]
            a, b = np.clip(g / (h + 1), low, high), np.clip((total_g - g) / (total_h - h + 1), low, high)
            gain = g * a - (h + 1) * a * a / 2 + (total_g - g) * b - (total_h - h + 1) * b * b / 2
            gain -= total_g * own - (total_h + 1) * own * own / 2
            gain[(h < 1) | (total_h - h < 1) | (directions[f] * (b - a) < 0)] = 0
            if len(gain) and gain.max() > best[0]:
                k = int(gain.argmax())
                best = (float(gain[k]), f, k, float(a[k]), float(b[k]))
        here = len(nodes)
        nodes.append([0, 0.0, here, here, rate * own])
        _, f, k, a, b = best
        if f < 0:
            margin[members] += rate * own
            return here
        side, middle = binned[f][members] <= k, (a + b) / 2
        bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[directions[f]]
        left = grow(members[side], slope, curve, level - 1, *bounds[0])
        right = grow(members[~side], slope, curve, level - 1, *bounds[1])
        nodes[here] = [f, cuts[f][k], left, right, 0.0]
        return here

    for _ in range(n_trees if len(rows) and 0 < good.sum() < len(good) else 0):
        p = 1 / (1 + np.exp(-margin))
        roots.append(grow(np.arange(len(rows)), good - p, p * (1 - p), depth, -np.inf, np.inf))
    columns = list(zip(*nodes, strict=True)) or [[]] * 5
    kinds = (np.int64, float, np.int64, np.int64, float)
    return Trees(np.array(roots, np.int64), *(np.array(c, k) for c, k in zip(columns, kinds, strict=True)), depth, bias)


def _statistics(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    points = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    return text_statistics(texts_of(batch.column(1)), points)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Trees:
    """Fit the trees on up to ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left
    out. Without labels of both kinds the model gives every text the same score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"good": batch.column(2), "row": list(_statistics(batch)[1])})

    chosen = labels.select("doc_id", F.col("quality").cast("double").alias("good")).where("good in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(run, "good double, row array<double>").toPandas()
    table = np.stack(rows["row"]) if len(rows) else np.empty((0, len(FEATURES)))
    order = np.lexsort([*table.T, rows["good"]])  # the same trees whatever order rows arrive in
    return fit_trees(table[order], rows["good"].to_numpy()[order], list(FEATURES.values()))


def score_quality(docs: DataFrame, trees: Trees, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Base statistics and verdicts per row of ``docs``.

    Words are what ASCII white space separates. ``base_failed`` is true for texts
    under 50 words or with over half of their words in repeated three-word
    windows; ``kept`` is true for the others if the trees' ``score`` reaches
    ``least``. A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, features = _statistics(batch)
            failed = (base[:, 0] < 50) | (100 * base[:, 4] > 50 * base[:, 0])
            score = trees.score(features)
            columns = {"doc_id": batch.column(0)} | dict(zip(BASE, base.T.copy(), strict=True))
            yield pa.record_batch(columns | {"base_failed": failed, "kept": ~failed & (score >= least), "score": score})

    counts = ", ".join(f"{name} long" for name in BASE)
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double"
    )
