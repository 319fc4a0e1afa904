"""Toxic texts, by a lexicon learnt from labels and matched in spite of misspellings.

Terms are words, or stems that take many endings, that stand in toxic documents far
more often than chance allows. They form a trie. Levenshtein automata of all terms
run over it together: a state holds the places in the trie that a word's beginning
may have reached, each with the edits spent. States and their successors are built
when a word first needs them, so most words fail after a few steps.

A match inside quotation marks is reported speech more likely than abuse, so the
words around a match decide what it counts. How much a match of each kind tells is
measured on labelled texts.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Terms shorter than this are matched without edits; shorter stems are not learnt.
EDITED_LENGTH, LEAST_LENGTH = 5, 4
LONGEST_STEM = 24
# A million candidates need a gain of about ln(1,000,000) to be more than chance, and words of one text depend on each other.
LEAST_GAIN, LEAST_RATE, MOST_TERMS = 20, 0.8, 5000
# Words looked at on each side of a match for quotation marks.
WINDOW = 12
# A match in quotation marks, or with an edit, counts this much of a plain one unless labels say otherwise.
QUOTED, EDITED = 0.25, 0.7
KEPT_WORDS = 500_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?[]^_`{|}~«»“”„‘’‚‹›¡¿…—–"
_OPENING, _CLOSING = re.compile(r'(?:^|[\s(])["“„«‹‘]'), re.compile(r'["”“»›’](?:$|[\s),.;:!?])')


@dataclass
class Lexicon:
    """A trie of terms with the automaton that finds them in words, one edit allowed in longer terms.

    A term ends with "$" if it is a whole word; others are stems that may go on.
    """

    terms: list[str]
    trie: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, int] = field(default_factory=dict)
    depth: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        longest = {}
        for number, term in enumerate(self.terms):
            node = 0
            for letter in term:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                    self.depth.append(self.depth[node] + 1)
                node = self.trie[node][letter]
                longest[node] = max(longest.get(node, 0), len(term.rstrip("$")))
            self.ends[node] = number
        # Places below which a term is long enough to be misspelt.
        self.edited = {node for node, length in longest.items() if length >= EDITED_LENGTH} | {0}
        self.steps: dict[frozenset, dict[str, tuple]] = {}
        self.start = self._closed({(0, 0)})

    def _closed(self, places: set[tuple[int, int]]) -> tuple[frozenset, tuple[int, int, int] | None]:
        """A state with the places reached by leaving out a letter of the term, and the best term that ends in it."""
        for node, edits in list(places):
            if not edits and node:
                places |= {(n, 1) for letter, n in self.trie[node].items() if n in self.edited and letter != "$"}
        state = frozenset(p for p in places if not (p[1] and (p[0], 0) in places))
        found = [(edits, -self.depth[node], self.ends[node]) for node, edits in state if node in self.ends and self._allowed(node, edits)]
        return state, min(found, default=None)

    def _allowed(self, node: int, edits: int) -> bool:
        return not edits or len(self.terms[self.ends[node]].rstrip("$")) >= EDITED_LENGTH

    def _step(self, state: frozenset, letter: str) -> tuple:
        places = set()
        for node, edits in state:
            if letter in self.trie[node]:
                places.add((self.trie[node][letter], edits))
            if not edits and letter != "$" and node:  # the first letter is right
                places |= {(n, 1) for c, n in self.trie[node].items() if n in self.edited and c != "$"}
                if node in self.edited:
                    places.add((node, 1))
        return self._closed(places)

    def match(self, word: str) -> tuple[int, int] | None:
        """The edits and the number of the term that a word in lower case is, or begins with: fewest edits, then the longest."""
        (state, best), steps = self.start, self.steps
        for letter in word + "$":
            known = steps.get(state)
            if known is None:
                known = steps[state] = {}
            following = known.get(letter)
            if following is None:
                following = known[letter] = self._step(state, letter)
            state, found = following
            if found is not None and (best is None or found < best):
                best = found
            if not state:
                break
        return best and (best[0], best[2])


@dataclass
class Model:
    """A lexicon, the weight of each term by (edited, quoted), and the scale from summed weights to a probability."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    slope: float
    known: dict[str, tuple[int, int] | None] = field(default_factory=dict)

    def matches(self, text: str | None) -> list[tuple[int, int, int]]:
        """Each match in a text as (term, edited, quoted)."""
        words = text.split() if text else []
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        known, found = self.known, []
        for word in set(words).difference(known):
            known[word] = self.lexicon.match(word.lower().strip(_EDGES))
        for i, word in enumerate(words):
            hit = known[word]
            if hit:
                found.append((hit[1], hit[0], int(_quoted(words, i))))
        return found

    def score(self, text: str | None) -> float:
        """The probability that a text is toxic."""
        kinds = set(self.matches(text))
        evidence = sum(self.weights[k] for k in kinds)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.slope * evidence, -30, 30))))


def _quoted(words: list[str], i: int) -> bool:
    """Whether quotation marks open before a word and close after it, both near."""
    before, after = " ".join(words[max(0, i - WINDOW) : i + 1]), " ".join(words[i : i + WINDOW + 1])
    opened = [m.start() for m in _OPENING.finditer(before)]
    closed = [m.start() for m in _CLOSING.finditer(before[: len(before) - len(words[i])])]
    return bool(opened) and (not closed or closed[-1] < opened[-1]) and bool(_CLOSING.search(after))


def learn_terms(texts: DataFrame) -> list[str]:
    """Words and stems that mark toxic texts, from rows of ``text`` and ``toxic`` (0 or 1).

    A term is taken if texts with it are toxic so often that not one of all candidates
    would be by chance. Of a stem and its longer forms only those stay that tell more.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"))
    single = texts.select("toxic", F.explode(words).alias("word")).where(F.length("word") >= LEAST_LENGTH)
    counted = single.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    sizes = F.sequence(F.lit(LEAST_LENGTH), F.least(F.length("word"), F.lit(LONGEST_STEM)))
    stems = F.transform(sizes, lambda k: F.substring("word", F.lit(1), k))
    whole = counted.select(F.concat("word", F.lit("$")).alias("term"), "bad", "n")
    begun = counted.select(F.explode(stems).alias("term"), "bad", "n").groupBy("term").agg(F.sum("bad"), F.sum("n"))
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    rate = F.col("bad") / F.col("n")
    # The log likelihood ratio against the share of toxic texts overall.
    clean = F.when(rate < 1, (F.col("n") - F.col("bad")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    gain = F.when(rate > share, F.col("bad") * F.log(rate / share) + clean).otherwise(0.0)
    found = whole.union(begun).where((gain > LEAST_GAIN) & (rate >= LEAST_RATE))
    ranked = found.orderBy(gain.desc(), "term").limit(MOST_TERMS).toPandas()
    return _telling_terms({t: (bad, n) for t, bad, n in ranked.itertuples(index=False)})


def _telling_terms(counts: dict[str, tuple[int, int]]) -> list[str]:
    """Leave out terms of which a longer form holds nearly all toxic texts, and longer forms that are no surer."""
    ordered, kept = sorted(counts), []
    for i, term in enumerate(ordered):
        longer = itertools.takewhile(lambda t: t.startswith(term), ordered[i + 1 :])
        if not any(counts[t][0] >= 0.95 * counts[term][0] for t in longer):
            kept.append(term)
    rates = {term: counts[term][0] / counts[term][1] for term in kept}
    return [t for t in kept if not any(rates.get(t[:k], 0) >= rates[t] - 0.02 for k in range(LEAST_LENGTH, len(t)))]


def signature(text: str) -> np.ndarray:
    """The smallest hashes of a text's three-word sequences; near copies share most of them."""
    words = np.array([zlib.crc32(w.encode()) for w in text.split()], np.uint64)
    runs = (words[:-2] * _ODD[0] + words[1:-1]) * _ODD[1] + words[2:] if len(words) > 2 else words
    return ((runs[:, None] + np.uint64(1)) * _ODD[None, :] >> np.uint64(16)).min(axis=0, initial=2**48).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Model:
    """Learn from up to ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels and null texts are
    left out, and of near copies one counts, since all their words would look
    telling. Without labels of both kinds every text gets the share of toxic ones.
    """

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [signature(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                {"doc_id": batch.column(0), "toxic": batch.column(2), "signature": pa.array(found, pa.list_(pa.int64()))}
            )

    chosen = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    # The sample's size bounds what is broadcast, so only sampled texts are moved.
    sample = known.join(F.broadcast(chosen), "doc_id")
    rows = sample.mapInArrow(signed, "doc_id long, toxic int, signature array<long>").toPandas()
    seen: set[tuple[int, int]] = set()
    first = []
    for doc_id, toxic, found in rows.sort_values("doc_id", kind="stable").itertuples(index=False):
        places = set(enumerate(found))
        if len(places & seen) < 2:
            first.append((doc_id, toxic))
        seen |= places
    distinct = docs.sparkSession.createDataFrame(first, "doc_id long, toxic int")
    texts = known.join(F.broadcast(distinct), "doc_id").select("text", "toxic").persist()
    lexicon = Lexicon(learn_terms(texts))
    plain = Model(lexicon, np.zeros((max(1, len(lexicon.terms)), 2, 2)), 0.0, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(plain.matches(t))) for t in batch.column(0).to_pylist()]
            kinds = [[(term * 2 + edited) * 2 + quoted for term, edited, quoted in x] for x in found]
            yield pa.record_batch({"toxic": batch.column(1), "kinds": pa.array(kinds, pa.list_(pa.int32()))})

    rows = texts.mapInArrow(run, "toxic int, kinds array<int>").toPandas()
    texts.unpersist()
    return _weighed(lexicon, rows["toxic"].to_numpy(float), [np.asarray(k, int) for k in rows["kinds"]])


def _weighed(lexicon: Lexicon, toxic: np.ndarray, kinds: list[np.ndarray]) -> Model:
    """Weigh matches by how often labelled texts with them are toxic, then fit the probability to the sums."""
    n_bad, n = toxic.sum(), len(toxic)
    counts = np.zeros((2, max(1, len(lexicon.terms)) * 4))
    for label, found in zip(toxic, kinds, strict=True):
        counts[int(label), found] += 1
    clean, bad = counts.reshape(2, -1, 2, 2)
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((clean + 0.5) / (n - n_bad + 1))
    seen = clean + bad > 0
    # What no label tells is taken from plain matches, in part.
    exact = np.maximum(odds[:, :1, :1], 0)
    usual = exact * np.array([[1, QUOTED], [EDITED, EDITED * QUOTED]])
    weights = np.where(seen, odds, usual)
    evidence = np.array([weights.ravel()[k].sum() for k in kinds]) if n else np.zeros(0)
    share = float(n_bad / n) if n else 0.0
    bias, slope = float(np.log((n_bad + 0.5) / (n - n_bad + 0.5))) if n else -30.0, 0.0
    if 0 < share < 1:
        design = np.column_stack([np.ones(n), evidence])
        at = np.array([bias, 0.0])
        for _ in range(50):  # Newton steps for the logistic loss, slightly held back towards a slope of one
            p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
            hold = np.array([0.01, 1.0])
            slope_of = design.T @ (toxic - p) - hold * (at - np.array([bias, 1.0]))
            curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag(hold)
            change = np.linalg.solve(curve, slope_of)
            at = at + np.clip(change, -1, 1)
            if np.abs(change).max() < 1e-9:
                break
        bias, slope = float(at[0]), max(0.0, float(at[1]))
    return Model(lexicon, weights, bias, slope)


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of being toxic for each row: ``doc_id``, ``score``, ``predicted`` (1 from 0.5 on) and ``n_terms``.

    Null and empty texts have no match and get the score of texts without any;
    repeated rows get equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            scores = np.array([model.score(t) for t in texts])
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "score": scores,
                    "predicted": (scores >= 0.5).astype(np.int32),
                    "n_terms": pa.array([len(model.matches(t)) for t in texts], pa.int64()),
                }
            )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        run, "doc_id long, score double, predicted int, n_terms long"
    )
