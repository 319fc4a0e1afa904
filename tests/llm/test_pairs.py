"""Near-duplicate texts and vectors, and components, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hitparade.llm import jaccard, vectors
from hitparade.llm.components import connected_components


def roots(nodes, links):
    """The smallest node reachable from each node."""
    low = {n: n for n in nodes}
    while True:
        new = dict(low)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == low:
            return low
        low = new


def test_components_of_chains_stars_and_loops(spark):
    random.seed(3)
    ids = random.sample(range(10_000), 120)
    links = list(zip(ids[:60], ids[1:60])) + [(ids[60], x) for x in ids[61:110]] + [(ids[110], ids[110])]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == roots(ids[:111], links)


@pytest.mark.parametrize("heap_entries", [0, 1 << 30])
@pytest.mark.parametrize("percent", [50, 80, 85])
def test_block_search_matches_all_pairs(monkeypatch, heap_entries, percent):
    """Made-up sets with more or fewer shingles replaced; both ways of merging lists."""
    monkeypatch.setattr(jaccard, "HEAP_ENTRIES", heap_entries)
    rng = np.random.default_rng(percent)
    for _ in range(20):
        base, sets = rng.integers(0, 10**6, (3, 60)), []
        for _ in range(rng.integers(2, 60)):
            one = base[rng.integers(3)][: rng.integers(1, 61)].copy()
            new = rng.random(len(one)) < rng.choice([0, 0.03, 0.08, 0.2])
            one[new] = rng.integers(0, 10**6, new.sum())
            sets.append(np.unique(one))
        plain = [set(x.tolist()) for x in sets]
        n = range(len(sets))
        links = [(i, j) for i in n for j in range(i) if 100 * len(plain[i] & plain[j]) >= percent * len(plain[i] | plain[j])]
        assert jaccard.joined_in_block(sets, percent) == list(roots(n, links).values())


@pytest.mark.parametrize("part_bytes", [2000, 16 << 20])
def test_near_duplicate_texts_match_all_pairs(spark, monkeypatch, part_bytes):
    """Made-up texts with copies and edits; small parts make the search split its blocks."""
    random.seed(5)
    monkeypatch.setattr(jaccard, "PART_BYTES", part_bytes)
    base = [[f"w{random.randrange(300)}" for _ in range(random.choice([3, 40, 120]))] for _ in range(12)]
    texts = []
    for words in base:
        for _ in range(random.choice([1, 3, 30])):
            copy = list(words)
            for _ in range(random.choice([0, 1, 1, 3])):
                copy[random.randrange(len(copy))] = "Edit"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n ")]
    sets = {i: set(jaccard.shingle_set(t.encode() if t else None, 4).tolist()) for i, t in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == roots(sets, links)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {i: len(s) for i, s in sets.items()}


def test_texts_that_add_words_stay_in_a_large_group(spark):
    """Made-up texts that hold one common text whole and add words of their own, up to a fifth of their shingles."""
    common = " ".join(f"w{i}" for i in range(204))
    added = [" ".join(f"own{i}x{k}" for k in range(50)) for i in range(600)]
    docs = spark.createDataFrame([(0, common), *((i, f"{common} {words}") for i, words in enumerate(added, 1))], "doc_id long, text string")
    found = jaccard.near_duplicates(docs, size=5, percent=80)
    assert [r["doc_id"] for r in found.where("component_id != 0").collect()] == []


def test_odd_and_empty_tables(spark, odd_docs):
    assert jaccard.near_duplicates(odd_docs).count() == odd_docs.count()
    assert jaccard.near_duplicates(odd_docs.limit(0)).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vectors.near_duplicates(empty).count() == 0


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    table = np.vstack([c + rng.normal(0, 0.03, (n, 24)) for c, n in zip(centres, [1, 2, 60] * 10, strict=True)])
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, []]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    near = (units @ units.T >= 0.95) & ~np.eye(len(units), dtype=bool)
    want = {i: int(near[i].sum()) for i in range(len(units))} | {5000 + i: 0 for i in range(len(odd))}
    low = roots(want, np.argwhere(near).tolist())
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in got} == want
    assert {r["vec_id"]: (r["component_id"], r["kept"]) for r in got} == {i: (low[i], low[i] == i) for i in want}


def test_vectors_of_each_length_link(spark):
    """Made-up vectors of two lengths, each with a copy."""
    rng = np.random.default_rng(2)
    long, short = rng.standard_normal((3, 24)).tolist(), rng.standard_normal(8).tolist()
    rows = list(enumerate([*long, long[0], short, short]))
    got = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in got} == {0: 0, 1: 1, 2: 2, 3: 0, 4: 4, 5: 4}
