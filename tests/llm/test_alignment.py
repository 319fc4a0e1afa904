"""Aligned tokens against a plain walk over both sides."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from hitparade.llm import alignment
from hitparade.llm.queries import tokenizer_file

# Made-up texts with white space, marks, bytes and the names of special tokens.
TEXTS = [" lead", "two  spaces\n\nand\ttab ", "é" * 300, "日本語 text", "<|endoftext|> <unk> </s> <0x41>", "a▁b", "x\r\ny", " wide"]


@pytest.fixture(scope="module")
def paths() -> tuple[str, str]:
    assert os.environ["TOKENIZER_DIR"]
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def walked(both: alignment.Aligner, text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Token counts and groups, found by stepping through both sides at once."""
    if not text:
        return 0, 0, []
    a = both.a.library.encode(" " + text, add_special_tokens=False).ids
    b = both.b.library.encode(text)
    sides = [[both.a.bytes[i] for i in a], [both.b.bytes[i] for i in b]]
    if any(b"".join(side) != b" " + text.encode() for side in sides):
        return 0, 0, []
    groups, i, j = [], 0, 0
    while i < len(a):
        begin, before, left, right = i, j, len(sides[0][i]), len(sides[1][j])
        i, j = i + 1, j + 1
        while left != right:
            if left < right:
                left, i = left + len(sides[0][i]), i + 1
            else:
                right, j = right + len(sides[1][j]), j + 1
        groups.append((a[begin:i], b[before:j]))
    return len(a), len(b), groups


@pytest.mark.parametrize("frequent", [1 << 18, 20])
def test_alignment_matches_a_plain_walk(spark, small_dir, odd_docs, paths, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    made_up = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").where("doc_id between 20 and 60")
    docs = docs.union(made_up).union(odd_docs.select("doc_id", "text"))
    both = alignment.Aligner(*paths)
    found = {(r["doc_id"], r["text"]): walked(both, r["text"]) for r in docs.collect()}
    rows = docs.collect()
    counts = Counter((x[-1], y[-1]) for r in rows for x, y in found[r["doc_id"], r["text"]][2])
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    expected = []
    for row in rows:
        n_a, n_b, groups = found[row["doc_id"], row["text"]]
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        best = sum(counts[x] == highest[x[1]] for x in links)
        digest = hashlib.sha256(text.encode()).hexdigest() if groups else ""
        expected.append((row["doc_id"], n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    aligned = alignment.align_tokens(docs, *paths)
    got = alignment.score_links(aligned, alignment.pair_counts(aligned)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(1 for x in expected if x[1]) > 40


def test_empty_table(spark, odd_docs, paths):
    aligned = alignment.align_tokens(odd_docs.limit(0), *paths)
    assert alignment.score_links(aligned, alignment.pair_counts(aligned)).count() == 0
