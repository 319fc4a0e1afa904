"""Misspelt terms, quotations and held-out labels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitparade.llm import toxicity


def within_one_edit(word: str, term: str) -> bool:
    """Whether one letter changed, added or left out after the first makes the term."""
    if word == term:
        return True
    same = next((i for i in range(min(len(word), len(term))) if word[i] != term[i]), min(len(word), len(term)))
    return same > 0 and term[same + 1 :] in (word[same + 1 :], word[same:]) or same > 0 and term[same:] == word[same + 1 :]


def test_automaton_matches_every_term_by_brute_force():
    """Made-up terms; words are random changes of them."""
    terms = ["scum$", "stupid$", "stupor$", "trash$", "worthless$", "vequa", "vequartel"]
    lexicon, draw = toxicity.Lexicon(terms), np.random.default_rng(1)
    for _ in range(4000):
        word = list(draw.choice(terms).rstrip("$"))
        for _ in range(draw.integers(0, 3)):
            i, letter = draw.integers(0, len(word)), draw.choice(list("adeilmoprstuvw"))
            word = [*word[:i], *([letter] if draw.random() < 0.7 else []), *word[i + (draw.random() < 0.6) :]] or ["x"]
        word = "".join(word)
        best = []
        for number, term in enumerate(terms):
            plain = term.rstrip("$")
            beginnings = [word] if term.endswith("$") else [word[:k] for k in range(len(word) + 1)]
            if plain in beginnings:
                best.append((0, -len(term), number))
            elif len(plain) >= toxicity.EDITED_LENGTH and any(within_one_edit(b, plain) for b in beginnings):
                best.append((1, -len(term), number))
        edits, _, number = min(best, default=(None, None, None))
        assert lexicon.match(word) == ((edits, number) if best else None), word


def test_quotation_and_misspelling_count_less():
    """Made-up texts."""
    lexicon = toxicity.Lexicon(["stupid$"])
    model = toxicity._weighed(lexicon, np.array([1.0] * 20 + [0.0] * 60), [np.array([0])] * 20 + [np.array([], int)] * 60)
    abuse, misspelt, clean = (model.score(t) for t in ("you are stupid", "you are stup1d!", "you are kind"))
    quoted = model.score('The article says that “stupid” is a word of Latin origin.')
    assert abuse > 0.9 and abuse > misspelt > clean and misspelt > 0.5 and abuse > quoted and quoted < 0.5
    assert model.score(None) == model.score("") == clean


def test_held_out_labels_and_odd_texts(spark, data_root, odd_docs):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    rows = toxicity.score_toxicity(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    toxic, found = rows["toxic"] == 1, rows["predicted"] == 1
    assert (found & toxic).sum() >= 0.85 * toxic.sum() and (found & ~toxic).sum() <= 0.01 * (~toxic).sum()
    odd = toxicity.score_toxicity(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.where("predicted = 1 or score not between 0 and 1").count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None)], [(1, 1), (2, 1)]])
def test_labels_of_one_kind_or_none(spark, odd_docs, labels):
    model = toxicity.fit_toxicity(odd_docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["score"] for r in toxicity.score_toxicity(odd_docs, model).collect()}
    assert len(scores) == 1 and toxicity.score_toxicity(odd_docs.limit(0), model).count() == 0


def test_near_copies_do_not_make_terms(spark):
    """A made-up toxic text in 60 copies that differ in a word; only the insult is found by others, too."""
    draw = np.random.default_rng(2)
    word = lambda: "".join(draw.choice(list("abcdefghij"), 7))
    copied = [word() for _ in range(40)]
    rows = [(" ".join([*copied, f"moron {i}"]), 1) for i in range(60)]
    rows += [(" ".join([*(word() for _ in range(30)), "moron", word()]), 1) for _ in range(60)]
    rows += [(" ".join(word() for _ in range(30)), 0) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, toxic) for i, (text, toxic) in enumerate(rows)], "doc_id long, text string, toxic int")
    assert toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).lexicon.terms == ["moron$"]
