"""Quality rules, languages, repeated lines and personal data."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from hitparade.llm import language, lines, private, quality


def test_trees_learn_and_respect_directions():
    rng = np.random.default_rng(0)
    rows = rng.uniform(0, 1, (3000, 2))
    good = ((rows[:, 0] < 0.5) ^ (rng.uniform(size=3000) < 0.05)).astype(float)
    trees = quality.fit_trees(rows, good, [-1, 0])
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.3)])
    assert (np.diff(trees.score(grid)) <= 1e-12).all()
    fresh = rng.uniform(0, 1, (1000, 2))
    assert ((trees.score(fresh) > 0.5) == (fresh[:, 0] < 0.5)).mean() > 0.95


def test_quality_on_held_out_labels_and_odd_texts(spark, small_dir, odd_docs):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = quality.fit_quality(docs, labels.where("doc_id % 2 = 0"))
    found = quality.score_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    assert found.where("kept = (quality = 1)").count() >= 0.9 * found.count()
    assert quality.score_quality(odd_docs, quality.fit_quality(docs, labels.limit(0))).count() == odd_docs.count()


def test_languages_of_held_out_documents(spark, small_dir, odd_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = language.fit_centroids(docs.where("doc_id % 3 != 1"))
    found = language.identify(docs, model).join(docs.where("doc_id % 3 = 1"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = {r["doc_id"]: (r["lang_pred"], r["rejected"]) for r in language.identify(odd_docs, model).collect()}
    assert all(odd[i] == ("und", True) for i in range(4))
    assert language.identify(odd_docs, language.fit_centroids(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_texts_in_unlearnt_scripts_are_rejected(spark, small_dir):
    """Made-up words of random letters; documents that the model never saw stay."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("text is not null and lang is not null")
    model = language.fit_centroids(docs.where("doc_id % 3 != 1"))
    draw, rows = np.random.default_rng(4), []
    for first, letters in [(0x430, 32), (0x3B1, 25), (0x4E00, 1000), (0x627, 36)]:
        for n_words in (5, 50, 300):
            words = ["".join(chr(first + i) for i in draw.integers(0, letters, 6)) for _ in range(n_words)]
            rows.append((len(rows), " ".join(words)))
    foreign = language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert foreign.where("not rejected").count() == 0
    known = language.identify(docs.where("doc_id % 3 = 1"), model)
    assert known.where("not rejected").count() >= 0.98 * known.count()


def test_later_copies_of_runs_go(spark):
    """Made-up lines of 30 words: two of them make a run, one alone stays."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"{d}\n{a}\n\n{b}\nend"), (3, f"{a}\n{d}x"), (4, None), (5, ""), (6, f"{c}\n{c}\n{c}\n{c}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(docs).collect()}
    assert got == dict(rows) | {2: f"{d}\nend", 6: f"{c}\n{c}"}


def test_repeated_runs_match_all_stretches(spark):
    """Made-up documents of short lines, none twice in a document: a line goes if any long enough run with it is in an earlier one."""
    draw, pool = np.random.default_rng(3), [" ".join([f"w{i}"] * (i % 4 + 1)) for i in range(12)]
    texts = []
    for _ in range(60):
        order = np.roll(np.arange(12), draw.integers(12))
        order = order[: draw.integers(1, 12)]
        if draw.random() < 0.5:
            draw.shuffle(order)
        texts.append([pool[i] for i in order])
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        runs = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if len(" ".join(text[a:b]).split()) >= 6]
        gone = {i for a, b in runs if tuple(text[a:b]) in seen for i in range(a, b)}
        seen |= {tuple(text[a:b]) for a, b in runs}
        expected[doc] = "\n".join(line for i, line in enumerate(text) if i not in gone)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    got = lines.without_repeated_lines(docs, min_words=6).collect()
    assert len(got) == 120
    assert {r["doc_id"]: r["text"] for r in got} == expected


def test_personal_data_is_found_and_masked(spark, odd_docs):
    """Addresses and numbers made up for the test."""
    text = "é a.b@c.example_x@d.example, 1.2.3.4 1.2.3.999, 4111 1111 1111 1111 +1 (017) 555-7713 x"
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(99, text)], "doc_id long, text string"))
    rows = private.personal_spans(docs)
    assert rows.count() == docs.count()
    found = rows.where("doc_id = 99").select("found").first()[0]
    values = [(private.KINDS[s["kind"]], text[s["start"] : s["end"]]) for s in found]
    plain = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    assert values == [("email", m[0]) for m in plain] + [
        ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")
    ]
    hidden = docs.join(rows, "doc_id").where("doc_id = 99").select(private.masked(F.col("text"), F.col("found"))).first()[0]
    assert hidden == "é <EMAIL><EMAIL>, <IP> 1.2.3.999, <CARD> <PHONE> x"


def test_contexts_disclose_unseen_identifiers(spark):
    """Made-up mail addresses teach the context that also stands before badge numbers."""
    seeds = [(i, f"please contact user{i}@x.example today") for i in range(30)]
    docs = spark.createDataFrame([*seeds, (50, "please contact badge-77123 today"), (51, "about 123456 things")], "doc_id long, text string")
    found = private.personal_spans(docs).where("exists(found, s -> s.kind = 4)")
    assert [r["doc_id"] for r in found.collect()] == [50]


def test_contexts_may_hold_numbers_and_long_words(spark):
    """Made-up addresses after a number, and after words that differ only before their last 40 letters."""
    long = "x" * 60
    seeds = [(i, f"contact desk 12 user{i}@x.example, then {long}a {long} mail{i}@x.example") for i in range(30)]
    rows = [(50, "contact desk 12 badge-77123"), (51, f"then {long}b {long} badge-88123"), (52, f"then {long}a {long} badge-99123")]
    found = private.personal_spans(spark.createDataFrame([*seeds, *rows], "doc_id long, text string"))
    assert sorted(r["doc_id"] for r in found.where("exists(found, s -> s.kind = 4)").collect()) == [50, 51, 52]
    words = private.find_values(spark.createDataFrame(rows, "doc_id long, text string")).where("kind = 'id'")
    before = {r["doc_id"]: r["before"].split()[-2:] for r in words.where("value like 'badge%'").collect()}
    assert before == {50: ["desk", "12"], 51: [f"{long}b", long], 52: [f"{long}a", long]}


def test_identifiers_are_learnt_through_long_chains(spark):
    """Made-up values: each context shares one value with the next, the first of them a known address."""
    chain = [("email", "a@x.example", "c0"), *(("id", f"id-{i + d}000", f"c{i}") for i in range(6) for d in (0, 1) if i + d)]
    learnt = private.learn_identifiers(spark.createDataFrame(chain, "kind string, value string, before string"), min_known=1, min_share=0.5)
    assert sorted(r["value"] for r in learnt.collect()) == [f"id-{i}000" for i in range(1, 7)]
