"""Stages of the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline


def test_copies_that_differ_in_a_few_words_go(spark):
    """Made-up texts of 100 words: with 20 words added at the end, 96 of 116 shingles are shared; with 30, 96 of 126."""
    text = " ".join(f"w{i}" for i in range(100))
    added = lambda n: " ".join([text, *(f"new{n}x{i}" for i in range(n))])
    docs = spark.createDataFrame([(1, text), (2, added(9)), (3, added(20)), (4, added(30))], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.first_copies(spark, docs, "").collect()) == [1, 4]


def test_repeated_and_null_ids(spark):
    """Made-up texts and addresses; an id may stand for two texts, or for the same one twice."""
    text, other = (" ".join(f"{x}{i}" for i in range(60)) for x in ("word", "other"))
    schema = "doc_id long, text string, lang string"
    docs = spark.createDataFrame([(1, text, "en"), (1, text, "en"), (2, text, "en"), (2, other, "en"), (None, text, "en"), (2, "...", "en")], schema)
    known = corpus_pipeline.known_languages(spark, docs, "")
    assert known.count() == 5
    kept = corpus_pipeline.first_copies(spark, known, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(1, text), (2, other)]
    private = spark.createDataFrame([(None, "write to a@x.example", "en")], schema)
    assert [r["text"] for r in corpus_pipeline.without_personal_data(spark, private, "").collect()] == ["write to <EMAIL>"]


def test_stages_keep_columns_of_any_name(spark):
    """Made-up documents with columns named like those that stages use."""
    lines = ["\n".join(" ".join(f"{x}{i}k{k}" for i in range(30)) for k in range(3)) for x in "abc"]
    texts = [*lines, f"{lines[0]}\nwrite to a@x.example and more {' '.join(f'z{i}' for i in range(80))}"]
    names = ["runs", "found", "line_dedup", "row_key", "row", "text_hash"]
    schema = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(i, t, "en", len(t), *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)], schema)
    rest = texts[3].split("\n")[-1]
    expected = {i: t for i, t in enumerate(texts)}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, "")
        expected |= {"line_dedup": {3: rest}, "personal_data": {3: rest.replace("a@x.example", "<EMAIL>")}}.get(name, {})
        rows = docs.collect()
        assert {r["doc_id"]: r["text"] for r in rows} == expected, name
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names) and docs.schema.names == [f.split()[0] for f in schema.split(", ")]
        assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_whole_pipeline_packs_what_it_keeps(spark, small_dir):
    pieces = corpus_pipeline.run(spark, small_dir)
    assert pieces.selectExpr("count(distinct doc_id)").first()[0] > 100
    assert pieces.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
