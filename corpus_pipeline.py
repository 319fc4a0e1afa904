"""From raw documents to packed training sequences, one operator per stage.

``STAGES`` lists (name, function); each function takes the session, the documents
that its predecessor kept, and the tables' folder. Stages decide by id and text, as
ids may repeat or be null. ``run`` applies them in order
and stores each stage's result under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import jaccard, language, lines, packing, private
from hitparade.llm.queries import tokenizer_file
from hitparade.session import materialize


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the corpus is labelled with."""
    return language.known_languages(docs, language.fit_centroids(docs))


def first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete repeated runs of lines; documents of which nothing is left go."""
    counts = free_name(docs, "line_dedup")
    rows = lines.without_repeated_lines(docs, counts_col=counts)
    emptied = (F.col(f"{counts}.n_removed_lines") > 0) & (F.trim("text") == "")
    rows = rows.where(~F.coalesce(emptied, F.lit(False)))
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80 % or more, and one of equal rows."""
    # Equal for equal documents only.
    key = free_name(docs, "row_key")
    rows = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = jaccard.near_duplicates(rows, key, size=5, percent=80)
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    placed = materialize(rows.select(F.col(key).alias("row_key"), "doc_id").join(groups, "row_key"), "document_groups")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    firsts = placed.groupBy("component_id").agg(F.min(order)["row_key"].alias("first_key"))
    copies = placed.join(firsts, "component_id").where("row_key != first_key").select(F.col("row_key").alias(key)).distinct()
    repeated = placed.groupBy(F.col("row_key").alias(key)).count().where("count > 1").select(key)
    kept = rows.join(copies, key, "left_anti")
    # Only repeated rows are shuffled with their texts.
    one_each = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").union(one_each.select(kept.columns)).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    found = private.personal_spans(docs).where("size(found) > 0").dropDuplicates(["doc_id", "text_hash"])
    found = materialize(found.toDF("span_doc_id", "span_hash", "found"), "personal_spans")
    # The documents' own columns travel in one struct, so none can clash.
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("span_doc_id")) & (F.xxhash64("row.text") == F.col("span_hash"))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(private.masked(F.col("row.text"), F.col("found")))
    masked = rows.join(found.hint("merge"), same, "left").select("row", text.alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 tokens."""
    return packing.packed_pieces(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_languages),
    ("line_dedup", first_lines),
    ("near_duplicates", first_copies),
    ("personal_data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
