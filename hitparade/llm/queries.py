"""The operators applied to the corpus tables of a folder.

Each function takes a session and the folder of ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``pages.parquet``, works on whole
tables, and returns a DataFrame. Tokenizer files are looked up in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.llm import alignment, huffman, jaccard, language, lines, packing, pieces, private
from hitparade.llm import quality, tokens, toxicity, vectors, warc, whitening


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _read(spark, folder, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, _read(spark, folder, "labels")))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, normalised and read back."""
    return warc.archive_pages(_read(spark, folder, "pages"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95 or more."""
    return vectors.near_duplicates(_read(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose four-word shingles overlap by 85 % or more."""
    return jaccard.near_duplicates(_read(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to Huffman-coded files and read back."""
    docs = _read(spark, folder, "documents")
    stored = tokens.stored_tokens(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return huffman.token_file_digest(huffman.write_token_files(stored, huffman.token_folder(docs)))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return pieces.piece_round_trip(_read(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")).drop("ids")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return packing.packed_pieces(_read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1).drop("ids")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places."""
    rows = private.personal_spans(_read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == private.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    fixed = F.filter("found", lambda s: s["kind"] < len(private.PATTERNS))
    return rows.select(
        "doc_id",
        *map(count, private.KINDS),
        F.sha2(private.listed(fixed), 256).alias("base_sha256"),
        private.listed(F.col("found")).alias("spans"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 50 or more words in whole lines that an earlier document has."""
    rows = lines.without_repeated_lines(_read(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "line_dedup.*", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_centroids(docs.where(~held_out))
    found = language.identify(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    vectors = _read(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.fit(vectors))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of a fifth of them."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, _read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_terms")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level tokens and SentencePiece tokens of every document fall into groups, and how usual their links are."""
    paths = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align_tokens(_read(spark, folder, "documents"), *paths)
    return alignment.score_links(aligned, alignment.pair_counts(aligned))
