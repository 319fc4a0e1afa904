"""Token ids, coded files, packing and WARC archives: exact round trips."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from hitparade.llm import huffman, packing, pieces, tokens, warc

# Made-up fragments that tokenizers treat in special ways.
PARTS = ["a", "B", "É", "É", "ß", "İ", "Σ", "'s", "'", "<|endoftext|>", "|>", " ", "  ", "\n", "\xa0", "\x1c", "1", "²", "_", ".,", "́", "中", "🎵", "▁", "Thing"]


def random_texts(n):
    random.seed(n)
    return ["".join(random.choices(PARTS, k=random.randint(0, 25))) for _ in range(n)]


def test_word_by_word_ids_equal_whole_texts(word_tokenizer):
    encoder = tokens.TextEncoder(word_tokenizer)
    texts = random_texts(3000)
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, encoder.dtype).tobytes() for t in texts]
    assert encoder.by_word
    assert encoder.encode([t.encode() for t in texts]) == want


def test_agenda_equals_the_library(piece_model):
    encoder = pieces.PieceEncoder(piece_model)
    texts = random_texts(3000)
    words = {w for t in texts if t for w in pieces._WORD.findall(pieces.SPACE + t.replace(" ", pieces.SPACE))}
    assert encoder.learn(words) == 0
    assert encoder.encode(texts) == encoder.library.encode(texts)


def test_short_words_merge_together_as_they_do_alone(piece_model):
    encoder = pieces.PieceEncoder(piece_model)
    words = sorted({pieces.SPACE + t.replace(" ", pieces.SPACE) for t in random_texts(2000)}, key=len)
    words = [w for w in words if len(w) <= pieces.SHORT_WORD]
    assert encoder.merge_words(words) == [encoder._word(w) for w in words]


def test_piece_round_trip_of_odd_texts(odd_docs, piece_model):
    library = pieces.PieceEncoder(piece_model).library
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    rows = pieces.piece_round_trip(odd_docs, piece_model).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(texts[row["doc_id"]]) + [library.eos_id()]
        assert row["ids"] == ids
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()


@pytest.mark.parametrize("n", [0, 1, 2, 1024, 5000])
def test_codes_decode_to_the_same_ids(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 3000).astype(np.int64)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=10), 12)
    assert lengths.max(initial=0) <= 12
    assert n == 0 or (0.5 ** lengths[lengths > 0].astype(float)).sum() <= 1
    bits, checkpoints = huffman.encode_ids(ids, huffman.canonical_codes(lengths), lengths)
    assert (huffman.Decoder(lengths).decode(bits, checkpoints, n) == ids).all()


def test_token_files_read_back(odd_docs, word_tokenizer):
    docs = odd_docs.dropDuplicates(["doc_id"])
    stored = tokens.stored_tokens(docs, word_tokenizer, 2)
    rows = huffman.token_file_digest(huffman.write_token_files(stored, huffman.token_folder(docs))).collect()
    encoder, start = tokens.encoder(word_tokenizer), 0
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in rows}
    for row in docs.orderBy("doc_id").collect():
        ids = encoder.tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2]
        assert got[row["doc_id"]] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("lengths", [[], [1], [64], [200, 64, 1], list(range(1, 400))])
def test_packing_places_each_id_once_without_padding(lengths):
    lengths, window = np.array(lengths, np.int64), 64
    placed = packing.pack(lengths, window)
    seen = [np.zeros(n, int) for n in lengths]
    filled: dict[int, list] = {}
    for doc, start, length, sequence, offset in zip(*placed.values(), strict=True):
        seen[doc][start : start + length] += 1
        filled.setdefault(sequence, []).append((offset, length))
    assert all((s == 1).all() for s in seen)
    for spans in filled.values():
        spans.sort()
        ends = [a + n for a, n in spans]
        assert [a for a, _ in spans] == [0, *ends[:-1]]
        assert ends[-1] <= window and ends[-1] & (ends[-1] - 1) == 0


def test_archives_read_back(spark):
    """Made-up pages: shared, empty and null payloads, line breaks in an address."""
    rows = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b\r\nc", ""), (4, "d", None), (5, "e", "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.archive_pages(pages).collect()}
    assert got == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (14, "response", None)}
