"""Token files coded with one canonical, length-limited Huffman code.

The code is built from the counts of all ids. Each file starts with the code's
lengths, which fix it, and holds blocks of whole documents in ascending id
order. A block can be decoded alone; inside it the bit offset of every
``STEP``-th id is stored, so all stretches between such checkpoints are decoded
side by side with one table lookup per id.

File layout, integers little-endian: ``TKHF``, u32 length and then the deflated
code lengths (one byte per id); blocks of u64 payload length, u32 documents, u64
ids, the document ids (i64) and their numbers of ids (u64), the checkpoints
(u64), the bits.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.files import new_file, one_task_each, open_file, task_file
from hitparade.llm.tokens import id_type
from hitparade.session import materialize, run_folder

STEP, BLOCK_IDS = 1024, 1 << 19
MAGIC, MAX_BITS = b"TKHF", 16


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code lengths of at most ``max_bits`` for ids with these counts (package-merge); 0 for a count of 0.

    The limit is raised if there are more ids than it can tell apart.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    max_bits = max(max_bits, int(np.ceil(np.log2(len(used)))))
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        both = np.concatenate([leaves, packages])
        place = np.argsort(both, kind="stable")
        levels.append(place < len(leaves))
        both = both[place]
        packages = both[0 : len(both) // 2 * 2 : 2] + both[1::2]
    take = 2 * len(used) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:take].sum())
        lengths[order[:n_leaves]] += 1
        take = 2 * (take - n_leaves)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: codes count up in order of length, then id."""
    codes, code, last = np.zeros(len(lengths), np.uint64), 0, 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        ids = np.flatnonzero(lengths == bits)
        code <<= bits - last
        codes[ids] = np.arange(code, code + len(ids), dtype=np.uint64)
        code, last = code + len(ids), bits
    return codes


def encode_ids(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The bits of the ids, and the bit offset of every ``STEP``-th id."""
    bits = lengths[ids].astype(np.int64)
    at = np.cumsum(bits) - bits
    total = int(bits.sum())
    word, inside = at >> 5, at & 31
    placed = codes[ids] << (64 - bits - inside).astype(np.uint64)
    heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(ids) else np.empty(0, np.int64)
    out = np.zeros(total // 32 + 3, np.uint64)
    if len(ids):
        # The codes' bits do not overlap, so their sum holds them all.
        out[word[heads]] += np.add.reduceat(placed >> np.uint64(32), heads)
        out[word[heads] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), heads)
    return out.astype(">u4").tobytes()[: -(-total // 8)], at[::STEP].astype("<u8")


class Decoder:
    """Table-driven decoding for one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.width = max(1, int(lengths.max(initial=1)))
        codes = canonical_codes(lengths)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = 1 << (self.width - lengths[order].astype(np.int64))
        self.ids = np.zeros(1 << self.width, np.uint32)
        self.bits = np.ones(1 << self.width, np.int64)
        filled = int(spans.sum())
        self.ids[:filled] = np.repeat(order, spans)
        self.bits[:filled] = np.repeat(lengths[order], spans)
        assert not len(order) or int(codes[order[0]]) == 0

    def decode(self, bits: bytes, checkpoints: np.ndarray, n_ids: int) -> np.ndarray:
        """The ids of a block; all checkpoints advance together."""
        if not n_ids:
            return np.empty(0, np.uint32)
        raw = np.frombuffer(bits + bytes(STEP * self.width // 8 + 8), np.uint8).astype(np.uint32)
        words = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at = checkpoints.astype(np.int64)
        steps = min(STEP, n_ids)
        out = np.empty((len(at), steps), np.uint32)
        for k in range(steps):
            code = (words[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - self.width)
            out[:, k] = self.ids[code]
            at += self.bits[code]
        return out.ravel()[:n_ids]


def count_ids(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all stored tokens; tasks send one row per distinct id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                new = np.bincount(np.frombuffer(ids, id_type(ids, n)), minlength=len(total))
                new[: len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": used, "n": total[used]})

    rows = tokens.select("ids", "n_tokens").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = rows.toPandas()  # one row per id of the vocabulary
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write stored tokens (``doc_id``, ``n_tokens``, ``ids``) as coded files in ascending document order.

    Returns one row per file: ``path``, ``file_tokens``; names sort as the documents do.
    """
    lengths = code_lengths(count_ids(tokens))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, path, written, held, size = canonical_codes(lengths), task_file(folder, ".tkhf"), 0, [], 0
        table = zlib.compress(lengths.tobytes())
        with new_file(path) as out:
            out.write(MAGIC + struct.pack("<I", len(table)) + table)
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    held.append(row)
                    size += row[1]
                    if size >= BLOCK_IDS:
                        out.write(_block(held, codes, lengths))
                        written, held, size = written + size, [], 0
            if held:
                out.write(_block(held, codes, lengths))
        yield pa.record_batch({"path": pa.array([path]), "file_tokens": pa.array([written + size], pa.int64())})

    ordered = tokens.select("doc_id", "n_tokens", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    return materialize(ordered.mapInArrow(run, "path string, file_tokens long"), "token_file_list")


def _block(rows: list[tuple], codes: np.ndarray, lengths: np.ndarray) -> bytes:
    ids = np.concatenate([np.frombuffer(ids, id_type(ids, n)) for _, n, ids in rows])
    bits, checkpoints = encode_ids(ids, codes, lengths)
    payload = b"".join(
        [
            struct.pack("<IQ", len(rows), len(ids)),
            np.array([r[0] for r in rows], "<i8").tobytes(),
            np.array([r[1] for r in rows], "<u8").tobytes(),
            checkpoints.tobytes(),
            bits,
        ]
    )
    return struct.pack("<Q", len(payload)) + payload


def read_blocks(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of each block of a file: the document ids, their numbers of ids, and all ids."""
    with open_file(path) as source:
        if source.read(4) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        decoder = Decoder(np.frombuffer(zlib.decompress(source.read(*struct.unpack("<I", source.read(4)))), np.uint8))
        while head := source.read(8):
            payload = source.read(*struct.unpack("<Q", head))
            n_docs, n_ids = struct.unpack_from("<IQ", payload)
            at = 12 + 16 * n_docs
            docs = np.frombuffer(payload, "<i8", n_docs, 12)
            sizes = np.frombuffer(payload, "<u8", n_docs, 12 + 8 * n_docs).astype(np.int64)
            n_points = -(-n_ids // STEP)
            checkpoints = np.frombuffer(payload, "<u8", n_points, at)
            yield docs, sizes, decoder.decode(payload[at + 8 * n_points :], checkpoints, n_ids)


def token_file_digest(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    sizes = {r["path"]: r["file_tokens"] for r in files.collect()}  # one row per file
    starts, total = {}, 0
    for path in sorted(sizes):
        starts[path], total = total, total + sizes[path]
    listed = files.sparkSession.createDataFrame(sorted(starts.items()), "path string, start long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for docs, counts, ids in read_blocks(path):
                    ends = np.cumsum(counts)
                    checks = [zlib.crc32(ids[e - n : e].astype("<u4")) for e, n in zip(ends, counts, strict=True)]
                    yield pa.record_batch(
                        {"doc_id": docs, "start": start + ends - counts, "n_tokens": counts, "ids_crc32": pa.array(checks, pa.int64())}
                    )
                    start += int(ends[-1]) if len(ends) else 0

    return one_task_each(listed).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A fresh folder for token files under the session's shared folder."""
    return run_folder(docs.sparkSession, "token_files")
