"""Near-duplicate vectors by cosine, found with Euclidean p-stable hashing.

Vectors are scaled to length one, where a cosine fixes a Euclidean distance. In
each of ``TABLES`` tables a vector's bucket is the tuple of ``WIDTH_KEYS``
random projections divided by ``WIDTH`` and rounded down. Vectors of one bucket
are compared exactly, in double precision; a pair that met in several tables is
counted in the first. Two vectors at cosine 0.95 share a table's bucket with
probability 0.26, so 24 tables find them with probability 0.999, and closer ones
more surely; unrelated vectors in 64 dimensions meet with probability 0.0007.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import sorted_groups
from hitparade.llm.components import connected_components
from hitparade.session import materialize

TABLES, WIDTH_KEYS, WIDTH = 24, 10, 2.0
# Vectors in one part of a bucket; larger buckets are compared part against part.
BUCKET_VECTORS = 256


def unit_rows(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column scaled to length one, and which rows hold one.

    Null, empty, zero or non-finite vectors, and those of another length than ``dim``, hold none.
    """
    rows = np.zeros((len(column), dim))
    good = np.zeros(len(column), bool)
    for i, vector in enumerate(column.to_pylist()):
        if vector is not None and len(vector) == dim and None not in vector:
            rows[i], good[i] = vector, True
    with np.errstate(over="ignore", invalid="ignore"):
        scale = np.abs(rows).max(axis=1, initial=0)
        good &= np.isfinite(scale) & (scale > 0)
        rows[~good], scale[~good] = 0, 1
        rows /= scale[:, None]
        norms = np.sqrt((rows * rows).sum(axis=1))
    norms[~good] = 1
    return rows / norms[:, None], good


def bucket_keys(units: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit bucket key per vector and table; vectors of different lengths have different keys."""
    rng = np.random.default_rng(seed)
    axes = rng.standard_normal((units.shape[1], TABLES * WIDTH_KEYS))
    offsets = rng.uniform(0, WIDTH, TABLES * WIDTH_KEYS)
    cells = np.floor((units @ axes + offsets) / WIDTH).astype(np.int64)
    cells = cells.reshape(len(units), TABLES, WIDTH_KEYS).astype(np.uint64)
    keys = np.full(cells.shape[:2], units.shape[1], np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(WIDTH_KEYS):
        keys = (keys ^ cells[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, left, low[right])
        np.minimum.at(new, right, low[left])
        new = new[new]
        if (new == low).all():
            return low
        low = new


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, seed: int = 7
) -> DataFrame:
    """Links between vectors of a cosine of at least ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links) and ``kept``, which is
    true for one vector of each component. Only vectors of the same length link;
    null, empty, zero and non-finite ones link with nothing.
    Ids are expected once each; rows with a null id link with nothing.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"))
    usable = vectors.where("vec_id is not null and size(v) > 0")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(1))
            for dim in lengths.unique().to_pylist():
                same = batch.filter(pc.equal(lengths, dim))
                units, good = unit_rows(same.column(1), dim)
                ids = same.column(0).to_numpy()[good]
                keys = bucket_keys(units[good], seed)
                yield pa.record_batch(
                    {
                        "table_no": np.tile(np.arange(TABLES), len(ids)),
                        "bucket": keys.ravel(),
                        "vec_id": np.repeat(ids, TABLES),
                    }
                )

    places = materialize(usable.mapInArrow(keyed, "table_no long, bucket long, vec_id long"), "vector_buckets")
    sizes = places.groupBy("table_no", "bucket").count().where("count > 1")
    sizes = materialize(
        sizes.select("table_no", "bucket", F.ceil(F.col("count") / BUCKET_VECTORS).alias("parts")), "vector_bucket_sizes"
    )
    shared = places.join(sizes, ["table_no", "bucket"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    shared = shared.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    keys = ["table_no", "bucket", "part_a", "part_b"]
    shared = shared.select(
        "table_no", "bucket", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"),
        "part", "vec_id",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (table, _, part_a, part_b), rows in sorted_groups(batches, 4):
            rows = rows.combine_chunks()
            parts, ids = rows.column(4).to_numpy(), rows.column(5).to_numpy()
            units, _ = unit_rows(rows.column(6).combine_chunks(), len(rows.column(6)[0]))
            left, right = np.nonzero(np.triu(units @ units.T >= cosine - 1e-12, 1))
            # A part meets itself in the task of its own; elsewhere only the two parts' pairs are new.
            if part_a != part_b:
                new = parts[left] != parts[right]
                left, right = left[new], right[new]
            exact = np.einsum("ij,ij->i", units[left], units[right]) >= cosine
            left, right = left[exact], right[exact]
            if table and len(left):
                before = bucket_keys(units, seed)[:, :table]
                new = np.concatenate([~(before[a] == before[b]).any(axis=1) for a, b in zip(
                    np.array_split(left, 1 + len(left) // 50_000), np.array_split(right, 1 + len(left) // 50_000), strict=True)])
                left, right = left[new], right[new]
            if len(left):
                links = np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
                some = links > 0
                yield pa.record_batch(
                    {"vec_id": ids[some], "links": links[some], "root": ids[_roots(left, right, len(ids))[some]]}
                )

    pairs = shared.join(usable, "vec_id").select(*keys, "part", "vec_id", "v")
    pairs = pairs.repartition(*keys).sortWithinPartitions(*keys, "vec_id")
    found = materialize(pairs.mapInArrow(compare, "vec_id long, links long, root long"), "vector_links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    nodes = connected_components(found.select("vec_id", "root")).withColumnRenamed("node", "vec_id")
    joined = vectors.select("vec_id").join(counts, "vec_id", "left").join(nodes, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
