"""Helpers for Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def texts_of(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each text of a string column."""
    return column.cast(pa.binary()).to_pylist()


def sorted_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Split batches sorted by their first ``n_keys`` integer columns into one table per key.

    Only the rows of one key are held at a time; callers bound the rows of a key.
    """
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)])
        starts = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
        edges = [0, *starts.tolist(), batch.num_rows]
        for begin, end in zip(edges, edges[1:], strict=False):
            key = tuple(keys[:, begin].tolist())
            if held and key != last:
                yield last, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield last, pa.Table.from_batches(held)
