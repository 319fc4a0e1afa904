"""Binary files that tasks write to and read from shared storage.

Paths are URIs or absolute paths; the file system is chosen from the URI, so the
same code serves a shared mount, HDFS (with its client library) or object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is complete.

    A repeated or speculative task writes the same bytes again and replaces them
    whole, so readers never meet half a file.
    """
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0])
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    with store.open_output_stream(draft, compression=None) as out:
        yield out
    store.move(draft, path)


def open_file(uri: str, seekable: bool = False) -> pa.NativeFile:
    """Open a file for reading from its start, or at any place."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path) if seekable else store.open_input_stream(path, compression=None)


def task_file(folder: str, suffix: str) -> str:
    """The name of the file that this task writes in ``folder``; names sort in partition order."""
    return f"{folder}/part-{TaskContext.get().partitionId():07d}{suffix}"


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal a small table of files out so that each file has a task of its own as far as possible."""
    return files.repartition(max(1, files.count()), *files.columns[:1])
