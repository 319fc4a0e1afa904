"""Versioned tables on the shared file system.

A version is a folder ``version=<n>`` under the table root, written whole by
one DataFrame write. Spark's committer writes the ``_SUCCESS`` marker only after
every task has committed, so readers take the newest version that has it: a
half-written version is never read, and the previous one stays current until
the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version}"

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        fs, root = self._fs_path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(_PREFIX):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def latest(self, below: int | None = None) -> int | None:
        """The newest complete version, optionally only among those below ``below``."""
        candidates = [v for v in self.versions() if below is None or v < below]
        return candidates[-1] if candidates else None

    def read(self, version: int) -> DataFrame:
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> str:
        """Write (or rewrite, on a retry) one version; it becomes readable once complete."""
        path = self.path(version)
        df.write.mode("overwrite").parquet(path)
        return path

    def remove(self, version: int) -> None:
        """Delete one version folder. Callers remove only versions they wrote themselves."""
        fs, path = self._fs_path(self.path(version))
        if fs.exists(path):
            fs.delete(path, True)


class RevisedTable(VersionedTable):
    """A table whose windows are replaced one by one: a version holds whole windows, and the newest of each counts.

    Correcting a few windows of a long history writes those windows only, and
    readers see all of a correction or nothing of it.
    """

    def current(self, key: str = "window_end") -> DataFrame:
        """The rows of each window's newest version."""
        paths = [self.path(v) for v in self.versions()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        schema = f"{self.schema}, version long"
        rows = self.spark.read.schema(schema).option("basePath", self.root).parquet(*paths)
        if len(paths) == 1:
            return rows.drop("version")
        newest = rows.groupBy(key).agg(F.max("version").alias("version"))
        return rows.join(newest, [key, "version"]).select(*[c for c in rows.columns if c != "version"])

    def revise(self, windows: DataFrame) -> int | None:
        """Replace the windows in ``windows`` by its rows; without rows nothing is written."""
        if windows.isEmpty():
            return None
        version = (self.latest() or 0) + 1
        self.write(windows, version)
        return version
