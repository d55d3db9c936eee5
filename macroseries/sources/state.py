"""Versioned state tables for incremental and streaming jobs.

State lives in ``<root>/v=<n>/`` folders.  A version counts once its
``_SUCCESS`` marker exists, so a write interrupted part way is ignored and
simply rewritten by the next attempt.  Streams use the micro-batch id as the
version number, which makes a replayed batch rewrite the same version and
read the same predecessor: replay is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (optionally older than ``before``), or None."""
        version = self.latest_version(before)
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as a new version (or rewrite ``version``) and return its number."""
        if version is None:
            last = self.latest_version()
            version = 0 if last is None else last + 1
        df.write.mode("overwrite").parquet(f"{self.root}/v={version}")
        return version
