"""Parquet tables that change as a whole or not at all.

A commit writes the new content of every changed part to folders of its own
and then a manifest, which names the folder of each part of each table.
Readers follow the newest complete manifest.  A stop at any point leaves the
last snapshot as it was, and a rerun writes the change again.

A part may lie in several folders, which are read together.  The number of
parts is the caller's to bound: a manifest has one row per part and folder
and is read by the driver.  A store takes one writer at a time.  Folders of
earlier snapshots stay, for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

PART = "part"
MANIFEST = "name string, part int, folder string, mark bigint"


class SnapshotStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _matching(self, pattern: str) -> list[str]:
        """Paths that match a pattern, in order of name."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(found.getPath().toString() for found in files.globStatus(path) or [])

    def _newest(self) -> tuple[int, list]:
        """Number and rows of the newest complete manifest; 0 and none before the first commit."""
        complete = self._matching(f"{self.folder}/manifests/*/_SUCCESS")
        if not complete:
            return 0, []
        newest = complete[-1].rsplit("/", 1)[0]
        return int(newest.rsplit("/", 1)[1]), self.spark.read.schema(MANIFEST).parquet(newest).collect()

    def mark(self) -> int | None:
        """How far the snapshot has come, as its last commit stated it."""
        return next((row.mark for row in self._newest()[1]), None)

    def layers(self, name: str) -> Counter[int]:
        """The number of folders that hold each part of a table."""
        return Counter(row.part for row in self._newest()[1] if row.name == name)

    def read(self, name: str, schema: str, parts: list[int] | None = None) -> DataFrame:
        """A table of the snapshot, or only the given parts of it; empty if it has none."""
        paths = [
            f"{row.folder}/{PART}={row.part}"
            for row in self._newest()[1]
            if row.name == name and (parts is None or row.part in parts)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_parts(self, rows: DataFrame) -> str:
        """Write rows by their column ``part`` to a new folder, which no reader sees yet."""
        folder = f"{self.folder}/data/{uuid.uuid4().hex}"
        rows.write.partitionBy(PART).parquet(folder, compression="zstd")
        return folder

    def parts_in(self, folder: str) -> list[int]:
        """The parts that a written folder holds."""
        return [int(path.rsplit("=", 1)[1]) for path in self._matching(f"{folder}/{PART}=*")]

    def publish(self, written: dict[str, tuple[str, list[int]]], mark: int | None = None) -> None:
        """Make written parts current, all at once.

        ``written`` maps a table to its new folder and the parts that this
        replaces; a replaced part without new rows is gone. Other parts keep
        their former folders beside the new one.
        """
        number, held = self._newest()
        rows = [
            (row.name, row.part, row.folder, mark)
            for row in held
            if row.name not in written or row.part not in written[row.name][1]
        ]
        for name, (folder, _) in written.items():
            rows += [(name, part, folder, mark) for part in self.parts_in(folder)]
        manifest = self.spark.createDataFrame(rows, MANIFEST).coalesce(1)
        manifest.write.mode("overwrite").parquet(f"{self.folder}/manifests/{number + 1:012d}")
