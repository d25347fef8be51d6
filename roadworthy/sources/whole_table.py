"""Upserts for batch jobs: each write stores a full snapshot of the table as plain Parquet in a new version folder.

A version becomes visible only once its commit marker exists, so an interrupted write leaves the previous one in use.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.workspace import (
    find_paths,
    glob_escaped,
    has_paths,
    move_to_backup,
    write_marker,
)

_COMMIT_MARKER = "_COMPLETE"


class SnapshotTable:
    """A single-writer table with one row per key. ``version`` is the latest committed version, or -1 if none."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str, keys: Sequence[str]
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"
        self._keys = list(keys)
        self._in_parts = KeyedTable(spark, folder, name, keys)
        markers = find_paths(spark, self._path, f"table_version=*/{_COMMIT_MARKER}")
        self.version = max(
            (int(re.search(r"=(\d+)/\w+$", path)[1]) for path in markers), default=-1
        )

    @property
    def exists(self) -> bool:
        return self.version >= 0

    def read(self) -> DataFrame:
        """Read the current version, even if it was written in parts by ``KeyedTable``."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        version_path = f"{self._path}/table_version={self.version}"
        if has_paths(self._spark, version_path, "_parts.json"):
            return self._in_parts.read()
        return self._spark.read.parquet(glob_escaped(version_path))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table by committing the rows as a new version."""
        version_path = f"{self._path}/table_version={self.version + 1}"
        move_to_backup(self._spark, version_path)
        rows.write.parquet(version_path)
        write_marker(self._spark, f"{version_path}/{_COMMIT_MARKER}")
        self.version += 1

    def merge(self, upserts_df: DataFrame) -> None:
        """Upsert rows, replacing any existing rows with the same keys."""
        join_key = F.struct(*self._keys)
        unchanged_df = self.read().join(
            upserts_df.select(join_key.alias("_key")),
            join_key == F.col("_key"),
            "left_anti",
        )
        self.replace(unchanged_df.unionByName(upserts_df))
