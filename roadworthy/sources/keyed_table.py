"""Atomic, incremental upserts on plain Parquet, using merge-on-read.

A table is partitioned by hash or by day. Each write goes to a new version directory and is committed by a marker
file, so readers see the previous version until then. A merge writes only the changed rows and compacts only the
partitions that have accumulated many deltas. Each version's manifest lists the versions that make up each partition.
"""

import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadworthy.functions.dates import utc_epoch_day
from roadworthy.functions.sql import names
from roadworthy.operators.frames import (
    with_exprs,
    latest,
    create_empty_df,
    get_shuffle_partitions,
    union_by_name,
)
from roadworthy.sources.workspace import (
    find_paths,
    glob_escaped,
    read_text_file,
    move_to_backup,
    write_marker,
    write_text_file,
)

MERGES_PER_REWRITE = 16

_NOTE, _MARKER = "_parts.json", "_COMPLETE"


class KeyedTable:
    """A versioned, single-writer table with one row per non-null key.

    Rows are partitioned by the UTC day of the ``dated_by`` timestamp, or otherwise by a hash of the ``hashed_by``
    columns, which default to the keys. These columns must never change for a given key. The number of hash buckets
    is fixed to the shuffle partition count at the time of the first write.

    Writes may specify a version, such as a load number or streaming batch ID. Versions that are already committed
    are skipped, so retrying a failed load is idempotent. An instance sees a snapshot of the table as of its first
    access, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        keys: Sequence[str],
        *,
        hashed_by: Sequence[str] | None = None,
        dated_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"
        self._keys = list(keys)
        self._hashed_by = hashed_by or keys
        self._dated_by = dated_by

    @cached_property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been written."""
        return max(self._complete_versions(), default=-1)

    @property
    def exists(self) -> bool:
        return self.version >= 0

    @property
    def parts(self) -> list[int]:
        """The IDs of the partitions that have been written to."""
        return sorted(self._note["parts"])

    def read(
        self, parts: Iterable[int] | None = None, *, as_of: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one at version ``as_of``. If given, only ``parts`` are scanned."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self._path}")
        manifest = (
            self._note
            if as_of is None
            else self._note_of(max(v for v in self._complete_versions() if v <= as_of))
        )
        selected_parts = (
            manifest["parts"].keys()
            if parts is None
            else manifest["parts"].keys() & set(parts)
        )
        schema = StructType.fromJson(manifest["schema"])
        df = self._scan(
            schema, [(manifest["parts"][part][0], part) for part in selected_parts]
        )
        if deltas := [
            (version, part)
            for part in selected_parts
            for version in manifest["parts"][part][1:]
        ]:
            df = self._apply(
                df, latest(self._scan(schema, deltas), self._keys, ["table_version"])
            )
        return df.filter("NOT _deleted").select(*schema.names).drop("_deleted")

    def parts_of(self, rows: DataFrame) -> set[int]:
        """Return the partition IDs for these rows. The collect is bounded by the number of buckets or days."""
        return {part for [part] in rows.selectExpr(self._part).distinct().collect()}

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the stored rows that have the same keys, ready to be reduced to one row per key."""
        if not self.exists:
            return rows
        existing_df = self.read(self.parts_of(rows)).join(
            rows.select(*self._keys).distinct(), self._keys, "left_semi"
        )
        return rows.unionByName(existing_df.select(*rows.columns))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self._write(self._placed(rows), version, kept={})

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or update ``upserts`` and remove ``deletes``, which needs only the key and partitioning columns.

        A key must not appear in both.
        """
        changes_df = self._placed(upserts)
        if deletes is not None:
            tombstones_df = self._placed(deletes).selectExpr(
                *self._keys, "part", "true AS _deleted"
            )
            changes_df = union_by_name([changes_df, tombstones_df])
        versions_by_part = self._note["parts"]
        parts_to_compact = [
            part
            for part, versions in versions_by_part.items()
            if len(versions) >= MERGES_PER_REWRITE
        ]
        if parts_to_compact:
            changes_df = self._apply(
                self._placed(self.read(parts_to_compact)), changes_df
            )
        self._write(
            changes_df,
            version,
            kept={
                part: versions_by_part[part]
                for part in versions_by_part.keys() - parts_to_compact
            },
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories the current version no longer uses. Cleanup is left to storage retention policies."""
        active_versions = self._note["parts"]
        version_parts = (
            (version, part)
            for version in self._complete_versions()
            for part in self._parts_in(version)
        )
        return [
            self._folder(version, part)
            for version, part in version_parts
            if version not in active_versions.get(part, ())
        ]

    @property
    def _part(self) -> str:
        if self._dated_by:
            return utc_epoch_day(self._dated_by)
        return f"CAST(pmod(xxhash64({names(self._hashed_by)}), {self._note['hashes']}) AS int)"

    @cached_property
    def _note(self) -> dict:
        if self.exists:
            return self._note_of(self.version)
        return {"hashes": get_shuffle_partitions(self._spark.range(0)), "parts": {}}

    def _note_of(self, version: int) -> dict:
        manifest = json.loads(
            read_text_file(self._spark, f"{self._folder(version)}/{_NOTE}")
        )
        return manifest | {
            "parts": {
                int(part): versions for part, versions in manifest["parts"].items()
            }
        }

    def _placed(self, rows: DataFrame) -> DataFrame:
        return with_exprs(rows, _deleted="false", part=self._part)

    def _scan(
        self, schema: StructType, version_parts: list[tuple[int, int]]
    ) -> DataFrame:
        scan_schema = StructType(
            [*schema, *StructType.fromDDL("table_version bigint, part int")]
        )
        if not version_parts:
            return create_empty_df(self._spark, scan_schema)
        reader = self._spark.read.schema(scan_schema).option("basePath", self._path)
        return reader.parquet(
            *(
                glob_escaped(self._folder(*version_part))
                for version_part in sorted(version_parts)
            )
        )

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        return (
            rows.join(changes_df, self._keys, "left_anti")
            .select(*rows.columns)
            .unionByName(changes_df)
        )

    def _write(
        self, rows: DataFrame, version: int | None, kept: dict[int, list[int]]
    ) -> None:
        version = self.version + 1 if version is None else version
        if version <= self.version:
            return
        move_to_backup(self._spark, self._folder(version))
        # Rebalance so that a small partition gets one file and a skewed one is split across tasks.
        rows.hint("rebalance", "part").write.partitionBy("part").parquet(
            self._folder(version)
        )
        versions_by_part = kept | {
            part: [*kept.get(part, ()), version] for part in self._parts_in(version)
        }
        manifest = self._note | {
            "parts": versions_by_part,
            "schema": rows.drop("part").schema.jsonValue(),
        }
        write_text_file(
            self._spark, f"{self._folder(version)}/{_NOTE}", json.dumps(manifest)
        )
        write_marker(self._spark, f"{self._folder(version)}/{_MARKER}")
        self.version, self._note = version, manifest

    def _complete_versions(self) -> list[int]:
        paths = find_paths(self._spark, self._path, f"table_version=*/{_MARKER}")
        return sorted(int(re.search(r"=(\d+)/\w+$", path)[1]) for path in paths)

    def _parts_in(self, version: int) -> list[int]:
        return [
            int(path.rpartition("=")[2])
            for path in find_paths(self._spark, self._folder(version), "part=*")
        ]

    def _folder(self, version: int, part: int | None = None) -> str:
        return f"{self._path}/table_version={version}" + (
            "" if part is None else f"/part={part}"
        )
