"""Storage for check results, laid out as ``shards/month=Jun/shard=7/`` with encrypted CSV files in each shard."""

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import astuple
from datetime import date
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadworthy.operators.error_causes import ErrorCauseCounter
from roadworthy.operators.sealing import FernetKey
from roadworthy.operators.shards import ShardPlan
from roadworthy.sources.files import EncryptedCsv
from roadworthy.sources.workspace import (
    resolve_current_path,
    find_paths,
    recover_pending_commits,
    read_text_file,
    write_marker,
    write_text_file,
)

# Hard-coded because strftime month names depend on the locale.
_MONTH_LABELS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_COUNTS_SCHEMA = pa.schema(
    {"cause": pa.string(), "roster_rows": pa.int64(), "first_row_id": pa.int64()}
)


class ShardStore:
    """Reads and writes one month's shards in a job folder. Other month partitions are never modified."""

    def __init__(
        self, spark: SparkSession, folder: str, run_date: date, key: FernetKey
    ) -> None:
        self.month_label = _MONTH_LABELS[run_date.month - 1]
        self.path = f"{folder}/shards/month={self.month_label}"
        self._spark = spark
        self._key = key
        self._month = EncryptedCsv(
            spark, f"{folder}/shards", f"month={self.month_label}", key
        )
        self._attempts = f"{folder}/shards/_attempts"
        self._counts = f"{self.path}/_ERROR_COUNTS_{run_date}"
        self._run_date = run_date

    def write(
        self,
        df: DataFrame,
        plan: ShardPlan,
        shards: Sequence[int] | None = None,
        *,
        keep_others: bool = False,
    ) -> None:
        """Write the given shards (default: all), overwriting the month or, with ``keep_others``, only those shards."""
        shard_ids = range(plan.shard_count) if shards is None else shards
        self._finish_swapping()
        self._month.write_partitions(
            plan.label(df), "shard", shard_ids, plan.shard_size, keep_others=keep_others
        )

    def write_counted(self, df: DataFrame, plan: ShardPlan) -> None:
        """Write all shards along with counts per ``_cause``. The ``_cause`` column itself is not stored."""
        counter = ErrorCauseCounter()
        shard_ids = range(plan.shard_count)
        sharded_df = plan.label(df)
        self._month.write_partitions(
            sharded_df,
            "shard",
            shard_ids,
            plan.shard_size,
            keep_others=False,
            watch=counter.watch,
        )
        write_text_file(
            self._spark, self._counts, json.dumps(counter.counts(plan.row_count))
        )

    def error_counts(self) -> DataFrame:
        """Read the error counts stored for this run date: ``cause``, ``roster_rows`` and ``first_row_id``."""
        counts = json.loads(read_text_file(self._spark, self._counts))
        return self._spark.createDataFrame(pa.Table.from_pylist(counts, _COUNTS_SCHEMA))

    def parsed_files(self) -> DataFrame:
        """Return the files of all shards in the output format of ``parse_csv_files``."""
        return self._month.parsed_files()

    def write_shard(self, df: DataFrame, plan: ShardPlan, shard: int) -> None:
        """Overwrite one shard. Different shards can be written concurrently."""
        self._finish_swapping()
        self._shard(shard).write(plan.label(df), plan.shard_size)

    def read(self, schema: StructType, shard: int | None = None) -> DataFrame:
        """Read the rows of one shard or all shards, exactly as they were written."""
        return (self._month if shard is None else self._shard(shard)).read(
            schema, keep_null_marks=True
        )

    def mark_finished(self, plan: ShardPlan, shards: Iterable[int]) -> None:
        """Write a completion marker for each shard. Overwriting a shard also removes its marker."""
        for shard in shards:
            write_marker(
                self._spark, f"{self.path}/shard={shard}/_FINISHED_{self._run_id(plan)}"
            )

    def finished_shards(self, plan: ShardPlan) -> set[int]:
        markers = find_paths(
            self._spark, self.path, f"shard=*/_FINISHED_{self._run_id(plan)}"
        )
        return {int(re.search(r"shard=(\d+)/[^/]*$", marker)[1]) for marker in markers}

    def begin_attempt(self, plan: ShardPlan) -> int:
        """Record the start of a new attempt at this run and return its 1-based number."""
        attempt = (
            len(find_paths(self._spark, self._attempts, f"{self._run_id(plan)}_*")) + 1
        )
        write_marker(self._spark, f"{self._attempts}/{self._run_id(plan)}_{attempt}")
        return attempt

    def _run_id(self, plan: ShardPlan) -> str:
        """Build an ID from the date and plan, so shards from another date or roster are not mistaken for this run's."""
        return (
            f"{self._run_date}_{sha256(repr(astuple(plan)).encode()).hexdigest()[:12]}"
        )

    def _shard(self, shard: int) -> EncryptedCsv:
        return EncryptedCsv(
            self._spark,
            resolve_current_path(self._spark, self.path),
            f"shard={shard}",
            self._key,
        )

    def _finish_swapping(self) -> None:
        """Recover any interrupted commit. Writing a shard into a half-committed month would hide its other shards."""
        recover_pending_commits(self._spark, *self.path.rsplit("/", 1))
