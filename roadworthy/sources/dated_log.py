"""An append-only Parquet table for streaming jobs, partitioned as ``<date column>=<date>/batch=<number>``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.operators.frames import create_empty_df
from roadworthy.sources.workspace import (
    find_paths,
    recover_pending_commits,
    glob_escaped,
    replacing_partitions,
)

BATCHES_PER_DATE = 16


class DatePartitionedLog:
    """A log table where a replayed batch overwrites its own partitions and reads can be pruned by date.

    ``dated_by`` is the SQL expression for a row's partition date, which is stored in the schema's last column.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, schema: str, dated_by: str
    ) -> None:
        self._spark = spark
        self._path = f"{folder}/{name}"
        self._empty = create_empty_df(spark, schema)
        *self.columns, self._date_column = self._empty.columns
        self._dated_by = dated_by

    def append_new(self, rows: DataFrame, key: str, batch_id: int) -> None:
        """Append the rows whose key no earlier batch has written to the same date partition.

        Any affected date with at least ``BATCHES_PER_DATE`` batch directories is compacted first, which keeps
        directory listings small in a long-running stream.
        """
        recover_pending_commits(self._spark, self._path)
        dates = self.dates_shared_with(rows)
        batch_paths = {
            day: find_paths(self._spark, self._folder(day), "batch=*") for day in dates
        }
        if dates_to_compact := [
            day for day in dates if len(batch_paths[day]) >= BATCHES_PER_DATE
        ]:
            self._write(
                self.read_dates(dates_to_compact, batch_id), batch_id - 1, depth=1
            )
        self._write(
            rows.join(self.read_dates(dates, batch_id), key, "left_anti"),
            batch_id,
            depth=2,
        )

    def dates_shared_with(self, rows: DataFrame) -> set[date]:
        """Return the existing partition dates that also occur in ``rows``. Only distinct dates are collected."""
        date_paths = find_paths(self._spark, self._path, f"{self._date_column}=*")
        stored_dates = {
            date.fromisoformat(path.rpartition("=")[2]) for path in date_paths
        }
        return stored_dates and stored_dates.intersection(
            day for [day] in rows.selectExpr(self._dated_by).distinct().collect()
        )

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._read(
            [self._path] if find_paths(self._spark, self._path, "") else []
        ).drop("batch")

    def read_dates(self, dates: Iterable[date], before_batch: int) -> DataFrame:
        """Read the rows written before ``before_batch`` from the given date partitions, which must exist."""
        return (
            self._read([self._folder(day) for day in sorted(dates)])
            .filter(f"batch < {before_batch}")
            .drop("batch")
        )

    def _write(self, rows: DataFrame, batch_id: int, depth: int) -> None:
        """Overwrite whole date partitions at depth 1, or only this batch's subpartitions at depth 2."""
        output_df = rows.selectExpr(
            *self.columns,
            f"{self._dated_by} AS {self._date_column}",
            f"{batch_id} AS batch",
        )
        with replacing_partitions(self._spark, self._path, depth) as staging_path:
            # Rebalance so that a small date partition gets one file and a skewed one is split across tasks.
            output_df.hint("rebalance", self._date_column).write.partitionBy(
                self._date_column, "batch"
            ).parquet(staging_path)

    def _folder(self, day: date) -> str:
        return f"{self._path}/{self._date_column}={day}"

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty.selectExpr("*", "0 AS batch")
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._path
        )
        return reader.parquet(*map(glob_escaped, paths))
