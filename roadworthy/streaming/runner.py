"""Runs streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadworthy.operators.frames import cached, create_empty_df
from roadworthy.sources.workspace import has_paths, replacing

_STORED_BATCHES_GLOB = "*/{table_version=*,*/batch=*}"


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval. Without ``poll_seconds``, a job processes the available data and stops."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


def run_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    schedule: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    Batch IDs start at 1. If the stream has no files yet, an empty batch 0 is processed so that its output tables
    exist.
    """
    spark = stream.sparkSession
    # Without the checkpoint, batch IDs would restart, so batches would be skipped as already written or overwrite old ones.
    if not has_paths(spark, folder, "checkpoint") and has_paths(
        spark, folder, _STORED_BATCHES_GLOB
    ):
        raise FileExistsError(
            f"{folder} holds stored batches, but not the checkpoint that they belong to"
        )
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    if schedule.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{schedule.poll_seconds} seconds")
    query = writer.foreachBatch(
        lambda batch_df, epoch_id: process_batch(batch_df, epoch_id + 1)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_paths(spark, folder, "checkpoint/commits/*"):
        process_batch(create_empty_df(spark, stream.schema), 0)


def run_stateful_stream(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    schedule: TriggerConfig,
) -> None:
    """Run a stateful stream through ``run_stream`` in update output mode."""

    def materialise_and_process(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so materialise it once and in full, regardless of what the job reads.
        with cached(batch_df):
            batch_df.count()
            process_batch(batch_df, batch_id)

    run_stream(stream, folder, materialise_and_process, schedule, "update")


def append_batch(df: DataFrame, folder: str, table_name: str, batch_id: int) -> None:
    """Append a batch to the Parquet table ``table_name``. A replayed batch overwrites its own partition."""
    with replacing(
        df.sparkSession, f"{folder}/{table_name}/batch={batch_id}"
    ) as staging_path:
        df.write.parquet(staging_path)
