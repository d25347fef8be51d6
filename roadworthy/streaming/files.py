"""Streaming ingestion of encrypted result shards and depot roster snapshots."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.operators.csv_files import (
    IS_ACCEPTED,
    IS_REJECTED,
    csv_records,
    parse_encrypted_csv_files,
)
from roadworthy.operators.frames import aggregate, skew_join, cached, with_exprs, latest
from roadworthy.operators.shards import SHARD_COUNT
from roadworthy.settings import get_encryption_key
from roadworthy.sources.archive import (
    IS_SHARD,
    RUN_NAME_EXPR,
    SHARD_COLUMNS,
    SHARD_NUMBER_EXPR,
)
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import CHECKED_COLUMNS, stream_table
from roadworthy.sources.uploads import UPLOAD_ORDER, parse_rosters
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, append_batch, run_stream


def stream_shard_collation(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    shard_count: int = SHARD_COUNT,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each encrypted shard's records to the ``report`` table as it arrives, and track run completion.

    Extra columns are stored in the ``other_columns`` map. Shards that cannot be decrypted or parsed are quarantined.
    Returns each run's progress; ``completed_at`` is the time by which every shard number had a valid file.
    """
    folder = resolve_job_folder(spark, folder, "stream_shard_collation")
    encryption_key = get_encryption_key(spark)
    progress_table = KeyedTable(spark, folder, "progress", ["run_name"])
    count_exprs = {
        "good_files": f"count_if({IS_ACCEPTED})",
        "bad_files": f"count_if({IS_REJECTED})",
        "records": f"sum(IF({IS_ACCEPTED}, size(records), 0))",
    }

    def build_shard_array(template: str) -> str:
        return f"array({', '.join(template.format(shard=shard) for shard in range(shard_count))})"

    def process_batch(shards: DataFrame, batch_id: int) -> None:
        parsed = parse_encrypted_csv_files(shards, encryption_key)
        with cached(
            with_exprs(
                parsed,
                run_name=RUN_NAME_EXPR,
                shard=f"IF({IS_ACCEPTED}, {SHARD_NUMBER_EXPR}, NULL)",
            )
        ) as files:
            append_batch(
                csv_records(files, SHARD_COLUMNS, others=True),
                folder,
                "report",
                batch_id,
            )
            append_batch(
                files.filter(IS_REJECTED).select("file_path", "problem"),
                folder,
                "quarantine",
                batch_id,
            )
            first_valid_at = build_shard_array(
                "min(IF(shard = {shard}, modified_at, NULL))"
            )
            batch_progress = aggregate(
                files, ["run_name"], done_at=first_valid_at, **count_exprs
            )
            totals = aggregate(
                progress_table.with_stored(batch_progress),
                ["run_name"],
                done_at=build_shard_array("min(done_at[{shard}])"),
                **{name: f"sum({name})" for name in count_exprs},
            )
            progress_table.merge(totals, version=batch_id)

    archive_stream = stream_table(
        spark, data_dir, "sealed_files", schedule.files_per_batch
    )
    run_stream(archive_stream.filter(IS_SHARD), folder, process_batch, schedule)
    return progress_table.read().selectExpr(
        "run_name",
        *count_exprs,
        "size(array_compact(done_at)) AS shards_done",
        f"IF(shards_done = {shard_count}, array_max(done_at), NULL) AS completed_at",
    )


def stream_roster_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each depot's roster snapshots into the ``depot_rosters`` table as they are uploaded.

    An account is ``active`` if it appears in its channel's latest accepted file. That file is tracked per channel, so
    a new snapshot does not rewrite every inactive account. Rejected files are quarantined.
    """
    folder = resolve_job_folder(spark, folder, "stream_roster_uploads")
    account_key = ["channel", "driver_id"]
    rosters_table = KeyedTable(
        spark, folder, "depot_rosters", account_key, hashed_by=["channel"]
    )
    uploads_table = KeyedTable(spark, folder, "latest_uploads", ["channel"])

    def process_batch(uploads: DataFrame, batch_id: int) -> None:
        with cached(parse_rosters(uploads)) as files:
            records = csv_records(
                files.drop("file_name"),
                ["driver_id", *CHECKED_COLUMNS],
                integers=["car_type"],
            )
            account_updates = with_exprs(
                records.filter("driver_id IS NOT NULL"), first_seen_at="uploaded_at"
            )
            accounts = latest(
                rosters_table.with_stored(account_updates),
                account_key,
                [*UPLOAD_ORDER, "record_no"],
                first_seen_at="min(first_seen_at)",
            )
            rosters_table.merge(accounts, version=batch_id)
            accepted = files.filter(IS_ACCEPTED).select("channel", *UPLOAD_ORDER)
            uploads_table.merge(
                latest(uploads_table.with_stored(accepted), ["channel"], UPLOAD_ORDER),
                version=batch_id,
            )
            append_batch(
                files.filter(IS_REJECTED).drop("header", "records"),
                folder,
                "quarantine",
                batch_id,
            )

    run_stream(
        stream_table(spark, data_dir, "roster_files", schedule.files_per_batch),
        folder,
        process_batch,
        schedule,
    )
    latest_files = uploads_table.read().selectExpr(
        "channel", "file_id AS newest_file_id"
    )
    return skew_join(rosters_table.read(), latest_files, ["channel"]).selectExpr(
        *account_key,
        *CHECKED_COLUMNS,
        "file_id",
        "first_seen_at",
        "file_id = newest_file_id AS active",
    )
