"""Parses registry responses and ingests them into a table as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_date, utc_month
from roadworthy.functions.identity import IDENTITY_COLUMNS
from roadworthy.operators.frames import cached
from roadworthy.operators.responses import IS_FAILED, parse_responses
from roadworthy.policy import VALID
from roadworthy.sources.dated_log import DatePartitionedLog
from roadworthy.sources.tables import stream_table
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, run_stream

_LOOKUP_SCHEMA = "response_id bigint, nric string, birth string, fetched_at timestamp"
_LANDED_SCHEMA = f"{_LOOKUP_SCHEMA}, outcome string, licences int, valid_licences int, late boolean, fetch_date date"
_QUARANTINE_SCHEMA = f"{_LOOKUP_SCHEMA}, outcome string, body string, fetch_month date"


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write each successful response to the ``landed`` table exactly once, and quarantine failed ones with their body.

    Duplicates of a response share a fetch date, so a batch deduplicates against only its own date partitions.
    ``late`` flags responses that were logged more than an hour after they were fetched.
    """
    folder = resolve_job_folder(spark, folder, "stream_response_ingest")
    landed_table = DatePartitionedLog(
        spark, folder, "landed", _LANDED_SCHEMA, utc_date("fetched_at")
    )
    quarantine_table = DatePartitionedLog(
        spark, folder, "quarantine", _QUARANTINE_SCHEMA, utc_month("fetched_at")
    )

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        with cached(_summarise_responses(responses)) as summaries:
            landed_table.append_new(
                summaries.filter(f"NOT {IS_FAILED}"), "response_id", batch_id
            )
            quarantine_table.append_new(
                summaries.filter(IS_FAILED), "response_id", batch_id
            )

    response_stream = stream_table(
        spark, data_dir, "registry_responses", schedule.files_per_batch
    )
    run_stream(response_stream, folder, process_batch, schedule)
    return landed_table.read().select(
        "response_id",
        *IDENTITY_COLUMNS,
        "fetched_at",
        "fetch_date",
        "outcome",
        "licences",
        "valid_licences",
        "late",
    )


def _summarise_responses(responses: DataFrame) -> DataFrame:
    summaries = parse_responses(responses).selectExpr(
        "response_id",
        *IDENTITY_COLUMNS,
        "fetched_at",
        "outcome",
        "coalesce(array_size(licences), 0) AS licences",
        f"coalesce(array_size(filter(licences.licence_status, status -> status = '{VALID}')), 0) AS valid_licences",
        "stored_at > fetched_at + INTERVAL 1 HOUR AS late",
        f"IF({IS_FAILED}, body, NULL) AS body",
    )
    return summaries.distinct()
