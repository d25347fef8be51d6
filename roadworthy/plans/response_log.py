"""Jobs that populate and maintain the registry response log."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_midnight, month_start
from roadworthy.functions.identity import (
    HAS_IDENTITY,
    IDENTITY_COLUMNS,
    is_valid_identity,
)
from roadworthy.functions.sql import literal, names
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    cached,
    with_exprs,
    create_empty_df,
)
from roadworthy.operators.responses import (
    IS_FAILED,
    RESPONSE_ORDER,
    classify_responses,
    get_latest_and_last_good,
)
from roadworthy.plans.inputs import read_full_log
from roadworthy.settings import RUN_DATE
from roadworthy.sources.registry import (
    RateLimitConfig,
    Transport,
    create_transport,
    look_up,
)
from roadworthy.sources.tables import SCHEMAS, read_table
from roadworthy.sources.whole_table import SnapshotTable
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    find_paths,
    resolve_job_folder,
    write_run_table,
)


def fetch_registry_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    fresh_from: date | None = None,
    retry_failed: bool = False,
    lookups_per_commit: int = 100_000,
    transport: Transport | None = None,
    pace: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Query the live registry for each valid identity on the roster, and log every response and failure.

    Lookups are appended in batches to the ``registry_responses`` table in the job folder. Identities already logged
    there (on or after ``fresh_from``, if given) are skipped, so an interrupted run resumes where it stopped. With
    ``retry_failed``, only successfully parsed responses count as logged. Returns the log.
    """
    folder = resolve_job_folder(spark, folder, "fetch_registry_responses")
    transport = transport or create_transport(spark)
    existing_log = _read_fetched_log(spark, folder)
    completed = (
        existing_log.filter(f"fetched_at >= {literal(utc_midnight(fresh_from))}")
        if fresh_from
        else existing_log
    )
    if retry_failed:
        completed = classify_responses(completed).filter(f"NOT {IS_FAILED}")
    identities = (
        read_table(spark, data_dir, "drivers")
        .filter(is_valid_identity())
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )
    with cached(
        identities.join(
            completed.select(*IDENTITY_COLUMNS).distinct(),
            list(IDENTITY_COLUMNS),
            "left_anti",
        )
    ) as pending:
        batch_count = ceil(pending.count() / lookups_per_commit)
        # Write the queue sorted by batch, so that reading one batch skips the others' data.
        batched = with_exprs(
            pending,
            group=f"pmod(xxhash64({names(IDENTITY_COLUMNS)}), {max(batch_count, 1)})",
        )
        queue = write_run_table(batched.orderBy("group"), folder, "fetch_queue")
    for batch_id in range(batch_count):
        lookups = look_up(queue.filter(f"group = {batch_id}"), transport, pace)
        lookups.write.mode("append").parquet(f"{folder}/registry_responses.parquet")
    return _read_fetched_log(spark, folder)


def refetch_queue(
    spark: SparkSession, data_dir: str, *, fresh_from: date = month_start(RUN_DATE)
) -> DataFrame:
    """List the valid identities to refetch, with a reason: ``never`` fetched, latest response ``failed``, or ``stale``.

    ``failures_in_a_row`` lets the caller back off from identities that keep failing.
    """
    classified = classify_responses(read_full_log(spark, data_dir).filter(HAS_IDENTITY))
    # One row per failed response, plus one for each identity's last successful response.
    events = checkpoint_to_workspace(
        aggregate(
            with_exprs(classified, failed_id=f"IF({IS_FAILED}, response_id, NULL)"),
            [*IDENTITY_COLUMNS, "failed_id"],
            place=f"max(struct({names(RESPONSE_ORDER)}))",
        )
    )
    last_success = events.filter("failed_id IS NULL").selectExpr(
        *IDENTITY_COLUMNS, "place AS last_good"
    )
    history = aggregate(
        skew_join(events, last_success, IDENTITY_COLUMNS, "left"),
        IDENTITY_COLUMNS,
        last_fetched_at="max(place.fetched_at)",
        failures="count_if(last_good IS NULL OR place > last_good)",
    )
    roster = read_table(spark, data_dir, "drivers").filter(is_valid_identity())
    identities = aggregate(roster, IDENTITY_COLUMNS, roster_rows="count(*)").join(
        history, list(IDENTITY_COLUMNS), "left"
    )
    reason_expr = f"""CASE
        WHEN last_fetched_at IS NULL THEN 'never'
        WHEN failures > 0 THEN 'failed'
        WHEN last_fetched_at < {literal(utc_midnight(fresh_from))} THEN 'stale' END"""
    return identities.selectExpr(
        *IDENTITY_COLUMNS,
        f"{reason_expr} AS reason",
        "roster_rows",
        "last_fetched_at",
        "coalesce(failures, 0) AS failures_in_a_row",
    ).filter("reason IS NOT NULL")


def compact_response_log(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    retain_from: date = month_start(RUN_DATE, -2),
) -> DataFrame:
    """Write a compacted log with only what checks still need: each identity's latest and last successful responses.

    Identities that are not on the roster and have not been looked up since ``retain_from`` are purged. The new log
    replaces the previous compacted log only once it is fully written.
    """
    compacted = get_latest_and_last_good(read_full_log(spark, data_dir))
    with_last_fetch = with_exprs(
        compacted,
        last_fetched_at=f"max(fetched_at) OVER (PARTITION BY {names(IDENTITY_COLUMNS)})",
    )
    roster_identities = (
        read_table(spark, data_dir, "drivers")
        .select(*IDENTITY_COLUMNS)
        .distinct()
        .selectExpr("*", "true AS on_roster")
    )
    retained = with_last_fetch.join(
        roster_identities, list(IDENTITY_COLUMNS), "left"
    ).filter(f"on_roster OR last_fetched_at >= {literal(utc_midnight(retain_from))}")
    columns = read_table(spark, data_dir, "registry_responses").columns
    table = SnapshotTable(
        spark,
        resolve_job_folder(spark, folder, "compact_response_log"),
        "compacted_log",
        ["response_id"],
    )
    table.replace(retained.select(*columns, "kept_as"))
    return table.read()


def _read_fetched_log(spark: SparkSession, folder: str) -> DataFrame:
    if find_paths(spark, folder, "registry_responses.parquet"):
        return read_table(spark, folder, "registry_responses")
    return create_empty_df(spark, SCHEMAS["registry_responses"])
