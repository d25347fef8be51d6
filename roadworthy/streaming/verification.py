"""Incrementally updates verdicts from the registry response and roster change streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_date
from roadworthy.functions.identity import (
    HAS_IDENTITY,
    IDENTITY_COLUMNS,
    is_valid_identity,
)
from roadworthy.functions.sql import names
from roadworthy.operators.frames import (
    skew_join,
    cached,
    with_exprs,
    bloom_prefilter,
    union_by_name,
)
from roadworthy.operators.responses import IS_FAILED, RESPONSE_ORDER, parse_responses
from roadworthy.operators.timeline import NextNonNull, with_window_measures
from roadworthy.operators.verdict import check, compute_verdicts
from roadworthy.policy import Remark
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import CHECKED_COLUMNS, read_roster, stream_table
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, run_stateful_stream, run_stream
from roadworthy.streaming.state import stream_latest_responses

VERIFICATION_PERIOD = timedelta(days=1)

_ROW_COLUMNS = ("row_id", "driver_id", *CHECKED_COLUMNS)
_CHANGE_COLUMNS = ("change_id", "driver_id", "changed_at", *CHECKED_COLUMNS)


def stream_compliance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each roster row's verdict into the ``verdicts`` table as registry responses arrive.

    The first batch checks the whole roster, which is assumed to be static. Each identity's latest response is kept in
    the state store, so later batches read neither the log history nor the table, and late responses have no effect.
    Those batches write only the verdicts based on a newer response.
    """
    folder = resolve_job_folder(spark, folder, "stream_compliance_check")
    verdicts_table = KeyedTable(spark, folder, "verdicts", ["row_id"])
    roster = read_roster(spark, data_dir, extra_columns=False).select(*_ROW_COLUMNS)

    def process_batch(latest_responses: DataFrame, batch_id: int) -> None:
        parsed = parse_responses(latest_responses).drop("body")
        if verdicts_table.exists:
            verdicts = check(
                bloom_prefilter(roster, latest_responses, IDENTITY_COLUMNS), parsed
            ).filter("response_id IS NOT NULL")
        else:
            verdicts = check(roster, parsed)
        verdicts_table.merge(
            verdicts.select(*_ROW_COLUMNS, *RESPONSE_ORDER, "expiry", "remarks"),
            version=batch_id,
        )

    response_stream = stream_table(
        spark, data_dir, "registry_responses", schedule.files_per_batch
    )
    run_stateful_stream(
        stream_latest_responses(response_stream), folder, process_batch, schedule
    )
    return verdicts_table.read().selectExpr(
        "row_id",
        "driver_id",
        "response_id",
        "fetched_at AS checked_at",
        "expiry",
        "remarks",
    )


def stream_change_verification(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Verify each sign-up or account edit against the first successful response fetched within a day after it.

    A change is marked ``Not verified`` until such a response arrives. Either side may arrive late, so both changes and
    parsed responses are stored, partitioned by day. A batch reads only the partitions that its rows can affect.
    """
    folder = resolve_job_folder(spark, folder, "stream_change_verification")
    responses_table = KeyedTable(
        spark, folder, "good_answers", ["response_id"], dated_by="fetched_at"
    )
    verifications_table = KeyedTable(
        spark, folder, "verifications", ["change_id"], dated_by="changed_at"
    )
    day_offsets = range(VERIFICATION_PERIOD.days + 1)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        lookups = events.filter("response_id IS NOT NULL")
        successful = (
            parse_responses(lookups)
            .filter(f"NOT {IS_FAILED}")
            .select(*IDENTITY_COLUMNS, *RESPONSE_ORDER, "outcome", "licences")
        )
        responses_table.merge(successful.distinct(), version=batch_id)

        changes = events.filter("change_id IS NOT NULL").select(*_CHANGE_COLUMNS)
        if verifications_table.exists:
            stored_changes = verifications_table.read(
                {
                    day - offset
                    for day in responses_table.parts_of(lookups)
                    for offset in day_offsets
                }
            )
            affected_changes = skew_join(
                stored_changes,
                lookups.select(*IDENTITY_COLUMNS).distinct(),
                IDENTITY_COLUMNS,
                "left_semi",
            )
            changes = changes.unionByName(affected_changes.select(*_CHANGE_COLUMNS))
        with cached(changes.distinct()) as changes_to_verify:
            candidates = responses_table.read(
                {
                    day + offset
                    for day in verifications_table.parts_of(changes_to_verify)
                    for offset in day_offsets
                }
            )
            verifications_table.merge(
                verify_changes(changes_to_verify, candidates), version=batch_id
            )

    change_stream = stream_table(
        spark, data_dir, "roster_changes", schedule.files_per_batch
    )
    response_stream = stream_table(
        spark, data_dir, "registry_responses", schedule.files_per_batch
    )
    combined = union_by_name(
        [
            change_stream.filter("change_kind <> 'delete'").select(*_CHANGE_COLUMNS),
            response_stream.filter(HAS_IDENTITY).select(
                *IDENTITY_COLUMNS, *RESPONSE_ORDER, "body"
            ),
        ]
    )
    run_stream(combined, folder, process_batch, schedule)
    return verifications_table.read().select(
        "change_id", "driver_id", "response_id", "wait_seconds", "expiry", "remarks"
    )


def verify_changes(changes: DataFrame, successful_responses: DataFrame) -> DataFrame:
    """Check each distinct change against the first successful response for its identity within a day.

    This is a forward as-of join: changes and responses are unioned into one timeline, and each change takes the next
    response. A range join would pair every change of a placeholder identity with every response from that day.
    """
    first_day = utc_date("changed_at")
    days_expr = f"sequence({first_day}, {first_day} + {VERIFICATION_PERIOD.days})"
    join_keys = changes.selectExpr(*IDENTITY_COLUMNS, f"explode({days_expr}) AS day")
    candidates = skew_join(
        with_exprs(successful_responses, day=utc_date("fetched_at")),
        join_keys.distinct(),
        join_keys.columns,
        "left_semi",
    )
    response_events = candidates.selectExpr(
        *IDENTITY_COLUMNS,
        "fetched_at AS at",
        "response_id",
        f"struct({names(RESPONSE_ORDER)}, outcome, licences) AS answer",
    )
    events = union_by_name([with_exprs(changes, at="changed_at"), response_events])
    # On equal timestamps a change sorts first, because its response_id is null.
    matched = with_window_measures(
        events,
        IDENTITY_COLUMNS,
        ["at", "response_id", "change_id"],
        next=NextNonNull("answer"),
    )
    wait_micros_expr = "(unix_micros(next.fetched_at) - unix_micros(changed_at))"
    validated = with_exprs(
        matched.filter("change_id IS NOT NULL").drop("response_id"),
        identity_valid=is_valid_identity(),
    )
    max_wait_micros = VERIFICATION_PERIOD // timedelta(microseconds=1)
    with_timely_response = with_exprs(
        validated,
        next=f"IF(identity_valid AND {wait_micros_expr} <= {max_wait_micros}, next, NULL)",
    )
    return compute_verdicts(with_timely_response.selectExpr("*", "next.*")).selectExpr(
        *_CHANGE_COLUMNS,
        "response_id",
        f"{wait_micros_expr} DIV 1000000 AS wait_seconds",
        "expiry",
        f"IF(identity_valid AND response_id IS NULL, '{Remark.NOT_VERIFIED}', remarks) AS remarks",
    )
