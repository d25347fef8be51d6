"""Build each account's verdict history as time intervals, with the cause of each change."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_midnight, month_start
from roadworthy.functions.identity import IDENTITY_COLUMNS, is_valid_identity
from roadworthy.functions.sql import literal, names
from roadworthy.operators.frames import skew_join, with_exprs, latest, union_by_name
from roadworthy.operators.responses import IS_FAILED, RESPONSE_ORDER, parse_responses
from roadworthy.operators.timeline import Lead, Lag, with_window_measures
from roadworthy.operators.verdict import VERDICT_EXPR, compute_verdicts
from roadworthy.plans.changes import build_account_versions
from roadworthy.plans.inputs import read_full_log
from roadworthy.policy import PLACEHOLDER_NRIC
from roadworthy.settings import RUN_DATE
from roadworthy.sources.tables import CHECKED_COLUMNS
from roadworthy.sources.workspace import checkpoint_to_workspace

PLACEHOLDER = "Placeholder"


def account_verdict_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = month_start(RUN_DATE),
    before: date = month_start(RUN_DATE, 1),
) -> DataFrame:
    """Return each contiguous interval in the period during which an account had the same verdict.

    The verdict at any point in time uses the account version and the latest successful answer as of that time.
    Accounts with the registry's test NRIC get the verdict ``Placeholder``. ``cause`` is what started the interval:
    ``opening`` (start of the period), ``joined`` (account added), ``edit`` (account changed) or ``lookup`` (new answer).
    """
    start = literal(utc_midnight(since))
    end = literal(utc_midnight(before))
    clipped_df = build_account_versions(spark, data_dir).selectExpr(
        "driver_id",
        f"struct({names(CHECKED_COLUMNS)}) AS details",
        f"greatest(valid_from, {start}) AS valid_from",
        f"least(valid_to, {end}) AS valid_to",
    )
    versions_df = checkpoint_to_workspace(clipped_df.filter("valid_from < valid_to"))
    answers_df = _get_answer_changes(
        read_full_log(spark, data_dir), utc_midnight(since), utc_midnight(before)
    )
    joined_df = skew_join(
        versions_df,
        _build_verdict_periods(versions_df.select("details").distinct(), answers_df),
        ["details"],
    )
    intervals_df = joined_df.selectExpr(
        "driver_id",
        "verdict",
        "valid_from",
        "greatest(valid_from, at) AS started_at",
        "least(valid_to, until) AS ended_at",
    ).filter("started_at < ended_at")

    lag_lead_measures = {
        "earlier": Lag("struct(ended_at, verdict)"),
        "later": Lead("struct(started_at, verdict)"),
    }
    flagged_df = with_exprs(
        with_window_measures(
            intervals_df, ["driver_id"], ["started_at"], **lag_lead_measures
        ),
        opens="NOT (earlier.ended_at <=> started_at AND earlier.verdict <=> verdict)",
        closes="NOT (later.started_at <=> ended_at AND later.verdict <=> verdict)",
    )
    boundaries_df = with_window_measures(
        flagged_df.filter("opens OR closes"),
        ["driver_id"],
        ["started_at"],
        next_end=Lead("ended_at"),
    )
    cause_expr = f"""CASE
        WHEN started_at = {start} THEN 'opening'
        WHEN NOT earlier.ended_at <=> started_at THEN 'joined'
        WHEN started_at = valid_from THEN 'edit'
        ELSE 'lookup' END"""
    return boundaries_df.filter("opens").selectExpr(
        "driver_id",
        "started_at",
        "IF(closes, ended_at, next_end) AS ended_at",
        "verdict",
        f"{cause_expr} AS cause",
    )


def _get_answer_changes(log_df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each identity's successful answer as of ``start`` and its later changes, timestamped by ``at``.

    Dropping consecutive duplicates reduces a monitor's repeated lookups to a few rows before the join to accounts.
    """
    lookups_df = log_df.filter(
        f"fetched_at < {literal(end)} AND nric <> '{PLACEHOLDER_NRIC}'"
    )
    successful_df = (
        parse_responses(lookups_df)
        .filter(f"NOT {IS_FAILED}")
        .selectExpr(
            *IDENTITY_COLUMNS,
            *RESPONSE_ORDER,
            f"greatest(fetched_at, {literal(start)}) AS at",
            "struct(outcome, sort_array(licences) AS licences) AS answer",
        )
    )
    effective_df = latest(
        successful_df, [*IDENTITY_COLUMNS, "at"], RESPONSE_ORDER
    ).drop(*RESPONSE_ORDER)
    with_previous_df = with_window_measures(
        effective_df, IDENTITY_COLUMNS, ["at"], earlier=Lag("answer")
    )
    return with_previous_df.filter("NOT answer <=> earlier").select(
        *IDENTITY_COLUMNS, "at", "answer.*"
    )


def _build_verdict_periods(details_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Return the ``verdict`` for each ``details`` value over each interval [``at``, ``until``). Null is unbounded."""
    unanswered_df = details_df.selectExpr("details", "details.*")
    events_df = union_by_name(
        [unanswered_df, skew_join(unanswered_df, answers_df, IDENTITY_COLUMNS)]
    )
    verdicts_df = compute_verdicts(
        with_exprs(events_df, identity_valid=is_valid_identity())
    ).selectExpr(
        "details",
        "at",
        f"IF(nric = '{PLACEHOLDER_NRIC}', '{PLACEHOLDER}', {VERDICT_EXPR}) AS verdict",
    )
    return with_window_measures(verdicts_df, ["details"], ["at"], until=Lead("at"))
