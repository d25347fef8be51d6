"""Expiry date jobs: date-based checks, mismatch classification, renewal reminders and roster corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import readable_date
from roadworthy.functions.sql import literal
from roadworthy.operators.frames import aggregate, with_exprs, with_exprs_once
from roadworthy.operators.verdict import LATEST_VALID_DATE_EXPR, check, is_licensed
from roadworthy.plans.inputs import load_checked_roster, registry_answers
from roadworthy.policy import Remark
from roadworthy.settings import RUN_DATE
from roadworthy.sources.tables import ROSTER_COLUMNS, read_table
from roadworthy.sources.whole_table import SnapshotTable
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

_IS_MISMATCHED = f"remarks = '{Remark.MISMATCHED_EXPIRY}'"
_URGENCY_BUCKET_DAYS = 30


def compliance_check_calendar(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the check on parsed expiry dates: use the latest, ignore format differences and flag past dates."""
    remarks_expr = f"""CASE
        WHEN NOT {is_licensed()} THEN remarks
        WHEN registry_expiry < {literal(run_date)} THEN '{Remark.PAST_EXPIRY}'
        WHEN registry_expiry = roster_expiry THEN NULL
        ELSE '{Remark.MISMATCHED_EXPIRY}' END"""
    checked_roster = _with_expiry_dates(load_checked_roster(spark, data_dir))
    return checked_roster.selectExpr(
        "row_id", "roster_expiry", "registry_expiry", f"{remarks_expr} AS remarks"
    )


def expiry_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each expiry mismatch by cause: a real difference, a missing date, formatting or string ordering."""
    cause_expr = f"""CASE
        WHEN registry_expiry IS NULL THEN 'registry_has_no_date'
        WHEN roster_expiry IS NULL THEN 'roster_has_no_date'
        WHEN roster_expiry < registry_expiry THEN 'roster_behind'
        WHEN roster_expiry > registry_expiry THEN 'roster_ahead'
        WHEN {readable_date("expiry")} = registry_expiry THEN 'format_only'
        ELSE 'text_order' END"""
    return _with_expiry_dates(
        load_checked_roster(spark, data_dir).filter(_IS_MISMATCHED)
    ).selectExpr(
        "row_id",
        "vl_expiry_date",
        "expiry",
        f"{cause_expr} AS cause",
        "datediff(registry_expiry, roster_expiry) AS days_apart",
    )


def renewal_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    horizon_days: int = 90,
) -> DataFrame:
    """List the accounts whose licence has expired or expires within ``horizon_days``, for renewal reminders.

    For an account with several rows, the row with the earliest expiry is used.
    """
    checked_roster = _with_expiry_dates(load_checked_roster(spark, data_dir))
    roster_with_days_left = with_exprs(
        checked_roster, days_left=f"datediff(registry_expiry, {literal(run_date)})"
    )
    earliest_expiries = aggregate(
        roster_with_days_left.filter(
            f"driver_id IS NOT NULL AND days_left <= {horizon_days}"
        ),
        ["driver_id"],
        due="min_by(struct(row_id, driver_name, phone, registry_expiry, days_left), struct(days_left, row_id))",
    )
    bucket_expr = f"greatest(1, ceil(due.days_left / {_URGENCY_BUCKET_DAYS})) * {_URGENCY_BUCKET_DAYS}"
    urgency_expr = f"IF(due.days_left < 0, 'overdue', concat('within_', {bucket_expr}))"
    return earliest_expiries.selectExpr(
        "driver_id", "due.*", f"{urgency_expr} AS urgency"
    )


def expiry_writeback(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Update mismatched expiry dates in a stored copy of the roster with the registry's values.

    The first run on a folder creates the copy and later runs update it. Corrections are logged with the
    old and the new value, under ``corrections``, before they are merged. Returns the updated roster.
    """
    folder = resolve_job_folder(spark, folder, "expiry_writeback")
    roster_table = SnapshotTable(spark, folder, "corrected_roster", ["row_id"])
    if not roster_table.exists:
        roster_table.replace(read_table(spark, data_dir, "drivers"))
    checked_roster = check(roster_table.read(), registry_answers(spark, data_dir))
    mismatches = checked_roster.filter(f"{_IS_MISMATCHED} AND expiry IS NOT NULL")
    corrections = mismatches.selectExpr(
        "* EXCEPT (vl_expiry_date)",
        "expiry AS vl_expiry_date",
        "vl_expiry_date AS previous_expiry_date",
    ).select("row_id", *ROSTER_COLUMNS, "previous_expiry_date", "response_id")

    next_version = roster_table.version + 1
    change_log = write_run_table(
        corrections, folder, f"corrections/roster_version={next_version}"
    )
    roster_table.merge(change_log.select("row_id", *ROSTER_COLUMNS))
    updated_roster = roster_table.read().join(
        change_log.select("row_id", "previous_expiry_date", "response_id"),
        "row_id",
        "left",
    )
    return updated_roster.selectExpr(
        "row_id",
        *ROSTER_COLUMNS,
        "IF(response_id IS NULL, vl_expiry_date, previous_expiry_date) AS previous_expiry_date",
        "response_id IS NOT NULL AS corrected",
    )


def _with_expiry_dates(checked_roster: DataFrame) -> DataFrame:
    return with_exprs_once(
        checked_roster,
        roster_expiry=readable_date("vl_expiry_date"),
        registry_expiry=LATEST_VALID_DATE_EXPR,
    )
