"""Jobs that derive each person's licence status history and renewals from the response log."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import readable_date, utc_date
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import PRECEDING_ROWS_FRAME, names
from roadworthy.operators.frames import aggregate, with_exprs, with_exprs_once
from roadworthy.operators.responses import (
    RESPONSE_ORDER,
    flatten_licences,
    parse_responses,
)
from roadworthy.operators.standings import (
    get_distinct_standings,
    detect_standing_changes,
)
from roadworthy.operators.timeline import (
    Lead,
    Lag,
    RunningCount,
    TotalCount,
    with_window_measures,
)
from roadworthy.plans.inputs import read_full_log
from roadworthy.policy import VALID
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

_LICENCE_KEY = (*IDENTITY_COLUMNS, "licence_type")


def licence_status_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 status history per person and licence type to the ``status_history`` table.

    Each row covers consecutive usable responses with the same ``standing``. Once a licence type has appeared,
    it is recorded as ``Absent`` for later responses that omit it.
    """
    observations = with_window_measures(
        get_distinct_standings(read_full_log(spark, data_dir)),
        IDENTITY_COLUMNS,
        RESPONSE_ORDER,
        previous_standings=Lag("standings"),
        position=RunningCount(),
        total=TotalCount(),
    )
    intervals = with_window_measures(
        detect_standing_changes(observations),
        _LICENCE_KEY,
        RESPONSE_ORDER,
        next=Lead("struct(fetched_at, position)"),
    )
    history = intervals.selectExpr(
        "response_id AS first_response_id",
        "licence_type",
        *IDENTITY_COLUMNS,
        "standing",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.position, total + 1) - position AS responses",
    )
    return write_run_table(
        history,
        resolve_job_folder(spark, folder, "licence_status_history"),
        "status_history",
    )


def licence_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect renewals: responses in which a valid licence's expiry is later than any previously seen.

    ``days_ahead`` is the number of days left until the old expiry; it is negative if that had already passed.
    """
    licences = flatten_licences(
        parse_responses(read_full_log(spark, data_dir).filter(HAS_IDENTITY))
    )
    valid_licences = licences.filter(
        f"licence_status = '{VALID}' AND licence_type IS NOT NULL"
    )
    # Only the first occurrence of an expiry can be a renewal, so deduplicate first. Each window partition then
    # holds only a licence's few distinct expiries, however often the person was looked up.
    first_occurrences = aggregate(
        valid_licences,
        [*_LICENCE_KEY, "expiry"],
        seen=f"min(struct({names(RESPONSE_ORDER)}))",
    )
    parsed_expiries = with_exprs_once(
        first_occurrences, new_expiry=readable_date("expiry")
    ).filter("new_expiry IS NOT NULL")
    preceding_window = f"PARTITION BY {names(_LICENCE_KEY)} ORDER BY seen, new_expiry DESC {PRECEDING_ROWS_FRAME}"
    renewals = with_exprs(
        parsed_expiries, old_expiry=f"max(new_expiry) OVER ({preceding_window})"
    ).filter("new_expiry > old_expiry")
    return renewals.selectExpr(
        "seen.response_id",
        "licence_type",
        *IDENTITY_COLUMNS,
        "seen.fetched_at",
        "old_expiry",
        "new_expiry",
        f"datediff(old_expiry, {utc_date('seen.fetched_at')}) AS days_ahead",
    )
