"""Monthly verdict history rebuilt from the response log, with derived transitions, streaks and forecasts."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import (
    utc_midnight,
    month_start,
    trailing_months,
    utc_month,
)
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import PRECEDING_ROWS_FRAME, literal, literal_list
from roadworthy.operators.frames import aggregate, collect_bounded, with_exprs, latest
from roadworthy.operators.responses import RESPONSE_ORDER, parse_responses
from roadworthy.operators.verdict import join_answers, compute_verdicts
from roadworthy.policy import RANKED_STATUSES, UNRECONCILED_POLICY, Remark
from roadworthy.settings import RUN_DATE
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import (
    glob_escaped,
    resolve_job_folder,
    replacing_partitions,
)

LICENSED = "Licensed"
HISTORY_MONTHS = 6
ROW_MONTH_WINDOW = "PARTITION BY row_id ORDER BY check_month"


def compute_monthly_verdicts(
    roster: DataFrame, responses: DataFrame, months: list[date]
) -> DataFrame:
    """Compute each roster row's month-end ``verdict`` for the consecutive ``months``, starting from the month it joined.

    The roster holds only the current expiry, so expiries are not reconciled and a passing row is ``Licensed``. The log
    is scanned once and deduplicated to the latest response per identity and month before it is joined to the roster.
    """
    in_scope = responses.filter(
        f"{HAS_IDENTITY} AND fetched_at < {literal(utc_midnight(month_start(months[-1], 1)))}"
    )
    with_month = in_scope.selectExpr(
        *IDENTITY_COLUMNS,
        *RESPONSE_ORDER,
        "body",
        f"greatest({utc_month('fetched_at')}, {literal(months[0])}) AS month",
    )
    timelines = aggregate(
        parse_responses(
            latest(with_month, [*IDENTITY_COLUMNS, "month"], RESPONSE_ORDER)
        ),
        IDENTITY_COLUMNS,
        answers="sort_array(collect_list(struct(month, response_id, outcome, licences)), false)",
    )
    active_months = f"filter(array({literal_list(months)}), month -> joined_on IS NULL OR joined_on <= last_day(month))"
    as_of_answer = "get(filter(answers, answer -> answer.month <= month), 0)"
    by_month = join_answers(roster, timelines).selectExpr(
        "* EXCEPT (answers)",
        f"inline(transform({active_months}, month -> struct(month AS check_month, {as_of_answer} AS answer)))",
    )
    flattened = by_month.selectExpr(
        "* EXCEPT (answer)", "answer.response_id", "answer.outcome", "answer.licences"
    )
    return with_exprs(
        compute_verdicts(flattened, UNRECONCILED_POLICY),
        verdict=f"coalesce(remarks, '{LICENSED}')",
    )


def monthly_verdict_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Backfill every roster row's month-end verdict for each month up to and including that of the run date.

    The ``monthly_verdicts`` table is partitioned by month, and only the requested partitions are overwritten.
    """
    path = f"{resolve_job_folder(spark, folder, 'monthly_verdict_backfill')}/monthly_verdicts"
    history = _load_verdict_history(spark, data_dir, run_date, months)
    verdicts = history.select(
        "row_id", "check_month", "response_id", "verdict", "expiry"
    )
    with replacing_partitions(spark, path) as staging_path:
        verdicts.write.partitionBy("check_month").parquet(staging_path)
    stored = (
        spark.read.schema(verdicts.schema)
        .parquet(glob_escaped(path))
        .select(*verdicts.columns)
    )
    return stored.filter(
        f"check_month IN ({literal_list(trailing_months(run_date, months))})"
    )


def verdict_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Count month-over-month verdict transitions of roster rows."""
    transitions = _moves(
        _load_verdict_history(spark, data_dir, run_date, months)
    ).filter("from_verdict IS NOT NULL")
    return with_exprs(
        transitions,
        share="roster_rows / sum(roster_rows) OVER (PARTITION BY check_month, from_verdict)",
    )


def noncompliance_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Find streaks of months in which a row stayed on the roster without a valid licence.

    Months in which the row could not be checked neither extend nor break a streak.
    """
    unchecked_verdicts = literal_list([Remark.ERROR, Remark.INVALID_IDENTITY])
    checked = _load_verdict_history(spark, data_dir, run_date, months).filter(
        f"verdict NOT IN ({unchecked_verdicts})"
    )
    # Gaps and islands: a streak and the licensed month that ends it share the same count of preceding licensed months.
    preceding_window = f"{ROW_MONTH_WINDOW} {PRECEDING_ROWS_FRAME}"
    with_streak_id = with_exprs(
        checked, streak=f"count_if(verdict = '{LICENSED}') OVER ({preceding_window})"
    )
    failed_filter = f"FILTER (WHERE verdict <> '{LICENSED}')"
    streaks = aggregate(
        with_streak_id,
        ["row_id", "streak"],
        first_month=f"min(check_month) {failed_filter}",
        last_month=f"max(check_month) {failed_filter}",
        failed_months=f"CAST(count(*) {failed_filter} AS int)",
        first_verdict=f"min_by(verdict, check_month) {failed_filter}",
        last_verdict=f"max_by(verdict, check_month) {failed_filter}",
        recovered_month=f"max(check_month) FILTER (WHERE verdict = '{LICENSED}')",
    )
    return streaks.filter("failed_months > 0").drop("streak")


def compliance_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    months: int = HISTORY_MONTHS,
    months_ahead: int = 12,
) -> DataFrame:
    """Forecast the row count per verdict with a Markov chain fitted to the observed monthly transitions.

    Assumes that no rows join or leave the roster. A verdict with no observed outgoing transitions is an absorbing state.
    """
    totals = aggregate(
        _moves(_load_verdict_history(spark, data_dir, run_date, months)),
        ["from_verdict", "to_verdict"],
        moves="sum(roster_rows)",
        rows_now=f"sum(IF(check_month = {literal(month_start(run_date))}, roster_rows, 0))",
    )
    rows = collect_bounded(
        totals, (len(Remark) + len(RANKED_STATUSES) + 2) ** 2, "pairs of verdicts"
    )
    verdicts = sorted({row.to_verdict for row in rows})
    transition_counts = np.zeros((len(verdicts), len(verdicts)))
    expected = np.zeros((months_ahead + 1, len(verdicts)))
    for row in rows:
        expected[0, verdicts.index(row.to_verdict)] += row.rows_now
        if row.from_verdict is not None:
            transition_counts[
                verdicts.index(row.from_verdict), verdicts.index(row.to_verdict)
            ] = row.moves
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    for month in range(months_ahead):
        expected[month + 1] = expected[month] @ transition_matrix
    forecast = {
        "months_ahead": pa.array(
            np.repeat(np.arange(months_ahead + 1), len(verdicts)), pa.int32()
        ),
        "verdict": pa.array(verdicts * (months_ahead + 1), pa.string()),
        "expected_rows": expected.ravel(),
    }
    return spark.createDataFrame(pa.table(forecast))


def _load_verdict_history(
    spark: SparkSession, data_dir: str, run_date: date, months: int
) -> DataFrame:
    roster, responses = (
        read_table(spark, data_dir, name) for name in ("drivers", "registry_responses")
    )
    return compute_monthly_verdicts(
        roster, responses, trailing_months(run_date, months)
    )


def _moves(verdicts: DataFrame) -> DataFrame:
    """Count rows per month and verdict transition. ``from_verdict`` is null in a row's first month."""
    transitions = with_exprs(
        verdicts,
        from_verdict=f"lag(verdict) OVER ({ROW_MONTH_WINDOW})",
        to_verdict="verdict",
    )
    return aggregate(
        transitions,
        ["check_month", "from_verdict", "to_verdict"],
        roster_rows="count(*)",
    )
