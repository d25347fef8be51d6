"""Input loaders shared across jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_midnight
from roadworthy.functions.sql import literal
from roadworthy.operators.pages import get_latest_page_answers, parse_pages
from roadworthy.operators.responses import classify_responses, get_latest_answers
from roadworthy.operators.verdict import check
from roadworthy.sources.tables import read_roster, read_table


def registry_answers(
    spark: SparkSession, data_dir: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Return the latest JSON response per identity, optionally filtered to the identities in ``wanted``."""
    return get_latest_answers(read_full_log(spark, data_dir), wanted)


def read_log_through(
    spark: SparkSession, data_dir: str, end_date: date | None
) -> DataFrame:
    """Read the responses fetched on or before ``end_date`` (UTC), or all responses if it is ``None``."""
    responses = read_full_log(spark, data_dir)
    return (
        responses
        if end_date is None
        else responses.filter(
            f"fetched_at < {literal(utc_midnight(end_date + timedelta(days=1)))}"
        )
    )


def portal_answers(
    spark: SparkSession,
    data_dir: str,
    wanted: DataFrame | None = None,
    *,
    spans: bool = False,
) -> DataFrame:
    """Return the result from each identity's latest saved page, optionally filtered to the identities in ``wanted``."""
    return get_latest_page_answers(
        read_table(spark, data_dir, "portal_pages"), wanted, spans=spans
    )


def load_checked_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every roster row with its latest JSON response and its verdict under the standard policy."""
    return check(
        read_roster(spark, data_dir, extra_columns=False),
        registry_answers(spark, data_dir),
    )


def read_full_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full response log, for jobs that parse every response body."""
    return read_table(spark, data_dir, "registry_responses")


def read_distinct_outcomes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return one row per response with its ``outcome`` and ``columns``. Bodies are dropped before deduplication."""
    return (
        classify_responses(read_full_log(spark, data_dir))
        .select("response_id", "outcome", *columns)
        .distinct()
    )


def read_parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse every saved portal page, including duplicates."""
    return parse_pages(read_table(spark, data_dir, "portal_pages"))
