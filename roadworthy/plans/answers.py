"""Jobs that parse the registry's stored JSON and HTML answers into tables."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.json_answers import LICENCE_FIELDS
from roadworthy.operators.frames import aggregate, skew_join, with_exprs, latest
from roadworthy.operators.pages import PAGE_ORDER
from roadworthy.operators.responses import (
    classify_responses,
    flatten_licences,
    get_latest_answers,
    get_latest_responses,
    parse_responses,
)
from roadworthy.operators.verdict import OUTCOME_REMARK_EXPR
from roadworthy.plans.inputs import (
    read_distinct_outcomes,
    read_parsed_pages,
    read_full_log,
)
from roadworthy.sources.tables import read_table


def registry_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every roster row, valid or not, to the latest raw response and the response count for its identity."""
    responses_df = read_table(spark, data_dir, "registry_responses")
    counts_df = aggregate(
        responses_df.filter(HAS_IDENTITY),
        IDENTITY_COLUMNS,
        responses="count(DISTINCT response_id)",
    )
    summary_df = get_latest_responses(responses_df).join(
        counts_df, list(IDENTITY_COLUMNS)
    )
    return skew_join(
        read_table(spark, data_dir, "drivers"), summary_df, IDENTITY_COLUMNS, "left"
    ).selectExpr(
        "row_id",
        "response_id",
        "fetched_at",
        "body",
        "coalesce(responses, 0) AS responses",
    )


def classify_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and the roster remark implied by that outcome alone."""
    return with_exprs(
        read_distinct_outcomes(spark, data_dir), remark=OUTCOME_REMARK_EXPR
    )


def json_licence_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per licence from every usable JSON answer."""
    answers_df = parse_responses(read_full_log(spark, data_dir)).filter(
        "outcome = 'ok'"
    )
    return _build_licence_table(answers_df, "response_id")


def classify_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved portal page's outcome and the roster remark implied by that outcome alone."""
    return with_exprs(
        read_parsed_pages(spark, data_dir).select("capture_id", "outcome").distinct(),
        remark=OUTCOME_REMARK_EXPR,
    )


def html_licence_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per licence from the result table of every readable portal page."""
    return _build_licence_table(
        read_parsed_pages(spark, data_dir).filter("outcome = 'ok'"), "capture_id"
    )


def licence_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences whose count per identity differs between the JSON API and the portal.

    Compares the latest usable answer from each source. Identities found in only one source are excluded.
    """
    api_df = get_latest_answers(
        classify_responses(read_full_log(spark, data_dir)).filter("outcome = 'ok'")
    )
    portal_df = latest(
        read_parsed_pages(spark, data_dir).filter(f"outcome = 'ok' AND {HAS_IDENTITY}"),
        IDENTITY_COLUMNS,
        PAGE_ORDER,
    )
    joined_df = api_df.selectExpr(*IDENTITY_COLUMNS, "licences AS api").join(
        portal_df.selectExpr(*IDENTITY_COLUMNS, "licences AS portal"),
        list(IDENTITY_COLUMNS),
    )
    exploded_df = joined_df.selectExpr(
        *IDENTITY_COLUMNS,
        "size(api) AS api_size",
        "posexplode(concat(api, portal)) AS (place, licence)",
    )
    counts_df = aggregate(
        with_exprs(
            exploded_df,
            **{field: f"nullif(licence.{field}, '')" for field in LICENCE_FIELDS},
        ),
        [*IDENTITY_COLUMNS, *LICENCE_FIELDS],
        api_count="count_if(place < api_size)",
        portal_count="count_if(place >= api_size)",
    )
    return counts_df.filter("api_count <> portal_count")


def _build_licence_table(answers_df: DataFrame, id_col: str) -> DataFrame:
    deduplicated_df = answers_df.select(
        id_col, *IDENTITY_COLUMNS, "licences"
    ).dropDuplicates([id_col])
    return flatten_licences(deduplicated_df).select(
        id_col, "licence_no", *IDENTITY_COLUMNS, *LICENCE_FIELDS
    )
