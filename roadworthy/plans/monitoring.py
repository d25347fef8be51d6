"""Monitoring jobs for the registry and our lookups: outages, schema drift, volume and latency."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
    utc_month,
)
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS, birth_is_valid
from roadworthy.functions.json_paths import skeleton, typed_paths
from roadworthy.functions.sql import literal_list, names
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    explode_with_udf,
)
from roadworthy.operators.responses import flatten_licences, parse_responses
from roadworthy.operators.timeline import RunningCount, with_window_measures
from roadworthy.plans.inputs import (
    read_distinct_outcomes,
    read_parsed_pages,
    read_full_log,
)
from roadworthy.policy import STANDARD_POLICY, VALID
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_run_table,
)

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Bounds the rank error of approximate quantiles to 1/10,000 of the group size.
_QUANTILE_ACCURACY = 10_000


def registry_outages(
    spark: SparkSession, data_dir: str, *, min_lookups: int = 3
) -> DataFrame:
    """Detect registry outages and count the affected identities that have had no successful response since.

    An outage is a run of consecutive UTC hours that each have at least ``min_lookups`` responses, most of them errors.
    """
    outcomes = read_distinct_outcomes(spark, data_dir, "fetched_at", *IDENTITY_COLUMNS)
    bucketed = with_exprs(
        outcomes,
        hour=time_bucket("fetched_at", SECONDS_PER_HOUR),
        error="outcome = 'error'",
    )
    lookups = checkpoint_to_workspace(bucketed.drop("response_id", "outcome"))
    hourly_counts = aggregate(
        lookups, ["hour"], lookups="count(*)", errors="count_if(error)"
    )
    failing_hours = with_exprs(
        hourly_counts, began_at=f"timestamp_seconds(hour * {SECONDS_PER_HOUR})"
    ).filter(f"lookups >= {min_lookups} AND 2 * errors > lookups")
    # Gaps and islands: the hour minus its row number is constant across consecutive failing hours.
    numbered = with_window_measures(
        failing_hours,
        [],
        ["began_at"],
        slice_seconds=30 * SECONDS_PER_DAY,
        number=RunningCount(),
    )
    outage_hours = checkpoint_to_workspace(with_exprs(numbered, outage="hour - number"))
    outages = aggregate(
        outage_hours,
        ["outage"],
        started_at="min(began_at)",
        ended_at=f"timestamp_seconds((max(hour) + 1) * {SECONDS_PER_HOUR})",
        lookups="sum(lookups)",
        errors="sum(errors)",
    )

    identity_lookups = lookups.filter(HAS_IDENTITY)
    errors = skew_join(
        identity_lookups.filter("error"),
        outage_hours.select("hour", "outage"),
        ["hour"],
    )
    affected = aggregate(
        errors, ["outage", *IDENTITY_COLUMNS], last_error_at="max(fetched_at)"
    )
    last_success = aggregate(
        identity_lookups.filter("NOT error"),
        IDENTITY_COLUMNS,
        last_good_at="max(fetched_at)",
    )
    identity_counts = aggregate(
        skew_join(affected, last_success, IDENTITY_COLUMNS, "left"),
        ["outage"],
        identities_hit="count(*)",
        identities_unrecovered="count_if(last_good_at IS NULL OR last_good_at <= last_error_at)",
    )
    return outages.join(identity_counts, "outage", "left").fillna(0).drop("outage")


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and value types seen in each month's responses, to detect schema drift.

    Bodies are first grouped by JSON skeleton, so the Python UDF runs only once per month and skeleton.
    """
    responses = read_full_log(spark, data_dir).selectExpr(
        "response_id", "fetched_at", f"{skeleton('body')} AS skeleton"
    )
    skeletons = aggregate(
        with_exprs(responses.distinct(), fetch_month=utc_month("fetched_at")),
        ["fetch_month", "skeleton"],
        responses="count(*)",
        first_seen_at="min(fetched_at)",
    )
    json_paths = explode_with_udf(
        skeletons, typed_paths, "skeleton", ["member_path", "json_type"]
    )
    return aggregate(
        json_paths,
        ["fetch_month", "member_path", "json_type"],
        responses="sum(responses)",
        first_seen_at="min(first_seen_at)",
    )


def unknown_registry_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence types, statuses and expiries from the API or portal that the standard policy does not recognise."""
    columns = (*IDENTITY_COLUMNS, "fetched_at", "licences")
    responses = parse_responses(read_full_log(spark, data_dir))
    pages = read_parsed_pages(spark, data_dir)
    answers = responses.selectExpr(
        "'api' AS origin", "response_id AS answer_id", *columns
    ).unionByName(
        pages.selectExpr("'portal' AS origin", "capture_id AS answer_id", *columns)
    )
    known_predicates = {
        "licence_type": f"licence_type IN ({literal_list(STANDARD_POLICY.licence_types)})",
        "licence_status": f"licence_status IN ({literal_list([VALID, *STANDARD_POLICY.ranked_statuses])})",
        "expiry": f"expiry IS NULL OR expiry IN ({literal_list(STANDARD_POLICY.ignored_expiries)}) OR {birth_is_valid('expiry')}",
    }
    stack_args = ", ".join(
        f"'{field}', {field}, {predicate}"
        for field, predicate in known_predicates.items()
    )
    unpivoted = flatten_licences(answers).selectExpr(
        f"* EXCEPT ({names(known_predicates)})",
        f"stack({len(known_predicates)}, {stack_args}) AS (field_name, found_value, known)",
    )
    return aggregate(
        unpivoted.filter("known IS NOT TRUE").distinct(),
        ["origin", "field_name", "found_value"],
        licences="count(*)",
        identities=f"count(DISTINCT {names(IDENTITY_COLUMNS)})",
        first_seen_at="min(fetched_at)",
        last_seen_at="max(fetched_at)",
    )


def approx_identities_checked(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Estimate the number of distinct identities looked up per day, per month and overall.

    One HyperLogLog sketch per day is written to ``daily_sketches``. Longer periods are unions of the daily sketches,
    so they do not rescan the log.
    """
    lookups = with_exprs(
        read_table(spark, data_dir, "registry_responses").filter(HAS_IDENTITY),
        day=utc_date("fetched_at"),
    )
    sketches = aggregate(
        lookups,
        ["day"],
        sketch=f"hll_sketch_agg(xxhash64({names(IDENTITY_COLUMNS)}), {_SKETCH_BITS})",
    )
    stored_sketches = write_run_table(
        sketches,
        resolve_job_folder(spark, folder, "approx_identities_checked"),
        "daily_sketches",
    )
    stack_args = "'day', date_format(day, 'yyyy-MM-dd'), 'month', date_format(day, 'yyyy-MM'), 'all', 'all'"
    return aggregate(
        stored_sketches.selectExpr(
            "sketch", f"stack(3, {stack_args}) AS (grain, period_label)"
        ),
        ["grain", "period_label"],
        identities="hll_sketch_estimate(hll_union_agg(sketch))",
    )


def approx_lookup_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of lookup latency per month and outcome."""
    latencies = read_distinct_outcomes(
        spark, data_dir, "fetched_at", "latency_ms"
    ).filter("latency_ms IS NOT NULL")
    return aggregate(
        with_exprs(latencies, fetch_month=utc_month("fetched_at")),
        ["fetch_month", "outcome"],
        lookups="count(*)",
        ms=f"percentile_approx(latency_ms, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})",
    ).selectExpr(
        "fetch_month",
        "outcome",
        "lookups",
        "ms[0] AS p50_ms",
        "ms[1] AS p95_ms",
        "ms[2] AS p99_ms",
    )


def frequent_lookup_identities(
    spark: SparkSession, data_dir: str, *, one_in: int = 500
) -> DataFrame:
    """Find heavy-hitter identities, such as monitors and placeholders, with at least one in ``one_in`` log rows.

    Counts are exact. Map-side partial aggregation makes the most frequent identities the cheapest to count.
    """
    lookups = read_table(spark, data_dir, "registry_responses").filter(HAS_IDENTITY)
    counts = aggregate(lookups, IDENTITY_COLUMNS, log_rows="count(*)")
    with_total = counts.withColumn(
        "total_rows", lookups.selectExpr("count(*)").scalar()
    )
    return with_total.filter(f"log_rows * {one_in} >= total_rows")
