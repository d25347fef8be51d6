"""Reports on licence check verdicts: who is licensed, the supporting evidence and the impact of other policies."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.json_answers import LICENCE_FIELDS
from roadworthy.functions.sql import literal, literal_list, names, string_array
from roadworthy.operators.frames import aggregate, skew_join, with_exprs
from roadworthy.operators.responses import (
    RESPONSE_ORDER,
    flatten_licences,
    get_latest_and_last_good,
    parse_responses,
)
from roadworthy.operators.verdict import (
    VERDICT_EXPR,
    join_answers,
    check,
    compute_verdicts,
    is_licensed,
    lookup_failed,
    qualifying_types,
)
from roadworthy.plans.inputs import (
    load_checked_roster,
    portal_answers,
    registry_answers,
    read_full_log,
)
from roadworthy.policy import (
    ADVERSE_STATUSES,
    BUS_CAR_TYPE,
    PORTAL_POLICY,
    STANDARD_POLICY,
    UNRECONCILED_POLICY,
    Policy,
    Remark,
)
from roadworthy.sources.tables import read_table

# Maps each service to a representative (driver type, car type) pair.
SERVICES = {
    "taxi": ("TAXI", None),
    "car": ("PRIVATE_HIRE", None),
    "bus": ("PRIVATE_HIRE", BUS_CAR_TYPE),
}


def eligible_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences, of any status, that qualify each valid roster row for its driver type and car type."""
    answers = registry_answers(spark, data_dir)
    licences = flatten_licences(
        join_answers(read_table(spark, data_dir, "drivers"), answers)
    )
    eligible_df = licences.filter(
        f"array_contains({qualifying_types(STANDARD_POLICY)}, licence_type)"
    )
    return eligible_df.select("row_id", "licence_no", *LICENCE_FIELDS)


def drivers_with_valid_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster rows that have an eligible, valid licence."""
    licensed_df = load_checked_roster(spark, data_dir).filter(is_licensed())
    return licensed_df.select(
        "row_id", "driver_id", "driver_name", "nric", "type", "car_type"
    )


def drivers_without_eligible_licence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster rows whose driver holds licences but none of a required type, along with the types held."""
    ineligible_df = load_checked_roster(spark, data_dir).filter(
        f"remarks = '{Remark.NO_ELIGIBLE_LICENCE}'"
    )
    held_types_expr = "sort_array(array_distinct(array_compact(licences.licence_type)))"
    return ineligible_df.selectExpr(
        "row_id", "driver_id", "type", "car_type", f"{held_types_expr} AS held_types"
    )


def licence_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute taxi, car and bus verdicts for every identity in the response log, whether or not it is on the roster."""
    service_literals = ", ".join(
        literal_list([service, *service_types])
        for service, service_types in SERVICES.items()
    )
    answers_by_service = registry_answers(spark, data_dir).selectExpr(
        "*",
        "true AS identity_valid",
        f"stack({len(SERVICES)}, {service_literals}) AS (service, type, car_type)",
    )
    return compute_verdicts(answers_by_service, UNRECONCILED_POLICY).select(
        *IDENTITY_COLUMNS, "service", "response_id", "remarks", "expiry"
    )


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and accounts per verdict: overall, by driver type, and by driver type and car type."""
    counts = spark.sql(
        """SELECT CASE WHEN grouping(type) = 1 THEN 'all' WHEN grouping(car_type) = 1 THEN 'type' ELSE 'type_car' END
                      AS grain,
                  type, car_type, verdict, count(*) AS roster_rows, count(DISTINCT driver_id) AS accounts
           FROM {rows}
           GROUP BY verdict, ROLLUP (type, car_type)""",
        rows=with_exprs(load_checked_roster(spark, data_dir), verdict=VERDICT_EXPR),
    )
    return with_exprs(
        counts,
        share="roster_rows / sum(roster_rows) OVER (PARTITION BY grain, type, car_type)",
    )


def policy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the roster under each policy in the rule tables, flagging results that differ from the standard policy's.

    Answers are looked up and parsed once, regardless of the number of policies.
    """
    rules = read_table(spark, data_dir, "eligibility_rules").withColumnRenamed(
        "driver_type", "type"
    )
    car_type_rules = aggregate(
        rules,
        ["policy_name", "type", "car_type"],
        class_types="collect_set(licence_type)",
    )
    default_rules = aggregate(
        rules,
        ["policy_name", "type"],
        other_types="collect_set(licence_type) FILTER (WHERE car_type IS NULL)",
    )
    rankings = aggregate(
        read_table(spark, data_dir, "status_ranks"),
        ["policy_name"],
        ranking="sort_array(collect_set(struct(status_rank, licence_status))).licence_status",
    )
    policy_names = rules.selectExpr("collect_set(policy_name)").scalar()
    baseline_df = load_checked_roster(spark, data_dir).withColumn(
        "policies", policy_names
    )
    scenarios_df = baseline_df.selectExpr(
        "* EXCEPT (policies, expiry, remarks)",
        "struct(expiry, remarks) AS standard",
        "explode(policies) AS policy_name",
    )
    scenarios_df = skew_join(
        scenarios_df, car_type_rules, ["policy_name", "type", "car_type"], "left"
    )
    scenarios_df = skew_join(
        scenarios_df, default_rules, ["policy_name", "type"], "left"
    )
    scenarios_df = skew_join(scenarios_df, rankings, ["policy_name"], "left")
    return compute_verdicts(
        scenarios_df, types="coalesce(class_types, other_types)", ranking="ranking"
    ).selectExpr(
        "policy_name",
        "row_id",
        "expiry",
        "remarks",
        "struct(expiry, remarks) <> standard AS differs",
    )


def profile_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the roster rows where the JSON API check and the portal check disagree, and classify each mismatch."""
    answers = registry_answers(spark, data_dir)
    checked_df = _with_check_result(
        read_table(spark, data_dir, "drivers"), "api", answers
    )
    checked_df = _with_check_result(
        checked_df, "html", portal_answers(spark, data_dir), PORTAL_POLICY
    )
    disagreement_expr = f"""CASE
        WHEN {lookup_failed("api.remarks")} OR {lookup_failed("html.remarks")} THEN 'lookup_failed'
        WHEN {is_licensed("api.remarks")} <> {is_licensed("html.remarks")} THEN 'licensed_on_one_side'
        WHEN {is_licensed("api.remarks")} THEN 'expiry_only'
        ELSE 'reason_only' END"""
    return checked_df.filter(
        "NOT (api.remarks <=> html.remarks AND api.expiry <=> html.expiry)"
    ).selectExpr(
        "row_id",
        *(
            f"{source}.{field} AS {source}_{field}"
            for source in ("api", "html")
            for field in ("remarks", "expiry")
        ),
        f"{disagreement_expr} AS disagreement",
    )


def compliance_check_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the check, falling back to the portal page and then to the last good answer when a lookup fails.

    ``evidence`` and ``evidence_at`` record the source of each verdict and when it was fetched.
    """
    responses = read_full_log(spark, data_dir).select(
        *IDENTITY_COLUMNS, *RESPONSE_ORDER, "body"
    )
    answers = parse_responses(get_latest_and_last_good(responses))
    checked_df = _with_check_result(
        read_table(spark, data_dir, "drivers"),
        "api",
        answers.filter("kept_as = 'latest'"),
    )
    checked_df = _with_check_result(
        checked_df, "portal", portal_answers(spark, data_dir), PORTAL_POLICY
    )
    checked_df = _with_check_result(
        checked_df, "earlier_api", answers.filter("kept_as = 'last_good'")
    )
    evidence_expr = f"""CASE
        WHEN api.remarks = '{Remark.INVALID_IDENTITY}' THEN 'none'
        WHEN NOT {lookup_failed("api.remarks")} THEN 'api'
        WHEN NOT {lookup_failed("portal.remarks")} THEN 'portal'
        WHEN earlier_api.fetched_at IS NOT NULL THEN 'earlier_api'
        ELSE 'none' END"""
    selected_result_expr = "CASE evidence WHEN 'portal' THEN portal WHEN 'earlier_api' THEN earlier_api ELSE api END"
    return with_exprs(
        with_exprs(checked_df, evidence=evidence_expr), used=selected_result_expr
    ).selectExpr(
        "row_id",
        "used.expiry",
        "used.remarks",
        "evidence",
        "IF(evidence = 'none', NULL, used.fetched_at) AS evidence_at",
    )


def hidden_adverse_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List licensed roster rows with a revoked, suspended or cancelled licence in any current or historical answer.

    These rows pass the check because a valid licence takes precedence over all others.
    """
    # Prefilter before parsing: a body can contain an adverse status only literally or through a Unicode escape.
    prefilter = " OR ".join(
        f"contains(body, {literal(text)})" for text in (*ADVERSE_STATUSES, "\\u")
    )
    candidates = (
        read_table(spark, data_dir, "registry_responses")
        .filter(HAS_IDENTITY)
        .filter(prefilter)
    )
    statuses_expr = string_array(ADVERSE_STATUSES)
    licences = flatten_licences(parse_responses(candidates))
    ranked_df = with_exprs(
        licences, severity=f"array_position({statuses_expr}, licence_status)"
    )
    adverse_history = aggregate(
        ranked_df.filter("severity > 0"),
        IDENTITY_COLUMNS,
        worst_status=f"element_at({statuses_expr}, CAST(min(severity) AS int))",
        adverse_responses="count(DISTINCT response_id)",
        first_seen_at="min(fetched_at)",
        last_seen=f"max(struct({names(RESPONSE_ORDER)}))",
    )
    return skew_join(
        load_checked_roster(spark, data_dir).filter(is_licensed()),
        adverse_history,
        IDENTITY_COLUMNS,
    ).selectExpr(
        "row_id",
        "driver_id",
        "worst_status",
        "adverse_responses",
        "first_seen_at",
        "last_seen.fetched_at AS last_seen_at",
        "last_seen.response_id = response_id AS still_listed",
    )


def _with_check_result(
    df: DataFrame,
    column_name: str,
    answers: DataFrame,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Add a check's result as a struct column, so that several checks can be compared in the same row."""
    return check(df, answers, policy).selectExpr(
        *df.columns, f"struct(expiry, remarks, fetched_at) AS {column_name}"
    )
