"""Core licence check: join roster rows to registry answers, compute verdicts and reconcile expiry dates.

Licences stay nested in each answer, so the join is the only shuffle and the verdict is a projection.
"""

from pyspark.sql import DataFrame

from roadworthy.functions.dates import readable_date
from roadworthy.functions.identity import IDENTITY_COLUMNS, is_valid_identity
from roadworthy.functions.sql import literal, map_lookup, string_array
from roadworthy.operators.frames import skew_join, with_exprs, with_exprs_once
from roadworthy.policy import RANKED_STATUSES, STANDARD_POLICY, VALID, Policy, Remark

# Response and page outcomes that determine a row's remark before its licences are evaluated.
OUTCOME_REMARK_EXPR = map_lookup(
    "outcome",
    {
        "error": Remark.ERROR,
        "no_container": Remark.ERROR,
        "loading": Remark.ERROR,
        "no_record": Remark.NO_RECORD,
        "no_licences": Remark.NO_LICENCES,
        "no_table": Remark.UNREADABLE_TABLE,
    },
)

PASSED = "Passed"

# SQL expressions evaluated on checked rows.
VERDICT_EXPR = f"coalesce(remarks, '{PASSED}')"
LATEST_VALID_DATE_EXPR = (
    f"array_max(transform(valid_expiries, text -> {readable_date('text')}))"
)


def is_licensed(remarks_col: str = "remarks") -> str:
    """Return a SQL predicate that is true when the remarks indicate an eligible, valid licence."""
    return f"({remarks_col} IS NULL OR {remarks_col} = '{Remark.MISMATCHED_EXPIRY}')"


def lookup_failed(remarks_col: str = "remarks") -> str:
    """Return a SQL predicate that is true when no answer could be read, so the licence status is unknown."""
    return f"coalesce({remarks_col} IN ('{Remark.ERROR}', '{Remark.UNREADABLE_TABLE}'), false)"


def qualifying_types(policy: Policy) -> str:
    """Return a SQL expression for the licence types that qualify a row's ``type`` and ``car_type``.

    It evaluates to null if the policy does not accept the driver type.
    """
    types_by_class: dict[tuple[str, int | None], list[str]] = {}
    for rule in policy.rules:
        types_by_class.setdefault((rule.driver_type, rule.car_type), []).extend(
            rule.licence_types
        )
        types_by_class.setdefault((rule.driver_type, None), [])
    expression = "CAST(NULL AS array<string>)"
    # Later conditions wrap earlier ones, so a rule for a specific car type is evaluated before the catch-all.
    for (driver_type, car_type), types in sorted(
        types_by_class.items(), key=lambda item: item[0][1] is not None
    ):
        condition = f"type = {literal(driver_type)}" + (
            "" if car_type is None else f" AND car_type = {car_type}"
        )
        expression = f"IF({condition}, {string_array(types)}, {expression})"
    return expression


def first_ranked_status(
    statuses: str, ranking: str = string_array(RANKED_STATUSES)
) -> str:
    """Return a SQL expression for the first ``ranking`` entry in ``statuses``, or the unknown-status remark."""
    ranks = f"array_remove(transform({statuses}, status -> CAST(array_position({ranking}, status) AS int)), 0)"
    return f"coalesce(try_element_at({ranking}, array_min({ranks})), '{Remark.UNKNOWN_STATUS}')"


def join_answers(
    roster_df: DataFrame, answers_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``identity_valid`` and left join the roster to the answers, which must be unique per identity.

    Rows that fail validation are kept but not matched to an answer.
    """
    validated_df = with_exprs(
        roster_df,
        identity_valid=is_valid_identity() if policy.validates_identity else "true",
    )
    return skew_join(
        validated_df, answers_df, IDENTITY_COLUMNS, "left", only_where="identity_valid"
    )


def compute_verdicts(
    df: DataFrame,
    policy: Policy = STANDARD_POLICY,
    *,
    types: str | None = None,
    ranking: str | None = None,
) -> DataFrame:
    """Add ``expiry``, ``remarks`` and the underlying ``valid_expiries`` to rows already joined to their answer.

    A valid, eligible licence takes precedence over all others. ``expiry`` is the lexicographic maximum, which
    may not be the latest date for day-first formats; use ``LATEST_VALID_DATE_EXPR`` for that. ``types`` and
    ``ranking`` read the qualifying licence types and the ranked statuses from columns instead of the policy.
    """
    absent_fields = (
        "absent_fields" if "absent_fields" in df.columns else string_array(())
    )
    with_types_df = with_exprs(df, _types=types or qualifying_types(policy))
    with_eligible_df = with_exprs(
        with_types_df,
        _eligible="filter(licences, licence -> array_contains(_types, licence.licence_type))",
    )
    with_expiries_df = with_exprs(
        with_eligible_df,
        valid_expiries=f"filter(_eligible, licence -> licence.licence_status = '{VALID}').expiry",
    )
    remarks_expr = f"""CASE
        WHEN NOT identity_valid THEN '{Remark.INVALID_IDENTITY}'
        WHEN outcome IS NULL THEN '{Remark.ERROR}'
        WHEN outcome NOT IN ('ok', 'bad_list') THEN {OUTCOME_REMARK_EXPR}
        WHEN _types IS NULL THEN '{Remark.INVALID_DRIVER_TYPE}'
        WHEN outcome = 'bad_list' THEN '{Remark.ERROR}'
        WHEN array_contains({absent_fields}, 'licence_type') THEN '{Remark.UNREADABLE_TABLE}'
        WHEN size(_eligible) = 0 THEN '{Remark.NO_ELIGIBLE_LICENCE}'
        WHEN array_contains({absent_fields}, 'licence_status') THEN '{Remark.UNREADABLE_TABLE}'
        WHEN size(valid_expiries) = 0
            THEN {first_ranked_status("_eligible.licence_status", ranking or string_array(policy.ranked_statuses))}
        WHEN array_contains({absent_fields}, 'expiry') THEN '{Remark.UNREADABLE_TABLE}' END"""
    expiry_expr = f"array_max(array_except(valid_expiries, {string_array(policy.ignored_expiries)}))"
    verdicts_df = with_exprs_once(
        with_expiries_df, expiry=expiry_expr, remarks=remarks_expr
    ).drop("_types", "_eligible")
    return reconcile_expiry(verdicts_df) if policy.reconciles_expiry else verdicts_df


def reconcile_expiry(verdicts_df: DataFrame) -> DataFrame:
    """Flag licensed rows unless ``expiry`` and ``vl_expiry_date`` are both non-null and equal as strings."""
    mismatch_expr = f"IF(expiry = vl_expiry_date, NULL, '{Remark.MISMATCHED_EXPIRY}')"
    return with_exprs(verdicts_df, remarks=f"coalesce(remarks, {mismatch_expr})")


def check(
    roster_df: DataFrame, answers_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the verdict for every roster row. The result also includes the matched answer's columns."""
    return compute_verdicts(join_answers(roster_df, answers_df, policy), policy)
