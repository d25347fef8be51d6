"""Jobs that sample the roster for quick compliance estimates and manual audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.sql import map_lookup
from roadworthy.operators.frames import aggregate, with_exprs
from roadworthy.operators.sampling import draw_stratified_sample
from roadworthy.operators.verdict import PASSED, VERDICT_EXPR, check
from roadworthy.plans.inputs import load_checked_roster, registry_answers
from roadworthy.policy import Remark
from roadworthy.settings import RUN_DATE
from roadworthy.sources.tables import CHECKED_COLUMNS, read_table
from roadworthy.sources.workspace import checkpoint_to_workspace

_VERDICT_CATEGORIES = {
    PASSED: "passed",
    Remark.MISMATCHED_EXPIRY: "mismatched",
    Remark.INVALID_IDENTITY: "invalid",
    Remark.ERROR: "error",
}
_DEFAULT_CATEGORY = "unlicensed"


def sampled_compliance_estimate(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: str = "estimate:"
) -> DataFrame:
    """Estimate the roster's pass, mismatch and failure rates from a random sample of its rows."""
    sample_df = draw_stratified_sample(
        read_table(spark, data_dir, "drivers").select("row_id", *CHECKED_COLUMNS),
        one_in,
        seed,
    )
    checked_df = check(sample_df, registry_answers(spark, data_dir, wanted=sample_df))
    categories = [*_VERDICT_CATEGORIES.values(), _DEFAULT_CATEGORY]
    rates_df = aggregate(
        with_exprs(
            checked_df,
            category=f"coalesce({map_lookup(VERDICT_EXPR, _VERDICT_CATEGORIES)}, '{_DEFAULT_CATEGORY}')",
        ),
        [],
        sample_rows="count(*)",
        **{
            category: f"try_divide(count_if(category = '{category}'), count(*))"
            for category in categories
        },
    )
    return rates_df.unpivot(
        "sample_rows", categories, "category", "estimated_share"
    ).select("category", "sample_rows", "estimated_share")


def audit_sample(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE, one_in: int = 20
) -> DataFrame:
    """Sample the same fraction of each verdict for manual audit, so that rare verdicts are represented.

    Auditors can reproduce the sample: a row's sampling key is the SHA-256 of a string like ``audit-2026-06:<row_id>``.
    """
    verdicts_df = checkpoint_to_workspace(
        load_checked_roster(spark, data_dir).selectExpr(
            "row_id", "driver_id", f"{VERDICT_EXPR} AS verdict"
        )
    )
    return draw_stratified_sample(
        verdicts_df, one_in, f"audit-{run_date:%Y-%m}:", strata=["verdict"]
    )
