"""A model that predicts which licensed drivers will lose their licence by the next monthly check."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import month_start, trailing_months, parse_registry_date
from roadworthy.functions.sql import literal, literal_list, string_array
from roadworthy.operators.frames import aggregate, with_exprs
from roadworthy.operators.verdict import LATEST_VALID_DATE_EXPR
from roadworthy.plans.months import (
    ROW_MONTH_WINDOW,
    HISTORY_MONTHS,
    LICENSED,
    compute_monthly_verdicts,
)
from roadworthy.policy import ADVERSE_STATUSES, BUS_CAR_TYPE
from roadworthy.settings import RUN_DATE
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    next_run_path,
)

LAPSED_VERDICTS = (*ADVERSE_STATUSES, "Expired")

# Binary features of a roster row as of month end. ``days_left`` counts from the start of the next month.
FEATURES = {
    "cover_has_ended": "days_left < 0",
    "cover_ends_next_month": "days_left BETWEEN 0 AND 30",
    "adverse_record": "adverse_record",
    "adverse_record_and_cover_ended": "adverse_record AND days_left < 0",
    "spare_licence": "valid_licences > 1",
    "taxi": "type = 'TAXI'",
    "bus": f"car_type = {BUS_CAR_TYPE}",
    "under_30": f"{parse_registry_date('birth')} > add_months(check_month, -30 * 12)",
    "first_year": "joined_on > add_months(check_month, -12)",
}

# A pseudo-observation, weighted p as lapsed and 1 - p as not lapsed, keeps the fit well-defined on a short history.
_PRIOR_RISK = 0.02


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    months: int = HISTORY_MONTHS,
) -> DataFrame:
    """Score each row that was licensed last month with its ``risk`` of lapsing in the month of the run date.

    The model is trained on the earlier months, saved as ``lapse_model`` and reloaded for scoring. Predictions use
    only data available before the month began; ``lapsed`` is the actual outcome, included for evaluation.
    """
    roster, responses = (
        read_table(spark, data_dir, name) for name in ("drivers", "registry_responses")
    )
    examples = checkpoint_to_workspace(
        build_lapse_examples(
            compute_monthly_verdicts(
                roster, responses, trailing_months(run_date, months)
            )
        )
    )
    last_month = literal(month_start(run_date, -1))
    model_path = next_run_path(
        spark, resolve_job_folder(spark, folder, "lapse_risk_model"), "lapse_model"
    )
    train_lapse_model(examples.filter(f"check_month < {last_month}")).save(model_path)

    scoring_data = examples.filter(f"check_month = {last_month}").withColumn(
        "features", array_to_vector("facts")
    )
    predictions = LogisticRegressionModel.load(model_path).transform(scoring_data)
    return predictions.select(
        "row_id", vector_to_array("probability")[1].alias("risk"), "lapsed"
    )


def build_lapse_examples(verdicts: DataFrame) -> DataFrame:
    """Build one example per licensed row and month: point-in-time features (``facts``) and next month's ``lapsed`` label."""
    has_adverse_status_expr = (
        f"arrays_overlap(licences.licence_status, {string_array(ADVERSE_STATUSES)})"
    )
    enriched_verdicts = with_exprs(
        verdicts,
        days_left=f"datediff({LATEST_VALID_DATE_EXPR}, add_months(check_month, 1))",
        valid_licences="size(valid_expiries)",
        lists_adverse=has_adverse_status_expr,
    )
    labelled_verdicts = with_exprs(
        enriched_verdicts,
        adverse_record=f"bool_or(lists_adverse) OVER ({ROW_MONTH_WINDOW})",
        lapsed=f"lead(verdict) OVER ({ROW_MONTH_WINDOW}) IN ({literal_list(LAPSED_VERDICTS)})",
    )
    feature_exprs = ", ".join(
        f"IF({condition}, 1D, 0D)" for condition in FEATURES.values()
    )
    licensed_rows = labelled_verdicts.filter(f"verdict = '{LICENSED}'")
    return licensed_rows.selectExpr(
        "row_id", "check_month", f"array({feature_exprs}) AS facts", "lapsed"
    )


def train_lapse_model(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression in a single pass over the examples.

    Examples with the same features and label are first aggregated into weighted rows, at most two per feature
    combination. The optimiser iterates over those in a fixed order, so training is deterministic.
    """
    counts = aggregate(examples, ["facts", "lapsed"], weight="CAST(count(*) AS double)")
    prior = examples.sparkSession.sql(
        f"""SELECT array_repeat(0D, {len(FEATURES)}) AS facts, lapsed, weight
            FROM VALUES (true, {_PRIOR_RISK}D), (false, {1 - _PRIOR_RISK}D) AS prior(lapsed, weight)"""
    )
    weighted_examples = checkpoint_to_workspace(
        counts.unionByName(prior)
        .repartition(1)
        .sortWithinPartitions("facts", "lapsed", "weight")
    )
    [total_weight] = weighted_examples.selectExpr("sum(weight)").first()
    training_data = with_exprs(
        weighted_examples, label="CAST(lapsed AS double)"
    ).withColumn("features", array_to_vector("facts"))
    # The L2 penalty equals a normal prior with variance 10 on each coefficient, so it weakens as the training set grows.
    return LogisticRegression(
        weightCol="weight", regParam=0.1 / total_weight, standardization=False
    ).fit(training_data)
