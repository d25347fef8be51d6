"""Tests that estimates stay within their error bounds and the lapse risk model performs well on a holdout month."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from math import ceil, sqrt

import pytest

from roadworthy.plans.audits import sampled_compliance_estimate
from roadworthy.plans.lapse_risk import lapse_risk_model
from roadworthy.plans.monitoring import approx_identities_checked, approx_lookup_latency
from tests.support.brute_force import (
    group_rows,
    get_distinct_identities,
    get_fetch_month,
    values,
    get_identity,
)
from tests.support.rules import INVALID_IDENTITY_REMARK, MISMATCHED_EXPIRY_REMARK
from tests.support.tables import read_rows, collect_rows, write_tables


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_distinct_identities_are_estimated_from_bounded_daily_sketches(
    spark, datasets, tmp_path, dataset
):
    tables = datasets(dataset)
    lookups = [row for row in tables.responses() if None not in get_identity(row)]
    exact_counts = {
        (grain, label): len(get_distinct_identities(rows))
        for grain, pattern in [("day", "%Y-%m-%d"), ("month", "%Y-%m"), ("all", "all")]
        for label, rows in group_rows(
            lookups, lambda row: row["fetched_at"].strftime(pattern)
        ).items()
    }
    rows = collect_rows(
        approx_identities_checked(spark, tables.data_dir, folder=tmp_path)
    )
    assert {
        (row["grain"], row["period_label"]): row["identities"] for row in rows
    } == pytest.approx(exact_counts, rel=0.03)
    assert (
        max(len(row["sketch"]) for row in read_rows(tmp_path / "daily_sketches"))
        < 17_000
    )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.1"])
def test_latency_quantiles_are_observed_values_within_rank_tolerance(
    spark, datasets, dataset
):
    tables = datasets(dataset)
    rows_with_latency = (
        row for row in tables.responses() if row["latency_ms"] is not None
    )
    groups = group_rows(
        rows_with_latency, lambda row: (get_fetch_month(row), row["outcome"])
    )
    rows = collect_rows(approx_lookup_latency(spark, tables.data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        latencies = sorted(
            values(groups[row["fetch_month"], row["outcome"]], "latency_ms")
        )
        assert row["lookups"] == len(latencies)
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_ms"]
            tolerance = 0.001 * len(latencies) + 1
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(latencies)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("dataset", ["awkward", "sf0.001", "sf0.1"])
def test_ten_percent_sample_estimates_compliance_rates(spark, datasets, dataset):
    tables = datasets(dataset)
    categories = {
        None: "passed",
        MISMATCHED_EXPIRY_REMARK: "mismatched",
        INVALID_IDENTITY_REMARK: "invalid",
        "Error": "error",
    }
    exact_counts = Counter(
        categories.get(row["remarks"], "unlicensed")
        for row in tables.compliance_check()
    )
    sample_size = ceil(exact_counts.total() / 10)
    rows = collect_rows(sampled_compliance_estimate(spark, tables.data_dir))
    assert sorted(values(rows, "category")) == sorted(
        [*categories.values(), "unlicensed"]
    )
    assert sum(values(rows, "estimated_share")) == pytest.approx(1)
    for row in rows:
        share = exact_counts[row["category"]] / exact_counts.total()
        assert row["sample_rows"] == sample_size
        assert abs(row["estimated_share"] - share) <= 3 / sample_size + 4 * sqrt(
            share * (1 - share) / sample_size
        )
    assert collect_rows(sampled_compliance_estimate(spark, tables.data_dir)) == rows


def get_june_lapse_flags(tables):
    verdicts = {
        (row["row_id"], row["check_month"].month): row["verdict"]
        for row in tables.monthly_verdict_backfill()
    }
    licensed_ids = [
        row_id
        for (row_id, month), verdict in verdicts.items()
        if (month, verdict) == (5, "Licensed")
    ]
    return {
        row_id: verdicts[row_id, 6] in ("Revoked", "Suspended", "Cancelled", "Expired")
        for row_id in licensed_ids
    }


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_lapse_model_meets_auc_and_calibration_bounds_on_holdout_month(
    spark, datasets, dataset
):
    tables = datasets(dataset)
    rows = collect_rows(lapse_risk_model(spark, tables.data_dir))
    assert {row["row_id"]: row["lapsed"] for row in rows} == get_june_lapse_flags(
        tables
    )
    pos_scores, neg_scores = (
        sorted(row["risk"] for row in rows if row["lapsed"] is label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(neg_scores, risk) + bisect_right(neg_scores, risk)
            for risk in pos_scores
        )
        / 2
    )
    assert u_statistic / len(pos_scores) / len(neg_scores) >= 0.83 - 0.6 / sqrt(
        len(pos_scores)
    )
    assert abs(sum(pos_scores) + sum(neg_scores) - len(pos_scores)) <= len(
        pos_scores
    ) / 4 + 4 * sqrt(len(pos_scores))


def test_lapse_model_has_no_leakage_from_future_responses_or_roster_expiry(
    spark, awkward, tmp_path
):
    history = [
        row
        for row in awkward.table("registry_responses")
        if row["fetched_at"].date() < date(2026, 6, 1)
    ]
    roster = [
        row | {"vl_expiry_date": None} for row in reversed(awkward.table("drivers"))
    ]
    baseline = collect_rows(
        lapse_risk_model(
            spark,
            write_tables(tmp_path / "data", drivers=roster, registry_responses=history),
        )
    )
    rows = collect_rows(lapse_risk_model(spark, awkward.data_dir, folder=tmp_path))
    assert {row["row_id"]: row["lapsed"] for row in rows} == get_june_lapse_flags(
        awkward
    )
    assert {row["row_id"]: row["risk"] for row in rows} == {
        row["row_id"]: row["risk"] for row in baseline
    }
    assert all(0 < row["risk"] < 1 for row in rows)
    assert (tmp_path / "lapse_model/run=1/metadata").is_dir()
