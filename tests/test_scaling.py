"""Physical plans have the properties required to scale to large inputs."""

import re

import pytest

from roadworthy.catalogue import JOBS
from roadworthy.operators.shards import plan_shards
from roadworthy.plans.inputs import (
    load_checked_roster,
    portal_answers,
    registry_answers,
)
from roadworthy.sources.tables import read_table
from tests.support.examples import account, response
from tests.support.plans import get_executed_plan
from tests.support.rules import TDVL
from tests.support.tables import assert_same_rows, write_tables

JOIN_HEAVY_JOBS = [
    "registry_lookup_join",
    "policy_check",
    "compliance_check_fallback",
    "hidden_adverse_licences",
    "near_identity_matches",
    "verdict_transitions",
    "refetch_queue",
    "registry_outages",
    "audit_sample",
    "assign_shards",
    "licence_source_diff",
    "roster_snapshot_diff",
    "archive_reconciliation",
    "linked_accounts",
]


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering the AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory):
    """Write a roster and a response log in which a third of the rows share the placeholder NRIC."""
    data_dir = tmp_path_factory.mktemp("skewed")
    for part in range(4):
        nrics = {
            i: f"S{i if i % 3 else 0:07}A"
            for i in range(part * 3000, (part + 1) * 3000)
        }
        roster = [
            account(row_id=i * 2654435761, nric=nric) for i, nric in nrics.items()
        ]
        responses = [response(i, nric=nric) for i, nric in nrics.items()]
        rules = [
            {
                "policy_name": "p",
                "driver_type": "TAXI",
                "car_type": 1001,
                "licence_type": TDVL,
            }
        ]
        ranks = [{"policy_name": "p", "licence_status": "Revoked", "status_rank": 1}]
        write_tables(
            data_dir,
            drivers=roster,
            registry_responses=responses,
            eligibility_rules=rules,
            status_ranks=ranks,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("job", "skewed_joins"),
    [
        ("drivers_with_valid_licence", 1),
        ("registry_lookup_join", 1),
        ("policy_check", 4),
    ],
)
def test_hot_key_joins_use_skew_join_optimisation(
    as_if_large, skewed_tables, job, skewed_joins
):
    result_df = JOBS[job](as_if_large, skewed_tables)
    assert (
        get_executed_plan(result_df).count("SortMergeJoin(skew=true)") == skewed_joins
    )
    assert result_df.count() == 12_000


def test_roster_check_avoids_python_udfs_prunes_columns_and_parses_json_once(
    as_if_large, awkward
):
    plan = get_executed_plan(
        load_checked_roster(as_if_large, awkward.data_dir)
        .filter("remarks = 'Revoked'")
        .select("row_id")
    )
    assert not re.search("Python|Arrow|SinglePartition", plan)
    assert "partial_max_by" in plan
    assert plan.count("json_object_keys") + plan.count("jsonObjectKeys") == 1
    assert not re.search("driver_name|latency_ms", plan)


@pytest.mark.parametrize("job", JOIN_HEAVY_JOBS)
def test_jobs_avoid_broadcast_cartesian_product_and_single_partition(
    as_if_large, awkward, job
):
    result_df = JOBS[job](as_if_large, awkward.data_dir)
    plan = get_executed_plan(result_df)
    assert not re.search("Broadcast|CartesianProduct", plan)
    # A single-partition exchange may receive partial aggregates (one per task), but never raw rows.
    assert all(
        "partial_" in child
        for child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    )
    assert_same_rows(result_df, getattr(awkward, job)())


def test_shard_filter_is_pushed_down_to_scan(as_if_large, awkward):
    roster_df = read_table(as_if_large, awkward.data_dir, "drivers")
    plan = get_executed_plan(plan_shards(roster_df).select(roster_df, [7]))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(row_id.*LessThan\(row_id", plan
    )


@pytest.mark.parametrize("answers", [registry_answers, portal_answers])
def test_single_file_log_is_partially_aggregated_before_its_only_shuffle(
    as_if_large, awkward, answers
):
    [exchange_child] = re.findall(
        r"Exchange .*\n(.*)", get_executed_plan(answers(as_if_large, awkward.data_dir))
    )
    assert "partial_max_by" in exchange_child


def count_shuffled_rows(node, column):
    """Count the rows written by the shuffles in an executed plan whose schema contains `column`."""
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(
            (
                node.plan()
                if node_type.endswith("QueryStageExec")
                else node.executedPlan()
            ),
            column,
        )
    shuffles_column = (
        node_type == "ShuffleExchangeExec" and column in node.schema().catalogString()
    )
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(i), column)
        for i in range(node.children().size())
    )


def test_single_shard_shuffles_only_its_own_responses(as_if_large, skewed_tables):
    roster_df = read_table(as_if_large, skewed_tables, "drivers")
    answers_df = registry_answers(
        as_if_large, skewed_tables, wanted=plan_shards(roster_df).select(roster_df, [7])
    )
    assert len(answers_df.collect()) == 202
    assert (
        202
        <= count_shuffled_rows(answers_df._jdf.queryExecution().executedPlan(), "body")
        < 12_000 / 40
    )


def test_snapshot_diff_does_not_shuffle_parsed_files(as_if_large, awkward):
    diff_df = JOBS["roster_snapshot_diff"](as_if_large, awkward.data_dir)
    assert "records#" not in get_executed_plan(diff_df)
