"""Jobs avoid redundant computation: response parsing, scanning, sorting and decryption each happen only once."""

import re
from contextlib import contextmanager
from datetime import UTC, date, datetime
from random import Random
from unittest.mock import patch
from uuid import uuid4

import pytest

from roadworthy.operators.csv_files import csv_records
from roadworthy.operators.error_causes import diagnose_latest_answers
from roadworthy.operators.selection import find_values_at_ranks
from roadworthy.plans.archive import audit_stored_runs
from roadworthy.plans.checks import monthly_run, run_error_counts
from roadworthy.plans.roster import parameterized_extract
from roadworthy.settings import RUN_DATE, get_encryption_key
from roadworthy.sources.answer_index import AnswerIndex
from roadworthy.sources.saved_queries import (
    JOINERS_BY_TYPE,
    SAVED_QUERIES,
    Extract,
    run_extracts,
    run_batched_query,
)
from roadworthy.sources.shard_store import ShardStore
from roadworthy.sources.tables import read_table
from roadworthy.streaming.indexed_check import compliance_check_indexed
from tests.support import formats
from tests.support.brute_force import ReferenceJobs
from tests.support.examples import account, response
from tests.support.fernet import make_token
from tests.support.plans import get_executed_plan
from tests.support.tables import append_rows, assert_same_rows, read_rows, write_tables


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started inside the block."""
    group_id, job_ids = uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", group_id)
    yield job_ids
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)


def test_index_ingests_late_and_duplicate_responses_without_rereading_files(
    spark, awkward, tmp_path
):
    responses = awkward.table("registry_responses")
    drivers = awkward.table("drivers")
    data_dir = write_tables(
        tmp_path / "data", drivers=drivers, registry_responses=responses[::2]
    )
    expected = ReferenceJobs(data_dir).compliance_check()
    assert_same_rows(
        compliance_check_indexed(spark, data_dir, folder=tmp_path), expected
    )

    # Deliberately corrupt the ingested file so that rereading it would fail.
    (tmp_path / "data/registry_responses.parquet/part-000.parquet").write_text(
        "retired"
    )
    append_rows(data_dir, "registry_responses", responses[1::2] + responses[::6])
    for _ in range(2):
        assert_same_rows(
            compliance_check_indexed(spark, data_dir, folder=tmp_path),
            awkward.compliance_check(),
        )
    assert len(list(tmp_path.glob("answer_index/table_version=2/*.parquet"))) == 8
    assert not (tmp_path / "answer_index/table_version=3").exists()


def test_index_uses_bucketed_join_and_distributes_hot_key(spark, tmp_path):
    nrics = [f"S{i * (i % 3 > 0):07}A" for i in range(3000)]
    responses = [response(i, nric=nric) for i, nric in enumerate(nrics)]
    roster = [account(row_id=i, nric=nric) for i, nric in enumerate(nrics)]
    data_dir = write_tables(
        tmp_path / "data", drivers=roster, registry_responses=responses
    )
    index = AnswerIndex(spark, tmp_path)
    index.add(read_table(spark, data_dir, "registry_responses"), 1)
    joined_df = index.attach_to(read_table(spark, data_dir, "drivers"))
    plan = get_executed_plan(joined_df)
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Bucketed: true" in plan
        and "from_json" not in plan
    )
    partition_counts = (
        joined_df.selectExpr("outcome", "spark_partition_id() AS task")
        .groupBy("outcome", "task")
        .count()
        .collect()
    )
    assert all(
        outcome == "ok" and row_count < 500
        for outcome, _, row_count in partition_counts
    )


@pytest.mark.parametrize("bins", [256, 1 << 15])
@pytest.mark.parametrize("distinct", [False, True])
def test_histogram_rank_selection_matches_full_sort(spark, bins, distinct):
    rng = Random(0)
    cluster_starts = [rng.randrange(-(2**62), 2**62) for _ in range(4)]
    clusters = [start + step**2 for start in cluster_starts for step in range(50)]
    values = sorted(
        [-(2**63), 2**63 - 1, *range(-200, 200), *clusters] + [7] * 300 * (not distinct)
    )
    df = spark.createDataFrame(
        [(value,) for value in [*values, None]], "id bigint"
    ).repartition(3)
    actual = find_values_at_ranks(
        df, "id", lambda count: range(0, count, 40), distinct=distinct, bins=bins
    )
    assert actual == (values[::40], len(values))


def make_joiners_extract(extract_no, first_date):
    parameters = {
        "driver_type": ["TAXI", "PRIVATE_HIRE"][extract_no % 2],
        "first_date": first_date,
    }
    return Extract(
        f"set {extract_no}",
        JOINERS_BY_TYPE,
        parameters | {"end_date": date(2026, 7, 1)},
    )


def test_batched_parameter_sets_share_one_scan(spark, datasets, tmp_path):
    dataset = datasets("sf0.001")
    extracts = [make_joiners_extract(i, date(1940 + i, 1, 1)) for i in range(100)]
    expected = [
        row | {"extract_no": i}
        for i, (driver_type, first_date, end_date) in enumerate(
            extract.parameters.values() for extract in extracts
        )
        for row in dataset.table("drivers")
        if row["type"] == driver_type
        and row["joined_on"]
        and first_date <= row["joined_on"] < end_date
    ]
    [result] = run_extracts(spark, dataset.data_dir, tmp_path, extracts)
    assert_same_rows(result.rows, expected)
    parameter_sets = {i: extract.parameters for i, extract in enumerate(extracts)}
    plan = get_executed_plan(
        run_batched_query(
            spark, dataset.data_dir, SAVED_QUERIES[JOINERS_BY_TYPE], parameter_sets
        )
    )
    assert plan.count("FileScan") == 1 and "Exchange hashpartitioning" not in plan
    assert re.search(r"BroadcastHashJoin .* BuildLeft", plan)


def test_invalid_parameter_set_does_not_fail_other_extracts(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", drivers=[account(row_id=1)])
    extracts = [
        make_joiners_extract(i, "no date" if i == 4 else "2000-01-01") for i in range(8)
    ]
    result_df = parameterized_extract(
        spark, data_dir, folder=tmp_path, extracts=extracts
    )
    assert sorted(row.extract_name for row in result_df.collect()) == [
        "set 0",
        "set 2",
        "set 6",
    ]
    assert [
        row["extract_no"]
        for row in read_rows(tmp_path / "extract_status")
        if row["status"] == "failed"
    ] == [4]


@pytest.mark.parametrize(
    "text",
    [
        "SELECT ':most' AS note, count(*)::int AS n FROM {drivers} WHERE row_id <= :most -- it's :inclusive",
        "SELECT ':most' AS note, count(*) AS n FROM (SELECT * FROM {drivers} LIMIT :most)",
    ],
)
def test_each_parameter_set_matches_standalone_query_result(spark, tmp_path, text):
    data_dir = write_tables(
        tmp_path / "data", drivers=[account(row_id=row_id) for row_id in (1, 2, 3)]
    )
    extracts = [Extract(str(limit), 1, {"most": limit}) for limit in (0, 2, 2)]
    result_df = parameterized_extract(
        spark, data_dir, extracts=extracts, queries={1: text}
    )
    assert sorted(result_df.collect()) == [
        ("0", ":most", 0),
        ("2", ":most", 2),
        ("2", ":most", 2),
    ]


def test_malformed_response_error_reason_matches_reference_json_parser(spark, tmp_path):
    # Synthetic bodies, none of which is a valid response.
    bodies = [
        None,
        "",
        " ",
        "null",
        " 1\n",
        '"x"',
        "[{}]",
        "1,2",
        "1 2",
        "[1",
        "NaN",
        "'x'",
        "01",
        "{}{}",
        "{]",
    ]
    bodies += [
        '1,{"sentinel":true}]}',
        r'1,"{\"sentinel\":true}"',
        '1],"items":[2',
        '{"status":null}',
        '"a\nb"',
    ]
    responses = [response(i, nric=str(i), body=body) for i, body in enumerate(bodies)]
    diagnosed_df = diagnose_latest_answers(
        read_table(
            spark,
            write_tables(tmp_path, registry_responses=responses),
            "registry_responses",
        )
    )
    assert {bodies[row.response_id]: row.fault for row in diagnosed_df.collect()} == {
        body: formats.get_body_error_reason(body) for body in bodies
    }


def test_error_counts_are_persisted_per_run_and_overwritten_on_rerun(
    spark, awkward, datasets, tmp_path
):
    monthly_run(spark, awkward.data_dir, folder=tmp_path)
    store = ShardStore(
        spark, tmp_path / "2026_06_30", RUN_DATE, get_encryption_key(spark)
    )
    assert_same_rows(store.error_counts(), awkward.run_error_counts())
    counts_df = run_error_counts(
        spark, datasets("empty").data_dir, folder=tmp_path / "2026_06_30"
    )
    assert_same_rows(counts_df, datasets("empty").run_error_counts())


def test_audit_job_count_does_not_grow_with_run_count(spark, tmp_path):
    def count_audit_jobs(num_runs):
        contents = {
            "drivers.csv": b"row_id\n5\n3\n9\n",
            "licence_check_Jan_0.csv": b"row_id,nric,remarks\n3,A,B\n",
        }
        files = [
            {
                "file_path": f"{run}/{name}",
                "modified_at": datetime.now(UTC),
                "token": make_token(content),
            }
            for run in range(num_runs)
            for name, content in contents.items()
        ]
        data_dir = write_tables(
            tmp_path / str(num_runs),
            sealed_files=files,
            registry_responses=[response()],
        )
        with started_jobs(spark) as job_ids:
            findings = (
                audit_stored_runs(spark, data_dir, shard_count=2)
                .select("row_id", "shard")
                .collect()
            )
        assert sorted(findings) == sorted([(3, 0), (5, 0), (9, 1)] * num_runs)
        return len(job_ids)

    assert count_audit_jobs(30) <= count_audit_jobs(2) + 5


def test_audit_parses_files_once_and_quarantines_malformed_files(spark, tmp_path):
    # Synthetic files covering missing and duplicate IDs, null markers, no records and deliberate corruption.
    contents = {
        "drivers.csv": b"row_id,nric\n1,A\n1,A\n2,NA\n3,B\n4,C\n,D\n",
        "licence_check_Jan_0.csv": b'row_id,nric,expiry,remarks\n1,A,,Invalid NRIC or DOB\n2,,,Revoked\n3,B,"",NA\n',
        "licence_check_Jan_1.csv": b"row_id,nric,remarks\n4,C,Revoked\n5,E,Revoked,surplus\n",
        "licence_check_Jan_2.csv": b"row_id\n",
    }
    tokens = {name: make_token(content) for name, content in contents.items()} | {
        "licence_check_Jan_3.csv": "torn"
    }
    files = [
        {"file_path": f"run/{name}", "modified_at": datetime.now(UTC), "token": token}
        for name, token in tokens.items()
    ]
    data_dir = write_tables(tmp_path / "data", sealed_files=files)
    with patch(
        "roadworthy.plans.archive.csv_records", wraps=csv_records
    ) as csv_records_spy:
        findings_df = audit_stored_runs(spark, data_dir, folder=tmp_path, shard_count=4)
    assert sorted(findings_df.drop("report_date", "expiry", "remarks").collect()) == [
        (1, 0, None, "Invalid NRIC or DOB", "confirmed", 1),
        (1, 0, None, "Invalid NRIC or DOB", "confirmed", 1),
        (2, 1, None, "Revoked", "outdated", 0),
        (3, 1, "", "NA", "outdated", 0),
        (4, 2, None, None, "lost", 0),
    ]
    [totals] = read_rows(tmp_path / "reconciliation")
    assert totals == totals | {
        "shard_files": 2,
        "missing_shards": [1, 3],
        "lost_records": 3,
        "extra_records": 0,
    }
    assert sorted(
        (row["file_path"], row["problem"]) for row in read_rows(tmp_path / "quarantine")
    ) == [
        ("run/licence_check_Jan_1.csv", "record longer than header"),
        ("run/licence_check_Jan_3.csv", "token malformed"),
    ]
    assert csv_records_spy.call_count == 1
