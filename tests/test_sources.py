"""Tests for saved queries, the live registry client, the workspace and the CLI."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta
from inspect import signature
from io import BytesIO
from math import inf
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from roadworthy import cli
from roadworthy.catalogue import JOBS
from roadworthy.plans import response_log
from roadworthy.plans.inputs import load_checked_roster
from roadworthy.plans.response_log import fetch_registry_responses
from roadworthy.plans.roster import parameterized_extract
from roadworthy.sources import registry
from roadworthy.sources.registry import RateLimitConfig, create_transport
from roadworthy.sources.saved_queries import SAVED_QUERIES, FULL_ROSTER, Extract
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_run_table,
    get_workspace_dir,
)
from roadworthy.streaming.runner import TriggerConfig
from tests.support.brute_force import get_identity
from tests.support.examples import account, make_response_body
from tests.support.rules import is_valid
from tests.support.tables import (
    append_rows,
    assert_same_records,
    read_rows,
    collect_rows,
    write_tables,
)

NO_RATE_LIMIT = RateLimitConfig(workers=3, requests_per_second=inf, backoff_seconds=0)


def make_always_valid_transport():
    body = make_response_body()
    return lambda form: (200, body)


def test_failed_extract_is_reported_without_blocking_others(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", drivers=[account(row_id=1)])
    queries = SAVED_QUERIES | {
        7: "SELECT row_id DIV (row_id - 1) AS row_id FROM {drivers}"
    }
    extracts = [
        Extract("unknown", 99),
        Extract("unbound", 2),
        Extract("crashing", 7),
        Extract("all", FULL_ROSTER),
    ]

    def run_extracts():
        return parameterized_extract(
            spark, data_dir, folder=tmp_path, extracts=extracts, queries=queries
        )

    assert run_extracts().select("extract_name", "row_id").collect() == [("all", 1)]
    statuses = {
        row["extract_name"]: (row["status"], bool(row["error"]))
        for row in read_rows(tmp_path / "extract_status")
    }
    assert statuses == dict.fromkeys(
        ["unknown", "unbound", "crashing"], ("failed", True)
    ) | {"all": ("completed", False)}

    append_rows(data_dir, "drivers", [account(row_id=2)])
    assert run_extracts().count() == 2


def test_interrupted_fetch_resumes_and_requests_each_valid_identity_once(
    spark, awkward, tmp_path, monkeypatch
):
    def fetch():
        options = {
            "lookups_per_commit": 40,
            "transport": make_always_valid_transport(),
            "pace": NO_RATE_LIMIT,
        }
        return collect_rows(
            fetch_registry_responses(
                spark, awkward.data_dir, folder=tmp_path, **options
            )
        )

    def fail_after_first_commit(*args):
        if (tmp_path / "registry_responses.parquet").exists():
            raise RuntimeError("stopped on purpose")
        return registry.look_up(*args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(response_log, "look_up", fail_after_first_commit)
        fetch()
    ids_before_failure = {
        row["response_id"] for row in read_rows(tmp_path / "registry_responses.parquet")
    }

    log = fetch()
    assert Counter(map(get_identity, log)) == Counter(
        {get_identity(row) for row in awkward.table("drivers") if is_valid(row)}
    )
    assert set() < ids_before_failure < {row["response_id"] for row in log}
    assert len({row["response_id"] for row in log}) == len(log) == len(fetch())


def test_failed_requests_are_retried_logged_and_reflected_in_verdicts(spark, tmp_path):
    append_rows(
        tmp_path, "drivers", [account(row_id=i, nric=f"S000000{i}A") for i in range(4)]
    )
    # Mock registry responses, in the order they are returned. None simulates a timeout.
    mock_responses = {
        "S0000000A": [(200, make_response_body())],
        "S0000001A": [None, (429, "Slow down"), (200, make_response_body("Revoked"))],
        "S0000002A": [(502, "<html>"), None, None],
        "S0000003A": [(404, "Not found")],
    }

    def transport(form):
        if (response := mock_responses[form["identificationNumber"]].pop(0)) is None:
            raise TimeoutError
        return response

    log_df = fetch_registry_responses(
        spark, str(tmp_path), folder=tmp_path, transport=transport, pace=NO_RATE_LIMIT
    )
    logged_rows = (
        log_df.orderBy("nric", "response_id")
        .select("nric", "http_status", "body")
        .collect()
    )
    assert logged_rows == [
        (nric, *(response or (None, None)))
        for nric, responses in mock_responses.items()
        for response in responses
    ]
    verdicts = (
        load_checked_roster(spark, str(tmp_path)).select("row_id", "remarks").collect()
    )
    assert dict(verdicts) == {0: None, 1: "Revoked", 2: "Error", 3: "Error"}

    fetch_registry_responses(
        spark,
        str(tmp_path),
        folder=tmp_path,
        transport=make_always_valid_transport(),
        retry_failed=True,
    )
    verdicts = (
        load_checked_roster(spark, str(tmp_path)).select("row_id", "remarks").collect()
    )
    assert dict(verdicts) == {0: None, 1: "Revoked", 2: None, 3: None}


def test_fetch_respects_rate_limit_and_refetches_stale_identities(spark, tmp_path):
    append_rows(
        tmp_path, "drivers", [account(row_id=i, nric=f"S000000{i}A") for i in range(6)]
    )
    options = {
        "folder": tmp_path,
        "transport": make_always_valid_transport(),
        "pace": RateLimitConfig(workers=1, requests_per_second=20),
    }
    fetch_times = [
        row["fetched_at"]
        for row in collect_rows(
            fetch_registry_responses(spark, str(tmp_path), **options)
        )
    ]
    assert max(fetch_times) - min(fetch_times) >= timedelta(seconds=5 / 20)
    tomorrow = datetime.now(UTC).date() + timedelta(days=1)
    assert (
        fetch_registry_responses(
            spark, str(tmp_path), fresh_from=tomorrow, **options
        ).count()
        == 12
    )


def test_http_transport_posts_form_and_returns_http_errors_as_responses(
    spark, monkeypatch
):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (request.get_method(), request.full_url, request.data, request.headers)
        )
        if len(sent_requests) == 1:
            return addinfourl(BytesIO(b"{}"), {}, request.full_url, 200)
        raise HTTPError(request.full_url, 503, "Unavailable", {}, BytesIO(b"resting"))

    monkeypatch.setattr(registry, "urlopen", fake_urlopen)
    monkeypatch.setenv("ROADWORTHY_REGISTRY_URL", "https://registry.invalid/ask")
    monkeypatch.setenv("ROADWORTHY_REGISTRY_ORIGIN", "https://operator.invalid")
    transport = create_transport(spark)
    form = {"dateOfBirth": " 1-02-1980", "identificationType": 1}
    assert [transport(form), transport(form)] == [(200, "{}"), (503, "resting")]
    body = b"dateOfBirth=+1-02-1980&identificationType=1"
    headers = {"Origin": "https://operator.invalid"}
    assert sent_requests[0] == ("POST", "https://registry.invalid/ask", body, headers)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_job_folder(spark, None, "job").startswith(f"{checkpoint_dir}/job-")
    assert resolve_job_folder(spark, None, "job") != resolve_job_folder(
        spark, None, "job"
    )
    assert checkpoint_to_workspace(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_write_run_table_preserves_earlier_runs_and_unrelated_files(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table/notes.txt").write_text("kept")
    first_df, second_df = (
        write_run_table(spark.range(row_count), tmp_path, "table")
        for row_count in (3, 5)
    )
    assert (first_df.count(), second_df.count()) == (3, 5)
    assert sorted(path.name for path in (tmp_path / "table").iterdir()) == [
        "notes.txt",
        "run=1",
        "run=2",
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_workspace_does_not_fall_back_to_local_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(LookupError, match="spark.checkpoint.dir"):
        get_workspace_dir(session)


def parse_job_options(*argv):
    args = cli.build_parser().parse_args(argv)
    return cli.build_job_kwargs(JOBS[args.job], args)


@pytest.mark.parametrize("job", JOBS)
def test_cli_supports_every_job(job):
    required = {
        "folder": "out",
        "shard": "0",
        "cutoff": "2026-01-01",
        "retain_from": "2026-01-01",
    }
    parameters = signature(JOBS[job]).parameters
    flags = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in required.items()
        if name in parameters
    ]
    for name, value in parse_job_options(job, "in", "--show=1", *flags).items():
        assert name in (*required, "run_date") or value == parameters[name].default


def test_keyword_parameters_become_cli_options():
    assert parse_job_options("extract_roster", "in", "--folder", "out") == {
        "folder": "out",
        "encrypt": False,
    }
    assert parse_job_options("extract_roster", "in", "--folder", "out", "--encrypt")[
        "encrypt"
    ]
    assert parse_job_options(
        "monthly_run", "in", "--folder", "out", "--run-date", "2026-01-31"
    )["run_date"] == date(2026, 1, 31)
    stream_options = parse_job_options(
        "stream_retry_bursts", "in", "--folder", "out", "--poll-seconds", "60"
    )
    assert stream_options["schedule"] == TriggerConfig(poll_seconds=60)


@pytest.mark.parametrize(
    "argv",
    [
        ("monthly_run", "in"),
        ("validate_roster", "in"),
        ("compliance_check_shard", "in", "--folder", "out"),
    ],
)
def test_cli_rejects_missing_output_or_shard(argv):
    with pytest.raises(SystemExit):
        parse_job_options(*argv)


def test_cli_runs_job_without_printing_personal_data(
    spark, awkward, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "renewal_watchlist",
            awkward.data_dir,
            "--run-date",
            "2026-06-30",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_records(
        read_rows(tmp_path / "out"),
        awkward.renewal_watchlist(),
        ["driver_id", "days_left", "urgency"],
    )
    assert capsys.readouterr().out == ""
