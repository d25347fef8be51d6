"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from itertools import count, dropwhile
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from roadworthy.catalogue import JOBS
from roadworthy.sources import dated_log, keyed_table
from roadworthy.sources.tables import stream_table
from roadworthy.streaming.alerts import stream_licence_alerts
from roadworthy.streaming.files import stream_roster_uploads, stream_shard_collation
from roadworthy.streaming.ingest import stream_response_ingest
from roadworthy.streaming.runner import TriggerConfig
from roadworthy.streaming.state import get_previous_latest
from roadworthy.streaming.traffic import stream_retry_bursts
from roadworthy.streaming.verification import (
    stream_change_verification,
    stream_compliance_check,
)
from tests.support.examples import PERSON, account, make_response_body, response
from tests.support.plans import finished_stages
from tests.support.rules import FAILED_OUTCOMES
from tests.support.tables import (
    append_rows,
    assert_same_records,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = [
    "registry_responses",
    "roster_changes",
    "roster_files",
    "sealed_files",
]
SUNDAY_NIGHT = datetime(2026, 5, 31, 23, 55, tzinfo=UTC)


def append_incrementally(tables, data_dir, parts, shuffle=True):
    """Append the next chunk of every streamed table to the data directory on each iteration."""
    append_rows(data_dir, "drivers", tables.table("drivers"))
    rows_by_table = {}
    for name in STREAMED_TABLES:
        rows = Random(name).sample(tables.table(name), len(tables.table(name)))
        if not shuffle:
            late_rows = rows[: len(rows) // 10]
            timestamp_column = next(
                column for column in rows[0] if column.endswith("_at")
            )
            rows = (
                sorted(rows[len(late_rows) :], key=lambda row: row[timestamp_column])
                + late_rows
            )
        rows_by_table[name] = rows
    for part in range(parts):
        for name, rows in rows_by_table.items():
            append_rows(
                data_dir,
                name,
                rows[len(rows) * part // parts : len(rows) * (part + 1) // parts],
            )
        yield part


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_result_is_independent_of_arrival_order_and_batch_boundaries(
    spark, awkward, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(keyed_table, "MERGES_PER_REWRITE", 3)
    monkeypatch.setattr(dated_log, "BATCHES_PER_DATE", 3)
    list(append_incrementally(awkward, tmp_path / "data", parts=4))
    result_df = JOBS[job](
        spark,
        str(tmp_path / "data"),
        folder=tmp_path / "job",
        schedule=TriggerConfig(files_per_batch=1),
    )
    assert len(list((tmp_path / "job/checkpoint/commits").glob("[0-9]"))) == 4
    assert_same_rows(result_df, getattr(awkward, job)())


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_failure_after_any_write_causes_no_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, job
):
    def run_job():
        return JOBS[job](spark, str(tmp_path / "data"), folder=tmp_path / "job")

    arrivals = append_incrementally(awkward, tmp_path / "data", parts=3, shuffle=False)
    next(arrivals)
    run_job()

    next(arrivals)
    failed_destinations = set()

    def fail_once_after_write(write_fn):
        def wrapper(writer_or_session, path):
            write_fn(writer_or_session, path)
            destination = re.sub(r"-[0-9a-f]{32}$", "", path)
            if destination not in failed_destinations:
                failed_destinations.add(destination)
                raise RuntimeError("stopped on purpose")

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "parquet", fail_once_after_write(DataFrameWriter.parquet)
        )
        patch.setattr(
            keyed_table, "write_marker", fail_once_after_write(keyed_table.write_marker)
        )
        for failure_count in count():
            try:
                run_job()
                break
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error)
    assert failure_count >= 2

    next(arrivals)
    assert_same_rows(run_job(), getattr(awkward, job)())


def test_ingest_partitions_by_date_and_quarantines_failed_responses_once(
    spark, awkward, tmp_path
):
    list(append_incrementally(awkward, tmp_path / "data", parts=2))
    stream_response_ingest(
        spark,
        str(tmp_path / "data"),
        folder=tmp_path,
        schedule=TriggerConfig(files_per_batch=1),
    )
    dates = {str(row["fetch_date"]) for row in awkward.stream_response_ingest()}
    assert {path.name for path in (tmp_path / "landed").glob("fetch_date=*")} == {
        f"fetch_date={day}" for day in dates
    }
    failed_responses = [
        row for row in awkward.responses() if row["outcome"] in FAILED_OUTCOMES
    ]
    assert_same_records(
        read_rows(tmp_path / "quarantine"),
        failed_responses,
        ["response_id", "outcome", "body"],
    )


def test_collation_appends_valid_records_and_quarantines_invalid_shards(
    spark, awkward, tmp_path
):
    list(append_incrementally(awkward, tmp_path / "data", parts=2))
    stream_shard_collation(
        spark,
        str(tmp_path / "data"),
        folder=tmp_path,
        schedule=TriggerConfig(files_per_batch=1),
    )
    columns = ["file_path", "record_no", "driver_name", "nric", "source", "remarks"]
    assert_same_records(
        read_rows(tmp_path / "report"), awkward.collate_report(), columns
    )
    invalid_shards = [
        file for file in awkward.archive() if file["is_shard"] and file["rows"] is None
    ]
    assert_same_records(
        read_rows(tmp_path / "quarantine"), invalid_shards, ["file_path"]
    )
    assert all(row["problem"] for row in read_rows(tmp_path / "quarantine"))


def test_rejected_uploads_are_quarantined(spark, awkward, tmp_path):
    stream_roster_uploads(spark, awkward.data_dir, folder=tmp_path)
    rejected = [file for file in awkward.uploads() if file["rows"] is None]
    assert_same_records(read_rows(tmp_path / "quarantine"), rejected, ["file_id"])


def test_late_responses_update_and_add_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*responses):
        append_rows(tmp_path / "data", "registry_responses", list(responses))
        alerts = collect_rows(
            stream_licence_alerts(
                spark, str(tmp_path / "data"), folder=tmp_path / "job"
            )
        )
        return sorted(
            (row["response_id"], row["standing"], row["last_valid_at"].month)
            for row in alerts
        )

    def make_response(month, status):
        return response(
            month, datetime(2026, month, 1, tzinfo=UTC), make_response_body(status)
        )

    assert ingest_and_get_alerts(
        make_response(1, "Valid"), make_response(6, "Revoked")
    ) == [(6, "Revoked", 1)]
    assert ingest_and_get_alerts(make_response(3, "Suspended")) == [(3, "Suspended", 1)]
    assert ingest_and_get_alerts(
        make_response(5, "Valid"), make_response(2, "Valid")
    ) == [(3, "Suspended", 2), (6, "Revoked", 5)]


def test_alerts_scan_batch_once_and_skip_duplicate_and_invalid_responses(
    spark, tmp_path
):
    def make_response(response_id, body, **fields):
        return response(
            response_id, SUNDAY_NIGHT + timedelta(seconds=response_id), body, **fields
        )

    revoked_body = make_response_body("Revoked")
    log = [
        make_response(response_id, make_response_body()) for response_id in range(500)
    ]
    log += [
        make_response(500, None),
        make_response(501, ""),
        make_response(502, make_response_body(), nric=None),
        make_response(503, revoked_body, nric=None),
    ]
    log += [
        make_response(504, revoked_body, birth=None),
        make_response(505, revoked_body),
    ]
    data_dir = write_tables(tmp_path / "data", registry_responses=log * 2)
    with finished_stages(spark) as stages:
        alerts_df = stream_licence_alerts(spark, data_dir, folder=tmp_path / "job")
    assert [
        (row["response_id"], row["last_valid_at"]) for row in collect_rows(alerts_df)
    ] == [(505, log[499]["fetched_at"])]
    assert sum(stage.inputRecords() >= len(log) for stage in stages) == 1
    # Expect one shuffle keyed by response and two for the timeline.
    assert sum(stage.shuffleWriteRecords() >= 500 for stage in stages) == 3


def test_state_function_receives_one_column_besides_identity(spark, tmp_path):
    log_df = stream_table(spark, write_tables(tmp_path), "registry_responses", 1)
    plan = (
        get_previous_latest(log_df, ["body"])
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )
    assert len(re.search(r"_swap\((.*?)\)", plan)[1].split(",")) == 2


def test_state_preserves_special_characters_and_max_ids_across_batches(spark, tmp_path):
    # Synthetic person and licence values containing characters that need escaping.
    person = {"nric": ' S "1",\\\n\u00e9', "birth": ""}
    licence_type = ' a  "b" '
    max_id = 2**63 - 1

    def make_response(response_id, status):
        return response(
            response_id,
            SUNDAY_NIGHT,
            make_response_body(status, licence_type=licence_type),
            **person,
        )

    first_batch = [
        make_response(max_id - 2, "Expired"),
        make_response(max_id - 1, "Valid"),
        make_response(max_id - 1, "Valid"),
        response(1, None),
    ]
    for batch in (first_batch, [make_response(max_id, "Revoked")]):
        append_rows(tmp_path / "data", "registry_responses", batch)
        alerts_df = stream_licence_alerts(
            spark, str(tmp_path / "data"), folder=tmp_path / "job"
        )
    expected_alert = {
        "response_id": max_id,
        "licence_type": licence_type,
        "standing": "Revoked",
    }
    assert_same_rows(
        alerts_df,
        [
            person
            | expected_alert
            | {"last_valid_at": SUNDAY_NIGHT, "detected_at": SUNDAY_NIGHT}
        ],
    )


def test_late_lookup_merges_two_bursts_across_midnight(spark, tmp_path):
    def ingest_and_get_bursts(*minutes):
        lookups = [
            response(minute, SUNDAY_NIGHT + timedelta(minutes=minute), None)
            for minute in minutes
        ]
        append_rows(tmp_path / "data", "registry_responses", lookups)
        bursts = collect_rows(
            stream_retry_bursts(spark, str(tmp_path / "data"), folder=tmp_path / "job")
        )
        return sorted(
            (row["started_at"].minute, row["ended_at"].minute, row["lookups"])
            for row in bursts
        )

    assert ingest_and_get_bursts(0, 30, 31) == [(25, 26, 2)]
    assert ingest_and_get_bursts(10) == [(25, 26, 2), (55, 5, 2)]
    assert ingest_and_get_bursts(20, 10) == [(55, 26, 5)]


@pytest.mark.parametrize("first", ["roster_changes", "registry_responses"])
def test_change_is_verified_regardless_of_which_stream_arrives_first(
    spark, tmp_path, first
):
    change = account(
        change_id=1,
        change_kind="insert",
        changed_at=SUNDAY_NIGHT,
        stored_at=SUNDAY_NIGHT,
    )
    rows_by_table = {
        "roster_changes": [change],
        "registry_responses": [response(9, SUNDAY_NIGHT + timedelta(hours=24))],
    }
    data_dir = write_tables(tmp_path / "data", **{first: rows_by_table.pop(first)})
    initial_rows = collect_rows(
        stream_change_verification(spark, data_dir, folder=tmp_path / "job")
    )
    assert [row["remarks"] for row in initial_rows] == ["Not verified"] * (
        first == "roster_changes"
    )

    append_rows(data_dir, *rows_by_table.popitem())
    [verified] = collect_rows(
        stream_change_verification(spark, data_dir, folder=tmp_path / "job")
    )
    assert (verified["response_id"], verified["wait_seconds"], verified["remarks"]) == (
        9,
        86400,
        None,
    )


def test_batch_writes_only_affected_verdicts(spark, tmp_path):
    roster = [account(row_id=1), account(row_id=2, nric="S0000002A")]
    data_dir = write_tables(tmp_path / "data", drivers=roster)
    stream_compliance_check(spark, data_dir, folder=tmp_path)
    append_rows(data_dir, "registry_responses", [response(1, SUNDAY_NIGHT) | PERSON])
    verdicts_df = stream_compliance_check(spark, data_dir, folder=tmp_path)
    assert {row["row_id"]: row["remarks"] for row in collect_rows(verdicts_df)} == {
        1: None,
        2: "Error",
    }
    assert [
        row["row_id"] for row in read_rows(tmp_path / "verdicts/table_version=2")
    ] == [1]


@pytest.mark.parametrize(
    "job",
    [
        stream_compliance_check,
        stream_change_verification,
        stream_licence_alerts,
        stream_retry_bursts,
        stream_roster_uploads,
    ],
)
def test_single_row_batch_reads_only_affected_history_partitions(
    spark, awkward, tmp_path, monkeypatch, job
):
    list(append_incrementally(awkward, tmp_path / "data", parts=1))
    job(spark, str(tmp_path / "data"), folder=tmp_path / "job")
    event_time = datetime(2026, 7, 1, 12, tzinfo=UTC)
    append_rows(tmp_path / "data", "registry_responses", [response(10**6, event_time)])
    upload = {
        "file_id": 10**6,
        "channel": "north",
        "file_name": "a.csv",
        "csv_text": "driver_id\n1\n",
    }
    append_rows(
        tmp_path / "data", "roster_files", [upload | {"uploaded_at": event_time}]
    )

    requested_partitions = []
    original_read = keyed_table.KeyedTable.read
    monkeypatch.setattr(
        keyed_table.KeyedTable,
        "read",
        lambda table, parts=None: requested_partitions.append(parts)
        or original_read(table, parts),
    )
    job(spark, str(tmp_path / "data"), folder=tmp_path / "job")
    # Ignore the trailing full-table reads, which build the job's result after the batch completes.
    batch_reads = list(
        dropwhile(lambda parts: parts is None, reversed(requested_partitions))
    )
    assert bool(batch_reads) == (job is not stream_compliance_check)
    assert all(parts is not None and len(parts) <= 3 for parts in batch_reads)
    assert not any(
        "body" in pq.read_schema(file).names
        for file in (tmp_path / "job").rglob("*.parquet")
    )


def test_polling_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    def wait_for_batch(batch_id):
        while not (tmp_path / f"checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    deadline = time.monotonic() + 120
    append_rows(tmp_path, "registry_responses", [response(1)])
    append_rows(tmp_path / "elsewhere", "registry_responses", [response(2)])
    [old_file] = (tmp_path / "elsewhere").glob("*/*.parquet")
    os.utime(old_file, (10**9, 10**9))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_response_ingest,
            spark,
            tmp_path,
            folder=tmp_path,
            schedule=TriggerConfig(poll_seconds=1),
        )
        try:
            wait_for_batch(0)
            (tmp_path / "registry_responses.parquet/old.parquet").hardlink_to(old_file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row["response_id"] for row in collect_rows(future.result())) == [1, 2]


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_starts_with_empty_source_directories(spark, tmp_path, job):
    append_rows(tmp_path, "drivers", [])
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert JOBS[job](spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "stored", ["verdicts/table_version=3", "landed/fetch_date=2026-06-01/batch=3"]
)
def test_stream_rejects_existing_tables_without_checkpoint(
    spark, awkward, tmp_path, stored
):
    (tmp_path / stored).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        stream_response_ingest(spark, awkward.data_dir, folder=tmp_path)
