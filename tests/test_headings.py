"""CSV column names are treated as data: they are never evaluated, and no field is lost regardless of column count."""

from datetime import UTC, datetime

import pytest

from roadworthy.functions.sql import quoted
from roadworthy.operators.headings import with_typed_columns
from roadworthy.plans.archive import collate_report, collate_report_file
from roadworthy.plans.passthrough import passthrough_run
from roadworthy.plans.uploads import (
    csv_load_inferred,
    depot_check,
    uploads_union_report,
)
from roadworthy.sources import files
from roadworthy.sources.large_file import SplitConfig
from roadworthy.sources.shard_store import ShardStore
from roadworthy.streaming.files import stream_shard_collation
from tests.support import formats
from tests.support.examples import account, response
from tests.support.fernet import make_token, open_token
from tests.support.plans import finished_stages
from tests.support.tables import (
    append_rows,
    assert_same_rows,
    read_rows,
    collect_rows,
    write_tables,
)

NOON = datetime(2026, 6, 1, 12, tzinfo=UTC)

# Synthetic adversarial names. Spark would expand the first two to an environment variable and the encryption key.
ADVERSARIAL_HEADINGS = [
    "${env:HOME}",
    "${spark.roadworthy.secret.current}",
    "${a}",
    "${b}",
    "a.`b`",
    "it's",
    "depot",
]
WIDE_HEADINGS = [f"h{number}" for number in range(12_000)]


def make_csv(column_names):
    return (
        ",".join(column_names)
        + "\n"
        + ",".join(f"v{i}" for i in range(len(column_names)))
        + "\n"
    )


def make_expected_fields(column_names):
    return {name: f"v{i}" for i, name in enumerate(column_names)}


def write_csv_inputs(data_dir, *csv_texts, **tables):
    uploads = [
        {
            "file_id": i,
            "channel": "north",
            "file_name": "drivers.csv",
            "uploaded_at": NOON,
            "csv_text": text,
        }
        for i, text in enumerate(csv_texts)
    ]
    shards = [
        {
            "file_path": f"run/licence_check_Jun_{i}.csv",
            "modified_at": NOON,
            "token": make_token(text.encode()),
        }
        for i, text in enumerate(csv_texts)
    ]
    return write_tables(data_dir, roster_files=uploads, sealed_files=shards, **tables)


@pytest.fixture(scope="module")
def hostile(tmp_path_factory):
    return write_csv_inputs(
        tmp_path_factory.mktemp("hostile"),
        make_csv(ADVERSARIAL_HEADINGS),
        make_csv(WIDE_HEADINGS),
    )


def assert_all_fields_preserved(records):
    """Assert that each record has exactly its source file's fields, under the original column names."""
    actual = [
        {name: value for name, value in record.items() if str(value).startswith("v")}
        for record in records
    ]
    assert sorted(actual, key=len) == [
        make_expected_fields(ADVERSARIAL_HEADINGS),
        make_expected_fields(WIDE_HEADINGS),
    ]


def parse_csv_records(contents):
    tables = map(formats.read_csv, contents)
    return [
        dict(zip(header, record)) for header, records in tables for record in records
    ]


def test_csv_load_preserves_column_names(spark, hostile):
    loaded_df = with_typed_columns(
        csv_load_inferred(spark, hostile), dict.fromkeys(ADVERSARIAL_HEADINGS, "string")
    )
    rows = sorted(collect_rows(loaded_df), key=lambda row: row["file_id"])
    assert_all_fields_preserved(row["record"] for row in rows)
    assert rows[0] == rows[0] | make_expected_fields(ADVERSARIAL_HEADINGS)


@pytest.mark.parametrize("width", [5, 5_000])
def test_infers_types_for_all_columns_across_uploads(spark, tmp_path, width):
    filler = ",".join(f"junk{i}" for i in range(width))
    csv_texts = [
        "nric,car_type,Car_Type,ok\nA,3001,1,TRUE\n",
        f"{filler},{filler}\n",
        f"{filler},Car_Type\n{'7,' * width}2.5\n",
    ]
    loaded_df = csv_load_inferred(
        spark, write_csv_inputs(tmp_path, *csv_texts), folder=tmp_path
    )
    expected = [
        {"record": {"nric": "A", "car_type": 3001, "Car_Type": 1.0, "ok": True}},
        {"record": dict.fromkeys(filler.split(","), 7) | {"Car_Type": 2.5}},
    ]
    assert_same_rows(loaded_df.select("record"), expected)
    types = {
        row["heading"]: (row["data_type"], row["files"])
        for row in read_rows(tmp_path / "heading_types")
    }
    assert (len(types), types["Car_Type"], types["junk4"]) == (
        width + 4,
        ("double", 2),
        ("bigint", 2),
    )


def test_report_preserves_column_names(spark, hostile, tmp_path):
    assert len(collate_report(spark, hostile, folder=tmp_path).collect()) == 2
    assert_all_fields_preserved(
        parse_csv_records(
            path.read_bytes() for path in tmp_path.glob("report/report_date=*/*.csv")
        )
    )


def test_multi_file_report_writes_full_header_to_each_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_FIELDS_PER_WIDE_FILE", 50)
    data_dir = write_csv_inputs(
        tmp_path, "nric,file_path\n" + "".join(f"{i},own\n" for i in range(10))
    )
    report_df = collate_report(spark, data_dir, folder=tmp_path).select(
        "file_path", "record_no", "nric"
    )
    assert sorted(report_df.collect()) == [
        ("run/licence_check_Jun_0.csv", i + 1, str(i)) for i in range(10)
    ]
    tables = [
        formats.read_csv(path.read_bytes())
        for path in tmp_path.glob("report/report_date=*/*.csv")
    ]
    assert sorted(len(records) for _, records in tables if records) == [1, 3, 3, 3]
    assert {
        (header[-1], record[-1]) for header, records in tables for record in records
    } == {("file_path", "own")}


def test_single_file_report_preserves_column_names(spark, hostile, tmp_path):
    assert (
        len(
            collate_report_file(
                spark, hostile, folder=tmp_path, cutting=SplitConfig(30_000, 4096)
            ).collect()
        )
        == 2
    )
    assert_all_fields_preserved(
        parse_csv_records([(tmp_path / "report_2026_06_30.csv").read_bytes()])
    )


def test_single_file_report_is_sorted_and_overwrites_only_same_date(
    spark, awkward, tmp_path
):
    for day in (29, 30):
        (tmp_path / f"report_2026_06_{day}.csv").write_text("earlier\n")
    collate_report_file(spark, awkward.data_dir, folder=tmp_path)
    _, records = formats.read_csv((tmp_path / "report_2026_06_30.csv").read_bytes())
    expected = sorted(
        (row["file_path"], row["record_no"]) for row in awkward.collate_report()
    )
    assert [(path, int(record_no)) for path, record_no, *_ in records] == expected
    assert (tmp_path / "report_2026_06_29.csv").read_text() == "earlier\n"


@pytest.mark.parametrize(
    "job, stored",
    [
        (collate_report, "report/report_date=*/*.csv"),
        (collate_report_file, "report_*.csv"),
    ],
)
def test_report_metadata_columns_do_not_shadow_shard_columns(
    spark, tmp_path, job, stored
):
    column_names = ["file_path", "file_path_", "record_no", "nric"]
    report_df = job(
        spark, write_csv_inputs(tmp_path, make_csv(column_names)), folder=tmp_path
    )
    metadata = {"file_path__": "run/licence_check_Jun_0.csv", "record_no_": "1"}
    assert report_df.select("file_path", "record_no", "nric").collect() == [
        (metadata["file_path__"], 1, "v3")
    ]
    [(header, [record])] = (
        formats.read_csv(path.read_bytes()) for path in tmp_path.glob(stored)
    )
    assert len(set(header)) == len(header)
    assert {
        name: value for name, value in zip(header, record) if value
    } == metadata | make_expected_fields(column_names)


def test_streaming_report_preserves_column_names(spark, hostile, tmp_path):
    stream_shard_collation(spark, hostile, folder=tmp_path)
    assert_all_fields_preserved(
        dict(row["other_columns"]) for row in read_rows(tmp_path / "report")
    )


def test_uploads_union_preserves_column_names(spark, hostile, tmp_path):
    lines = sorted(
        uploads_union_report(
            spark, hostile, folder=tmp_path, cutting=SplitConfig(30_000, 4096)
        ).collect()
    )
    output_bytes = (tmp_path / "uploads.csv").read_bytes()
    assert output_bytes.decode() == "".join(f"{line}\n" for _, line in lines)
    assert_all_fields_preserved(parse_csv_records([output_bytes]))


@pytest.mark.parametrize(
    "texts, merged",
    [
        (
            ["b,NA,b\n1,2,3\nNA\n", 'x,"\n', '"a\r\n",,B\n"4,",5,6\n'],
            'b,NA,"a\r\n",,B\n1,2,,,\n,,,,\n,,"4,",5,6\n',
        ),
        (['""\nNULL\nx\n'], '""\n""\nx\n'),
        (["\ufeff\ufeffa\n"], "\ufeffa\n"),
    ],
)
def test_uploads_union_overwrites_existing_file(spark, tmp_path, texts, merged):
    (tmp_path / "uploads.csv").write_text("earlier\n")
    lines = sorted(
        uploads_union_report(
            spark, write_csv_inputs(tmp_path / "data", *texts), folder=tmp_path
        ).collect()
    )
    assert (
        (tmp_path / "uploads.csv").read_bytes().decode()
        == merged
        == "".join(f"{line}\n" for _, line in lines)
    )
    assert [row["problem"] for row in read_rows(tmp_path / "quarantine")] == [
        "ends inside quotes"
    ] * (len(texts) > 1)


def test_extra_columns_are_top_level_in_snapshot_shards_and_report(spark, tmp_path):
    csv_texts = [
        f"nric,birth,vl_expiry_date,{make_csv(names)}".replace("\nv", "\n,,,v")
        for names in (ADVERSARIAL_HEADINGS, WIDE_HEADINGS)
    ]
    report_rows = collect_rows(
        passthrough_run(
            spark,
            write_csv_inputs(tmp_path / "data", *csv_texts),
            folder=tmp_path,
            shard_count=2,
        )
    )
    assert_all_fields_preserved(
        dict(zip(row["extra_columns"], row["extra_values"])) for row in report_rows
    )
    for stage in ("sealed_roster", "shards"):
        tokens = (
            path.read_text().strip()
            for path in tmp_path.glob(f"2026_06_30/{stage}/**/part-*")
        )
        assert_all_fields_preserved(parse_csv_records(map(open_token, tokens)))
    assert_all_fields_preserved(
        parse_csv_records(
            path.read_bytes() for path in tmp_path.glob("report/report_date=*/*.csv")
        )
    )


def test_extra_columns_may_reuse_internal_column_names(spark, tmp_path):
    extra_columns = [
        "",
        "extra_columns",
        "file_id",
        "other_columns",
        "record_no",
        "row_id",
        "shard",
    ]
    data_dir = write_csv_inputs(
        tmp_path, make_csv(["nric", "birth", "vl_expiry_date", *extra_columns])
    )
    row = passthrough_run(spark, data_dir, folder=tmp_path, shard_count=1).first()
    assert (row.file_id, row.record_no, row.extra_columns) == (0, 1, extra_columns)
    assert row.extra_values == [f"v{i}" for i in range(3, 10)]
    [(header, [record])] = (
        formats.read_csv(path.read_bytes())
        for path in tmp_path.glob("report/report_date=*/*.csv")
    )
    assert [record[header.index(name)] for name in extra_columns] == row.extra_values


def test_passthrough_builds_roster_once_and_omits_columns_without_records(
    spark, tmp_path
):
    # Synthetic uploads: one submitted twice, one header-only, and three that are deliberately invalid.
    csv_texts = [
        "nric,birth,vl_expiry_date,remarks,zone,,zone\n" + ",,,old,a,NA,b\n" * 250
    ] * 2
    csv_texts += [
        "nric,birth,vl_expiry_date,unused\n",
        "nric,refused\nA,b\n",
        'nric,birth,vl_expiry_date,torn\n"',
    ]
    data_dir = write_csv_inputs(
        tmp_path / "data", *csv_texts, registry_responses=[response()]
    )
    append_rows(data_dir, "roster_files", [{"file_id": 5, "csv_text": None}])
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with finished_stages(spark) as stages:
        report_df = passthrough_run(
            no_broadcast_session, data_dir, folder=tmp_path, shard_count=2
        )
    fields = {
        "remarks": "Invalid NRIC or DOB",
        "extra_columns": ["", "zone"],
        "extra_values": [None, "a"],
    }
    expected = [
        fields | {"file_id": file_id, "record_no": record_no}
        for file_id in (0, 1)
        for record_no in range(1, 251)
    ]
    assert_same_rows(report_df.select("file_id", "record_no", *fields), expected)
    headers = (
        formats.read_csv(path.read_bytes())[0]
        for path in tmp_path.glob("report/report_date=*/*.csv")
    )
    assert {tuple(header[-3:]) for header in headers} == {("shard", "", "zone")}
    assert sorted(row["file_id"] for row in read_rows(tmp_path / "quarantine")) == [
        3,
        4,
        5,
    ]
    # Expect four full shuffles: row numbering, the snapshot write, the response join and the shard write.
    assert sum(stage.shuffleWriteRecords() >= len(expected) for stage in stages) == 4


def test_undecryptable_shard_fails_run_without_writing_report(
    spark, tmp_path, monkeypatch
):
    def write_and_corrupt(store, *args, original_write=ShardStore.write):
        original_write(store, *args)
        # Synthetic content that is deliberately not a valid token.
        (tmp_path / "2026_06_30/shards/month=Jun/shard=0/part-damaged").write_text(
            "damaged"
        )

    monkeypatch.setattr(ShardStore, "write", write_and_corrupt)
    data_dir = write_csv_inputs(
        tmp_path / "data", make_csv(["nric", "birth", "vl_expiry_date"])
    )
    with pytest.raises(Exception, match="part-damaged: token malformed"):
        passthrough_run(spark, data_dir, folder=tmp_path, shard_count=1)
    assert not list(tmp_path.glob("report/report_date=*"))


def test_quoted_rejects_variable_substitution_syntax():
    with pytest.raises(ValueError):
        quoted("${env:HOME}")


def test_duplicate_column_type_is_inferred_from_loaded_column(spark, tmp_path):
    loaded_df = csv_load_inferred(
        spark, write_csv_inputs(tmp_path, "a,a\n1,x\n2,y\n")
    ).select("record")
    assert_same_rows(loaded_df, [{"record": {"a": 1}}, {"record": {"a": 2}}])


def test_depot_check_matches_driver_id_numerically(spark, tmp_path):
    data_dir = write_csv_inputs(
        tmp_path,
        "driver_id\n7\n007\n7.0\n7.5\nseven\n",
        drivers=[account(row_id=1, driver_id=7)],
    )
    assert dict(
        depot_check(spark, data_dir).select("driver_id", "on_roster").collect()
    ) == (
        dict.fromkeys(["7", "007", "7.0"], "differs")
        | dict.fromkeys(["7.5", "seven"], "unknown")
    )
