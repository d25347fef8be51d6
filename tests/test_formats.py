"""Example-based and fuzz tests for the identity, date, JSON, CSV and HTML parsers.

All inputs are synthetic, and many are deliberately malformed.
"""

import json
import os
from datetime import date
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadworthy.functions import json_answers
from roadworthy.functions.dates import readable_date
from roadworthy.functions.identity import birth_is_valid, nric_is_valid
from roadworthy.functions.json_paths import skeleton, typed_paths
from roadworthy.functions.markup import read_page
from roadworthy.functions.sql import literal
from roadworthy.operators.csv_files import parse_csv_files
from roadworthy.operators.responses import parse_responses
from roadworthy.operators.sealing import FernetKey
from roadworthy.plans.monitoring import payload_schema_drift
from roadworthy.plans.uploads import csv_scan_typed, latest_snapshot_scan
from roadworthy.sources.files import PlainCsv, EncryptedCsv
from tests.support import formats
from tests.support.awkward import (
    NAMES,
    EDGE_CASE_BODIES,
    EDGE_CASE_DATES,
    EDGE_CASE_PAGES,
)
from tests.support.examples import make_response_body, response
from tests.support.tables import assert_same_rows, read_rows, collect_rows, write_tables


def make_texts_df(spark, texts, column="text"):
    return spark.createDataFrame(
        list(enumerate(texts)), f"row_id bigint, {column} string"
    )


def evaluate(spark, build_expr, texts):
    return [
        value
        for [value] in make_texts_df(spark, texts)
        .selectExpr(build_expr("text"))
        .collect()
    ]


def mutate_texts(texts, fragments, count):
    """Yield ``count`` randomly chosen texts, each with up to two short substrings deleted or replaced by a fragment."""
    rng = Random(count)
    for text in rng.choices([text for text in texts if text], k=count):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.choice([0, 0, 1, 3]) :]
            )
        yield text


def make_random_strings(fragments, count, max_fragments):
    rng = Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_nric_is_validated_without_normalisation(spark):
    valid = ["S0000001A", "G0000000Z", "T1234567B\n", "F٠١٢٣٤٥٦C"]
    invalid = [
        "M0000001A",
        "s0000001a",
        "S000001A",
        " S0000001A",
        "S0000001A\r",
        "S0000001A\n\n",
        "S000000²A",
        "",
        None,
    ]
    assert evaluate(spark, nric_is_valid, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_birth_date_must_be_calendar_date_in_day_first_format(spark):
    valid = [
        "01-02-1980",
        "1-2-1980",
        " 1-02-1980",
        "29-02-2000",
        "10-10-1582",
        "01-01-0001",
        "01-01-9999",
    ]
    invalid = [
        "29-02-1900",
        "31-02-1980",
        "01-02-80",
        "01-02-0000",
        "01-02-19800",
        "1980-02-01",
        "01-02-1980 ",
    ]
    invalid += [" 01-02-1980", "1- 2-1980", "01-02-1980\n", "٠١-02-1980", "", None]
    assert evaluate(spark, birth_is_valid, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_parses_three_supported_date_formats(spark):
    date_strings = ["01-02-1980", " 1/2/1980  ", "1980-2-01", "1980/02/01", "1-2/1980"]
    assert (
        evaluate(spark, readable_date, date_strings)
        == [date(1980, 2, 1)] * 3 + [None] * 2
    )


def test_fuzzed_dates_match_reference_parser(spark):
    texts = list(mutate_texts(EDGE_CASE_DATES, "0123 -/+T", 4000))
    assert evaluate(spark, readable_date, texts) == [
        formats.try_parse_date(text) for text in texts
    ]
    assert evaluate(spark, birth_is_valid, texts) == [
        formats.is_valid_birth_date(text) for text in texts
    ]


def test_sql_literal_round_trips_arbitrary_text(spark):
    texts = [
        *NAMES,
        *make_random_strings(
            [
                "'",
                "\\",
                "$",
                "{",
                "}",
                "${spark.master}",
                "%",
                "_",
                "u",
                "0041",
                "--",
                '"',
                "`",
            ],
            300,
            6,
        ),
    ]
    assert (
        spark.range(1).selectExpr(f"array({', '.join(map(literal, texts))})").first()[0]
        == texts
    )


@pytest.fixture(scope="module")
def damaged_bodies():
    fragments = [
        *'{}[]",:\\ \n0_-.e',
        "null",
        '\\"',
        '"type":',
        ',"status":"x"',
        ',"x":"y"',
        ',{"sentinel":true}]}',
    ]
    return list(
        mutate_texts(
            [*EDGE_CASE_BODIES, *[make_response_body()] * 60], fragments, 20_000
        )
    )


def test_fuzzed_responses_match_strict_reference_parser(spark, damaged_bodies):
    bodies_df = make_texts_df(spark, damaged_bodies, "body")
    assert bodies_df.filter(json_answers.matches_fast_path("body")).count() > 500
    for row in parse_responses(bodies_df).collect():
        assert (row.outcome, tuple(row.licences or ())) == formats.read_body(row.body)[
            :2
        ], row.body


def test_skeleton_preserves_json_paths(spark, damaged_bodies):
    for body, body_skeleton in zip(
        damaged_bodies, evaluate(spark, skeleton, damaged_bodies)
    ):
        assert sorted(typed_paths(body_skeleton)) == sorted(typed_paths(body)), body


def test_only_well_formed_non_empty_objects_have_paths(damaged_bodies):
    def is_non_empty_object(body):
        try:
            return isinstance(
                root := json.loads(body or "", parse_constant=int), dict
            ) and bool(root)
        except ValueError:
            return False

    fragments = ["{", "}", "[", "]", ",", ":", '"a"', '"a":', "1", " ", "null"]
    for body in [
        *damaged_bodies,
        *(f'{{"a":{value}}}' for value in make_random_strings(fragments, 20_000, 7)),
    ]:
        assert any(typed_paths(body)) == is_non_empty_object(body), body


def test_schema_drift_reports_all_paths_of_deeply_nested_response(spark, tmp_path):
    depth = 12_000
    body = '{"shallow":true,"a":' + "[" * depth + "]" * depth + "}"
    drift_df = payload_schema_drift(
        spark, write_tables(tmp_path, registry_responses=[response(body=body)])
    )
    summary_df = drift_df.selectExpr(
        "count(*)", "max(length(member_path))", "count_if(member_path = 'shallow')"
    )
    assert tuple(summary_df.first()) == (depth + 1, 2 * depth - 1, 1)


def test_large_and_deeply_nested_responses_do_not_fail_job(spark):
    licence = '{"type":"x","status":"Valid","expiryDate":""}'
    large_body = (
        '{"status":{"statusCode":1},"vlInfos":[' + ",".join([licence] * 50_000) + "]}"
    )
    bodies = [
        large_body,
        large_body + " ",
        make_response_body(expiry='"' * 500_000),
        '{"a":' * 50_000 + "}",
    ]
    parsed_df = parse_responses(make_texts_df(spark, bodies, "body")).selectExpr(
        "outcome", "array_size(licences)", skeleton("body")
    )
    assert [row[:2] for row in parsed_df.collect()] == [
        ("ok", 50_000),
        ("ok", 50_000),
        ("ok", 1),
        ("error", None),
    ]


def test_response_exceeding_spark_nesting_limit_has_error_outcome(spark):
    bodies = [
        make_response_body()[:-1] + ',"a":' + "[" * depth + "]" * depth + "}"
        for depth in (600, 1200)
    ]
    assert [
        row.outcome
        for row in parse_responses(make_texts_df(spark, bodies, "body")).collect()
    ] == ["ok", "error"]


def test_fuzzed_csv_matches_reference_parser(spark):
    texts = make_random_strings(
        [
            "a",
            "b",
            " ",
            ",",
            ",",
            '"',
            '""',
            "\n",
            "\n",
            "\r",
            "\r\n",
            "\\",
            "\N{BYTE ORDER MARK}",
        ],
        20_000,
        12,
    )
    for row in parse_csv_files(make_texts_df(spark, texts), "text").collect():
        actual = None
        if row.problem is None:
            padded = [
                [*record, *[None] * (len(row.header) - len(record))]
                for record in row.records
            ]
            actual = row.header, [
                [value or None for value in record] for record in padded
            ]
        assert actual == formats.read_csv(texts[row.row_id]), repr(texts[row.row_id])


def test_large_csv_files_are_parsed_without_truncation(spark):
    texts = [
        "a\n" + "1\n" * 300_000,
        'a\n"' + '""\n' * 300_000 + '"',
        ",".join(['"a"'] * 100_000),
        'a\n"' + "x\n" * 300_000,
    ]
    parsed_df = parse_csv_files(make_texts_df(spark, texts), "text").selectExpr(
        "size(header)", "size(records)", "problem"
    )
    assert parsed_df.collect() == [
        (1, 300_000, None),
        (1, 1, None),
        (100_000, 0, None),
        (1, 0, "ends inside quotes"),
    ]


def test_csv_storage_round_trips_arbitrary_text(spark, tmp_path):
    texts = [
        *NAMES,
        *make_random_strings(
            ["a", " ", ",", '"', "\\", "\n", "\r", "\t", "\0", "#", "🚕", "NA"], 5000, 5
        ),
    ]
    df = make_texts_df(spark, texts).selectExpr("text AS first", "*", "text AS last")
    encrypted_csv = EncryptedCsv(spark, tmp_path, "sealed", FernetKey.generate())
    plain_csv = PlainCsv(spark, tmp_path, "plain")
    encrypted_csv.write(df, len(texts))
    assert_same_rows(
        encrypted_csv.read(df.schema, keep_null_marks=True), collect_rows(df)
    )
    plain_csv.write(df)
    expected_with_nulls = [
        {
            name: None if value in formats.NULL_MARKERS else value
            for name, value in row.items()
        }
        for row in collect_rows(df)
    ]
    assert_same_rows(plain_csv.read(df.schema), expected_with_nulls)
    assert_same_rows(encrypted_csv.read(df.schema), expected_with_nulls)


def test_csv_scan_maps_columns_by_header_and_quarantines_invalid_files(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    files = {
        "a.csv": b"nric,car_type\nS1,3001.0\nNA,\n",
        "depot+1/b%20.csv": b"\xef\xbb\xbfcar_type,extra,nric\r\n 7 ,x,N.A.\r\n",
        "fraction.csv": b"car_type\n3001\n3001.5\n",
        "latin.csv": b"driver_name\nZo\xeb\n",
        "depot+1/empty é.csv": b"",
        "notes.txt": b"nric\nS2\n",
    }
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    records_df = csv_scan_typed(
        spark, "unused", csv_folder=str(landing_dir), folder=tmp_path
    )
    assert sorted(
        records_df.select("file_id", "record_no", "nric", "car_type").collect()
    ) == [
        ("a.csv", 1, "S1", 3001),
        ("a.csv", 2, None, None),
        ("depot+1/b%20.csv", 1, "N.A.", 7),
    ]
    assert {
        row["file_id"]: row["problem"] for row in read_rows(tmp_path / "quarantine")
    } == {
        "fraction.csv": "car_type is not an integer",
        "latin.csv": "not UTF-8",
        "depot+1/empty é.csv": "no header",
    }


def test_snapshot_scan_loads_latest_file_per_channel(spark, tmp_path):
    for name, mtime in {
        "north/b.csv": 100,
        "north/june/a.csv": 200,
        "south/c.csv": 50,
    }.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(f"driver_id\n{mtime}\n")
        os.utime(tmp_path / name, (mtime, mtime))
    latest_df = latest_snapshot_scan(spark, "unused", csv_folder=str(tmp_path))
    assert dict(latest_df.select("channel", "driver_id").collect()) == {
        "north": "200",
        "south": "50",
    }


def test_html_cell_and_row_end_tags_are_optional():
    page = '<div id="license-results"><table><tr><th>Status<th>VL Type<tr><td>Valid<td>A &amp; B<tr><td><td> C&nbsp; D'
    assert read_page(page) == (
        "ok",
        [("A & B", "Valid", None), ("C D", None, None)],
        ["expiry"],
        None,
    )


def test_loading_outcome_requires_direct_text_child_of_container():
    outcomes = {
        "<input><b>wait</b>Loading...<br>": "loading",
        "<ul><li>one<li>two</ul>Loading...": "loading",
        "<span>Loading...</span>": "no_table",
        "<script>Loading...</script>": "no_table",
        "Loading... ": "no_table",
    }
    assert {
        content: read_page(f"<div id=license-results>{content}</div>").outcome
        for content in outcomes
    } == outcomes


@settings(deadline=None, database=None, max_examples=500)
@given(
    page=st.sampled_from([page for page in EDGE_CASE_PAGES if page]),
    at=st.integers(0, 400),
    junk=st.text("<>/!-='\"&#;tdr 9"),
)
def test_read_page_does_not_raise_on_malformed_html(page, at, junk):
    for malformed_page in (
        page[:at],
        page[:at] + junk + page[at:],
        page[:at] + "&#" + "9" * 5000 + page[at:],
    ):
        assert read_page(malformed_page).outcome in (
            "no_container",
            "loading",
            "no_record",
            "no_table",
            "ok",
        )
