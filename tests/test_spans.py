"""Tests that rowspan and colspan cells fill every position they cover without misaligning other cells."""

from html import escape

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from roadworthy.functions.markup import read_page
from roadworthy.operators.pages import extract_spanned_licences
from roadworthy.plans.checks import compliance_check_html
from tests.support.examples import EXPIRY, account, response
from tests.support.formats import expand_table_spans
from tests.support.rules import TDVL
from tests.support.tables import write_tables

HEADINGS = ["VL Type", "Status", "Expiry Date"]
HEADER = [(heading, 1, 1) for heading in HEADINGS]
SPANS = st.sampled_from([1, 1, 1, 2, 3])
CELLS = st.tuples(st.sampled_from([*HEADINGS, "", "a", "b<"]), SPANS, SPANS)


def make_results_page(*rows):
    format_cell = "<td rowspan='{1}' COLSPAN={2}>{0}".format
    body = "".join(
        "<tr>" + "".join(format_cell(escape(text), *spans) for text, *spans in row)
        for row in rows
    )
    return f"<div id='license-results'><table>{body}</table></div>"


@settings(max_examples=500)
@given(st.lists(st.lists(CELLS, max_size=5), min_size=1, max_size=5))
def test_span_expansion_matches_reference_grid(table):
    assume((grid := expand_table_spans(table)) is not None)
    column_by_heading = {
        grid[row, column][0]: column
        for row, column in sorted(grid, reverse=True)
        if row == 0
    }
    row_count = max([len(table), *(row + 1 for row, _ in grid)])
    expected_rows = [
        [grid.get((row, column_by_heading.get(name)), ("", False)) for name in HEADINGS]
        for row in range(1, row_count)
    ]
    parsed = read_page(make_results_page(*table), spans=True)
    assert parsed.licences == [
        tuple(text or None for text, _ in row) for row in expected_rows
    ]
    assert parsed.spanned_fields == [
        sum(inherited for _, inherited in row) for row in expected_rows
    ]


@pytest.mark.parametrize(
    "span, rows",
    [("0", 1), ("-2", 1), ("x", 1), ("²", 1), (" +02px", 2), ("9" * 9000, 65534)],
)
def test_malformed_span_values_follow_browser_parsing(span, rows):
    assert (
        read_page(
            make_results_page(HEADER, [("a", span, "9" * 9000)]), spans=True
        ).licences
        == [("a", "a", "a")] * rows
    )


def test_duplicate_pages_do_not_duplicate_licences(spark):
    page = make_results_page(
        HEADER, [("a", 2, 1), ("b", 1, 2)], [("c", 1, 1), ("NA", 1, 1)]
    )
    pages_df = spark.createDataFrame(
        [(1, page), (1, page), (2, None)], "capture_id int, html string"
    )
    licences_df = extract_spanned_licences(pages_df, ["capture_id"])
    assert sorted(
        licences_df.select(
            "licence_no", "licence_type", "expiry", "spanned_fields"
        ).collect()
    ) == [
        (1, "a", "b", 1),
        (2, "a", None, 1),
    ]


@pytest.mark.parametrize("spans, remarks", [(False, "Revoked"), (True, None)])
def test_html_compliance_check_expands_spans_only_when_enabled(
    spark, tmp_path, spans, remarks
):
    page = make_results_page(
        HEADER, [(TDVL, 2, 1), ("Revoked", 1, 2)], [("Valid", 1, 1), (EXPIRY, 1, 1)]
    )
    data_dir = write_tables(
        tmp_path,
        drivers=[account(row_id=1)],
        portal_pages=[response(capture_id=1, html=page)],
    )
    assert (
        compliance_check_html(spark, data_dir, spans=spans, shard_count=1)
        .first()
        .remarks
        == remarks
    )
