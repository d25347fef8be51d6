"""Parse pages saved from the registry's web portal into the same schema as its JSON responses.

A page's ``outcome`` is ``no_container`` (not a results page), ``loading``, ``no_record``, ``no_table`` or ``ok``.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.functions import markup
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.operators.frames import with_exprs, with_udf_column, get_latest_for_keys
from roadworthy.operators.responses import flatten_licences

PAGE_ORDER = ("fetched_at", "capture_id")

_ANSWER_TYPE = pa.struct(
    {
        "outcome": pa.string(),
        "licences": pa.list_(
            pa.struct(dict.fromkeys(markup.COLUMN_HEADERS, pa.string()))
        ),
        "absent_fields": pa.list_(pa.string()),
        "spanned_fields": pa.list_(pa.int32()),
    }
)


def parse_pages(pages: DataFrame, *, spans: bool = False) -> DataFrame:
    """Replace ``html`` with ``outcome``, ``licences`` and ``absent_fields``. Malformed pages never fail the job.

    With ``spans``, cells are expanded across their rowspan and colspan, and ``spanned_fields`` has a count per licence.
    """
    with_answer = with_udf_column(
        pages, "_answer", partial(markup.read_page, spans=spans), "html", _ANSWER_TYPE
    )
    parsed = with_answer.selectExpr("* EXCEPT (html, _answer)", "_answer.*")
    return parsed if spans else parsed.drop("spanned_fields")


def get_latest_page_answers(
    pages: DataFrame, identities: DataFrame | None = None, *, spans: bool = False
) -> DataFrame:
    """Parse only the latest page for each identity, optionally restricted to ``identities``."""
    return parse_pages(
        get_latest_for_keys(
            pages.filter(HAS_IDENTITY), identities, IDENTITY_COLUMNS, PAGE_ORDER
        ),
        spans=spans,
    )


def extract_spanned_licences(pages: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per licence, parsed with spans expanded, with its ``licence_no`` and ``spanned_fields`` count.

    Pages are deduplicated on ``key_cols`` after parsing, so the HTML is never shuffled.
    """
    answers = parse_pages(pages.select(*key_cols, "html"), spans=True).filter(
        "outcome = 'ok'"
    )
    licences = flatten_licences(
        answers.select(*key_cols, "licences", "spanned_fields").dropDuplicates(
            list(key_cols)
        )
    )
    return with_exprs(licences, spanned_fields="element_at(spanned_fields, licence_no)")
