"""Parse the registry's JSON responses.

A response's ``outcome`` is the first of these that applies:

``error``
    The body is not exactly one JSON object, or its ``status`` is present but not an object.
``no_record``
    The status code is zero: the registry has no record of the person.
``no_licences``
    The licence list is absent or empty.
``bad_list``
    The licence list is not a list of objects.
``ok``
    The response lists licences.

JSON keys are case-sensitive. If a key is duplicated, its last value is used.
"""

from pyspark.sql import DataFrame

from roadworthy.functions import json_answers
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import names
from roadworthy.operators.frames import (
    with_exprs,
    with_exprs_once,
    latest,
    get_latest_for_keys,
)

RESPONSE_ORDER = ("fetched_at", "response_id")
IS_FAILED = "outcome IN ('error', 'bad_list')"

_PARSE_STEPS = {
    "_routine": json_answers.matches_fast_path("body"),
    "_envelope": f"IF(_routine, NULL, {json_answers.parse_envelope('body')})",
    "_items": json_answers.parse_licence_list("_envelope"),
}
_OUTCOME_EXPR = f"IF(_routine, 'ok', {json_answers.classify_outcome('body', '_envelope', '_items')})"
_LICENCES_EXPR = f"IF(_routine, {json_answers.extract_fast_path_licences('body')}, {json_answers.extract_parsed_licences('_items')})"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the ``outcome`` of each row's ``body``. Malformed bodies never fail the job."""
    return with_exprs_once(_read(responses), outcome=_OUTCOME_EXPR).drop(*_PARSE_STEPS)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and, where it is ``ok``, ``licences``. Missing or non-string fields are null."""
    parsed = with_exprs_once(
        _read(responses), outcome=_OUTCOME_EXPR, _licences=_LICENCES_EXPR
    )
    return parsed.selectExpr(
        f"* EXCEPT (_licences, {names(_PARSE_STEPS)})",
        "IF(outcome = 'ok', _licences, NULL) AS licences",
    )


def get_latest_responses(
    responses: DataFrame, identities: DataFrame | None = None
) -> DataFrame:
    """Return the latest unparsed response for each identity, optionally restricted to ``identities``."""
    identified = responses.filter(HAS_IDENTITY).select(
        *IDENTITY_COLUMNS, *RESPONSE_ORDER, "body"
    )
    return get_latest_for_keys(identified, identities, IDENTITY_COLUMNS, RESPONSE_ORDER)


def get_latest_answers(
    responses: DataFrame, identities: DataFrame | None = None
) -> DataFrame:
    """Parse the latest response for each identity. Superseded bodies are never parsed."""
    return parse_responses(get_latest_responses(responses, identities)).drop("body")


def get_latest_and_last_good(responses: DataFrame) -> DataFrame:
    """Return each identity's latest response and, if it failed, the last successful one, labelled by ``kept_as``."""
    flagged = with_exprs(
        classify_responses(responses.filter(HAS_IDENTITY)), _failed=IS_FAILED
    ).drop("outcome")
    # Reduce first, so the window processes at most two rows per identity.
    candidates = latest(flagged, [*IDENTITY_COLUMNS, "_failed"], RESPONSE_ORDER)
    is_latest = f"lead(false, 1, true) OVER (PARTITION BY {names(IDENTITY_COLUMNS)} ORDER BY {names(RESPONSE_ORDER)})"
    labelled = with_exprs(candidates, kept_as=f"IF({is_latest}, 'latest', 'last_good')")
    return labelled.filter("kept_as = 'latest' OR NOT _failed").drop("_failed")


def flatten_licences(answers: DataFrame) -> DataFrame:
    """Explode ``licences`` to one row per licence, with its 1-based position as ``licence_no``."""
    exploded = answers.selectExpr(
        "* EXCEPT (licences)", "posexplode(licences) AS (_place, _licence)"
    )
    return exploded.selectExpr(
        "* EXCEPT (_place, _licence)", "_place + 1 AS licence_no", "_licence.*"
    )


def _read(responses: DataFrame) -> DataFrame:
    return responses.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _PARSE_STEPS.items())
    )
