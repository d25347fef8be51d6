"""Extract the standing (best status) of each licence type in a response, and detect changes between responses."""

from pyspark.sql import DataFrame

from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import string_array
from roadworthy.operators.responses import RESPONSE_ORDER, parse_responses
from roadworthy.operators.verdict import first_ranked_status
from roadworthy.policy import RANKED_STATUSES, VALID

ABSENT = "Absent"


def get_distinct_standings(responses: DataFrame) -> DataFrame:
    """Return one row per distinct ``ok`` response, with ``standings`` mapping each licence type to its best status."""
    return extract_standings(responses).dropDuplicates(["response_id"])


def extract_standings(responses: DataFrame) -> DataFrame:
    """Like ``get_distinct_standings``, but keeps duplicate responses and so avoids a shuffle."""
    statuses = (
        "filter(licences, licence -> licence.licence_type = listed).licence_status"
    )
    best_status = first_ranked_status(statuses, string_array([VALID, *RANKED_STATUSES]))
    entries = f"transform(array_distinct(array_compact(licences.licence_type)), listed -> struct(listed, {best_status}))"
    ok_responses = parse_responses(responses.filter(HAS_IDENTITY)).filter(
        "outcome = 'ok'"
    )
    return ok_responses.selectExpr(
        *IDENTITY_COLUMNS, *RESPONSE_ORDER, f"map_from_entries({entries}) AS standings"
    )


def detect_standing_changes(observations: DataFrame) -> DataFrame:
    """Return one row per licence type whose standing differs between ``previous_standings`` and ``standings``.

    The two maps are replaced with ``licence_type``, ``previous_standing`` and ``standing``.
    """
    comparisons = f"""map_values(map_zip_with(coalesce(previous_standings, map()), standings, (listed, was, now) -> struct(
        listed AS licence_type,
        coalesce(was, '{ABSENT}') AS previous_standing,
        coalesce(now, '{ABSENT}') AS standing)))"""
    changes = (
        f"filter({comparisons}, change -> change.previous_standing <> change.standing)"
    )
    return observations.selectExpr(
        "* EXCEPT (standings, previous_standings)", f"inline({changes})"
    )
