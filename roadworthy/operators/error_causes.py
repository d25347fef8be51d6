"""Classifies why a roster row could not be checked, and counts each error cause as the results are written."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from roadworthy.functions import json_answers
from roadworthy.functions.identity import nric_is_valid
from roadworthy.operators.frames import with_exprs
from roadworthy.operators.responses import get_latest_responses, parse_responses
from roadworthy.policy import Remark

# The first two indicate invalid roster data; the last six cover the rows with the remark "Error".
ERROR_CAUSES = (
    "invalid_nric",
    "invalid_birth",
    "none",
    "no_response",
    "no_body",
    "not_json",
    "not_object",
    "bad_status",
    "bad_list",
)

# SQL expression for rows that were checked against the output of ``diagnose_latest_answers``.
ERROR_CAUSE_EXPR = f"""CASE
    WHEN NOT identity_valid THEN IF({nric_is_valid("nric")}, 'invalid_birth', 'invalid_nric')
    WHEN remarks IS DISTINCT FROM '{Remark.ERROR}' THEN 'none'
    WHEN outcome IS NULL THEN 'no_response'
    ELSE coalesce(fault, 'bad_list') END"""


def diagnose_latest_answers(responses: DataFrame) -> DataFrame:
    """Like ``get_latest_answers``, but add a ``fault`` for ``error`` outcomes. Only those bodies are parsed again."""
    fault_expr = f"""CASE
        WHEN outcome <> 'error' THEN NULL
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN NOT {json_answers.is_single_json_value("body")} THEN 'not_json'
        WHEN NOT {json_answers.is_json_object("body")} THEN 'not_object'
        ELSE 'bad_status' END"""
    return with_exprs(
        parse_responses(get_latest_responses(responses)), fault=fault_expr
    ).drop("body")


class ErrorCauseCounter:
    """Counts rows by ``_cause`` during a write, using an ``Observation`` to avoid an extra scan."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the observation and drop the ``_cause`` column.

        Call this after the write's last shuffle. Only in the final stage does Spark count a retried task exactly once.
        """
        metric_expr = "struct(count_if(_cause = '{0}'), min(IF(_cause = '{0}', row_id, NULL))) AS {0}".format
        return df.observe(
            self._observation, *(F.expr(metric_expr(cause)) for cause in ERROR_CAUSES)
        ).drop("_cause")

    def counts(self, row_count: int) -> list[dict]:
        """Return each ``cause`` with its ``roster_rows`` and ``first_row_id``. Call this after the write.

        Raises ``RuntimeError`` if the counts do not sum to ``row_count``.
        """
        metrics = self._observation.get
        counts = [
            {
                "cause": cause,
                "roster_rows": metrics[cause][0],
                "first_row_id": metrics[cause][1],
            }
            for cause in ERROR_CAUSES
        ]
        if (rows_written := sum(count["roster_rows"] for count in counts)) != row_count:
            raise RuntimeError(
                f"{rows_written} rows were written for a roster of {row_count}; it changed during the check"
            )
        return counts
