"""Skew-resistant window functions over each key's time-ordered events.

A window partitioned by key sorts all of a key's rows in one task, and a monitoring or placeholder identity can
account for a third of a log. Each key's events are therefore split into short time slices. One window runs within
each slice. A second propagates values between slices using only their first and last rows, whose count is bounded
by the time span. The results are identical to those of a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Protocol

from pyspark.sql import DataFrame

from roadworthy.functions.dates import SECONDS_PER_DAY, time_bucket
from roadworthy.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    names,
)
from roadworthy.operators.frames import with_exprs, get_shuffle_partitions

_MIN_SLICE_SECONDS = 300


class WindowMeasure(Protocol):
    """A window function evaluated in three stages. ``_first`` and ``_last`` flag each slice's boundary rows."""

    def within_slice(self, window: str) -> str:
        """Return SQL for the partial result within the row's own slice."""

    def across_slices(self, partial_col: str, window: str) -> str:
        """Return SQL for the value carried over from other slices, computed over boundary rows."""

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        """Return SQL for the final result. ``window`` is the per-slice window."""


@dataclass(frozen=True)
class Lag:
    """The value in the key's previous row."""

    value: str

    def within_slice(self, window: str) -> str:
        return f"lag({self.value}) OVER ({window})"

    def across_slices(self, partial_col: str, window: str) -> str:
        return self.within_slice(window)

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        return f"IF(_first, {carry_col}, {partial_col})"


@dataclass(frozen=True)
class Lead:
    """The value in the key's next row."""

    value: str

    def within_slice(self, window: str) -> str:
        return f"lead({self.value}) OVER ({window})"

    def across_slices(self, partial_col: str, window: str) -> str:
        return self.within_slice(window)

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        return f"IF(_last, {carry_col}, {partial_col})"


@dataclass(frozen=True)
class NextNonNull:
    """The first non-null value in the key's subsequent rows."""

    value: str

    def within_slice(self, window: str) -> str:
        return f"lead({self.value}) IGNORE NULLS OVER ({window})"

    def across_slices(self, partial_col: str, window: str) -> str:
        return f"lead(IF(_first, coalesce({self.value}, {partial_col}), NULL)) IGNORE NULLS OVER ({window})"

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        return f"coalesce({partial_col}, first_value({carry_col}) OVER ({window} {CUMULATIVE_FRAME}))"


@dataclass(frozen=True)
class RunningCount:
    """The running count of the key's rows that match ``condition``, including the current row."""

    condition: str = "true"

    def within_slice(self, window: str) -> str:
        return f"count_if({self.condition}) OVER ({window} {CUMULATIVE_FRAME})"

    def across_slices(self, partial_col: str, window: str) -> str:
        return f"coalesce(sum(IF(_last, {partial_col}, 0)) OVER ({window} {PRECEDING_ROWS_FRAME}), 0)"

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        return f"{partial_col} + first_value({carry_col}) OVER ({window} {CUMULATIVE_FRAME})"


@dataclass(frozen=True)
class TotalCount:
    """The total row count for the key."""

    def within_slice(self, window: str) -> str:
        return f"count(*) OVER ({window} {CUMULATIVE_FRAME})"

    def across_slices(self, partial_col: str, window: str) -> str:
        return (
            f"sum(IF(_last, {partial_col}, 0)) OVER ({window} {FULL_PARTITION_FRAME})"
        )

    def combined(self, partial_col: str, carry_col: str, window: str) -> str:
        return f"first_value({carry_col}) OVER ({window} {CUMULATIVE_FRAME})"


def with_window_measures(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    slice_seconds: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure.

    ``order`` must start with a timestamp column (nulls sort first) and must order each key's rows without ties.
    By default each day has one slice per shuffle partition, so a key is spread across tasks even if all its events
    fall on one day. This is capped at 288 slices, so one task gets at most 576 boundary rows per key per day.
    """
    slice_seconds = slice_seconds or max(
        ceil(SECONDS_PER_DAY / get_shuffle_partitions(events)), _MIN_SLICE_SECONDS
    )
    slice_window = f"PARTITION BY {names([*keys, '_slice'])} ORDER BY {names(order)}"
    boundary_window = (
        f"PARTITION BY {names([*keys, '_inner_slice'])} ORDER BY {names(order)}"
    )
    carry_cols = {name: f"_carried_{name}" for name in measures}

    sliced = with_exprs(
        events, _slice=f"coalesce({time_bucket(order[0], slice_seconds)}, {-(2**63)})"
    )
    with_partials = with_exprs(
        sliced,
        _first=f"lag(false, 1, true) OVER ({slice_window})",
        _last=f"lead(false, 1, true) OVER ({slice_window})",
        **{
            name: measure.within_slice(slice_window)
            for name, measure in measures.items()
        },
    )
    with_carry = with_exprs(
        with_exprs(with_partials, _inner_slice="IF(_first OR _last, NULL, _slice)"),
        **{
            carry_cols[name]: measure.across_slices(name, boundary_window)
            for name, measure in measures.items()
        },
    )
    result = with_exprs(
        with_carry,
        **{
            name: measure.combined(name, carry_cols[name], slice_window)
            for name, measure in measures.items()
        },
    )
    return result.drop(
        "_slice", "_inner_slice", "_first", "_last", *carry_cols.values()
    )
