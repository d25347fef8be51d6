"""Find the exact values at given ranks of an integer column, without sorting or shuffling the column.

Each pass builds a histogram to locate the bin containing each requested rank, and the next pass subdivides only those
bins. By default each task reduces its rows to at most ``DEFAULT_BIN_COUNT`` counts, and only the totals are collected.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from roadworthy.operators.frames import aggregate

# Enough bins to resolve 40 ranks in one pass for a billion consecutive ids, and in at most seven for any 64-bit ids.
DEFAULT_BIN_COUNT = 1 << 15


class _Bin(NamedTuple):
    """A histogram bin of ``count`` values from ``low`` to ``high``. ``first`` is the rank of its smallest value."""

    first: int
    count: int
    low: int
    high: int

    def value_at(self, rank: int, distinct: bool) -> int | None:
        """Return the value at ``rank``, or None if the bin's bounds do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        if rank == self.first + self.count - 1:
            return self.high
        return (
            self.low + rank - self.first
            if distinct and self.high - self.low + 1 == self.count
            else None
        )


def find_values_at_ranks(
    df: DataFrame,
    column: str,
    get_ranks: Callable[[int], Iterable[int]],
    *,
    distinct: bool = False,
    bins: int = DEFAULT_BIN_COUNT,
) -> tuple[list[int], int]:
    """Return the values at the 0-based ranks given by ``get_ranks(count)``, and the ``count`` of non-null values.

    Nulls are ignored. If the values are known to be ``distinct``, a bin without gaps needs no further pass.
    """
    values = df.selectExpr(f"CAST({column} AS bigint) AS value")
    root_bin = _Bin(
        0, *values.selectExpr("count(value)", "min(value)", "max(value)").first()
    )
    bins_by_rank = dict.fromkeys(get_ranks(root_bin.count), root_bin)
    if not all(0 <= rank < root_bin.count for rank in bins_by_rank):
        raise ValueError(f"Ranks must be below {root_bin.count}")
    while unresolved := {
        rank: rank_bin
        for rank, rank_bin in bins_by_rank.items()
        if rank_bin.value_at(rank, distinct) is None
    }:
        bins_by_rank |= _refine_bins(values, unresolved, bins)
    return [
        rank_bin.value_at(rank, distinct) for rank, rank_bin in bins_by_rank.items()
    ], root_bin.count


def _refine_bins(
    values: DataFrame, bins_by_rank: dict[int, _Bin], bins: int
) -> dict[int, _Bin]:
    parent_bins = sorted(set(bins_by_rank.values()))
    bits_per_parent = max((bins // len(parent_bins)).bit_length() - 1, 2)
    shift = max(
        max((parent.high - parent.low).bit_length() for parent in parent_bins)
        - bits_per_parent,
        0,
    )
    in_range = values.filter(
        _balanced_or(
            [
                f"value BETWEEN {parent.low}L AND {parent.high}L"
                for parent in parent_bins
            ]
        )
    )
    binned = in_range.selectExpr("value", f"shiftright(value, {shift}) AS bin")
    histogram = (
        aggregate(
            binned, ["bin"], count="count(*)", low="min(value)", high="max(value)"
        )
        .toArrow()
        .sort_by("bin")
    )
    counts, lows, highs = (
        histogram[name].to_numpy() for name in ("count", "low", "high")
    )
    preceding_counts = np.cumsum(counts) - counts

    refined_bins = {}
    for rank, parent in bins_by_rank.items():
        rank_offset = parent.first - preceding_counts[np.searchsorted(lows, parent.low)]
        index = np.searchsorted(preceding_counts, rank - rank_offset, "right") - 1
        refined_bins[rank] = _Bin(
            int(preceding_counts[index] + rank_offset),
            int(counts[index]),
            int(lows[index]),
            int(highs[index]),
        )
    return refined_bins


def _balanced_or(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree, which supports predicate pushdown and keeps the depth logarithmic."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or(conditions[:mid])} OR {_balanced_or(conditions[mid:])})"
        if mid
        else conditions[0]
    )
