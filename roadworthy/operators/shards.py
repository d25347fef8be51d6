"""Number a roster's rows in file order and split them into contiguous shards, without a single-partition sort."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import accumulate
from math import inf
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.sql import (
    FULL_PARTITION_FRAME,
    PRECEDING_ROWS_FRAME,
    literal_list,
)
from roadworthy.operators.frames import aggregate, with_exprs, get_shuffle_partitions
from roadworthy.operators.selection import find_values_at_ranks

SHARD_COUNT = 40


def shard_size(row_count: int, shard_count: int) -> int:
    """Return the rows per shard. One is added even if the division is exact, so 40 rows fill only 20 of 40 shards."""
    if shard_count < 1:
        raise ValueError("There must be at least one shard")
    return row_count // shard_count + 1


def assign_row_positions(df: DataFrame) -> tuple[DataFrame, int]:
    """Add a 0-based ``row_position`` ordered by the unique ``row_id``, and also return the row count.

    Approximate quantiles split the ids into ranges of similar size, regardless of gaps. Each range is numbered
    independently and offset by the exact row count of the preceding ranges.
    """
    bucketed, range_count = _assign_id_ranges(df)
    range_sizes = dict(bucketed.groupBy("_range").count().collect())
    *offsets, row_count = accumulate(
        (range_sizes.get(index, 0) for index in range(range_count)), initial=0
    )
    offset_expr = f"CAST(array({literal_list(offsets)})[CAST(_range AS int)] AS bigint)"
    position_expr = (
        f"{offset_expr} + row_number() OVER (PARTITION BY _range ORDER BY row_id) - 1"
    )
    return with_exprs(bucketed, row_position=position_expr).drop("_range"), row_count


def with_shards(df: DataFrame, shard_count: int = SHARD_COUNT) -> DataFrame:
    """Add ``row_position`` and ``shard``."""
    numbered, row_count = assign_row_positions(df)
    return with_exprs(
        numbered,
        shard=f"CAST(row_position DIV {shard_size(row_count, shard_count)} AS int)",
    )


def with_shards_per_roster(
    df: DataFrame, roster_col: str, shard_count: int = SHARD_COUNT
) -> DataFrame:
    """Add ``shard``, computed independently for each roster identified by ``roster_col``."""
    bucketed, _ = _assign_id_ranges(df)
    sum_sizes_over = (
        f"sum(size) OVER (PARTITION BY {roster_col} ORDER BY _range {{}})".format
    )
    offsets = with_exprs(
        aggregate(bucketed, [roster_col, "_range"], size="count(*)"),
        _start=f"coalesce({sum_sizes_over(PRECEDING_ROWS_FRAME)}, 0)",
        _shard_size=f"{sum_sizes_over(FULL_PARTITION_FRAME)} DIV {shard_count} + 1",
    )
    position_expr = f"_start + row_number() OVER (PARTITION BY {roster_col}, _range ORDER BY row_id) - 1"
    with_offsets = bucketed.join(offsets.drop("size"), [roster_col, "_range"])
    return with_exprs(
        with_offsets, shard=f"CAST(({position_expr}) DIV _shard_size AS int)"
    ).drop("_range", "_start", "_shard_size")


@dataclass(frozen=True)
class ShardPlan:
    """Shard boundaries, used to derive a row's shard from its ``row_id`` alone without a shuffle."""

    shard_count: int
    row_count: int
    first_row_ids: tuple[int, ...]
    content_hash: int = 0

    @classmethod
    def of_numbered(cls, row_count: int, shard_count: int = SHARD_COUNT) -> Self:
        """Build the plan for rows with consecutive ids starting at 1."""
        return cls(
            shard_count,
            row_count,
            tuple(range(1, row_count + 1, shard_size(row_count, shard_count))),
        )

    def tied_to(self, roster: DataFrame) -> Self:
        """Return a copy with an order-independent hash of the roster's rows, so any edit yields a different plan."""
        row_hash = F.xxhash64(F.to_json(F.struct("*")))
        return replace(
            self, content_hash=roster.agg(F.bit_xor(row_hash)).first()[0] or 0
        )

    @property
    def shard_size(self) -> int:
        return shard_size(self.row_count, self.shard_count)

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``shard``."""
        when_clauses = [
            f"WHEN row_id < {upper_bound} THEN {shard}"
            for shard, upper_bound in enumerate(self.first_row_ids[1:])
        ]
        return with_exprs(
            df,
            shard=f"CASE {' '.join(when_clauses)} WHEN row_id IS NOT NULL THEN {len(when_clauses)} END",
        )

    def select(self, df: DataFrame, shards: Iterable[int]) -> DataFrame:
        """Filter to the given shards using id ranges that push down to the scan. Shards past the end are empty."""
        return df.filter(" OR ".join(["false", *map(self._id_range, shards)]))

    def _id_range(self, shard: int) -> str:
        if shard < 0:
            raise ValueError("Shards are numbered from 0")
        bounds = zip((">=", "<"), self.first_row_ids[shard : shard + 2])
        return (
            " AND ".join(f"row_id {comparison} {bound}" for comparison, bound in bounds)
            or "false"
        )


def plan_shards(roster: DataFrame, shard_count: int = SHARD_COUNT) -> ShardPlan:
    """Compute shard boundaries from the ``row_id`` column alone, using histograms instead of a sort."""
    first_row_ids, row_count = find_values_at_ranks(
        roster,
        "row_id",
        lambda total: range(0, total, shard_size(total, shard_count)),
        distinct=True,
    )
    return ShardPlan(shard_count, row_count, tuple(first_row_ids))


def _assign_id_ranges(df: DataFrame) -> tuple[DataFrame, int]:
    """Add ``_range``, an ascending ``row_id`` quantile bucket, and also return the number of ranges."""
    range_count = max(2, get_shuffle_partitions(df))
    quantiles = df.approxQuantile(
        "row_id",
        [index / range_count for index in range(1, range_count)],
        0.1 / range_count,
    )
    splits = [-inf, *sorted(set(quantiles or [0.0])), inf]
    return (
        Bucketizer(splits=splits, inputCol="row_id", outputCol="_range").transform(df),
        len(splits) - 1,
    )
