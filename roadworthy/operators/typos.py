"""Fuzzy-match strings at Damerau-Levenshtein distance 1, using an equi-join whose cost is linear in string length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadworthy.operators.frames import skew_join, with_exprs_once

# Maximum number of blocks per string. For an identity number, each block is a single character.
_NUM_BLOCKS = 16


def join_on_single_typo(
    query_df: DataFrame,
    candidate_df: DataFrame,
    query_col: str,
    candidate_col: str,
    within: Sequence[str],
) -> DataFrame:
    """Return the distinct pairs of ``query_col`` and ``candidate_col`` values that match on the ``within`` columns
    and differ by exactly one insertion, deletion, substitution or adjacent transposition.

    A single edit changes only one block of the candidate, unless it is a transposition across a block boundary.
    Each candidate is therefore indexed by a hash of the prefix and suffix around each block, plus a hash of the
    whole string. Each query probes the block hashes for its three possible original lengths, plus the hash of the
    whole string with each boundary transposed. The few pairs that share a key are then compared exactly.
    """
    index_keys = f"array_append({_blocking_keys(candidate_col, f'length({candidate_col})')}, xxhash64({candidate_col}))"
    index_df = candidate_df.selectExpr(
        *within, candidate_col, f"explode({index_keys}) AS _key"
    )

    query_length = f"length({query_col})"
    transposed = f"overlay({query_col} PLACING reverse(substr({query_col}, at, 2)) FROM at FOR 2)"
    transposition_keys = f"transform(array_remove({_block_starts(query_length)}, 0), at -> xxhash64({transposed}))"
    lengths = (
        query_length,
        f"({query_length} + 1)",
        f"greatest({query_length} - 1, 0)",
    )
    probe_keys = f"concat({transposition_keys}, {', '.join(_blocking_keys(query_col, length) for length in lengths)})"
    probe_df = query_df.selectExpr(*within, query_col, f"explode({probe_keys}) AS _key")

    # Force a sort-merge join: Spark's size estimates ignore the explode on both sides, so a broadcast is unsafe.
    pairs = skew_join(index_df, probe_df.hint("merge"), [*within, "_key"]).filter(
        f"{query_col} <> {candidate_col}"
    )
    char_matches = f"zip_with(split({query_col}, ''), split({candidate_col}, ''), (one, other) -> one <=> other)"
    with_first_mismatch = with_exprs_once(
        pairs.select(*within, query_col, candidate_col).distinct(),
        _at=f"array_position({char_matches}, false)",
    )

    def suffixes_match(query_offset: int, candidate_offset: int) -> str:
        return f"substr({query_col}, _at + {query_offset}) = substr({candidate_col}, _at + {candidate_offset})"

    is_transposition = f"substr({query_col}, _at, 2) = reverse(substr({candidate_col}, _at, 2)) AND {suffixes_match(2, 2)}"
    return with_first_mismatch.filter(
        " OR ".join(
            [
                suffixes_match(1, 1),
                suffixes_match(1, 0),
                suffixes_match(0, 1),
                is_transposition,
            ]
        )
    ).drop("_at")


def _block_width(length: str) -> str:
    return f"CAST({length} DIV {_NUM_BLOCKS} + 1 AS int)"


def _block_starts(length: str) -> str:
    return f"sequence(0, greatest({length} - 1, 0), {_block_width(length)})"


def _blocking_keys(column: str, length: str) -> str:
    """Build SQL that hashes the prefix and suffix of ``column`` around each block, assuming the given ``length``."""
    suffix = f"right({column}, {length} - at - {_block_width(length)})"
    return f"transform({_block_starts(length)}, at -> xxhash64({length}, at, left({column}, at), {suffix}))"
