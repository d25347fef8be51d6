"""Reproducible sampling with exact sample sizes."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadworthy.functions.sql import literal, names, quoted
from roadworthy.operators.frames import collect_bounded, with_exprs

MAX_STRATA = 64
_BUCKET_DIGITS = 3


def take_first_rows(roster: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` rows in file order."""
    return roster.orderBy("row_id").limit(count)


def draw_stratified_sample(
    df: DataFrame, sampling_interval: int, seed: str, strata: Sequence[str] = ()
) -> DataFrame:
    """Sample ``ceil(n / sampling_interval)`` of each stratum's ``n`` rows, taking those with the smallest ``ticket``.

    ``ticket`` is the SHA-256 hash of the seed concatenated with ``row_id``. ``weight`` is the number of rows
    that each sampled row represents.

    This avoids a full sort of each stratum. Hashes are uniformly distributed, so a histogram of their prefixes
    gives the cutoff bucket and the number of rows to take from it.
    """
    hashed = with_exprs(df, ticket=f"sha2({literal(seed)} || row_id, 256)")
    bucketed = with_exprs(hashed, _bucket=f"left(ticket, {_BUCKET_DIGITS})")
    counts = bucketed.groupBy(*strata, "_bucket").count()
    histograms = defaultdict(dict)
    for *stratum, bucket, count in collect_bounded(
        counts, MAX_STRATA * 16**_BUCKET_DIGITS, "ticket buckets"
    ):
        histograms[tuple(stratum)][bucket] = count

    cutoff_expr = "CAST(NULL AS struct<bucket: string, taken: bigint, weight: double>)"
    for stratum, histogram in histograms.items():
        conditions = [
            f"{quoted(column)} <=> {literal(value)}"
            for column, value in zip(strata, stratum)
        ]
        cutoff_expr = f"IF({' AND '.join(['true', *conditions])}, {_sample_cutoff_expr(histogram, sampling_interval)}, {cutoff_expr})"
    candidates = with_exprs(bucketed, _cut=cutoff_expr).filter("_bucket <= _cut.bucket")
    rank_expr = f"row_number() OVER (PARTITION BY {names([*strata, '_bucket'])} ORDER BY ticket, row_id)"
    sampled = with_exprs(candidates, _place=rank_expr).filter(
        "_bucket < _cut.bucket OR _place <= _cut.taken"
    )
    return sampled.selectExpr("* EXCEPT (_bucket, _cut, _place)", "_cut.weight")


def _sample_cutoff_expr(histogram: dict[str, int], sampling_interval: int) -> str:
    """Build a SQL struct of a stratum's cutoff bucket, the number of rows to take from it, and the sampling weight."""
    population = sum(histogram.values())
    sample_size = remaining = -(-population // sampling_interval)
    for bucket, count in sorted(histogram.items()):
        if remaining <= count:
            break
        remaining -= count
    return f"struct('{bucket}' AS bucket, {remaining}L AS taken, {population}D / {sample_size} AS weight)"
