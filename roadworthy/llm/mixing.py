"""Resample sources to target weights by Poisson replication, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each of its documents is replicated a
Poisson-distributed number of times with that mean, so every source reaches its target size in expectation without
being ranked, sorted or collected. Sizes are measured in characters, plus one end-of-document marker per document.
"""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.sql import FULL_PARTITION_FRAME, CUMULATIVE_FRAME, literal
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    get_shuffle_partitions,
)
from roadworthy.sources.workspace import checkpoint_to_workspace

# CDF tables are broadcast up to this many entries in total. Larger ones use a shuffle join.
MAX_BROADCAST_ENTRIES = 2_000_000

# Copies are generated in chunks of this size to avoid building one array element per copy up front.
_COPY_CHUNK_SIZE = 1024


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    epochs: float = 1.0,
    exponent: float = 0.5,
) -> DataFrame:
    """Return the ``size``, normalized mixture ``weight`` and sampling ``rate`` of each ``source``.

    The mixture is ``epochs`` times the size of the corpus. ``weights`` need not sum to 1; omitted sources get weight
    0, and sources with no documents are ignored. By default, a source's weight is its size raised to ``exponent``,
    which downweights large sources and upweights small ones. A null source is treated as a regular source.
    """
    if not all(
        isfinite(value) and value >= 0 for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError("Weights and epochs must be finite and not negative")
    doc_sizes = docs.selectExpr(
        "CAST(source AS string) AS source",
        "coalesce(length(CAST(text AS string)), 0) + 1 AS size",
    )
    source_sizes = checkpoint_to_workspace(
        aggregate(doc_sizes, ["source"], size="sum(size)")
    )
    if weights is None:
        weighted = source_sizes.withColumn("weight", F.pow("size", exponent))
    else:
        structs_sql = ", ".join(
            f"struct({literal(source)}, {float(weight)}D)"
            for source, weight in weights.items()
        )
        array_sql = f"CAST(array({structs_sql}) AS array<struct<named: string, weight: double>>)"
        weights_df = docs.sparkSession.range(1).selectExpr(f"inline({array_sql})")
        weighted = source_sizes.join(
            weights_df, F.expr("source <=> named"), "left"
        ).fillna({"weight": 0.0})
    corpus_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    normalized_weight = F.col("weight") / (total_weight or 1.0)
    # Round so that the rate does not depend on floating-point summation order.
    rate = F.round(
        normalized_weight * (epochs * (corpus_size or 0)) / F.col("size"), 12
    )
    return weighted.select(
        "source", "size", normalized_weight.alias("weight"), rate.alias("rate")
    )


def replicate(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Replicate documents at their source's rate and shuffle them globally. Returns ``document`` (a struct of all
    input columns), ``copy``, ``copies``, ``rate`` and ``shuffle_key``, which orders both rows and partitions.

    A row's copy count is derived from a hash of the seed, ``doc_id`` and ``text`` (either may be null), so task
    retries are deterministic. Duplicate rows get the same count, and their copies are adjacent in the output. Rows
    whose source is missing from ``rates`` are dropped. Any column names are supported, texts are never truncated,
    and empty input returns no rows.
    """
    cdfs = checkpoint_to_workspace(_build_poisson_cdfs(rates))
    hashed = docs.select(
        F.struct("*").alias("document"),
        F.array(F.col("source").cast("string")).alias("source_key"),
        _sampling_hash(seed),
    )
    if (cdfs.agg(F.sum(F.size("cumulative"))).first()[0] or 0) <= broadcast_entries:
        with_cdf = hashed.join(F.broadcast(cdfs), "source_key")
    else:
        with_cdf = skew_join(hashed, cdfs, ["source_key"])

    with_uniform = with_exprs(
        with_cdf, uniform=f"shiftrightunsigned(draw, 11) / {2**53}D"
    )
    with_counts = with_exprs(
        with_uniform,
        copies="fewest + size(filter(cumulative, reached -> reached <= uniform))",
    )
    replicated = _explode_copies(with_counts).select(
        "document", "copy", "copies", "rate", "shuffle_key"
    )
    # The key is uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
    num_partitions = get_shuffle_partitions(docs)
    partition_id = F.expr(
        f"CAST(shiftright((shiftright(shuffle_key, 32) + {2**31}) * {num_partitions}, 32) AS int)"
    )
    return replicated.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from ``compute_source_rates`` and shuffle them, preserving the input schema."""
    return replicate(
        docs, compute_source_rates(docs, weights, epochs=epochs), seed=seed
    ).select("document.*")


def with_shuffle_keys(mixture: DataFrame, *, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with the ``shuffle_key`` that ``replicate`` assigned to it.

    The key is recomputed from those columns and the copy index, so the order can be restored from any storage layout.
    """
    texts = mixture.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )
    with_counts = aggregate(texts, ["doc_id", "text"], copies="count(*)").select(
        "*", _sampling_hash(seed)
    )
    return _explode_copies(with_counts).select("doc_id", "text", "shuffle_key")


def _sampling_hash(seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).alias("draw")


def _explode_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows, adding the ``copy`` index and ``shuffle_key``."""
    chunks = with_exprs(
        df,
        run=f"explode(IF(copies > 0, sequence(0L, copies - 1, {_COPY_CHUNK_SIZE}), NULL))",
    )
    copies = with_exprs(
        chunks,
        copy=f"explode(sequence(run, least(run + {_COPY_CHUNK_SIZE}, copies) - 1))",
    )
    return with_exprs(copies, shuffle_key="xxhash64(draw, copy)")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a ``cumulative`` array that starts at the count ``fewest``.

    The CDF covers over ten standard deviations on either side of the mean, beyond which a 53-bit uniform sample
    cannot fall. It is computed in log space from P(k) = P(k - 1) * rate / k to avoid underflow at large rates.
    """
    margin = "(10 * sqrt(rate) + 10)"
    counts_sql = f"explode(sequence(greatest(floor(rate - {margin}), 0), ceil(rate + {margin}))) AS k"
    terms = rates.filter("rate > 0").selectExpr(
        "array(CAST(source AS string)) AS source_key", "rate", counts_sql
    )
    window = "PARTITION BY source_key ORDER BY k"
    log_masses = with_exprs(
        terms,
        log_mass=f"sum(ln(rate / greatest(k, 1))) OVER ({window} {CUMULATIVE_FRAME})",
    )
    masses = with_exprs(
        log_masses,
        mass=f"exp(log_mass - max(log_mass) OVER ({window} {FULL_PARTITION_FRAME}))",
    )
    cdf = with_exprs(
        masses,
        share=f"sum(mass) OVER ({window} {CUMULATIVE_FRAME}) / sum(mass) OVER ({window} {FULL_PARTITION_FRAME})",
    )
    return aggregate(
        cdf,
        ["source_key", "rate"],
        fewest="min(k)",
        cumulative="sort_array(collect_list(share))",
    )
