"""Compresses embeddings with product quantisation: each subvector is encoded as the index of a codebook centroid.

The codebooks are trained on all vectors using k-means in integer arithmetic, so the result does not depend on
partitioning. Between iterations, the vectors are checkpointed to the shared folder with their distance bounds (see
``nearest_entries``). Vectors are never shuffled, and only codebook-sized aggregates are collected.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadworthy.llm.nearest_entries import (
    DistanceBounds,
    assign_nearest_entries,
    compute_quantization_errors,
)
from roadworthy.operators.frames import aggregate, column_named, with_exprs
from roadworthy.sources.workspace import resolve_job_folder, write_run_table

_ROW_BATCH_SIZE = 2048
_ASSIGNMENT_SCHEMA = ", ".join(
    [
        *(f"{name} array<bigint>" for name in DistanceBounds._fields),
        "error bigint",
        "scans bigint",
    ]
)


@dataclass(frozen=True)
class ProductQuantiser:
    """Settings for ``parts`` subvectors with ``entries`` centroids each. Component ``x`` becomes ``floor(scale * x)``."""

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            self.parts < 1
            or self.rounds < 0
            or self.scale < 1
            or not 1 <= self.entries <= 256
        ):
            raise ValueError("A quantiser needs a part, a scale, and 1 to 256 entries")


@dataclass(frozen=True)
class CompressedVectors:
    """Trained ``codebooks`` of shape (parts, entries, width), and a ``codes`` table with one row per vector.

    The table has ``row`` (a struct of the passthrough columns), ``code`` (one byte per subvector), ``error`` (squared
    quantisation error) and ``scans`` (the number of subvectors that needed a codebook scan in the final assignment).
    """

    codebooks: np.ndarray
    scale: int
    codes: DataFrame

    def restored(self) -> DataFrame:
        """Return each ``row`` with the approximate ``embedding`` reconstructed from its code."""
        centroids = ((self.codebooks + 0.5) / self.scale).astype(np.float32)
        n_subvectors, _, subvector_dim = centroids.shape

        @F.arrow_udf("array<float>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            centroid_ids = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                -1, n_subvectors
            )
            return _to_list_array(
                centroids[np.arange(n_subvectors), centroid_ids].reshape(
                    len(codes), n_subvectors * subvector_dim
                )
            )

        return self.codes.select("row", reconstruct("code").alias("embedding"))


def compress_vectors(
    vectors: DataFrame,
    quantiser: ProductQuantiser = ProductQuantiser(),
    *,
    carried: Sequence[str] = ("vec_id",),
) -> CompressedVectors:
    """Train codebooks on ``embedding`` and encode each vector by its nearest centroids, breaking ties by lowest index.

    The codebooks are initialised from the vectors with the smallest ``vec_id``, with null ids last and ties broken by
    components. Each iteration moves a centroid to the floored mean of its subvectors; empty clusters are unchanged.

    A vector is dropped if it is null, has a null or non-finite component, or does not match the corpus dimension: the
    most common length divisible by ``parts``, or the shortest such length on a tie. Duplicate rows all count, other
    columns are ignored unless listed in ``carried``, and input with no vectors gives no codes or centroids. Distances
    remain exact for very large components, but are slower to compute. Scaled components are clamped to the 64-bit
    range, and ``error`` is null if it overflows that range.
    """
    spark = vectors.sparkSession
    finite_vectors = vectors.select(
        F.struct(*map(column_named, carried)).alias("row"),
        "vec_id",
        F.col("embedding").cast("array<double>"),
    ).filter("forall(embedding, x -> abs(x) < double('inf'))")
    dimensions = _get_modal_dimension(finite_vectors, quantiser.parts)
    scaled_vectors = with_exprs(
        finite_vectors.filter(f"size(embedding) = {dimensions}"),
        components=f"transform(embedding, x -> floor({quantiser.scale} * x))",
    )
    seeds = (
        scaled_vectors.orderBy(F.asc_nulls_last("vec_id"), "components")
        .select("components")
        .limit(quantiser.entries)
    )
    initial_centroids = np.array(
        [seed.components for seed in seeds.collect()], np.int64
    )
    history = initial_centroids.reshape(
        1, -1, quantiser.parts, dimensions // quantiser.parts
    ).swapaxes(1, 2)

    state = scaled_vectors.select("row", "components")
    folder = resolve_job_folder(spark, None, "vector_codes")
    for _ in range(quantiser.rounds):
        state = write_run_table(
            _assign_centroids(state, history).drop("error", "scans"), folder, "bounds"
        )
        history = np.concatenate([history, [_update_codebooks(state, history[-1])]])
    code_expr = "unhex(array_join(transform(codes, entry -> lpad(hex(entry), 2, '0')), '')) AS code"
    codes = write_run_table(
        _assign_centroids(state, history).selectExpr(
            "row", code_expr, "error", "scans"
        ),
        folder,
        "codes",
    )
    return CompressedVectors(history[-1], quantiser.scale, codes)


def _get_modal_dimension(vectors: DataFrame, n_subvectors: int) -> int:
    lengths = vectors.selectExpr("size(embedding) AS length").filter(
        f"length > 0 AND length % {n_subvectors} = 0"
    )
    return lengths.agg(F.mode("length", deterministic=True)).first()[0] or n_subvectors


def _assign_centroids(state: DataFrame, history: np.ndarray) -> DataFrame:
    schema = StructType(
        [
            state.schema["row"],
            state.schema["components"],
            *StructType.fromDDL(_ASSIGNMENT_SCHEMA),
        ]
    )
    return state.mapInArrow(partial(_assign_batches, history), schema)


def _assign_batches(
    history: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_subvectors, _, subvector_dim = history[-1].shape
    for batch in (
        full_batch.slice(offset, _ROW_BATCH_SIZE)
        for full_batch in batches
        for offset in range(0, len(full_batch), _ROW_BATCH_SIZE)
    ):
        vectors = _to_matrix(batch["components"]).reshape(
            -1, n_subvectors, subvector_dim
        )
        if "codes" in batch.column_names:
            prev_bounds = DistanceBounds(
                *(_to_matrix(batch[name]) for name in DistanceBounds._fields)
            )
        else:
            prev_bounds = DistanceBounds.unknown(len(batch), n_subvectors)
        bounds, scanned = assign_nearest_entries(vectors, prev_bounds, history)
        yield pa.record_batch(
            {"row": batch["row"], "components": batch["components"]}
            | {
                name: _to_list_array(values)
                for name, values in bounds._asdict().items()
            }
            | {
                "error": pa.array(
                    compute_quantization_errors(vectors, bounds.codes, history[-1])
                ),
                "scans": scanned.sum(axis=1),
            }
        )


def _update_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute the centroids. Each task pre-aggregates its own rows, so large clusters do not cause skew."""
    subvector_dim = codebooks.shape[2]
    exploded = state.selectExpr("codes", "posexplode(components) AS (dimension, value)")
    assigned = with_exprs(
        exploded, entry=f"codes[CAST(dimension DIV {subvector_dim} AS int)]"
    )
    # Sum the upper and lower 32 bits separately to avoid overflow on very large components.
    sum_exprs = {
        "upper": f"sum(value DIV {1 << 32})",
        "lower": f"sum(value % {1 << 32})",
    }
    sums = aggregate(
        assigned, ["dimension", "entry"], **sum_exprs, members="count(*)"
    ).toArrow()
    dimension, centroid_id, upper, lower, cluster_size = (
        column.to_numpy() for column in sums.columns
    )
    updated = codebooks.copy()
    updated[dimension // subvector_dim, centroid_id, dimension % subvector_dim] = (
        (upper.astype(object) << 32) + lower
    ) // cluster_size
    return updated


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
