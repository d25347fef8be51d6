"""General-purpose DataFrame utilities shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from roadworthy.functions.sql import literal, names, quoted

# Bloom filter size in 64-bit words. Gives a 1% false positive rate at 20 million keys.
_BLOOM_FILTER_WORDS = 1 << 22


def with_exprs(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_exprs_once(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns whose expressions are evaluated exactly once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would parse a
    document once per reference, or encrypt it twice with different IVs. It never inlines a generator's
    expressions, so the values are wrapped in a single-row generator that acts as an optimisation barrier.
    """
    fields = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in expressions.items()
    )
    with_struct = rows.selectExpr("*", f"named_struct({fields}) AS _once")
    replaced_cols = [name for name in expressions if name in rows.columns]
    return with_struct.selectExpr(
        f"* EXCEPT ({names(['_once', *replaced_cols])})", "inline(array(_once))"
    )


def with_udf_column(
    rows: DataFrame, name: str, func: Callable, input_col: str, result_type: pa.DataType
) -> DataFrame:
    """Add a column by applying a scalar Python function to ``input_col`` through an Arrow UDF."""

    @F.arrow_udf(from_arrow_type(result_type))
    def call_on_batch(values: pa.Array) -> pa.Array:
        return pa.array(map(func, values.to_pylist()), result_type)

    # Marked non-deterministic only to stop Catalyst from duplicating the UDF call in downstream filters.
    return rows.withColumn(name, call_on_batch.asNondeterministic()(input_col))


def explode_with_udf(
    rows: DataFrame, func: Callable, input_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Explode ``input_col`` into one row per tuple of strings that ``func`` yields for its value.

    Output is streamed in small batches, so one value may yield more rows than would fit in memory.
    """

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, passthrough = batch[input_col].to_pylist(), batch.drop_columns(
                input_col
            )
            output_rows = (
                (row_index, *fields)
                for row_index, value in enumerate(values)
                for fields in func(value)
            )
            for chunk in batched(output_rows, 256):
                row_indices, *output_arrays = map(pa.array, zip(*chunk))
                yield pa.record_batch(
                    [*passthrough.take(row_indices).columns, *output_arrays],
                    [*passthrough.schema.names, *output_cols],
                )

    schema = StructType(
        [
            *rows.drop(input_col).schema,
            *(StructField(name, StringType()) for name in output_cols),
        ]
    )
    return rows.mapInArrow(explode_batches, schema)


def rename_by_position(rows: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1`` and so on, to keep data-derived names out of SQL strings."""
    return rows.toDF(*(f"c{i}" for i in range(len(rows.columns))))


def column_named(name: str) -> Column:
    """Return the column with exactly this name. The name is escaped, so it is safe for data-derived names."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_unique_names(
    requested_names: Iterable[str], used_names: Iterable[str]
) -> dict[str, str]:
    """Map each requested name to a non-empty, case-insensitively unique column name, appending underscores as needed."""
    used_names, name_mapping = {"", *(name.upper().lower() for name in used_names)}, {}
    for original in dict.fromkeys(requested_names):
        name = original
        while name.upper().lower() in used_names:
            name += "_"
        used_names.add(name.upper().lower())
        name_mapping[original] = name
    return name_mapping


def aggregate(rows: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by ``keys`` and compute aggregates, given as SQL expressions."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items())
    )


def latest(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the greatest row by ``order_by`` (nulls lowest) plus any extra aggregates.

    Partial aggregation makes this robust to skew: even a key with a third of all rows shuffles one row per task.
    """
    value_cols = [
        column
        for column in rows.columns
        if column not in keys and column not in aggregates
    ]
    latest_expr = f"max_by(struct({names(value_cols)}), struct({names(order_by)}))"
    return aggregate(rows, keys, _latest=latest_expr, **aggregates).selectExpr(
        *keys, "_latest.*", *aggregates
    )


def get_latest_for_keys(
    rows: DataFrame,
    keys_df: DataFrame | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Apply ``latest`` to the keys in ``keys_df``, or to all keys if it is None. Few non-matching rows are shuffled."""
    if keys_df is None:
        return latest(rows, keys, order_by)
    latest_df = latest(bloom_prefilter(rows, keys_df, keys), keys, order_by)
    return latest_df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def bloom_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``rows``.

    The key types must match on both sides. The Bloom filter built from ``keys_df`` is broadcast and has at most
    ``_BLOOM_FILTER_WORDS`` rows; more keys only raise the false positive rate. Follow this with an exact join.
    """
    key_hash = f"xxhash64({names(keys)})"
    word_index = f"pmod({key_hash}, {_BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright({key_hash}, {shift}) & 63 AS int))"
        for shift in (32, 38, 44, 50)
    )
    key_masks = keys_df.selectExpr(f"{word_index} AS word", f"{bitmask} AS bits")
    bloom_filter = aggregate(key_masks, ["word"], bits="bit_or(bits)").toDF(
        "_bloom_word", "_bloom_bits"
    )
    might_contain = (
        f"_bloom_word = {word_index} AND (_bloom_bits | {bitmask}) = _bloom_bits"
    )
    return rows.join(F.broadcast(bloom_filter), F.expr(might_contain), "left_semi")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    only_where: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a shuffle
    and nothing downstream relies on their partitioning. A lookup table that was just aggregated by the same
    keys prevents that. Adding a hash of the keys as an extra join key forces a dedicated shuffle, which
    Spark can then split, or replace with a broadcast if runtime statistics show that one side is small.

    Rows for which ``only_where`` is not true match nothing.
    """
    key_hash = f"xxhash64({names(keys)})"
    left = rows.selectExpr(
        "*",
        (
            f"IF({only_where}, {key_hash}, NULL) AS _route"
            if only_where
            else f"{key_hash} AS _route"
        ),
    )
    return left.join(
        lookup.selectExpr("*", f"{key_hash} AS _route"), ["_route", *keys], how
    ).drop("_route")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins and unions with it are optimised away."""
    return spark.createDataFrame([], schema).limit(0)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions, which each deployment tunes to its data volume."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a result expected to be small, raising if it exceeds ``limit`` rows to protect driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame that several writes reuse. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
