"""Saved, parameterised queries over the input tables."""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import batched
from string import Formatter
from typing import NamedTuple

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.sources.tables import read_roster, read_table
from roadworthy.sources.workspace import (
    glob_escaped,
    next_run_path,
    replacing_partitions,
)

logger = logging.getLogger(__name__)

FULL_ROSTER = 1
JOINERS_BY_TYPE = 2

# Tables are referenced as {table} and parameters as :name.
SAVED_QUERIES = {
    FULL_ROSTER: "SELECT * FROM {drivers}",
    JOINERS_BY_TYPE: """
        SELECT * FROM {drivers}
        WHERE type = :driver_type AND joined_on >= :first_date AND joined_on < :end_date""",
}

# Maximum number of parameter sets broadcast to a single scan.
PARAMETER_SETS_PER_SCAN = 1_000

_CONCURRENT_SCANS = 4

# Match string literals, quoted identifiers and comments whole, so that colons inside them are not read as parameters.
_PARAMETER_PATTERN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|(?<![:\w)\]`]):([A-Za-z_]\w*)""",
    re.DOTALL,
)


@dataclass(frozen=True)
class Extract:
    """One run of a saved query."""

    name: str
    query_id: int
    parameters: Mapping[str, object] = field(default_factory=dict)


class ExtractResult(NamedTuple):
    """The indices of a batch of extracts, with either their stored rows (tagged with ``extract_no``) or an error."""

    numbers: Sequence[int]
    rows: DataFrame | None = None
    error: str | None = None


def run_saved_query(
    spark: SparkSession,
    data_dir: str,
    query_id: int,
    parameters: Mapping[str, object] | None = None,
    queries: Mapping[int, str] = SAVED_QUERIES,
) -> DataFrame:
    """Run a saved query against the current tables. Parameters are bound as values, never interpolated into the SQL."""
    query = _get_query_text(query_id, queries)
    return spark.sql(
        query,
        args=dict(parameters or {}),
        **_read_referenced_tables(spark, data_dir, query),
    )


def run_batched_query(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameter_sets: Mapping[int, Mapping[str, object]],
) -> DataFrame:
    """Run a query for several sets of the same parameters in one scan, tagging each row with its ``extract_no``.

    The sets become a small table and the query a lateral subquery on it, which Spark plans as a broadcast join.
    """
    if len(parameter_sets) > PARAMETER_SETS_PER_SCAN:
        raise ValueError(
            f"At most {PARAMETER_SETS_PER_SCAN} sets of parameters can share a scan"
        )
    parameter_structs = (
        F.struct(
            *(
                F.lit(value).alias(name)
                for name, value in sorted(
                    {**parameters, "extract_no": extract_no}.items()
                )
            )
        )
        for extract_no, parameters in parameter_sets.items()
    )
    parameters_df = F.broadcast(
        spark.range(1, numPartitions=1).select(F.inline(F.array(*parameter_structs)))
    )
    correlated_query = _PARAMETER_PATTERN.sub(
        lambda match: f"_given.{match[1]}" if match[1] else match[0], query
    )
    batched_query = f"SELECT _given.extract_no, _found.* FROM {{_sets}} AS _given JOIN LATERAL ({correlated_query}\n) AS _found"
    return spark.sql(
        batched_query,
        _sets=parameters_df,
        **_read_referenced_tables(spark, data_dir, query),
    )


def run_extracts(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    extracts: Sequence[Extract],
    queries: Mapping[int, str] = SAVED_QUERIES,
) -> list[ExtractResult]:
    """Run extracts and write their rows to ``extracts/run=N/extract_no=K``. A failed extract does not stop the others.

    Extracts with the same query, parameter names and parameter types share a scan. A failed batch is bisected and
    retried until the failing extract is isolated.
    """
    output_path = next_run_path(spark, folder, "extracts")

    def query_batch(indices: Sequence[int]) -> DataFrame:
        first = extracts[indices[0]]
        if len(indices) > 1:
            parameter_sets = {index: extracts[index].parameters for index in indices}
            return run_batched_query(
                spark,
                data_dir,
                _get_query_text(first.query_id, queries),
                parameter_sets,
            )
        df = run_saved_query(spark, data_dir, first.query_id, first.parameters, queries)
        return df.selectExpr(f"{indices[0]} AS extract_no", "*")

    def run_batch(indices: Sequence[int]) -> list[ExtractResult]:
        try:
            df = query_batch(indices)
            with replacing_partitions(spark, output_path) as staging_path:
                df.write.partitionBy("extract_no").parquet(staging_path)
        except (LookupError, PySparkException, Py4JError) as error:
            if midpoint := len(indices) // 2:
                return run_batch(indices[:midpoint]) + run_batch(indices[midpoint:])
            logger.warning("Extract %s failed", extracts[indices[0]].name)
            return [ExtractResult(indices, error=str(error).strip().splitlines()[0])]
        logger.info(
            "Extracts completed: %s",
            ", ".join(extracts[index].name for index in indices),
        )
        stored_df = spark.read.schema(df.schema).parquet(glob_escaped(output_path))
        return [
            ExtractResult(indices, stored_df.filter(F.col("extract_no").isin(*indices)))
        ]

    indices_by_signature = defaultdict(list)
    for index, extract in enumerate(extracts):
        parameter_types = frozenset(
            (name, type(value)) for name, value in extract.parameters.items()
        )
        indices_by_signature[extract.query_id, parameter_types].append(index)
    with ThreadPoolExecutor(_CONCURRENT_SCANS) as pool:
        batches = (
            batch
            for indices in indices_by_signature.values()
            for batch in batched(indices, PARAMETER_SETS_PER_SCAN)
        )
        return [
            result for results in pool.map(run_batch, batches) for result in results
        ]


def _get_query_text(query_id: int, queries: Mapping[int, str]) -> str:
    if query_id not in queries:
        raise LookupError(f"There is no saved query {query_id}")
    return queries[query_id]


def _read_referenced_tables(
    spark: SparkSession, data_dir: str, query: str
) -> dict[str, DataFrame]:
    return {
        name: (
            read_roster(spark, data_dir)
            if name == "drivers"
            else read_table(spark, data_dir, name)
        )
        for _, name, _, _ in Formatter().parse(query)
        if name
    }
