"""Merge parsed CSV files with arbitrary headers, matching columns by their exact heading text.

Headings cannot be used as Spark column names: names that differ only in case collide, and query plans do not scale
to many thousands of columns. Headings are therefore kept as data, however many there are. Each record becomes either
a VARIANT object with typed fields or a CSV line aligned to the union of all headers.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions import csv_text
from roadworthy.functions.sql import names
from roadworthy.operators.csv_files import (
    IS_ACCEPTED,
    infer_columns,
    with_header_positions,
)
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    with_exprs_once,
)


def heading_types(parsed_files: DataFrame) -> DataFrame:
    """Return each ``heading`` in the accepted files with its narrowest common ``data_type`` and its file count.

    The types are ``bigint``, ``double``, ``boolean`` and ``string``. A duplicate heading refers to its first column.
    """
    columns = infer_columns(parsed_files, with_repeats=False)
    column_stats = aggregate(
        columns,
        ["column_name"],
        kinds="collect_set(nullif(inferred_type, 'empty'))",
        files="count(*)",
    )
    data_type = """CASE array_join(sort_array(kinds), ' ')
        WHEN 'integer' THEN 'bigint'
        WHEN 'float' THEN 'double'
        WHEN 'float integer' THEN 'double'
        WHEN 'boolean' THEN 'boolean'
        ELSE 'string' END"""
    return column_stats.selectExpr(
        "column_name AS heading", f"{data_type} AS data_type", "files"
    )


def to_typed_records(parsed_files: DataFrame, column_types: DataFrame) -> DataFrame:
    """Return each ``record`` of the accepted files as a VARIANT object keyed by heading, with its ``record_no``.

    Fields are cast to the types from ``heading_types``. Missing fields and null markers become null.
    """
    # Most files share a few headers, so look up the types once per distinct header.
    accepted = with_exprs(
        parsed_files.filter(IS_ACCEPTED), _layout="sha2(to_json(header), 256)"
    )
    headers = with_header_positions(accepted.select("_layout", "header").distinct())
    typed_columns = skew_join(
        headers.selectExpr("_layout", "inline(_firsts) AS (heading, place)"),
        column_types,
        ["heading"],
    )
    layouts = aggregate(
        typed_columns,
        ["_layout"],
        _firsts="collect_list(struct(heading, place, data_type))",
    )
    return _to_json_records(skew_join(accepted, layouts, ["_layout"]).drop("_layout"))


def blocks_to_typed_records(blocks: DataFrame, column_types: DataFrame) -> DataFrame:
    """Like ``to_typed_records``, for the blocks of one file. ``column_types`` must list exactly that file's headings.

    The types are passed as a header-sized scalar subquery, so the blocks are read once and never shuffled.
    """
    sorted_types = column_types.selectExpr(
        "sort_array(collect_list(struct(heading, data_type)))"
    ).scalar()
    blocks_with_types = with_header_positions(blocks).withColumn("_types", sorted_types)
    column_expr = "struct(typed.heading AS heading, first.place AS place, typed.data_type AS data_type)"
    blocks_with_layout = with_exprs_once(
        blocks_with_types,
        _firsts=f"zip_with(_firsts, _types, (first, typed) -> {column_expr})",
    )
    return _to_json_records(blocks_with_layout.drop("_types"))


def with_typed_columns(
    records: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Extract each heading in ``column_types`` from ``record`` into a new column of the given type."""
    fields = F.col("record").cast("map<string, variant>")
    return records.select(
        "*",
        *(
            fields[F.lit(name)].cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ),
    )


def merge_headers(
    parsed_files: DataFrame,
    order_by: Sequence[str],
    first: Sequence[str] = (),
    *,
    after: int = 0,
) -> list[str]:
    """Return ``first`` followed by the accepted files' other headings, in order of first appearance.

    Files are ordered by ``order_by``, and each file's first ``after`` columns are skipped. Only the merged header
    is collected to the driver.
    """
    positions = parsed_files.filter(IS_ACCEPTED).selectExpr(
        *order_by, "posexplode(header) AS (_place, _heading)"
    )
    sort_key = names([*order_by, "_place"])
    first_occurrences = aggregate(
        positions.filter(f"_place >= {after}"),
        ["_heading"],
        at=f"min(struct({sort_key}))",
    )
    ordered_headings = first_occurrences.selectExpr(
        "sort_array(collect_list(struct(at, _heading)))._heading"
    ).first()[0]
    return list(dict.fromkeys([*first, *ordered_headings]))


def prepend_columns(new_columns: Sequence[str], header: Sequence[str]) -> list[str]:
    """Prepend ``new_columns`` to the header, appending underscores to each new name until it is unique.

    Readers resolve a duplicate name to its first column, so a new column would otherwise shadow one from the file.
    """
    used_names, unique_names = set(header), []
    for name in new_columns:
        while name in used_names:
            name += "_"
        used_names.add(name)
        unique_names.append(name)
    return [*unique_names, *header]


def align_records_to_header(
    parsed_files: DataFrame, header: Sequence[str], *, after: int = 0
) -> DataFrame:
    """Return each record of the accepted files as a CSV ``line`` aligned to ``header``, with its ``record_no``.

    ``header`` comes from ``merge_headers``. Each file's first ``after`` columns keep their positions ahead of it.
    Absent columns, missing fields and null markers are written as empty fields. No shuffle is needed: the number
    of commas before each field is computed once per file.
    """
    spark = parsed_files.sparkSession
    column_count = after + len(header)
    positions = pa.array(
        [list(zip(header, range(after, column_count)))],
        pa.map_(pa.string(), pa.int32()),
    )
    files = with_header_positions(parsed_files.filter(IS_ACCEPTED), f"place >= {after}")
    files_with_positions = files.withColumn(
        "_positions", spark.createDataFrame(pa.table({"positions": positions})).scalar()
    )
    slots_by_heading = "map_zip_with(map_from_entries(_firsts), _positions, (name, place, position) -> struct(position, place))"
    leading_slots = f"transform(array_repeat(0, {after}), (_, place) -> struct(place AS position, place))"
    slots = f"sort_array(filter(concat({leading_slots}, map_values({slots_by_heading})), slot -> slot.place IS NOT NULL))"
    files_with_slots = with_exprs_once(files_with_positions, _firsts=slots).drop(
        "_positions"
    )

    commas = "repeat(',', slot.position - coalesce(get(_firsts, at - 1).position, 0))"
    files_with_delimiters = with_exprs_once(
        files_with_slots,
        _firsts=f"transform(_firsts, (slot, at) -> struct({commas} AS commas, slot.place AS place))",
        _rest=f"repeat(',', {column_count - 1} - element_at(_firsts, -1).position)",
    )
    field_expr = csv_text.format_bare_field(
        csv_text.nullify_markers("get(fields, slot.place)")
    )
    line_expr = f"array_join(transform(_firsts, slot -> slot.commas || {field_expr}), '') || _rest"
    return _explode_records(files_with_delimiters, "line", line_expr).drop("_rest")


def _to_json_records(files: DataFrame) -> DataFrame:
    """Build each VARIANT ``record`` using the ``heading``, ``place`` and ``data_type`` entries in ``_firsts``."""
    field_expr = csv_text.nullify_markers("get(fields, column.place)")
    casts = " ".join(
        f"WHEN '{data_type}' THEN {field_expr}::{data_type}::variant"
        for data_type in ("bigint", "double", "boolean")
    )
    values = f"transform(_firsts, column -> CASE column.data_type {casts} ELSE {field_expr}::variant END)"
    return _explode_records(
        files,
        "record",
        f"to_variant_object(map_from_arrays(_firsts.heading, {values}))",
    )


def _explode_records(files: DataFrame, output_col: str, record_expr: str) -> DataFrame:
    """Explode files to one row per record, adding ``record_no`` and ``record_expr`` evaluated over ``fields``."""
    records = files.selectExpr(
        "* EXCEPT (header, records, problem)", "posexplode(records) AS (_index, fields)"
    )
    return with_exprs(
        records, record_no="_index + 1L", **{output_col: record_expr}
    ).drop("_firsts", "_index", "fields")
