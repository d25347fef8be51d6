"""Parses a DataFrame of CSV files, one file per row, using each file's own header.

Spark's CSV reader matches columns across files by position and validates each record separately. Uploads and
archived shards differ in column order, and a malformed file must be rejected as a whole, so they are parsed here.

Header names are untrusted data. They appear in SQL only as literals, and become column names only through ``toDF``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions import csv_text
from roadworthy.functions.sql import literal, quoted, string_array
from roadworthy.operators.frames import (
    aggregate,
    column_named,
    with_exprs,
    with_exprs_once,
)
from roadworthy.operators.sealing import FernetKey, try_decrypt_tokens

IS_ACCEPTED = "problem IS NULL"
IS_REJECTED = "problem IS NOT NULL"

# Map column, keyed by header name, holding the fields that are not extracted into their own columns.
OTHER_COLUMNS = "other_columns"

_PARSED_COLUMNS = ("header", "records", "problem")


def parse_csv_files(files: DataFrame, content_col: str) -> DataFrame:
    """Replace the string or binary column ``content_col`` with ``header``, ``records`` and ``problem``.

    ``problem`` holds the reason the file could not be parsed, or null on success.
    """
    text_expr = f"try_validate_utf8(CAST({content_col} AS string))"
    with_lines = with_exprs_once(
        files,
        _lines=csv_text.split_csv_lines(text_expr),
        _missing=f"{content_col} IS NULL",
    ).drop(content_col)
    parsed = with_exprs(
        with_lines,
        _rows=f"transform(array_remove(_lines, ''), line -> {csv_text.parse_csv_fields('line')})",
    )
    return with_exprs_once(
        parsed,
        header="transform(get(_rows, 0), name -> coalesce(name, ''))",
        records="slice(_rows, 2, size(_rows))",
        problem=f"""CASE
            WHEN _missing THEN 'no content'
            WHEN _lines IS NULL THEN 'not UTF-8'
            WHEN {csv_text.has_unclosed_quote("_lines")} THEN 'ends inside quotes'
            WHEN size(_rows) = 0 THEN 'no header'
            WHEN exists(_rows, record -> size(record) > size(_rows[0])) THEN 'record longer than header' END""",
    ).drop("_lines", "_missing", "_rows")


def parse_encrypted_csv_files(files: DataFrame, key: FernetKey) -> DataFrame:
    """Decrypt each Fernet ``token`` and apply ``parse_csv_files``. Decryption failures also set ``problem``."""
    parsed = parse_csv_files(
        try_decrypt_tokens(files, key).drop("token", "sealed_seconds"), "content"
    )
    return with_exprs(
        parsed, problem="IF(seal_outcome = 'ok', problem, 'token ' || seal_outcome)"
    ).drop("seal_outcome")


def require_integers(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark a file as rejected if any of ``columns`` contains a value that is neither an integer nor null."""
    value_expr = "get(record, _place)"
    is_invalid = f"NOT {csv_text.is_null_marker(value_expr)} AND {csv_text.parse_integer(value_expr)} IS NULL"
    for column in columns:
        problem_expr = f"IF(exists(records, record -> {is_invalid}), {literal(f'{column} is not an integer')}, NULL)"
        with_position = with_exprs(parsed, _place=place_of(column))
        parsed = with_exprs_once(
            with_position, problem=f"coalesce(problem, {problem_expr})"
        ).drop("_place")
    return parsed


def csv_records(
    parsed: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    *,
    integers: Sequence[str] = (),
    keep_null_marks: bool = False,
    header_rows: bool = False,
    others: bool = False,
    namesakes: bool = False,
) -> DataFrame:
    """Explode accepted files into one row per record, with a 1-based ``record_no`` and the requested columns.

    Columns are matched by header name, using the first occurrence of a duplicate; pass a mapping to rename them.
    Missing columns, missing fields and null markers become null. With ``header_rows``, each file also emits one row
    of nulls, including ``record_no``, so that files without records still appear. With ``others``, the
    ``other_columns`` map holds the remaining fields, sorted by header name; with ``namesakes``, it also includes
    the second occurrence of a requested header name.
    """
    column_mapping = (
        columns
        if isinstance(columns, Mapping)
        else {column: column for column in columns}
    )
    passthrough_cols = [
        column for column in parsed.columns if column not in _PARSED_COLUMNS
    ]
    positions_expr = (
        f"CAST(array({', '.join(map(place_of, column_mapping))}) AS array<int>)"
    )
    with_positions = with_exprs(parsed.filter(IS_ACCEPTED), _places=positions_expr)
    if others:
        is_requested = (
            "array_contains(_places, place)"
            if namesakes
            else f"array_contains({string_array(column_mapping)}, name)"
        )
        with_positions = with_header_positions(with_positions, f"NOT {is_requested}")
    records_expr = "concat(array(NULL), records)" if header_rows else "records"
    exploded = with_positions.selectExpr(
        "* EXCEPT (header, records, problem)",
        f"posexplode({records_expr}) AS (_index, _record)",
    )

    def get_field(position: str) -> str:
        value_expr = f"get(_record, {position})"
        return value_expr if keep_null_marks else csv_text.nullify_markers(value_expr)

    output_exprs = {
        "record_no": "nullif(_index + 0L, 0)" if header_rows else "_index + 1L"
    }
    for i, (heading, output_name) in enumerate(column_mapping.items()):
        position = f"_places[{i}]"
        output_exprs[output_name] = (
            csv_text.parse_integer(f"get(_record, {position})")
            if heading in integers
            else get_field(position)
        )
    if others:
        output_exprs[OTHER_COLUMNS] = (
            f"map_from_arrays(_firsts.name, transform(_firsts.place, place -> {get_field('place')}))"
        )
    return exploded.selectExpr(
        *map(quoted, passthrough_cols), *output_exprs.values()
    ).toDF(*passthrough_cols, *output_exprs)


def infer_columns(parsed: DataFrame, *, with_repeats: bool = True) -> DataFrame:
    """Return one row per column of each accepted file, with its inferred type and null count.

    If ``with_repeats`` is false, only the first occurrence of each header name is included.
    """
    non_null_values = f"""transform(header, (name, place) ->
        filter(transform(records, record -> get(record, place)), value -> NOT {csv_text.is_null_marker("value")}))"""
    column_stats = f"""transform({non_null_values}, (filled, place) -> struct(
        place + 1 AS column_no,
        header[place] AS column_name,
        {csv_text.inferred_type("filled")} AS inferred_type,
        CAST(size(records) AS bigint) AS records,
        CAST(size(records) - size(filled) AS bigint) AS null_fields))"""
    if with_repeats:
        return parsed.filter(IS_ACCEPTED).selectExpr(
            "* EXCEPT (header, records, problem)", f"inline({column_stats})"
        )
    with_stats = with_exprs_once(
        with_header_positions(parsed.filter(IS_ACCEPTED)), _all=column_stats
    )
    first_occurrences = "inline(transform(_firsts, column -> _all[column.place]))"
    return with_stats.selectExpr(
        "* EXCEPT (header, records, problem, _firsts, _all)", first_occurrences
    )


def format_csv_files(
    df: DataFrame,
    file_keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    *,
    others: bool = False,
) -> DataFrame:
    """Serialise each ``file_keys`` group to one ``csv_text`` with a header. Choose keys that bound the file size.

    Records are sorted by ``order_by``. A row with a null sort key emits no record; it only ensures its file exists.
    With ``others``, the ``other_columns`` entries are appended; all rows of a file must have the same map keys.
    """
    header_exprs = [csv_text.format_csv_field(literal(column)) for column in columns]
    record_exprs = [
        csv_text.format_csv_field(f"_field_{i}") for i in range(len(columns))
    ]
    fields = [
        column_named(column).cast("string").alias(f"_field_{i}")
        for i, column in enumerate(columns)
    ]
    if others:
        header_exprs.append(
            f"transform(first(map_keys({OTHER_COLUMNS})), name -> {csv_text.format_csv_field('name')})"
        )
        record_exprs.append(
            f"transform(map_values({OTHER_COLUMNS}), value -> {csv_text.format_csv_field('value')})"
        )
        fields.append(F.col(OTHER_COLUMNS))
    line_expr = rf"IF({order_by} IS NULL, '', concat_ws(',', {', '.join(record_exprs)}) || '\n')"
    with_lines = with_exprs(df.select(*file_keys, order_by, *fields), _line=line_expr)
    body_expr = (
        f"array_join(sort_array(collect_list(struct({order_by}, _line)))._line, '')"
    )
    return aggregate(
        with_lines,
        file_keys,
        csv_text=rf"concat_ws(',', {', '.join(header_exprs)}) || '\n' || {body_expr}",
    )


def with_header_positions(parsed: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``_firsts``: each distinct header ``name`` and the index (``place``) of its first occurrence, sorted by name.

    ``condition`` is a SQL predicate on those two fields that selects the columns to consider. Sorting keeps
    deduplication cheap for wide files.
    """
    columns_expr = f"array_compact(transform(header, (name, place) -> IF({condition}, struct(name, place), NULL)))"
    with_sorted_columns = with_exprs_once(parsed, _firsts=f"sort_array({columns_expr})")
    is_first = "column.name IS DISTINCT FROM get(_firsts, at - 1).name"
    return with_exprs_once(
        with_sorted_columns, _firsts=f"filter(_firsts, (column, at) -> {is_first})"
    )


def place_of(heading: str) -> str:
    """Return a SQL expression for the column's 0-based index, or -1 if it is missing, for which ``get`` returns null."""
    return f"CAST(array_position(header, {literal(heading)}) - 1 AS int)"
