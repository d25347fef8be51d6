"""SQL expressions for CSV stored in a column with one whole file per value, such as uploads and decrypted files.

Fields are comma-delimited and records end with LF or CRLF. A field that starts with a double quote may contain commas,
line breaks and doubled quotes. All other quotes and all backslashes are literal, and whitespace is not trimmed.
"""

from collections.abc import Iterable

from roadworthy.functions.sql import literal, literal_list

# Strings treated as null in roster files and portal tables. These are pandas' default NA values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# All quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on large files.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_UNQUOTED = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:{_QUOTED}|(?!")){_UNQUOTED}'
_EMPTY_LINES = r"(?:\r?\n)*+"
_LINE = rf"\G(?:\A\uFEFF)?+{_EMPTY_LINES}((?>{_FIELD})(?:,{_FIELD})*+)(?:\r?\n|\z)"
_QUOTED_PART = r'\A"([^"]*+(?:""[^"]*+)*+)"'

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_WHOLE_NUMBER = r"\A *([+-]?[0-9]+)(?:\.0*)? *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_BOOLEAN = r"\A(?i:true|false)\z"


def split_csv_lines(text: str) -> str:
    """Split a file into raw records, followed by empty strings if parsing reached the end of the file."""
    return f"regexp_extract_all({text}, {literal(_LINE)}, 1)"


def remove_records(text: str, record_indexes: str) -> str:
    """Remove the records at the given ascending indexes, and their line endings, from a parseable file.

    All other content is preserved.
    """
    delete_mask = f"""flatten(transform({record_indexes}, (number, at) ->
        array_append(array_repeat(false, CAST(number - coalesce(get({record_indexes}, at - 1), -1) - 1 AS int)), true)))"""
    # Each record match includes the empty lines that precede it, which must be preserved.
    empty_lines = f"regexp_extract(piece, {literal(_EMPTY_LINES)}, 0)"
    raw_records = f"regexp_extract_all({text}, {literal(_LINE)}, 0)"
    return f"array_join(zip_with({raw_records}, {delete_mask}, (piece, erased) -> IF(erased, {empty_lines}, piece)), '')"


def has_unclosed_quote(lines: str) -> str:
    """Check whether ``split_csv_lines`` stopped early, which only happens at an unclosed quote."""
    return f"(try_element_at({lines}, -1) IS DISTINCT FROM '')"


def parse_csv_fields(line: str) -> str:
    """Parse a record into fields. Unquoted empty fields become null; quoted empty fields become empty strings."""
    pattern = literal(_QUOTED_PART)
    raw_fields = f"""IF(contains({line}, '"'),
        regexp_extract_all({line} || ',', {literal(f"({_FIELD}),")}, 1),
        split({line}, ','))"""
    return f"""transform({raw_fields}, field -> CASE
        WHEN startswith(field, '"')
            THEN replace(regexp_extract(field, {pattern}, 1), '""', '"') || regexp_replace(field, {pattern}, '')
        WHEN field <> '' THEN field END)"""


def format_csv_field(text: str) -> str:
    """Format a string as a CSV field with minimal quoting, so that it round-trips through ``parse_csv_fields``."""
    needs_quotes = literal(r'[",\r\n]|\A\z')
    return f"""IF({text} RLIKE {needs_quotes}, '"' || replace({text}, '"', '""') || '"', coalesce({text}, ''))"""


def format_bare_field(text: str) -> str:
    """Format a field like ``format_csv_field``, but leave empty strings unquoted, as other tools do."""
    return format_csv_field(f"nullif({text}, '')")


def quote_empty_line(line: str) -> str:
    """Quote a record that consists of a single empty field, so readers do not skip it as a blank line."""
    return f"""IF({line} = '', '""', {line})"""


def format_header_line(column_names: Iterable[str]) -> str:
    """Format a minimally quoted header line. Unlike the other functions here, this works on plain strings, not SQL."""
    return ",".join(
        '"' + name.replace('"', '""') + '"' if set(name) & set('",\r\n') else name
        for name in column_names
    )


def is_null_marker(text: str) -> str:
    return f"{text} IN ({literal_list(NULL_MARKERS)})"


def nullify_markers(text: str) -> str:
    return f"IF({is_null_marker(text)}, NULL, {text})"


def parse_integer(text: str) -> str:
    """Parse a string as a 64-bit integer, or return null if it is invalid.

    ``3001.0`` is accepted because spreadsheet tools use that format for integer columns with missing values.
    """
    return f"try_cast(regexp_extract({text}, {literal(_WHOLE_NUMBER)}, 1) AS bigint)"


def inferred_type(values: str) -> str:
    """Infer the narrowest type (empty, integer, float, boolean or string) for an array of non-null strings."""
    return f"""CASE
        WHEN size({values}) = 0 THEN 'empty'
        WHEN forall({values}, v -> v RLIKE {literal(_INTEGER)} AND try_cast(v AS bigint) IS NOT NULL) THEN 'integer'
        WHEN forall({values}, v -> v RLIKE {literal(_DECIMAL)}) THEN 'float'
        WHEN forall({values}, v -> v RLIKE {literal(_BOOLEAN)}) THEN 'boolean'
        ELSE 'string' END"""
