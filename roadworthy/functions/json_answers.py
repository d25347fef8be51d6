"""Parse the registry's JSON responses, including malformed ones.

A typical response is ``{"status":{"statusCode":1},"vlInfos":[{"type":...,"status":...,"expiryDate":...}]}``.
There are two parsing paths, which give the same result wherever both apply:

* The *fast path* handles most bodies: compact JSON with the usual key order, no escapes, and only plain strings as
  extra fields. Regular expressions validate and extract these several times faster than a JSON parser.
* All other bodies are parsed one level at a time, with every field read as a string to avoid type mismatches.
"""

from roadworthy.functions.sql import literal, literal_list

# Maps licence field names to the registry's JSON keys.
LICENCE_JSON_KEYS = {
    "licence_type": "type",
    "licence_status": "status",
    "expiry": "expiryDate",
}
LICENCE_FIELDS = tuple(LICENCE_JSON_KEYS)
_LICENCES_TYPE = (
    f"array<struct<{', '.join(f'{field}: string' for field in LICENCE_FIELDS)}>>"
)

_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*"'
_EXTRA_MEMBERS = rf'(?:,"(?!(?:status|statusCode|vlInfos|type|expiryDate)")\w+":{_UNESCAPED_STRING})*+'
_EXPECTED_MEMBERS = ",".join(
    f'"{name}":{_UNESCAPED_STRING}' for name in LICENCE_JSON_KEYS.values()
)
_FAST_PATH_LICENCE = rf"\{{{_EXPECTED_MEMBERS}{_EXTRA_MEMBERS}\}}"
_FAST_PATH_BODY = (
    rf'\A\{{"status":\{{"statusCode":[1-9]{_EXTRA_MEMBERS}\}},'
    rf'"vlInfos":\[{_FAST_PATH_LICENCE}(?:,{_FAST_PATH_LICENCE})*+\]{_EXTRA_MEMBERS}\}}\z'
)

_BRACED = r"(?s)\A\s*+\{.*\}\s*+\z"
_JSON_STRING = r'(?s)"([^"\\]*(?:\\.[^"\\]*)*+"?)'
_ZERO = r"\A(?:false|-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?)\z"
_EMPTY = rf"{_ZERO}|\A(?:_|\[\s*\]|\{{\s*\}})\z"

_ENVELOPE_SCHEMA = "items array<struct<_status: string, _vlInfos: string, sentinel: boolean>>, broken string"
_SENTINEL = '{"sentinel":true}'
_STRICT_JSON_OPTIONS = (
    "allowSingleQuotes",
    "false",
    "allowNonNumericNumbers",
    "false",
    "columnNameOfCorruptRecord",
    "broken",
)


def matches_fast_path(body: str) -> str:
    """Check whether the body matches the fast path, which implies well-formed JSON with outcome ``ok``."""
    return f"{body} RLIKE {literal(_FAST_PATH_BODY)}"


def extract_fast_path_licences(body: str) -> str:
    field_arrays = (
        f"""regexp_extract_all({body}, '"{name}":"([^"]*)', 1)"""
        for name in LICENCE_JSON_KEYS.values()
    )
    return f"CAST(arrays_zip({', '.join(field_arrays)}) AS {_LICENCES_TYPE})"


def parse_envelope(body: str) -> str:
    """Parse the top level of a response body.

    For a string field, ``from_json`` returns non-string values as JSON text. To distinguish them from real strings,
    every string in the body, including keys, is first prefixed with an underscore.

    ``from_json`` also ignores trailing content after the first value. To detect it, the body is wrapped in an array
    and followed by a sentinel, which is parsed as the second element only if there is no trailing content.
    """
    return f"IF({is_json_object(body)}, {_parse_as_item(body, _ENVELOPE_SCHEMA)}, NULL)"


def is_json_object(body: str) -> str:
    """Check whether the body is a JSON object, assuming it is a single well-formed value."""
    return f"{body} RLIKE {literal(_BRACED)}"


def is_single_json_value(body: str) -> str:
    """Check whether the body is exactly one well-formed JSON value of any type, ignoring surrounding whitespace."""
    parsed = _parse_as_item(body, "items array<string>, broken string")
    return f"exists(array({parsed}), list -> list.broken IS NULL AND get(list.items, 1) <=> '{_SENTINEL}')"


def parse_licence_list(envelope: str) -> str:
    """Parse the licence array, or return null if it is not an array of objects and nulls."""
    licences_json = f"get({envelope}.items, 0)._vlInfos"
    struct_fields = ", ".join(f"_{name}: string" for name in LICENCE_JSON_KEYS.values())
    return f"IF(startswith({licences_json}, '['), from_json({licences_json}, 'array<struct<{struct_fields}>>'), NULL)"


def classify_outcome(body: str, envelope: str, items: str) -> str:
    status, licence_list = (
        f"get({envelope}.items, 0).{field}" for field in ("_status", "_vlInfos")
    )
    # A JSON null status and a missing status both parse as null, so check the object's keys to distinguish them.
    return f"""CASE
        WHEN {envelope}.broken IS NOT NULL OR get({envelope}.items, 1).sentinel IS NULL THEN 'error'
        WHEN NOT startswith({status}, '{{') THEN 'error'
        WHEN {status} IS NULL AND array_contains(json_object_keys({body}), 'status') THEN 'error'
        WHEN from_json({status}, '_statusCode string')._statusCode RLIKE {literal(_ZERO)} THEN 'no_record'
        WHEN {licence_list} IS NULL OR {licence_list} RLIKE {literal(_EMPTY)} THEN 'no_licences'
        WHEN forall({items}, item -> item IS NOT NULL) THEN 'ok'
        ELSE 'bad_list' END"""


def extract_parsed_licences(items: str) -> str:
    field_exprs = (
        f"IF(startswith(item._{name}, '_'), substr(item._{name}, 2), NULL)"
        for name in LICENCE_JSON_KEYS.values()
    )
    return f"CAST(transform({items}, item -> struct({', '.join(field_exprs)})) AS {_LICENCES_TYPE})"


def _parse_as_item(body: str, schema: str) -> str:
    prefixed_body = f"""regexp_replace({body}, {literal(_JSON_STRING)}, '"_$1')"""
    wrapped_body = f"""concat('{{"items":[', {prefixed_body}, ',{_SENTINEL}]}}')"""
    return f"from_json({wrapped_body}, '{schema}', map({literal_list(_STRICT_JSON_OPTIONS)}))"
