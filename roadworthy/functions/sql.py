"""Escape Python values and column names for safe use in Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

LiteralValue = str | int | date | datetime | None

# Window frames.
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FULL_PARTITION_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Escape "$" because Spark substitutes "${name}" variables before parsing, even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def literal(value: LiteralValue) -> str:
    """Format a value as a SQL literal. Naive datetimes are treated as UTC."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case int():
            return str(value)
        case datetime():
            instant = value if value.tzinfo else value.replace(tzinfo=UTC)
            return (
                f"timestamp_micros({(instant - _EPOCH) // timedelta(microseconds=1)})"
            )
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"No SQL literal for {type(value).__name__}")


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Format values as comma-separated SQL literals, e.g. for an ``IN (...)`` clause."""
    return ", ".join(map(literal, values))


def string_array(values: Iterable[str]) -> str:
    """Build an ``array<string>`` expression that keeps its type even when empty."""
    return f"CAST(array({literal_list(values)}) AS array<string>)"


def map_lookup(expression: str, mapping: Mapping[str, LiteralValue]) -> str:
    """Build a CASE expression that looks up ``expression`` in ``mapping`` and returns null if there is no match."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(value)}" for key, value in mapping.items()
    )
    return f"CASE {expression} {branches} END"


def quoted(column: str) -> str:
    """Quote a column name as one identifier. Rejects names containing "${", which triggers variable substitution."""
    if "${" in column:
        raise ValueError("A column name with ${ cannot be written in SQL text")
    return "`" + column.replace("`", "``") + "`"


def names(columns: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, columns))
