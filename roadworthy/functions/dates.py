"""Date parsing and formatting, and UTC time bucketing that is independent of the session time zone."""

from datetime import UTC, date, datetime, time

from roadworthy.functions.sql import literal

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_YEAR = "((?!0000)[0-9]{4})"
_REGISTRY_DATE = rf"\A(?: (?=[0-9]-))?([0-9]{{1,2}})(-)([0-9]{{1,2}})-{_YEAR}\z"
_DAY_FIRST = rf"\A *([0-9]{{1,2}})([-/])([0-9]{{1,2}})\2{_YEAR} *\z"
_YEAR_FIRST = rf"\A *{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}} *\z"


def _parse_day_first_date(text: str, pattern: str) -> str:
    year_first = f"regexp_replace({text}, {literal(pattern)}, '$4-$3-$1')"
    return f"IF({text} RLIKE {literal(pattern)}, try_cast({year_first} AS date), NULL)"


def parse_registry_date(text: str) -> str:
    """Parse a day-month-year date, the only format the registry accepts, or return null if it is invalid.

    Day and month may be single digits, and a single-digit day may be padded with a space.
    """
    return _parse_day_first_date(text, _REGISTRY_DATE)


def readable_date(text: str) -> str:
    """Parse a day-month-year, day/month/year or year-month-day date, ignoring surrounding spaces, or return null."""
    return f"IF({text} RLIKE {literal(_YEAR_FIRST)}, try_cast({text} AS date), {_parse_day_first_date(text, _DAY_FIRST)})"


def format_registry_date(date_expr: str) -> str:
    """Format a date in the registry's format, e.g. ``01-02-1980``."""
    return f"date_format({date_expr}, 'dd-MM-yyyy')"


def time_bucket(timestamp: str, bucket_seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains the timestamp, counted from the Unix epoch."""
    return f"floor(unix_seconds({timestamp}) / {bucket_seconds})"


def utc_epoch_day(timestamp: str) -> str:
    """Return the timestamp's UTC date as days since the Unix epoch."""
    return f"CAST({time_bucket(timestamp, SECONDS_PER_DAY)} AS int)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date({utc_epoch_day(timestamp)})"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's UTC month."""
    return f"trunc({utc_date(timestamp)}, 'month')"


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month that is ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def trailing_months(day: date, num_months: int) -> list[date]:
    """Return the start dates of the ``num_months`` months up to and including the month of ``day``, oldest first."""
    return [month_start(day, offset) for offset in range(1 - num_months, 1)]


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), UTC)
