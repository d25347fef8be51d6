"""Validation and normalisation of the registry's identity key: an NRIC and a birth date, both strings."""

from string import ascii_lowercase, ascii_uppercase, digits

from roadworthy.functions.dates import parse_registry_date
from roadworthy.functions.sql import literal

IDENTITY_COLUMNS = ("nric", "birth")
HAS_IDENTITY = "nric IS NOT NULL AND birth IS NOT NULL"

# NRIC (identity number) format: a series letter, seven Unicode digits and an uppercase letter. A single trailing
# line feed is allowed.
_NRIC = r"\A[STFG]\p{Nd}{7}[A-Z]\n?\z"
_SEPARATORS = " \t\r\n-"


def nric_is_valid(nric: str) -> str:
    """Check whether the string matches the NRIC format, without trimming or checksum validation. Never null."""
    return f"coalesce({nric} RLIKE {literal(_NRIC)}, false)"


def birth_is_valid(birth: str) -> str:
    """Check whether the string is a valid calendar date in day-month-year format. Never null."""
    return f"({parse_registry_date(birth)} IS NOT NULL)"


def is_valid_identity(nric: str = "nric", birth: str = "birth") -> str:
    return f"({nric_is_valid(nric)} AND {birth_is_valid(birth)})"


def clean_nric(nric: str) -> str:
    """Remove whitespace and hyphens from an NRIC and convert ASCII letters to uppercase."""
    return f"translate({nric}, {literal(ascii_lowercase + _SEPARATORS)}, '{ascii_uppercase}')"


def format_mask(text: str) -> str:
    """Replace ASCII digits with ``9``, uppercase letters with ``A`` and lowercase letters with ``a``."""
    return f"translate({text}, '{digits + ascii_uppercase + ascii_lowercase}', '{'9' * 10 + 'A' * 26 + 'a' * 26}')"
