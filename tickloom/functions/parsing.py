"""Strict parsers for numbers and dates in vendor data. Malformed values become null.

Spark's built-in casts are lenient (they accept ``1d``, ``nan`` or ``2024-1``), so a regex validates the input first.
"""

from __future__ import annotations

from tickloom.functions.numeric import finite

_DECIMAL = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_COMPACT_DATE = r"\A(?!0000)(\d{4})(\d{2})(\d{2})\z"
_DAY_FIRST_DATE = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def parse_decimal(text: str) -> str:
    """Parse a finite decimal number, allowing a sign, an exponent and surrounding spaces."""
    number = f"try_cast({text} AS double)"
    # Overflow requires an exponent or hundreds of digits, so other values skip the finiteness check's second cast.
    cannot_overflow = f"octet_length({text}) < 300 AND NOT (contains({text}, 'e') OR contains({text}, 'E'))"
    return f"IF({text} RLIKE r'{_DECIMAL}', IF({cannot_overflow}, {number}, {finite(number)}), NULL)"


def parse_percent(text: str) -> str:
    """Parse a percentage as a fraction: ``1.15%`` and ``1.15`` both become 0.0115."""
    number = f"trim(TRAILING '%' FROM trim({text}))"
    return f"({parse_decimal(number)} / 100)"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format."""
    return f"IF({text} RLIKE r'{_ISO_DATE}', try_cast({text} AS date), NULL)"


def parse_day_first_date(text: str) -> str:
    """Parse a date in day/month/year format, with or without zero padding."""
    return _parse_date_with_pattern(text, _DAY_FIRST_DATE, "$3-$2-$1")


def parse_compact_date(text: str) -> str:
    """Parse a date in yyyyMMdd format."""
    return _parse_date_with_pattern(text, _COMPACT_DATE, "$1-$2-$3")


def _parse_date_with_pattern(text: str, pattern: str, replacement: str) -> str:
    return f"IF({text} RLIKE r'{pattern}', try_cast(regexp_replace({text}, r'{pattern}', '{replacement}') AS date), NULL)"
