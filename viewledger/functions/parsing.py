"""Strict parsers for the API's string values. Malformed values become null.

Spark's built-in casts are lenient (they accept "2026-03" as a date), so each value is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_PATTERN = r" *[+-]?[0-9]{1,18} *"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z"
DURATION_PATTERN = (
    r"P(?=[0-9T])([0-9]+W)?([0-9]+D)?(T(?=[0-9])([0-9]+H)?([0-9]+M)?([0-9]+S)?)?"
)

# ISO 8601 duration units used by the API. It never returns years or months, so M always means minutes.
SECONDS_PER_UNIT = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}


def _parse_if_matches(text: str, pattern: str, parse_expr: str) -> Column:
    return F.expr(rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' THEN {parse_expr} END")


def parse_count(text: str) -> Column:
    """Parse a signed integer of up to 18 digits, allowing leading and trailing spaces."""
    return _parse_if_matches(text, COUNT_PATTERN, f"CAST({text} AS bigint)")


def parse_instant(text: str) -> Column:
    """Parse a valid UTC timestamp such as 2026-04-24T16:01:35Z, with optional fractional seconds."""
    return _parse_if_matches(text, TIMESTAMP_PATTERN, f"try_cast({text} AS timestamp)")


def parse_instant_date(text: str) -> Column:
    """Parse the date part of a UTC timestamp string."""
    return _parse_if_matches(
        text, TIMESTAMP_PATTERN, f"try_cast(left({text}, 10) AS date)"
    )


def parse_duration(text: str) -> Column:
    """Parse an ISO 8601 duration such as P1DT2H into whole seconds. Durations of 2^31 seconds or more become null."""
    # Doubles represent every total below 2^31 exactly and avoid overflow errors on arbitrarily long digit strings.
    seconds_expr = " + ".join(
        f"IF(contains({text}, '{unit}'), {unit_seconds} * double(regexp_extract({text}, '([0-9]++){unit}')), 0)"
        for unit, unit_seconds in SECONDS_PER_UNIT.items()
    )
    return _parse_if_matches(text, DURATION_PATTERN, f"try_cast({seconds_expr} AS int)")
