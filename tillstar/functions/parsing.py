"""Parse staged strings as numbers and dates. Malformed input returns null and never fails a job.

Spark's casts accept more than the export format allows (non-ASCII digits, control characters, ISO
dates) and depend on session settings, so each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE = r"[ \t\r\n]*+"
_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

INTEGER = rf"\A{_WHITESPACE}[+-]?[0-9]++(?:\.[0-9]*+)?{_WHITESPACE}\z"
DECIMAL_PATTERN = (
    rf"\A{_WHITESPACE}[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?{_WHITESPACE}\z"
)
# Values that equal zero but fail the cast: an all-zero mantissa, or a negative exponent large enough to underflow.
ZERO_OR_UNDERFLOW_PATTERN = rf"\A{_WHITESPACE}[+-]?(?:(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++|{_MANTISSA}[eE]-0*+[0-9]{{5,}}){_WHITESPACE}\z"
MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a signed integer, truncating any fractional part (``12.7`` becomes 12)."""
    return F.when(
        text.rlike(INTEGER), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to the scale of ``data_type``."""
    return F.coalesce(
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type)),
        F.when(text.rlike(ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(data_type)),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in month/day/year format, with no leading or trailing characters."""
    year = F.substring_index(text, "/", -1)
    month_and_day = F.substring_index(text, "/", 2)
    iso_date = F.concat_ws("-", year, F.replace(month_and_day, F.lit("/"), F.lit("-")))
    return F.when(text.rlike(MONTH_DAY_YEAR_PATTERN), iso_date.try_cast("date"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark type. For ``string``, the input is returned unchanged."""
    if data_type == "string":
        return text
    if data_type == "date":
        return parse_date(text)
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    if data_type.startswith("decimal"):
        return parse_decimal(text, data_type)
    raise ValueError(f"staged text cannot be read as {data_type}")
