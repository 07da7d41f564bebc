"""Column expressions for names and other strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space separator, skipping nulls."""
    return F.concat_ws(" ", "first_name", "last_name")


def blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalise_for_matching(text: Column | str) -> Column:
    """Normalise text for record matching: trim spaces, lowercase and convert empty strings to null."""
    return blank_to_null(F.lower(F.trim(text)))


def extract_digits(text: Column | str) -> Column:
    """Extract the digits 0-9 from a string, such as a phone number; null if there are none."""
    return blank_to_null(F.regexp_replace(text, "[^0-9]+", ""))


def percent_encode(text: Column, characters: str) -> Column:
    """Encode ``%`` and the given ASCII characters as ``%XX``, so that distinct inputs stay distinct."""
    for character in "%" + characters:
        text = F.replace(text, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return text
