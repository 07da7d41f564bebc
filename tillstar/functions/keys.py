"""Deterministic surrogate keys derived from each row, so that facts need no dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_integer
from tillstar.tables import ID_SPAN

FILE_NUMBER_PATTERN = r"\(([0-9]+)\)"


def extract_file_number(file_name: Column) -> Column:
    """Extract the first ``(<digits>)`` number from a file name; 0 if it is missing or overflows a bigint."""
    return F.coalesce(
        F.regexp_extract(file_name, FILE_NUMBER_PATTERN, 1).try_cast("bigint"), F.lit(0)
    )


def parse_local_id(raw_id: Column, span: int = ID_SPAN) -> Column:
    """Parse a file-local id, returning null unless it is between 1 and ``span``."""
    local_id = parse_integer(raw_id)
    return F.when(local_id.between(1, span), local_id)


def global_id(file_id: Column, raw_id: Column, span: int = ID_SPAN) -> Column:
    """Compute ``file_id * span + local id``. Out-of-range ids return null, as they would overlap another file's."""
    return F.try_add(F.try_multiply(file_id, F.lit(span)), parse_local_id(raw_id, span))


def _nulls_to_empty(columns: Sequence[str]) -> list[Column]:
    return [F.expr(f"coalesce(`{name}`, '')") for name in columns]


def concat_key_columns(columns: Sequence[str]) -> Column:
    """Build the hash input for a content key: the values joined with ``|``, with nulls as empty strings."""
    return F.concat_ws("|", *_nulls_to_empty(columns))


def content_key(columns: Sequence[str]) -> Column:
    """Compute an unsigned CRC-32 hash key for entities that have no source id.

    Expect about a hundred collisions at a million entities; use ``wide_key`` to avoid them.
    """
    return F.crc32(concat_key_columns(columns))


def wide_key(entity: str, columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash key. Values are hashed separately, so an embedded ``|`` causes no delimiter collision."""
    return F.xxhash64(F.lit(entity), *_nulls_to_empty(columns))
