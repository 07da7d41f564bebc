"""Primary and foreign key checks, run as Spark jobs because files cannot enforce constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.errors import VerificationError
from tillstar.operators.frames import union_with_label, union_all
from tillstar.operators.joins import is_broadcastable, lookup_join, bitmap_prefilter
from tillstar.sources.scratch import Materializer
from tillstar.tables import Table

MAX_ERROR_EXAMPLES = 5


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``VerificationError`` with example rows if there are any violations."""
    examples = violations.limit(MAX_ERROR_EXAMPLES).collect()
    if examples:
        raise VerificationError(
            f"{message}, for example {[tuple(row) for row in examples]}"
        )


def _id_bitmap_sql(column: str, mask_alias: str) -> list[str]:
    """Return SQL for an id's 64-id bucket (``run``) and bit mask, so that adjacent ids can be shuffled as one row."""
    return [
        f"{column} >> 6 as run",
        f"shiftleft(1L, int({column} & 63)) as {mask_alias}",
    ]


def require_unique_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ``VerificationError`` if any table has a null or duplicate primary key."""
    keys = union_with_label(
        "table_name",
        {
            table.name: df.selectExpr(f"{table.id} as key")
            for table, df in tables.items()
        },
    )
    if dict(keys.dtypes)["key"] == "bigint":
        buckets = keys.selectExpr("table_name", *_id_bitmap_sql("key", "bit")).groupBy(
            "table_name", "run"
        )
        if (
            buckets.agg(F.expr("count(*) <=> bit_count(bit_or(bit)) as sound"))
            .filter("not sound")
            .isEmpty()
        ):
            return
    counts = keys.groupBy("table_name", "key").count()
    require_no_violations(
        counts.filter("count > 1 or key is null"), "keys are null or repeated"
    )


def references(
    df: DataFrame, fk_columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Unpivot to one row per non-null foreign key: the passthrough columns, ``column_name`` and ``missing_id``."""
    return df.unpivot(
        list(passthrough_columns), list(fk_columns), "column_name", "missing_id"
    ).filter("missing_id is not null")


def find_missing_keys(df: DataFrame, targets: Mapping[Table, DataFrame]) -> DataFrame:
    """Return the distinct foreign keys missing from the target tables, as ``column_name`` and ``missing_id``.

    Ids are aggregated into bitmaps before the shuffle, so a hot key contributes only one row per task.
    """
    fk_masks = references(df, [table.id for table in targets]).selectExpr(
        "column_name", *_id_bitmap_sql("missing_id", "used")
    )
    pk_masks = {
        table.id: target.selectExpr(*_id_bitmap_sql(table.id, "known"))
        for table, target in targets.items()
    }
    buckets = union_all([fk_masks, union_with_label("column_name", pk_masks)]).groupBy(
        "column_name", "run"
    )
    missing_bitmaps = buckets.agg(
        F.expr("bit_or(used) & ~coalesce(bit_or(known), 0) as missing")
    ).filter("missing != 0")
    missing_bits = missing_bitmaps.selectExpr(
        "*", "explode(sequence(0, 63)) as place"
    ).filter("getbit(missing, place) = 1")
    return missing_bits.selectExpr(
        "column_name", "shiftleft(run, 6) | place as missing_id"
    )


def require_referential_integrity(
    df: DataFrame, targets: Mapping[Table, DataFrame]
) -> None:
    """Raise ``VerificationError`` if any non-null foreign key is missing from its target table."""
    require_no_violations(find_missing_keys(df, targets), "references do not resolve")


def find_broken_references(
    df: DataFrame,
    targets: Mapping[Table, DataFrame],
    passthrough_columns: list[str],
    keep: Materializer,
) -> DataFrame:
    """Return one row per orphaned foreign key: ``column_name``, ``missing_id`` and the passthrough columns.

    Joins against the missing ids rather than the target tables. If there are too many missing ids to
    broadcast, a bitmap prefilter drops most valid references before the shuffle.
    """
    missing_keys = keep(find_missing_keys(df, targets))
    foreign_keys = references(df, [table.id for table in targets], *passthrough_columns)
    if not is_broadcastable(missing_keys):
        foreign_keys = keep(bitmap_prefilter(foreign_keys, missing_keys))
    return lookup_join(
        foreign_keys,
        missing_keys,
        missing_keys.columns,
        spread_by=passthrough_columns,
        how="left_semi",
    )
