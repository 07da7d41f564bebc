"""An append-only journal of each job's sales changes, which streams can consume even though loads rewrite files."""

from __future__ import annotations

from tillstar.operators.totals import MEASURES, negate_totals, aggregate_sales
from tillstar.operators.upsert import versions
from tillstar.sources.warehouse import WarehouseTransaction
from tillstar.tables import FACT_SALES, Table

_STORE_DAY_COLUMNS = {"store_id": "bigint", "sale_date": "date"}

SALES_JOURNAL = Table("sales_journal", _STORE_DAY_COLUMNS | MEASURES)
"""Signed deltas by store and day, which sum to the fact table's totals."""


def append_sales_journal(update: WarehouseTransaction, rebuilt: bool = False) -> None:
    """Append the deltas of the transaction's sales upsert or, after a rebuild, a full reversal and the new totals."""
    if not update.warehouse.has(SALES_JOURNAL):
        update.append(
            SALES_JOURNAL,
            aggregate_sales(update.read(FACT_SALES), *_STORE_DAY_COLUMNS),
            batch=0,
        )
        return
    if rebuilt:
        before = update.read(SALES_JOURNAL)
        after = aggregate_sales(update.read(FACT_SALES), *_STORE_DAY_COLUMNS)
    else:
        before, after = (
            aggregate_sales(sales, *_STORE_DAY_COLUMNS)
            for sales in versions(update, FACT_SALES)
        )
    entries = after.unionByName(negate_totals(before)).hint("rebalance")
    update.append(SALES_JOURNAL, entries, update.warehouse.next_batch(SALES_JOURNAL))
