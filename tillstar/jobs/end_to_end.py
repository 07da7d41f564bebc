"""Run the resumable pipeline from a CSV folder through staging and the star schema to the marts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.audits.layers import LAYERS, REVENUE, layer_row_counts, table_sizes
from tillstar.errors import VerificationError
from tillstar.jobs.marts import write_marts
from tillstar.jobs.staging import write_staging
from tillstar.jobs.star import write_star
from tillstar.plans.staged import DEFAULT_RULES, StarRules
from tillstar.plans.star import StarSchema
from tillstar.sources.archive import restore_exports
from tillstar.sources.exports import is_export
from tillstar.sources.listing import list_files
from tillstar.sources.locations import Source, Target, open_target, read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.tables import EXPORT_ARCHIVE, STAGING

log = logging.getLogger(__name__)


def _compute_input_fingerprint(listing: DataFrame, rules: StarRules) -> str:
    """Return a fingerprint that changes when the rules change or any listing row is added, removed or modified."""
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*listing.columns))
    ).first()
    return f"{count} files, digest {digest}, {rules}"


def _get_pending_layers(warehouse: Warehouse, fingerprint: str) -> list[str]:
    """Return the first layer that was not built from this input, and all downstream layers."""
    stamps, layers = warehouse.stamps(), list(LAYERS)
    for index, tables in enumerate(LAYERS.values()):
        if not all(
            stamps.get(table.name) == fingerprint and warehouse.has(table)
            for table in tables
        ):
            return layers[index:]
    return []


def _verify_revenue(warehouse: Warehouse) -> None:
    revenue_by_table = dict(
        table_sizes(warehouse, REVENUE).select("table_name", "revenue").collect()
    )
    if len(set(revenue_by_table.values())) != 1:
        raise VerificationError(
            f"the revenue differs between the layers: {revenue_by_table}"
        )


def _build_layers(
    warehouse: Warehouse,
    get_listing: Callable[[], DataFrame],
    files: Callable[[], DataFrame],
    only: str | None,
    rules: StarRules,
) -> DataFrame:
    """Build the selected layer or all pending layers. Input files are listed and opened only when needed."""
    if only is not None and only not in LAYERS:
        raise ValueError(f"the layers are {', '.join(LAYERS)}, not {only}")
    fingerprint = None if only else _compute_input_fingerprint(get_listing(), rules)
    builders = {
        "staging": lambda: write_staging(warehouse, files(), fingerprint),
        "star": lambda: write_star(
            warehouse, warehouse.read(STAGING), rules, fingerprint
        ),
        "mart": lambda: write_marts(warehouse, StarSchema(warehouse), fingerprint),
    }
    for layer in [only] if only else _get_pending_layers(warehouse, fingerprint):
        log.info("building the %s layer in %s", layer, warehouse.root)
        builders[layer]()
    if only in (None, "mart"):
        _verify_revenue(warehouse)
    return layer_row_counts(warehouse.spark, warehouse)


def csv_to_marts(
    spark: SparkSession,
    folder: str,
    target: Target = None,
    only: str | None = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the staging, star and mart layers in order, each from the stored upstream layer, and return row counts.

    Each layer is stamped with its input fingerprint, so a restart skips completed layers,
    while a change to the folder triggers a full rebuild. A failed layer aborts the run.

    Args:
        only: ``staging``, ``star`` or ``mart``, to build only that layer, even if it is already complete.
    """
    files = list_files(spark, folder)
    listing = files.filter(is_export(F.col("file_name"))).drop("path")
    return _build_layers(
        open_target(spark, target), lambda: listing, lambda: files, only, rules
    )


def archive_to_marts(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    only: str | None = None,
    rules: StarRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the ``csv_to_marts`` pipeline on an export archive, restoring it only if staging must be built."""
    return _build_layers(
        open_target(spark, target),
        lambda: read_table(spark, source, EXPORT_ARCHIVE),
        lambda: list_files(spark, restore_exports(spark, source)),
        only,
        rules,
    )
