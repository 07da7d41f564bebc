"""Standardise country names, choosing each canonical spelling by frequency."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import normalise_for_matching
from tillstar.operators.batches import Columns, rows_to_columns, map_batches
from tillstar.operators.frames import explode_structs, union_all
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import add_running_totals
from tillstar.plans.star import StarSchema
from tillstar.sources.locations import Source, Target, open_target
from tillstar.sources.scratch import Materializer, materialize
from tillstar.tables import DIMENSIONS, Table

COUNTRY_SPELLINGS = Table(
    "country_spellings",
    {"country": "string", "row_count": "bigint", "clean_country": "string"},
    key=("country",),
)
DIMENSIONS_WITH_COUNTRY = tuple(
    dimension for dimension in DIMENSIONS if "country" in dimension.columns
)

TYPO_RATIO = 5
"""A correction must be at least this many times as frequent as the typo it replaces."""


def _compute_prefix_digests(text: str) -> list[bytes]:
    hasher = hashlib.blake2b(digest_size=16)
    digests = [hasher.digest()]
    for character in text:
        hasher.update(character.encode())
        digests.append(hasher.digest())
    return digests


def _generate_edit_patterns(batch: pa.RecordBatch) -> Columns:
    """Build a pattern for each character and gap (insertion point) by concatenating its prefix and suffix digests."""
    rows = []
    for form in batch["form"].to_pylist():
        prefixes, suffixes = (
            _compute_prefix_digests(form),
            _compute_prefix_digests(form[::-1])[::-1],
        )
        rows.append(
            [list(map(bytes.__add__, prefixes, suffixes[offset:])) for offset in (1, 0)]
        )
    return batch["rank"], batch["weight"], *rows_to_columns(rows)


def find_typo_corrections(
    forms: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Map each typo to its ``target``: the highest-weight form at edit distance 1 that satisfies ``TYPO_RATIO``.

    Two forms are one edit apart if a character pattern of one matches a character or gap pattern of the
    other. Only the highest-weight form per pattern can be a target, so only that form is joined back.
    Patterns are fixed-size hashes rather than text, so time and space are linear in a form's length.

    Args:
        forms: distinct, non-empty strings in ``form`` with their ``weight``.
    """
    sort_order = [F.desc("weight"), F.col("form")]
    ranked = keep(
        add_running_totals(
            forms.select("form", "weight"), sort_order, {"rank": F.lit(1)}, keep=keep
        )
    )
    pattern_arrays = map_batches(
        ranked,
        _generate_edit_patterns,
        "rank bigint, weight bigint, characters array<binary>, gaps array<binary>",
    )
    unpivoted = pattern_arrays.select(
        "rank",
        "weight",
        explode_structs(
            ["characters as all, false as gap", "gaps as all, true as gap"]
        ),
    )
    patterns = keep(
        unpivoted.select("rank", "weight", "gap", F.explode("all").alias("pattern"))
    )

    candidates = patterns.filter(F.col("weight") >= TYPO_RATIO).groupBy(
        "pattern", F.col("gap").alias("offers_gap")
    )
    matches = patterns.join(
        candidates.agg(
            F.min("rank").alias("best"), F.max("weight").alias("best_weight")
        ),
        "pattern",
    )
    typos = matches.filter(
        f"not (gap and offers_gap) and best_weight >= {TYPO_RATIO} * weight"
    )
    best_matches = keep(
        typos.groupBy("rank").agg(F.min("best").alias("best")).join(ranked, "rank")
    )
    targets = ranked.selectExpr("rank as best", "form as target")
    return lookup_join(best_matches, targets, ["best"], spread_by=["rank"]).select(
        "form", "target"
    )


def clean_countries(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write and return the mapping from each country spelling in the dimensions to its canonical spelling.

    Spellings that differ only in case or surrounding spaces share a normalised form. A rare form one edit
    away from a common one is treated as a typo of it. Each form's most frequent spelling is canonical.
    """
    warehouse = open_target(spark, target)
    star = StarSchema.open(spark, source)
    countries = union_all(
        star.table(dimension).select("country") for dimension in DIMENSIONS_WITH_COUNTRY
    ).dropna()
    with warehouse.update() as update:
        country_counts = countries.groupBy("country").agg(
            F.count("*").alias("row_count")
        )
        spellings = update.keep(
            country_counts.withColumn("form", normalise_for_matching("country"))
        )
        grouped_spellings = spellings.dropna().groupBy(
            "form", F.trim("country").alias("text")
        )
        trimmed_counts = grouped_spellings.agg(F.sum("row_count").alias("rows"))
        forms = update.keep(
            trimmed_counts.groupBy("form").agg(
                F.sum("rows").alias("weight"),
                F.expr("min((-rows, text)).text as usual"),
            )
        )
        targets = forms.join(find_typo_corrections(forms, update.keep), "form", "left")
        targets = targets.selectExpr("form", "coalesce(target, form) as target")
        canonical_names = forms.selectExpr("form as target", "usual as clean_country")
        mapping = update.keep(
            lookup_join(targets, canonical_names, ["target"], spread_by=["form"])
        )
        update.write(
            COUNTRY_SPELLINGS,
            lookup_join(
                spellings, mapping, ["form"], spread_by=["country"], how="left"
            ),
        )
    return warehouse.read(COUNTRY_SPELLINGS)
