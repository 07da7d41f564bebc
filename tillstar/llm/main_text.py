"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages with adjacent URLs share a template. Their lines are aligned by longest common subsequence (LCS), and
the shared lines are treated as the template. This works without markup hints, but has two failure modes:
adverts and comments differ between pages, and articles may quote each other. Markup, where available,
corrects both: lines marked as boilerplate (``FURNITURE``) are always dropped and article paragraphs are always kept.

Only URLs and line hashes are sorted. A page's HTML is shuffled only if the diff changes its text.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.alignment import find_lcs_indices
from tillstar.llm.corpus import ROW_KEY_SCHEMA, apply_row_changes, row_key
from tillstar.llm.html_lines import FURNITURE, UNDECIDED, Line, extract_page_lines
from tillstar.llm.text import decode_strings
from tillstar.operators.batches import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
)
from tillstar.operators.joins import lookup_join
from tillstar.operators.ranking import add_running_totals
from tillstar.sources.scratch import ScratchSpace, materialize

TILE_PAGES = 128
"""Number of adjacent pages a task aligns at a time, regardless of site size."""

_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
)
_OUTLINE_DTYPE = np.dtype([("checksum", "<u4"), ("length", "<u4"), ("role", "u1")])
_DIFF_SCHEMA = "digest binary, partner_id bigint, partner_outline binary, cut array<bigint>, is_open boolean"
_WINDOW_GROWTH_FACTOR = 4


def _lines(html: str, trust_markup: bool) -> list[Line]:
    lines = extract_page_lines(html)
    return lines if trust_markup else [Line(line.text, UNDECIDED) for line in lines]


def _build_outline_batch(trust_markup: bool, batch: pa.RecordBatch) -> Columns:
    rows = []
    for host, html in zip(decode_strings(batch["host"]), decode_strings(batch["html"])):
        lines = _lines(html, trust_markup)
        outline = np.array(
            [(zlib.crc32(text.encode()), len(text), role) for text, role in lines],
            _OUTLINE_DTYPE,
        )
        content = f"{host}/".encode() + outline[outline["role"] != FURNITURE].tobytes()
        rows.append(
            (outline.tobytes(), hashlib.blake2b(content, digest_size=16).digest())
        )
    return batch["key"], batch["host"], batch["path"], *rows_to_columns(rows)


def _get_line_hashes(outline: bytes) -> np.ndarray:
    lines = np.frombuffer(outline, _OUTLINE_DTYPE)
    return lines["length"].astype(np.int64) << 32 | lines["checksum"]


def _find_shared_line_indices(outline: bytes, other: bytes) -> np.ndarray:
    return find_lcs_indices(_get_line_hashes(outline), _get_line_hashes(other))


def _neighbour_sort_key(page: dict, other: dict) -> tuple[int, int, int]:
    """Order neighbours by distance, then by longest common path prefix, then by position."""
    common_prefix = os.path.commonprefix([other["path"], page["path"]])
    return abs(other["number"] - page["number"]), -len(common_prefix), other["number"]


def _diff_page(page: dict, neighbours: list[dict]) -> tuple:
    """Diff a page against its nearest non-duplicate neighbour. If all are duplicates, set ``is_open`` for a retry."""
    roles = np.frombuffer(page["outline"], _OUTLINE_DTYPE)["role"]
    content_indices = np.flatnonzero(roles != FURNITURE)
    neighbours = [other for other in neighbours if other["host"] == page["host"]]
    for other in sorted(neighbours, key=partial(_neighbour_sort_key, page)):
        shared_indices = _find_shared_line_indices(page["outline"], other["outline"])
        if (roles[shared_indices] != FURNITURE).sum() < len(content_indices):
            template_indices = content_indices.searchsorted(
                shared_indices[roles[shared_indices] == UNDECIDED]
            )
            return (
                page["digest"],
                other["key"]["id"],
                other["outline"],
                template_indices,
                False,
            )
    return (
        page["digest"],
        None,
        None,
        np.zeros(0, int),
        bool(neighbours and len(content_indices)),
    )


def _diff_tile(batches: Batches) -> Iterator[Columns]:
    pages = [page for batch in batches for page in batch.to_pylist()]
    yield rows_to_columns(
        _diff_page(page, pages[max(0, i - 1) : i] + pages[i + 1 : i + 2])
        for i, page in enumerate(pages)
        if page["is_home"]
    )


def _diff_pairs(batch: pa.RecordBatch) -> Columns:
    pairs = zip(batch["page"].to_pylist(), batch["other"].to_pylist())
    return rows_to_columns(
        (*_diff_page(page, [other]), _neighbour_sort_key(page, other))
        for page, other in pairs
    )


def _add_page_key(pages: DataFrame) -> DataFrame:
    return pages.select(
        row_key("page_id", "url", "html"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )


def _build_outlines(pages: DataFrame, trust_markup: bool) -> DataFrame:
    """Build an outline for each page with a host. Same-host pages that match apart from boilerplate share a ``digest``."""
    host, path = (
        F.regexp_extract(F.trim("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    pages_with_host = pages.select(
        "key", F.lower(host).alias("host"), path.alias("path"), "html"
    ).filter("host != ''")
    schema = (
        f"{ROW_KEY_SCHEMA}, host string, path string, outline binary, digest binary"
    )
    return map_batches(
        pages_with_host, partial(_build_outline_batch, trust_markup), schema
    )


def _diff_adjacent_pages(numbered_pages: DataFrame) -> DataFrame:
    # Replicate each tile's first and last page into the adjacent tile so that boundary pages have both neighbours.
    tiles = [F.expr(f"(number + {offset}) div {TILE_PAGES}") for offset in (0, -1, 1)]
    tiled_pages = numbered_pages.select(
        "*", F.explode(F.array_distinct(F.array(*tiles))).alias("tile")
    )
    tiled_pages = tiled_pages.withColumn("is_home", F.col("tile") == tiles[0])
    return map_groups(tiled_pages, ["tile"], _diff_tile, _DIFF_SCHEMA, order=["number"])


def _diff_distant_pages(
    numbered_pages: DataFrame, unresolved: DataFrame, searched_radius: int
) -> DataFrame:
    """Retry with a wider window the pages that had only duplicates within ``searched_radius``."""
    radius = searched_radius * _WINDOW_GROWTH_FACTOR
    offsets = f"concat(sequence({-radius}, {-searched_radius - 1}), sequence({searched_radius + 1}, {radius}))"
    probes = numbered_pages.join(unresolved, "digest", "left_semi").selectExpr(
        "struct(*) as page", f"explode({offsets}) as step"
    )
    probes = probes.selectExpr("page", "page.host", "page.number + step as number")
    pairs = probes.join(
        numbered_pages.selectExpr("struct(*) as other", "host", "number"),
        ["host", "number"],
    )
    pair_diffs = map_batches(
        pairs.select("page", "other"),
        _diff_pairs,
        f"{_DIFF_SCHEMA}, remoteness array<bigint>",
    )
    best_diff = F.min_by(
        F.struct(*unresolved.columns), F.struct("is_open", "remoteness")
    )
    return pair_diffs.groupBy("digest").agg(best_diff.alias("best")).select("best.*")


def _compute_page_diffs(outlines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``partner_id``, ``partner_outline`` and the line indices to remove (``cut``) per ``digest`` with a partner.

    The indices skip boilerplate lines, so they are valid for every page with that digest.
    """
    first_page = F.min_by(F.struct(*outlines.columns), F.struct("path", "key"))
    unique_pages = scratch.keep(
        outlines.groupBy("digest").agg(first_page.alias("first")).select("first.*")
    )
    order = [F.col("host"), F.col("path"), F.col("key")]
    numbered_pages = scratch.keep(
        add_running_totals(unique_pages, order, {"number": F.lit(1)}, keep=scratch.keep)
    )
    all_diffs = latest_diffs = scratch.keep(_diff_adjacent_pages(numbered_pages))
    searched_radius = 1
    while not (unresolved := latest_diffs.filter("is_open")).isEmpty():
        latest_diffs = scratch.keep(
            _diff_distant_pages(numbered_pages, unresolved, searched_radius)
        )
        all_diffs = all_diffs.union(latest_diffs)
        searched_radius = searched_radius * _WINDOW_GROWTH_FACTOR
    return all_diffs.filter("partner_outline is not null").drop("is_open")


def _find_shared_lines_batch(batch: pa.RecordBatch) -> Columns:
    pairs = zip(batch["outline"].to_pylist(), batch["partner_outline"].to_pylist())
    return (
        batch["key"].field("id"),
        batch["partner_id"],
        [_find_shared_line_indices(outline, other or b"") for outline, other in pairs],
    )


def find_shared_lines(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``partner_id`` and the ``shared`` line indices for each distinct page with a host.

    Same-host pages that match apart from boilerplate are represented by the first in path order and share
    its partner. The partner is the nearest preceding or following page, with ties broken by the longer common
    path prefix, then by the earlier position. A neighbour that contains the page's entire text is skipped as a
    duplicate, so a page has no partner only if every other page on its host is a duplicate.
    """
    with ScratchSpace(pages.sparkSession) as scratch:
        outlines = scratch.keep(_build_outlines(_add_page_key(pages), trust_markup))
        distinct_outlines = outlines.select("key", "digest", "outline").distinct()
        paired = lookup_join(
            distinct_outlines,
            _compute_page_diffs(outlines, scratch),
            ["digest"],
            ["key"],
            how="left",
            hot_in=outlines,
        )
        return materialize(
            map_batches(
                paired,
                _find_shared_lines_batch,
                "page_id bigint, partner_id bigint, shared array<bigint>",
            )
        )


def _extract_text_batch(trust_markup: bool, batch: pa.RecordBatch) -> Columns:
    texts = []
    for html, template_indices in zip(
        decode_strings(batch["html"]), batch["template"].to_pylist()
    ):
        lines, excluded = (
            line for line in _lines(html, trust_markup) if line.role != FURNITURE
        ), set(template_indices or ())
        texts.append(
            "\n".join(line.text for i, line in enumerate(lines) if i not in excluded)
        )
    return batch["key"].field("id"), batch["url"], texts


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Map each row of ``page_id``, ``url`` and ``html`` to ``page_id``, ``url`` and ``text``, with one line per block.

    For a page without a partner (see ``find_shared_lines``), such as one with no URL, only lines marked up
    as boilerplate are removed. Null ``html`` yields empty text, and pages are never truncated. Duplicate rows
    and null ids are processed normally, other columns are ignored, and empty input yields empty output.

    Args:
        trust_markup: if False, remove exactly the shared lines. Use this for sites with misleading markup.
    """
    pages = _add_page_key(pages)
    with ScratchSpace(pages.sparkSession) as scratch:
        outlines = scratch.keep(_build_outlines(pages, trust_markup))
        removals = (
            _compute_page_diffs(outlines, scratch)
            .filter("size(cut) > 0")
            .select("digest", "cut")
        )
        removals = lookup_join(
            outlines.select("key", "digest").distinct(),
            removals,
            ["digest"],
            spread_by=["key"],
            hot_in=outlines,
        )
        removals = materialize(removals.select("key", "cut"))
    annotated_pages = apply_row_changes(
        pages.withColumn("template", F.lit(None).cast("array<bigint>")),
        F.col("key"),
        removals,
        lambda matched: matched.withColumn(
            "row", F.col("row").withField("template", F.col("cut"))
        ),
    )
    return map_batches(
        annotated_pages,
        partial(_extract_text_batch, trust_markup),
        "page_id bigint, url string, text string",
    )
