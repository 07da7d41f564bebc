"""Approximate nearest neighbour search by inner product, using multiple shifted Hilbert curves.

Spark sorts all vectors by their key on each curve and splits them into equal-sized blocks, so duplicate
vectors do not cause partition skew. Each query is scored against the blocks within a window around its
position. Candidates from all curves are then merged and ranked by exact inner product.

The window is calibrated on a sample of the queries: it is the narrowest that reaches the target recall.
Clustered vectors need only narrow windows. Vectors spread uniformly over many dimensions require
scanning a large part of the table, which costs as much as an exact search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.hilbert import HilbertCurve, lift_to_sphere
from tillstar.operators.batches import Batches, Columns, map_batches, map_groups
from tillstar.operators.ranking import add_running_totals
from tillstar.sources.scratch import ScratchSpace, materialize

_HITS_SCHEMA = "query_id bigint, ids array<bigint>, scores array<double>"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building the Hilbert curves and calibrating the search window.

    Attributes:
        recall: target fraction of true neighbours that the sampled queries must find.
        sample_vectors: maximum sample size for fitting the projections. All vectors are still indexed.
        sample_queries: maximum number of queries searched exactly to calibrate the window.
    """

    curves: int = 8
    dimensions: int = 12
    block_vectors: int = 2048
    recall: float = 0.95
    sample_vectors: int = 4096
    sample_queries: int = 256


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _sample_vectors(vectors: DataFrame, count: int) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id")).limit(count)


def _to_padded_matrix(
    rows: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a float64 matrix of the vectors, right-padded with zeros to ``width``."""
    lengths = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(rows), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return rows["vec_id"].to_numpy(), matrix


def _find_top_k_in_block(
    queries: tuple[np.ndarray, np.ndarray],
    block: tuple[np.ndarray, np.ndarray],
    count: int,
) -> Columns:
    """Return the top ``count`` vectors in a block for each query, excluding self-matches.

    Rounding in the matrix product varies between blocks, so it is only used to select candidates. Final scores
    are summed in dimension order, so identical vectors get identical scores in every block.
    """
    (query_ids, query_vectors), (ids, vectors) = queries, block
    is_not_self = query_ids[:, None] != ids
    approx_scores = np.where(is_not_self, query_vectors @ vectors.T, -np.inf)
    kth = max(0, len(ids) - count)
    tolerance = (
        1e-12
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    query_idx, vector_idx = (
        is_not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance)[:, None]
        )
    ).nonzero()
    scores = np.zeros(len(query_idx))
    for query_dim, vector_dim in zip(query_vectors.T, vectors.T):
        scores += query_dim[query_idx] * vector_dim[vector_idx]
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    order = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count]
    offsets = (
        query_idx[order].searchsorted(np.arange(len(query_ids) + 1)).astype(np.int32)
    )
    return query_ids, *(
        pa.ListArray.from_arrays(offsets, values[order])
        for values in (ids[vector_idx], scores)
    )


def _search_block(width: int, count: int, batches: Batches) -> Iterator[Columns]:
    """Buffer a block's vectors, then stream any number of queries against them. Vectors must precede queries."""
    vector_batches, block = [], None
    for batch in batches:
        first_query = len(batch) - batch["is_query"].true_count
        vector_batches += [batch[:first_query]] if first_query else []
        for start in range(first_query, len(batch), _QUERY_BATCH_SIZE):
            block = block or _to_padded_matrix(
                pa.Table.from_batches(vector_batches), width
            )
            yield _find_top_k_in_block(
                _to_padded_matrix(batch[start : start + _QUERY_BATCH_SIZE], width),
                block,
                count,
            )


def _merge_hits(count: int, batches: Batches) -> Iterator[Columns]:
    query_id = None
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    for batch in batches:
        query_id = batch["query_id"][0].as_py()
        ids, unique_idx = np.unique(
            np.append(ids, batch["ids"].flatten()), return_index=True
        )
        scores = np.append(scores, batch["scores"].flatten())[unique_idx]
        top_k_idx = (-scores).argsort(kind="stable")[:count]
        ids, scores = ids[top_k_idx], scores[top_k_idx]
    yield np.full(len(ids), query_id), np.arange(1, len(ids) + 1), ids, scores


def _rank_hits(hits: DataFrame, count: int) -> DataFrame:
    return map_groups(hits, ["query_id"], partial(_merge_hits, count), _RESULT_SCHEMA)


def _compute_curve_positions(
    rows: DataFrame,
    width: int,
    max_norm: float,
    search: SearchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute each row's position (``place``) on each ``curve``: the number of indexed vectors that precede it."""
    sample = lift_to_sphere(
        _to_padded_matrix(
            _sample_vectors(
                rows.filter("not is_query"), search.sample_vectors
            ).toArrow(),
            width,
        )[1],
        max_norm,
    )
    curves = [
        HilbertCurve.fit(sample, search.dimensions, seed)
        for seed in range(search.curves)
    ]

    def compute_curve_keys(batch: pa.RecordBatch) -> Columns:
        points = lift_to_sphere(
            _to_padded_matrix(batch, width)[1],
            max_norm,
            batch["is_query"].to_numpy(zero_copy_only=False),
        )
        return (
            batch["vec_id"],
            batch["is_query"],
            list(zip(*(curve.keys(points) for curve in curves))),
        )

    curve_keys = scratch.keep(
        map_batches(
            rows,
            compute_curve_keys,
            "vec_id bigint, is_query boolean, keys array<binary>",
        )
    )
    curve_keys = curve_keys.select(
        "vec_id", "is_query", F.posexplode("keys").alias("curve", "key")
    )
    indexed_flag = F.expr("int(not is_query)")
    order = [F.col("key"), F.col("vec_id"), F.desc("is_query")]
    running_counts = add_running_totals(
        curve_keys, order, {"so_far": indexed_flag}, within=["curve"], keep=scratch.keep
    )
    return scratch.keep(
        running_counts.select(
            "vec_id",
            "is_query",
            "curve",
            (F.col("so_far") - indexed_flag).alias("place"),
        )
    )


def _window(
    rows: DataFrame, places: DataFrame, width: int, count: int, search: SearchConfig
) -> int:
    """Estimate the search radius, in curve positions, needed to reach the target recall."""
    sample = _to_padded_matrix(
        _sample_vectors(rows.filter("is_query"), search.sample_queries).toArrow(), width
    )
    hits = map_batches(
        rows.filter("not is_query"),
        lambda batch: _find_top_k_in_block(
            sample, _to_padded_matrix(batch, width), count
        ),
        _HITS_SCHEMA,
    )
    # Both broadcasts have at most sample_queries * count * curves rows.
    ground_truth = F.broadcast(_rank_hits(hits, count).select("query_id", "vec_id"))
    neighbour_positions = F.broadcast(
        places.filter("not is_query").join(ground_truth, "vec_id").drop("is_query")
    )
    query_positions = places.filter("is_query").selectExpr(
        "vec_id as query_id", "curve", "place as origin"
    )
    distances = (
        query_positions.join(neighbour_positions, ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.expr("min(abs(place - origin))"))
    )
    min_distances = distances.toArrow().column(2).to_numpy()
    return (
        int(np.quantile(min_distances, search.recall, method="higher"))
        if len(min_distances)
        else 0
    )


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int = 20,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate top ``count`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own
    id. Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Shorter vectors are right-padded with zeros. Duplicate ids resolve to the
    lexicographically greatest vector. The result is empty if either input is empty.

    Returns:
        ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and the exact ``score``.
    """
    combined = (
        _filter_valid_vectors(queries)
        .withColumn("is_query", F.lit(True))
        .union(_filter_valid_vectors(vectors).select("*", F.lit(False)))
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        rows = scratch.keep(
            combined.groupBy("vec_id", "is_query").agg(
                F.max("embedding").alias("embedding")
            )
        )
        num_indexed, width, max_norm = rows.selectExpr(
            "count_if(not is_query)",
            "max(size(embedding))",
            "max(sqrt(aggregate(embedding, 0d, (total, x) -> total + double(x) * x))) filter (where not is_query)",
        ).first()
        if not num_indexed:
            return rows.sparkSession.createDataFrame([], _RESULT_SCHEMA)

        positions = _compute_curve_positions(rows, width, max_norm, search, scratch)
        radius = F.when(
            F.col("is_query"),
            max(count + 1, _window(rows, positions, width, count, search)),
        ).otherwise(0)
        bounds = F.greatest(F.col("place") - radius, F.lit(0)), F.least(
            F.col("place") + radius, F.lit(num_indexed - 1)
        )
        first_block, last_block = (
            F.floor(bound / search.block_vectors) for bound in bounds
        )
        windows = positions.groupBy("vec_id", "is_query").agg(
            F.collect_list(
                F.struct("curve", first_block.alias("first"), last_block.alias("last"))
            ).alias("windows")
        )
        curve_windows = rows.join(windows, ["vec_id", "is_query"]).select(
            *rows.columns, F.inline("windows")
        )
        block_assignments = curve_windows.select(
            *rows.columns,
            "curve",
            F.explode(F.sequence("first", "last")).alias("block"),
        )
        hits = map_groups(
            block_assignments,
            ["curve", "block"],
            partial(_search_block, width, count),
            _HITS_SCHEMA,
            ["is_query"],
        )
        return materialize(_rank_hits(hits, count))
