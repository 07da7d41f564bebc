"""Tests for Hilbert curves and the approximate nearest-neighbour search built on them, checked against exact search."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import create_df
from tests.support import to_sorted_tuples
from tillstar.llm import neighbours
from tillstar.llm.hilbert import hilbert_keys
from tillstar.llm.neighbours import SearchConfig, nearest_neighbours


def create_embeddings_df(spark, rows):
    return create_df(
        spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def clustered(random) -> np.ndarray:
    centres = random.normal(size=(60, 24))
    return (centres / np.linalg.norm(centres, axis=1, keepdims=True)).repeat(
        100, axis=0
    ) + random.normal(0, 0.02, (6000, 24))


def even(random) -> np.ndarray:
    return random.normal(size=(6000, 24)) * random.uniform(0.5, 1.5, (6000, 1))


@pytest.mark.parametrize("make, widest", [(clustered, 100), (even, 3000)])
def test_calibrated_window_meets_target_recall(
    spark, no_shortcuts, monkeypatch, make, widest
):
    vectors = make(np.random.default_rng(1)).astype(np.float32)
    windows = []
    calibrate_window = neighbours._window
    monkeypatch.setattr(
        neighbours,
        "_window",
        lambda *args: windows.append(calibrate_window(*args)) or windows[0],
    )
    embeddings_df = create_embeddings_df(spark, enumerate(vectors))
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"),
        embeddings_df,
        10,
        SearchConfig(block_vectors=64, sample_queries=100),
    )
    query_ids, ranks, neighbour_ids, scores = map(
        np.array, zip(*to_sorted_tuples(result_df))
    )

    exact_scores = vectors[::20].astype(float) @ vectors.astype(float).T
    exact_scores[np.arange(300), np.arange(300) * 20] = -np.inf
    assert (
        ranks.tolist() == list(range(1, 11)) * 300
        and (np.diff(scores.reshape(-1, 10)) <= 0).all()
    )
    assert scores == pytest.approx(
        exact_scores[query_ids // 20, neighbour_ids], rel=1e-12
    )
    assert (
        exact_scores[query_ids // 20, neighbour_ids]
        >= np.sort(exact_scores)[query_ids // 20, -10]
    ).mean() >= 0.9
    assert windows[0] < widest


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("-inf")],
    ]
    rows = [
        (0, [1, 2]),
        (1, [3, 0]),
        (2, [1, 1]),
        (2, [1, 1]),
        (3, [-1]),
        (None, [9, 9]),
        *enumerate(invalid_vectors, 4),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id = 0 or vec_id > 3"), embeddings_df
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 3.0),
        (0, 3, 3, -1.0),
    ]


def test_handles_identical_vectors_spanning_multiple_blocks(spark):
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(500)]
    )
    result_df = nearest_neighbours(
        embeddings_df.filter("vec_id in (1, 400)"),
        embeddings_df,
        3,
        SearchConfig(block_vectors=16),
    )
    assert [row[2] for row in to_sorted_tuples(result_df)] == [0, 2, 3, 0, 1, 2]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    empty_df = create_embeddings_df(spark, [])
    assert all(
        nearest_neighbours(*dfs).isEmpty()
        for dfs in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    )
