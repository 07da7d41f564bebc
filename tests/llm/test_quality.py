"""Tests for gated attention and quality scoring on synthetic text with injected spam."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, create_df, generate_text
from tests.support import to_sorted_tuples
from tillstar.llm.attention import GatedAttention
from tillstar.llm.quality import score_quality, train_quality_model

SPAM_TEXT = " BUY!! $$$ | " * 60


def text(seed: int) -> str:
    """Generate a text, injecting one spam passage when the seed is a multiple of three."""
    return (
        generate_text(seed, 40 * (seed % 7))
        + (SPAM_TEXT if seed % 3 == 0 else " ")
        + generate_text(-seed, 200)
    )


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(240)] + [
        (240, None),
        (241, 7),
        (None, 1),
        (9999, 0),
        (-1, 1),
    ]
    return train_quality_model(
        documents(spark, [(-1, None), *((i, text(i)) for i in range(300))]),
        create_labels_df(spark, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = GatedAttention.untrained(np.zeros(5))
    for weights in model.weights.values():
        weights += rng.normal(0, 0.3, weights.shape)
    instances = rng.normal(size=(8, 5))
    bag_sizes = np.array([1, 4, 3])
    labels = np.array([1, 0, 1])

    def compute_loss() -> float:
        return -np.log(
            abs(1 - labels - model.evaluate(instances, bag_sizes).scores)
        ).mean()

    for name, gradient in model.gradients(instances, bag_sizes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        model.weights[name] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_unseen_documents_and_attention_locates_spam(spark, model):
    texts = {doc_id: text(doc_id) for doc_id in range(1000, 1090)}
    for doc_id, score, start, end, _ in to_sorted_tuples(
        score_quality(documents(spark, texts.items()), model)
    ):
        assert (
            score > 0.7
            if doc_id % 3
            else score < 0.3 and "$$$" in texts[doc_id][start:end]
        )


def test_scores_edge_case_rows_without_truncating_long_text(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (4, generate_text(4, 20_000) + SPAM_TEXT * 500),
        (None, generate_text(5)),
    ]
    scores = [
        row[1] for row in to_sorted_tuples(score_quality(documents(spark, rows), model))
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[:4:2] == pytest.approx(
        scores[1:4:2]
    )
    assert scores[4] < 0.3 < scores[5]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_training_sample_respects_size_limits(spark, monkeypatch):
    monkeypatch.setattr(
        GatedAttention, "fit", lambda bags, labels: [len(bag) for bag in bags]
    )
    training_dfs = documents(
        spark, [(doc_id, "x" * 1000) for doc_id in range(50)]
    ), create_labels_df(spark, [(doc_id, 1) for doc_id in range(50)])
    assert train_quality_model(*training_dfs, max_documents=7) == [3] * 7
    assert train_quality_model(*training_dfs, max_passages=11) == [3] * 3


def test_score_defaults_to_one_half_without_labels(spark):
    untrained_model = train_quality_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert (
        score_quality(documents(spark, [(1, "text")]), untrained_model).first().score
        == 0.5
    )
