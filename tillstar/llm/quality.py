"""Document quality scoring with attention-based multiple-instance learning.

Each document is a bag of passages, labelled only at the bag level. Attention learns which passages drive
the label, so a low-quality passage is not averaged out by the surrounding text and can be located.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm import text as texts
from tillstar.llm.attention import GatedAttention
from tillstar.llm.corpus import select_id_and_text
from tillstar.operators.batches import Columns, map_batches
from tillstar.sources.scratch import ScratchSpace

PASSAGE_CHARACTERS = 400

_CHARACTER_BINS = 67
_LENGTH_BINS = 12
_WORD_BINS = 32
_REPEAT_BINS = 8
NUM_FEATURES = (
    texts.NUM_CHAR_CLASSES**2
    + _CHARACTER_BINS
    + _LENGTH_BINS
    + _WORD_BINS
    + _REPEAT_BINS
    + 2
)


def compute_passage_bounds(text_length: int) -> np.ndarray:
    """Return offsets that split a text evenly into the fewest passages. Empty text gives one empty passage."""
    num_passages = max(1, -(-text_length // PASSAGE_CHARACTERS))
    return np.arange(num_passages + 1) * text_length // num_passages


def _compute_repetition_flags(
    word_hashes: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Return a bitmask per word: seen earlier in its passage (1), same as previous (2), ends a repeated trigram (4)."""
    flags = (
        texts.count_prior_occurrences(word_hashes + passage_ids.astype(np.uint64)) > 0
    ).astype(int)
    flags[1:] += 2 * (word_hashes[1:] == word_hashes[:-1])
    flags[2:] += 4 * (texts.count_prior_occurrences(texts.shingles(word_hashes, 3)) > 0)
    return flags


def encode_passages(text: str) -> np.ndarray:
    """Return features per passage: character, word length, word and repetition histograms, and passage and text size."""
    code_points = texts.to_code_points(text)
    bounds = compute_passage_bounds(len(text))
    num_passages = len(bounds) - 1
    passage_lengths = np.diff(bounds)
    char_classes = texts.character_kinds().take(code_points)
    starts, ends = texts.find_runs(char_classes != texts.SPACE)
    word_hashes = texts.hash_spans(code_points, starts, ends)
    char_passage_ids = np.arange(num_passages).repeat(passage_lengths)
    word_passage_ids = char_passage_ids[starts]

    def build_histograms(
        passage_ids: np.ndarray, values: np.ndarray, bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_ids * bins + values, minlength=num_passages * bins
        ).reshape(num_passages, bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))

    features = [
        build_histograms(
            char_passage_ids,
            char_classes * texts.NUM_CHAR_CLASSES
            + np.append(char_classes[1:], np.uint8(texts.SPACE)),
            texts.NUM_CHAR_CLASSES**2,
        ),
        build_histograms(
            char_passage_ids,
            texts.lower_case().take(code_points) % _CHARACTER_BINS,
            _CHARACTER_BINS,
        ),
        build_histograms(
            word_passage_ids, np.minimum(ends - starts, _LENGTH_BINS) - 1, _LENGTH_BINS
        ),
        build_histograms(
            word_passage_ids, (word_hashes % _WORD_BINS).astype(int), _WORD_BINS
        ),
        build_histograms(
            word_passage_ids,
            _compute_repetition_flags(word_hashes, word_passage_ids),
            _REPEAT_BINS,
        ),
        np.log1p(passage_lengths) / np.log(PASSAGE_CHARACTERS),
        np.full(num_passages, num_passages**-0.5),
    ]
    return np.column_stack(features).astype(np.float16)


def _encode_bags(batch: pa.RecordBatch) -> Columns:
    bags = [encode_passages(text) for text in texts.decode_strings(batch["text"])]
    return (
        batch["draw"],
        batch["label"],
        [len(bag) for bag in bags],
        [bag.tobytes() for bag in bags],
    )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 100_000,
) -> GatedAttention:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values and unmatched labels are ignored. With no training data, the model always scores 0.5.

    Args:
        max_documents: maximum training sample size. Documents are sampled in ``doc_id`` hash order.
        max_passages: passage limit, at 300 bytes per passage. Sampling stops before the document that would exceed it.
    """
    documents = select_id_and_text(documents)
    labels = labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).filter("label in (0, 1)")
    matched_labels = labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).withColumn("draw", F.xxhash64("doc_id"))
    sampled_docs = documents.join(
        F.broadcast(matched_labels.orderBy("draw", "label").limit(max_documents)),
        "doc_id",
    )
    with ScratchSpace(documents.sparkSession) as scratch:
        bags = scratch.keep(
            map_batches(
                sampled_docs,
                _encode_bags,
                "draw bigint, label int, passages int, bag binary",
            )
        )
        bag_sizes = (
            bags.groupBy("draw")
            .agg(F.sum("passages").alias("passages"))
            .filter(F.col("passages") <= max_passages)
        )
        running_totals = bag_sizes.select(
            "draw", F.sum("passages").over(Window.orderBy("draw")).alias("so_far")
        )
        within_limit = F.broadcast(
            running_totals.filter(F.col("so_far") <= max_passages)
        )
        sample = sorted(bags.join(within_limit, "draw", "left_semi").collect())
    if not sample:
        return GatedAttention.untrained(np.zeros(NUM_FEATURES))
    features = [
        np.frombuffer(row.bag, np.float16).reshape(-1, NUM_FEATURES) for row in sample
    ]
    return GatedAttention.fit(features, np.array([row.label for row in sample]))


def score_quality(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of label 1) and the highest-attention passage for each row.

    That passage spans code points ``focus_start`` to ``focus_end`` and has weight ``focus_weight``; ties go
    to the first passage. Scoring uses every passage, depends only on the text, and needs no shuffle.
    Null text is scored as empty. Duplicate rows and null ids are processed normally.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        batch_texts = texts.decode_strings(batch["text"])
        bags = [encode_passages(text) for text in batch_texts]
        bag_sizes = np.array([len(bag) for bag in bags])
        result = model.evaluate(np.concatenate(bags), bag_sizes)
        attention = np.split(result.attention, bag_sizes.cumsum()[:-1])
        focus_bounds = np.array(
            [
                compute_passage_bounds(len(text))[weights.argmax() :][:2]
                for text, weights in zip(batch_texts, attention)
            ]
        )
        return (
            batch["doc_id"],
            result.scores,
            *focus_bounds.T,
            [weights.max() for weights in attention],
        )

    schema = "doc_id bigint, score double, focus_start bigint, focus_end bigint, focus_weight double"
    return map_batches(select_id_and_text(documents), score_batch, schema)
