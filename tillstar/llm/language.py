"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword of +1/-1 bits. For each bit, a logistic classifier over hashed character
n-grams separates the positive languages from the negative ones. A text is assigned the language whose
codeword minimises the loss over its margins, with each bit weighted by its training accuracy for that
language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.corpus import (
    ROW_KEY_SCHEMA,
    select_id_and_text,
    apply_row_changes,
    row_key,
)
from tillstar.llm.text import (
    LETTER,
    SYMBOL,
    character_kinds,
    to_code_points,
    lower_case,
    decode_strings,
)
from tillstar.operators.batches import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_groups,
)
from tillstar.sources.scratch import ScratchSpace, materialize

UNDETERMINED = "und"

MAX_NGRAM_ORDER = 4
"""Maximum n-gram length in characters. All lengths from 1 up to this are used."""

FEATURE_BITS = 16
LENGTH_SMOOTHING = 8
"""Added to the position count when averaging margins, so very short texts give only weak evidence."""

AMBIGUOUS_ODDS = 1.5
"""A prediction is flagged as ambiguous unless it is at least this many times as likely as the runner-up."""

SHARD_CHARACTERS = 2_000_000
STEPS = 300
PASSAGES_PER_STEP = 64
LEARNING_RATE = 3.0
PASSAGE_LENGTHS = (8, 16, 32, 64, 128, 256)

_POSITION_BATCH_SIZE = 2**14
_SPACE = ord(" ")


@cache
def _build_normalisation_table() -> np.ndarray:
    """Map code points to lowercase, or to a space if uninformative. Non-ASCII marks and symbols are informative."""
    kinds, lower = character_kinds(), lower_case()
    return np.where(
        (kinds >= LETTER) | ((kinds == SYMBOL) & (lower > 127)), lower, _SPACE
    ).astype(np.uint32)


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return hashed feature indices: one row per n-gram order, one column per position including a leading space."""
    num_positions = len(code_points) + 1
    padded = np.full(num_positions + MAX_NGRAM_ORDER, _SPACE, np.uint32)
    padded[1:num_positions] = _build_normalisation_table().take(code_points)
    features = np.empty((MAX_NGRAM_ORDER, num_positions), np.intp)
    hashes = np.uint32(1)
    for order in range(MAX_NGRAM_ORDER):
        hashes = (hashes ^ padded[order : order + num_positions]) * np.uint32(
            0x9E3779B1
        )
        features[order] = hashes >> (32 - FEATURE_BITS)
    return features


def _compute_margins(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    total = np.zeros(weights.shape[1])
    for start in range(0, features.shape[1], _POSITION_BATCH_SIZE):
        rows = weights.take(
            features[:, start : start + _POSITION_BATCH_SIZE].ravel(), axis=0
        )
        total += np.ones(len(rows), np.float32) @ rows
    return total / (features.shape[1] + LENGTH_SMOOTHING)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best of 200 random codes."""
    num_bits = max(1, math.ceil(10 * math.log2(max(1, num_languages))))
    if 2 ** (num_languages - 1) - 1 <= num_bits:
        splits = np.arange(1, max(2, 2 ** (num_languages - 1)))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    codes = np.random.default_rng(num_languages).choice(
        [-1, 1], (200, num_languages, num_bits)
    )
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Its size depends only on the number of languages: 2 MB for 4, 18 MB for 100."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[str, float, bool]:
        """Return the language with the nearest codeword, its probability, and whether the result is ambiguous."""
        losses = (self.reliability * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        odds = np.exp(losses.min() - losses)
        return (
            self.languages[losses.argmin()],
            float(1 / odds.sum()),
            bool((odds * AMBIGUOUS_ODDS > 1).sum() > 1),
        )

    def predict(self, text: str) -> tuple[str, float, bool]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        return self.decode(
            _compute_margins(self.weights, _hash_ngrams(to_code_points(text)))
        )


def _train_shard(code: np.ndarray, batches: Batches) -> Iterator[Columns]:
    """Train all bit classifiers with AdaGrad on mixed-length passages sampled uniformly across languages."""
    texts: dict[int, list[str]] = {}
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), decode_strings(batch["text"])
        ):
            texts.setdefault(language, []).append(text)
    rng = np.random.default_rng(0)
    weights = np.zeros((2**FEATURE_BITS, code.shape[1]), np.float32)
    squared_grad_sum = np.ones_like(weights)
    for _ in range(STEPS):
        features, feature_grads = [], []
        for language, length in zip(
            *(
                rng.choice(x, PASSAGES_PER_STEP)
                for x in (sorted(texts), PASSAGE_LENGTHS)
            )
        ):
            text = texts[language][rng.integers(len(texts[language]))]
            start = rng.integers(max(1, len(text) - length + 1))
            ngrams = _hash_ngrams(to_code_points(text[start : start + length]))
            error = (
                np.tanh(_compute_margins(weights, ngrams) / 2) - code[language]
            ) / 2
            features.append(ngrams.ravel())
            feature_grads.append(
                np.broadcast_to(
                    error / (ngrams.shape[1] + LENGTH_SMOOTHING),
                    (ngrams.size, len(error)),
                )
            )
        active_features, inverse = np.unique(
            np.concatenate(features), return_inverse=True
        )
        gradient = np.column_stack(
            [
                np.bincount(inverse, bit_grads)
                for bit_grads in np.concatenate(feature_grads).T
            ]
        )
        squared_grad_sum[active_features] += gradient**2
        weights[active_features] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_features])
        )
    yield [[weights.tobytes()]]


def _estimate_bit_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalised to a mean of 1 within each language."""
    model_bc = sample.sparkSession.sparkContext.broadcast(model)

    def check_bits(batch: pa.RecordBatch) -> Columns:
        margins = [
            _compute_margins(model_bc.value.weights, _hash_ngrams(to_code_points(text)))
            for text in decode_strings(batch["text"])
        ]
        return (
            batch["language"],
            (model_bc.value.code[batch["language"].to_numpy()] * margins > 0).tolist(),
        )

    bit_results = map_batches(sample, check_bits, "language int, right array<boolean>")
    grouped = bit_results.select(
        "language", F.posexplode("right").alias("bit", "right")
    ).groupBy("language", "bit")
    accuracy = np.full(model.code.shape, 0.5)
    for language, bit, bit_accuracy in grouped.agg(
        (F.count_if("right") + 1) / (F.count("*") + 2)
    ).collect():
        accuracy[language, bit] = bit_accuracy
    return accuracy / accuracy.mean(axis=1, keepdims=True)


def train_language_model(
    labelled: DataFrame, documents_per_language: int = 1000, max_shards: int = 8
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        documents_per_language: approximate cap on the training sample per language. Larger languages are
            downsampled by a hash of ``doc_id``, so the same corpus always produces the same model.
        max_shards: maximum number of tasks, each training on one shard of the sample. Their weights are averaged.
    """
    labelled = labelled.select(
        "doc_id", F.col("text").cast("string"), F.col("lang").cast("string")
    )
    doc_counts = dict(
        labelled.filter("lang is not null").groupBy("lang").count().collect()
    )
    count_map = F.create_map(
        *[F.lit(x) for entry in doc_counts.items() for x in entry]
    ).cast("map<string, bigint>")
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), count_map[F.col("lang")]) < documents_per_language
    )
    with ScratchSpace(labelled.sparkSession) as scratch:
        sample = scratch.keep(
            labelled.filter(is_sampled & F.col("text").rlike(r"\p{L}"))
        )
        char_counts = dict(
            sample.groupBy("lang").agg(F.sum(F.length("text"))).collect()
        )
        languages = sorted(char_counts)
        code = build_codewords(len(char_counts))
        if not languages:
            return LanguageModel(languages, code, np.zeros(0), np.zeros(0))

        shard_count = min(
            max_shards, math.ceil(sum(char_counts.values()) / SHARD_CHARACTERS)
        )
        sample = sample.select(
            (F.array_position(F.lit(languages), F.col("lang")) - 1)
            .cast("int")
            .alias("language"),
            F.pmod(F.hash("doc_id"), F.lit(shard_count)).alias("shard"),
            "text",
        )
        weights_df = map_groups(
            sample,
            ["shard"],
            partial(_train_shard, code),
            "weights binary",
            ["language", "text"],
        )
        weights = np.mean(
            [
                np.frombuffer(row.weights, np.float32)
                for row in sorted(weights_df.collect())
            ],
            axis=0,
        )
        model = LanguageModel(
            languages, code, weights.reshape(-1, code.shape[1]), np.ones(code.shape)
        )
        return replace(model, reliability=_estimate_bit_reliability(model, sample))


def _predict_languages(
    texts: DataFrame, id_schema: str, model: LanguageModel
) -> DataFrame:
    model_bc = texts.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return batch.column(0), *rows_to_columns(
            map(model_bc.value.predict, decode_strings(batch["text"]))
        )

    return map_batches(
        texts,
        predict_batch,
        f"{id_schema}, lang_pred string, score double, ambiguous boolean",
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``ambiguous`` for each row, without a shuffle.

    Predictions use the full text and ignore other columns. Duplicate rows and null ids are preserved.
    Text that is null or has no letters is labelled ``und`` with score 0, as is every text if the model
    has no languages. Ties resolve to the first language in sort order and are flagged as ambiguous.
    """
    return _predict_languages(select_id_and_text(documents), "doc_id bigint", model)


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, returning the rest unchanged with all columns."""
    key = row_key("doc_id", "text")
    predictions = _predict_languages(
        documents.select(key, F.col("text").cast("string")), ROW_KEY_SCHEMA, model
    )
    rejected_df = predictions.filter(
        F.col("ambiguous") | (F.col("lang_pred") == UNDETERMINED)
    )
    rejected_keys = materialize(
        rejected_df.select("key", F.lit(True).alias("rejected")).distinct()
    )
    return apply_row_changes(
        documents, key, rejected_keys, lambda joined: joined.filter("rejected is null")
    )
