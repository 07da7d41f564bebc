"""Multiple instance learning classifier with gated attention pooling (Ilse, Tomczak and Welling, 2018).

Bags are passed as a concatenated matrix with one row per instance, plus an array of bag sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

HIDDEN, GATES = 32, 16
STEPS = 800
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-4


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class Evaluation(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, centre: np.ndarray) -> GatedAttention:
        """Initialise a model that scores every bag 0.5."""
        rng = np.random.default_rng(0)
        shapes = {
            "encoder": (len(centre), HIDDEN),
            "content": (HIDDEN, GATES),
            "gate": (HIDDEN, GATES),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        sizes = {
            "encoder_bias": HIDDEN,
            "attention": GATES,
            "output": HIDDEN,
            "output_bias": 1,
        }
        return cls(
            centre, weights | {name: np.zeros(size) for name, size in sizes.items()}
        )

    def evaluate(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Evaluation:
        weights = self.weights
        offsets = bag_sizes.cumsum() - bag_sizes
        encoded = np.tanh(
            (instances - self.centre) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, offsets).repeat(bag_sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return Evaluation(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean bag-level cross-entropy loss with respect to each weight."""
        weights = self.weights
        encoded, content, gate, attention, pooled, scores = self.evaluate(
            instances, bag_sizes
        )
        d_output = (scores - labels) / len(labels)
        d_instance = d_output.repeat(bag_sizes) * attention
        d_attn_logits = d_instance * (
            (encoded - pooled.repeat(bag_sizes, axis=0)) @ weights["output"]
        )
        d_product = np.outer(d_attn_logits, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded_attn = d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoder = (np.outer(d_instance, weights["output"]) + d_encoded_attn) * (
            1 - encoded**2
        )
        return {
            "encoder": (instances - self.centre).T @ d_encoder,
            "encoder_bias": d_encoder.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_attn_logits @ (content * gate),
            "output": d_output @ pooled,
            "output_bias": d_output.sum(keepdims=True),
        }

    @classmethod
    def fit(cls, bags: Sequence[np.ndarray], labels: np.ndarray) -> GatedAttention:
        """Train with Adam on bag-level labels; individual instances are unlabelled."""
        model = cls.untrained(
            np.mean([bag.mean(axis=0, dtype=float) for bag in bags], axis=0)
        )
        rng = np.random.default_rng(0)
        first_moments = dict.fromkeys(model.weights, 0.0)
        second_moments = dict.fromkeys(model.weights, 0.0)
        for step in range(1, STEPS + 1):
            batch = rng.integers(len(bags), size=BAGS_PER_STEP)
            instances = np.concatenate([bags[i] for i in batch])
            bag_sizes = np.array([len(bags[i]) for i in batch])
            step_size = (
                LEARNING_RATE
                * min(1, 2 - 2 * step / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                instances, bag_sizes, labels[batch]
            ).items():
                grad += WEIGHT_DECAY * model.weights[name]
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.999 * second_moments[name] + 0.001 * grad**2
                model.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model
