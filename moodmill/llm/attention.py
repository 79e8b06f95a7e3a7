"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag has one label and any number of instances. Each instance is encoded as ``h``, and weighted by
the softmax over its bag of ``w · (tanh(V h) * sigmoid(U h))``. The weighted sum of the encodings is
scored by a logistic unit. The model is trained end to end using only bag-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from moodmill.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges

_ENCODING_WIDTH = 32
_ATTENTION_WIDTH = 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.004
_WEIGHT_DECAY = 0.003
# Prevents scaling from amplifying features with low sample variance; features range from 0 to 255.
_SMOOTHING_STD = 24.0

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class AttentionModel:
    """Learned weights and feature standardization parameters of a gated attention model."""

    weights: Weights
    centre: np.ndarray
    scale: np.ndarray

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Return the encoding of each instance."""
        scaled = self.weights["encoder"] * self.scale[:, None]
        return np.tanh(
            features @ scaled + (self.weights["encoder_bias"] - self.centre @ scaled)
        )

    def pool(
        self, encodings: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply attention pooling; return bag probabilities and per-instance attention weights."""
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_ids = segment_ids(bag_sizes)
        signal, gate = self._gates(encodings)
        scores = signal * gate @ self.weights["attention"]
        attention = np.exp(scores - np.maximum.reduceat(scores, starts)[bag_ids])
        attention /= np.add.reduceat(attention, starts)[bag_ids]
        pooled = np.add.reduceat(encodings * attention[:, None], starts)
        return (
            sigmoid(pooled @ self.weights["output"] + self.weights["output_bias"]),
            attention,
        )

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss over the bags."""
        weights = self.weights
        starts = lengths_to_offsets(bag_sizes)[:-1]
        bag_ids = segment_ids(bag_sizes)
        encodings = self.encode(features)
        signal, gate = self._gates(encodings)
        probability, attention = self.pool(encodings, bag_sizes)

        d_logit = (probability - labels) / len(bag_sizes)
        d_instance_logit = d_logit[bag_ids] * attention
        instance_logit = encodings @ weights["output"]
        d_scores = d_instance_logit * (
            instance_logit
            - np.add.reduceat(attention * instance_logit, starts)[bag_ids]
        )
        d_gated = np.outer(d_scores, weights["attention"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_encoding = np.outer(d_instance_logit, weights["output"])
        d_encoding += d_signal @ weights["signal"].T + d_gate @ weights["gate"].T
        d_preactivation = d_encoding * (1 - encodings**2)
        d_bias = d_preactivation.sum(axis=0)
        d_scaled = features.T.astype(float) @ d_preactivation - np.outer(
            self.centre, d_bias
        )
        return {
            "encoder": d_scaled * self.scale[:, None],
            "encoder_bias": d_bias,
            "signal": encodings.T @ d_signal,
            "gate": encodings.T @ d_gate,
            "attention": (signal * gate).T @ d_scores,
            "output": encodings.T @ d_instance_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }

    def _gates(self, encodings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        signal, gate = (encodings @ self.weights[name] for name in ("signal", "gate"))
        return np.tanh(signal), sigmoid(gate)


def fit(
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> AttentionModel:
    """Train the model with Adam. With no training bags, it always predicts a probability of 0.5."""
    rng = np.random.default_rng(seed)
    model = _init_model(features, rng)
    starts = lengths_to_offsets(bag_sizes)[:-1]
    first_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    second_moments = {
        name: np.zeros_like(weight) for name, weight in model.weights.items()
    }
    for step in range(1, steps + 1 if len(bag_sizes) else 0):
        batch = rng.integers(len(bag_sizes), size=_BAGS_PER_STEP)
        instances = features[concat_ranges(starts[batch], bag_sizes[batch])]
        learning_rate = _LEARNING_RATE * (1 - step / (steps + 1))
        for name, gradient in model.gradients(
            instances, bag_sizes[batch], labels[batch]
        ).items():
            if name == "encoder":
                gradient += _WEIGHT_DECAY * model.weights[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            denom = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            model.weights[name] -= (
                learning_rate * first_moments[name] / (1 - 0.9**step) / denom
            )
    return model


def _init_model(features: np.ndarray, rng: np.random.Generator) -> AttentionModel:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    count = max(len(features), 1)
    num_features = features.shape[1]
    mean = features.sum(axis=0) / count
    variance = np.einsum("ij,ij->j", features, features, dtype=float) / count - mean**2
    weights = {
        "encoder": init_weights(num_features, _ENCODING_WIDTH),
        "encoder_bias": np.zeros(_ENCODING_WIDTH),
        "signal": init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "gate": init_weights(_ENCODING_WIDTH, _ATTENTION_WIDTH),
        "attention": init_weights(_ATTENTION_WIDTH),
        "output": np.zeros(_ENCODING_WIDTH),
        "output_bias": np.zeros(1),
    }
    return AttentionModel(weights, mean, 1 / np.sqrt(variance + _SMOOTHING_STD**2))
