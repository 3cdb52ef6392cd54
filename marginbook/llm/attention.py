"""A gated attention classifier for bags of passages, trained on bag-level labels.

See Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning", ICML 2018.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam optimizer hyperparameters.

    Training stops after ``steps`` steps or ``max_epochs`` epochs, whichever comes first.
    """

    hidden_units: int = 32
    attention_units: int = 16
    steps: int = 1200
    max_epochs: int = 200
    bags_per_step: int = 48
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 0


class _ForwardPass(NamedTuple):
    """Forward pass activations. The first four are per passage and the last two are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray
) -> _ForwardPass:
    """Run a forward pass over concatenated bags, whose passage counts are in ``bag_sizes``."""
    offsets = bag_sizes.cumsum() - bag_sizes
    hidden = np.tanh(passages @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = _sigmoid(hidden @ weights["gate"])
    logits = (content * gate) @ weights["attention"]
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, offsets).repeat(bag_sizes))
    attention = exp_logits / np.add.reduceat(exp_logits, offsets).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
    scores = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return _ForwardPass(hidden, content, gate, attention, pooled, scores)


def compute_gradients(
    weights: Weights, passages: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    hidden, content, gate, attention, pooled, scores = forward(
        weights, passages, bag_sizes
    )
    errors = (scores - labels) / len(labels)
    weighted_errors = attention * errors.repeat(bag_sizes)
    d_logits = weighted_errors * (
        (hidden - pooled.repeat(bag_sizes, axis=0)) @ weights["output"]
    )
    d_gated = np.outer(d_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = np.outer(weighted_errors, weights["output"])
    d_hidden += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_encoding = d_hidden * (1 - hidden**2)
    return {
        "encoder": passages.T @ d_encoding,
        "encoder_bias": d_encoding.sum(axis=0),
        "content": hidden.T @ d_content,
        "gate": hidden.T @ d_gate,
        "attention": (content * gate).T @ d_logits,
        "output": pooled.T @ errors,
        "output_bias": errors.sum(keepdims=True),
    }


def init_weights(n_features: int, config: TrainingConfig) -> Weights:
    """Initialize random weights with a zero output layer, so that every bag starts at 0.5."""
    rng = np.random.default_rng(config.seed)
    hidden_units = config.hidden_units
    attention_units = config.attention_units

    def random_normal(*shape: int) -> np.ndarray:
        return (rng.normal(size=shape) * 0.5 / np.sqrt(shape[0])).astype(np.float32)

    return {
        "encoder": random_normal(n_features, hidden_units),
        "encoder_bias": np.zeros(hidden_units, np.float32),
        "content": random_normal(hidden_units, attention_units),
        "gate": random_normal(hidden_units, attention_units),
        "attention": random_normal(attention_units),
        "output": np.zeros(hidden_units, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class GatedAttention:
    """A trained network, with the training feature mean used to centre its inputs."""

    weights: Weights
    centre: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: Sequence[np.ndarray],
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> GatedAttention:
        """Train the network deterministically. Each bag must contain at least one passage."""
        weights = init_weights(n_features, config)
        if not bags:
            return cls(weights, np.zeros(n_features, np.float32))
        mean = np.mean([bag.mean(axis=0) for bag in bags], axis=0)
        rng = np.random.default_rng(config.seed)
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        batch_size = min(config.bags_per_step, len(bags))
        n_steps = min(config.steps, config.max_epochs * len(bags) // batch_size)
        for step in range(1, n_steps + 1):
            indices = rng.choice(len(bags), batch_size, replace=False)
            batch = [bags[index] for index in indices]
            bag_sizes = np.array(list(map(len, batch)))
            grads = compute_gradients(
                weights, np.concatenate(batch) - mean, bag_sizes, labels[indices]
            )
            lr = config.learning_rate * (1 - (step - 1) / n_steps)
            for name, grad in grads.items():
                grad += config.weight_decay * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                denominator = np.sqrt(second_moment[name] / (1 - 0.999**step)) + 1e-8
                weights[name] -= lr * first_moment[name] / (1 - 0.9**step) / denominator
        return cls(weights, mean)

    def judge(self, bag: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the bag's score and the attention weight of each passage."""
        result = forward(self.weights, bag - self.centre, np.array([len(bag)]))
        return float(result.scores[0]), result.attention
