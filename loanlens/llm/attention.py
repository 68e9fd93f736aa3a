"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only the bag has a label. Each passage's features x are encoded
as h = tanh(W x + b). Its attention weight is the softmax, within the bag, of
w . (tanh(V h) * sigmoid(U h)). The bag's log-odds are linear in the weighted mean of its h.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from loanlens.runtime import register_pickle_by_value


@dataclass(frozen=True)
class TrainingConfig:
    """Layer sizes and optimizer settings: `steps` Adam updates of about `batch_passages` passages.

    `penalty` is the L2 regularization strength. It scales half the squared weights relative to the
    summed log-loss, so its effect decreases as the number of labels grows.
    """

    hidden: int = 24
    gates: int = 12
    steps: int = 400
    batch_passages: int = 1024
    learning_rate: float = 0.02
    penalty: float = 0.2
    seed: int = 0


class GatedAttention(NamedTuple):
    """The weights of the network, or a gradient with respect to them."""

    encoder: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attention: np.ndarray
    classifier: np.ndarray
    encoder_bias: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_features: int, config: TrainingConfig) -> Self:
        """Initialize random weights, with a zero classifier so that every prediction is 0.5."""
        rng = np.random.default_rng(config.seed)
        gate_shape = config.hidden, config.gates
        shapes = [(n_features, config.hidden), gate_shape, gate_shape, config.gates]
        weights = (rng.normal(0, 0.3, shape) for shape in shapes)
        return cls(
            *weights, np.zeros(config.hidden), np.zeros(config.hidden), np.zeros(1)
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
    ) -> Self:
        """Train on bags of the given `sizes`, whose passages are consecutive rows of `features`."""
        model = cls.initial(features.shape[1], config)
        if not len(sizes):
            return model
        rng = np.random.default_rng(config.seed)
        offsets = np.cumsum(sizes) - sizes
        n_bags = min(
            max(config.batch_passages * len(sizes) // len(features), 8), len(sizes)
        )
        # Train on centred features, then fold their mean into the encoder bias.
        feature_mean = features.mean(axis=0)
        model.bias[0] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        for step in range(1, config.steps + 1):
            batch = rng.choice(len(sizes), n_bags, replace=False)
            lengths = sizes[batch]
            rows = np.repeat(
                offsets[batch] - (np.cumsum(lengths) - lengths), lengths
            ) + np.arange(lengths.sum())
            grads = model.gradient(
                features[rows] - feature_mean, lengths, labels[batch]
            )
            lr = config.learning_rate * min(1, 2 * (1 - step / (config.steps + 1)))
            for name, param, grad, m, v in zip(
                cls._fields, model, grads, first_moments, second_moments
            ):
                if not name.endswith("bias"):
                    grad = grad + config.penalty / len(sizes) * param
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= (
                    lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
                )
        return model._replace(
            encoder_bias=model.encoder_bias - feature_mean / 255 @ model.encoder
        )

    def read(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's attention logit and its log-odds as a single-passage bag."""
        hidden, tanh_out, sigmoid_out = self._layers(features)
        return (
            tanh_out * sigmoid_out
        ) @ self.attention, hidden @ self.classifier + self.bias

    def gradient(
        self, features: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log-loss over the bags."""
        hidden, tanh_out, sigmoid_out = self._layers(features)
        passage_log_odds = hidden @ self.classifier + self.bias
        weights, bag_log_odds = attention_pool(
            (tanh_out * sigmoid_out) @ self.attention, passage_log_odds, sizes
        )

        d_passage_log_odds = (
            weights * np.repeat(sigmoid(bag_log_odds) - labels, sizes) / len(sizes)
        )
        d_logits = d_passage_log_odds * (
            passage_log_odds - np.repeat(bag_log_odds, sizes)
        )
        d_gates = np.outer(d_logits, self.attention)
        d_tanh_in = d_gates * sigmoid_out * (1 - tanh_out**2)
        d_sigmoid_in = d_gates * tanh_out * sigmoid_out * (1 - sigmoid_out)
        d_hidden = d_tanh_in @ self.tanh_gate.T + d_sigmoid_in @ self.sigmoid_gate.T
        d_hidden_in = (d_hidden + np.outer(d_passage_log_odds, self.classifier)) * (
            1 - hidden**2
        )
        return type(self)(
            encoder=features.T @ d_hidden_in / 255,
            tanh_gate=hidden.T @ d_tanh_in,
            sigmoid_gate=hidden.T @ d_sigmoid_in,
            attention=d_logits @ (tanh_out * sigmoid_out),
            classifier=d_passage_log_odds @ hidden,
            encoder_bias=d_hidden_in.sum(axis=0),
            bias=d_passage_log_odds.sum(keepdims=True),
        )

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the hidden and gate activations. Features range from 0 to 255."""
        hidden = np.tanh(features @ self.encoder / 255 + self.encoder_bias)
        return (
            hidden,
            np.tanh(hidden @ self.tanh_gate),
            sigmoid(hidden @ self.sigmoid_gate),
        )


def attention_pool(
    logits: np.ndarray, log_odds: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-passage attention weights and per-bag log-odds from the output of `read`.

    The classifier is linear, so pooling the scores equals scoring the pooled representation.
    """
    offsets = np.cumsum(sizes) - sizes
    exp_logits = np.exp(logits - np.repeat(np.maximum.reduceat(logits, offsets), sizes))
    weights = exp_logits / np.repeat(np.add.reduceat(exp_logits, offsets), sizes)
    return weights, np.add.reduceat(weights * log_odds, offsets)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


register_pickle_by_value(__name__)
