"""NumPy implementation of a gated recurrent network, run by each Spark task on its partition.

Each action applies `state = keep * state + news`, where `keep` is the decay (forget gate) and
`news` is the additive update. These affine steps compose, so any sequence of actions has an exact
*summary*: one `keep` and one `news`. The final state feeds a hidden layer. This is the
quasi-recurrent network of Bradbury et al. (2017). All weights are stored in one flat vector so that
Spark can average them.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

STATE, _HIDDEN = 16, 16
# Number of token embeddings summed to compute an action's gates.
TOKENS_PER_ACTION = 4
# Initialize the units with memory timescales ranging from about two actions to many thousands.
_FORGET_GATE_BIAS = np.linspace(0.0, 9.0, STATE)
_READOUT_SIZES = (1, _HIDDEN, _HIDDEN, STATE * _HIDDEN)


class _ForwardPass(NamedTuple):
    """Concatenated segments, with each action's contribution to its segment's final state."""

    tokens: np.ndarray
    segment: np.ndarray
    log_keep: np.ndarray
    remaining: np.ndarray
    added_before: np.ndarray
    keep: np.ndarray
    news: np.ndarray


def init_weights(n_tokens: int, seed: int) -> np.ndarray:
    """Initialize the flat weight vector with small random values."""
    rng = np.random.default_rng(seed)
    readout = rng.normal(0.0, 0.25, sum(_READOUT_SIZES))
    return np.r_[readout, rng.normal(0.0, 0.02, n_tokens * 2 * STATE)]


def count_tokens(weights: np.ndarray) -> int:
    """Return the number of rows in the embedding table."""
    return len(_parts(weights)[-1])


def summarise_segments(
    weights: np.ndarray, segments: Iterable[np.ndarray]
) -> np.ndarray:
    """Return one row per non-empty token segment: `keep` concatenated with `news`."""
    forward = _forward(weights, segments)
    return np.hstack([forward.keep, forward.news])


def predict(weights: np.ndarray, summaries: np.ndarray) -> np.ndarray:
    """Return the contact probability after each full history, assuming a zero initial state."""
    return _read_out(weights, summaries[:, STATE:])[0]


def compute_gradient(
    weights: np.ndarray,
    segments: Iterable[np.ndarray],
    before: np.ndarray,
    after: np.ndarray,
    labels: np.ndarray,
    segment_fractions: np.ndarray,
) -> np.ndarray:
    """Compute the segments' contribution to the log loss gradient of their histories.

    `before` and `after` summarise the history preceding and following each segment, and
    `segment_fractions` gives the fraction of its history that each segment covers. Summing over
    all segments of a history gives its exact gradient.
    """
    forward = _forward(weights, segments)
    gradient = np.zeros_like(weights)
    _, output, _, dense, _ = _parts(weights)
    d_bias, d_output, d_hidden_bias, d_dense, d_embedding = _parts(gradient)
    decayed_state = forward.keep * before[:, STATE:]
    state = after[:, :STATE] * (decayed_state + forward.news) + after[:, STATE:]
    probability, hidden = _read_out(weights, state)

    d_logit = probability - labels
    d_hidden = np.outer(d_logit, output) * (1 - hidden**2)
    d_bias += segment_fractions @ d_logit
    d_output += (segment_fractions * d_logit) @ hidden
    d_hidden_bias += segment_fractions @ d_hidden
    d_dense += (segment_fractions * np.arcsinh(state).T) @ d_hidden

    d_end_state = (d_hidden @ dense.T / np.hypot(1, state) * after[:, :STATE])[
        forward.segment
    ]
    d_forget = (
        d_end_state
        * (decayed_state[forward.segment] + forward.added_before)
        * -np.expm1(forward.log_keep)
    )
    d_gates = np.hstack([d_forget, d_end_state * forward.remaining])
    for tokens in forward.tokens.T:
        flat_indices = tokens[:, None] * 2 * STATE + np.arange(2 * STATE)
        np.add.at(d_embedding.reshape(-1), flat_indices.ravel(), d_gates.ravel())
    return gradient


class Adam:
    """Adam optimizer with per-weight adaptive step sizes (Kingma and Ba, 2015)."""

    def __init__(self, weights: np.ndarray, learning_rate: float):
        self.weights = weights.copy()
        self.rate = learning_rate
        self.steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights with one descent step for `gradient`."""
        self.steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.001 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.999**self.steps)) + 1e-8
        self.weights -= self.rate * self._mean / (1 - 0.9**self.steps) / scale


def _forward(weights: np.ndarray, segments: Iterable[np.ndarray]) -> _ForwardPass:
    segments = list(segments)
    tokens = np.concatenate(segments).reshape(-1, TOKENS_PER_ACTION)
    lengths = np.array([len(segment) // TOKENS_PER_ACTION for segment in segments])
    gates = _parts(weights)[-1][tokens].sum(axis=1)
    end_offsets = np.cumsum(lengths)
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)

    def cumsum_by_segment(values: np.ndarray) -> np.ndarray:
        return np.vstack(
            [np.cumsum(part, axis=0) for part in np.split(values, end_offsets[:-1])]
        )

    log_decay = -np.logaddexp(0, -gates[:, :STATE] - _FORGET_GATE_BIAS)
    cum_log_decay = cumsum_by_segment(log_decay)
    remaining_decay = np.exp(
        cum_log_decay[end_offsets - 1][segment_ids] - cum_log_decay
    )
    updates = gates[:, STATE:] * remaining_decay
    cum_updates = cumsum_by_segment(updates)
    total_decay = np.exp(cum_log_decay[end_offsets - 1])
    total_update = cum_updates[end_offsets - 1]
    return _ForwardPass(
        tokens,
        segment_ids,
        log_decay,
        remaining_decay,
        cum_updates - updates,
        total_decay,
        total_update,
    )


def _read_out(weights: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bias, output, hidden_bias, dense, _ = _parts(weights)
    hidden = np.tanh(np.arcsinh(state) @ dense + hidden_bias)
    return 0.5 * (1 + np.tanh(0.5 * (hidden @ output + bias))), hidden


def _parts(weights: np.ndarray):
    """Return views of the output bias and weights, hidden bias and weights, and embeddings."""
    bias, output, hidden_bias, dense, embedding = np.split(
        weights, np.cumsum(_READOUT_SIZES)
    )
    return (
        bias,
        output,
        hidden_bias,
        dense.reshape(STATE, -1),
        embedding.reshape(-1, 2 * STATE),
    )
