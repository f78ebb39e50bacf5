"""Bidirectional LSTM for sequence labelling, implemented in NumPy.

A dense layer projects each input vector, forward and backward LSTMs process the projections, and
a logistic layer combines both hidden states. Variable-length sequences are batched without padding.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from dockcast.llm.arrays import expand_ranges

Weights = dict[str, np.ndarray]

_DIRECTIONS = ("forward", "backward")
_DENSE, _STATE = 32, 16


def init_weights(input_size: int, rng: np.random.Generator) -> Weights:
    """Return randomly initialized weights. The last row of each matrix is its bias."""

    def init_matrix(fan_in: int, fan_out: int) -> np.ndarray:
        kernel = rng.normal(0, fan_in**-0.5, (fan_in, fan_out))
        return np.vstack((kernel, np.zeros(fan_out)), dtype=np.float32)

    lstm_weights = {
        direction: init_matrix(_DENSE + _STATE, 4 * _STATE) for direction in _DIRECTIONS
    }
    return {
        "dense": init_matrix(input_size, _DENSE),
        **lstm_weights,
        "output": init_matrix(2 * _STATE, 1),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _affine(matrix: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ matrix[:-1] + matrix[-1]


def _affine_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack((inputs.T @ d_outputs, d_outputs.sum(axis=0)))


def _timestep_indices(lengths: np.ndarray, direction: str) -> list[np.ndarray]:
    """Return row indices per timestep, longest sequence first so active sequences form a prefix."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths)[order]
    lengths = lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    seq_idx = expand_ranges(0, batch_sizes)
    rows = ends[seq_idx] + (
        step - lengths[seq_idx] if direction == "forward" else -1 - step
    )
    return np.split(rows, np.cumsum(batch_sizes)[:-1])


def _read(
    matrix: np.ndarray, inputs: np.ndarray, steps: list, cache: list | None
) -> np.ndarray:
    """Run one LSTM and return each row's hidden state. ``cache`` collects values for backprop."""
    hidden_size = matrix.shape[1] // 4
    outputs = np.empty((len(inputs), hidden_size), inputs.dtype)
    hidden = cell = np.zeros((len(steps[0]), hidden_size), inputs.dtype)
    for rows in steps:
        gate_inputs = np.hstack((inputs[rows], hidden[: len(rows)]))
        prev_cell = cell[: len(rows)]
        gate_logits = (
            _affine(matrix, gate_inputs)
            .reshape(len(rows), 4, hidden_size)
            .transpose(1, 0, 2)
        )
        (in_gate, forget_gate, out_gate), candidate = _sigmoid(
            gate_logits[:3]
        ), np.tanh(gate_logits[3])
        cell = forget_gate * prev_cell + in_gate * candidate
        outputs[rows] = hidden = out_gate * (cell_tanh := np.tanh(cell))
        if cache is not None:
            cache.append(
                (
                    rows,
                    gate_inputs,
                    prev_cell,
                    in_gate,
                    forget_gate,
                    out_gate,
                    candidate,
                    cell_tanh,
                )
            )
    return outputs


def _lstm_backward(
    matrix: np.ndarray, cache: list, d_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through time and return one LSTM's weight and input gradients."""
    hidden_size = d_outputs.shape[1]
    d_matrix = np.zeros_like(matrix)
    d_inputs = np.empty(
        (len(d_outputs), len(matrix) - 1 - hidden_size), d_outputs.dtype
    )
    d_hidden_next, d_cell_next = np.zeros(
        (2, len(cache[0][0]), hidden_size), d_outputs.dtype
    )
    for (
        rows,
        gate_inputs,
        prev_cell,
        in_gate,
        forget_gate,
        out_gate,
        candidate,
        cell_tanh,
    ) in reversed(cache):
        d_hidden = d_outputs[rows] + d_hidden_next[: len(rows)]
        d_cell = d_hidden * out_gate * (1 - cell_tanh**2) + d_cell_next[: len(rows)]
        d_gate_logits = np.hstack(
            (
                d_cell * candidate * in_gate * (1 - in_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_hidden * cell_tanh * out_gate * (1 - out_gate),
                d_cell * in_gate * (1 - candidate**2),
            )
        )
        d_matrix += _affine_gradient(gate_inputs, d_gate_logits)
        d_gate_inputs = d_gate_logits @ matrix[:-1].T
        d_inputs[rows], d_hidden_next[: len(rows)] = (
            d_gate_inputs[:, :-hidden_size],
            d_gate_inputs[:, -hidden_size:],
        )
        d_cell_next[: len(rows)] = d_cell * forget_gate
    return d_matrix, d_inputs


def _dense_relu(weights: Weights, features: np.ndarray) -> np.ndarray:
    return np.maximum(_affine(weights["dense"], features), 0)


def predict_proba(
    weights: Weights, feature_batches: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Return the positive-class probability for each row of sequences with the given ``lengths``."""
    if not lengths.any():
        return np.empty(0)
    inputs = np.vstack([_dense_relu(weights, batch) for batch in feature_batches])
    states = [
        _read(weights[direction], inputs, _timestep_indices(lengths, direction), None)
        for direction in _DIRECTIONS
    ]
    return _sigmoid(_affine(weights["output"], np.hstack(states)))[:, 0]


def compute_gradients(
    weights: Weights, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss for each weight matrix."""
    inputs = _dense_relu(weights, features)
    caches = {direction: [] for direction in _DIRECTIONS}
    states = np.hstack(
        [
            _read(
                weights[direction],
                inputs,
                _timestep_indices(lengths, direction),
                caches[direction],
            )
            for direction in _DIRECTIONS
        ]
    )
    d_logits = (_sigmoid(_affine(weights["output"], states)) - labels[:, None]) / len(
        labels
    )
    gradients = {"output": _affine_gradient(states, d_logits)}
    d_inputs = 0
    d_states = np.hsplit(d_logits @ weights["output"][:-1].T, len(_DIRECTIONS))
    for direction, d_state in zip(_DIRECTIONS, d_states, strict=True):
        gradients[direction], d_lstm_inputs = _lstm_backward(
            weights[direction], caches[direction], d_state
        )
        d_inputs = d_inputs + d_lstm_inputs
    return gradients | {"dense": _affine_gradient(features, d_inputs * (inputs > 0))}


def _iter_minibatches(
    num_samples: int, batch_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(
            rng.permutation(num_samples), -(-num_samples // batch_size)
        )


def train(
    sequences: list[np.ndarray],
    labels: list[np.ndarray],
    steps: int,
    seed: int,
    batch_size: int = 32,
    learning_rate: float = 0.02,
) -> Weights:
    """Fit weights with Adam, a small weight decay and a learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    weights = init_weights(sequences[0].shape[1], rng)
    first_moments, second_moments = (
        {name: np.zeros_like(weights[name]) for name in weights} for _ in range(2)
    )
    batches = _iter_minibatches(len(sequences), batch_size, rng)
    for step in range(1, steps + 1):
        batch_indices = next(batches)
        gradients = compute_gradients(
            weights,
            np.vstack([sequences[i] for i in batch_indices]),
            np.array([len(labels[i]) for i in batch_indices]),
            np.concatenate([labels[i] for i in batch_indices]),
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-7
            update = (
                first_moments[name] / (1 - 0.9**step) / scale + 0.02 * weights[name]
            )
            weights[name] -= learning_rate * (1 - (step - 1) / steps) * update
    return weights
