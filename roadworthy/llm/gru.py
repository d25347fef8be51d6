"""A bidirectional gated recurrent unit (GRU) network that predicts class probabilities for every byte.

The input is a batch of byte sequences with shape (seq_len, batch_size). Each direction computes

    reset, update = gate(input[byte] + state @ recurrent)
    candidate = activation(input[byte] + reset * (state @ recurrent))
    state = update * state + (1 - update) * candidate

with separate weights for ``reset``, ``update`` and ``candidate`` (Cho et al., 2014). The activation is the inverse
square root unit (ISRU), ``x / sqrt(1 + x * x)``, which is shaped like the usual ``tanh`` but is three times as fast on
some processors. ``gate(x)`` is ``(1 + activation(x)) / 2``.
"""

from collections.abc import Iterable

import numpy as np

Weights = dict[str, np.ndarray]

# This byte never occurs in valid UTF-8, so it is safe for padding short sequences.
PADDING = 0xFF


def init_weights(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. The first two axes of ``input`` and ``recurrent`` are the direction and the gate."""
    specs = {
        "input": ((2, 3, 256, hidden_size), 0.3),
        "recurrent": ((2, 3, hidden_size, hidden_size), 0.5 / np.sqrt(hidden_size)),
        "output": ((2, num_classes, hidden_size), 0.1),
        "bias": ((num_classes, 1), 0.0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in specs.items()
    }


def predict_proba(
    weights: Weights, byte_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return class probabilities of shape (seq_len, num_classes, batch_size), with zeros at padding positions.

    If ``cache`` is given, each step's activations are appended to it for backpropagation.
    """
    seq_len, batch_size = byte_ids.shape
    _, num_classes, hidden_size = weights["output"].shape
    scores = np.empty((seq_len, num_classes, batch_size), weights["bias"].dtype)
    scores[:] = weights["bias"]
    for direction, order in enumerate((range(seq_len), reversed(range(seq_len)))):
        w_input, w_recurrent, w_output = (
            weights[name][direction] for name in ("input", "recurrent", "output")
        )
        state = np.zeros((batch_size, hidden_size), scores.dtype)
        for step in order:
            prev_state = state
            state, gates, recurrent_proj = _forward_step(
                w_input, w_recurrent, prev_state, byte_ids[step]
            )
            scores[step] += w_output @ state.T
            if cache is not None:
                cache.append(
                    (direction, step, prev_state, gates, recurrent_proj, state)
                )
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (byte_ids != PADDING)[:, None] / scores.sum(axis=1, keepdims=True)
    return scores


def compute_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute mean per-byte cross-entropy gradients by backpropagation through time. Each sequence has one label."""
    cache = []
    d_logits = predict_proba(weights, byte_ids, cache)
    mask = byte_ids != PADDING
    d_logits[:, labels, np.arange(len(labels))] -= mask
    d_logits /= max(int(mask.sum()), 1)

    grads = {name: np.zeros_like(value) for name, value in weights.items()}
    grads["bias"] += d_logits.sum(axis=(0, 2))[:, None]
    hidden_size = weights["output"].shape[2]
    d_inputs = np.empty((2, 3, *byte_ids.shape, hidden_size), d_logits.dtype)
    d_carry = [0.0, 0.0]
    for (
        direction,
        step,
        prev_state,
        (reset, update, candidate),
        recurrent_proj,
        state,
    ) in reversed(cache):
        grads["output"][direction] += d_logits[step] @ state
        d_state = d_carry[direction] + d_logits[step].T @ weights["output"][direction]
        d_candidate = d_state * (1 - update) * _activation_derivative(candidate)
        d_reset = (
            d_candidate * recurrent_proj * _activation_derivative(2 * reset - 1) / 2
        )
        d_update = (
            d_state
            * (prev_state - candidate)
            * _activation_derivative(2 * update - 1)
            / 2
        )
        d_gates = np.array([d_reset, d_update, d_candidate])
        d_inputs[direction, :, step] = d_gates
        d_gates[2] *= reset
        grads["recurrent"][direction] += prev_state.T @ d_gates
        d_carry[direction] = d_state * update + (
            d_gates @ weights["recurrent"][direction].swapaxes(1, 2)
        ).sum(0)
    one_hot = (np.arange(256)[:, None] == byte_ids.ravel()).astype(d_logits.dtype)
    grads["input"] += one_hot @ d_inputs.reshape(2, 3, -1, hidden_size)
    return grads


def train(
    weights: Weights,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place on ``steps`` batches of (byte_ids, labels), using Adam with linear learning rate decay."""
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, (byte_ids, labels) in zip(range(1, steps + 1), batches):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(weights, byte_ids, labels).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient * gradient - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )


def _forward_step(
    w_input: np.ndarray,
    w_recurrent: np.ndarray,
    state: np.ndarray,
    byte_ids: np.ndarray,
):
    """Return the next state, the gate activations and the candidate's recurrent projection.

    Uses in-place operations because it runs once per byte.
    """
    gates = w_input.take(byte_ids, axis=1)
    recurrent_proj = state @ w_recurrent
    reset_update, candidate = gates[:2], gates[2]
    reset_update += recurrent_proj[:2]
    _activate_in_place(reset_update)
    reset_update *= 0.5
    reset_update += 0.5
    candidate += reset_update[0] * recurrent_proj[2]
    _activate_in_place(candidate)
    next_state = state - candidate
    next_state *= reset_update[1]
    next_state += candidate
    return next_state, gates, recurrent_proj[2]


def _activate_in_place(values: np.ndarray) -> None:
    denominator = values * values
    denominator += 1
    values /= np.sqrt(denominator, out=denominator)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of the activation function from its output."""
    complement = np.maximum(1 - activations * activations, 0)
    return complement * np.sqrt(complement)
