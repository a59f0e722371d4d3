"""A bidirectional GRU with attention pooling that outputs one logit per window of words.

Arrays have shape (step, feature, window), so operations are vectorized across windows. The two directions are
stacked on an additional axis and computed together.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations saved during the forward pass for backpropagation."""

    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Each direction's rows are ordered as reset gates, update gates, candidate states."""
    specs = {
        "input": ((2, 3 * n_hidden, n_inputs), n_inputs**-0.5),
        "recurrent": ((2, 3 * n_hidden, n_hidden), 0.5 * n_hidden**-0.5),
        "gate_bias": ((2, 3 * n_hidden, 1), 0),
        "query": ((2 * n_hidden,), 0.1),
        "output": ((2 * n_hidden,), 0.1),
        "output_bias": ((1,), 0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in specs.items()
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Compute each window's logit. Steps where ``mask`` is false leave the state unchanged and get no attention."""
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recurrent"].shape[2]
    inputs, update_mask = _stack_bidirectional(inputs), _stack_bidirectional(
        mask[:, None].astype(inputs.dtype)
    )
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), inputs.dtype)
    gates = []
    for step in range(n_steps):
        state = states[step]
        input_proj = weights["input"] @ inputs[step] + weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ state
        gate_values = sigmoid(
            input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
        )
        reset = gate_values[:, :n_hidden]
        update = gate_values[:, n_hidden:] * update_mask[step]
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :] + reset * hidden_proj[:, 2 * n_hidden :]
        )
        np.add(state, update * (candidate - state), out=states[step + 1])
        gates.append((reset, update, candidate, hidden_proj[:, 2 * n_hidden :]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    attention_scores = np.where(mask, weights["query"] @ outputs, -1e4)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,tfw->fw", attention, outputs)
    return weights["output"] @ pooled + weights["output_bias"], ForwardCache(
        inputs, states, gates, outputs, attention, pooled
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate the logit gradients and return the weight and input gradients."""
    inputs, states, gates, outputs, attention, pooled = cache
    n_hidden = states.shape[2]
    d_pooled = weights["output"][:, None] * d_logits
    d_attention_scores = attention * np.einsum("fw,tfw->tw", d_pooled, outputs - pooled)
    d_outputs = (
        attention[:, None] * d_pooled
        + weights["query"][:, None] * d_attention_scores[:, None]
    )
    d_states = np.stack([d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1)

    d_input_proj = np.empty((len(gates), 2, 3 * n_hidden, len(d_logits)), inputs.dtype)
    d_hidden_proj = np.empty_like(d_input_proj)
    d_state = 0
    for step in reversed(range(len(gates))):
        reset, update, candidate, hidden_proj = gates[step]
        d_state = d_state + d_states[step]
        d_candidate = d_state * update * (1 - candidate * candidate)
        d_update = d_state * (candidate - states[step]) * update * (1 - update)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        np.concatenate([d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step])
        np.concatenate(
            [d_reset, d_update, d_candidate * reset], axis=1, out=d_hidden_proj[step]
        )
        d_state = (
            d_state * (1 - update)
            + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_hidden_proj @ states[:-1].swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "query": np.einsum("tw,tfw->f", d_attention_scores, outputs),
        "output": pooled @ d_logits,
        "output_bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
