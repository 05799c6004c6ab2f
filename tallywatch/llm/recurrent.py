"""Forward and backward passes of a bidirectional gated recurrent unit (GRU) network with attention pooling.

Arrays are laid out as (time, direction, feature, window), so that every step works on long, contiguous rows.
Biases are the weights of the last input feature, which is 1 for a word and, like all features, 0 for padding.
"""

from dataclasses import dataclass

import numpy as np

from tallywatch.llm.training import Weights, sigmoid

HIDDEN_SIZE = 8
_RESET, _UPDATE, _FRESH = (
    slice(gate * HIDDEN_SIZE, (gate + 1) * HIDDEN_SIZE) for gate in range(3)
)
_BOTH_GATES = slice(0, 2 * HIDDEN_SIZE)


@dataclass(frozen=True)
class ForwardCache:
    """One logit per window, and the intermediate activations needed for the backward pass."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray


def init_weights(prior_weights: np.ndarray, rng: np.random.Generator) -> Weights:
    """Return small random weights, warm-started with ``prior_weights``, a linear estimate of a word's toxicity.

    One hidden unit per direction tracks that estimate with little memory and dominates the attention and output.
    With purely random initialisation, the network often overfits to the position of toxic content in the
    training texts.
    """
    shapes = {
        "input": (2, 3 * HIDDEN_SIZE, len(prior_weights)),
        "recurrent": (2, 3 * HIDDEN_SIZE, HIDDEN_SIZE),
        "attention": (2 * HIDDEN_SIZE,),
        "output": (2 * HIDDEN_SIZE,),
        "bias": (1,),
    }
    weights = {
        name: rng.uniform(-0.1, 0.1, shape).astype(np.float32)
        for name, shape in shapes.items()
    }
    weights["input"][:, _FRESH.start] += prior_weights
    weights["input"][:, _UPDATE.start, -1] -= 3
    weights["attention"][::HIDDEN_SIZE] += 2
    weights["output"][::HIDDEN_SIZE] += 2
    return weights


def forward(weights: Weights, windows: np.ndarray, is_word: np.ndarray) -> ForwardCache:
    """Score ``windows`` of shape (time, window, feature). The ``is_word`` mask (time, window) is false for padding."""
    inputs = windows.transpose(0, 2, 1)
    seq_len, _, batch_size = inputs.shape
    state = np.zeros((2, HIDDEN_SIZE, batch_size), inputs.dtype)
    states = np.empty((seq_len, 2, HIDDEN_SIZE, batch_size), inputs.dtype)
    steps = []
    input_proj = np.empty((2, 3 * HIDDEN_SIZE, batch_size), inputs.dtype)
    for t in range(seq_len):
        for direction, position in enumerate((t, -1 - t)):
            np.matmul(
                weights["input"][direction], inputs[position], out=input_proj[direction]
            )
        hidden_proj = weights["recurrent"] @ state
        gates = sigmoid(input_proj[:, _BOTH_GATES] + hidden_proj[:, _BOTH_GATES])
        gated_hidden = gates[:, _RESET] * hidden_proj[:, _FRESH]
        candidate = np.tanh(input_proj[:, _FRESH] + gated_hidden)
        steps.append((state, gates, gated_hidden, candidate))
        state = candidate + gates[:, _UPDATE] * (state - candidate)
        states[t, 0], states[-1 - t, 1] = state

    states = states.reshape(seq_len, 2 * HIDDEN_SIZE, batch_size)
    attn_scores = np.where(is_word, weights["attention"] @ states, -np.inf)
    attention = np.exp(attn_scores - attn_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tw,thw->hw", attention, states)
    return ForwardCache(
        weights["output"] @ pooled + weights["bias"],
        inputs,
        steps,
        states,
        attention,
        pooled,
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients with respect to the weights and input windows by backpropagation through time."""
    seq_len, _, batch_size = cache.inputs.shape
    d_pooled = np.outer(weights["output"], d_logits)
    d_attn_scores = cache.attention * np.einsum(
        "hw,thw->tw", d_pooled, cache.states - cache.pooled
    )
    d_states = (
        cache.attention[:, None] * d_pooled
        + weights["attention"][:, None] * d_attn_scores[:, None]
    )
    d_states = _stack_directions(d_states[:, :HIDDEN_SIZE], d_states[:, HIDDEN_SIZE:])

    d_input_proj, d_hidden_proj = np.empty(
        (2, seq_len, 2, 3 * HIDDEN_SIZE, batch_size), cache.inputs.dtype
    )
    d_state = 0
    for t in reversed(range(seq_len)):
        prev_state, gates, gated_hidden, candidate = cache.steps[t]
        reset = gates[:, _RESET]
        update = gates[:, _UPDATE]
        d_state = d_state + d_states[t]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = [
            d_candidate * gated_hidden * (1 - reset),
            d_state * (prev_state - candidate) * update * (1 - update),
        ]
        np.concatenate([*d_gates, d_candidate], axis=1, out=d_input_proj[t])
        np.concatenate([*d_gates, d_candidate * reset], axis=1, out=d_hidden_proj[t])
        d_state = (
            d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[t]
        )

    prev_states = np.stack([step[0] for step in cache.steps])
    gradients = {
        "input": (
            d_input_proj @ _stack_directions(cache.inputs, cache.inputs).swapaxes(2, 3)
        ).sum(axis=0),
        "recurrent": (d_hidden_proj @ prev_states.swapaxes(2, 3)).sum(axis=0),
        "attention": np.einsum("tw,thw->h", d_attn_scores, cache.states),
        "output": cache.pooled @ d_logits,
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return gradients, (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(0, 2, 1)


def _stack_directions(forward_seq: np.ndarray, backward_seq: np.ndarray) -> np.ndarray:
    return np.stack([forward_seq, backward_seq[::-1]], axis=1)
