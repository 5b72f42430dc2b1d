"""A bidirectional GRU with attention pooling, implemented in NumPy.

The cells follow Cho et al. (2014) and the pooling follows Yang et al., "Hierarchical Attention
Networks" (2016). Inputs have shape (step, feature, window). The window axis is last so operations
run over long contiguous rows, and both directions are computed together on a leading axis of size 2.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Return randomly initialized network weights."""
    shapes = {
        "input": (2, 3 * hidden_size, input_size),
        "state": (2, 3 * hidden_size, hidden_size),
        "attention": (2 * hidden_size,),
        "output": (2 * hidden_size,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {"gate_bias": np.zeros((2, 3 * hidden_size, 1)), "bias": np.zeros(1)}
    # Start with a positive update gate bias so each word affects the hidden state immediately.
    weights["gate_bias"][:, hidden_size : 2 * hidden_size] = 2
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """A forward pass over a batch of windows.

    ``mask`` has shape (step, window) and marks non-padding positions. Each window needs at least one.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learn: bool = False,
    ):
        self.weights = weights
        self.inputs = inputs
        self.mask = mask
        self.trace = []
        seq_len, _, batch_size = inputs.shape
        hidden_size = weights["state"].shape[-1]
        state = np.zeros((2, hidden_size, batch_size), inputs.dtype)
        self.states = np.empty((seq_len, 2 * hidden_size, batch_size), inputs.dtype)
        for step in range(seq_len):
            positions = [step, seq_len - 1 - step]
            input_proj = weights["input"] @ inputs[positions] + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:] * mask[positions][:, None]
            candidate = np.tanh(
                input_proj[:, 2 * hidden_size :]
                + reset * state_proj[:, 2 * hidden_size :]
            )
            if learn:
                self.trace.append(
                    (state, reset, update, candidate, state_proj[:, 2 * hidden_size :])
                )
            state = state + update * (candidate - state)
            (
                self.states[positions[0], :hidden_size],
                self.states[positions[1], hidden_size:],
            ) = state

        attn_scores = np.where(mask, weights["attention"] @ self.states, -np.inf)
        self.attention = np.exp(attn_scores - attn_scores.max(0))
        self.attention /= self.attention.sum(0)
        self.values = weights["output"] @ self.states
        self.pooled = (self.attention * self.values).sum(0)
        self.logits = self.pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute the weight and input gradients by backpropagation through time."""
        weights = self.weights
        seq_len = len(self.inputs)
        hidden_size = self.weights["state"].shape[-1]
        grad_values = self.attention * grad_logits
        grad_attn_scores = grad_values * (self.values - self.pooled)
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        grads["bias"] += grad_logits.sum()
        grads["output"] += np.einsum("tb,thb->h", grad_values, self.states)
        grads["attention"] += np.einsum("tb,thb->h", grad_attn_scores, self.states)
        grad_states = (
            weights["output"][:, None] * grad_values[:, None]
            + weights["attention"][:, None] * grad_attn_scores[:, None]
        )
        grad_inputs = np.zeros_like(self.inputs)
        grad_state = 0
        for step in reversed(range(seq_len)):
            positions = [step, seq_len - 1 - step]
            prev_state, reset, update, candidate, state_proj = self.trace[step]
            grad_state = grad_state + np.stack(
                [
                    grad_states[positions[0], :hidden_size],
                    grad_states[positions[1], hidden_size:],
                ]
            )
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * state_proj * reset * (1 - reset)
            grad_update = grad_state * (candidate - prev_state) * update * (1 - update)
            grad_input_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate], axis=1
            )
            grad_state_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset], axis=1
            )
            grads["input"] += grad_input_proj @ self.inputs[positions].mT
            grads["state"] += grad_state_proj @ prev_state.mT
            grads["gate_bias"] += grad_input_proj.sum(2, keepdims=True)
            for position, grad_input in zip(
                positions, weights["input"].mT @ grad_input_proj
            ):
                grad_inputs[position] += grad_input
            grad_state = (
                grad_state * (1 - update) + weights["state"].mT @ grad_state_proj
            )
        return grads, grad_inputs


class Adam:
    """Adam (Kingma and Ba, 2015) with decoupled weight decay. Updates the weights in place."""

    def __init__(self, weights: Weights, decay: float):
        self.weights = weights
        self.decay = decay
        self.steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self.moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self.steps)) + 1e-8
            self.weights[name] *= 1 - learning_rate * self.decay
            self.weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self.steps) / denominator
            )
