"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_weights(inputs: int, hidden: int, draw: np.random.Generator) -> Weights:
    """Weights of both directions (``f`` and ``b``), of the attention and of the output."""
    made = {}
    for side in "fb":
        made[f"{side}_in"] = draw.normal(0, inputs**-0.5, (inputs, 3 * hidden))
        made[f"{side}_state"] = draw.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        made[f"{side}_bias"] = np.zeros(3 * hidden)
    made |= {"look": draw.normal(0, 0.3, 2 * hidden), "out": draw.normal(0, 0.3, 2 * hidden), "out_bias": np.zeros(1)}
    return {k: v.astype(np.float32) for k, v in made.items()}


def pass_over(steps: np.ndarray, real: np.ndarray, state_weights: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step, ``(time, windows, hidden)``, for projected inputs ``steps``.

    Steps that are not ``real`` leave the state as it is. ``keep`` gets what the
    gradient needs.
    """
    hidden = len(state_weights)
    state = np.zeros((steps.shape[1], hidden), np.float32)
    states = np.empty((*steps.shape[:2], hidden), np.float32)
    for t, given in enumerate(steps):
        recurrent = state @ state_weights
        gates = sigmoid(given[:, : 2 * hidden] + recurrent[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[:, 2 * hidden:] + reset * recurrent[:, 2 * hidden:])
        step = (1 - update) * (new - state) * real[t][:, None]
        if keep is not None:
            keep.append((state, update, reset, new, recurrent[:, 2 * hidden:]))
        state = state + step
        states[t] = state
    return states


def pass_back(grads: np.ndarray, real: np.ndarray, state_weights: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the state weights, given those of the states."""
    hidden = len(state_weights)
    to_steps = np.zeros((*grads.shape[:2], 3 * hidden), np.float32)
    to_weights = np.zeros_like(state_weights)
    carried = np.zeros(grads.shape[1:], np.float32)
    for t in range(len(grads) - 1, -1, -1):
        state, update, reset, new, recurrent = kept[t]
        carried = carried + grads[t]
        moved = carried * real[t][:, None]
        to_new = moved * (1 - update) * (1 - new * new)
        to_update = moved * (state - new) * update * (1 - update)
        to_reset = to_new * recurrent * reset * (1 - reset)
        to_steps[t] = np.concatenate([to_update, to_reset, to_new], axis=1)
        to_recurrent = np.concatenate([to_update, to_reset, to_new * reset], axis=1)
        to_weights += state.T @ to_recurrent
        carried = carried - moved * (1 - update) + to_recurrent @ state_weights.T
    return to_steps, to_weights


def logits(weights: Weights, projected: tuple[np.ndarray, np.ndarray], windows: np.ndarray) -> np.ndarray:
    """A score for each window: rows of numbers of distinct words, -1 where a window has ended.

    ``projected`` holds each distinct word's inputs to either direction, worked out once.
    """
    real = (windows >= 0).T.astype(np.float32)
    forward = pass_over(projected[0][windows.T], real, weights["f_state"])
    backward = pass_over(projected[1][windows.T[::-1]], real[::-1], weights["b_state"])[::-1]
    states = np.concatenate([forward, backward], axis=2)
    return pool(weights, states, real)[0]


def pool(weights: Weights, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    look = np.where(real > 0, states @ weights["look"], -1e9)
    share = np.exp(look - look.max(0)) * real
    share /= np.maximum(share.sum(0), 1e-9)
    pooled = (share[:, :, None] * states).sum(0)
    return pooled @ weights["out"] + weights["out_bias"][0], share, pooled


def gradients(weights: Weights, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray) -> Weights:
    """Gradients of the mean log loss over windows with ``inputs (time, windows, width)``."""
    kept: dict[str, list] = {"f": [], "b": []}
    turned = {"f": slice(None), "b": slice(None, None, -1)}
    states = {s: pass_over(inputs[turned[s]] @ weights[f"{s}_in"] + weights[f"{s}_bias"], real[turned[s]],
                           weights[f"{s}_state"], kept[s]) for s in "fb"}
    both = np.concatenate([states["f"], states["b"][::-1]], axis=2)
    scores, share, pooled = pool(weights, both, real)
    off = ((sigmoid(scores) - labels) / len(labels)).astype(np.float32)
    out = {"out": pooled.T @ off, "out_bias": off.sum(keepdims=True)}
    to_pooled = off[:, None] * weights["out"]
    to_share = (both * to_pooled).sum(2)
    to_look = share * (to_share - (share * to_share).sum(0))
    out["look"] = np.einsum("tb,tbh->h", to_look, both)
    to_states = share[:, :, None] * to_pooled + to_look[:, :, None] * weights["look"]
    hidden = to_states.shape[2] // 2
    for side, part in (("f", to_states[:, :, :hidden]), ("b", to_states[::-1, :, hidden:])):
        to_steps, out[f"{side}_state"] = pass_back(part, real[turned[side]], weights[f"{side}_state"], kept[side])
        seen = inputs[turned[side]]
        out[f"{side}_in"] = np.tensordot(seen, to_steps, ((0, 1), (0, 1)))
        out[f"{side}_bias"] = to_steps.sum((0, 1))
    return out


class Adam:
    """Adaptive steps for a set of weights."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: Weights) -> None:
        self.turn += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.weights[k] -= self.rate * (self.mean[k] / (1 - 0.9**self.turn)) / (
                np.sqrt(self.square[k] / (1 - 0.99**self.turn)) + 1e-8)
