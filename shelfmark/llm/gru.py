"""A bidirectional gated recurrent network with attention pooling, which maps a window of vectors to one logit.

Arrays run over steps, then (for the two directions together) direction, then features, then windows.
"""

from collections.abc import Callable

import numpy as np

Parameters = dict[str, np.ndarray]
# From the loss's derivative by each logit to its gradient by the parameters, and by the inputs.
Backward = Callable[[np.ndarray], tuple[Parameters, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def _tanh(values: np.ndarray) -> np.ndarray:
    # NumPy's own is several times slower on processors without 512-bit vectors.
    return 2 * sigmoid(2 * values) - 1


def initial_parameters(
    n_inputs: int, n_hidden: int, random: np.random.Generator
) -> Parameters:
    """Small random weights. Along a matrix come the update gate, the reset gate and the candidate state."""

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": draw(2, 3 * n_hidden, n_inputs),
        "recurrent": draw(2, 3 * n_hidden, n_hidden) / 2,
        "bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": draw(2 * n_hidden) / 10,
        "output": draw(2 * n_hidden) / 10,
        "intercept": np.zeros(1, np.float32),
    }


def _both_ways(forwards: np.ndarray, backwards: np.ndarray) -> np.ndarray:
    return np.stack([forwards, backwards[::-1]], axis=1)


def run(
    parameters: Parameters, inputs: np.ndarray, training: bool = False
) -> tuple[np.ndarray, Backward]:
    """The logit of each window and, usable only when ``training``, the function that propagates errors back."""
    n = parameters["recurrent"].shape[-1]
    read = _both_ways(inputs, inputs)
    states = np.zeros((len(inputs) + 1, 2, n, inputs.shape[-1]), inputs.dtype)
    trace = []
    for step, vectors in enumerate(read):
        from_input = parameters["input"] @ vectors + parameters["bias"]
        from_state = parameters["recurrent"] @ states[step]
        gates = sigmoid(from_input[:, :-n] + from_state[:, :-n])
        update, reset = gates[:, :n], gates[:, n:]
        candidate = _tanh(from_input[:, -n:] + reset * from_state[:, -n:])
        states[step + 1] = states[step] + update * (candidate - states[step])
        if training:
            trace.append((update, reset, candidate, from_state[:, -n:]))

    contexts = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    energies = parameters["attention"] @ contexts
    attention = np.exp(energies - energies.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so pooling its values equals applying it to the pooled contexts.
    values = parameters["output"] @ contexts
    pooled = (attention * values).sum(axis=0)

    def backward(by_logit: np.ndarray) -> tuple[Parameters, np.ndarray]:
        by_value = attention * by_logit
        by_energy = by_value * (values - pooled)
        by_context = by_value[:, None] * parameters["output"][:, None]
        by_context += by_energy[:, None] * parameters["attention"][:, None]
        by_output = _both_ways(by_context[:, :n], by_context[:, n:])
        by_from_input, by_from_state = np.empty(
            (2, len(inputs), 2, 3 * n, inputs.shape[-1]), inputs.dtype
        )
        by_state = np.zeros_like(states[0])
        for step, (update, reset, candidate, recalled) in reversed(
            list(enumerate(trace))
        ):
            by_state = by_state + by_output[step]
            by_candidate = by_state * update * (1 - candidate**2)
            by_update = by_state * (candidate - states[step]) * update * (1 - update)
            by_reset = by_candidate * recalled * reset * (1 - reset)
            by_from_input[step] = np.concatenate(
                [by_update, by_reset, by_candidate], axis=1
            )
            by_from_state[step] = np.concatenate(
                [by_update, by_reset, by_candidate * reset], axis=1
            )
            by_state = (
                by_state * (1 - update)
                + parameters["recurrent"].mT @ by_from_state[step]
            )
        gradients = {
            "input": (by_from_input @ read.mT).sum(axis=0),
            "recurrent": (by_from_state @ states[:-1].mT).sum(axis=0),
            "bias": by_from_input.sum(axis=0).sum(axis=-1, keepdims=True),
            "attention": np.einsum("tb,thb->h", by_energy, contexts),
            "output": np.einsum("tb,thb->h", by_value, contexts),
            "intercept": by_logit.sum(keepdims=True),
        }
        by_read = parameters["input"].mT @ by_from_input
        return gradients, by_read[:, 0] + by_read[::-1, 1]

    return pooled + parameters["intercept"], backward


class Adam:
    """Updates parameters in place by the Adam rule."""

    def __init__(self, parameters: Parameters, rate: float):
        self.parameters = parameters
        self.rate = rate
        self.n_steps = 0
        self.moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        self.n_steps += 1
        for name, gradient in gradients.items():
            mean, square = self.moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            spread = np.sqrt(square / (1 - 0.999**self.n_steps)) + 1e-8
            self.parameters[name] -= self.rate * mean / (1 - 0.9**self.n_steps) / spread
