"""A gated recurrent language model in numpy, as one task trains and runs it.

The cell is that of Cho et al. (2014). The output is factored by classes (Goodman, 2001): first one
of `n_classes`, then one of its `class_size` tokens, so a step costs two small softmaxes instead of
one over the vocabulary. Many sequences run side by side as *lanes*, which are the last axis of the
recurrent arrays.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

from cytocohort.llm.batches import sizes_to_offsets

# This token ends a document. As an input it starts the next one, from an empty state.
END = 0

# Scoring takes windows of about this many tokens over all lanes, and of at least this many steps.
_WINDOW_TOKENS = 2**13
_MIN_WINDOW_STEPS = 8

# The output layer takes this many positions at once, so that its logits stay in a core's cache.
_SLAB_POSITIONS = 880


@dataclass(frozen=True)
class NetworkConfig:
    """The sizes of the network, and how it is trained: gradients reach back for `window` steps."""

    n_classes: int = 64
    class_size: int = 64
    embedding: int = 16
    hidden: int = 16
    window: int = 16
    lanes: int = 512
    learning_rate: float = 0.01

    @property
    def n_tokens(self) -> int:
        """The size of the vocabulary. Token `t` is in class `t // class_size`."""
        return self.n_classes * self.class_size

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """The weights by name. The gates are stacked in the order reset, update, candidate."""
        return {
            "embedding": (self.n_tokens, self.embedding),
            "from_input": (3 * self.hidden, self.embedding),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            # The last column of the output weights is the bias.
            "to_class": (self.n_classes, self.hidden + 1),
            "to_token": (self.n_classes, self.class_size, self.hidden + 1),
        }

    def named(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Views of a flat vector as the weights, or as their gradients."""
        parts = np.split(
            vector, np.cumsum([prod(shape) for shape in self.shapes.values()])[:-1]
        )
        return {
            name: part.reshape(self.shapes[name])
            for name, part in zip(self.shapes, parts)
        }

    def initial_weights(self, chances: np.ndarray) -> np.ndarray:
        """Weights under which each token has its given chance, whatever came before."""
        vector = np.zeros(sum(map(prod, self.shapes.values())), np.float32)
        weights = self.named(vector)
        random = np.random.default_rng(0)
        for name in ("embedding", "from_input", "from_state"):
            weights[name][:] = random.normal(
                0, weights[name].shape[1] ** -0.5, self.shapes[name]
            )
        by_class = chances.clip(min=1e-20).reshape(self.n_classes, self.class_size)
        weights["to_class"][:, -1] = np.log(by_class.sum(axis=1))
        weights["to_token"][:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return vector


@dataclass(frozen=True)
class _ForwardCache:
    """What a forward pass over one window leaves for the backward pass, step by step."""

    inputs: np.ndarray
    embedded: np.ndarray
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A design with weights, which training changes in place in `vector`."""

    def __init__(self, design: NetworkConfig, vector: np.ndarray):
        self.design, self.vector = design, vector
        self._weights = design.named(vector)

    def log_likelihoods(self, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The natural log of the chance of each document in a stream; each ends with `END`.

        Every document has a lane, whose state is carried from window to window to its end.
        """
        order = np.argsort(-sizes, kind="stable")
        starts = sizes_to_offsets(sizes)[order]
        sizes = sizes[order]
        inputs = np.roll(tokens, 1)
        totals = np.zeros(len(sizes))
        state, done = self.empty_state(len(sizes)), 0
        while lanes := np.count_nonzero(sizes > done):
            n_steps = min(
                max(_WINDOW_TOKENS // lanes, _MIN_WINDOW_STEPS), sizes[0] - done
            )
            steps = np.arange(done, done + n_steps)[:, None]
            places = starts[:lanes] + np.minimum(steps, sizes[:lanes] - 1)
            trace = self._forward(inputs[places], state[:, :lanes])
            logs = _ClassFactoredSoftmax(
                self._weights, trace.after, tokens[places]
            ).log_chances()
            totals[order[:lanes]] += (logs * (steps < sizes[:lanes])).sum(
                axis=0, dtype=float
            )
            state, done = trace.after[-1], done + n_steps
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of one window's negative log-likelihood, and the state after it."""
        vector = np.zeros_like(self.vector)
        gradients = self.design.named(vector)
        trace = self._forward(inputs, state)
        at_states = _ClassFactoredSoftmax(self._weights, trace.after, targets).backward(
            gradients
        )
        self._backward(trace, at_states, gradients)
        return vector, trace.after[-1]

    def empty_state(self, lanes: int) -> np.ndarray:
        """The state before any token."""
        return np.zeros((self.design.hidden, lanes), self.vector.dtype)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, size = self._weights, self.design.hidden
        embedded = weights["embedding"].take(inputs, axis=0)
        # sigmoid(x) is (1 + tanh(x / 2)) / 2. Halving the weights spares every step the inner half.
        half = np.array(0.5, state.dtype)
        scale = np.where(np.arange(3 * size) < 2 * size, half, 1)[:, None]
        from_state = scale * weights["from_state"]
        gates = (scale * weights["from_input"]) @ np.ascontiguousarray(
            embedded.transpose(0, 2, 1)
        )
        gates += scale * weights["gate_bias"]
        before, recurrent, after = np.empty((3, len(inputs), *state.shape), state.dtype)
        echo = np.empty_like(gates[0])
        echo_of_switches = echo[: 2 * size]
        echo_of_candidate = echo[2 * size :]
        steps = zip(
            (inputs != END).astype(state.dtype), *np.split(gates, [2 * size], axis=1)
        )
        for step, (goes_on, switches, candidate) in enumerate(steps):
            state = np.multiply(state, goes_on, out=before[step])
            from_state.dot(state, out=echo)
            recurrent[step] = echo_of_candidate
            switches += echo_of_switches
            np.tanh(switches, out=switches)
            switches *= half
            switches += half
            echo_of_candidate *= switches[:size]
            candidate += echo_of_candidate
            np.tanh(candidate, out=candidate)
            state = np.subtract(state, candidate, out=after[step])
            state *= switches[size:]
            state += candidate
        return _ForwardCache(inputs, embedded, before, recurrent, gates, after)

    def _backward(
        self,
        trace: _ForwardCache,
        at_states: np.ndarray,
        gradients: dict[str, np.ndarray],
    ) -> None:
        weights, size = self._weights, self.design.hidden
        at_gates, carried = np.empty_like(trace.gates), 0
        goes_on = (trace.inputs != END).astype(at_states.dtype)
        for step in reversed(range(len(at_states))):
            reset, update, candidate = trace.gates[step].reshape(3, size, -1)
            at_reset, at_update, at_candidate = at_gates[step].reshape(3, size, -1)
            at_state = at_states[step] + carried
            renewed = at_state * (1 - update)
            np.multiply(renewed, 1 - candidate * candidate, out=at_candidate)
            np.multiply(renewed, trace.after[step] - candidate, out=at_update)
            let_through = at_candidate * reset
            np.multiply(let_through * (1 - reset), trace.recurrent[step], out=at_reset)
            at_echo = np.concatenate([at_reset, at_update, let_through])
            gradients["from_state"] += at_echo @ trace.before[step].T
            carried = (weights["from_state"].T @ at_echo + at_state * update) * goes_on[
                step
            ]

        gradients["gate_bias"][:, 0] = at_gates.sum(axis=0).sum(axis=1)
        gradients["from_input"][:] = (at_gates @ trace.embedded).sum(axis=0)
        inputs = trace.inputs.ravel().astype(int)
        for column, values in enumerate(
            (weights["from_input"].T @ at_gates).transpose(1, 0, 2)
        ):
            gradients["embedding"][:, column] = np.bincount(
                inputs, values.ravel(), self.design.n_tokens
            )


class _ClassFactoredSoftmax:
    """The class-factored softmax of one window. Positions are sorted by their target's class."""

    def __init__(
        self, weights: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray
    ):
        _, class_size, width = weights["to_token"].shape
        order = np.argsort(
            (targets.ravel() // class_size).astype(np.uint16), kind="stable"
        )
        self._weights = weights
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._places = self._places.reshape(targets.shape)

        with_bias = np.ones((*targets.shape, width), states.dtype)
        with_bias[:, :, :-1] = states.transpose(0, 2, 1)
        self._states = with_bias.reshape(-1, width).take(order, axis=0)
        self._classes, self._members = np.divmod(targets.take(order), class_size)

    def log_chances(self) -> np.ndarray:
        logs = [
            first.log_chances() + second.log_chances()
            for *_, first, second in self._slabs()
        ]
        return np.concatenate(logs)[self._places]

    def backward(self, gradients: dict[str, np.ndarray]) -> np.ndarray:
        """Add to the gradients of the output weights, and return those at the states."""
        to_class, to_token = (
            self._weights[name][..., :-1] for name in ("to_class", "to_token")
        )
        parts = []
        for states, spans, of_class, of_token in self._slabs():
            class_errors = of_class.errors()
            token_errors = of_token.errors()
            gradients["to_class"] += class_errors @ states
            at_states = class_errors.T @ to_class
            for number, span in spans.items():
                gradients["to_token"][number] += token_errors[:, span] @ states[span]
                at_states[span] += token_errors[:, span].T @ to_token[number]
            parts.append(at_states)
        return np.concatenate(parts).take(self._places, axis=0).transpose(0, 2, 1)

    def _slabs(
        self,
    ) -> Iterator[tuple[np.ndarray, dict[int, slice], "_Softmax", "_Softmax"]]:
        """For each run of positions: its states, the span of each class, and both softmaxes."""
        to_class = self._weights["to_class"]
        to_token = self._weights["to_token"]
        for start in range(0, len(self._states), _SLAB_POSITIONS):
            slab = slice(start, start + _SLAB_POSITIONS)
            states = self._states[slab]
            classes = self._classes[slab]
            columns = np.ascontiguousarray(states.T)
            cuts = pairwise(classes.searchsorted(np.arange(len(to_class) + 1)).tolist())
            spans = {
                number: slice(*cut)
                for number, cut in enumerate(cuts)
                if cut[0] < cut[1]
            }
            token_logits = np.empty((to_token.shape[1], len(states)), states.dtype)
            for number, span in spans.items():
                np.matmul(to_token[number], columns[:, span], out=token_logits[:, span])
            of_token = _Softmax(token_logits, self._members[slab])
            yield states, spans, _Softmax(to_class @ columns, classes), of_token


class _Softmax:
    """A softmax over each column of logits, which it overwrites, and the `chosen` row of each."""

    def __init__(self, logits: np.ndarray, chosen: np.ndarray):
        self._chosen = chosen.astype(int) * len(chosen) + np.arange(len(chosen))
        logits -= logits.max(axis=0)
        self._own = logits.take(self._chosen)
        self._odds = np.exp(logits, out=logits)
        self._totals = np.ones(len(logits), logits.dtype) @ self._odds

    def log_chances(self) -> np.ndarray:
        return self._own - np.log(self._totals)

    def errors(self) -> np.ndarray:
        self._odds *= 1 / self._totals
        self._odds.ravel()[self._chosen] -= 1
        return self._odds


class Trainer:
    """Truncated backpropagation through time, with Adam (Kingma and Ba, 2015)."""

    def __init__(self, network: Network):
        self.network = network
        self._mean, self._square = np.zeros((2, len(network.vector)), np.float32)
        self._steps = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Read a stream of documents once, cut into lanes. Its start fills up the last lane."""
        design = self.network.design
        n_windows = -(-len(tokens) // (design.lanes * design.window))
        n_steps = n_windows * design.window
        lanes = -(-len(tokens) // n_steps)
        inputs, targets = (
            np.ascontiguousarray(np.resize(stream, (lanes, n_steps)).T)
            for stream in (np.roll(tokens, 1), tokens)
        )
        state = self.network.empty_state(lanes)
        for window in zip(np.split(inputs, n_windows), np.split(targets, n_windows)):
            gradient, state = self.network.gradient(*window, state)
            self._descend(gradient)

    def _descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        rate = self.network.design.learning_rate / (1 - 0.9**self._steps)
        # The gradient is a sum over tokens, so the 1 damps only the weights of rare ones.
        spread = np.sqrt(self._square / (1 - 0.99**self._steps) + 1)
        self.network.vector -= rate * self._mean / spread
