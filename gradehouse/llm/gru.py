"""A bidirectional gated recurrent unit (GRU) network that labels every byte of a sequence.

Inputs are symbol matrices of shape (time, batch). A symbol is a byte or PADDING, which leaves the hidden state
unchanged.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256

_UPDATE, _RESET, _CANDIDATE = range(3)
_CLOSED_GATE_LOGIT = -100.0


class Direction(NamedTuple):
    """A unidirectional GRU. Both weight arrays have one slice each for the update gate, reset gate and candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray

    @classmethod
    def initial(cls, hidden_size: int, rng: np.random.Generator) -> "Direction":
        inputs = rng.normal(0, 0.1, (3, PADDING + 1, hidden_size))
        inputs[_UPDATE] -= np.linspace(0, 1, hidden_size)
        inputs[_UPDATE, PADDING] = _CLOSED_GATE_LOGIT
        recurrent = rng.normal(0, 0.5 / hidden_size**0.5, (3, hidden_size, hidden_size))
        return cls(inputs.astype(np.float32), recurrent.astype(np.float32))

    def run(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Return the hidden state after each symbol. If given, `tape` records the activations for `backpropagate`."""
        states = np.zeros(
            (len(symbols) + 1, symbols.shape[1], self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step, step_symbols in enumerate(symbols):
            prev_state = states[step]
            input_proj = self.inputs.take(step_symbols, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates = input_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            # Compute sigmoid(2x) in place as (1 + tanh x) / 2.
            gates += hidden_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.add(
                prev_state,
                gates[_UPDATE] * (candidate - prev_state),
                out=states[step + 1],
            )
            if tape is not None:
                tape.append((prev_state, *input_proj, hidden_proj[_CANDIDATE]))
        return states[1:]

    def backpropagate(
        self, symbols: np.ndarray, tape: list, state_grads: np.ndarray
    ) -> "Direction":
        """Compute weight gradients from the state gradients of a recorded run, by backpropagation through time."""
        input_proj_grads = np.empty((3, *state_grads.shape), self.inputs.dtype)
        recurrent_grads = np.zeros_like(self.recurrent)
        carried_grad = 0
        for step in reversed(range(len(symbols))):
            prev_state, update, reset, candidate, candidate_proj = tape[step]
            state_grad = state_grads[step] + carried_grad
            input_proj_grads[_CANDIDATE, step] = (
                state_grad * update * (1 - candidate**2)
            )
            input_proj_grads[_UPDATE, step] = (
                state_grad * (candidate - prev_state) * 2 * update * (1 - update)
            )
            input_proj_grads[_RESET, step] = (
                input_proj_grads[_CANDIDATE, step]
                * candidate_proj
                * 2
                * reset
                * (1 - reset)
            )
            hidden_proj_grads = input_proj_grads[:, step].copy()
            hidden_proj_grads[_CANDIDATE] *= reset
            recurrent_grads += prev_state.T @ hidden_proj_grads
            carried_grad = state_grad * (1 - update) + (
                hidden_proj_grads @ self.recurrent.transpose(0, 2, 1)
            ).sum(axis=0)
        input_grads = np.empty_like(self.inputs)
        for gate, unit in np.ndindex(3, input_grads.shape[2]):
            input_grads[gate, :, unit] = np.bincount(
                symbols.ravel(), input_proj_grads[gate, :, :, unit].ravel(), PADDING + 1
            )
        return Direction(input_grads, recurrent_grads)


class BidirectionalGru(NamedTuple):
    """A forward and a backward GRU, with a softmax layer over both hidden states at each position."""

    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> "BidirectionalGru":
        directions = Direction.initial(hidden_size, rng), Direction.initial(
            hidden_size, rng
        )
        output = rng.normal(0, 0.1, (2, num_labels, hidden_size)).astype(np.float32)
        return cls(*directions, output, np.zeros((num_labels, 1), np.float32))

    def parameters(self) -> list[np.ndarray]:
        return [*self.forward, *self.backward, self.output, self.bias]

    def _states(
        self, symbols: np.ndarray, tapes: tuple = (None, None)
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.forward.run(symbols, tapes[0]),
            self.backward.run(symbols[::-1], tapes[1])[::-1],
        )

    def _softmax(
        self, forward_states: np.ndarray, backward_states: np.ndarray
    ) -> np.ndarray:
        scores = self.output[0] @ forward_states.transpose(0, 2, 1)
        scores += self.output[1] @ backward_states.transpose(0, 2, 1)
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label_positions(self, symbols: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape (time, labels, batch)."""
        return self._softmax(*self._states(symbols))

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy in `parameters` order, given one label per sequence."""
        tapes, valid_mask = ([], []), symbols != PADDING
        states = self._states(symbols, tapes)
        logit_grads = self._softmax(*states)
        logit_grads[:, labels, np.arange(len(labels))] -= 1
        logit_grads *= valid_mask[:, None] / valid_mask.sum()
        forward_grads, backward_grads = (
            logit_grads.transpose(0, 2, 1) @ weights for weights in self.output
        )
        return [
            *self.forward.backpropagate(symbols, tapes[0], forward_grads),
            *self.backward.backpropagate(symbols[::-1], tapes[1], backward_grads[::-1]),
            np.stack(
                [
                    (logit_grads @ direction_states).sum(axis=0)
                    for direction_states in states
                ]
            ),
            logit_grads.sum(axis=(0, 2))[:, None],
        ]
