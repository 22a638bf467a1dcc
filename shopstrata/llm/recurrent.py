"""A gated recurrent unit (GRU) language model over word ids, implemented in NumPy.

The cell follows Cho et al. ("Learning phrase representations using RNN encoder-decoder", 2014). The output layer is
a class-factored softmax, with words binned into classes by frequency rank (Mikolov et al., "Extensions of recurrent
neural network language model", 2011). The token stream is batched into parallel sequences (lanes). Arrays have one
row per feature and one column per token, so that every operation works on long contiguous rows.
"""

import math
from collections import namedtuple
from dataclasses import dataclass, replace

import numpy as np

from shopstrata.llm.batches import sizes_to_offsets, segment_sums, split_by_size

# End-of-document token. As an input it resets the hidden state, so no context leaks between documents.
END = 0

# Truncated backpropagation length in tokens. The hidden state still carries across the whole document.
WINDOW = 16

_LEARNING_RATE = 0.15
_MIN_UPDATES = 128
_MAX_LANES = 1024
_LANE_TOKENS = 4096
_TOKENS_PER_STEP = 16_384

_Layers = namedtuple("_Layers", "embedding inputs recurrent classes words")


@dataclass(frozen=True)
class RecurrentNetwork:
    """A GRU language model. ``state`` has two rows: the flattened weights and AdaGrad's squared-gradient sums."""

    size: int
    class_starts: np.ndarray
    state: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, size: int, n_classes: int
    ) -> "RecurrentNetwork":
        """Create an untrained network with ``size`` hidden units that predicts each id in proportion to its count."""
        cumulative_mass = np.concatenate([[0], np.cumsum(np.sqrt(counts))])
        class_starts = np.unique(
            np.searchsorted(
                cumulative_mass / cumulative_mass[-1], np.linspace(0, 1, n_classes + 1)
            )
        )
        network = cls(size, class_starts, np.empty(0))
        n_weights = sum(map(math.prod, network._shapes))
        network = replace(
            network,
            state=np.stack(
                [np.zeros(n_weights, np.float32), np.ones(n_weights, np.float32)]
            ),
        )
        layers = network._layers(network.state[0])
        rng = np.random.RandomState(0)
        for layer in (layers.embedding, layers.inputs, layers.recurrent):
            layer[:] = rng.normal(0, size**-0.5, layer.shape)
        # Spread the update gate biases, so that some units track sentence context and others document context.
        layers.inputs[:size, -1] = np.linspace(-3, 4, size)
        class_counts = segment_sums(counts, class_starts)
        layers.classes[:, -1] = np.log(class_counts / counts.sum())
        layers.words[:, -1] = np.log(
            counts / np.repeat(class_counts, np.diff(class_starts))
        )
        return network

    def trained_on(self, ids: np.ndarray) -> "RecurrentNetwork":
        """Return a copy trained for one epoch of truncated backpropagation over concatenated documents."""
        trained = replace(self, state=self.state.copy())
        (weights, squared_grad_sums), stream = trained.state, np.concatenate(
            [[END], ids]
        ).astype(np.uint16)
        n_lanes = min(max(len(ids) // (WINDOW * _MIN_UPDATES), 1), _MAX_LANES)
        bounds = np.linspace(0, len(ids), n_lanes + 1).astype(np.int64)
        hidden = np.zeros((self.size, n_lanes), np.float32)
        for offset in range(0, np.diff(bounds).max(), WINDOW):
            positions, mask = _next_window(bounds[:-1], bounds[1:], offset, WINDOW)
            _, gradient, hidden = trained.loss_and_gradient(
                stream[positions], stream[positions + 1], mask, hidden
            )
            squared_grad_sums += gradient * gradient
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)
        return trained

    def log_likelihoods(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log-probability, conditioning every token on all preceding ones."""
        layers = self._layers(self.state[0])
        stream = np.concatenate([np.array([END], ids.dtype), ids])
        bounds = offsets[
            [0, *(span.stop for span in split_by_size(np.diff(offsets), _LANE_TOKENS))]
        ]
        starts, ends = bounds[:-1], bounds[1:]
        hidden = np.zeros((self.size, len(starts)), np.float32)
        log_probs = np.empty(len(ids), np.float32)
        while len(starts):
            n_steps = min(
                max(_TOKENS_PER_STEP // len(starts), 1), (ends - starts).max()
            )
            positions, mask = _next_window(starts, ends, 0, n_steps)
            outputs, _ = self._forward(layers, stream[positions], hidden)
            token_indices, window_log_probs = self._predict(
                layers, outputs, stream[positions + 1], mask
            )
            log_probs[positions.ravel()[token_indices]] = window_log_probs
            is_active = starts + n_steps < ends
            starts = starts[is_active] + n_steps
            ends = ends[is_active]
            hidden = outputs[:-1, -1].compress(is_active, axis=1)
        return segment_sums(log_probs, offsets, np.float64)

    def loss_and_gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        hidden: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's loss, gradient and final state. Ids have shape (steps, lanes); ``mask`` is false for padding."""
        gradient = np.zeros_like(self.state[0])
        size = self.size
        layers = self._layers(self.state[0])
        grads = self._layers(gradient)
        outputs, (embedded, step_cache) = self._forward(layers, inputs, hidden)
        d_outputs = np.empty_like(outputs)
        _, log_probs = self._predict(layers, outputs, targets, mask, grads, d_outputs)

        d_hidden, d_embedded = 0, np.empty_like(outputs)
        for step, (prev_hidden, gates, hidden_proj, candidate) in reversed(
            list(enumerate(step_cache))
        ):
            d_hidden = d_hidden + d_outputs[:-1, step]
            update_gate = gates[:size]
            d_candidate = d_hidden * (1 - update_gate) * (1 - candidate * candidate)
            d_preactivations = np.concatenate(
                [
                    d_hidden * (prev_hidden - candidate),
                    d_candidate * hidden_proj,
                    d_candidate,
                ]
            )
            d_preactivations[: 2 * size] *= gates * (1 - gates)
            grads.inputs[:] += d_preactivations @ embedded[:, step].T
            d_embedded[:, step] = layers.inputs.T @ d_preactivations
            d_preactivations[2 * size :] *= gates[size:]
            grads.recurrent[:] += d_preactivations @ prev_hidden.T
            d_hidden = (
                d_hidden * update_gate + layers.recurrent.T @ d_preactivations
            ) * (inputs[step] != END).astype(update_gate.dtype)
        word_ids = inputs.ravel().astype(np.intp)
        for grad_row, d_feature in zip(grads.embedding, d_embedded, strict=False):
            grad_row[:] = np.bincount(word_ids, d_feature.ravel(), len(grad_row))
        return -log_probs.sum(dtype=np.float64), gradient, outputs[:-1, -1]

    def _forward(
        self, layers: _Layers, inputs: np.ndarray, hidden: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return the hidden state at each step, with a trailing bias row of ones, and the cache for backpropagation."""
        size, step_cache = self.size, []
        embedded, outputs = np.ones((2, size + 1, *inputs.shape), hidden.dtype)
        layers.embedding.take(inputs, axis=1, out=embedded[:-1], mode="clip")
        for step, carry_mask in enumerate((inputs != END).astype(hidden.dtype)):
            prev_hidden = hidden * carry_mask
            input_proj = layers.inputs @ embedded[:, step]
            hidden_proj = layers.recurrent @ prev_hidden
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * size] + hidden_proj[: 2 * size])
            )
            candidate = np.tanh(
                input_proj[2 * size :] + gates[size:] * hidden_proj[2 * size :]
            )
            outputs[:-1, step] = hidden = candidate + gates[:size] * (
                prev_hidden - candidate
            )
            step_cache.append((prev_hidden, gates, hidden_proj[2 * size :], candidate))
        return outputs, (embedded, step_cache)

    def _predict(
        self,
        layers: _Layers,
        outputs: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        grads: _Layers | None = None,
        d_outputs: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return non-padding token indices, sorted by target id, and their log-probabilities. Fill gradient buffers if given."""
        token_indices = np.flatnonzero(mask)
        token_indices = token_indices[
            np.argsort(targets.ravel()[token_indices], kind="stable")
        ]
        ids = targets.ravel()[token_indices]
        states = outputs.reshape(len(outputs), -1).take(token_indices, axis=1)
        log_probs = np.zeros(len(ids), states.dtype)
        d_states = np.zeros((len(states), len(ids) + 1), states.dtype)
        bounds = np.searchsorted(ids, self.class_starts)
        for class_id in np.flatnonzero(np.diff(bounds)):
            token_slice = slice(*bounds[class_id : class_id + 2])
            vocab_slice = slice(*self.class_starts[class_id : class_id + 2])
            word_index = ids[token_slice] - vocab_slice.start, np.arange(
                token_slice.stop - token_slice.start
            )
            for layer_name, rows, target_index in (
                ("classes", slice(None), class_id),
                ("words", vocab_slice, word_index),
            ):
                weights = getattr(layers, layer_name)[rows]
                logits = weights @ states[:, token_slice]
                logits -= logits.max(axis=0)
                log_probs[token_slice] += logits[target_index]
                sum_exp = np.exp(logits, out=logits).sum(axis=0)
                log_probs[token_slice] -= np.log(sum_exp)
                if grads:
                    logits /= sum_exp
                    logits[target_index] -= 1
                    getattr(grads, layer_name)[rows] += (
                        logits @ states[:, token_slice].T
                    )
                    d_states[:, token_slice] += weights.T @ logits
        if grads:
            inverse_indices = np.full(mask.size, len(ids))
            inverse_indices[token_indices] = np.arange(len(ids))
            d_states.take(
                inverse_indices.reshape(mask.shape), axis=1, out=d_outputs, mode="clip"
            )
        return token_indices, log_probs

    @property
    def _shapes(self) -> _Layers:
        size = self.size
        n_classes = len(self.class_starts) - 1
        vocab_size = int(self.class_starts[-1])
        return _Layers(
            (size, vocab_size),
            (3 * size, size + 1),
            (3 * size, size),
            (n_classes, size + 1),
            (vocab_size, size + 1),
        )

    def _layers(self, flat_params: np.ndarray) -> _Layers:
        parts = np.split(
            flat_params, sizes_to_offsets(list(map(math.prod, self._shapes)))[1:-1]
        )
        return _Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes, strict=True)
            )
        )


def _next_window(
    starts: np.ndarray, ends: np.ndarray, offset: int, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each lane's next token positions and a validity mask. Exhausted lanes are padded with their last position."""
    positions = starts + np.arange(offset, offset + n_steps)[:, None]
    return np.minimum(positions, ends - 1), positions < ends
