"""Per-task NumPy computations for the neural ensemble: forward pass, backpropagation and AdamW.

Every parameter array has the ensemble members along its first axis, so they are updated together.
The first layer is an embedding lookup for category codes, so a vocabulary may have any size.
Activations have shape (rows, members, units), which gives NumPy long contiguous runs to vectorise.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

# Logits overflow only on extreme inputs. Clip them to this bound so they can still be summed.
_MAX_LOGIT = 1e300

# Scoring always multiplies blocks of this many rows. BLAS picks its summation order by shape,
# so a fixed shape keeps a row's score independent of the other rows in its batch.
_SCORING_BLOCK_SIZE = 256

# AdamW (Loshchilov and Hutter, 2019): moment decay rates and the numerical stability term.
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8

# The moments of a dead ReLU unit decay into subnormal numbers, on which processors are very slow.
# Moments below this threshold, far too small to affect a weight, are flushed to zero.
_MIN_MOMENT = 1e-33

_zeros = lru_cache(maxsize=16)(np.zeros)


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def _batched_matmul(inputs: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """Multiply the inputs by each member's matrix, returning shape (rows, members, units)."""
    n_members, _, n_units = matrices.shape
    outputs = np.empty((inputs.shape[-2], n_members, n_units), matrices.dtype)
    np.matmul(inputs, matrices, out=_to_member_major(outputs))
    return outputs


def _to_member_major(array: np.ndarray) -> np.ndarray:
    return array.swapaxes(0, 1)


@dataclass(frozen=True)
class Network:
    """Architecture of an ensemble of ReLU MLPs over numeric and categorical features."""

    n_numeric: int
    cardinalities: list[int]
    hidden: list[int]
    n_members: int

    def _shapes(self) -> list[tuple[int, int, int]]:
        widths = [self.n_numeric + sum(self.cardinalities), *self.hidden, 1]
        return [
            (self.n_members, n_in + 1, n_out) for n_in, n_out in zip(widths, widths[1:])
        ]

    @cached_property
    def _places(self) -> list[tuple[slice, tuple[int, int, int]]]:
        shapes = self._shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [(slice(*pair), shape) for pair, shape in zip(bounds, shapes)]

    def _layers(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return per-layer views of a flat parameter vector. A layer's last row is its bias."""
        return [
            flat_params[layer_slice].reshape(shape)
            for layer_slice, shape in self._places
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random initial weights, drawn independently for each member."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, shape) / math.sqrt(shape[1]) for shape in self._shapes()
        ]
        return np.concatenate([layer.ravel() for layer in layers])

    @cached_property
    def _first_code_rows(self) -> np.ndarray:
        return np.cumsum([self.n_numeric, *self.cardinalities])[:-1]

    def _code_rows(self, codes: np.ndarray) -> np.ndarray:
        return codes + self._first_code_rows

    def _forward(
        self,
        layers: list[np.ndarray],
        embeddings: np.ndarray,
        numeric: np.ndarray,
        ids: np.ndarray,
    ) -> list[np.ndarray]:
        """Return each layer's activations, with ReLU applied to all but the output layer.

        ``ids`` selects the category ``embeddings`` to add to the first layer for each row.
        """
        first_layer, *later_layers = layers
        x = _batched_matmul(numeric, first_layer[:, : self.n_numeric])
        x += first_layer[:, -1].copy()
        for column in ids.T:
            x += embeddings.take(column, axis=0)
        activations = []
        for layer in later_layers:
            # NumPy vectorises the maximum of two arrays, but not that of an array and a scalar.
            activations.append(np.maximum(x, _zeros(x.shape, x.dtype), out=x))
            x = _batched_matmul(_to_member_major(x), layer[:, :-1])
            x += layer[:, -1].copy()
        return [*activations, x]

    def member_logits(
        self, weights: np.ndarray, numeric: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return each member's logit for each input row, with shape (rows, members)."""
        layers = self._layers(weights)
        n_rows = len(numeric)
        embeddings = layers[0].swapaxes(0, 1).copy()
        padding = ((0, -n_rows % _SCORING_BLOCK_SIZE), (0, 0))
        ids = np.pad(self._code_rows(codes), padding)
        logits = np.empty((len(ids), self.n_members))
        with np.errstate(over="ignore", invalid="ignore"):
            numeric = np.pad(numeric.astype(weights.dtype, order="C"), padding)
            for start in range(0, n_rows, _SCORING_BLOCK_SIZE):
                block = slice(start, start + _SCORING_BLOCK_SIZE)
                outputs = self._forward(layers, embeddings, numeric[block], ids[block])[
                    -1
                ]
                logits[block] = outputs[:, :, 0]
        return np.clip(np.nan_to_num(logits[:n_rows]), -_MAX_LOGIT, _MAX_LOGIT)

    def loss_and_gradient(
        self,
        weights: np.ndarray,
        numeric: np.ndarray,
        codes: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the batch's mean cross-entropy of the mean member logit, and its gradient."""
        layers = self._layers(weights)
        numeric = numeric.astype(weights.dtype, copy=False)

        # Only the embeddings of categories present in the batch have a gradient.
        ids = self._code_rows(codes)
        is_used = np.bincount(ids.ravel()) > 0
        used_ids = is_used.nonzero()[0]
        local_ids = (is_used.cumsum() - 1).take(ids)
        embeddings = layers[0].take(used_ids, axis=1).swapaxes(0, 1).copy()

        activations = self._forward(layers, embeddings, numeric, local_ids)
        logit = sum(activations.pop()[:, :, 0].T) / self.n_members
        softplus = np.logaddexp(0, logit)
        logit_grad = (np.exp(logit - softplus) - labels) / (
            len(labels) * self.n_members
        )
        logit_grad = logit_grad.astype(weights.dtype, copy=False)

        gradient = np.zeros_like(weights)
        first_grad, *later_grads = self._layers(gradient)
        delta = (
            logit_grad[np.newaxis, :, np.newaxis]
            .repeat(self.n_members, axis=0)
            .swapaxes(0, 1)
        )
        for layer, layer_grad in zip(reversed(layers), reversed(later_grads)):
            layer_input = activations.pop()
            layer_grad[:, :-1] = _to_member_major(layer_input).mT @ _to_member_major(
                delta
            )
            layer_grad[:, -1] = delta.sum(axis=0)
            if layer is layers[-1]:
                # This is an outer product, which is far slower with matmul than with einsum.
                input_grad = np.einsum("r,u->ru", logit_grad, layer[:, :-1].ravel())
                delta = input_grad.reshape(layer_input.shape)
            else:
                delta = _batched_matmul(_to_member_major(delta), layer[:, :-1].mT)
            delta *= layer_input > 0

        one_hot = np.zeros((len(labels), len(used_ids)), weights.dtype)
        one_hot.put(local_ids.T + len(used_ids) * np.arange(len(labels)), 1)
        first_grad[:, used_ids] = one_hot.T @ _to_member_major(delta)
        first_grad[:, : self.n_numeric] = numeric.T @ _to_member_major(delta)
        first_grad[:, -1] = delta.sum(axis=0)
        return (
            float((softplus - labels * logit).sum(dtype=np.float64)) / len(labels),
            gradient,
        )


def adamw_step(
    state: np.ndarray,
    gradient: np.ndarray,
    step: float,
    learning_rate: float,
    weight_decay: float,
) -> None:
    """Apply one AdamW step in place. The rows of ``state`` are the weights and both moments."""
    weights, m, v = state
    m += (1 - _BETA1) * (gradient - m)
    v += (1 - _BETA2) * (gradient * gradient - v)
    np.putmask(state[1:], np.abs(state[1:]) < _MIN_MOMENT, 0)
    direction = m / (1 - _BETA1**step) / (np.sqrt(v / (1 - _BETA2**step)) + _EPSILON)
    weights -= learning_rate * (direction + weight_decay * weights)
