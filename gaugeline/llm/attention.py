"""A small causal self-attention language model in NumPy, with backpropagation and an optimiser.

The model has one block: single-head attention with a learned relative position bias, then a
feed-forward layer, each with a residual connection. The output is a hierarchical softmax over a
Huffman tree of the vocabulary, which is exactly normalised and costs a few small matrix products per
token instead of one vocabulary-sized product.

Batches are processed in tiles whose intermediate arrays fit in a core's cache. Tiling does not
affect the results: gradients are accumulated across tiles before each optimiser step.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np

from gaugeline.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges

PADDING = -1
BATCH_WINDOWS = 2048

_BRANCHES = 16
_LOGIT_LIMIT = 40.0
_TILE_WINDOWS = 256
_TILE_CHOICES = 3600

# Maps each parameter name to the rows a batch updates and the gradient for those rows.
Gradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    A window has `context` tokens. Only the last `stride` are scored; the rest overlap the previous window.
    """

    width: int = 16
    hidden: int = 16
    context: int = 16
    stride: int = 12
    learning_rate: float = 0.1


class _Activations(NamedTuple):
    inputs: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    mixed: np.ndarray
    inner: np.ndarray
    states: np.ndarray


class _BranchTile(NamedTuple):
    """A tile of branch decisions for the sorted targets, with one column of `odds` per decision.

    `nodes` lists each node with its target slice and column slice. `taken` holds the flat indices
    into `odds` of the branches that lead to the targets.
    """

    nodes: list[tuple[int, slice, slice]]
    odds: np.ndarray
    taken: np.ndarray


class AttentionModel:
    """A next-token prediction model. The last token id marks both the start and the end of a text."""

    def __init__(
        self,
        counts: np.ndarray,
        architecture: Architecture = Architecture(),
        seed: int = 0,
    ) -> None:
        """Initialise to the unigram distribution of `counts`, which has one count per token id."""
        self.shape = architecture
        self.boundary = len(counts) - 1
        self._leaves, self._bounds, log_priors = _build_huffman_tree(counts + 0.1)
        positions = np.arange(architecture.context)
        # Distance from each scored position back to each window position. Negative for future positions.
        self._distances = positions[-architecture.stride :, None] - positions
        rng = np.random.default_rng(seed)
        initial_weights = {
            "embedding": rng.normal(0, 0.3, (len(counts), architecture.width)),
            "distance": -np.log1p(np.arange(architecture.context)),
            "query": rng.normal(0, 0.1, (architecture.width, architecture.width)),
            "value": rng.normal(0, 0.1, (architecture.width, architecture.width)),
            "up": rng.normal(0, 0.2, (architecture.width, architecture.hidden)),
            "down": rng.normal(0, 0.1, (architecture.hidden, architecture.width)),
            "branch": np.zeros((len(log_priors), architecture.width, _BRANCHES)),
        }
        # The last feature of a hidden state is always 1, so its weights act as the branch biases.
        initial_weights["branch"][:, -1] = log_priors
        self.weights = {
            name: values.astype(np.float32) for name, values in initial_weights.items()
        }
        self._squares = {
            name: np.ones_like(values) for name, values in self.weights.items()
        }

    def windows(self, ids: RaggedArray) -> RaggedArray:
        """Split texts into windows of `context + 1` ids, so each token and end marker is scored exactly once."""
        context = self.shape.context
        stride = self.shape.stride
        prefix_length = context - stride + 1
        counts = ids.lengths // stride + 1
        offsets = lengths_to_offsets(prefix_length + counts * stride)
        stream = np.full(max(offsets[-1], context + 1), PADDING, np.int32)
        stream[concat_ranges(offsets[:-1], np.full(len(ids), prefix_length))] = (
            self.boundary
        )
        stream[concat_ranges(offsets[:-1] + prefix_length, ids.lengths)] = ids.values
        stream[offsets[:-1] + prefix_length + ids.lengths] = self.boundary
        starts = np.repeat(offsets[:-1], counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        return RaggedArray(
            np.lib.stride_tricks.sliding_window_view(stream, context + 1)[starts],
            lengths_to_offsets(counts),
        )

    def score(self, ids: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each text, including its end marker."""
        _raise_malloc_trim_threshold()
        windows = self.windows(ids)
        totals = [
            self.log_probabilities(batch).sum(axis=1)
            for batch in _iter_batches(windows.values, BATCH_WINDOWS)
        ]
        return np.add.reduceat(np.concatenate(totals), windows.offsets[:-1])

    def train(
        self,
        windows: np.ndarray,
        rng: np.random.Generator,
        batch_size: int = BATCH_WINDOWS,
    ) -> None:
        """Train for one epoch over the shuffled windows using AdaGrad."""
        _raise_malloc_trim_threshold()
        for batch in _iter_batches(rng.permutation(windows), batch_size):
            for name, (rows, gradient) in self.gradients(batch).items():
                self._squares[name][rows] = sum_squares = (
                    self._squares[name][rows] + gradient**2
                )
                self.weights[name][rows] -= (
                    self.shape.learning_rate * gradient / np.sqrt(sum_squares)
                )

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the log probability at each scored position of each window, or 0 for padding."""
        order, branch_offsets = self._sort_targets(windows)
        states = np.concatenate(
            [
                self._forward(tile).states
                for tile in _iter_batches(windows, _TILE_WINDOWS)
            ]
        )
        totals = np.zeros(len(order))
        for branch_tile in self._choices(states.take(order, axis=0), branch_offsets):
            log_probs = np.log(
                branch_tile.odds.take(branch_tile.taken)
                / _column_sums(branch_tile.odds)
            ).astype(totals.dtype)
            for _, target_slice, column_slice in branch_tile.nodes:
                totals[target_slice] += log_probs[column_slice]
        return totals.take(_invert_permutation(order)).reshape(len(windows), -1)

    def gradients(self, windows: np.ndarray) -> Gradients:
        """Compute the gradients of the negative log-likelihood (the negated sum of `log_probabilities`)."""
        tile_activations = [
            self._forward(tile) for tile in _iter_batches(windows, _TILE_WINDOWS)
        ]
        order, branch_offsets = self._sort_targets(windows)
        states = np.concatenate(
            [activations.states for activations in tile_activations]
        ).take(order, axis=0)
        d_states, d_branch = self._tree_gradients(states, branch_offsets)

        ids, rows = _unique_with_inverse(windows[:, :-1], self.boundary + 1)
        flat_indices = np.arange(len(ids) * self.shape.width).reshape(len(ids), -1)
        d_embedding = np.zeros(flat_indices.size)
        grad_sums = {
            name: np.zeros_like(self.weights[name])
            for name in ("distance", "query", "value", "up", "down")
        }
        positions = _iter_batches(
            _invert_permutation(order), _TILE_WINDOWS * self.shape.stride
        )
        for activations, tile_positions, tile_rows in zip(
            tile_activations, positions, _iter_batches(rows, _TILE_WINDOWS)
        ):
            d_inputs = self._backward(
                activations, d_states.take(tile_positions, axis=0), grad_sums
            )
            d_embedding += np.bincount(
                flat_indices.take(tile_rows, axis=0).ravel(),
                d_inputs.ravel(),
                flat_indices.size,
            )
        dense = {name: (slice(None), gradient) for name, gradient in grad_sums.items()}
        return dense | {
            "embedding": (
                ids,
                d_embedding.reshape(flat_indices.shape).astype(states.dtype),
            ),
            "branch": d_branch,
        }

    def _forward(self, windows: np.ndarray) -> _Activations:
        weights = self.weights
        width = self.shape.width
        stride = self.shape.stride
        inputs = weights["embedding"].take(windows[:, :-1], axis=0)
        keys = _transpose_contiguous(inputs)
        query_inputs = inputs[:, -stride:].reshape(-1, width)
        queries = (query_inputs @ weights["query"]).reshape(-1, stride, width)
        attention = _safe_exp_inplace(queries @ keys)
        attention *= np.exp(weights["distance"][self._distances]) * (
            self._distances >= 0
        )
        attention /= _row_sums(attention)
        attended = (attention @ inputs).reshape(-1, width)
        residual = attended @ weights["value"]
        residual += query_inputs
        hidden = residual @ weights["up"]
        np.maximum(hidden, np.zeros_like(hidden), out=hidden)
        states = hidden @ weights["down"]
        states += residual
        states[:, -1] = 1
        return _Activations(
            inputs,
            keys,
            query_inputs,
            queries,
            attention,
            attended,
            residual,
            hidden,
            states,
        )

    def _backward(
        self, seen: _Activations, d_states: np.ndarray, grad_sums: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Accumulate the block's weight gradients for one tile in `grad_sums` and return the input gradient."""
        weights = self.weights
        context = self.shape.context
        grad_sums["down"] += seen.inner.T @ d_states
        d_hidden = d_states @ _transpose_contiguous(weights["down"])
        d_hidden *= seen.inner > 0
        grad_sums["up"] += seen.mixed.T @ d_hidden
        d_residual = d_hidden @ _transpose_contiguous(weights["up"])
        d_residual += d_states
        grad_sums["value"] += seen.gathered.T @ d_residual
        d_attended = (d_residual @ _transpose_contiguous(weights["value"])).reshape(
            seen.queries.shape
        )

        d_logits = d_attended @ seen.keys
        d_logits -= _row_sums(d_logits * seen.attention)
        d_logits *= seen.attention
        grad_sums["distance"] += np.bincount(
            self._distances.clip(0).ravel(), d_logits.sum(axis=0).ravel(), context
        )
        d_queries = (d_logits @ seen.inputs).reshape(d_residual.shape)
        grad_sums["query"] += seen.current.T @ d_queries
        d_residual += d_queries @ _transpose_contiguous(weights["query"])

        d_inputs = seen.attention.transpose(0, 2, 1) @ d_attended
        d_inputs += d_logits.transpose(0, 2, 1) @ seen.queries
        d_inputs[:, -self.shape.stride :] += d_residual.reshape(seen.queries.shape)
        return d_inputs

    def _sort_targets(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the targets by leaf, and each node's branch offsets into the sorted targets."""
        leaves = self._leaves.take(windows[:, -self.shape.stride :]).ravel()
        branch_offsets = lengths_to_offsets(
            np.bincount(leaves, minlength=len(self._leaves))
        ).take(self._bounds)
        return np.argsort(leaves, kind="stable"), branch_offsets

    def _choices(
        self, states: np.ndarray, branch_offsets: np.ndarray
    ) -> Iterator[_BranchTile]:
        """Yield the branch decisions on the sorted targets' paths, grouped by node. Large nodes span several tiles."""
        active_nodes = np.flatnonzero(branch_offsets[:, -1] > branch_offsets[:, 0])
        branch_offsets = branch_offsets[active_nodes]
        branch_weights = self.weights["branch"].transpose(0, 2, 1)
        branches = np.repeat(
            np.tile(np.arange(_BRANCHES), len(active_nodes)),
            np.diff(branch_offsets).ravel(),
        )
        column_offsets = lengths_to_offsets(
            branch_offsets[:, -1] - branch_offsets[:, 0]
        )
        starts = np.union1d(
            column_offsets[:-1], np.arange(0, len(branches), _TILE_CHOICES)
        )
        node_idx = np.searchsorted(column_offsets, starts, "right") - 1
        row_starts = branch_offsets[node_idx, 0] + starts - column_offsets[node_idx]
        sizes = np.diff(starts, append=len(branches))
        runs = np.column_stack(
            [
                *np.divmod(starts, _TILE_CHOICES),
                active_nodes[node_idx],
                row_starts,
                sizes,
            ]
        ).tolist()

        for tile_idx, tile_runs in groupby(runs, lambda run: run[0]):
            nodes = [
                (node, slice(row, row + size), slice(col, col + size))
                for _, col, node, row, size in tile_runs
            ]
            labels = branches[tile_idx * _TILE_CHOICES : (tile_idx + 1) * _TILE_CHOICES]
            logits = np.empty((_BRANCHES, len(labels)), states.dtype)
            for node, target_slice, column_slice in nodes:
                np.matmul(
                    branch_weights[node],
                    states[target_slice].T,
                    out=logits[:, column_slice],
                )
            yield _BranchTile(
                nodes,
                _safe_exp_inplace(logits),
                labels * len(labels) + np.arange(len(labels)),
            )

    def _tree_gradients(
        self, states: np.ndarray, branch_offsets: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the gradient of the sorted states, and the active nodes with their weight gradients."""
        d_states, d_branch = np.zeros_like(states), {}
        branch_weights = self.weights["branch"].transpose(0, 2, 1)
        for nodes, d_logits, label_indices in self._choices(states, branch_offsets):
            d_logits *= 1 / _column_sums(d_logits)
            d_logits.ravel()[label_indices] -= 1
            for node, target_slice, column_slice in nodes:
                d_node_logits = d_logits[:, column_slice].T
                gradient = states[target_slice].T @ d_node_logits
                d_branch[node] = (
                    d_branch[node] + gradient if node in d_branch else gradient
                )
                d_states[target_slice] += d_node_logits @ branch_weights[node]
        d_states[:, -1] = 0
        return d_states, (np.array(list(d_branch)), np.array(list(d_branch.values())))


def _raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold to avoid page faults from reacquiring working memory for each batch.

    glibc retains free memory up to twice the size of the largest freed block under 32 MiB. This
    allocation is never accessed, so it costs nothing, and it has no effect on other allocators.
    """
    np.empty(30 << 20, np.uint8)


def _iter_batches(array: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (array[start : start + size] for start in range(0, len(array), size))


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Swap the last two axes in memory. Small matrix products are several times slower with a transposed view."""
    return np.ascontiguousarray(matrices.swapaxes(-1, -2))


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Return row sums broadcast to the input shape. For short rows, multiplying by ones is much faster than `sum`."""
    length = matrix.shape[-1]
    return (
        matrix.reshape(-1, length) @ np.ones((length, length), matrix.dtype)
    ).reshape(matrix.shape)


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _safe_exp_inplace(logits: np.ndarray) -> np.ndarray:
    """Exponentiate in place, clipping extreme logits. Checking the range is much cheaper than always clipping."""
    if max(logits.max(), -logits.min()) > _LOGIT_LIMIT:
        logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)
    return np.exp(logits, out=logits)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _unique_with_inverse(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `ids` and the index of each input id among them. All ids must be less than `size`."""
    ids = ids.astype(np.intp)
    present = np.zeros(size, bool)
    id_to_index = np.empty(size, np.intp)
    present[ids] = True
    unique_ids = np.flatnonzero(present)
    id_to_index[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, id_to_index.take(ids)


def _build_huffman_tree(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each id's leaf index, and the leaf ranges and log probabilities of each node's branches.

    Leaves are numbered from left to right, and `PADDING` maps to an index past the last leaf. Only the
    deepest node can have unused branches; these have no leaves and get a negligible probability.
    """
    heap = [
        (weight, token_id, [token_id])
        for token_id, weight in enumerate(weights.tolist())
    ]
    heapq.heapify(heap)
    first_ids, sizes, log_probs = [], [], []
    n_unused = (1 - len(heap)) % (_BRANCHES - 1)
    while len(heap) > 1:
        child_weights, _, branches = zip(
            *(heapq.heappop(heap) for _ in range(_BRANCHES - n_unused))
        )
        heapq.heappush(
            heap,
            (
                sum(child_weights),
                len(weights) + len(sizes),
                list(chain.from_iterable(branches)),
            ),
        )
        first_ids.append(branches[0][0])
        sizes.append([0, *map(len, branches), *[0] * n_unused])
        log_probs.append(
            [
                *np.log(np.divide(child_weights, sum(child_weights))),
                *[-_LOGIT_LIMIT / 2] * n_unused,
            ]
        )
        n_unused = 0
    leaves = np.append(np.argsort(heap[0][2]), len(weights))
    bounds = leaves[first_ids, None] + np.cumsum(sizes, axis=1)
    return leaves.astype(np.min_scalar_type(len(weights))), bounds, np.array(log_probs)
