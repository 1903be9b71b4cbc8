"""A hashed maximum-entropy language model with a hierarchical, class-factored softmax (Goodman, 2001).

Tokens are 64-bit hashes, bucketed into *slots* by their leading bits. Slots are merged into a tree of
classes, least frequent first, as in Huffman coding. A slot's probability is the product of the decisions
on its path, so a prediction costs a few small softmaxes, and frequent tokens have the shortest paths.

A feature is a pattern of context tokens. Each (feature, softmax) pair is hashed to one row of weights
(Mikolov et al., 2011). The unigram feature is fixed at the log-frequencies, so zero weights give the
unigram model. Array sizes are independent of the corpus.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from shopstrata.llm.arrays import GOLDEN_GAMMA, combine_hashes, sizes_to_offsets

# Lookback distances for each feature: bigram, trigram and skip-bigram.
FEATURES = ((1,), (1, 2), (2,))

_CONTEXT_LENGTH = max(map(max, FEATURES))
_BOS_TOKEN = np.uint64(1 << 63)
_TOKENS_PER_STEP = 4096
_CACHE_LINE = 64
# Clipping logits to this range keeps their exponentials and the probabilities within float32 range.
_MAX_LOGIT = 40


def tokens_to_slots(tokens: np.ndarray, slot_bits: int) -> np.ndarray:
    return (tokens.view(np.uint64) >> (64 - slot_bits)).view(np.int64)


class MaxEnt(NamedTuple):
    #: Flat index into ``priors`` for each slot, then each class. Encodes the parent softmax and the outcome.
    cells: np.ndarray
    #: Prior log-probabilities of each softmax's outcomes. The last softmax is the root.
    priors: np.ndarray
    #: Weight matrix, with its rows split evenly between the features.
    weights: np.ndarray

    @classmethod
    def from_frequencies(
        cls, frequencies: np.ndarray, width: int, bits: int
    ) -> "MaxEnt":
        """Build a unigram model from slot counts, with ``width``-way softmaxes and ``2**bits`` rows per feature."""
        num_slots = len(frequencies)
        num_softmaxes = -(-(num_slots - 1) // (width - 1))
        cells = np.zeros(num_slots + num_softmaxes, np.int32)
        priors = np.full((num_softmaxes, width), -np.inf, np.float32)
        # Pad the first class with dummy outcomes. They are written to the root's entry in cells, which is unused.
        num_dummies = num_softmaxes * (width - 1) + 1 - num_slots
        nodes = np.arange(-num_dummies, num_slots).clip(min=-1)
        counts = np.append(np.zeros(num_dummies), frequencies)
        num_built = 0
        while num_built < num_softmaxes:
            order = np.argsort(counts, kind="stable")
            nodes, counts = nodes[order], counts[order]
            # No node merged here outweighs the smallest new class, so one iteration can build several classes.
            num_new = max(
                1, np.searchsorted(counts, counts[:width].sum(), "right") // width
            )
            child_counts = counts[: num_new * width].reshape(num_new, width)
            totals = child_counts.sum(axis=1)
            np.log(
                child_counts / np.maximum(totals, 1)[:, None],
                out=priors[num_built : num_built + num_new],
                where=child_counts > 0,
            )
            cells[nodes[: child_counts.size]] = (
                np.arange(child_counts.size) + num_built * width
            )
            nodes = np.append(
                nodes[child_counts.size :], np.arange(num_new) + num_slots + num_built
            )
            counts = np.append(counts[child_counts.size :], totals)
            num_built = num_built + num_new
        return cls(cells, priors, np.zeros((len(FEATURES) << bits, width), np.float32))

    @property
    def slot_bits(self) -> int:
        return (len(self.cells) - len(self.priors)).bit_length() - 1

    def copy(self) -> "MaxEnt":
        """Return a model with its own copy of the weights, cache-line aligned to reduce cache misses."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            np.float32,
            buffer,
            offset=-buffer.ctypes.data % _CACHE_LINE,
        )
        weights[:] = self.weights
        return self._replace(weights=weights)

    def log_gains(self, tokens: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
        """Return the natural log of the ratio of each token's probability in context to its unigram probability."""
        gains = np.zeros(len(tokens))
        context_lengths = _count_preceding_tokens(text_lengths)
        for start in range(0, len(tokens), _TOKENS_PER_STEP):
            positions = np.arange(start, min(start + _TOKENS_PER_STEP, len(tokens)))
            batch_indices, cells, rows = self._choices(
                tokens, context_lengths, positions
            )
            exp_logits, totals, targets = self._odds(cells, map(self._fetch, rows))
            priors = np.maximum(self.priors.take(cells), -_MAX_LOGIT)
            gains[positions] = np.bincount(
                batch_indices, np.log(exp_logits.take(targets) / totals) - priors
            )
        return gains

    def learn(
        self,
        tokens: np.ndarray,
        text_lengths: np.ndarray,
        squared_grad_sums: np.ndarray,
        rate: float,
    ) -> None:
        """Run one epoch of gradient descent in place, using mini-batches strided across the texts.

        ``squared_grad_sums`` accumulates each row's squared gradients. Updates are divided by it, as in Newton's method.
        """
        context_lengths = _count_preceding_tokens(text_lengths)
        num_steps = -(-len(tokens) // _TOKENS_PER_STEP)
        for step in range(num_steps):
            _, cells, rows = self._choices(
                tokens, context_lengths, np.arange(step, len(tokens), num_steps)
            )
            batch_weights = list(map(self._fetch, rows))
            grads, totals, targets = self._odds(cells, batch_weights)
            grads = _scale_rows(grads, 1 / totals)
            grads.ravel()[targets] -= 1
            squared_norms = np.einsum("ij,ij->i", grads, grads)
            for feature_rows, row_weights in zip(rows, batch_weights):
                np.add.at(squared_grad_sums, feature_rows, squared_norms)
                _scatter_add_rows(
                    self.weights,
                    feature_rows,
                    row_weights,
                    _scale_rows(grads, -rate / squared_grad_sums.take(feature_rows)),
                )

    def _choices(
        self, tokens: np.ndarray, context_lengths: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the batch index, cell and weight row indices of each decision for the tokens at ``positions``."""
        tokens = tokens.view(np.uint64)
        rows_per_feature = len(self.weights) // len(FEATURES)
        batch_indices, cells = self._paths(
            tokens_to_slots(tokens.take(positions), self.slot_bits)
        )
        hashes = (
            _hash_contexts(tokens, context_lengths, positions) * GOLDEN_GAMMA
        ).take(batch_indices, axis=1)
        hashes += (cells // self.priors.shape[1]).view(np.uint64) * GOLDEN_GAMMA
        hashes >>= 65 - rows_per_feature.bit_length()
        hashes += np.arange(len(FEATURES), dtype=np.uint64)[:, None] * rows_per_feature
        return batch_indices, cells, hashes.view(np.int64)

    def _paths(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Walk from each slot to the root, returning each decision's index into ``slots`` and its cell."""
        batch_indices = [np.arange(len(slots))]
        cells = [self.cells.take(slots)]
        class_cells = self.cells[-len(self.priors) :]
        while len(batch_indices[-1]):
            classes = cells[-1] // self.priors.shape[1]
            (non_root,) = (classes < len(self.priors) - 1).nonzero()
            batch_indices.append(batch_indices[-1].take(non_root))
            cells.append(class_cells.take(classes.take(non_root)))
        return np.concatenate(batch_indices), np.concatenate(cells, dtype=np.int64)

    def _fetch(self, rows: np.ndarray) -> np.ndarray:
        return self.weights.take(rows, axis=0, mode="wrap")

    def _odds(
        self, cells: np.ndarray, weights: Iterable[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each decision's exponentiated logits, their sum and the flat index of the target outcome."""
        width = self.priors.shape[1]
        logits = self.priors.take(softmax_ids := cells // width, axis=0)
        for feature_weights in weights:
            logits += feature_weights
        exp_logits = np.exp(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        return (
            exp_logits,
            np.einsum("ij->i", exp_logits),
            cells + (np.arange(len(cells)) - softmax_ids) * width,
        )


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor. For rows this short, repeating the factors is faster than broadcasting."""
    products = factors.repeat(rows.shape[1]).reshape(rows.shape)
    products *= rows
    return products


def _scatter_add_rows(
    weights: np.ndarray, rows: np.ndarray, row_weights: np.ndarray, updates: np.ndarray
) -> None:
    """Add each update to its row. ``row_weights`` holds ``weights[rows]`` to avoid a gather, and is overwritten.

    The last update to each row is vectorised; only the other updates to that row need a slow scatter-add.
    """
    positions = np.arange(len(rows), dtype=np.int32)
    last_position_by_row = np.empty(len(weights), np.int32)
    last_position_by_row[rows] = positions
    last_positions = last_position_by_row.take(rows)
    width = weights.shape[1]
    duplicates = np.flatnonzero(last_positions != positions)

    row_weights += updates
    flat_indices = np.add.outer(
        np.arange(width), last_positions.take(duplicates) * width
    )
    np.add.at(
        row_weights.ravel(),
        flat_indices.ravel(),
        updates.take(duplicates, axis=0).T.ravel(),
    )
    row_dtype = f"V{weights.strides[0]}"
    weights.view(row_dtype).put(rows, row_weights.view(row_dtype))


def _count_preceding_tokens(text_lengths: np.ndarray) -> np.ndarray:
    """Count the tokens preceding each token in its text, capped at ``_CONTEXT_LENGTH``."""
    offsets = sizes_to_offsets(text_lengths)
    context_lengths = np.full(text_lengths.sum(), _CONTEXT_LENGTH, np.int8)
    for position in range(_CONTEXT_LENGTH):
        context_lengths[offsets[:-1][text_lengths > position] + position] = position
    return context_lengths


def _hash_contexts(
    tokens: np.ndarray, context_lengths: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Hash each feature's context tokens at the given positions."""
    distances = range(1, _CONTEXT_LENGTH + 1)
    lagged_tokens = {
        d: np.where(
            context_lengths[positions] >= d,
            tokens.take(positions - d, mode="clip"),
            _BOS_TOKEN,
        )
        for d in distances
    }
    contexts = np.empty((len(FEATURES), len(positions)), np.uint64)
    for feature_index, feature in enumerate(FEATURES):
        contexts[feature_index] = feature_index + 1
        for distance in feature:
            contexts[feature_index] = combine_hashes(
                contexts[feature_index], lagged_tokens[distance]
            )
    return contexts
