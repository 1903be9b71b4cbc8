"""Select rare n-grams (pieces) from each item to minimise false positives in a pigeonhole filter.

Any pieces are valid as long as there are enough and they do not overlap. N-gram frequencies are estimated
from the items themselves, and dynamic programming selects the rarest set (Ahmadi et al., 2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from shopstrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)

MAX_PIECE_WORDS = 8

# The search is O(words * pieces), so items with more pieces than this are split into equal sections.
_PIECES_PER_SECTION = 16
_WORDS_PER_BATCH = 1 << 17


def hash_windows(
    words: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size with the rolling hashes of all word windows of that size."""
    hashes = words
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, hashes
        hashes = hashes[:-1] * GOLDEN_GAMMA + words[size:]


def choose_pieces(
    words: np.ndarray, item_lengths: np.ndarray, piece_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and sizes of ``piece_counts[i]`` pieces per item. ``words`` holds the concatenated items."""
    section_counts = -(-piece_counts // _PIECES_PER_SECTION)
    item_ids = sizes_to_segment_ids(section_counts)
    section_indices = concat_ranges(np.zeros_like(section_counts), section_counts)
    start_pieces, stop_pieces = (
        bound * piece_counts[item_ids] // section_counts[item_ids]
        for bound in (section_indices, section_indices + 1)
    )
    starts, stops = (
        sizes_to_offsets(item_lengths)[item_ids]
        + bound * item_lengths[item_ids] // piece_counts[item_ids]
        for bound in (start_pieces, stop_pieces)
    )

    costs = _estimate_hits(words)
    selected = [np.empty((2, 0), np.int64)]
    shapes = np.column_stack([stops - starts, stop_pieces - start_pieces])
    for length, num_pieces in np.unique(shapes, axis=0):
        group_starts = starts[(shapes == (length, num_pieces)).all(axis=1)]
        for batch_starts in np.array_split(
            group_starts, -(-len(group_starts) * length // _WORDS_PER_BATCH)
        ):
            batch_costs = costs[:, batch_starts[:, None] + np.arange(length)]
            selected += (
                [batch_starts + offsets, sizes]
                for offsets, sizes in _cheapest(batch_costs, num_pieces)
            )
    return tuple(np.hstack(selected))


def _estimate_hits(words: np.ndarray) -> np.ndarray:
    """Estimate each n-gram's frequency, by size and position, in unseen text of similar content and length.

    The estimate is the number of other occurrences among the items, plus the expected chance occurrences
    from extending the n-gram's suffix with its first word or its prefix with its last.
    """
    costs = np.full((MAX_PIECE_WORDS, len(words)), np.inf, np.float32)
    for size, hashes in hash_windows(words, range(1, MAX_PIECE_WORDS + 1)):
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        if size == 1:
            chance_hits = counts[inverse]
            word_probs = counts[inverse] / len(words)
        else:
            prev_costs = costs[size - 2, : len(hashes) + 1]
            chance_hits = np.maximum(
                prev_costs[:-1] * word_probs[size - 1 :],
                word_probs[: len(hashes)] * prev_costs[1:],
            )
        costs[size - 1, : len(hashes)] = counts[inverse] - 1 + chance_hits
    return costs


def _cheapest(
    costs: np.ndarray, num_pieces: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each section's minimum-cost pieces as (starts, sizes), last first. ``costs`` has axes (size, section, start)."""
    _, num_sections, length = costs.shape
    prefix_costs = np.zeros((num_sections, length + 1))
    backtrack_steps = []
    for _ in range(num_pieces):
        end_costs = np.full((MAX_PIECE_WORDS, num_sections, length + 1), np.inf)
        for size in range(1, min(MAX_PIECE_WORDS, length) + 1):
            end_costs[size - 1, :, size:] = (
                prefix_costs[:, :-size] + costs[size - 1, :, : length - size + 1]
            )
        backtrack_steps.append(
            (end_costs.min(axis=0), end_costs.argmin(axis=0).astype(np.int8) + 1)
        )
        prefix_costs = np.minimum.accumulate(backtrack_steps[-1][0], axis=1)

    starts = np.full(num_sections, length)
    for total_costs, sizes in reversed(backtrack_steps):
        ends = np.where(
            np.arange(length + 1) <= starts[:, None], total_costs, np.inf
        ).argmin(axis=1)
        starts = ends - sizes[np.arange(num_sections), ends]
        yield starts, ends - starts
