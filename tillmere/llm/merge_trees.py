"""Byte-pair encoding (BPE) merges using segment trees, vectorized over many pieces of text.

Each piece has a tree whose leaves store the rank and position of its adjacent pairs, and whose internal nodes store
the minimum of their children. The root is therefore the leftmost lowest-ranked pair. A merge updates three leaves and
their paths to the root, so a piece of n symbols takes O(n log n). Trees of equal height are processed as one batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from tillmere.llm.words import lengths_to_offsets

POSITION_BITS = 32
NO_PAIR = np.iinfo(np.int64).max
NO_SYMBOL = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: the sorted pair keys, their ranks, and the merged symbol for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Mapping[tuple[int, int], tuple[int, int]]) -> "MergeTable":
        """Build the table from a mapping of symbol pairs to their rank and merged symbol."""
        rows = np.array(
            [(left << 32 | right, *merge) for (left, right), merge in merges.items()],
            np.int64,
        )
        pairs, ranks, symbols = rows.reshape(-1, 3).T
        results = np.zeros(ranks.max(initial=0) + 1, np.int64)
        results[ranks] = symbols
        sort_order = np.argsort(pairs)
        return cls(
            np.append(pairs[sort_order], NO_PAIR),
            np.append(ranks[sort_order], 0),
            results,
        )

    def leaves(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each pair's leaf value: its packed rank and position, or ``NO_PAIR`` if it cannot be merged."""
        keys = left << 32 | right
        indices = self.pairs.searchsorted(keys)
        return np.where(
            self.pairs[indices] == keys,
            self.ranks[indices] << POSITION_BITS | positions,
            NO_PAIR,
        )


class SegmentTrees:
    """One min segment tree per row of ``leaves``, whose width is a power of two. Node n has children 2n and 2n + 1."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        self._levels = np.arange(self._width.bit_length())[:, None]
        nodes = np.hstack([np.empty_like(leaves), leaves])
        for level_start in self._width >> self._levels[1:, 0]:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def roots(self, tree_ids: np.ndarray) -> np.ndarray:
        """Return the minimum leaf value of each given tree."""
        return self._nodes[tree_ids * (2 * self._width) + 1]

    def update(
        self, tree_ids: np.ndarray, leaf_indices: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf per tree. Ancestors take the running minimum of the value and the siblings along the path."""
        path = tree_ids * (2 * self._width) + (
            (self._width + leaf_indices) >> self._levels
        )
        candidates = np.empty_like(path)
        candidates[0], candidates[1:] = values, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(candidates)


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all merges within each piece delimited by ``offsets`` and return the new symbols and offsets."""
    # Each piece is a doubly linked list of symbols whose ends point to a shared sentinel position.
    sentinel = len(symbols)
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    symbols = np.append(symbols.astype(np.int64), NO_SYMBOL)
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[offsets - 1] = prev_pos[offsets] = sentinel

    def compute_leaves(positions: np.ndarray) -> np.ndarray:
        return table.leaves(symbols[positions], symbols[next_pos[positions]], positions)

    heights = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
    for height in np.unique(heights[heights > 0]):
        piece_starts = starts[heights == height]
        leaf_indices = np.arange(1 << height)
        has_pair = leaf_indices < lengths[heights == height, None] - 1
        leaves = np.full(has_pair.shape, NO_PAIR)
        leaves[has_pair] = compute_leaves(
            (piece_starts[:, None] + leaf_indices)[has_pair]
        )
        trees = SegmentTrees(leaves)
        active = np.arange(len(piece_starts))

        while len(active := active[trees.roots(active) != NO_PAIR]):
            rank, left = np.divmod(trees.roots(active), 1 << POSITION_BITS)
            right = next_pos[left]
            start = piece_starts[active]
            symbols[left], symbols[right] = table.results[rank], NO_SYMBOL
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            trees.update(active, right - start, NO_PAIR)
            trees.update(active, left - start, compute_leaves(left))
            has_prev = left > start
            predecessors = prev_pos[left[has_prev]]
            trees.update(
                active[has_prev],
                predecessors - start[has_prev],
                compute_leaves(predecessors),
            )

    keep_mask = symbols != NO_SYMBOL
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
