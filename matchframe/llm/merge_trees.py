"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i of a piece's tree holds `rank * width + i` for the pair that starts at its i-th byte, and each
internal node holds the minimum of its children. The root is therefore the leftmost lowest-rank pair.
A merge updates three leaves: those of the merged token, its left neighbour and the removed token.
Each update propagates to the root in log(width) steps. Merging stops when no mergeable pair remains.
"""

from itertools import pairwise

import numpy as np
import pandas as pd

EMPTY = -1


class MergeRules:
    """A vocabulary's merge rules, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0].astype(np.int64) << 32 | rules[:, 1])
        self.results = rules[:, 2].astype(np.int32)
        self.no_rank = len(rules)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self._pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return np.where(indices < 0, self.no_rank, indices)

    def rank(self, left: int, right: int) -> int:
        pair = left << 32 | right
        return self._pairs.get_loc(pair) if pair in self._pairs else self.no_rank


def merge_many(pieces: np.ndarray, merges: MergeRules) -> np.ndarray:
    """Apply merges to all rows of a token id matrix at once, replacing removed tokens with EMPTY.

    Each row has its own tree. The width must be a power of two, and every row must end in at least
    one EMPTY.
    """
    n_pieces, width = pieces.shape
    tokens = pieces.flatten()
    levels = _build_tree_levels(tokens, width, merges)
    prev_pos = np.arange(-1, len(tokens) - 1)
    next_pos = np.arange(1, len(tokens) + 1)
    active_rows = np.arange(n_pieces)
    while len(
        active_rows := active_rows[levels[-1][active_rows] < merges.no_rank * width]
    ):
        ranks, offsets = np.divmod(levels[-1][active_rows], width)
        left_pos = active_rows * width + offsets
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = merges.results[ranks], EMPTY
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos

        pair_starts = np.concatenate([left_pos, prev_pos[left_pos[offsets > 0]]])
        ranks = merges.ranks(tokens[pair_starts], tokens[next_pos[pair_starts]])
        levels[0][pair_starts] = ranks * width + (pair_starts & width - 1)
        levels[0][right_pos] = merges.no_rank * width
        nodes = np.concatenate([pair_starts, right_pos])
        for child_level, parent_level in pairwise(levels):
            minima = np.minimum(child_level[nodes], child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = minima
    return tokens.reshape(n_pieces, width)


def merge_one(piece: np.ndarray, merges: MergeRules) -> np.ndarray:
    """Apply merges to a single long row, avoiding the vectorisation overhead of `merge_many`."""
    width = len(piece)
    levels = [level.tolist() for level in _build_tree_levels(piece, width, merges)]
    tokens = piece.tolist()
    prev_pos = list(range(-1, width - 1))
    next_pos = list(range(1, width + 1))

    def update_leaf(node: int) -> None:
        levels[0][node] = (
            merges.rank(tokens[node], tokens[next_pos[node]]) * width + node
        )
        for child_level, parent_level in pairwise(levels):
            minimum = min(child_level[node], child_level[node ^ 1])
            node >>= 1
            if parent_level[node] == minimum:
                break
            parent_level[node] = minimum

    while levels[-1][0] < merges.no_rank * width:
        rank, left_pos = divmod(levels[-1][0], width)
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = int(merges.results[rank]), EMPTY
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        for node in (right_pos, left_pos, max(prev_pos[left_pos], 0)):
            update_leaf(node)
    return np.array(tokens, piece.dtype)


def _build_tree_levels(
    tokens: np.ndarray, width: int, merges: MergeRules
) -> list[np.ndarray]:
    """Build all segment trees as one array per level, leaves first; node i's parent is i // 2."""
    ranks = np.full(len(tokens), merges.no_rank)
    pair_starts = np.flatnonzero(tokens[1:] != EMPTY)
    ranks[pair_starts] = merges.ranks(tokens[pair_starts], tokens[pair_starts + 1])
    levels = [(ranks.reshape(-1, width) * width + np.arange(width)).ravel()]
    for _ in range(width.bit_length() - 1):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    return levels
