"""Signature trees over a bounded tile of token sets, with a dual-tree traversal to find similar pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_FAN_OUT = 4
# Node pairs are evaluated in batches of this many 64-bit bitmap words.
_BITMAP_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class TreeLevel:
    """One level of a tree. Each node stores the bitwise OR of its sets' token bitmaps and their size bounds.

    ``smallest`` is the minimum full set size. ``fullest`` is the maximum number of bits set in any one
    set's bitmap, which may omit tokens that are unique to that set.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    fullest: np.ndarray

    @classmethod
    def leaves(cls, bitmaps: np.ndarray, sizes: np.ndarray) -> TreeLevel:
        return cls(bitmaps, sizes, _count_bits(bitmaps))

    def __len__(self) -> int:
        return len(self.bitmaps)

    def parents(self) -> TreeLevel:
        group_starts = np.arange(0, len(self), _FAN_OUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.fullest, group_starts),
        )


def token_bitmaps(
    rows: np.ndarray, tokens: np.ndarray, n_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted tokens that occur in multiple sets, and a bitmap per set with one bit per such token."""
    vocabulary, codes, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    token_mask = is_shared[codes]
    word_idx, bit_idx = np.divmod((np.cumsum(is_shared) - 1)[codes[token_mask]], 64)
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows[token_mask] * bitmaps.shape[1] + word_idx,
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    return vocabulary[is_shared], bitmaps


def find_similar_pairs(
    left: TreeLevel, right: TreeLevel, min_percent: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of similar leaf pairs from ``left`` and ``right``, with each pair's first common bit.

    Both trees are traversed together. A node pair is pruned if the maximum overlap its bitmaps allow
    is too small for its smallest sets; at the leaves, this bound is the exact Jaccard similarity.
    In a self-join (``right`` is ``left``), each similar pair of distinct leaves is yielded once.
    """
    levels = [(left, right)]
    while max(map(len, levels[-1])) > _FAN_OUT:
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))
    batch_size = max(
        1, _BITMAP_WORDS_PER_BATCH // (left.bitmaps.shape[1] * _FAN_OUT**2)
    )
    left_child, right_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)

    root = np.zeros(1, np.int64)
    stack = [(len(levels) - 1, root, root)]
    while stack:
        height, a, b = stack.pop()
        left_nodes, right_nodes = levels[height]
        a, b = (a[:, None] * _FAN_OUT + left_child).ravel(), (
            b[:, None] * _FAN_OUT + right_child
        ).ravel()
        is_valid = (a < len(left_nodes)) & (b < len(right_nodes))
        if right is left:
            is_valid &= a <= b if height else a < b
        a, b = a[is_valid], b[is_valid]

        intersection = left_nodes.bitmaps[a] & right_nodes.bitmaps[b]
        overlap = np.minimum(
            _count_bits(intersection),
            np.minimum(left_nodes.fullest[a], right_nodes.fullest[b]),
        )
        union = (
            np.maximum(left_nodes.smallest[a], overlap)
            + np.maximum(right_nodes.smallest[b], overlap)
            - overlap
        )
        meets_threshold = 100 * overlap >= min_percent * union
        a, b = a[meets_threshold], b[meets_threshold]
        if height:
            starts = range(0, len(a), batch_size)
            stack += [
                (
                    height - 1,
                    a[start : start + batch_size],
                    b[start : start + batch_size],
                )
                for start in starts
            ]
        elif len(a):
            yield a, b, _first_set_bits(intersection[meets_threshold])


def _count_bits(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _first_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    word_idx = (bitmaps != 0).argmax(axis=1)
    word = bitmaps[np.arange(len(word_idx)), word_idx]
    return word_idx * 64 + np.bitwise_count(~word & (word - np.uint64(1)))
