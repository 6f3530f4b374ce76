"""Signature trees and a dual-tree traversal for Jaccard similarity joins."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cardlake.llm.batches import is_run_start

FANOUT = 4

_WORDS_PER_BATCH = 1 << 17


class Level(NamedTuple):
    """One tree level. Each node holds the OR of its sets' bitmaps and their min and max sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def token_bitmaps(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build a bitmap per set, with a dedicated bit for each token that occurs in multiple sets.

    Other tokens cannot be in an intersection, so the number of bits that two bitmaps share is the
    exact intersection size.
    """
    tokens = np.concatenate(sets)
    order = np.argsort(tokens)
    is_first = is_run_start(tokens[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    words, bits = np.divmod(np.cumsum(is_first[is_shared]) - 1, 64)
    bitmaps = np.zeros((len(sets), words.max(initial=0) + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(), set_ids * bitmaps.shape[1] + words, 1 << bits.astype(np.uint64)
    )
    return bitmaps


def count_common_bits(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Count the bits set in both `left[left_idx[i]]` and `right[right_idx[i]]` for each `i`."""
    counts = np.empty(len(left_idx), np.int64)
    batch_size = max(1, _WORDS_PER_BATCH // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(
            left[left_idx[batch]] & right[right_idx[batch]]
        ).sum(axis=1)
    return counts


def find_similar_pairs(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs of `left` and `right` sets with a Jaccard similarity of at least `min_percent`.

    Sets are sorted, non-empty arrays of distinct hashes, referenced by index. The two sides must be
    disjoint or equal. A self-join returns each pair once and excludes self-pairs.
    """
    is_self_join = np.array_equal(left, right)
    bitmaps = token_bitmaps(sets)
    sizes = np.array(list(map(len, sets)))
    # Similar sets tend to share a minimum hash, so sorting by it groups them under one node.
    min_hashes = np.array([tokens[0] for tokens in sets])
    left, right = (
        side[np.lexsort((sizes[side], min_hashes[side]))] for side in (left, right)
    )
    levels = [
        [Level(bitmaps[side], sizes[side], sizes[side]) for side in (left, right)]
    ]
    while any(len(level.bitmaps) > FANOUT for level in levels[-1]):
        levels.append([level.parents() for level in levels[-1]])

    child_a, child_b = np.divmod(np.arange(FANOUT**2), FANOUT)
    a = b = np.zeros(1, np.intp)
    for level_a, level_b in reversed(levels):
        a = (a[:, None] * FANOUT + child_a).ravel()
        b = (b[:, None] * FANOUT + child_b).ravel()
        is_valid = (a < len(level_a.bitmaps)) & (b < len(level_b.bitmaps))
        if is_self_join:
            is_valid &= a <= b
        a, b = a[is_valid], b[is_valid]
        overlap = count_common_bits(level_a.bitmaps, level_b.bitmaps, a, b)
        overlap = np.minimum(
            overlap, np.minimum(level_a.largest[a], level_b.largest[b])
        )
        min_union = np.maximum(level_a.smallest[a], overlap) + (
            level_b.smallest[b] - overlap
        ).clip(0)
        is_candidate = 100 * overlap >= min_percent * min_union
        a, b = a[is_candidate], b[is_candidate]
    is_distinct = left[a] != right[b]
    return left[a[is_distinct]], right[b[is_distinct]]
