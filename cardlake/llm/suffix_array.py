"""Suffix array construction using the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from cardlake.llm.batches import is_run_start

_KEY_BITS = 63
_COMPARE_BATCH_SIZE = 1 << 12


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, for symbols from 1 to 2**31 - 1.

    Suffixes at positions 1 and 2 modulo 3 form the difference cover sample. They are sorted by
    their leading triples, with ties resolved by recursing on the triples' ranks. Every other suffix
    is one or two symbols away from a sample suffix, which is enough to merge it in.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size, dtype=np.int32)
    # When `size` is 1 modulo 3, the sample includes the empty suffix to separate its two halves.
    n_triples, n_mod2 = (size + 2) // 3, size // 3
    text = np.zeros(size + 4, np.int32)
    text[:size] = symbols
    triples = [
        np.concatenate(
            [text[1 + offset :: 3][:n_triples], text[2 + offset :: 3][:n_mod2]]
        )
        for offset in range(3)
    ]
    sample, triple_ranks = _sort_and_rank(_pack_sort_keys(*triples))
    if triple_ranks[sample[-1]] < len(triple_ranks):
        sample = suffix_array(triple_ranks)

    ranks = np.zeros(2 * n_triples + 1, np.int32)
    ranks[sample] = np.arange(1, len(sample) + 1, dtype=np.int32)
    rank_at_1 = np.append(ranks[:n_triples], np.int32(0))
    rank_at_2 = ranks[n_triples:]
    sym_0, sym_1, sym_2, sym_3 = (text[offset::3][:n_triples] for offset in range(4))

    is_mod1 = sample < n_triples
    mod1_order = sample[is_mod1]
    mod2_order = sample[~is_mod1] - n_triples
    mod0_order, _ = _sort_and_rank(_pack_sort_keys(sym_0, rank_at_1[:-1]))
    mod0_positions = (
        np.arange(n_triples)
        + _searchsorted_rows(
            (sym_1, rank_at_2[:n_triples]),
            mod1_order,
            (sym_0, rank_at_1[:-1]),
            mod0_order,
        )
        + _searchsorted_rows(
            (sym_2, sym_3, rank_at_1[1:]),
            mod2_order,
            (sym_0, sym_1, rank_at_2[:n_triples]),
            mod0_order,
        )
    )
    merged = np.empty(n_triples + len(sample), np.int32)
    is_sampled = np.ones(len(merged), bool)
    is_sampled[mod0_positions] = False
    merged[mod0_positions] = 3 * mod0_order
    merged[is_sampled] = 3 * sample + 1 - ~is_mod1 * np.int32(3 * n_triples - 1)
    return merged[len(merged) - size :]


def differs_from_previous(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return whether the `length` bytes at each start differ from those at the previous start."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    differs = np.ones(len(starts), bool)
    for batch_start in range(1, len(starts), _COMPARE_BATCH_SIZE):
        batch = prefixes[starts[batch_start - 1 : batch_start + _COMPARE_BATCH_SIZE]]
        differs[batch_start : batch_start + _COMPARE_BATCH_SIZE] = (
            batch[1:] != batch[:-1]
        )
    return differs


def _pack_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Pack the columns into one integer key per row, preserving lexicographic order."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        if _max_bit_length(keys) + _max_bit_length(column) > _KEY_BITS:
            keys = _sort_and_rank(keys)[1].astype(np.int64)
        keys <<= _max_bit_length(column)
        keys |= column
    return keys


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and each key's 1-based dense rank."""
    index_bits = len(keys).bit_length()
    if _max_bit_length(keys) + index_bits <= _KEY_BITS:
        # Sorting keys with their index packed in the low bits is several times faster than argsort.
        packed = keys << index_bits | np.arange(len(keys))
        packed.sort()
        order = packed & (1 << index_bits) - 1
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys)
        sorted_keys = keys[order]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_run_start(sorted_keys), dtype=np.int32)
    return order.astype(np.int32), ranks


def _searchsorted_rows(
    rows: tuple, order: np.ndarray, queries: tuple, query_idx: np.ndarray
) -> np.ndarray:
    """Count the `rows` less than each query selected by `query_idx`. `order` must sort `rows`."""
    keys, query_keys = np.split(
        _pack_sort_keys(*map(np.concatenate, zip(rows, queries))), 2
    )
    return np.searchsorted(keys.take(order), query_keys.take(query_idx))


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max()).bit_length()
