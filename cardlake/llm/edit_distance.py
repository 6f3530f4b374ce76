"""Bounded Levenshtein distance check."""

import numpy as np


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two arrays is at most `max_edits`.

    Uses the banded bit-parallel algorithm (Hyyrö, 2003): bit t of column j represents row
    j - max_edits + t of the edit matrix. The distance never decreases along the diagonal that ends
    in the last cell, so the search exits as soon as it exceeds `max_edits` on that diagonal.
    """
    distance = abs(len(a) - len(b))
    if distance > max_edits:
        return False
    a, b = _strip_common_prefix(a, b)
    rows, columns = (
        trimmed.tolist() for trimmed in _strip_common_prefix(a[::-1], b[::-1])
    )

    band_mask = (2 << 2 * max_edits) - 1
    last_row_bit = 1 << 2 * max_edits
    target_diagonal_bit = 1 << max_edits + len(rows) - len(columns)
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    symbol_masks: dict[int, tuple[int, int]] = {}

    def get_match_mask(symbol: int, column: int) -> int:
        mask, last_updated_column = symbol_masks.get(symbol, (0, column))
        return mask >> column - last_updated_column

    for column in range(-max_edits, len(columns)):
        if column + max_edits < len(rows):
            symbol = rows[column + max_edits]
            symbol_masks[symbol] = get_match_mask(symbol, column) | last_row_bit, column
        if column < 0:
            continue
        match_mask = get_match_mask(columns[column], column)
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
            | match_mask
            | vertical_neg
        ) & band_mask
        distance += not diagonal_zero & target_diagonal_bit
        if distance > max_edits:
            return False
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = diagonal_zero & vertical_pos
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
    return True


def _strip_common_prefix(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    prefix_length = mismatches[0] if len(mismatches) else min_length
    return a[prefix_length:], b[prefix_length:]
