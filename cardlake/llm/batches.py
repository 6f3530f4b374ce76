"""Arrow batches of text as numpy arrays, for the steps that run inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

# A task works on about this much text at a time, or on one text if that is longer.
CHUNK_BYTES = 2 << 20


def chunk_bounds(texts: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive, non-empty ranges of rows that hold about `size` bytes of text each."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose `text` column holds about `size` bytes."""
    for batch in batches:
        for rows in chunk_bounds(batch["text"], size):
            yield batch[rows]


def group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    """The ranges of consecutive rows that have equal values in some numeric columns."""
    columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    starts = np.flatnonzero(is_run_start(*columns)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(batch)])]


def iter_grouped_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `chunks` for rows that are sorted by `keys`, but rows of one key stay together."""
    waiting: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, size):
        rows = pa.concat_batches([*waiting, chunk])
        last_group = group_bounds(rows, keys)[-1]
        if last_group.start:
            yield rows[: last_group.start]
        waiting = [rows[last_group]]
    yield from waiting


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives `compute` the texts chunk by chunk, with null as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in chunk_bounds(texts):
                yield compute(texts[rows].fill_null(""))

    return arrow_udf(apply, returns)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets that bound each. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `raw_bytes`: the binary values between consecutive byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups of these sizes, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For consecutive groups of these sizes, each element's group and its place in that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive groups of values as an Arrow list column."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before in any column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """An unsigned 64-bit hash of each text."""
    values = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


class RollingHash:
    """Polynomial hashes of any spans of a sequence of symbols, each in constant time.

    They can be made to collide, so use them only to find candidates.
    """

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, symbols: np.ndarray):
        count = len(symbols) + 1
        self._sums = np.cumprod(np.full(count, self._BASE, np.uint64))
        self._sums[1:] *= symbols
        np.cumsum(self._sums, out=self._sums)
        self._shifts = np.cumprod(
            np.full(count, pow(self._BASE, -1, 1 << 64), np.uint64)
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]


class TokenizedTexts:
    """The words of some texts, split at ASCII white space.

    Words repeat, so work on them is done once for each of `distinct`. The i-th word in reading
    order is `distinct[codes[i]]` and stands in text `rows[i]`. `counts` has each text's words.
    """

    def __init__(self, texts: pa.Array):
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()[is_word].astype(np.intp)
        self.rows: np.ndarray = rows[is_word]
        self.counts: np.ndarray = np.bincount(self.rows, minlength=len(texts))

    def total(self, value_of_distinct) -> np.ndarray:
        """For each text, the sum over its words of a value that is given per distinct word."""
        values = np.asarray(value_of_distinct, dtype=np.float64)[self.codes]
        return np.bincount(self.rows, values, minlength=len(self.counts))

    def count(self, holds_for_distinct) -> np.ndarray:
        """For each text, how many of its words meet a condition that is given per distinct word."""
        holds = np.asarray(holds_for_distinct, dtype=bool)[self.codes]
        return np.bincount(self.rows[holds], minlength=len(self.counts))
