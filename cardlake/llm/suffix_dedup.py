"""Exact substring deduplication using suffix arrays.

A window is a substring of `min_bytes` bytes. Suffixes that begin with the same window are adjacent
in a suffix array, so only they need to be sorted together, and the array is built in shards. Each
window is sharded by its minimizer, the substring with the lowest hash. Equal windows therefore land
in the same shard, and a window whose minimizer occurs only once needs no sorting. Each shard is
sorted with the difference cover (DC3) algorithm, and adjacent prefixes are compared byte for byte.

A shard that is too large for one task is salted into parts. A duplicate found within a part is
final. The first occurrences in each part get another pass, keyed by a hash of the whole window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from cardlake.frames import stacked
from cardlake.functions.barrier import pushdown_barrier, bind_once
from cardlake.llm.batches import (
    RollingHash,
    to_list_array,
    iter_chunks,
    enumerate_groups,
    to_byte_buffer,
    is_run_start,
    iter_grouped_chunks,
)
from cardlake.llm.corpus import (
    DOCUMENT_KEYS,
    store,
    materialize_and_count,
    select_texts,
    unnest_extra_columns,
    join_results,
)
from cardlake.llm.suffix_array import differs_from_previous, suffix_array
from cardlake.operators.joins import lookup
from cardlake.storage.scratch import ScratchScope

SHARD_BYTES = 2 << 20

# Hashing and sorting use many bytes of memory per byte of text, so size chunks to fit the CPU cache.
_HASH_CHUNK_SIZE = 1 << 17
_SORT_CHUNK_SIZE = 1 << 18
_SHARD_KEYS = ["owner", "part"]
_RANGES_SCHEMA = "piece long, ranges array<struct<key: long, first: int, end: int>>"
_SHARD_RESULT_SCHEMA = "doc_id long, edition long, start int, windows int, text binary"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove each byte of `text` covered by a substring of `min_bytes` that also occurs earlier.

    Earlier means in a document with a lower `doc_id`, or at a lower offset in the same one.
    Substrings may overlap but never cross documents, and are matched against the original input,
    not the deduplicated text. Adds or replaces `n_bytes`, `removed_spans` (the `start` and `end` of
    each maximal run, as 0-based byte offsets) and `kept`, the remaining bytes. A span boundary may
    split a multi-byte character. `shard_bytes` limits task memory and does not affect the result.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. See
    `cardlake.llm.corpus` for how null and duplicate ids are handled.
    """
    if not 0 < 4 * min_bytes <= shard_bytes:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of shard_bytes"
        )
    # Each shard is keyed by one piece. A piece has fewer windows than a shard part, so each part
    # must contain duplicates, and every additional pass leaves fewer unresolved windows.
    windows_per_piece = shard_bytes // (4 * min_bytes)
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))

    with ScratchScope() as scratch:
        unresolved = select_texts(docs).select(
            *DOCUMENT_KEYS, lit(0).alias("start"), text_bytes.alias("text")
        )
        duplicates, key_bytes, has_unresolved = [], max(1, min_bytes // 3), True
        while has_unresolved:
            pieces = _split_into_pieces(unresolved, min_bytes, windows_per_piece)
            runs = _find_candidate_runs(pieces, min_bytes, key_bytes)
            shards = _build_shards(pieces, runs, min_bytes, shard_bytes)
            shard_results, has_unresolved = materialize_and_count(
                shards.mapInArrow(
                    partial(_find_duplicates_in_shards, min_bytes=min_bytes),
                    _SHARD_RESULT_SCHEMA,
                ),
                isnotnull("text"),
            )
            duplicates.append(shard_results.filter("text IS NULL"))
            unresolved, key_bytes = shard_results.filter("text IS NOT NULL"), min_bytes
        end = col("start") + col("windows") + min_bytes - 1
        sorted_spans = sort_array(collect_set(struct("start", end.alias("end"))))
        spans_by_doc = scratch.keep(
            stacked(duplicates)
            .groupBy(*DOCUMENT_KEYS)
            .agg(sorted_spans.alias("covered"))
        )

    merged_spans = coalesce(_merge_spans(col("covered")), array())
    joined = join_results(docs, spans_by_doc).select(
        "*",
        pushdown_barrier(
            struct(text_bytes.alias("data"), merged_spans.alias("spans"))
        ).alias("whole"),
    )
    spans = col("whole.spans")
    output_columns = {
        "n_bytes": length("whole.data").cast("long"),
        "removed_spans": spans,
        "kept": bind_once(col("whole.data"), lambda data: _remove_spans(data, spans)),
    }
    return unnest_extra_columns(joined, docs, **output_columns)


def _split_into_pieces(
    texts: DataFrame, min_bytes: int, windows_per_piece: int
) -> DataFrame:
    """Split texts into overlapping pieces so that each window is in exactly one piece."""
    last_window_start = length("text") - min_bytes
    return (
        texts.filter(last_window_start >= 0)
        .withColumn(
            "cut", explode(sequence(lit(0), last_window_start, lit(windows_per_piece)))
        )
        .select(
            *DOCUMENT_KEYS,
            (col("start") + col("cut")).alias("start"),
            substr(
                "text", col("cut") + 1, lit(windows_per_piece + min_bytes - 1)
            ).alias("text"),
        )
        .withColumn("piece", xxhash64(*DOCUMENT_KEYS, "start"))
    )


def _find_candidate_runs(
    pieces: DataFrame, min_bytes: int, key_bytes: int
) -> DataFrame:
    """Find the window runs (`first` to `end`) of each `piece` whose minimizer is not unique.

    A run's `owner` is the lowest piece id containing the minimizer. It rarely changes within a
    repeated passage, so the passage is shuffled as one run instead of many overlapping ones.
    """
    with ScratchScope() as scratch:
        compute_ranges = partial(
            _compute_minimizer_ranges, min_bytes=min_bytes, key_bytes=key_bytes
        )
        ranges_by_piece = pieces.select("piece", "text").mapInArrow(
            compute_ranges, _RANGES_SCHEMA
        )
        ranges = store(ranges_by_piece).select("piece", inline("ranges"))
        key_stats = ranges.groupBy("key").agg(
            F.min("piece").alias("owner"), count("*").alias("n")
        )
        owners = store(key_stats.filter("n > 1").drop("n"))
        candidate_runs = store(
            lookup(ranges, owners.hint("shuffle_hash"), ["key"])
            .drop("key")
            .repartition("piece")
            .sortWithinPartitions("piece", "first")
            .mapInArrow(
                _merge_adjacent_ranges, "piece long, owner long, first int, end int"
            )
        )
        return scratch.keep(candidate_runs)


def _build_shards(
    pieces: DataFrame, runs: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return each run's text, sorted by `_SHARD_KEYS`, with `is_split` marking salted shards."""
    run_bytes = col("end") - col("first") + min_bytes - 1
    part_counts = runs.groupBy("owner").agg(
        ceil(F.sum(run_bytes) / shard_bytes).alias("parts")
    )
    runs_by_piece = (
        lookup(runs, part_counts.filter("parts > 1"), ["owner"], "left")
        .groupBy("piece")
        .agg(collect_set(struct("owner", "parts", "first", "end")).alias("runs"))
    )
    return (
        pieces.join(runs_by_piece.hint("shuffle_hash"), "piece")
        .dropDuplicates(["piece", *DOCUMENT_KEYS, "start"])
        .select("piece", *DOCUMENT_KEYS, "start", "text", inline("runs"))
        .select(
            "owner",
            coalesce(pmod(xxhash64("piece", "first"), "parts"), lit(0)).alias("part"),
            isnotnull("parts").alias("is_split"),
            *DOCUMENT_KEYS,
            (col("start") + col("first")).alias("start"),
            substr("text", col("first") + 1, run_bytes).alias("text"),
        )
        .repartition(*_SHARD_KEYS)
        .sortWithinPartitions(*_SHARD_KEYS)
    )


def _compute_minimizer_ranges(
    batches: Iterator[pa.RecordBatch], min_bytes: int, key_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's ranges of windows that share a minimizer, with the minimizer's hash."""
    position_mask = np.uint64(0xFFFFFFFF)
    for chunk in iter_chunks(batches, _HASH_CHUNK_SIZE):
        data, offsets = to_byte_buffer(chunk["text"])
        hashes = RollingHash(data).between(slice(-key_bytes), slice(key_bytes, None))
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        keys_per_window = min_bytes - key_bytes + 1
        while width < keys_per_window:
            step = min(width, keys_per_window - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        is_range_start = is_run_start(minimizers)
        is_range_start[offsets[:-1]] = True
        first = np.flatnonzero(is_range_start)
        row = np.searchsorted(offsets, first, "right") - 1
        end = np.minimum(
            np.append(first[1:], len(minimizers)), offsets[row + 1] - min_bytes + 1
        )
        row, first, end = (column[first < end] for column in (row, first, end))
        ranges = {
            "key": hashes[minimizers[first] & position_mask].view(np.int64),
            "first": (first - offsets[row]).astype(np.int32),
            "end": (end - offsets[row]).astype(np.int32),
        }
        range_lists = to_list_array(
            pa.record_batch(ranges).to_struct_array(), np.bincount(row)
        )
        yield pa.record_batch({"piece": chunk["piece"], "ranges": range_lists})


def _merge_adjacent_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent ranges with the same piece and owner. The input must be sorted."""
    for batch in batches:
        piece, owner, first, end = (
            batch[name].to_numpy() for name in ("piece", "owner", "first", "end")
        )
        is_range_start = is_run_start(piece, owner) | (first > np.roll(end, 1))
        starts = np.flatnonzero(is_range_start)
        ends = np.maximum.reduceat(end, starts)
        yield pa.record_batch(
            {
                "piece": piece[starts],
                "owner": owner[starts],
                "first": first[starts],
                "end": ends,
            }
        )


def _find_duplicates_in_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows with null `text`, and unresolved runs with their `text`."""
    for batch in iter_grouped_chunks(batches, _SHARD_KEYS, _SORT_CHUNK_SIZE):
        runs = batch.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEYS, "start")]
        )
        data, offsets = to_byte_buffer(runs["text"])
        row, window_offset = enumerate_groups(np.diff(offsets) - min_bytes + 1)
        position = offsets[row] + window_offset
        start = runs["start"].to_numpy()[row] + window_offset
        doc_rank = np.cumsum(
            is_run_start(*(runs[name].to_numpy() for name in DOCUMENT_KEYS))
        )
        is_duplicate = _has_earlier_duplicate(
            data, position, doc_rank[row] << 32 | start, min_bytes
        )

        first = np.flatnonzero(is_run_start(row, is_duplicate))
        window_counts = np.diff(first, append=len(row))
        is_unresolved = (
            ~is_duplicate[first] & runs["is_split"].to_numpy(False)[row[first]]
        )
        texts = np.full(len(first), None)
        for i in np.flatnonzero(is_unresolved):
            texts[i] = data[position[first[i]] :][
                : window_counts[i] + min_bytes - 1
            ].tobytes()
        results = {
            **{name: runs[name].take(row[first]) for name in DOCUMENT_KEYS},
            "start": start[first].astype(np.int32),
            "windows": window_counts.astype(np.int32),
            "text": pa.array(texts, pa.binary()),
        }
        yield pa.record_batch(results).filter(is_duplicate[first] | is_unresolved)


def _has_earlier_duplicate(
    data: np.ndarray,
    window_starts: np.ndarray,
    corpus_positions: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return whether each window of `data` duplicates one at an earlier corpus position."""
    window_at = np.full(len(data), -1)
    window_at[window_starts] = np.arange(len(window_starts))
    window_order = window_at.take(suffix_array(data.astype(np.int32) + 1))
    window_order = window_order[window_order >= 0]
    group_starts = np.flatnonzero(
        differs_from_previous(data, window_starts[window_order], min_bytes)
    )
    grouped_positions = corpus_positions[window_order]
    group_sizes = np.diff(group_starts, append=len(window_order))
    min_positions = np.repeat(
        np.minimum.reduceat(grouped_positions, group_starts), group_sizes
    )
    is_duplicate = np.empty(len(window_order), bool)
    is_duplicate[window_order] = grouped_positions > min_positions
    return is_duplicate


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap_before(i: Column) -> Column:
        return coalesce(get(spans, i)["start"] > get(spans, i - 1)["end"], lit(True))

    return zip_with(
        F.filter(spans, lambda _, i: has_gap_before(i)),
        F.filter(spans, lambda _, i: has_gap_before(i + 1)),
        lambda first, last: struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside all spans, joined as strings since Spark does not validate UTF-8."""
    gaps = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(data)),
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")
