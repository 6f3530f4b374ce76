"""Exact and near-duplicate line removal across a corpus.

Uses a partition-based similarity join (Pass-Join; Li et al., 2011): k edits leave at least one of a
line's k + 1 segments intact, so a similar line contains that segment at a nearby position. Segment
and substring hashes group candidates into tiles. Within a tile, each line probes an inverted index
of earlier lines' segments, and matches are verified with banded bit-parallel edit distance.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    sequence,
    size,
    split,
    struct,
    transform,
)
from xxhash import xxh3_128_digest

from cardlake.functions.barrier import pushdown_barrier
from cardlake.llm.batches import (
    RollingHash,
    to_list_array,
    iter_chunks,
    enumerate_groups,
    group_bounds,
    mix64,
    counts_to_offsets,
    to_byte_buffer,
    iter_grouped_chunks,
)
from cardlake.llm.corpus import (
    DOCUMENT_KEYS,
    store,
    select_texts,
    unnest_extra_columns,
    join_results,
    join_texts,
)
from cardlake.llm.edit_distance import is_within_edit_distance
from cardlake.llm.tiles import (
    BLOCK_BYTES,
    TILE_KEYS,
    CandidateGroups,
    with_candidate_groups,
)
from cardlake.operators.joins import lookup
from cardlake.storage.scratch import ScratchScope

# Hashing uses 16 bytes per character, so keep chunks small enough to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18
_CHARACTER_CLASSES = 32
# The two 64-bit halves of a line's 128-bit digest.
_DIGEST_COLUMNS = ["item", "check"]
_LINE_KEYS = [*DOCUMENT_KEYS, "line"]
_LINE_SCHEMA = (
    "doc_id long, edition long, line int, item long, check long, keys array<long>"
)


class CodePointBuffer:
    """Concatenated code points of lines. Line i has offset `starts[i]` and length `lengths[i]`."""

    def __init__(self, lines: pa.Array):
        data, _ = to_byte_buffer(lines)
        self.points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        self.lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
        self.starts = counts_to_offsets(self.lengths)

    def of(self, line_idx: int) -> np.ndarray:
        return self.points[self.starts[line_idx] : self.starts[line_idx + 1]]

    def histograms(self) -> np.ndarray:
        """Count each line's characters by class. One edit adds at most 2 to the L1 distance."""
        num_lines = len(self.lengths)
        bins = np.repeat(np.arange(num_lines) * _CHARACTER_CLASSES, self.lengths)
        bins += self.points % _CHARACTER_CLASSES
        return np.bincount(bins, minlength=num_lines * _CHARACTER_CLASSES).reshape(
            num_lines, -1
        )


@dataclass(frozen=True)
class Segmentation:
    """Positions of a line's `max_edits` + 1 segments and their possible shifts in a similar line.

    Half of the segments are anchored to each end of the line. One half must have fewer edits than
    segments, so for some i its i-th segment is intact and shifted by at most i positions. Segment
    width is a step function of line length, so two similar lines can both derive the width used by
    the shorter one.
    """

    max_edits: int
    min_chars: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError("max_edits must be at least 0 and less than min_chars")

    def substrings(
        self, code_points: CodePointBuffer
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each probe substring's line index, its hash, and whether it is also a segment."""
        eligible_lines = np.flatnonzero(code_points.lengths >= self.min_chars)
        length = code_points.lengths[eligible_lines]
        own_width = self._width(length)
        min_match_width = self._width(
            np.maximum(length - self.max_edits, self.min_chars)
        )
        row, use_match_width = enumerate_groups(1 + (min_match_width != own_width))
        line = eligible_lines[row, None]
        width = np.where(use_match_width, min_match_width[row], own_width[row])

        segment_idx, shift = np.array(list(self._probes())).T
        anchor = np.where(
            segment_idx < 0, code_points.starts[line + 1], code_points.starts[line]
        )
        start = anchor + segment_idx * width[:, None] + shift
        hashes = RollingHash(code_points.points).between(start, start + width[:, None])
        hashes += mix64(
            (width[:, None] * (self.max_edits + 1) + segment_idx).astype(np.uint64)
        )
        is_segment = np.tile(shift == 0, len(row))
        return (
            np.repeat(line, len(segment_idx)),
            hashes.ravel().view(np.int64),
            is_segment,
        )

    def _probes(self) -> Iterator[tuple[int, int]]:
        """Yield all (segment index, shift) pairs. Negative indices count from the line's end."""
        num_suffix_segments = (self.max_edits + 1) // 2
        for segment_idx in range(
            -num_suffix_segments, self.max_edits + 1 - num_suffix_segments
        ):
            max_shift = segment_idx if segment_idx >= 0 else -segment_idx - 1
            yield from (
                (segment_idx, shift) for shift in range(-max_shift, max_shift + 1)
            )

    def _width(self, length: np.ndarray) -> np.ndarray:
        """Divide the length by the segment count, rounding down to four significant bits."""
        width = length // (self.max_edits + 1)
        dropped_bits = np.maximum(np.frexp(width)[1] - 4, 0)
        return width >> dropped_bits << dropped_bits


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_chars: int = 32,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove lines from `text` that match an earlier line exactly or within `max_edits` edits.

    Lines are ordered by `doc_id`, then position, and are compared with all earlier input lines,
    including removed ones. Edit distance is measured in code points. Lines shorter than `min_chars`
    only match exact duplicates, and blank lines are always kept. Adds or replaces `n_lines` and
    `n_lines_removed`. `block_bytes` limits per-task memory and does not affect the result.

    Lines are split on line feeds. A null text stays null and has no lines; a text with all lines
    removed becomes empty. See `cardlake.llm.corpus` for the handling of null and duplicate ids.
    """
    segmentation = Segmentation(max_edits, min_chars)
    with ScratchScope() as scratch:
        texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
        lines = store(
            texts.mapInArrow(
                partial(_profile_lines, segmentation=segmentation), _LINE_SCHEMA
            )
        )
        first_occurrence = F.min(struct(*_LINE_KEYS)).alias("first")
        distinct_lines = store(
            lines.groupBy(*_DIGEST_COLUMNS).agg(
                first_occurrence, count("*").alias("copies")
            )
        )

        near_duplicates = _find_near_duplicate_lines(
            docs, lines, distinct_lines, segmentation, block_bytes
        )
        duplicates = store(
            distinct_lines.filter("copies > 1")
            .join(
                near_duplicates.withColumn("is_near_copy", lit(True)),
                _DIGEST_COLUMNS,
                "full",
            )
            .select(*_DIGEST_COLUMNS, "first", "is_near_copy")
        )
        removed_lines = scratch.keep(
            lookup(
                lines.select(*_LINE_KEYS, *_DIGEST_COLUMNS),
                duplicates.hint("shuffle_hash"),
                _DIGEST_COLUMNS,
            )
            .filter(col("is_near_copy") | (struct(*_LINE_KEYS) != col("first")))
            .groupBy(*DOCUMENT_KEYS)
            .agg(collect_set("line").alias("removed"))
        )

    split_docs = join_results(docs, removed_lines).withColumn(
        "lines", pushdown_barrier(split("text", "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_indices, lambda idx: col("lines")[idx]), "\n"
    )
    output_columns = {
        "text": coalesce(deduplicated_text, "text"),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("long"),
        "n_lines_removed": coalesce(array_size("removed"), lit(0)).cast("long"),
    }
    return unnest_extra_columns(split_docs, docs, **output_columns)


def _find_near_duplicate_lines(
    docs: DataFrame,
    lines: DataFrame,
    distinct_lines: DataFrame,
    segmentation: Segmentation,
    block_bytes: int,
) -> DataFrame:
    """Return the distinct digests of lines that nearly match an earlier, non-identical line."""
    postings = lines.select(explode("keys").alias("key"), "item")
    candidates_by_doc = (
        with_candidate_groups(
            distinct_lines.select(*_DIGEST_COLUMNS, "first.*", "copies"), postings
        )
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            collect_list(
                struct("line", *_DIGEST_COLUMNS, "groups", "centrality")
            ).alias("wanted")
        )
    )
    candidates = (
        join_texts(docs, candidates_by_doc)
        .withColumn("lines", pushdown_barrier(split(make_valid_utf8("text"), "\n")))
        .select(*DOCUMENT_KEYS, "lines", inline("wanted"))
        .withColumn("text", col("lines")[col("line")])
        .drop("lines")
    )

    def find_matches(tiles: DataFrame) -> DataFrame:
        join_fn = partial(_join_tiles, segmentation=segmentation)
        return store(tiles.mapInArrow(join_fn, "item long, check long").distinct())

    groups = CandidateGroups(candidates, _LINE_KEYS, block_bytes)
    matches = find_matches(groups.tiles_within_blocks())
    if not groups.crowded_groups:
        return matches
    # One earlier match is enough, so skip pairs in which both lines already have one.
    oversized_group_rows = groups.crowd().join(
        matches.withColumn("has_match", lit(True)), _DIGEST_COLUMNS, "left"
    )
    return matches.union(
        find_matches(
            groups.tiles_of_open_pairs(oversized_group_rows, isnotnull("has_match"))
        )
    ).distinct()


def _profile_lines(
    batches: Iterator[pa.RecordBatch], segmentation: Segmentation
) -> Iterator[pa.RecordBatch]:
    """Yield the position, digest and blocking keys of each non-blank line."""
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        lines_by_doc = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        lines = lines_by_doc.flatten()
        doc_idx, line_number = enumerate_groups(lines_by_doc.value_lengths().to_numpy())
        line_bytes = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, line_bytes)), "<i8")
        key_line_idx, keys, _ = segmentation.substrings(CodePointBuffer(lines))
        columns = {
            **{name: chunk[name].take(doc_idx) for name in DOCUMENT_KEYS},
            "line": line_number.astype(np.int32),
            "item": digests[0::2],
            "check": digests[1::2],
            "keys": to_list_array(
                keys, np.bincount(key_line_idx, minlength=len(lines))
            ),
        }
        is_blank = pc.or_(pc.equal(lines, ""), pc.utf8_is_space(lines))
        yield pa.record_batch(columns).filter(pc.invert(is_blank))


def _join_tiles(
    batches: Iterator[pa.RecordBatch], segmentation: Segmentation
) -> Iterator[pa.RecordBatch]:
    """Yield the digests of lines that are near-duplicates of an earlier line in the same tile."""
    max_edits = segmentation.max_edits
    for batch in iter_grouped_chunks(batches, TILE_KEYS, _CHUNK_BYTES):
        code_points = CodePointBuffer(batch["text"])
        histograms = code_points.histograms()
        probe_keys, segment_keys = defaultdict(list), defaultdict(list)
        substrings = (
            column.tolist() for column in segmentation.substrings(code_points)
        )
        for line, key, is_segment in zip(*substrings):
            probe_keys[line].append(key)
            if is_segment:
                segment_keys[line].append(key)
        block, left_block, right_block = (
            batch[name].to_pylist() for name in ("block", "left_block", "right_block")
        )

        is_near_duplicate = np.zeros(len(batch), bool)
        for tile in group_bounds(batch, TILE_KEYS):
            index = defaultdict(list)
            for line in range(tile.start, tile.stop):
                other_block = left_block[line] + right_block[line] - block[line]
                hits = set().union(
                    *(index.get((other_block, key), ()) for key in probe_keys[line])
                )
                if hits:
                    candidates = np.fromiter(hits, np.intp)
                    l1_distances = np.abs(
                        histograms[candidates] - histograms[line]
                    ).sum(axis=1)
                    is_near_duplicate[line] = any(
                        is_within_edit_distance(
                            code_points.of(candidate), code_points.of(line), max_edits
                        )
                        for candidate in candidates[l1_distances <= 2 * max_edits]
                    )
                for key in segment_keys[line]:
                    index[block[line], key].append(line)
        yield batch.select(_DIGEST_COLUMNS).filter(is_near_duplicate)
