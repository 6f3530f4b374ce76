"""Pack documents into fixed-length training sequences with little padding.

`tokenize_and_split` splits tokenized documents into pieces, `pack_pieces` assigns each piece a
sequence and offset, and `assemble_sequences` builds the padded sequences. Assignment uses
shortest-pack-first histogram packing (Krell et al., 2021). The plan is built from the length
histogram alone, so its size and cost depend on the sequence length rather than the corpus size.
"""

import heapq
import json
from collections.abc import Iterator, Mapping
from math import isqrt
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from cardlake.llm.batches import (
    iter_chunks,
    from_byte_buffer,
    enumerate_groups,
    counts_to_offsets,
)
from cardlake.llm.corpus import store
from cardlake.llm.tokenizing import TOKEN_ID_DTYPE, BatchEncoder, build_merge_ranks
from cardlake.operators.ordered import with_preceding_aggregates

SEQUENCE_LENGTH = 2048

# Larger chunks have a higher proportion of repeated words, which makes encoding cheaper.
_CHUNK_BYTES = 8 << 20
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


class Pattern(NamedTuple):
    """A layout shared by `sequences` sequences, stored as `runs` of (piece length, piece count)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def with_piece(self, length: int, num_sequences: int) -> "Pattern":
        """Return a new pattern for `num_sequences` sequences with a piece of `length` appended."""
        last_length, repeats = self.runs[-1]
        if last_length == length:
            return Pattern(
                self.used + length,
                (*self.runs[:-1], (length, repeats + 1)),
                num_sequences,
            )
        return Pattern(self.used + length, (*self.runs, (length, 1)), num_sequences)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into full-length pieces and any remainder.

    Returns `doc_id`, `start` (token offset in the document), `length`, `ids` (little-endian uint32
    values) and `doc_tokens`. A null or empty text produces one piece containing only `end_id`.
    Rows are processed independently, so duplicate rows and null ids pass through. Other columns are
    ignored.
    """
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge_ranks = build_merge_ranks(json.loads(tokenizer.to_str()), tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer, merge_ranks)
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id)
            doc_tokens = np.diff(offsets) + 1
            doc_idx, piece_idx = enumerate_groups(-(-doc_tokens // sequence_length))
            start = piece_idx * sequence_length
            length = np.minimum(doc_tokens[doc_idx] - start, sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "ids": from_byte_buffer(
                        token_ids, counts_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
                    ),
                    "doc_tokens": doc_tokens[doc_idx],
                }
            )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text")
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def shortest_pack_first(
    histogram: Mapping[int, int], sequence_length: int
) -> list[Pattern]:
    """Build packing patterns that exactly cover the pieces in a length-to-count histogram.

    Pieces are packed longest first, each into the shortest open sequence if it fits. Each length
    splits at most one pattern or opens at most two, so there are at most two patterns per length.
    """
    if not all(length and 0 < length <= sequence_length for length in histogram):
        raise ValueError(f"pieces must have 1 to {sequence_length} tokens")
    patterns: list[Pattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].used + length <= sequence_length:
            shortest = heapq.heappop(patterns)
            num_packed = min(remaining, shortest.sequences)
            heapq.heappush(patterns, shortest.with_piece(length, num_packed))
            if num_packed < shortest.sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(sequences=shortest.sequences - num_packed),
                )
            remaining -= num_packed
        max_repeats = sequence_length // length
        for repeats, num_sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and num_sequences:
                heapq.heappush(
                    patterns,
                    Pattern(length * repeats, ((length, repeats),), num_sequences),
                )
    return sorted(patterns, reverse=True)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `start` and `length` columns.

    Sequences are numbered from 0 and filled without gaps. Pieces are ranked within each length, and
    each rank maps to one slot in the packing plan, so duplicate pieces get separate slots. Other
    columns are preserved. Empty input produces an empty result.
    """
    spark = pieces.sparkSession
    pieces = store(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(sequence_length + 1))
    slots = _build_slots(spark, shortest_pack_first(histogram, sequence_length))

    # Lengths can be heavily skewed, so rank the n pieces of each length in about sqrt(n) blocks.
    block_counts = [(length, isqrt(count)) for length, count in histogram.items()]
    block_counts_df = _create_small_dataframe(spark, ["length", "blocks"], block_counts)
    block = pmod(xxhash64("piece.doc_id", "piece.start"), col("blocks")).alias("block")
    keyed_pieces = (
        pieces.select("length", struct("*").alias("piece"))
        .join(broadcast(block_counts_df), "length")
        .select(
            "length",
            "piece",
            struct(block, "piece.doc_id", "piece.start").alias("order"),
        )
    )
    ranked_pieces = with_preceding_aggregates(
        keyed_pieces,
        ["length"],
        "order",
        sums={"rank": lit(1)},
        block=col("order.block"),
    )
    return (
        ranked_pieces.join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, padded to full length, and its `pieces`."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            rpad(
                concatenated_ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _build_slots(spark: SparkSession, patterns: list[Pattern]) -> DataFrame:
    """Return one row per run of each pattern, with the range of piece ranks assigned to it."""
    rows, next_rank, first_sequence = [], {}, 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.sequences
            rows.append(
                (length, first_rank, next_rank[length], repeats, first_sequence, offset)
            )
            offset += length * repeats
        first_sequence += pattern.sequences
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "repeats",
        "first_sequence",
        "first_offset",
    ]
    return _create_small_dataframe(spark, column_names, rows)


def _create_small_dataframe(
    spark: SparkSession, column_names: list[str], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
