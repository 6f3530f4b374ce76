"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated before the join. The distinct sets are assigned to tiles by
blocking keys, at least one of which is shared by any two similar sets. Each tile is joined by a
dual traversal of signature trees and emits one row per linked set rather than one per pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct
from xxhash import xxh3_128_digest

from cardlake.frames import stacked
from cardlake.llm.batches import (
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    group_bounds,
    hash_texts,
    mix64,
    counts_to_offsets,
    is_run_start,
    iter_grouped_chunks,
)
from cardlake.llm.components import connected_components, local_connected_components
from cardlake.llm.corpus import (
    DOCUMENT_KEYS,
    store,
    select_texts,
    unnest_extra_columns,
    join_results,
    join_texts,
)
from cardlake.llm.signature_tree import (
    count_common_bits,
    find_similar_pairs,
    token_bitmaps,
)
from cardlake.llm.tiles import (
    BLOCK_BYTES,
    TILE_KEYS,
    CandidateGroups,
    with_candidate_groups,
)
from cardlake.operators.joins import lookup
from cardlake.storage.scratch import ScratchScope

# The two halves of a shingle set's 128-bit digest.
_DIGEST_COLUMNS = ["item", "check"]
_PROFILE_SCHEMA = "doc_id long, edition long, n_shingles long, item long, check long, keys array<long>"
_LINK_SCHEMA = "doc_id long, edition long, root_id long, root_edition long, links long"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Adds or replaces `n_shingles` and `component_id`, the smallest `doc_id` in the document's
    connected component. With `count_links`, also adds `n_links`, the number of other documents it
    links to directly. This requires comparing documents already known to be connected, so disable
    it if a text may have a very large number of variants. `block_bytes` bounds per-task memory and
    does not affect the results.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    `shingle_words` forms one shingle. Null or blank texts have no shingles and no links. Shingles
    are compared by 64-bit hash. See `cardlake.llm.corpus` for null and duplicate ids.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must be from 1 to 100, not {min_percent}")
    settings = {"shingle_words": shingle_words, "min_percent": min_percent}

    def find_edges(tiles: DataFrame) -> DataFrame:
        return store(
            tiles.mapInArrow(partial(_join_tiles, **settings), _LINK_SCHEMA)
        ).selectExpr(
            "struct(doc_id, edition) AS node",
            "struct(root_id AS doc_id, root_edition AS edition) AS root",
            "links",
        )

    with ScratchScope() as scratch:
        profiles = store(
            select_texts(docs).mapInArrow(
                partial(_profile_documents, **settings), _PROFILE_SCHEMA
            )
        )
        distinct_docs = profiles.drop("keys").distinct()
        distinct_sets = store(
            distinct_docs.groupBy(*_DIGEST_COLUMNS, "n_shingles").agg(
                F.min(struct(*DOCUMENT_KEYS)).alias("node"),
                F.count("*").alias("copies"),
            )
        )

        postings = profiles.select(explode("keys").alias("key"), "item")
        candidates = with_candidate_groups(
            distinct_sets.select("item", "node.*", "copies"), postings
        )
        groups = CandidateGroups(
            join_texts(docs, candidates), DOCUMENT_KEYS, block_bytes
        )

        if count_links:
            edges = find_edges(
                groups.tiles_of_open_pairs(groups.members, is_settled=lit(False))
            )
            link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
            components = link_counts.join(connected_components(edges), "node", "left")
        else:
            components = _find_component_roots(groups, find_edges)
        set_results = distinct_sets.join(components, "node", "left")
        doc_results = (
            lookup(
                profiles.select(*DOCUMENT_KEYS, *_DIGEST_COLUMNS),
                set_results,
                _DIGEST_COLUMNS,
            )
            .drop(*_DIGEST_COLUMNS)
            .distinct()
        )
        doc_results = scratch.keep(doc_results)

    result_columns = {
        "n_shingles": coalesce("n_shingles", lit(0)),
        "component_id": coalesce("root.doc_id", "node.doc_id", "doc_id"),
    }
    if count_links:
        result_columns["n_links"] = expr("coalesce(copies - 1, 0) + coalesce(links, 0)")
    return unnest_extra_columns(join_results(docs, doc_results), docs, **result_columns)


def _find_component_roots(
    groups: CandidateGroups, find_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find the component `root` of each `node`.

    In oversized groups, pairs within the largest component found so far are skipped.
    """
    roots = connected_components(find_edges(groups.tiles_within_blocks()))
    if not groups.crowded_groups:
        return roots
    oversized = (
        groups.crowd()
        .withColumn("node", struct(*DOCUMENT_KEYS))
        .join(roots, "node", "left")
    )
    oversized = store(oversized.withColumn("root", coalesce("root", "node")))
    largest_component_root = F.max(struct("count", "root"))["root"].alias("largest")
    largest_components = (
        oversized.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(largest_component_root)
    )
    members = lookup(oversized, store(largest_components), ["group"])
    new_edges = find_edges(
        groups.tiles_of_open_pairs(members, col("root") == col("largest"))
    )
    return (
        roots
        if new_edges.isEmpty()
        else connected_components(stacked([roots, new_edges]))
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = TokenizedTexts(pc.ascii_lower(texts))
    # Pad between texts by one shingle width, so a short text's only shingle ends in zeros.
    padded_hashes = np.zeros(
        len(words.codes) + (len(texts) + 1) * shingle_words, np.uint64
    )
    positions = np.arange(len(words.codes)) + words.rows * shingle_words
    padded_hashes[positions] = hash_texts(words.distinct)[words.codes]
    factors = mix64(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
    shingles = sum(
        padded_hashes[i : i - shingle_words] * factor
        for i, factor in enumerate(factors)
    )

    starts = counts_to_offsets(words.counts + shingle_words).tolist()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0).tolist()
    sorted_hashes = (
        np.sort(shingles[start : start + count]) for start, count in zip(starts, counts)
    )
    return [hashes[is_run_start(hashes)] for hashes in sorted_hashes]


def blocking_keys(shingles: np.ndarray, min_percent: int) -> np.ndarray:
    """Compute blocking keys for a non-empty set, such that similar sets share at least one key.

    The hash range is split into more buckets than two similar sets can differ in, and each bucket's
    contents are hashed into a key. Sets that differ in at most d buckets share one of their d + 1
    fullest. Fuller buckets are rarely all boilerplate, which would group unrelated documents. The
    bucket count depends on the bit length of the smaller set's size, so a set may need keys for
    several bucket counts.
    """

    def get_max_differences(size: int) -> int:
        return size * (100 - min_percent) // min_percent

    size = len(shingles)
    min_match_size = -(-size * min_percent // 100)
    keys = []
    for bit_length in range(min_match_size.bit_length(), size.bit_length() + 1):
        max_size = (1 << bit_length) - 1
        num_buckets = get_max_differences(max_size) * 5 // 4 + 1
        bucket_ids = ((shingles >> 32) * num_buckets >> 32).astype(np.intp)
        bucket_hashes = np.arange(
            num_buckets << 32, (num_buckets << 32) + num_buckets, dtype=np.uint64
        )
        np.add.at(bucket_hashes, bucket_ids, shingles)
        size_ranks = 15 - np.minimum(
            np.bincount(bucket_ids, minlength=num_buckets), 15
        ).astype(np.uint64)
        ranked_keys = np.sort(size_ranks << 60 | mix64(bucket_hashes) >> 4)
        keys.append(ranked_keys[: get_max_differences(min(size, max_size)) + 1])
    return np.concatenate(keys).view(np.int64)


def _profile_documents(
    batches: Iterator[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the size, digest and blocking keys of each document's shingle set, if non-empty."""
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"], shingle_words)
        nonempty_rows = [row for row, shingles in enumerate(sets) if len(shingles)]
        if not nonempty_rows:
            continue
        digests = np.frombuffer(
            b"".join(xxh3_128_digest(sets[row]) for row in nonempty_rows), "<i8"
        )
        keys = [blocking_keys(sets[row], min_percent) for row in nonempty_rows]
        yield pa.record_batch(
            {
                **{name: chunk[name].take(nonempty_rows) for name in DOCUMENT_KEYS},
                "n_shingles": [len(sets[row]) for row in nonempty_rows],
                "item": digests[0::2],
                "check": digests[1::2],
                "keys": to_list_array(np.concatenate(keys), list(map(len, keys))),
            }
        )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], shingle_words: int, min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Join each tile and yield every linked set with its local component root and link count."""
    for batch in iter_grouped_chunks(batches, TILE_KEYS):
        sets = shingle_sets(batch["text"], shingle_words)
        copies, block, left_block, right_block = (
            batch[name].to_numpy()
            for name in ("copies", "block", "left_block", "right_block")
        )
        group_ids = batch["earlier_groups"].flatten().to_numpy()
        group_offsets = counts_to_offsets(
            batch["earlier_groups"].value_lengths().to_numpy()
        )
        earlier_groups = [
            group_ids[start:end] for start, end in pairwise(group_offsets)
        ]

        roots, link_counts = np.arange(len(batch)), np.zeros(len(batch), np.int64)
        for tile in group_bounds(batch, TILE_KEYS):
            join_sides = (
                np.flatnonzero(block[tile] == side_block[tile])
                for side_block in (left_block, right_block)
            )
            left, right = find_similar_pairs(sets[tile], *join_sides, min_percent)
            if not len(left):
                continue
            earlier_group_bitmaps = token_bitmaps(earlier_groups[tile])
            is_new_pair = (
                count_common_bits(
                    earlier_group_bitmaps, earlier_group_bitmaps, left, right
                )
                == 0
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
            roots[tile] = tile.start + local_connected_components(
                tile.stop - tile.start, left, right
            )
            np.add.at(link_counts[tile], left, copies[tile][right])
            np.add.at(link_counts[tile], right, copies[tile][left])

        columns = {name: batch[name] for name in DOCUMENT_KEYS}
        columns["root_id"], columns["root_edition"] = (
            batch[name].take(roots) for name in DOCUMENT_KEYS
        )
        yield pa.record_batch({**columns, "links": link_counts}).filter(link_counts > 0)
