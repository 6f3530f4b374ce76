"""Approximate nearest neighbour search using an inverted multi-index with exact reranking.

Each vector is assigned to a cell. Cells are concatenated and split into equal-sized shards, so a
large cell spans several shards. Each query selects its nearest cells, is routed only to the shards
that contain them, and is streamed against those shards' entries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    forall,
    isnotnull,
    row_number,
)
from pyspark.sql.types import StructType

from cardlake.frames import empty_dataframe, stacked
from cardlake.llm.batches import (
    to_list_array,
    enumerate_groups,
    group_bounds,
    counts_to_offsets,
)
from cardlake.llm.corpus import store
from cardlake.llm.multi_index import MultiIndex
from cardlake.llm.sampling import bounded_sample

SAMPLE_ROWS = 20_000
SHARD_BYTES = 32 << 20

_MIN_ENTRIES_PER_NEIGHBOUR = 100
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
_NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class _ShardLayout:
    """Maps cells to shards of `shard_rows` rows. Cell c spans `bounds[c]` to `bounds[c + 1]`."""

    bounds: np.ndarray
    shard_rows: int

    def by_shard(self, cells: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Group sorted, non-empty cells by shard, returning the shard ids and their cell lists."""
        first_shard = self.bounds[cells] // self.shard_rows
        last_shard = (self.bounds[cells + 1] - 1) // self.shard_rows
        cell_idx, shard_offset = enumerate_groups(last_shard - first_shard + 1)
        shards, counts = np.unique(
            first_shard[cell_idx] + shard_offset, return_counts=True
        )
        return shards, to_list_array(cells[cell_idx].astype(np.int32), counts)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    centroids: int = 64,
    sample_rows: int = SAMPLE_ROWS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find each query's approximate k nearest vectors. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, `rank` (1-based, ties broken by lower id), `vec_id` and `score`, the
    Euclidean distance in double precision. A query never matches its own id. A sample of at most
    `sample_rows` vectors is used to fit `centroids` centroids per half and to tune the search depth
    for the target `recall`; a recall of 1 is an exhaustive search. All vectors are indexed.

    Rows are skipped if the id is null or the vector is null, all zeros, has a null or non-finite
    component, or differs from the most common dimension. For duplicate ids, the smallest distance
    is used. Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return empty_dataframe(spark, StructType.fromDDL(_NEIGHBOUR_SCHEMA))
    dimensions, num_vectors = most_common
    has_expected_size = F.size("embedding") == dimensions
    vectors = vectors.filter(has_expected_size)
    queries = queries.filter(has_expected_size)

    sample = _to_matrix(
        bounded_sample(vectors, "vec_id", sample_rows).toArrow()["embedding"]
    )
    index = MultiIndex.fit(sample, centroids)
    scan_fraction = index.share_for_recall(sample, k, recall)
    num_candidates = max(scan_fraction * num_vectors, _MIN_ENTRIES_PER_NEIGHBOUR * k)

    def assign_cells(embeddings: pa.Array) -> pa.Array:
        return pa.array(index.cells_of(_to_matrix(embeddings)), pa.int32())

    indexed_vectors = store(
        vectors.withColumn("cell", arrow_udf(assign_cells, "int")("embedding"))
    )
    cell_sizes = np.zeros(index.centroids**2, np.int64)
    for cell, size in indexed_vectors.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    num_shards = max(
        ceil(num_vectors * dimensions * 8 / shard_bytes),
        spark.sparkContext.defaultParallelism,
    )
    layout = _ShardLayout(counts_to_offsets(cell_sizes), ceil(num_vectors / num_shards))

    cell_ranges = {
        "cell": np.arange(len(cell_sizes)),
        "first": layout.bounds[:-1],
        "size": cell_sizes,
    }
    entries = indexed_vectors.join(
        broadcast(spark.createDataFrame(pa.table(cell_ranges))), "cell"
    ).selectExpr(
        f"(first + pmod(xxhash64(vec_id), size)) DIV {layout.shard_rows} AS shard",
        "false AS is_query",
        "vec_id",
        "embedding",
        "array(cell) AS cells",
    )
    route_queries = partial(
        _probes, index=index, layout=layout, entries=ceil(num_candidates)
    )
    probes = queries.mapInArrow(route_queries, entries.schema.toNullable())
    candidates = (
        stacked([entries, probes])
        .repartition("shard")
        .sortWithinPartitions("shard", "is_query", col("cells")[0])
        .mapInArrow(partial(_rerank, k=k), _CANDIDATE_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return df.selectExpr("bigint(vec_id) AS vec_id", "embedding AS embedding").filter(
        isnotnull("vec_id") & is_finite & is_nonzero
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy()
    return values.astype(np.float64).reshape(len(embeddings), -1)


def _probes(
    batches: Iterator[pa.RecordBatch],
    index: MultiIndex,
    layout: _ShardLayout,
    entries: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, listing the cells to probe in that shard."""
    cell_sizes = np.diff(layout.bounds).tolist()
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch["embedding"])):
            shards, cells = layout.by_shard(
                np.sort(index.cells_to_probe(query, cell_sizes, entries))
            )
            replicas = batch.take(np.full(len(shards), row))
            yield pa.record_batch(
                {
                    "shard": shards,
                    "is_query": np.ones(len(shards), bool),
                    "vec_id": replicas["vec_id"],
                    "embedding": replicas["embedding"],
                    "cells": cells,
                }
            )


class _Shard:
    """The index entries of one shard, sorted by cell."""

    def __init__(self, entries: pa.RecordBatch):
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = _to_matrix(entries["embedding"])
        self._cells = entries["cells"].flatten().to_numpy()

    def nearest(
        self, query_id: int, query: np.ndarray, cells: np.ndarray, k: int
    ) -> dict:
        """Return an id-to-distance mapping of the k nearest entries in the given cells."""
        rows = np.flatnonzero(
            np.isin(self._cells, cells, kind="table") & (self._ids != query_id)
        )
        distances = np.sqrt(np.square(self._vectors[rows] - query).sum(axis=1))
        neighbours: dict[int, float] = {}
        for idx in np.lexsort((self._ids[rows], distances)):
            neighbours.setdefault(self._ids[rows[idx]], distances[idx])
            if len(neighbours) == k:
                break
        return neighbours


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top k entries per shard. A shard's entries must precede its queries."""
    runs = (
        batch[rows]
        for batch in batches
        for rows in group_bounds(batch, ["shard", "is_query"])
    )
    for _, shard_runs in groupby(runs, lambda run: run["shard"][0]):
        entries, shard = [], None
        for run in shard_runs:
            if not run["is_query"][0].as_py():
                entries.append(run)
            elif entries:
                shard = shard or _Shard(pa.concat_batches(entries))
                yield _search_shard(shard, run, k)


def _search_shard(shard: _Shard, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    results = [
        shard.nearest(query_id, query, cells.values.to_numpy(), k)
        for query_id, query, cells in zip(
            query_ids, _to_matrix(queries["embedding"]), queries["cells"]
        )
    ]
    return pa.record_batch(
        {
            "query_id": np.repeat(query_ids, list(map(len, results))),
            "vec_id": np.array(
                [vec_id for neighbours in results for vec_id in neighbours], np.int64
            ),
            "score": np.array(
                [score for neighbours in results for score in neighbours.values()],
                np.float64,
            ),
        }
    )
