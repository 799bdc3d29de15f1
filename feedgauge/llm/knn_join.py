"""Exact top-k inner product search, as a Voronoi k-nearest-neighbour join (based on Lu, Shen, Chen and Ooi, 2012).

An extra coordinate projects the data onto a sphere, where maximum inner product search becomes nearest-neighbour
search. Pivots partition the sphere into cells. Small per-cell summaries bound the search radius of each cell's queries,
and a data row is replicated only to the groups of query cells whose search radius covers it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedgauge.llm.batches import Batches, to_list_column, to_matrix
from feedgauge.llm.tables import stored
from feedgauge.llm.vectors import (
    k_means,
    deduplicate_by_id,
    sample_matrix,
    squared_distances,
)

# Added to every distance bound on the unit sphere to allow for rounding error.
TOLERANCE = 1e-5
# Number of queries that a task scores against its shard at a time.
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class KnnJoinConfig:
    """Join settings: the number of `pivots`, fitted on `sample_rows` vectors, and target query and data rows per task.

    These affect performance only, never the result.
    """

    pivots: int = 256
    sample_rows: int = 8192
    block_queries: int = 2048
    shard_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class _SphericalProjection:
    """Projects queries and data (dimension `width`, max norm `longest`) onto a sphere to get distances to `pivots`."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def lift(self, data: np.ndarray) -> np.ndarray:
        scaled = data / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def data_distances(self, vectors: pa.Array) -> np.ndarray:
        return np.sqrt(
            squared_distances(self.lift(to_matrix(vectors, self.width)), self.pivots)
        )

    def query_distances(self, vectors: pa.Array) -> np.ndarray:
        queries = np.pad(to_matrix(vectors, self.width), [(0, 0), (0, 1)])
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.sqrt(
            squared_distances(queries / np.where(norms > 0, norms, 1), self.pivots)
        )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_own: bool = True,
    layout: KnnJoinConfig = KnnJoinConfig(),
) -> DataFrame:
    """Return the top `k` rows of `data` by inner product for each query, or all rows if there are fewer.

    Both inputs have ``vec_id`` and ``embedding`` columns, and the result has ``query_id``, ``rank``, ``vec_id`` and
    ``score``. If both have integer embeddings, scores are exact integers that saturate at the 64-bit limits; otherwise
    they are doubles. Ties are broken by the smaller id. With `exclude_own`, a query skips the row with its own id.

    Rows are dropped if the id, the vector or any element is null, or if the squared norm is not a finite double.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated to the greatest vector. The result is empty
    if either input is empty, and other columns are ignored.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type, dtype = ("long", np.int64) if is_integral else ("double", np.float64)
    blocks, shards = partition_queries_and_data(
        stored(_filter_valid_vectors(queries, element_type)),
        stored(_filter_valid_vectors(data, element_type)),
        k + exclude_own,
        layout,
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _top_k_in_shard(block, shard.sort_by("id"), k, exclude_own, dtype)

    cogrouped = blocks.groupBy("block", "shard").cogroup(
        shards.groupBy("block", "shard")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, f"query_id long, vec_id long, score {element_type}"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def partition_queries_and_data(
    queries: DataFrame, data: DataFrame, num_neighbours: int, layout: KnnJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Partition materialized DataFrames of ``id`` and ``vector`` into tasks keyed by ``block`` and ``shard``.

    Each query belongs to one block, whose shards contain at least the query's top `num_neighbours` rows, including
    ties. The statistics collected to the driver are bounded by the number of pivots.
    """
    num_rows, dim, max_norm = data.agg(
        F.count("*"), F.max(F.size("vector")), F.sqrt(F.max(_squared_norm()))
    ).first()
    projection = _SphericalProjection(dim or 0, max_norm or 1.0)
    sample = projection.lift(
        sample_matrix(data, projection.width, layout.sample_rows, layout.seed)
    )
    projection = _SphericalProjection(
        projection.width,
        projection.longest,
        k_means(sample, min(layout.pivots, math.isqrt(num_rows)), layout.seed),
    )

    assigned_queries = stored(_with_cell(queries, projection.query_distances))
    query_counts = np.zeros(len(projection.pivots), np.int64)
    cell_radii = np.zeros(len(projection.pivots))
    for cell, num_queries, radius in (
        assigned_queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        query_counts[cell], cell_radii[cell] = num_queries, radius
    pivot_distances = np.sqrt(squared_distances(projection.pivots, projection.pivots))
    search_radii = (
        cell_radii
        + _compute_pivot_radii(
            _with_cell(data, projection.data_distances), pivot_distances, num_neighbours
        )
        + TOLERANCE
    )
    cell_groups = _group_cells(pivot_distances, query_counts, layout.block_queries)
    membership = (cell_groups[:, None] == np.arange(cell_groups.max() + 1)) & (
        query_counts[:, None] > 0
    )

    def assign_groups(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = projection.data_distances(batch["vector"])
            # Two lower bounds: a query lies within its cell's radius, and on its side of the hyperplane between pivots.
            hyperplane_dists = (
                distances**2 - distances.min(axis=1, keepdims=True) ** 2
            ) / 2
            hyperplane_dists /= np.maximum(
                pivot_distances[distances.argmin(axis=1)], 1e-3
            )
            is_candidate = (
                np.maximum(distances - cell_radii, hyperplane_dists) <= search_radii
            ).astype(np.float32) @ membership > 0
            yield batch.append_column(
                "groups",
                to_list_column(
                    np.nonzero(is_candidate)[1].astype(np.int32),
                    is_candidate.sum(axis=1),
                ),
            )

    assigned_data = stored(
        data.mapInArrow(assign_groups, f"{data.schema.toDDL()}, groups array<int>")
    )
    replicated_data = assigned_data.select(
        "id", "vector", F.explode("groups").alias("group")
    )
    rows_per_group = dict(replicated_data.groupBy("group").count().collect())
    num_shards = _lookup_by_index(
        "group",
        [
            math.ceil(rows_per_group.get(g, 1) / layout.shard_rows)
            for g in range(membership.shape[1])
        ],
    )
    block_counts = np.maximum(
        np.ceil(query_counts @ membership / layout.block_queries), 1
    ).astype(np.int64)
    num_blocks = _lookup_by_index("group", block_counts)
    first_block = _lookup_by_index("group", np.cumsum(block_counts) - block_counts)
    grouped_queries = assigned_queries.withColumn(
        "group", _lookup_by_index("cell", cell_groups)
    )
    id_hash = F.xxhash64("id")
    return (
        grouped_queries.select(
            "id",
            "vector",
            (first_block + F.pmod(id_hash, num_blocks)).alias("block"),
            F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard"),
        ),
        replicated_data.select(
            "id",
            "vector",
            F.explode(F.sequence(first_block, first_block + num_blocks - 1)).alias(
                "block"
            ),
            F.pmod(id_hash, num_shards).alias("shard"),
        ),
    )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    vector = F.col("embedding").cast(f"array<{element_type}>").alias("vector")
    typed_vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), vector)
    return deduplicate_by_id(typed_vectors.filter(_squared_norm() < math.inf))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _lookup_by_index(index_col: str, values: list[int] | np.ndarray) -> Column:
    """Return the element of `values` at the index given by the column `index_col`."""
    return F.get(F.lit(np.asarray(values, np.int64)), F.col(index_col).cast("int"))


def _with_cell(
    df: DataFrame, distance_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = distance_fn(batch["vector"])
            assigned = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield assigned.append_column("distance", pa.array(distances.min(axis=1)))

    return df.mapInArrow(
        assign_cells, f"{df.schema.toDDL()}, cell long, distance double"
    )


def _compute_pivot_radii(
    data: DataFrame, pivot_distances: np.ndarray, num_neighbours: int
) -> np.ndarray:
    """Return a radius per pivot that covers at least `num_neighbours` data rows, using the rows nearest each pivot."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    summary = (
        data.select("cell", "distance", rank.alias("place"))
        .filter(F.col("place") <= num_neighbours)
        .toArrow()
    )
    if summary.num_rows < num_neighbours:
        return np.full(len(pivot_distances), np.inf)
    cells = summary["cell"].to_numpy()
    distances = summary["distance"].to_numpy()
    return np.array(
        [
            np.partition(pivot_row[cells] + distances, num_neighbours - 1)[
                num_neighbours - 1
            ]
            for pivot_row in pivot_distances
        ]
    )


def _group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, block_queries: int
) -> np.ndarray:
    """Return each cell's group id, greedily packing the largest remaining cell and its nearest cells into a block."""
    groups = np.zeros(len(query_counts), np.int64)
    remaining = np.flatnonzero(query_counts)
    group_id = 0
    while len(remaining):
        remaining = remaining[
            np.argsort(
                pivot_distances[remaining[query_counts[remaining].argmax()], remaining],
                kind="stable",
            )
        ]
        num_cells = max(
            np.searchsorted(
                np.cumsum(query_counts[remaining]), block_queries, side="right"
            ),
            1,
        )
        groups[remaining[:num_cells]] = group_id
        remaining = remaining[num_cells:]
        group_id = group_id + 1
    return groups


def _top_k_in_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own: bool, dtype: type
) -> pa.Table:
    """Return the top-`k` candidates in `shard` for each query in `block`. The shard must be sorted by id."""
    data_ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    vectors = shard["vector"].combine_chunks()
    dim = int(vectors.value_lengths().to_numpy().max(initial=0))
    data, queries = to_matrix(vectors, dim, dtype), to_matrix(
        block["vector"].combine_chunks(), dim, dtype
    )
    # Matrix multiplication is much faster in float64, and exact for integers as long as no sum can reach 2^53.
    if (
        dim
        * math.prod(
            float(np.abs(matrix, dtype=np.float64).max(initial=0))
            for matrix in (data, queries)
        )
        < 2**53
    ):
        data, queries = data.astype(np.float64), queries.astype(np.float64)
    min_score = np.iinfo(np.int64).min if data.dtype == np.int64 else -np.inf
    num_candidates = min(k + exclude_own, len(data_ids))
    top_ids = np.empty((len(queries), num_candidates), np.int64)
    top_scores = np.empty((len(queries), num_candidates), dtype)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        scores = _inner_products(queries[start : start + QUERY_BATCH_SIZE], data)
        rows = np.arange(len(scores))
        for rank in range(num_candidates):
            best_idx = scores.argmax(axis=1)
            top_ids[start + rows, rank], top_scores[start + rows, rank] = (
                data_ids[best_idx],
                scores[rows, best_idx],
            )
            scores[rows, best_idx] = min_score
    repeated_query_ids = np.repeat(query_ids, num_candidates)
    candidates = pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": top_ids.ravel(),
            "score": top_scores.ravel(),
        }
    )
    return (
        candidates.filter(pa.array(repeated_query_ids != top_ids.ravel()))
        if exclude_own
        else candidates
    )


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    if data.dtype != np.int64:
        return queries @ data.T
    # Intermediate integer overflow wraps around, so the sum is exact whenever the final result fits in int64.
    approx_scores = queries.astype(np.float64) @ data.astype(np.float64).T
    int64_max = np.iinfo(np.int64).max
    return np.select(
        [approx_scores >= int64_max, approx_scores <= -int64_max],
        [int64_max, -int64_max],
        queries @ data.T,
    )
