"""Near-duplicate embedding detection using an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector has its own codebook, and a pair of codes identifies a cell, so a thousand centroids per half give
a million cells. A vector is a member of its nearest (primary) cell and also probes the neighbouring cells that may
contain its near duplicates. Candidate pairs within a cell are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import Batches, to_matrix, rebatch_by_group
from feedgauge.llm.components import merge_labels, with_components
from feedgauge.llm.tables import hash_sample, skew_join, stored, with_canonical_id
from feedgauge.llm.vectors import (
    is_finite_vector,
    k_means,
    deduplicate_by_id,
    sample_matrix,
    squared_distances,
)

CALIBRATION_TRIALS = 20_000
MAX_BATCH_ROWS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probing margin, `slack`: the extra squared distance allowed beyond the primary cell's."""

    first: np.ndarray
    second: np.ndarray
    slack: float = 0.0

    def half_distances(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        split_idx = self.first.shape[1]
        return squared_distances(
            unit_vectors[:, :split_idx], self.first
        ), squared_distances(unit_vectors[:, split_idx:], self.second)

    def traverse(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the multi-sequence algorithm on all rows at once, yielding the active rows and the next cell for each.

        The codes of both halves are sorted by distance. For each first code, the frontier holds the nearest second code
        not yet paired with it. The next cell is the nearest one on the frontier.
        """
        half_dists = self.half_distances(unit_vectors)
        first_codes, second_codes = (
            np.argsort(dists, axis=1, kind="stable") for dists in half_dists
        )
        first_dists, second_dists = (np.sort(dists, axis=1) for dists in half_dists)
        second_dists = np.column_stack(
            [second_dists, np.full(len(unit_vectors), np.inf)]
        )
        max_distances = first_dists[:, 0] + second_dists[:, 0] + self.slack
        frontier = np.zeros(first_dists.shape, np.intp)
        active = np.arange(len(unit_vectors))
        for step in count(1):
            distances = (
                first_dists[active, :step]
                + second_dists[active[:, None], frontier[active, :step]]
            )
            in_range = distances.min(axis=1) <= max_distances[active]
            active = active[in_range]
            ranks = distances.argmin(axis=1)[in_range]
            if not len(active):
                return
            yield active, first_codes[active, ranks] * len(self.second) + second_codes[
                active, frontier[active, ranks]
            ]
            frontier[active, ranks] += 1


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    target_recall: float = 0.995,
    cell_rows: int = 64,
    block_rows: int = 1024,
    sample_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Find near duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if the index makes them a candidate pair, they match on the column `within`, and their
    double-precision cosine similarity is at least `threshold`. A pair exactly at the threshold becomes a candidate with
    probability `target_recall`, and more similar pairs with higher probability. Each connected component is identified
    by its smallest id, and that vector is kept. The index is fitted on at most `sample_rows` vectors, targets about
    `cell_rows` per cell, and covers every vector. Cells are never truncated: large ones are compared in blocks of
    `block_rows`, which emit link counts and spanning edges rather than every pair.

    Rows are kept without links if the vector is null, zero or has a null or non-finite element, or if the id or the
    `within` value is null. Vectors of different dimensions are never linked. Exact duplicates are always linked, and
    are searched only once. Rows with the same id are deduplicated to the greatest vector and get the same result. Empty
    input returns no rows, and other columns are ignored.
    """
    valid_vectors = with_canonical_id(stored(_filter_valid_vectors(vectors, within)))
    distinct_vectors = valid_vectors.filter(F.col("id") == F.col("first_id")).select(
        "id", "part", "copies", "vector"
    )
    num_rows, dim = distinct_vectors.agg(
        F.count("*"), F.zeroifnull(F.max(F.size("vector")))
    ).first()
    num_centroids = min(
        math.ceil(math.sqrt(num_rows / cell_rows)), math.ceil(sample_rows / 16)
    )
    index = fit_index(
        sample_matrix(distinct_vectors, dim, sample_rows, seed),
        num_centroids,
        threshold,
        target_recall,
        seed,
    )
    matches = stored(
        _verify_candidates(
            _build_tiles(distinct_vectors, index, dim, block_rows), threshold
        )
    )

    match_counts = matches.groupBy(F.col("id").alias("first_id")).agg(
        F.sum("partners").alias("partners")
    )
    n_links = F.zeroifnull("partners") + F.col("copies") - 1
    degrees = valid_vectors.join(match_counts, "first_id", "left").select(
        F.col("id").alias("vec_id"), n_links.alias("n_links")
    )
    edges = (
        matches.select("id", "root")
        .union(valid_vectors.select("id", "first_id"))
        .filter(F.col("id") != F.col("root"))
    )
    link_counts = vectors.select(F.col("vec_id").cast("long")).join(
        degrees.filter(F.col("n_links") > 0), "vec_id", "left"
    )
    return with_components(link_counts.fillna(0, ["n_links"]), "vec_id", stored(edges))


def measure_recall(
    vectors: DataFrame,
    duplicates: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    probes: int = 2000,
) -> float:
    """Estimate the link recall of `duplicates` against a brute-force search for `probes` sampled vectors.

    Return 1 if the sampled vectors have no true links.
    """
    valid_vectors = stored(_filter_valid_vectors(vectors, within))
    sample_df = stored(hash_sample(valid_vectors, probes, ["id"]))
    sample_table = sample_df.toArrow()
    dim = sample_df.agg(F.zeroifnull(F.max(F.size("vector")))).first()[0]
    ids = sample_table["id"].to_numpy()
    blocking_keys = sample_table["part"].to_numpy()
    matrix = to_matrix(sample_table["vector"].combine_chunks(), dim)

    def count_links(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            is_comparable = (batch["part"].to_numpy()[:, None] == blocking_keys) & (
                batch["id"].to_numpy()[:, None] != ids
            )
            is_similar = (
                _cosine_similarities(to_matrix(batch["vector"], dim), matrix)
                >= threshold
            )
            yield pa.record_batch(
                {"links": [np.count_nonzero(is_comparable & is_similar)]}
            )

    num_true_links = (
        valid_vectors.mapInArrow(count_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    sample_results = duplicates.join(
        F.broadcast(sample_df.select(F.col("id").alias("vec_id"))), "vec_id"
    )
    return (
        sample_results.distinct().agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def fit_index(
    sample: np.ndarray,
    num_centroids: int,
    threshold: float,
    target_recall: float,
    seed: int,
) -> MultiIndex:
    """Fit up to `num_centroids` per half, and calibrate the slack to reach `target_recall` for pairs at `threshold`.

    If two centroids are within near-duplicate distance, the later one is pruned, as both would have to be probed.
    """
    unit_vectors = _l2_normalize(sample)
    halves = np.split(unit_vectors, [unit_vectors.shape[1] // 2], axis=1)
    index = MultiIndex(
        *(
            _prune_close_centroids(k_means(half, num_centroids, seed), 1 - threshold)
            for half in halves
        )
    )
    if not len(unit_vectors):
        return index
    rng = np.random.default_rng(seed)
    required_slacks = []
    for _ in range(CALIBRATION_TRIALS // MAX_BATCH_ROWS):
        anchors = rng.choice(unit_vectors, MAX_BATCH_ROWS)
        noise = rng.normal(size=anchors.shape)
        orthogonal = _l2_normalize(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        neighbours = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        dist_pairs = zip(
            index.half_distances(anchors), index.half_distances(neighbours)
        )
        required_slacks.append(
            sum(
                dists[np.arange(MAX_BATCH_ROWS), neighbour_dists.argmin(axis=1)]
                - dists.min(axis=1)
                for dists, neighbour_dists in dist_pairs
            )
        )
    return MultiIndex(
        index.first, index.second, float(np.quantile(required_slacks, target_recall))
    )


def _filter_valid_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Keep the vectors eligible for matching, and add a content hash (``digest``) and a blocking key (``part``)."""
    group_key = F.col(within) if within else F.lit(0)
    vector = F.col("embedding")
    is_valid = (
        group_key.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda value: value != 0)
    )
    blocking_key = F.xxhash64(group_key, F.size(vector)).alias("part")
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), blocking_key
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(field), "part", "vector").alias(field)
            for field in ("high", "low")
        )
    )
    return deduplicate_by_id(valid_vectors).withColumn("digest", digest)


def _build_tiles(
    distinct_vectors: DataFrame, index: MultiIndex, dim: int, block_rows: int
) -> DataFrame:
    """Build tiles that pair each block of a cell's members with itself or a later block of members or probing vectors.

    A vector only probes cells with a higher id than its primary cell, so no pair is compared twice.
    """

    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            traversal = index.traverse(_l2_normalize(to_matrix(batch["vector"], dim)))
            _, primary_cells = next(traversal)
            cells = [[primary_cell] for primary_cell in primary_cells.tolist()]
            for active, probed_cells in traversal:
                is_higher = probed_cells > primary_cells[active]
                for row, cell in zip(
                    active[is_higher].tolist(), probed_cells[is_higher].tolist()
                ):
                    cells[row].append(cell)
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int64())))

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) / block_rows)

    assigned = stored(
        distinct_vectors.mapInArrow(
            assign_cells,
            f"{distinct_vectors.schema.toNullable().toDDL()}, cells array<long>",
        )
    )
    is_member = F.col("step") == 0
    num_member_blocks = F.col("host_blocks")
    own_block = F.col("block")
    other_block = F.col("other_block")
    entries = assigned.select(
        *distinct_vectors.columns, F.posexplode("cells").alias("step", "cell")
    )
    cell_sizes = entries.groupBy("part", "cell").agg(
        count_blocks(is_member).alias("host_blocks"),
        count_blocks(~is_member).alias("visitor_blocks"),
        F.count("*").alias("rows"),
    )
    # A cell with no members produces no tiles, but still needs skew handling in the join if many vectors probe it.
    cell_sizes = stored(
        cell_sizes.filter(
            F.col("rows") > F.when(num_member_blocks > 0, 1).otherwise(block_rows)
        )
    )
    row_hash = F.xxhash64("id", "cell")
    block = F.when(is_member, F.pmod(row_hash, num_member_blocks)).otherwise(
        num_member_blocks + F.pmod(row_hash, "visitor_blocks")
    )
    paired_blocks = F.sequence(
        F.lit(0),
        num_member_blocks + F.when(is_member, F.col("visitor_blocks")).otherwise(0) - 1,
    )
    return (
        skew_join(entries, cell_sizes, ["part", "cell"], "rows")
        .filter(num_member_blocks > 0)
        .select(
            "*", block.alias("block"), F.explode(paired_blocks).alias("other_block")
        )
        .select(
            *distinct_vectors.columns,
            "cell",
            own_block,
            F.least(own_block, other_block).alias("low"),
            F.greatest(own_block, other_block).alias("high"),
        )
    )


def _verify_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the match count (``partners``) and local component ``root`` of each vector with a match in a tile."""
    tile_keys = ["part", "cell", "low", "high"]

    def verify_tiles(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, tile_keys):
            ids = batch["id"].to_numpy()
            copies = batch["copies"].to_numpy()
            vectors = batch["vector"]
            blocks, low_blocks, high_blocks = (
                batch[name].to_numpy() for name in ("block", "low", "high")
            )
            match_counts = np.zeros(len(ids), np.int64)
            roots = ids.copy()
            for start, end in pairwise(offsets):
                matrix = to_matrix(vectors[start:end], len(vectors[start]))
                left_rows, right_rows = (
                    np.flatnonzero(blocks[start:end] == side[start])
                    for side in (low_blocks, high_blocks)
                )
                is_match = (
                    _cosine_similarities(matrix[left_rows], matrix[right_rows])
                    >= threshold
                ) & (left_rows[:, None] < right_rows)
                if is_match.any():
                    match_counts[start + left_rows] += (
                        is_match @ copies[start + right_rows]
                    )
                    match_counts[start + right_rows] += (
                        copies[start + left_rows] @ is_match
                    )
                    left_idx, right_idx = np.nonzero(is_match)
                    roots[start:end] = ids[
                        start
                        + merge_labels(
                            np.arange(end - start),
                            left_rows[left_idx],
                            right_rows[right_idx],
                        )
                    ]
            yield pa.record_batch(
                {"id": ids, "partners": match_counts, "root": roots}
            ).filter(pa.array(match_counts > 0))

    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "block"
    )
    return sorted_tiles.mapInArrow(verify_tiles, "id long, partners long, root long")


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, MAX_BATCH_ROWS)
        for batch in batches
        for start in range(0, batch.num_rows, MAX_BATCH_ROWS)
    )


def _prune_close_centroids(
    centroids: np.ndarray, min_squared_distance: float
) -> np.ndarray:
    is_separated = squared_distances(centroids, centroids) > min_squared_distance
    selected = [0]
    for candidate in range(1, len(centroids)):
        if is_separated[candidate, selected].all():
            selected.append(candidate)
    return centroids[selected]


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return left @ right.T / np.outer(_l2_norms(left), _l2_norms(right))


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / _l2_norms(matrix)[:, None]


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))[1]
    )


def _l2_norms(matrix: np.ndarray) -> np.ndarray:
    return np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-100)
