import math

import numpy as np

from feedgauge.llm import queries, queries_sql
from feedgauge.llm.embedding_dedup import (
    MultiIndex,
    find_embedding_duplicates,
    measure_recall,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    connect_duckdb,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_vectors(base_vectors, cosine, rng):
    noise = rng.normal(size=base_vectors.shape)
    orthogonal = units(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * base_vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(build, matrix):
    return build.table(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())],
        VECTOR_SCHEMA,
    )


def test_traverse_visits_exactly_the_cells_within_margin_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(6, 2)), rng.normal(size=(5, 3)), 9)
    points = rng.normal(size=(40, 5))
    visited = [[] for _ in points]
    for rows, cells in index.traverse(points):
        for row, cell in zip(rows, cells):
            visited[row].append(cell)
    for cells, first_half_distances, second_half_distances in zip(
        visited, *index.half_distances(points)
    ):
        distances = np.add.outer(first_half_distances, second_half_distances).ravel()
        assert cells == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + 9
        ]


def test_high_recall_just_above_threshold_and_no_matches_below(build):
    rng = np.random.default_rng(1)
    base_vectors = units(rng.normal(size=(2000, 64)))
    above_threshold = rotate_vectors(base_vectors[:1000], 0.98001, rng)
    below_threshold = rotate_vectors(base_vectors[1000:], 0.97999, rng)
    vectors_df = table(
        build, np.vstack([base_vectors, above_threshold, below_threshold])
    )
    result_df = find_embedding_duplicates(vectors_df, cell_rows=4)
    duplicate_rows = [row for row in result_df.collect() if row.n_links]
    assert all(
        row.vec_id % 2000 == row.component_id < 1000 and row.n_links == 1
        for row in duplicate_rows
    )
    assert (
        measure_recall(vectors_df, result_df, probes=4000)
        == len(duplicate_rows) / 2000
        > 0.98
    )


def test_counts_are_exact_when_skewed_cell_is_split_into_blocks(build):
    rng = np.random.default_rng(2)
    base_vectors = units(rng.normal(size=(300, 16)))
    dense_cluster = rotate_vectors(np.repeat(base_vectors[:1], 150, axis=0), 0.985, rng)
    matrix = np.vstack(
        [base_vectors, dense_cluster, dense_cluster[:20], dense_cluster[:5]]
    )
    adjacency = (matrix @ matrix.T >= 0.98) & ~np.eye(len(matrix), dtype=bool)
    roots = find_connected_components(range(len(matrix)), zip(*np.nonzero(adjacency)))
    result_df = find_embedding_duplicates(
        table(build, matrix), target_recall=1, cell_rows=8, block_rows=16
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
            for vec_id, root in roots.items()
        ],
    )


def test_handles_edge_case_vectors(build):
    unmatched_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, math.inf],
        [3, 4, 0],
        [-3, -4],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(unmatched_vectors)
    ]
    unmatched_rows += [
        (10, [3, 4], None),
        (11, [3, 4], None),
        (12, [3, 4], 2),
        (None, [3, 4], 1),
    ]
    duplicate_rows = [
        (20, [3, 4], 1),
        (20, [3, 4], 1),
        (21, [3e200, 4e200], 1),
        (-22, [3e-200, 4.1e-200], 1),
        (23, [3, 4], 1),
    ]
    result_df = find_embedding_duplicates(
        with_conflicting_columns(
            build.table(unmatched_rows + duplicate_rows, VECTOR_SCHEMA)
        ),
        within="label",
    )
    expected_duplicates = [
        (vec_id, 3, -22, vec_id == -22) for vec_id, *_ in duplicate_rows
    ]
    assert_same_rows(
        result_df,
        [(vec_id, 0, vec_id, True) for vec_id, *_ in unmatched_rows]
        + expected_duplicates,
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = (
        connect_duckdb(small_dir).sql(queries_sql.EMBEDDING_GROUPS_SQL).fetchall()
    )
    assert_same_rows(queries.embedding_near_duplicates(spark, small_dir), expected)


def test_empty_table_has_no_duplicates(build):
    assert (
        collect_sorted_rows(find_embedding_duplicates(build.table([], VECTOR_SCHEMA)))
        == []
    )
