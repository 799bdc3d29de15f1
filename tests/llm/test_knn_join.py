import math

import numpy as np
import pytest

from feedgauge.llm import queries, queries_sql
from feedgauge.llm.knn_join import (
    KnnJoinConfig,
    partition_queries_and_data,
    top_inner_products,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import connect_duckdb, with_conflicting_columns

INTEGERS, DOUBLES = (
    f"vec_id long, embedding array<{element_type}>"
    for element_type in ("long", "double")
)
SMALL_TASK_LAYOUT = KnnJoinConfig(pivots=24, block_queries=12, shard_rows=60)


def clipped_dot_product(query, vector, max_abs=2**63 - 1):
    return max(min(sum(a * b for a, b in zip(query, vector)), max_abs), -max_abs)


def brute_force_knn(query_rows, data, k):
    neighbors = []
    for query_id, query in query_rows:
        scores = sorted(
            (-clipped_dot_product(query, vector), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return neighbors


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = 1000 * np.vstack([np.eye(6), -np.eye(6)])
    return list(
        enumerate(
            (np.repeat(centroids, 50, axis=0) + rng.integers(-20, 20, (600, 6)))
            .astype(int)
            .tolist()
        )
    )


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.nearest_embeddings(spark, small_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        result_df,
        connect_duckdb(small_dir).sql(queries_sql.NEAREST_EMBEDDINGS_SQL).fetchall(),
    )


def test_pruning_matches_brute_force_with_clusters_and_many_ties(build):
    data = [
        *make_clustered_vectors(),
        *((vec_id, [700, 700, 0, 0, 0, 0]) for vec_id in range(-300, 0)),
        (900, [3, 0, 0, 0, 0, 1]),
    ]
    result_df = top_inner_products(
        build.table(data[::6], INTEGERS),
        build.table(data, INTEGERS),
        5,
        layout=SMALL_TASK_LAYOUT,
    )
    assert_same_rows(result_df, brute_force_knn(data[::6], data, 5))


def test_rows_are_replicated_only_to_candidate_blocks(build):
    data_df = build.table(make_clustered_vectors(), "id long, vector array<long>")
    blocks_df, shards_df = partition_queries_and_data(
        data_df.filter("id % 5 = 0"), data_df, 6, SMALL_TASK_LAYOUT
    )
    assert (
        shards_df.count()
        < 0.25 * data_df.count() * blocks_df.select("block").distinct().count()
    )


def test_handles_edge_case_integer_vectors(build):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**30 + 1, 3]),
        (4, [0, 0]),
        (5, []),
        (6, [-1, 2, 3]),
    ]
    valid_rows += [(10, [2**62, 7]), (11, [-(2**63)])]
    df = with_conflicting_columns(
        build.table(
            [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [1, 1])],
            INTEGERS,
        )
    )
    assert_same_rows(
        top_inner_products(df, df, 9, layout=KnnJoinConfig(shard_rows=1)),
        brute_force_knn(valid_rows, valid_rows, 9),
    )


def test_supports_double_vectors_and_separate_query_table(build):
    data_df = build.table(
        [(1, [0.5, 1]), (2, [1, 0.25]), (3, [math.nan, 1]), (4, [math.inf, 1])], DOUBLES
    )
    result_df = top_inner_products(
        build.table([(1, [1, 2])], INTEGERS), data_df, 3, exclude_own=False
    )
    assert collect_sorted_rows(result_df) == [(1, 1, 1, 2.5), (1, 2, 2, 1.5)]


@pytest.mark.parametrize(
    ("asked", "data"),
    [([], [(1, [1])]), ([(1, [1])], [])],
    ids=["no queries", "no data"],
)
def test_returns_no_rows_when_either_input_is_empty(build, asked, data):
    assert (
        collect_sorted_rows(
            top_inner_products(
                build.table(asked, INTEGERS), build.table(data, INTEGERS), 5
            )
        )
        == []
    )
