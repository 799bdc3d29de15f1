from itertools import combinations

import numpy as np
import pytest

from feedgauge.llm import queries, queries_sql
from feedgauge.llm.minhash import (
    Similarity,
    drop_near_duplicates,
    near_duplicates,
    sketch_texts,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    connect_duckdb,
    documents,
    replace_words,
    prose,
    with_conflicting_columns,
    tokenize,
)


def shingles(text, size):
    words = tokenize(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def test_query_matches_sql(spark, small_dir):
    expected = connect_duckdb(small_dir).sql(queries_sql.TEXT_GROUPS_SQL).fetchall()
    assert_same_rows(queries.text_near_duplicates(spark, small_dir), expected)
    assert not all(is_canonical for *_, is_canonical in expected)


def test_skewed_buckets_preserve_connected_components(build):
    cluster = [replace_words(prose(0, 200), seed % 6, seed) for seed in range(150)]
    variants = [
        replace_words(text, 2, 1000 + seed) for seed, text in enumerate(cluster[:60])
    ]
    chain = [prose(1, 200)]
    for step in range(25):
        chain.append(replace_words(chain[-1], 3, 2000 + step))
    texts = [
        *cluster,
        *variants,
        *chain,
        *(f"{prose(2, 70)} {prose(seed, 25)}" for seed in range(10, 50)),
    ]
    sets = [shingles(text, 5) for text in texts]
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    expected = find_connected_components(range(len(sets)), edges)

    actual = near_duplicates(documents(build, enumerate(texts)), block_rows=16)

    assert_same_rows(
        actual,
        [
            (doc_id, len(sets[doc_id]), root, doc_id == root)
            for doc_id, root in expected.items()
        ],
    )
    assert 50 < len(set(expected.values())) < 150


def test_edge_case_rows_and_threshold_boundary(build):
    words = [f"w{i}" for i in range(22)]
    long_text = prose(3, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (None, "one two"),
            (4, "One\ttwo"),
            (5, "one two "),
            (6, "É"),
            (7, "é"),
        ],
        *[(10, " ".join(words)), (11, " ".join(words[:19])), (12, " ".join(words[4:]))],
        *[
            (20, long_text),
            (-21, replace_words(long_text, 30, 0)),
            (30, "a repeated row"),
            (30, "a repeated row"),
        ],
    ]
    actual = near_duplicates(
        with_conflicting_columns(documents(build, rows)), Similarity(3, 0.85)
    )
    roots = {5: 4, 11: 10, 20: -21}
    expected = [
        (doc_id, len(shingles(text, 3)), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)


def test_deduplication_keeps_one_row_per_group(build):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (2, replace_words(prose(1), 1, 0)),
        (3, prose(3)),
        (4, None),
        (None, prose(3)),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(build, rows))
    )
    assert_same_rows(
        deduplicated, with_conflicting_columns(documents(build, [rows[0], *rows[3:]]))
    )


def test_exact_duplicates_are_compared_once(build):
    rows = [*[(1, prose(1))] * 5000, (2, replace_words(prose(1), 1, 0))]
    actual = near_duplicates(documents(build, rows), block_rows=4)
    assert collect_sorted_rows(actual.groupBy("doc_id", "component_id").count()) == [
        (1, 1, 5000),
        (2, 1, 1),
    ]


def test_odd_sketches_estimate_high_jaccard_similarities(build):
    texts = [
        replace_words(prose(0, 1000), n_changes, n_changes) for n_changes in range(25)
    ]
    sketch_df = sketch_texts(
        build.table(enumerate(texts), "id long, text string"), Similarity()
    ).orderBy("id")
    sketches = np.array([row.sketch for row in sketch_df.collect()]).view(np.uint64)
    hamming_distances = np.bitwise_count(sketches ^ sketches[0]).sum(axis=1)
    sets = [shingles(text, 5) for text in texts]
    exact_jaccard = [
        len(shingle_set & sets[0]) / len(shingle_set | sets[0]) for shingle_set in sets
    ]
    assert 1 + np.log(1 - hamming_distances / 256) / 2 == pytest.approx(
        exact_jaccard, abs=0.08
    )


def test_empty_table_has_no_duplicates(build):
    assert collect_sorted_rows(near_duplicates(documents(build, []))) == []
