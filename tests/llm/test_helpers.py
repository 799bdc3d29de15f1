import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.llm.batches import split_batches_by_bytes, rebatch_by_group
from feedgauge.llm.components import connected_components
from feedgauge.llm.numbering import KeyIndexer
from feedgauge.llm.tables import (
    find_count_cutoff,
    skew_join,
    stored,
    with_canonical_id,
    with_prefix_sums,
)
from feedgauge.llm.words import hash_words
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import find_connected_components, tokenize


@pytest.fixture
def shuffling(spark):
    """Return a session with a zero broadcast limit and AQE disabled, so Spark does not rebalance skewed partitions."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@settings(deadline=None)
@given(st.lists(st.text("aAb\0É \t\x0b\x1c\xa0", max_size=60), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [tokenize(text) for text in texts]
    result = hash_words([text.encode() for text in texts])
    assert [end - start for start, end in pairwise(result.bounds)] == list(
        map(len, expected)
    )
    word_hash_pairs = set(zip(sum(expected, []), result.hashes))
    assert (
        len(word_hash_pairs)
        == len({word for word, _ in word_hash_pairs})
        == len(set(result.hashes))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4), st.integers(1, 6))
def test_rebatch_by_group_does_not_split_groups(keys, batch_rows, min_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_rows)
    rebatched = rebatch_by_group(batches, ["key"], min_rows)
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, bounds in rebatched
        for start, end in pairwise(bounds)
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_split_batches_by_bytes_keeps_texts_intact():
    texts = ["a" * 5000, None, "", "b" * 900, "c"]
    slices = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(slices, []) == texts and slices[0] == texts[:1]


def test_connected_components_merge_across_partitions(build):
    nodes = random.Random(0).sample(range(-200, 200), 400)
    chain_edges = pairwise(nodes[:150])
    star_edges = [(nodes[150], leaf) for leaf in nodes[151:300]]
    edges = [*chain_edges, *star_edges, (500, 500), (7000, 6000)]
    random.Random(1).shuffle(edges)
    result_df = connected_components(
        build.table(edges * 2, "id long, root long").repartition(8), links_per_task=80
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_prefix_sums_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(300).withColumn("group", F.when(F.col("id") % 10 == 0, "rare"))
    actual = with_prefix_sums(
        df, ["id"], {"before": F.col("id")}, by=["group"]
    ).collect()
    expected = {
        i: sum(j for j in range(i) if (j % 10 == 0) == (i % 10 == 0))
        for i in range(300)
    }
    assert {row.id: row.before for row in actual} == expected


def test_with_canonical_id_spreads_hot_key_across_partitions(shuffling):
    digest = F.when(F.col("id") < 6000, -1).otherwise(F.floor(F.col("id") / 2))
    result_df = with_canonical_id(
        stored(shuffling.range(8001).withColumn("digest", digest))
    )
    actual = {row.id: (row.first_id, row.copies) for row in result_df.collect()}
    assert actual == {
        i: (0, 6000) if i < 6000 else (i - i % 2, 2) for i in range(8000)
    } | {8000: (8000, 1)}
    assert (
        max(
            size
            for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8001 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_matches_regular_join(shuffling, how):
    join_key = F.when(F.col("id") < 200, 0).when(F.col("id") < 290, F.col("id") % 60)
    df = shuffling.range(300).withColumn("key", join_key)
    counts_df = stored(df.groupBy("key").count().filter(F.col("count") > 1))
    result_df = skew_join(df, counts_df, ["key"], "count", how)
    assert (
        result_df.sort("id").collect()
        == df.join(counts_df, "key", how).sort("id").collect()
    )


def test_connected_components_resolve_high_degree_node_without_broadcast(shuffling):
    edges_df = shuffling.createDataFrame(
        [(leaf, 5) for leaf in range(6, 300)] + [(5, 3), (3, 1)], "id long, root long"
    )
    result_df = connected_components(edges_df.repartition(8), links_per_task=40)
    assert sorted(result_df.collect()) == [(node, 1) for node in [3, *range(5, 300)]]


def test_key_indices_are_stable_as_keys_are_added():
    rng = np.random.default_rng(0)
    keys = np.concatenate(
        [np.arange(-50_000, 50_000), rng.integers(-(2**63), 2**63 - 1, 100_000)]
    )
    indexer, expected = KeyIndexer(), {}
    assert set(indexer.find(keys)) == {-1}
    for size in (0, 10, 20_000, 20_000, 150_000):
        batch = rng.choice(keys, size)
        assert indexer.add(batch).tolist() == [
            expected.setdefault(key, len(expected)) for key in batch.tolist()
        ]
    assert indexer.keys.tolist() == list(expected)
    for instance in (indexer, KeyIndexer(indexer.keys)):
        assert instance.find(keys).tolist() == [
            expected.get(key, -1) for key in keys.tolist()
        ]


def test_count_cutoff_does_not_split_ties(build):
    counts_df = build.table([(9, 1), (4, 1), (4, 2), (1, 1)], "count long, width int")
    assert [
        find_count_cutoff(counts_df, F.col("width"), capacity)
        for capacity in (0, 1, 3, 4, 5)
    ] == [9, 4, 4, 1, 0]
