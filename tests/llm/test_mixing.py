from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import queries
from feedgauge.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    get_query_plan,
    prose,
    with_conflicting_columns,
    tokenize,
)

EDGE_CASE_ROWS = [
    *((doc_id, prose(doc_id, 20 + doc_id), "hot") for doc_id in range(60)),
    *[
        (100, "a\tb\n\nc", "Z"),
        (101, prose(1, 50_000), "\U0001f600"),
        (102, prose(2, 300), "～"),
    ],
    *[
        (103, prose(3, 9000), None),
        (None, prose(4, 9000), None),
        (104, None, "empty"),
        (105, " ", ""),
    ],
    *[(106, prose(5, 4000), "repeats")] * 5,
]


def compute_reference_targets(sizes, pattern=(5, 2, 1), max_epochs=3):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: pattern[rank % len(pattern)] for rank, source in enumerate(sources)
    }
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_epochs * sizes[source]
            del weights[source]


def totals(pairs):
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def assert_meets_targets(plan, rows):
    sizes = totals((source, len(tokenize(text))) for _, text, source in rows)
    targets = compute_reference_targets(sizes)
    assert collect_sorted_rows(row[:2] for row in plan) == collect_sorted_rows(
        (doc_id, len(tokenize(text))) for doc_id, text, _ in rows
    )
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
    assert dict(totals((row.source, row.taken) for row in plan)) == pytest.approx(
        targets, abs=0.5
    )
    assert (
        max(
            totals(
                (row.source, row.taken % max(row.size, 1) > 0) for row in plan
            ).values()
        )
        == 1
    )


def test_query_meets_all_source_targets(spark, small_dir, capsys):
    plan = queries.source_mix(spark, small_dir)
    docs = queries.read_table(spark, small_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_meets_targets(plan.collect(), docs.collect())
    assert "Python" not in get_query_plan(plan, capsys)


def test_edge_case_rows_are_mixed_as_planned_regardless_of_partitioning(build):
    docs = with_conflicting_columns(documents(build, EDGE_CASE_ROWS))
    plan = plan_mix(docs, queries.MIX_CONFIG).collect()
    assert_meets_targets(plan, EDGE_CASE_ROWS)

    mixed = mix_sources(docs.repartition(5), queries.MIX_CONFIG)

    rows = mixed.collect()
    originals = {doc_id: text for doc_id, text, _ in EDGE_CASE_ROWS}
    assert mixed.dtypes == docs.dtypes
    token_counts = totals((row.doc_id, len(tokenize(row.text))) for row in rows)
    assert token_counts == totals((row.doc_id, row.taken) for row in plan)
    assert all(
        originals[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in rows
    )


def test_skewed_doc_id_meets_exact_budget_and_spans_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(4000).selectExpr(
        "7L AS doc_id", "'a b c' AS text", "'web' AS source"
    )
    config = MixConfig(share=11_999 / 12_000)

    plan = (
        plan_mix(docs, config)
        .select("taken", F.spark_partition_id().alias("task"))
        .collect()
    )
    mixed = (
        mix_sources(docs, config)
        .select("text", F.spark_partition_id().alias("task"))
        .collect()
    )

    assert Counter(row.taken for row in plan) == {3: 3999, 2: 1}
    assert Counter(row.text for row in mixed) == {"a b c": 3999, "a b": 1}
    assert all(
        max(Counter(row.task for row in rows).values()) < 2500 for rows in (plan, mixed)
    )


def test_oversized_budget_with_named_weights_is_capped_at_max_epochs(build):
    docs = documents(build, [(1, "a b c", "books"), (2, "d e", None), (3, "f", "spam")])
    plan = plan_mix(docs, MixConfig({"books": 1, None: 9}, share=10, max_epochs=2))
    assert collect_sorted_rows(plan.select("doc_id", "taken")) == [
        (1, 6),
        (2, 4),
        (3, 0),
    ]


def test_empty_table_produces_empty_mix(build):
    assert (
        collect_sorted_rows(mix_sources(documents(build, []), queries.MIX_CONFIG)) == []
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig((1, -1))
