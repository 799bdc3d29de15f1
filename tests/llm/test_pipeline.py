from collections import Counter

import pytest

import corpus_pipeline
from feedgauge.llm.tables import stored
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import DataFrameBuilder
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    documents,
    replace_words,
    make_corrupted_text,
    prose,
    with_conflicting_columns,
    tokenize,
)

CLEAN_DOCS = [
    (doc_id, prose(doc_id, 60 + doc_id), ["books", "web", None][doc_id % 3])
    for doc_id in range(90)
]
CORRUPTED_DOCS = [(doc_id, make_corrupted_text(doc_id)) for doc_id in range(100, 130)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[1],
    (200, CLEAN_DOCS[2][1]),
    (201, replace_words(CLEAN_DOCS[80][1], 1, 0)),
]
# The email address is synthetic.
EDGE_CASE_DOCS = [
    (300, f"{prose(300)} ann@example.org", "books"),
    (None, prose(301)),
    (302, prose(302, 20_000)),
]
BLANK_DOCS = [(400, None), (401, "")]


def write_tables(build, folder, rows):
    labels = [(row[0], int(row not in CORRUPTED_DOCS)) for row in rows[::2]]
    build.table(labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    with_conflicting_columns(documents(build, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("broadcast_limit", [2**26, 0], ids=["broadcast", "shuffled"])
def test_each_stage_produces_expected_output(spark, tmp_path, broadcast_limit):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
    folder = write_tables(
        DataFrameBuilder(session),
        tmp_path,
        CLEAN_DOCS + CORRUPTED_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS + BLANK_DOCS,
    )
    docs = input_docs = session.read.parquet(f"{folder}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = stored(stage(session, docs, folder))
        outputs[name] = docs.collect()

    def count_nonempty_by_id(stage):
        return Counter(row.doc_id for row in outputs[stage] if row.text)

    assert count_nonempty_by_id("quality") == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS + EDGE_CASE_DOCS
    )
    assert count_nonempty_by_id("near_duplicates") == Counter(
        row[0] for row in CLEAN_DOCS + EDGE_CASE_DOCS
    )
    redacted = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert [row.text for row in redacted] == [f"{prose(300)} <EMAIL>"]
    assert count_nonempty_by_id("mixing")[300] == 3
    word_counts = [
        sum(len(tokenize(row.text)) for row in outputs[stage])
        for stage in ("personal_data", "mixing")
    ]
    assert (
        word_counts[1]
        == sum(row.length for row in outputs["packing"])
        == pytest.approx(word_counts[0], abs=2)
    )


def test_empty_corpus_produces_empty_output(spark, build, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_tables(build, tmp_path, []))
        )
        == []
    )
