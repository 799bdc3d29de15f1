import numpy as np
import pytest

from feedgauge.llm import queries
from feedgauge.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_ranking,
    rank_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_corrupted_text,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
ROWS = [
    (
        doc_id,
        make_corrupted_text(doc_id) if doc_id % 4 == 0 else prose(doc_id, 30 + doc_id),
    )
    for doc_id in range(200)
]
LABEL_ROWS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(100)]


def test_query_is_accurate_on_held_out_labels(spark, small_dir):
    labels = queries.read_table(spark, small_dir, "labels")
    rows = (
        queries.quality_scores(spark, small_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_table(spark, small_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )
    train_ids = {
        row.doc_id for row in queries.training_labels(spark, small_dir).collect()
    }
    assert not any(row.held_out for row in rows if row.doc_id in train_ids)


def test_drops_only_low_quality_documents(build):
    clean_rows = [
        (None, prose(300)),
        (301, prose(301, 50_000)),
        (302, prose(302)),
        (302, prose(302)),
    ]
    docs = with_conflicting_columns(
        documents(
            build,
            [
                *ROWS,
                *clean_rows,
                (None, make_corrupted_text(1)),
                (302, make_corrupted_text(2)),
            ],
        )
    )
    labels = with_conflicting_columns(
        build.table(
            [*LABEL_ROWS, *LABEL_ROWS[:5], (None, 1), (150, None), (9999, 0)],
            LABEL_SCHEMA,
        )
    )
    expected = documents(build, [*(row for row in ROWS if row[0] % 4), *clean_rows])
    assert_same_rows(drop_low_quality(docs, labels), with_conflicting_columns(expected))


def test_quantile_sets_threshold_and_identical_texts_score_equally(build):
    docs = documents(build, [*ROWS, (500, None), (501, ""), (502, ROWS[7][1])])
    scores = {
        row.doc_id: row
        for row in classify_quality(
            docs, build.table(LABEL_ROWS, LABEL_SCHEMA), reject_share=0.1
        ).collect()
    }
    assert 0.05 < np.mean([row.predicted == 0 for row in scores.values()]) <= 0.1
    assert (
        scores[500].score == scores[501].score and scores[502].score == scores[7].score
    )


def test_learns_ranking_from_pairwise_preferences(build):
    # Synthetic texts with an increasing number of corrupted words.
    docs = documents(
        build,
        [(n, prose(n, 200).replace(" ", "%% ", 20 * (n % 10))) for n in range(100)],
    )
    pairs = [(a, b) for a in range(60) for b in range(60) if a % 10 < b % 10]
    weights = fit_ranking(
        docs, build.table([*pairs, (1, 777), (None, 2)], "winner long, loser long")
    )
    held_out = rank_documents(docs.filter("doc_id >= 60"), weights).collect()
    assert (
        np.corrcoef(
            [row.doc_id % 10 for row in held_out], [row.strength for row in held_out]
        )[0, 1]
        < -0.9
    )


@pytest.mark.parametrize(
    ("rows", "labels"), [(ROWS[:8], [(0, 0)]), ([], [])], ids=["one class", "empty"]
)
def test_all_documents_pass_without_training_pairs(build, rows, labels):
    scores = classify_quality(documents(build, rows), build.table(labels, LABEL_SCHEMA))
    assert [row.predicted for row in scores.collect()] == [1] * len(rows)
