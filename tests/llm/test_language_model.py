import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import context_mixing, queries, queries_sql
from feedgauge.llm.context_mixing import (
    KNOTS,
    LOG_ODDS_STEP,
    PRIOR_COUNT,
    ContextMixingModel,
    fit_odds_table,
    compute_text_bits,
)
from feedgauge.llm.language_model import score_texts
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import DataFrameBuilder
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    connect_duckdb,
    documents,
    prose,
    with_conflicting_columns,
    tokenize,
)


@pytest.fixture(scope="module")
def odds(build):
    return fit_odds_table(
        documents(
            build, [(doc_id, prose(doc_id)) for doc_id in range(300)]
        ).repartition(3)
    )


def iter_bits_with_contexts(text, orders):
    data = b"\t" * 8 + " ".join(tokenize(text)).encode() + b"\n"
    for end in range(8, len(data)):
        for bit_pos in range(8):
            contexts = [
                (data[end - order : end], bit_pos, data[end] >> (8 - bit_pos))
                for order in orders
            ]
            yield data[end] >> (7 - bit_pos) & 1, contexts


def run_reference_model(text, train_texts, model):
    """Return the text's code length in bits using a reference implementation without context hashing."""
    train_bits = (
        pair
        for train_text in train_texts
        for pair in iter_bits_with_contexts(train_text, model.orders)
    )
    counts = Counter(
        (context, bit) for bit, contexts in train_bits for context in contexts
    )
    weights = [np.stack([0.15 / 4 + 0.85 * np.eye(4)[-2:]] * 2), np.eye(len(KNOTS))[-1]]
    grads = [0 * w for w in weights]
    sq_sums = [0 * w + 100 for w in weights]
    total_bits = 0
    for bit_index, (bit, contexts) in enumerate(
        iter_bits_with_contexts(text, model.orders)
    ):
        ratios = [
            (counts[context, 1] + PRIOR_COUNT) / (counts[context, 0] + PRIOR_COUNT)
            for context in contexts
        ]
        inputs = np.rint(np.log(ratios) / LOG_ODDS_STEP) * LOG_ODDS_STEP
        if bit_index % 4 == 0:
            mixer_index = bit_index % 8 // 4, int(
                counts[contexts[-1], 0] + counts[contexts[-1], 1] > 0
            )
        clipped_logits = np.clip(
            weights[0][mixer_index] @ inputs, -np.array(KNOTS), KNOTS
        )
        prob_one = 1 / (1 + math.exp(-weights[1] @ clipped_logits))
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
        grads[0][mixer_index] += (bit - prob_one) * inputs
        grads[1] += (bit - prob_one) * clipped_logits
        if (bit_index + 1) % (8 * model.stride) == 0:
            for weight, grad, sq_sum, rate in zip(
                weights, grads, sq_sums, (model.mixer_rate, model.refiner_rate)
            ):
                sq_sum += grad**2
                weight += rate * grad / np.sqrt(sq_sum)
                grad *= 0
    return total_bits


def test_model_matches_reference_implementation(build):
    train_texts = ["the cat sat", "The  hat", None]
    model = ContextMixingModel(stride=4, slot_bits=20)
    texts = ["the hat sat\non the mat", "", "thé"]
    bits, lengths = compute_text_bits(
        pa.array(texts),
        fit_odds_table(documents(build, enumerate(train_texts)), model),
        model,
    )
    assert bits == pytest.approx(
        [run_reference_model(text, train_texts, model) for text in texts], rel=1e-4
    )
    assert lengths.tolist() == [23, 1, 5]


@pytest.mark.parametrize("orders", [(1, 2, 3, 5), (1, 4, 7, 8)])
def test_scores_match_reference_with_more_contexts_than_slots(build, orders):
    train_texts = [prose(seed, 60) for seed in range(12)]
    model = ContextMixingModel(orders, slot_bits=8)
    rows = [
        *[(1, train_texts[0])] * 2,
        (2, prose(100)),
        (2, "qzx wvq"),
        (3, None),
        (None, train_texts[1]),
    ]
    actual = score_texts(
        documents(build, rows),
        documents(build, enumerate(train_texts)).repartition(3),
        model,
    ).collect()
    expected = sorted(
        -run_reference_model(text, train_texts, model) * math.log10(2)
        for _, text in rows
    )
    assert sorted(row.score for row in actual) == pytest.approx(expected, rel=1e-4)


def test_compute_text_bits_raises_when_rare_context_odds_are_missing(build):
    model = ContextMixingModel(slot_bits=8)
    with pytest.raises(ValueError, match="rare contexts"):
        compute_text_bits(
            pa.array(["an"]),
            fit_odds_table(documents(build, [(1, prose(1))]), model),
            model,
        )


def test_score_is_independent_of_position_in_large_batch(odds):
    texts = [prose(seed) for seed in range(1000, 3000)]
    batch_bits, lengths = compute_text_bits(pa.array(texts), odds, ContextMixingModel())
    assert lengths[:-3].sum() > 2**20
    assert batch_bits[-3:] == pytest.approx(
        compute_text_bits(pa.array(texts[-3:]), odds, ContextMixingModel())[0], rel=1e-6
    )


@pytest.mark.parametrize("count", [2000, 40])
def test_scoring_memory_is_bounded_with_many_distinct_ngrams(odds, count):
    # Synthetic noise: nearly all of its four million n-grams are distinct.
    noise = np.random.default_rng(0).integers(
        33, 127, (count, 4_000_000 // count), np.uint8
    )
    texts = pa.array([row.tobytes().decode() for row in noise])
    tracemalloc.start()
    try:
        batch_bits, _ = compute_text_bits(texts, odds, ContextMixingModel())
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 128 * 2**20
    assert batch_bits[-1:] == pytest.approx(
        compute_text_bits(texts[-1:], odds, ContextMixingModel())[0], rel=1e-6
    )


@pytest.mark.parametrize("orders", [(1, 2, 3, 5), (1, 4, 7, 8)])
def test_scores_match_reference_with_chunking_and_ngram_cache_eviction(
    build, monkeypatch, orders
):
    for name, value in {
        "BYTES_PER_PART": 50,
        "GRAMS_PER_TALLY": 120,
        "GRAMS_REMEMBERED": 90,
    }.items():
        monkeypatch.setattr(context_mixing, name, value)
    train_texts = [prose(seed, 60) for seed in range(4)]
    model = ContextMixingModel(orders, slot_bits=8)
    texts = [train_texts[0], prose(100), " \x0bAn \t\r\n\x0c  BER\0 ", None]
    actual = score_texts(
        documents(build, enumerate(texts)),
        documents(build, enumerate(train_texts)),
        model,
    ).collect()
    expected = [
        -run_reference_model(text, train_texts, model) * math.log10(2) for text in texts
    ]
    assert [row.score for row in sorted(actual)] == pytest.approx(expected, rel=1e-4)


def test_next_byte_probabilities_sum_to_one(odds, monkeypatch):
    prefix = prose(1000, 30).encode()
    continuations = [prefix + bytes([byte]) for byte in range(256)]
    monkeypatch.setattr(
        context_mixing, "_normalized", lambda _: [prefix, *continuations]
    )
    bits, _ = compute_text_bits(pa.array([]), odds, ContextMixingModel())
    assert np.exp2(bits[0] - bits[1:]).sum() == pytest.approx(1, abs=1e-3)


def test_prose_compresses_better_than_shuffled_text_and_online_learning_reduces_bits(
    odds,
):
    text = prose(1000, 600)
    texts = pa.array([text, "".join(random.Random(0).sample(text, len(text)))])
    (prose_bits, shuffled_bits), _ = compute_text_bits(
        texts, odds, ContextMixingModel()
    )
    frozen_bits, _ = compute_text_bits(
        texts, odds, ContextMixingModel(mixer_rate=0, refiner_rate=0)
    )
    assert (
        2 * prose_bits < shuffled_bits
        and prose_bits < frozen_bits[0]
        and shuffled_bits < frozen_bits[1]
    )
    assert compute_text_bits(texts[:1], odds, ContextMixingModel())[0] == pytest.approx(
        [prose_bits], rel=1e-7
    )


def test_query_matches_sql_and_compresses_held_out_texts(spark, small_dir):
    connection = connect_duckdb(small_dir)
    ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in ids]
    connection.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        connection.sql(queries_sql.WORD_COUNT_SCORES_SQL).fetchall(),
    )
    assert np.median([row.bits_per_byte for row in rows if row.held_out]) < 2.6


def test_scores_edge_case_rows_with_common_and_rare_words(build):
    train_rows = [(1, "a a A b É"), (2, None), *[(3, prose(3))] * 2]
    rows = [
        *train_rows,
        (None, "a é new"),
        (4, ""),
        (5, prose(5, 20_000)),
        (6, "x" * 30_000),
    ]
    counts = Counter(
        token for _, text in train_rows for token in [*tokenize(text), None]
    )
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((freq + 1) / (counts.total() + len(counts) + 1))
            for freq in freqs
        )
        expected.append(
            (doc_id, len(freqs), sum(freq > 0 for freq in freqs), counts.total(), score)
        )
    actual = score_texts(
        with_conflicting_columns(documents(build, rows)),
        documents(build, train_rows),
        max_common_words=70,
    ).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_empty_tables(build):
    docs = documents(build, [(1, "ab")])
    empty_docs = documents(build, [])
    assert collect_sorted_rows(score_texts(empty_docs, docs)) == []
    assert collect_sorted_rows(score_texts(docs, empty_docs)) == [
        pytest.approx((1, 2, 0, 0, 0, -24 * math.log10(2), 3, 8))
    ]


def test_shuffle_join_counts_words_frequent_only_outside_training_set(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 0)
    build = DataFrameBuilder(session)
    docs = documents(
        build, [(doc_id, "unseen seldom " * 20 + "often") for doc_id in range(30)]
    )
    scores = score_texts(
        docs, documents(build, [(0, "often often often seldom")]), max_common_words=2
    ).collect()
    base_score = math.log10(2**20 * 4 * 2) - 42 * math.log10(5 + 3 + 1)
    assert [(row.n_tokens, row.n_known, row.base_score) for row in scores] == [
        (42, 22, pytest.approx(base_score))
    ] * 30
