"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, each document has a strength, here a weighted sum of its text features. The probability that
one document is preferred to another is the logistic function of their strength difference. Strengths only define a
ranking, so the rejection threshold is a quantile of the strengths in the corpus.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    Batches,
    matrix_to_list_column,
    split_batches_by_bytes,
    to_matrix,
)
from feedgauge.llm.tables import broadcast_if_small, hash_sample, stored
from feedgauge.llm.words import hash_words, hash_shingles, to_utf8_bytes

WORD_BUCKETS = 512
MAX_WORD_LENGTH = 24
REPETITION_NGRAM_SIZES = (1, 2, 5)
# First byte value of each class: control characters, space, punctuation, digits, punctuation, A-Z, punctuation, a-z,
# punctuation, and non-ASCII.
BYTE_CLASSES = (0, 32, 33, 48, 58, 65, 91, 97, 123, 128)
NUM_FEATURES = (
    256
    + len(BYTE_CLASSES)
    + MAX_WORD_LENGTH
    + WORD_BUCKETS
    + len(REPETITION_NGRAM_SIZES)
    + 4
)

# Bin width of the exact strength histogram used to compute quantiles.
STRENGTH_STEP = 1 / 32


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    pass_mark: float = 0.3,
    max_examples: int = 8000,
) -> DataFrame:
    """Score every row of `docs` with a model trained on `labels`, where ``quality`` is 1 for good and 0 for bad.

    Returns ``doc_id``, ``text_hash``, ``strength``, ``score`` and ``predicted``. The ranking model is trained on at
    most `max_examples` labelled documents. The threshold is the `reject_share` quantile of all document strengths, and
    defaults to the quantile with the fewest errors over all labels. The score is a logistic function of the strength
    and equals `pass_mark` at the threshold; ``predicted`` is 1 at or above it.

    Scores depend only on the text, which is never truncated, so identical texts and duplicate rows get the same score
    and prediction. Null text is scored as empty. Labels with a null or no matching document are skipped, and rows with
    a null id are still scored. If either class is missing from the labels, no ranking can be learned and every row
    passes. Empty input returns no rows, and extra columns are ignored.
    """
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduped_labels = stored(
        valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    )
    weights = fit_ranking(docs, build_preference_pairs(deduped_labels, max_examples))
    strengths = stored(rank_documents(docs, weights))
    threshold = _compute_reject_threshold(
        strengths, deduped_labels, reject_share if weights.any() else 0.0
    )
    score = 1 / (1 + F.exp(threshold - F.col("strength")) * (1 - pass_mark) / pass_mark)
    return strengths.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= pass_mark).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> DataFrame:
    """Return the rows of `docs` that pass `classify_quality`, keeping all columns."""
    predictions = classify_quality(docs, labels, reject_share)
    rejected = broadcast_if_small(
        predictions.filter(F.col("predicted") == 0).select("doc_id", "text_hash")
    )
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        F.xxhash64(docs["text"]) == rejected["text_hash"]
    )
    return docs.join(rejected, join_condition, "anti")


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 8000, pairs_per_doc: int = 8, seed: int = 0
) -> DataFrame:
    """Build pairs of a good document (``winner``) and a bad one (``loser``).

    At most `max_examples` ids are sampled, and each appears in at least `pairs_per_doc` pairs.
    """
    ids_by_class = []
    for quality in (1, 0):
        ids = (
            labels.filter(F.col("quality") == quality)
            .select(F.col("doc_id").cast("long"))
            .dropna()
        )
        sampled_ids = hash_sample(ids, max_examples // 2, ["doc_id"], seed)
        ids_by_class.append(
            np.array([row.doc_id for row in sampled_ids.collect()], np.int64)
        )
    num_pairs = (
        pairs_per_doc * max(map(len, ids_by_class))
        if all(map(len, ids_by_class))
        else 0
    )
    rng = np.random.default_rng(seed)
    winners, losers = (
        rng.permutation(np.resize(ids, num_pairs)) for ids in ids_by_class
    )
    return labels.sparkSession.createDataFrame(
        pa.table({"winner": winners, "loser": losers})
    )


def fit_ranking(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 32_000,
    l2_penalty: float = 1e-4,
    iterations: int = 300,
) -> np.ndarray:
    """Fit feature weights that maximize the likelihood of each ``winner`` in `preferences` beating its ``loser``.

    At most `max_pairs` pairs are sampled, and only their documents' features are collected to the driver. Pairs that
    reference an unknown document are skipped. If no pairs remain, the weights are all zero.
    """
    pair_cols = [F.col(name).cast("long") for name in ("winner", "loser")]
    sampled_pairs = stored(
        hash_sample(
            preferences.select(*pair_cols).dropna(), max_pairs, ["winner", "loser"]
        )
    )
    sampled_ids = sampled_pairs.select(F.explode(F.array(*pair_cols)).alias("doc_id"))
    texts = (
        _select_id_and_text(docs)
        .join(F.broadcast(sampled_ids), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    def featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "features": matrix_to_list_column(
                        extract_text_features(batch["text"])
                    ),
                }
            )

    examples = (
        texts.mapInArrow(featurize_batches, "doc_id long, features array<float>")
        .toArrow()
        .sort_by("doc_id")
    )
    ids = examples["doc_id"].to_numpy()
    pairs = np.column_stack(
        sampled_pairs.toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
        .columns
    )
    pairs = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)])
    if not len(pairs):
        return np.zeros(NUM_FEATURES)
    return _minimize_loss(
        to_matrix(examples["features"].combine_chunks(), NUM_FEATURES, np.float32),
        pairs,
        l2_penalty,
        iterations,
    )


def rank_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``strength`` of each row of `docs`."""

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            strengths = (extract_text_features(batch["text"]) * weights).sum(axis=1)
            yield batch.drop_columns("text").append_column(
                "strength", pa.array(strengths)
            )

    hashed_docs = _select_id_and_text(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed_docs.mapInArrow(
        score_batches, "doc_id long, text_hash long, strength double"
    )


def extract_text_features(column: pa.Array) -> np.ndarray:
    """Return a row of features in [0, 1] per text: byte frequencies, word lengths, vocabulary, repetition and size."""
    texts = to_utf8_bytes(column)
    words = hash_words(texts)
    features = np.empty((len(texts), NUM_FEATURES), np.float32)
    for row, (text, (start, end)) in enumerate(zip(texts, pairwise(words.bounds))):
        hashes, num_words = words.hashes[start:end], max(end - start, 1)
        byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
            len(text), 1
        )
        length_freqs = (
            np.bincount(
                np.minimum(words.lengths[start:end], MAX_WORD_LENGTH) - 1,
                minlength=MAX_WORD_LENGTH,
            )
            / num_words
        )
        word_freqs = (
            np.bincount((hashes % WORD_BUCKETS).view(np.int64), minlength=WORD_BUCKETS)
            / num_words
        )
        freqs = np.concatenate(
            [
                byte_freqs,
                np.add.reduceat(byte_freqs, BYTE_CLASSES),
                length_freqs,
                word_freqs,
            ]
        )
        distinct_ngram_ratios = [
            len(hash_shingles(hashes, n)) / max(num_words - n + 1, 1)
            for n in REPETITION_NGRAM_SIZES
        ]
        adjacent_repeat_ratio = np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words
        summary_stats = [
            adjacent_repeat_ratio,
            word_freqs.max(),
            min(math.log(num_words) / 16, 1),
            num_words**-0.5,
        ]
        features[row] = np.concatenate(
            [np.sqrt(freqs), distinct_ngram_ratios, summary_stats]
        )
    return features


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _minimize_loss(
    features: np.ndarray, pairs: np.ndarray, l2_penalty: float, iterations: int
) -> np.ndarray:
    """Minimize pairwise logistic loss by accelerated gradient descent, without materializing feature differences."""
    features, (winners, losers) = features - features.mean(axis=0), pairs.T
    squared_norms = np.einsum("ij,ij->i", features, features)
    curvature = (
        float(np.mean(squared_norms[winners] + squared_norms[losers])) / 2 + l2_penalty
    )
    weights = lookahead = np.zeros(features.shape[1])
    for iteration in range(iterations):
        strengths = features @ lookahead.astype(np.float32)
        pair_residuals = (1 - np.tanh((strengths[winners] - strengths[losers]) / 2)) / (
            2 * len(winners)
        )
        doc_residuals = np.bincount(
            winners, pair_residuals, len(features)
        ) - np.bincount(losers, pair_residuals, len(features))
        prev_weights = weights
        weights = (
            lookahead
            + (doc_residuals.astype(np.float32) @ features - l2_penalty * lookahead)
            / curvature
        )
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return weights


def _compute_reject_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return the strength threshold that rejects `reject_share` of the documents, or just under it if there are ties.

    Features and weights are bounded, which also bounds the number of histogram bins collected to the driver.
    """
    labelled = strengths.join(broadcast_if_small(labels), "doc_id", "left")
    histogram = labelled.groupBy(F.floor(F.col("strength") / STRENGTH_STEP)).agg(
        F.count("*"),
        F.count_if(F.col("quality") == 1),
        F.count_if(F.col("quality") == 0),
    )
    bins, row_counts, good_counts, bad_counts = np.array(
        sorted(histogram.collect()) or [(0, 1, 0, 0)]
    ).T
    midpoints = (bins + 0.5) * STRENGTH_STEP
    quantiles = np.concatenate(
        [midpoints[:1] - 1, (midpoints[1:] + midpoints[:-1]) / 2, midpoints[-1:] + 1]
    )
    cdf = np.concatenate([[0], np.cumsum(row_counts)]) / row_counts.sum()
    if reject_share is None:
        errors = np.concatenate([[0], np.cumsum(good_counts - bad_counts)])
        best_indices = np.flatnonzero(errors == errors.min())
        reject_share = cdf[
            best_indices[
                np.argmax(
                    np.diff(midpoints, prepend=-np.inf, append=np.inf)[best_indices]
                )
            ]
        ]
    return float(quantiles[np.searchsorted(cdf, reject_share, side="right") - 1])
