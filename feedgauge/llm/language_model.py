"""Score texts with two corpus-trained language models: a byte-level context-mixing model and a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import Batches, to_list_column, split_batches_by_bytes
from feedgauge.llm.context_mixing import (
    ContextMixingModel,
    OddsTable,
    count_contexts,
    split_contexts,
    compute_text_bits,
    with_rare_contexts,
)
from feedgauge.llm.numbering import KeyIndexer
from feedgauge.llm.tables import find_count_cutoff, skew_join, stored
from feedgauge.llm.words import hash_words, to_utf8_bytes

# Number of words a task buffers before emitting partial counts.
WORD_COUNT_BATCH_SIZE = 3_000_000


def score_texts(
    docs: DataFrame,
    training: DataFrame,
    model: ContextMixingModel = ContextMixingModel(),
    max_common_words: int = 2_000_000,
) -> DataFrame:
    """Score each row of `docs` with models trained on the ``text`` column of `training`.

    A text's tokens are its words plus an end-of-text token. Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-one smoothing and
    an unknown token), ``score`` (log10 probability under `context_mixing`), ``n_bytes`` and ``bits_per_byte``.

    The full vocabulary is counted, keyed by 64-bit word hash. The most frequent words that occur more than once (fewer
    than `max_common_words`) are broadcast. Rare words are looked up with a skew join, which salts any that are frequent
    in `docs`. Byte contexts are also counted in full and split the same way. If any contexts are rare, `docs` is read
    twice and must be deterministic.

    A null or blank text has only the end-of-text token, and long texts are not truncated. Rows are scored
    independently, so identical texts get the same score, and duplicate rows and null ids pass through. Training rows
    are not deduplicated. With no training data, every token has probability 1 under the baseline and every bit has
    probability 0.5. Empty `docs` returns no rows, and other columns are ignored.
    """
    vocabulary = stored(count_words(training))
    total_words, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    n_end_tokens = training.count()
    # Words seen only once are cheaper to join than to broadcast.
    max_rare_count = max(
        find_count_cutoff(vocabulary, F.lit(1), room=max_common_words - 1), 1
    )
    common_vocab = (
        vocabulary.filter(F.col("count") > max_rare_count)
        .toArrow()
        .sort_by([("count", "descending")])
    )
    odds, rare_contexts = split_contexts(stored(count_contexts(training, model)), model)
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        (
            common_vocab["word"].to_numpy(),
            np.log10(common_vocab["count"].to_numpy() + 1),
            tuple(odds),
        )
    )

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        common_words, log_counts, common_odds = broadcast_tables.value
        index = KeyIndexer(common_words)
        for batch in split_batches_by_bytes(batches, 2**24):
            bits, n_bytes = compute_text_bits(
                batch["text"], OddsTable(*common_odds), model, batch["contexts"]
            )
            word_stats = pa.concat_batches(
                [
                    _look_up(chunk, index, log_counts)
                    for chunk in split_batches_by_bytes([batch])
                ]
            )
            yield word_stats.append_column("bits", pa.array(bits)).append_column(
                "n_bytes", pa.array(n_bytes)
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = with_rare_contexts(texts, odds, rare_contexts, model)
    schema = "doc_id long, n_words long, n_rare long, common_logs double, rare array<long>, bits double, n_bytes long"
    scored = stored(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_counts = stored(
        rare_words.groupBy("word")
        .agg(F.count("*").alias("uses"))
        .join(vocabulary, "word", "left")
    )
    rare_stats = (
        skew_join(rare_words, rare_counts, ["word"], "uses", salt_by="row")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    end_known = int(n_end_tokens > 0)
    log_sum = (
        F.col("common_logs") + F.zeroifnull("rare_logs") + math.log10(n_end_tokens + 1)
    )
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (
            F.col("n_words") - F.col("n_rare") + F.zeroifnull("rare_known") + end_known
        ).alias("n_known"),
        F.lit(total_words + n_end_tokens).cast("long").alias("train_tokens"),
        (
            log_sum
            - n_tokens
            * math.log10(total_words + n_end_tokens + vocab_size + end_known + 1)
        ).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        "n_bytes",
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the hash (``word``) and ``count`` of each distinct word in the texts of `docs`."""

    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches_by_bytes(batches):
            buffer.append(hash_words(to_utf8_bytes(batch["text"])).hashes)
            if sum(map(len, buffer)) >= WORD_COUNT_BATCH_SIZE:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_partition, "word long, count long"
    )
    # Words are already unique within each batch, so map-side aggregation would only waste executor memory.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _look_up(
    batch: pa.RecordBatch, common_words: KeyIndexer, log_counts: np.ndarray
) -> pa.RecordBatch:
    """Return each text's total and rare word counts, sum of `log_counts` over common words, and rare word hashes."""
    words = hash_words(to_utf8_bytes(batch["text"]))
    hashes = words.hashes.view(np.int64)
    n_words = np.diff(words.bounds)
    row_idx = np.repeat(np.arange(len(batch)), n_words)
    vocab_idx = common_words.find(hashes)
    is_rare = vocab_idx < 0
    n_rare = np.bincount(row_idx[is_rare], minlength=len(batch))
    common_logs = np.bincount(
        row_idx[~is_rare], log_counts[vocab_idx[~is_rare]], len(batch)
    ).astype(np.float64)
    columns = [
        batch["doc_id"],
        n_words,
        n_rare,
        common_logs,
        to_list_column(hashes[is_rare], n_rare),
    ]
    return pa.record_batch(
        columns, ["doc_id", "n_words", "n_rare", "common_logs", "rare"]
    )
