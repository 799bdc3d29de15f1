"""Language-model scoring by online logistic context mixing, as in the PAQ family of compressors (Mahoney, 2005).

Each text is predicted bit by bit. Every predictor uses a fixed number of preceding bytes as its context and looks up
the odds of the next bit, estimated from the whole training corpus. A mixer computes a weighted sum of the predictors'
log odds, using a weight set selected by a gate, and an adaptive map refines the result. The mixer and map are trained
online and reset for every text, so scores do not depend on row order or partitioning.

Context counts are keyed by the raw context bytes, so the table grows with the corpus. The most frequent contexts are
broadcast to every task, and the rest are joined to the texts that use them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    Batches,
    lengths_to_offsets,
    flatten_list_column,
    split_batches_by_bytes,
)
from feedgauge.llm.numbering import KeyIndexer
from feedgauge.llm.tables import find_count_cutoff, skew_join, stored
from feedgauge.llm.words import to_utf8_bytes
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from feedgauge.runtime import session_settings

# Prepended to each text as its initial eight bytes of history. Normalized text contains no tabs.
PADDING = b"\t" * 8
# Quantization step for storing log odds in one byte.
LOG_ODDS_STEP = 1 / 12
# Additive smoothing applied to the counts of both bit values.
PRIOR_COUNT = 0.4
# The refinement map is piecewise linear between these log odds, and constant beyond the last.
KNOTS = (1, 3, 12)
# Distinct n-grams (longest context plus next byte) that a task pre-aggregates before flushing its counts.
GRAMS_PER_TALLY = 2_000_000
# N-grams whose odds a task caches during scoring. Past this limit, the cache is cleared and refilled on demand.
GRAMS_REMEMBERED = 500_000
# Chunk size in bytes for n-gram indexing, regardless of text length.
BYTES_PER_PART = 2**18
# Number of texts scored together in one vectorized batch.
TEXTS_PER_BATCH = 96

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


@dataclass(frozen=True)
class ContextMixingModel:
    """Model configuration: context lengths (`orders`) and online learning settings.

    Weights are updated every `stride` bytes, by at most `mixer_rate` and `refiner_rate`. The broadcast odds table is
    limited to 2^`slot_bits` slots of 64 bytes; this limit does not affect the scores.
    """

    orders: Sequence[int] = (1, 2, 3, 5)
    slot_bits: int = 19
    stride: int = 64
    mixer_rate: float = 0.1
    refiner_rate: float = 0.02

    def __post_init__(self) -> None:
        if len(self.orders) < 2 or not all(
            0 < lower < higher <= 8 for lower, higher in pairwise(self.orders)
        ):
            raise ValueError("Expected two or more ascending orders between 1 and 8.")
        if self.slot_bits < 8 or self.stride < 1:
            raise ValueError("Expected 8 slot bits or more, and a positive stride.")


class OddsTable(NamedTuple):
    """Log odds for a set of `contexts` and their `orders`. The table is `complete` if it has every training context.

    Each context has 17 `slots`: one for the low nibble after each possible high nibble, and one for the high nibble.
    For each slot and nibble, `packed` stores the log odds against each of the nibble's four bits in one 32-bit value.
    Slot 0 and the last row of `slots` are sentinels for anything unseen in training.
    """

    orders: np.ndarray
    contexts: np.ndarray
    slots: np.ndarray
    packed: np.ndarray
    complete: bool


def count_contexts(
    training: DataFrame, model: ContextMixingModel = ContextMixingModel()
) -> DataFrame:
    """Count contexts in the ``text`` column of `training`, with one row per ``order`` and integer-encoded ``context``.

    Each row has the context's ``count``, the number of ``slots`` it needs, and its ``followers``: the observed next
    bytes, each encoded as ``256 * frequency + byte``.
    """

    def to_count_batches(
        ngram_index: _NgramIndex, counts: np.ndarray
    ) -> list[pa.RecordBatch]:
        contexts, next_bytes = ngram_index.since(0)
        return pa.table(
            {
                "context": contexts,
                "byte": next_bytes,
                "seen": counts[: len(ngram_index)],
            }
        ).to_batches(2**16)

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        ngram_index = _NgramIndex(model.orders[-1])
        counts = np.zeros(GRAMS_PER_TALLY + BYTES_PER_PART, np.int64)
        for batch in split_batches_by_bytes(batches):
            histories, _ = _build_byte_histories(batch["text"])
            for start in range(0, len(histories) - 1, BYTES_PER_PART):
                np.add.at(
                    counts,
                    ngram_index.add(histories[start : start + BYTES_PER_PART + 1]),
                    1,
                )
                if len(ngram_index) >= GRAMS_PER_TALLY:
                    yield from to_count_batches(ngram_index, counts)
                    ngram_index = _NgramIndex(model.orders[-1])
                    counts = np.zeros(len(counts), np.int64)
        yield from to_count_batches(ngram_index, counts)

    partial_counts = training.select(F.col("text").cast("string")).mapInArrow(
        count_ngrams, "context long, byte long, seen long"
    )
    # N-grams are already unique within each flush, so map-side aggregation would only waste executor memory.
    repartitioned = partial_counts.where(F.col("byte") != PADDING[0]).repartition(
        "context", "byte"
    )
    ngram_counts = repartitioned.groupBy("context", "byte").agg(
        F.sum("seen").alias("seen")
    )
    suffixes = [
        F.struct(
            F.lit(order).alias("order"),
            F.col("context").bitwiseAND(_context_mask(order)).alias("context"),
        )
        for order in model.orders
    ]
    return (
        ngram_counts.select(F.inline(F.array(*suffixes)), "byte", "seen")
        .groupBy("order", "context", "byte")
        .agg(F.sum("seen").alias("seen"))
        .groupBy("order", "context")
        .agg(
            F.sum("seen").alias("count"),
            (1 + F.size(F.collect_set(F.shiftright("byte", 4)))).alias("slots"),
            F.collect_list(256 * F.col("seen") + F.col("byte")).alias("followers"),
        )
    )


def split_contexts(
    counts: DataFrame, model: ContextMixingModel = ContextMixingModel()
) -> tuple[OddsTable, DataFrame]:
    """Split materialized `count_contexts` output into odds for the most frequent contexts that fit, and the rest."""
    count_cutoff = find_count_cutoff(counts, F.col("slots"), room=2**model.slot_bits)
    is_common = F.col("count") > count_cutoff
    common_counts = (
        counts.where(is_common)
        .drop("slots")
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return _build_odds_table(common_counts, complete=not count_cutoff), counts.where(
        ~is_common
    )


def fit_odds_table(
    training: DataFrame, model: ContextMixingModel = ContextMixingModel()
) -> OddsTable:
    """Fit the odds table for the common contexts in `training`. If complete, it is all `compute_text_bits` needs."""
    return split_contexts(stored(count_contexts(training, model)), model)[0]


def with_rare_contexts(
    texts: DataFrame, odds: OddsTable, rare_counts: DataFrame, model: ContextMixingModel
) -> DataFrame:
    """Add a ``contexts`` column with the entries of `rare_counts` that each ``text`` uses and `odds` does not cover.

    `texts` is evaluated twice, so it must be deterministic.
    """
    join_keys = ["order", "context"]
    entry = F.struct("order", "context", "followers")
    if odds.complete:
        return texts.withColumn(
            "contexts",
            F.lit(None).cast(rare_counts.select(F.array(entry)).schema[0].dataType),
        )
    common_broadcast = texts.sparkSession.sparkContext.broadcast(
        [odds.contexts[odds.orders == order] for order in model.orders]
    )

    def emit_missing_contexts(batches: Batches) -> Iterator[pa.RecordBatch]:
        indexes = dict(zip(model.orders, map(KeyIndexer, common_broadcast.value)))
        for batch in split_batches_by_bytes(batches):
            yield from _find_missing_contexts(batch, indexes).to_batches()

    # Hash collisions are harmless: colliding texts only receive extra contexts that they never look up.
    keyed_texts = texts.withColumn("text_key", F.xxhash64(*texts.columns))
    context_refs = stored(
        keyed_texts.select("text_key", "text").mapInArrow(
            emit_missing_contexts, "text_key long, order int, context long"
        )
    )
    context_lookup = stored(
        context_refs.groupBy(*join_keys)
        .agg(F.count("*").alias("uses"))
        .join(rare_counts, join_keys, "left")
        .drop("count", "slots")
    )
    # Rows can have up to 256 followers, which is too wide for a broadcast threshold based on row count.
    with session_settings(texts.sparkSession, {BROADCAST_LIMIT_SETTING: "0"}):
        matched = skew_join(
            context_refs, context_lookup, join_keys, "uses", salt_by="text_key"
        ).where(F.col("followers").isNotNull())
    # Materialize so that Spark can split join partitions skewed by duplicate rows.
    contexts_by_text = stored(
        matched.groupBy("text_key").agg(F.collect_set(entry).alias("contexts"))
    )
    return keyed_texts.join(contexts_by_text.hint("merge"), "text_key", "left").drop(
        "text_key"
    )


def compute_text_bits(
    column: pa.Array,
    odds: OddsTable,
    model: ContextMixingModel,
    contexts: pa.Array | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's code length in bits under the model, and its normalized length in bytes.

    `contexts`, from `with_rare_contexts`, is required unless `odds` is complete.
    """
    if contexts is None and not odds.complete:
        raise ValueError(
            "Expected the texts' rare contexts, since the odds hold only the common ones."
        )
    tables = (
        [odds]
        if odds.complete
        else [odds, _build_odds_table(_deduplicate_contexts(contexts), complete=False)]
    )
    histories, lengths = _build_byte_histories(column, beyond=model.stride)
    strides = np.lib.stride_tricks.sliding_window_view(histories, model.stride + 1)
    text_starts = lengths_to_offsets(lengths + len(PADDING))
    nats = np.zeros(len(lengths))
    odds_lookup = _CachedOddsLookup(tables, model)
    steps = (
        (batch[lengths[batch] > offset], offset)
        for batch in np.split(
            np.argsort(-lengths), range(TEXTS_PER_BATCH, len(lengths), TEXTS_PER_BATCH)
        )
        for offset in range(0, lengths[batch[0]], model.stride)
    )
    while chunk := list(
        islice(steps, max(BYTES_PER_PART // (TEXTS_PER_BATCH * model.stride), 1))
    ):
        packed, is_known = odds_lookup.read(
            strides[
                np.concatenate(
                    [text_starts[active] + offset for active, offset in chunk]
                )
            ]
        )
        for (active, offset), (start, end) in zip(
            chunk, pairwise(lengths_to_offsets([len(active) for active, _ in chunk]))
        ):
            if not offset:
                mixer = _Mixer(len(active), model)
            losses = mixer.read(packed[start:end].copy(), is_known[start:end].copy())
            for row in np.flatnonzero(lengths[active] < offset + model.stride):
                losses[row, 4 * (lengths[active[row]] - offset) :] = 0
            nats[active] += losses.sum(axis=1)
    return nats / math.log(2), lengths


class _NgramIndex:
    """Assigns task-local ids to n-grams, each a context of the given `order` plus its next byte."""

    def __init__(self, order: int) -> None:
        self.order = order
        self.grams = KeyIndexer()
        self.contexts = KeyIndexer()

    def __len__(self) -> int:
        return len(self.grams.keys)

    def add(self, histories: np.ndarray) -> np.ndarray:
        """Index the n-gram for each pair of consecutive `histories`, and return the ids in row-major order."""
        if self.order < 8:
            return self.grams.add(
                (histories[..., 1:] & _context_mask(self.order + 1)).ravel()
            )
        # Nine bytes do not fit in an int64, so map the contexts to ids first.
        context_ids = self.contexts.add(histories[..., :-1].astype(np.int64).ravel())
        return self.grams.add(
            context_ids.astype(np.int64) << 8 | (histories[..., 1:] & 255).ravel()
        )

    def since(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the context and last byte of each n-gram whose id is at least `first`."""
        keys = self.grams.keys[first:]
        return (
            keys >> 8 if self.order < 8 else self.contexts.keys[keys >> 8]
        ), keys & 255


class _CachedOddsLookup:
    """Looks up n-gram odds in `tables` through a bounded cache. Each context must appear in at most one table."""

    def __init__(self, tables: Sequence[OddsTable], model: ContextMixingModel) -> None:
        self.orders = model.orders
        self.grams = _NgramIndex(model.orders[-1])
        self.tables = {order: [] for order in model.orders}
        for order, odds in product(model.orders, tables):
            order_rows = np.flatnonzero(odds.orders == order)
            self.tables[order].append(
                (odds, KeyIndexer(odds.contexts[order_rows]), np.append(order_rows, -1))
            )
        capacity = GRAMS_REMEMBERED + max(
            BYTES_PER_PART, TEXTS_PER_BATCH * model.stride
        )
        self.packed = np.zeros((capacity, 2, len(model.orders)), np.uint32)
        self.known = np.zeros((capacity, 2), bool)

    def read(self, strides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inputs to `_Mixer.read` for rows of consecutive histories."""
        if len(self.grams) > GRAMS_REMEMBERED:
            self.grams = _NgramIndex(self.orders[-1])
        num_cached = len(self.grams)
        ngram_ids = self.grams.add(strides).reshape(len(strides), -1)
        self._look_up(num_cached)
        return self.packed.take(ngram_ids, axis=0).transpose(
            0, 2, 3, 1
        ), self.known.take(ngram_ids, axis=0).swapaxes(1, 2)

    def _look_up(self, start: int) -> None:
        """Cache the odds by nibble and order, and whether the longest context is known, for ids from `start` on."""
        (longest_contexts, next_bytes), uncached = self.grams.since(start), slice(
            start, len(self.grams)
        )
        packed = self.packed[uncached]
        is_known = self.known[uncached]
        for order_idx, order in enumerate(self.orders):
            pending = slice(None)
            for odds, context_index, order_rows in self.tables[order]:
                rows = order_rows.take(
                    context_index.find(longest_contexts[pending] & _context_mask(order))
                )
                high_nibbles = next_bytes[pending] >> 4
                low_nibbles = next_bytes[pending] & 15
                for nibble_idx, (slot_offset, nibbles) in enumerate(
                    [(16, high_nibbles), (high_nibbles, low_nibbles)]
                ):
                    slots = odds.slots.take(17 * rows + slot_offset)
                    packed[pending, nibble_idx, order_idx] = odds.packed.take(
                        np.int64(16) * slots + nibbles
                    )
                    if order == self.orders[-1]:
                        is_known[pending, nibble_idx] = slots > 0
                pending = np.arange(len(longest_contexts))[pending][rows < 0]


class _AdaGradWeights:
    """Per-text weights, trained by gradient descent with AdaGrad step sizes."""

    def __init__(self, initial: np.ndarray, texts: int, learning_rate: float) -> None:
        self.values = np.repeat(initial[None].astype(np.float32), texts, axis=0)
        self.rate = learning_rate
        self.squares = np.full_like(self.values, 100)

    def learn(self, gradients: np.ndarray) -> None:
        num_texts = len(gradients)
        self.squares[:num_texts] += gradients**2
        self.values[:num_texts] -= (
            self.rate * gradients / np.sqrt(self.squares[:num_texts])
        )


class _Mixer:
    """Mixes predictions for a batch of texts, ordered so that finished texts drop off the end.

    The gate selects one of four weight sets, based on the nibble position and whether the longest context is known.
    All log odds are against the observed bit. Every stage is an odd function of them, so the opposite bit would get
    the complementary probability.
    """

    def __init__(self, texts: int, model: ContextMixingModel) -> None:
        initial_weights = (
            0.15 / len(model.orders) + 0.85 * np.eye(len(model.orders))[-2:]
        )
        self.mixing = _AdaGradWeights(
            np.stack([initial_weights] * 2), texts, model.mixer_rate
        )
        self.refining = _AdaGradWeights(
            np.eye(len(KNOTS))[-1:], texts, model.refiner_rate
        )

    def read(self, packed: np.ndarray, is_known: np.ndarray) -> np.ndarray:
        """Return each text's losses in nats, four values per byte, and update the weights.

        `packed` has axes (text, nibble, order, byte). `is_known` flags known longest contexts by (text, nibble, byte).
        """
        num_texts = len(packed)
        num_bits = 4 * packed.shape[3]
        inputs = packed.view(np.int8).astype(np.float32)
        is_known = (is_known * np.uint32(0x01010101)).view(np.uint8).astype(np.float32)
        # Keep the values for each gate and each knot contiguous, which makes NumPy several times faster.
        if_unknown, if_known = gates = np.empty((2, *is_known.shape), np.float32)
        by_gate = np.matmul(
            self.mixing.values[:num_texts] * LOG_ODDS_STEP,
            inputs,
            out=gates.transpose(1, 2, 0, 3),
        )
        if_known -= if_unknown
        if_known *= is_known
        mixed = np.add(if_unknown, if_known, out=if_known).reshape(num_texts, -1)

        knot_features = np.empty((len(KNOTS), *mixed.shape), np.float32).swapaxes(0, 1)
        for knot_idx, knot in enumerate(np.float32(KNOTS)):
            mixed.clip(-knot, knot, out=knot_features[:, knot_idx])
        refined = np.einsum(
            "tk,tkb->tb", self.refining.values[:num_texts, 0], knot_features, out=mixed
        )
        inverse_probs = np.exp(refined, out=refined).reshape(num_texts, 2, num_bits)
        inverse_probs += 1
        losses = np.log(inverse_probs[:, 0] * inverse_probs[:, 1])
        errors = np.subtract(
            1, np.reciprocal(inverse_probs, out=inverse_probs), out=if_unknown
        )

        self.refining.learn(
            errors.reshape(num_texts, 1, -1) @ knot_features.swapaxes(1, 2)
        )
        # Clip the weights to keep every probability within float32 range.
        self.refining.values.clip(-2, 2, out=self.refining.values)
        np.subtract(errors, np.multiply(errors, is_known, out=if_known), out=if_unknown)
        self.mixing.learn(by_gate @ inputs.swapaxes(2, 3) * LOG_ODDS_STEP)
        return losses


def _normalized(column: pa.Array) -> list[bytes]:
    """Lowercase each text, trim and collapse its whitespace, and append a newline as the end-of-text marker."""
    texts = to_utf8_bytes(column)
    for i, text in enumerate(texts):
        text = text.translate(_NORMALIZATION_TABLE).strip()
        while len(collapsed := text.replace(b"  ", b" ")) < len(text):
            text = collapsed
        texts[i] = text + b"\n"
    return texts


def _build_byte_histories(
    column: pa.Array, beyond: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return an int64 view of the eight bytes before each position in the normalized texts, and each text's length.

    Each text is padded on both sides, and the view extends `beyond` extra bytes after the last one.
    """
    texts = _normalized(column)
    stream = PADDING.join([b"", *texts, bytes(beyond)])
    return np.ndarray(len(stream) - 7, ">i8", stream, strides=(1,)), np.array(
        [len(text) for text in texts], np.int64
    )


def _context_mask(order: int) -> int:
    """Return the bitmask that selects the last `order` bytes of a history."""
    return 256**order - 1 if order < 8 else -1


def _find_missing_contexts(
    batch: pa.RecordBatch, common_indexes: dict[int, KeyIndexer]
) -> pa.Table:
    """Return the distinct (``text_key``, ``order``, ``context``) rows for contexts not in `common_indexes`."""
    histories, lengths = _build_byte_histories(batch["text"])
    text_starts = lengths_to_offsets(lengths + len(PADDING))
    chunks = []
    for start in range(0, len(histories) - 1, BYTES_PER_PART):
        contexts = histories[:-1][start : start + BYTES_PER_PART]
        positions = np.arange(start, start + len(contexts))
        # A suffix of a common context is at least as frequent, so only misses need checking at lower orders.
        for order in sorted(common_indexes, reverse=True):
            contexts = contexts & _context_mask(order)
            missing = np.flatnonzero(common_indexes[order].find(contexts) < 0)
            missing = missing[histories[positions[missing] + 1] & 255 != PADDING[0]]
            contexts = contexts[missing]
            positions = positions[missing]
            keys = batch["text_key"].take(
                np.searchsorted(text_starts, positions, "right") - 1
            )
            chunks.append(
                pa.table(
                    {
                        "text_key": keys,
                        "order": np.full(len(keys), order, "i4"),
                        "context": contexts,
                    }
                )
            )
    return (
        pa.concat_tables(chunks)
        .group_by(["text_key", "order", "context"], use_threads=False)
        .aggregate([])
    )


def _deduplicate_contexts(context_lists: pa.Array) -> pa.Table:
    """Flatten the per-text `context_lists` and deduplicate by ``order`` and ``context``."""
    entries = pa.Table.from_struct_array(context_lists.flatten())
    keys = pd.DataFrame({key: entries[key].to_numpy() for key in ("order", "context")})
    return entries.filter(~keys.duplicated().to_numpy())


def _build_odds_table(counts: pa.Table, complete: bool, step: int = 2**12) -> OddsTable:
    """Build an odds table from `count_contexts` output, in chunks of `step` rows."""
    slots = np.zeros((len(counts) + 1, 17), np.int32)
    packed = [np.zeros(16, np.uint32)]
    next_slot = 1
    for start in range(0, len(counts), step):
        followers, offsets = flatten_list_column(
            counts["followers"][start : start + step].combine_chunks()
        )
        num_rows = len(offsets) - 1
        rows = np.repeat(np.arange(num_rows), np.diff(offsets))
        high_nibbles = followers >> 4 & 15
        low_nibbles = followers & 15
        chunk_slots = slots[start : start + num_rows]
        chunk_slots[rows, high_nibbles] = chunk_slots[:, 16] = 1
        num_slots = np.count_nonzero(chunk_slots)
        chunk_slots[chunk_slots > 0] = np.arange(next_slot, next_slot + num_slots)
        nibble_counts = np.zeros((num_slots, 16), np.int64)
        nibble_counts[chunk_slots[rows, high_nibbles] - next_slot, low_nibbles] = (
            followers >> 8
        )
        np.add.at(
            nibble_counts,
            (chunk_slots[rows, 16] - next_slot, high_nibbles),
            followers >> 8,
        )
        packed.append(_pack_log_odds(nibble_counts).view(np.uint32).ravel())
        next_slot += num_slots
    return OddsTable(
        counts["order"].to_numpy(),
        counts["context"].to_numpy(),
        slots,
        np.concatenate(packed),
        complete,
    )


def _pack_log_odds(counts: np.ndarray) -> np.ndarray:
    """Convert each slot's 16 nibble counts to quantized log odds against each bit, given the preceding bits."""
    log_odds = np.empty((*counts.shape, 4), np.int8)
    for bit in range(4):
        log_counts = np.log(
            counts.reshape(len(counts), 2**bit, 2, -1).sum(axis=3) + PRIOR_COUNT
        )
        quantized = np.clip(
            np.rint((log_counts[:, :, ::-1] - log_counts) / LOG_ODDS_STEP), -127, 127
        )
        log_odds[:, :, bit] = np.repeat(
            quantized.reshape(len(counts), -1), 8 >> bit, axis=1
        )
    return log_odds
