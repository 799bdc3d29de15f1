"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedgauge.llm.tables import stored
from feedgauge.llm.words import WORD_PATTERN, word_count

PIECE_COLUMNS = ("doc_id", "doc_length", "copy", "start", "length")
PLACEMENT_COLUMNS = ("sequence_id", "position", "capacity", "filled")


@dataclass(frozen=True)
class SequenceLengths:
    """Allowed sequence `capacities` and their training cost model.

    The cost of a sequence is its capacity (including padding), plus a fixed `overhead`, plus an attention term. The
    attention term is quadratic in the capacity and equals the token cost at a capacity of `attention_parity`.
    """

    capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 64
    attention_parity: float = 24_576

    def __post_init__(self) -> None:
        if not self.capacities or min(self.capacities) < 1:
            raise ValueError("Expected one or more positive capacities.")

    def cost(self, capacity: int) -> float:
        return self.overhead + capacity + capacity**2 / self.attention_parity


def pack_documents(
    docs: DataFrame,
    lengths: SequenceLengths = SequenceLengths(),
    tokens: Column | None = None,
    shard_pieces: int = 20_000,
) -> DataFrame:
    """Assign every token of `docs` to exactly one sequence. `tokens` is a row's token count (default: word count).

    Only documents longer than the largest capacity are split, into pieces of that length plus a remainder. Returns one
    row per piece: ``doc_id``, ``doc_length``, ``copy``, the piece's ``start`` and ``length``, its ``sequence_id`` and
    ``position``, and that sequence's ``capacity`` and ``filled`` length. Pieces are hash-partitioned into shards of
    about `shard_pieces`. Each shard is a uniform sample of the corpus, packed independently and deterministically.

    A null text or one with no tokens produces one row of length 0 with no sequence. Rows with the same id and length
    are all packed, numbered by ``copy`` from 0; null is treated as a regular id. Pieces of equal length are ordered by
    id. Empty input returns no rows, and other columns are ignored.
    """
    max_capacity = max(lengths.capacities)
    size = F.col("doc_length")
    n_tokens = (
        word_count("text")
        if tokens is None
        else F.greatest(tokens.cast("long"), F.lit(0))
    )
    doc_sizes = stored(
        docs.groupBy(
            F.col("doc_id").cast("long").alias("doc_id"), n_tokens.alias("doc_length")
        ).count()
    )
    n_pieces = (
        doc_sizes.agg(F.sum(F.col("count") * F.ceil(size / max_capacity))).first()[0]
        or 1
    )
    n_shards = math.ceil(n_pieces / shard_pieces)
    pieces = (
        doc_sizes.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(max_capacity)
                )
            ),
        )
        .withColumn("length", F.least(size - F.col("start"), F.lit(max_capacity)))
        .select(*PIECE_COLUMNS)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in PIECE_COLUMNS[:-1]),
            ]
        )
        bins, positions, capacities, loads = map(
            np.array, pack_best_fit(shard["length"].to_pylist(), lengths)
        )
        placements = [
            bins * n_shards + shard["shard"].to_numpy(),
            positions,
            capacities[bins],
            loads[bins],
        ]
        return pa.table(
            [*shard.select(PIECE_COLUMNS).columns, *placements],
            [*PIECE_COLUMNS, *PLACEMENT_COLUMNS],
        )

    sharded = pieces.filter(size > 0).withColumn(
        "shard", F.pmod(F.xxhash64(*PIECE_COLUMNS), F.lit(n_shards))
    )
    packed = sharded.groupBy("shard").applyInArrow(
        pack_shard, ", ".join(f"{c} long" for c in PIECE_COLUMNS + PLACEMENT_COLUMNS)
    )
    return packed.unionByName(pieces.filter(size == 0), allowMissingColumns=True)


def assemble_sequences(
    docs: DataFrame, placements: DataFrame, tokens: Column | None = None
) -> DataFrame:
    """Build sequences from the output of `pack_documents`. `tokens` is a row's token array (default: its words).

    Returns ``sequence_id``, ``capacity``, the pieces' ``doc_ids`` and ``positions``, and the unpadded ``tokens``. Rows
    with the same id and length are treated as duplicates and all use the token array that sorts last.
    """
    tokens = (
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        if tokens is None
        else tokens
    )
    join_key = F.struct("doc_id", "doc_length").alias("document")
    tokenized = docs.select(F.col("doc_id").cast("long"), tokens.alias("tokens"))
    tokenized = tokenized.withColumn("doc_length", F.size("tokens").cast("long"))
    doc_tokens = tokenized.groupBy(join_key).agg(F.max("tokens").alias("tokens"))
    joined = (
        placements.filter(F.col("length") > 0)
        .select("*", join_key)
        .join(doc_tokens, "document")
    )
    part = F.slice(
        "tokens", (F.col("start") + 1).cast("int"), F.col("length").cast("int")
    )
    pieces = joined.select(
        "sequence_id",
        "capacity",
        F.struct("position", "doc_id", part.alias("part")).alias("piece"),
    )
    sequences = pieces.groupBy("sequence_id", "capacity").agg(
        F.sort_array(F.collect_list("piece")).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "capacity",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.position").alias("positions"),
        F.flatten("pieces.part").alias("tokens"),
    )


def token_ids(text: Column | str, tokenizer_file: str) -> Column:
    """Encode `text` as token ids using a `tokenizers` JSON file read on the driver. Null yields an empty array."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        for texts in batches:
            encodings = (
                tokenizer.encode(value.as_py() or "", add_special_tokens=False)
                for value in texts
            )
            yield pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )

    return encode(text)


def pack_best_fit(
    sizes: list[int], lengths: SequenceLengths
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack `sizes`, given in descending order. Return each piece's bin and position, and each bin's capacity and load.

    Each piece goes into the open bin with the least free space that fits it, regardless of capacity. If none fits, a
    new bin is opened at the capacity with the lowest cost per token when filled with the upcoming pieces. Those pieces
    may end up in other bins, so each bin is finally shrunk to the smallest capacity that holds its load.
    """
    capacities = sorted(lengths.capacities)
    prefix_sums = list(accumulate(sizes, initial=0))

    def choose_capacity(start: int) -> int:
        def cost_per_token(capacity: int) -> float:
            n_tokens = (
                prefix_sums[
                    bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
                ]
                - prefix_sums[start]
            )
            return lengths.cost(capacity) / n_tokens

        return min(
            capacities[bisect_left(capacities, sizes[start]) :], key=cost_per_token
        )

    bins, positions, loads = [], [], []
    gaps: list[int] = []
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    for piece_idx, size in enumerate(sizes):
        if (best_fit_idx := bisect_left(gaps, size)) < len(gaps):
            gap = gaps[best_fit_idx]
            bin_id = bins_by_gap[gap].pop()
            if not bins_by_gap[gap]:
                del gaps[best_fit_idx]
        else:
            gap = choose_capacity(piece_idx)
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        positions.append(loads[bin_id])
        loads[bin_id] += size
        if not bins_by_gap[gap - size]:
            insort(gaps, gap - size)
        bins_by_gap[gap - size].append(bin_id)
    return (
        bins,
        positions,
        [capacities[bisect_left(capacities, load)] for load in loads],
        loads,
    )
