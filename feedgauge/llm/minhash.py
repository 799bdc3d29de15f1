"""Near-duplicate detection using MinHash LSH, with candidates filtered by odd sketch and verified on full shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash sample. Samples shared by two texts cancel
in the XOR of their sketches, so its popcount estimates how many samples differ. The estimate is most accurate at high
similarity, and a sketch takes 64 bytes compared with a kilobyte for the full signature.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    Batches,
    to_list_column,
    flatten_list_column,
    matrix_to_list_column,
    split_batches_by_bytes,
    to_matrix,
)
from feedgauge.llm.components import connected_components, with_components
from feedgauge.llm.tables import (
    broadcast_if_small,
    skew_join,
    stored,
    with_canonical_id,
)
from feedgauge.llm.tiles import Matcher, find_spanning_edges
from feedgauge.llm.words import (
    GOLDEN_GAMMA,
    hash_words,
    splitmix64_finalize,
    hash_shingles,
    to_utf8_bytes,
)

# Maximum probability that a pair at the similarity threshold shares no LSH band.
BAND_MISS_PROBABILITY = 1e-5
# The sketch filter rejects a pair only if its estimated similarity is this many standard errors below the threshold.
SKETCH_MARGIN = 5.5
# Size of the odd sketch of a full shingle set, used to skip most exact comparisons that would fail.
SET_PARITY_BITS = 2048
# When sizing blocks of full shingle sets, this many shingles count as one extra document.
SHINGLES_PER_WEIGHT = 2048


@dataclass(frozen=True)
class Similarity:
    """Texts are near duplicates if the Jaccard similarity of their `shingle_words`-grams is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Expected a threshold in (0, 1], one word or more, and sketches of whole 64-bit words."
            )

    def band_rows(self) -> int:
        """Return the largest number of samples per band that satisfies `BAND_MISS_PROBABILITY`, or 1 if none does."""
        miss_probs = {
            rows: (1 - self.threshold**rows) ** (self.samples // rows)
            for rows in range(1, self.samples + 1)
        }
        return max(
            (
                rows
                for rows, miss_prob in miss_probs.items()
                if miss_prob <= BAND_MISS_PROBABILITY
            ),
            default=1,
        )

    def most_odd_bits(self) -> float:
        """Return the maximum Hamming distance between two sketches for their texts to remain a candidate pair."""
        load = 8 * self.samples * (1 - self.threshold) / self.sketch_bits
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        sketch_variance = (
            self.sketch_bits * (math.expm1(load) - load) / (4 * self.samples) ** 2
        )
        max_distance = (
            1
            - self.threshold
            + SKETCH_MARGIN * math.sqrt(sampling_variance + sketch_variance)
        )
        return (
            -self.sketch_bits
            / 2
            * math.expm1(-4 * self.samples * max_distance / self.sketch_bits)
        )


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = 1024
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest id in a connected component of near duplicates, and that document is kept.
    Identical shingle sets are deduplicated first. LSH bands then generate candidates, which are filtered by sketch and
    grouped. Only documents in a candidate group are read again, to verify matches on their full sets of 64-bit shingle
    hashes. Bucket and group sizes are not capped; each task compares two blocks of about `block_rows` documents.

    Null or blank texts have no shingles, and rows with a null id get a null component; both match nothing and are kept.
    A text shorter than the shingle size forms one shingle, and long texts are not truncated. Rows that share an id are
    treated as one document with the union of their edges. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")
    )
    sketches = stored(sketch_texts(texts, similarity))
    eligible = with_canonical_id(
        sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    )
    is_canonical = F.col("id") == F.col("first_id")
    representatives = eligible.filter(is_canonical & (F.col("copies") > 1)).distinct()
    groups = _find_candidate_groups(
        eligible.filter(F.col("copies") == 1).union(representatives),
        similarity,
        block_rows,
    )
    weight = 1 + F.col("n_shingles") / SHINGLES_PER_WEIGHT
    candidates = sketch_texts(
        texts.join(broadcast_if_small(groups), "id").distinct(),
        similarity,
        keep_sets=True,
    )
    members = stored(
        candidates.select("group", "id", weight.alias("weight"), "sketch", "shingles")
    )
    verified_edges = find_spanning_edges(members, _set_matcher(similarity), block_rows)
    exact_match_edges = stored(
        eligible.filter(~is_canonical).select("id", F.col("first_id").alias("root"))
    )
    shingle_counts = sketches.select(F.col("id").alias("doc_id"), "n_shingles")
    return with_components(
        shingle_counts, "doc_id", verified_edges.union(exact_match_edges)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` keeps, with all their columns.

    If several rows share a kept id, only the row whose text sorts last is retained.
    """
    labeled = near_duplicates(docs, similarity).filter(F.col("doc_id").isNotNull())
    affected_ids = stored(
        labeled.groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
    )
    join_condition = docs["doc_id"] == affected_ids["doc_id"]
    duplicate_ids = affected_ids.filter("kept")
    unaffected_rows = docs.join(
        broadcast_if_small(affected_ids), join_condition, "anti"
    )
    if duplicate_ids.isEmpty():
        return unaffected_rows
    duplicate_rows = docs.join(
        broadcast_if_small(duplicate_ids), join_condition, "semi"
    )
    deduplicated = duplicate_rows.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unaffected_rows.union(deduplicated.select("row.*"))


def sketch_texts(
    texts: DataFrame, similarity: Similarity, keep_sets: bool = False
) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``digest``, ``sketch`` and ``bands`` (or ``shingles`` if `keep_sets`)."""
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            0, 2**32, (similarity.samples, 1), np.uint32
        )
        | 1
    )
    rows_per_band = similarity.band_rows()
    n_bands = similarity.samples // rows_per_band
    extra_column = "shingles" if keep_sets else "bands"

    def sketch_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            words = hash_words(to_utf8_bytes(batch["text"]))
            sets = [
                hash_shingles(words.hashes[a:b], similarity.shingle_words)
                for a, b in pairwise(words.bounds)
            ]
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            minhashes = np.array(
                [_compute_minhashes(shingles, multipliers) for shingles in sets],
                np.uint64,
            )
            samples = splitmix64_finalize(
                minhashes
                + np.arange(similarity.samples, dtype=np.uint64) * GOLDEN_GAMMA
            )
            band_keys = (
                samples[:, : n_bands * rows_per_band]
                .reshape(len(sets), n_bands, rows_per_band)
                .sum(axis=2)
            )
            columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            columns["n_shingles"] = sizes
            columns["digest"] = pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
            )
            sketches = _build_odd_sketches(
                samples.ravel(),
                np.full(len(sets), similarity.samples),
                similarity.sketch_bits,
            )
            columns["sketch"] = matrix_to_list_column(sketches.view(np.int64))
            if keep_sets:
                columns[extra_column] = to_list_column(
                    np.concatenate(sets).view(np.int64), sizes
                )
            else:
                columns[extra_column] = matrix_to_list_column(band_keys.view(np.int64))
            yield pa.record_batch(columns)

    added_fields = f"n_shingles long, digest binary, sketch array<long>, {extra_column} array<long>"
    return texts.mapInArrow(
        sketch_partition,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {added_fields}",
    )


def _find_candidate_groups(
    sketches: DataFrame, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return the ``id`` and candidate ``group`` of each document that matches another on both a band and its sketch."""
    bands = sketches.select("id", F.explode("bands").alias("group"))
    collisions = stored(bands.groupBy("group").count().filter(F.col("count") > 1))
    joined = (
        skew_join(bands, collisions, ["group"], "count")
        .drop("count")
        .join(sketches.select("id", "sketch"), "id")
    )
    members = stored(joined.withColumn("weight", F.lit(1)))
    components = connected_components(
        find_spanning_edges(members, _sketch_matcher(similarity), block_rows)
    )
    roots = components.select(F.col("root").alias("id"), "root").distinct()
    return stored(components.union(roots).withColumnRenamed("root", "group"))


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), 512):
        permuted = multipliers * (shingles[start : start + 512] >> 32).astype(np.uint32)
        np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
    return minhashes


def _build_odd_sketches(
    values: np.ndarray, sizes: np.ndarray, n_bits: int
) -> np.ndarray:
    """Split `values` by `sizes` and sketch each segment: a bit is set if an odd number of values map to it."""
    sketches = np.zeros((len(sizes), n_bits // 64), np.uint64)
    bit_idx = values % n_bits
    word_idx = np.repeat(np.arange(0, sketches.size, n_bits // 64), sizes) + (
        bit_idx >> 6
    ).view(np.int64)
    np.bitwise_xor.at(sketches.ravel(), word_idx, 1 << (bit_idx & 63))
    return sketches


def _sketch_matcher(similarity: Similarity) -> Matcher:
    max_distance = similarity.most_odd_bits()

    def matcher(batch: pa.RecordBatch):
        sketches = to_matrix(batch["sketch"], similarity.sketch_bits // 64, np.uint64)
        return (
            lambda left, right: np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1
            )
            <= max_distance
        )

    return matcher


def _set_matcher(similarity: Similarity) -> Matcher:
    sketch_matcher = _sketch_matcher(similarity)
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator().as_integer_ratio()
    )

    def matcher(batch: pa.RecordBatch):
        passes_sketch_filter = sketch_matcher(batch)
        values, offsets = flatten_list_column(batch["shingles"])
        sets = [values[start:end] for start, end in pairwise(offsets)]
        sizes = np.diff(offsets)
        parities = _build_odd_sketches(values.view(np.uint64), sizes, SET_PARITY_BITS)

        def passes_parity_filter(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            # The Hamming distance between two sets' odd sketches is a lower bound on their symmetric difference.
            distance = np.bitwise_count(parities[left] ^ parities[right]).sum(
                axis=1, dtype=np.int64
            )
            return (denominator + numerator) * distance <= (denominator - numerator) * (
                sizes[left] + sizes[right]
            )

        def meets_jaccard_threshold(i: int, j: int) -> bool:
            merged = np.sort(np.concatenate([sets[i], sets[j]]), kind="stable")
            intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
            return denominator * intersection_size >= numerator * (
                len(merged) - intersection_size
            )

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = passes_sketch_filter(left, right)
            mask[mask] = passes_parity_filter(left[mask], right[mask])
            mask[mask] = list(map(meets_jaccard_threshold, left[mask], right[mask]))
            return mask

        return matches

    return matcher
