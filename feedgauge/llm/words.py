"""Word tokenization and hashing. Words are split on ASCII whitespace and compared with A-Z lowercased."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgauge.llm.batches import lengths_to_offsets, expand_run_indices

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
WORD_PATTERN = f"{NON_WHITESPACE_PATTERN}+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# 2^64 divided by the golden ratio: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class HashedWords(NamedTuple):
    """A tokenized batch of texts: each word's 64-bit hash and byte length, and the offsets of each text's words."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def word_count(text: Column | str) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN))).cast("long")


def truncate_to_words(text: Column, max_words: Column) -> Column:
    """Truncate `text` after `max_words` words, preserving the original whitespace."""
    return F.array_join(
        F.slice(
            F.split(text, f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"),
            1,
            max_words.cast("int"),
        ),
        "",
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_words(texts: list[bytes]) -> HashedWords:
    """Tokenize `texts` and hash their words as one vectorized batch, eight bytes at a time."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return splitmix64_finalize(
            (uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    run_idx, block_idx = expand_run_indices((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[run_idx]
    offsets = 8 * (block_idx + 1)
    np.add.at(
        hashes,
        word_idx,
        splitmix64_finalize(
            hash_blocks(starts[word_idx] + offsets, lengths[word_idx] - offsets)
        ),
    )
    hashes[long_word_idx] = splitmix64_finalize(hashes[long_word_idx])
    return HashedWords(
        hashes,
        lengths,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of one text's `size`-word shingles.

    A text with fewer than `size` words produces one shingle, and an empty text produces none.
    """
    shingles = hashes[: max(len(hashes) - size + 1, 1)]
    for shift in range(1, min(size, len(hashes))):
        shingles = (shingles ^ (shingles >> 29)) * GOLDEN_GAMMA + hashes[
            shift : shift + len(shingles)
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
