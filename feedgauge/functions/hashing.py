"""Hash buckets that other systems can reproduce with any standard XXH64 implementation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and uses the hash of each argument as the seed of the next.
# This value hashes to 0, so the next argument is hashed with the standard seed.
_ZERO_SEED_PREFIX = -365884300664092260


def xxh64(value: Column) -> Column:
    """Compute XXH64 with seed 0 as a signed long. Null input returns null.

    Strings are hashed as UTF-8, and integers as the little-endian bytes of their type.
    """
    return F.when(value.isNotNull(), F.xxhash64(F.lit(_ZERO_SEED_PREFIX), value))


def hash_bucket(value: Column, num_buckets: int) -> Column:
    """Return the unsigned `xxh64` hash of `value` modulo `num_buckets`."""
    if num_buckets < 1:
        raise ValueError(f"At least one bucket is needed, got {num_buckets}.")
    signed_hash = xxh64(value)
    sign_correction = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + sign_correction) % num_buckets
    ).cast("int")


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random long that depends only on the seed and the key columns.

    Unlike ``rand``, it is deterministic across repartitioning and task retries.
    """
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)
