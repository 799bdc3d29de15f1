"""Intermediate tables materialized in shared storage, and the joins, sampling and prefix sums built on them."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.joins import broadcast_limit, lookup_join
from feedgauge.runtime import new_run_dir, session_settings

# Upper bound on the size of a row of a few numbers or digests in a broadcast hash table.
NARROW_ROW_BYTES = 96
# In a shuffle join, a key is salted if it has over 1/KEY_SHARES of the rows, so fewer than KEY_SHARES keys are salted.
KEY_SHARES = 50_000

# Keep Arrow batches small: each one is held in several off-heap copies while it is sent to Python.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "15m"}


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and read it back, so the result survives executor loss."""
    path = new_run_dir(df.sparkSession, "corpus")
    with session_settings(df.sparkSession, _SMALL_BATCH_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table of narrow, fixed-width rows and hint a broadcast if it fits the session's limit."""
    can_broadcast = df.count() * NARROW_ROW_BYTES <= broadcast_limit(df)
    return F.broadcast(df) if can_broadcast else df.hint("merge")


def skew_join(
    df: DataFrame,
    key_counts: DataFrame,
    keys: list[str],
    count_col: str,
    how: str = "inner",
    salt_by: str = "id",
) -> DataFrame:
    """Join a skewed `df` to `key_counts`, a materialized table with one narrow row per join key.

    `count_col` holds each key's row count. If `key_counts` is small, it is broadcast. Otherwise each hot key is salted
    by a hash of `salt_by`, with the number of salts proportional to its row count. In that case only the hot keys are
    broadcast, and replication adds at most `KEY_SHARES` rows to `key_counts`.
    """
    num_keys, total_rows = key_counts.agg(F.count("*"), F.sum(count_col)).first()
    if not num_keys or num_keys * NARROW_ROW_BYTES <= broadcast_limit(df):
        return df.join(F.broadcast(key_counts), keys, how)
    num_salts = F.ceil(F.col(count_col) / math.ceil(total_rows / KEY_SHARES))
    hot_keys = key_counts.filter(num_salts > 1).select(*keys, num_salts.alias("salts"))
    salt = F.zeroifnull(F.pmod(F.xxhash64(salt_by), "salts"))
    salted = (
        df.join(F.broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated = key_counts.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def find_count_cutoff(counts: DataFrame, row_size: Column, room: int) -> int:
    """Return the highest ``count`` at which the cumulative `row_size` exceeds the budget `room`, or 0 if all rows fit.

    Rows are accumulated in descending ``count`` order, and rows with equal counts are included or excluded together.
    """
    size_by_count = (
        counts.groupBy("count")
        .agg(F.sum(row_size).alias("size"))
        .orderBy(F.desc("count"))
        .limit(room + 1)
        .toArrow()
    )
    return int(
        size_by_count["count"]
        .to_numpy()[size_by_count["size"].to_numpy().cumsum() > room]
        .max(initial=0)
    )


def hash_sample(
    df: DataFrame, max_rows: int, by: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` rows by taking those with the smallest hashes of the `by` columns.

    A plain top-k would send `max_rows` rows from every partition to one task. To avoid that, the rows are counted first
    and prefiltered to slightly more than the sample size.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 11) / 2**53
    fraction = (max_rows + 8 * math.sqrt(max_rows) + 32) / max(df.count(), 1)
    return (
        df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(max_rows)
    )


def with_canonical_id(df: DataFrame) -> DataFrame:
    """Add the minimum ``id`` (``first_id``) and row count (``copies``) per ``digest`` to a materialized table."""
    digest_groups = df.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    duplicate_groups = stored(digest_groups.filter(F.col("copies") > 1))
    return skew_join(df, duplicate_groups, ["digest"], "copies", "left").withColumns(
        {
            "first_id": F.coalesce("first_id", "id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def with_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each entry in `sums`, ordered by `order_by` within each `by` group.

    Rows are range-partitioned into roughly equal sizes, so a large group spans many tasks. Each partition is summed
    independently, and only the partition totals are combined. `df` is read twice, so it should be materialized.
    """
    partitioned = stored(
        df.repartitionByRange(*by, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    keys = [*by, "range"]
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = partitioned.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offset_struct = F.struct(
        *(F.zeroifnull(F.sum(name).over(preceding_ranges)).alias(name) for name in sums)
    )
    range_offsets = stored(range_totals.select(*keys, offset_struct.alias("carry")))
    local_sums = {
        name: F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in sums.items()
    }
    joined = lookup_join(partitioned.withColumns(local_sums), range_offsets, keys)
    return joined.withColumns(
        {name: F.col(name) + F.col("carry")[name] for name in sums}
    ).drop("range", "carry")
