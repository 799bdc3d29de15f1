"""Exact ranks, quantiles and top-N rows for groups that are too large for a single task.

A plain window sorts an entire group in one task, and ``percentile`` holds an entire group in memory.
This module splits each group into ordered blocks, sorts them in parallel and combines only their totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.joins import SALT_BUCKETS, null_safe_join

# Each block's width is about 0.5% of the magnitude of its values.
_BLOCKS_PER_DOUBLING = 128

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def value_block(value_col: str) -> Column:
    """Map a numeric column to an order-preserving, log-scale block ID without sampling the data.

    Values between 1e-6 and 1e6 fall into about 5,000 blocks.
    """
    value = F.col(value_col).cast("double")
    # The smallest positive double is 2^-1074, so the shifted log is positive and applying the sign preserves order.
    magnitude = F.floor((F.log2(F.abs(value)) + 1075) * _BLOCKS_PER_DOUBLING)
    return F.when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block: Column,
    order_col: str,
    weight: Column,
) -> DataFrame:
    """Add ``before``, the sum of `weight` over preceding rows in the group, and ``total``, the group's sum.

    Rows are ordered by `block`, then by `order_col`, which must be unique within a group.
    """
    with_blocks = df.withColumns({"block": block, "row_weight": weight})
    block_keys = [*group_cols, "block"]
    group_window = Window.partitionBy(*group_cols).orderBy("block")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        with_blocks.groupBy(block_keys)
        .agg(F.sum("row_weight").alias("block_weight"))
        .select(
            *block_keys,
            (F.sum("block_weight").over(group_window) - F.col("block_weight")).alias(
                "offset"
            ),
            F.sum("block_weight").over(unbounded_window).alias("total"),
        )
    )
    block_prefix_sum = F.sum("row_weight").over(
        Window.partitionBy(block_keys).orderBy(order_col)
    ) - F.col("row_weight")
    return (
        null_safe_join(
            with_blocks.withColumn("before", block_prefix_sum), offsets, block_keys
        )
        .withColumn("before", F.col("before") + F.col("offset"))
        .drop("block", "row_weight", "offset")
    )


def rank_values(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Apply `with_running_totals` in ascending order of the numeric `value_col`.

    `value_counts` must have one row per group and distinct value, with the value's frequency in
    `weight_col`. Any number of ties is therefore represented by a single row.
    """
    return with_running_totals(
        value_counts, group_cols, value_block(value_col), value_col, F.col(weight_col)
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return an aggregate expression for the exact, linearly interpolated quantile of `rank_values` output."""
    position = (F.col("total") - 1) * probability
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `rank_col`.

    For small `n`, Spark applies the limit to each input partition before the shuffle. For larger `n`,
    each group is first salted and limited per salt bucket.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_n(
            df, *group_cols, F.pmod(F.hash(*df.columns), F.lit(SALT_BUCKETS**2))
        )
    return take_top_n(df, *group_cols)
