"""Two-sample significance tests implemented as Spark aggregations.

Each sample is passed as a column that is null for rows outside the sample, so a row can belong to both.
All tests are two-sided. If a test is undefined, its ``p_value`` and ``rejected`` are null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.measures import sums
from feedgauge.functions.probability import (
    normal_upper_tail,
    student_t_two_sided_p_value,
)
from feedgauge.operators.ranking import value_block
from feedgauge.operators.reshape import Variant, explode_variants

ALPHA = 0.05


class Comparison(NamedTuple):
    """Two samples to compare and the label columns that identify their result row."""

    labels: Variant
    a: Column
    b: Column


def moments(a: Column, b: Column) -> list[Column]:
    """Return aggregate expressions for the size (``n_``), ``mean_`` and ``var_`` of samples ``a`` and ``b``."""
    samples = {"a": a, "b": b}
    aggregates = {"n": F.count, "mean": F.avg, "var": _variance}
    return [
        aggregate(sample).alias(f"{name}_{arm}")
        for name, aggregate in aggregates.items()
        for arm, sample in samples.items()
    ]


def with_welch_result(sample_stats: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Add ``t_stat`` (a minus b), ``df``, ``p_value`` and ``rejected`` to rows aggregated with `moments`.

    The test is undefined if either sample has fewer than two values or both have zero variance.
    """
    se_squared_a = F.try_divide("var_a", "n_a")
    se_squared_b = F.try_divide("var_b", "n_b")
    se_squared = se_squared_a + se_squared_b
    dof_denominator = F.try_divide(se_squared_a**2, F.col("n_a") - 1) + F.try_divide(
        se_squared_b**2, F.col("n_b") - 1
    )
    test_stats = sample_stats.withColumns(
        {
            "t_stat": F.try_divide(
                F.col("mean_a") - F.col("mean_b"), F.sqrt(se_squared)
            ),
            "df": F.try_divide(se_squared**2, dof_denominator),
        }
    )
    return _with_p_value(
        test_stats, student_t_two_sided_p_value(F.col("t_stat"), F.col("df")), alpha
    )


def welch_test(
    rows: DataFrame, a: Column, b: Column, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test of equal means for each `by` group, or over all rows if `by` is empty."""
    return with_welch_result(rows.groupBy(*by).agg(*moments(a, b)), alpha).drop(
        "var_a", "var_b"
    )


def run_welch_tests(
    rows: DataFrame, comparisons: Sequence[Comparison], alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test on several pairs of samples in a single pass, returning one row per comparison."""
    aliases = [f"moments_{index}" for index in range(len(comparisons))]
    stats = rows.agg(
        *[
            F.struct(moments(pair.a, pair.b)).alias(alias)
            for alias, pair in zip(aliases, comparisons)
        ]
    )
    labelled = stats.select(
        explode_variants(
            {**pair.labels, "moments": F.col(alias)}
            for alias, pair in zip(aliases, comparisons)
        )
    )
    return with_welch_result(
        labelled.select(*comparisons[0].labels, "moments.*"), alpha
    ).drop("var_a", "var_b")


def mann_whitney_test(
    rows: DataFrame, a: Column, b: Column, by: Sequence[str] = (), alpha: float = ALPHA
) -> DataFrame:
    """Run the Mann-Whitney U test for each `by` group, or over all rows if `by` is empty.

    ``u_a`` counts the pairs in which sample a has the greater value, with ties counting as half. The
    p-value uses the normal approximation with tie and continuity corrections, regardless of sample size.
    The test is undefined if either sample is empty or all values are equal.
    """
    has_value = F.col("value").isNotNull()
    in_a = F.col("in_a")
    frequencies = (
        rows.select(
            *by,
            explode_variants([{"in_a": True, "value": a}, {"in_a": False, "value": b}]),
        )
        .groupBy(*by, "value")
        .agg(
            F.count_if(has_value & in_a).alias("n_a"),
            F.count_if(has_value & ~in_a).alias("n_b"),
        )
    )
    n_a = F.col("n_a").cast("double")
    n_b = F.col("n_b").cast("double")
    n, num_pairs = n_a + n_b, n_a * n_b
    # Count pairs within each value block in parallel, then derive cross-block pairs from the block totals.
    cumulative_n_b = F.sum("n_b").over(
        Window.partitionBy(*by, "block").orderBy("value")
    )
    count_aggs = sums("n_a", "n_b", "ties", "distinct_values")
    totals = (
        frequencies.withColumn("block", value_block("value"))
        .withColumns(
            {
                "u_a": n_a * (cumulative_n_b - n_b / 2),
                "ties": n**3 - n,
                "distinct_values": has_value.cast("int"),
            }
        )
        .groupBy(*by, "block")
        .agg(*count_aggs, *sums("u_a"))
        .groupBy(*by)
        .agg(*count_aggs, _combine_block_u_statistics().alias("u_a"))
    )
    variance = num_pairs / 12 * (n + 1 - F.try_divide("ties", n * (n - 1)))
    z = F.try_divide(F.abs(F.col("u_a") - num_pairs / 2) - 0.5, F.sqrt(variance))
    is_defined = (num_pairs > 0) & (F.col("distinct_values") > 1)
    p_value = F.when(is_defined, F.least(normal_upper_tail(z) * 2, F.lit(1.0)))
    results = _with_p_value(
        totals.withColumn("u_b", num_pairs - F.col("u_a")), p_value, alpha
    )
    return results.drop("ties", "distinct_values")


def _combine_block_u_statistics() -> Column:
    """Return an aggregate expression that combines per-block U statistics into the overall U.

    Each block contributes its own U, plus its ``n_a`` times the total ``n_b`` of all lower blocks.
    """

    def merge_block(acc: Column, block: Column) -> Column:
        u_a = acc["u_a"] + block["u_a"] + block["n_a"] * acc["n_b"]
        return F.struct(u_a.alias("u_a"), (acc["n_b"] + block["n_b"]).alias("n_b"))

    blocks = F.sort_array(F.collect_list(F.struct("block", "n_a", "n_b", "u_a")))
    return F.aggregate(
        blocks, F.struct(F.lit(0.0).alias("u_a"), F.lit(0.0).alias("n_b")), merge_block
    )["u_a"]


def _variance(sample: Column) -> Column:
    # Floating-point error from merging partial aggregates can give a constant sample a tiny nonzero variance.
    is_constant = (F.count(sample) > 1) & (F.min(sample) == F.max(sample))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(sample))


def _with_p_value(test_stats: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return test_stats.withColumn("p_value", p_value).withColumn(
        "rejected", F.col("p_value") <= alpha
    )
