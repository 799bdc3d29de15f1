"""Explode rows by variant, segment or calendar grain, and fill gaps in sequences."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import period_start

# One output row, as a mapping from column name to a Column expression or literal.
Variant = Mapping[str, object]


def explode_variants(variants: Iterable[Variant]) -> Column:
    """Return a generator for ``select`` that emits one row per variant. All must have the same column names."""
    structs = [
        F.struct([F.lit(value).alias(name) for name, value in row.items()])
        for row in variants
    ]
    return F.inline(F.array(structs))


def create_literal_df(spark: SparkSession, rows: Iterable[Variant]) -> DataFrame:
    """Create a small DataFrame of literal rows without using a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_variants(rows))


def add_placeholder_rows(df: DataFrame, keys: Iterable[Variant]) -> DataFrame:
    """Append one row per key with all other columns null, so downstream aggregations include keys with no data."""
    return df.unionByName(
        create_literal_df(df.sparkSession, keys), allowMissingColumns=True
    )


def explode_by_segment(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot `dimensions` into ``dimension`` and a string ``dimension_value``, retaining the `keep` columns."""
    stringified = df.select(*keep, *[F.col(name).cast("string") for name in dimensions])
    return stringified.unpivot(
        list(keep), list(dimensions), "dimension", "dimension_value"
    )


def explode_by_grain(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Repeat each row once per ``grain``, adding the ``period_start`` for its ``day``."""
    periods = [
        {"grain": grain, "period_start": period_start(F.col("day"), grain)}
        for grain in grains
    ]
    return df.select("*", explode_variants(periods))


def negate_measures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate every column except `keys`, so that a downstream sum retracts the original rows."""
    return df.withColumns(
        {name: -F.col(name) for name in df.columns if name not in keys}
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    *,
    step: Column | int = 1,
    last: Column | None = None,
    zero: Sequence[str] = (),
    longest_gap: int | None = None,
) -> DataFrame:
    """Ensure each key has a row at every `step` of the integer `position_col`, from its first row to `last`.

    Generated rows are flagged ``is_gap`` and forward-filled, except that the `zero` columns are set to 0.
    `last` defaults to each key's last position. `longest_gap` caps the number of rows generated per gap.
    """
    next_position = F.lead(position_col).over(
        Window.partitionBy(*keys).orderBy(position_col)
    )
    fill_end = F.coalesce(
        next_position - step, F.col(position_col) if last is None else last
    )
    if longest_gap is not None:
        fill_end = F.least(fill_end, F.col(position_col) + step * longest_gap)
    positions = F.explode(F.sequence(position_col, "fill_end", F.lit(step).cast("int")))
    is_gap = F.col("filled") != F.col(position_col)
    return (
        df.withColumn("fill_end", fill_end)
        .withColumn("filled", positions)
        .withColumns(
            {
                "is_gap": is_gap,
                **{name: F.when(is_gap, 0).otherwise(F.col(name)) for name in zero},
            }
        )
        .withColumn(position_col, F.col("filled"))
        .drop("fill_end", "filled")
    )
