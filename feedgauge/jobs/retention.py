"""Compare cohort retention between organic and paid traffic."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.retention import (
    LOOKBACK_DAYS,
    compute_cohort_activity,
    compute_retention_gap_by_cohort,
    compute_mean_retention_gap,
    compute_retention_rates,
)
from feedgauge.sinks.tables import store
from feedgauge.sources.logs import Source, read_feed


def study_retention(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    as_of: date,
    lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Compute the mean retention gap (organic minus paid) in percentage points.

    Writes ``cohorts`` (active users and retention rates for both sources) and ``gaps`` (the gap per cohort) to the
    `output` directory, overwriting them on a rerun.
    """
    rates = store(
        compute_retention_rates(
            compute_cohort_activity(read_feed(spark, feed), as_of, lookback)
        ),
        output,
        "cohorts",
    )
    return compute_mean_retention_gap(
        store(compute_retention_gap_by_cohort(rates), output, "gaps")
    )
