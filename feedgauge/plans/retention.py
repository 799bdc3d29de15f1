"""Plans for cohort retention, growth accounting and root cause analysis of anomalous days."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.retention import study_retention
from feedgauge.operators import audience, investigations, retention
from feedgauge.operators.investigations import BASELINE_DAYS, DROP_DIMENSIONS
from feedgauge.operators.retention import ADS, LOOKBACK_DAYS
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import CAMPAIGN_DAY, DROP_DAY, TODAY
from feedgauge.runtime import new_run_dir


def cohort_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count active users per day and source for each daily cohort in the lookback window."""
    return retention.compute_cohort_activity(
        Dataset(spark, data_dir).feed(), as_of, lookback
    )


def retention_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute retention curves for recent daily cohorts, split by organic and paid acquisition."""
    return retention.compute_retention_rates(
        cohort_activity(spark, data_dir, as_of=as_of, lookback=lookback)
    )


def retention_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Pivot retention counts and rates by days since first activity, for use in a heatmap."""
    return retention.build_retention_matrix(
        retention_rates(spark, data_dir, as_of=as_of, lookback=lookback), lookback + 1
    )


def retention_gap_by_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each cohort's mean retention gap (organic minus paid) in percentage points."""
    return retention.compute_retention_gap_by_cohort(
        retention_rates(spark, data_dir, as_of=as_of, lookback=lookback)
    )


def retention_gap_overall(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    lookback: int = LOOKBACK_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Compute the overall retention gap (organic minus paid) as a measure of paid traffic quality.

    Also writes the underlying cohort tables.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "retention")
    return study_retention(
        spark, feed=feed, output=output, as_of=as_of, lookback=lookback
    )


def weekly_service_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention curves per service to compare the feed with the messenger."""
    return retention.compute_weekly_service_retention(**Dataset(spark, data_dir).logs())


def audience_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained and churned users per day and week, since a stable total can mask churn."""
    return _compute_audience_flow(spark, data_dir).drop(
        "active_users", "returned_users"
    )


def audience_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily and weekly active users into new, retained and reactivated users."""
    return _compute_audience_flow(spark, data_dir).drop("churned_users", "churn_rate")


def campaign_cohort_quality(
    spark: SparkSession, data_dir: str, *, day: date = CAMPAIGN_DAY, source: str = ADS
) -> DataFrame:
    """Compare a campaign cohort's daily retention with that of other users from the same source.

    High acquisition volume does not justify a campaign's cost if the users churn immediately.
    """
    return investigations.compute_campaign_retention(
        Dataset(spark, data_dir).feed(), day, source
    )


def campaign_active_days(
    spark: SparkSession, data_dir: str, *, day: date = CAMPAIGN_DAY, source: str = ADS
) -> DataFrame:
    """Compute the distribution of active days in users' first 14 days, for a campaign cohort and all other users."""
    return investigations.compute_campaign_active_days(
        Dataset(spark, data_dir).feed(), day, source
    )


def audience_drop_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DROP_DAY,
    dimensions: Sequence[str] = DROP_DIMENSIONS,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Rank segments by their drop in active users on `day` relative to the preceding baseline period.

    A drop concentrated in a few cities or one OS helps identify the root cause.
    """
    return investigations.rank_segments_by_user_loss(
        Dataset(spark, data_dir).feed(), day, dimensions, baseline_days
    )


def audience_drop_users(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = DROP_DAY,
    baseline_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Return users who were active in the baseline period but inactive on `day`, with their last known location.

    If their entire city had no activity and they later returned, the likely cause is a connectivity outage.
    """
    return investigations.find_missing_users(
        **Dataset(spark, data_dir).logs(), day=day, baseline_days=baseline_days
    )


def _compute_audience_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.compute_growth_accounting(
        audience.user_days(Dataset(spark, data_dir).feed())
    )
