"""Plans for the slice report and its underlying user-day tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import ALL_DAYS, DateRange, as_utc
from feedgauge.jobs.slices import backfill_slices, correct_slices, load_daily_slices
from feedgauge.operators import slices
from feedgauge.operators.selection import filter_by_ingestion_time
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import TODAY
from feedgauge.runtime import new_run_dir


def daily_slices_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Load yesterday's activity, aggregated by os, gender and age, into the slice table and return those rows.

    This is the nightly load. Analysts query the aggregate table instead of the raw logs. With a persistent `output`,
    user profiles are stored as well, so later runs read only new events.
    """
    target = f"{output or new_run_dir(spark, 'daily-slices')}/slices"
    state = output and f"{output}/state"
    return load_daily_slices(
        spark,
        **Dataset(spark, data_dir).logs(),
        target=target,
        as_of=as_of,
        state=state,
    )


def daily_slices_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = ALL_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Backfill the slice table for `days` (all days by default) and return the table.

    Use it for the initial load or after missed nightly loads.
    """
    target = f"{output or new_run_dir(spark, 'slice-backfill')}/slices"
    return backfill_slices(
        spark, **Dataset(spark, data_dir).logs(), target=target, days=days
    )


def daily_slices_late_correction(
    spark: SparkSession,
    data_dir: str,
    *,
    loaded_on: date = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Return the slices of previously loaded days that change once late-arriving events are included.

    The table is first loaded from events ingested before `loaded_on`, then corrected from the full logs.
    """
    target = f"{output or new_run_dir(spark, 'slice-correction')}/slices"
    logs = Dataset(spark, data_dir).logs()
    initial_logs = {
        name: filter_by_ingestion_time(log_df, before=as_utc(loaded_on))
        for name, log_df in logs.items()
    }
    correct_slices(spark, **initial_logs, target=target)
    return correct_slices(spark, **logs, target=target).filter(
        F.col("event_date") < loaded_on
    )


def feed_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views and likes per user and day, the feed input to the slice report."""
    return slices.feed_user_days(Dataset(spark, data_dir).feed())


def message_user_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per user and day.

    Unlike the standard slice report, this includes users who only sent or only received messages.
    """
    return slices.message_user_days(Dataset(spark, data_dir).messages())


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both services' measures per user, day and profile, before aggregation into slices.

    Use it to drill down from an unexpected slice value to individual users.
    """
    logs = Dataset(spark, data_dir).logs()
    profiles_df = slices.report_profiles(**logs)
    return slices.user_day_activity(
        slices.profiled_user_days(**logs, profiles=profiles_df)
    )


def dimension_slices(
    spark: SparkSession, data_dir: str, *, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Compute the slice report for `days` without writing it to a table."""
    return slices.slice_report(**Dataset(spark, data_dir).logs(), days=days)


def dimension_slices_lossless(
    spark: SparkSession, data_dir: str, *, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Compute the slice report, counting each event from a known user exactly once.

    Use it when slices must reconcile with the totals in other reports.
    """
    return slices.slice_report(
        **Dataset(spark, data_dir).logs(), days=days, rules=slices.LOSSLESS
    )


def slices_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the standard slice report against the logs for each day.

    The report drops some events and overcounts others, and the two errors can cancel out.
    """
    return slices.reconcile(**Dataset(spark, data_dir).logs())
