"""Plans for log ingestion and archiving, data quality audits, user profile upserts and ad hoc SQL."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedgauge.jobs.archive import archive_logs
from feedgauge.jobs.ingest import ingest_feed, ingest_messages
from feedgauge.jobs.profiles import upsert_profiles
from feedgauge.operators.audit import audit_logs
from feedgauge.operators.selection import filter_by_ingestion_time
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import DELIVERY_CUTOFFS
from feedgauge.runtime import new_run_dir
from feedgauge.sources.sql import run_sql

# Derive dates from epoch seconds so they are in UTC regardless of the session time zone.
SOURCE_ACTIVITY_BY_OS = """
SELECT service, date_from_unix_date(int(floor(unix_seconds(time) / 86400))) AS day, os,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM (
    SELECT 'feed' AS service, time, user_id, os, source FROM feed_actions
    UNION ALL
    SELECT 'messenger', time, user_id, os, source FROM message_actions
)
WHERE source = :source
  AND time >= timestamp_seconds(86400L * unix_date(date(:start)))
  AND time < timestamp_seconds(86400L * (unix_date(date(:end)) + 1))
GROUP BY ALL
"""
CAMPAIGN_WEEK = {"start": date(2023, 6, 12), "end": date(2023, 6, 18), "source": "ads"}


def feed_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the feed's TSV exports and return the validation status of each line.

    Collectors can send truncated or duplicate lines. Valid lines are deduplicated and parsed into typed events;
    invalid lines are quarantined with a rejection reason.
    """
    output = output or new_run_dir(spark, "feed-ingest")
    input_path = Dataset(spark, data_dir).path("feed_lines")
    return ingest_feed(
        spark,
        lines=input_path,
        target=f"{output}/feed",
        quarantine=f"{output}/feed_quarantine",
    )


def message_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the messenger's JSON exports and return the validation status of each line.

    Clients differ in how they spell the receiver field and whether they quote numbers. These variants are accepted;
    lines that still fail validation are quarantined with a rejection reason.
    """
    output = output or new_run_dir(spark, "message-ingest")
    input_path = Dataset(spark, data_dir).path("message_lines")
    return ingest_messages(
        spark,
        lines=input_path,
        target=f"{output}/messages",
        quarantine=f"{output}/message_quarantine",
    )


def event_log_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime | None] = DELIVERY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Archive both logs to tables partitioned by event date, and return each partition's row count and checksum.

    The job runs once per cutoff, on the events ingested by then. `output` can then be used as a `data_dir` for the logs.
    """
    logs = Dataset(spark, data_dir).logs()
    archive = Dataset(spark, output or new_run_dir(spark, "archive"))
    targets = {
        "feed_target": archive.path("feed_actions"),
        "message_target": archive.path("message_actions"),
    }
    run_results = [
        archive_logs(
            spark,
            **{
                name: filter_by_ingestion_time(log, before=cutoff)
                for name, log in logs.items()
            },
            **targets,
        )
        for cutoff in cutoffs
    ]
    return run_results[-1]


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit data quality in both logs with daily counts of null-user, invalid, incomplete, duplicate and late rows.

    Check this first when a reported metric changes unexpectedly, to rule out a data collection issue.
    """
    return audit_logs(**Dataset(spark, data_dir).logs())


def user_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[datetime | None] = DELIVERY_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Build a profile table with one row per user by upserting from the logs in incremental batches.

    The table provides each user's latest attributes and first/last seen timestamps without scanning the logs.
    """
    target = f"{output or new_run_dir(spark, 'user-table')}/users"
    return upsert_profiles(
        spark, **Dataset(spark, data_dir).logs(), target=target, cutoffs=cutoffs
    )


def sql_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = SOURCE_ACTIVITY_BY_OS,
    parameters: Mapping[str, object] = CAMPAIGN_WEEK,
) -> DataFrame:
    """Run an ad hoc SQL query. The default query breaks down ad traffic by OS for the campaign week.

    Both logs are available as views, and named parameters are bound as values.
    """
    return run_sql(
        spark,
        **Dataset(spark, data_dir).logs(),
        statement=statement,
        parameters=parameters,
    )
