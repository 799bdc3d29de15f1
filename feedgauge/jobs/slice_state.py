"""Incrementally maintain the slice report over the full log history."""

import logging
from collections.abc import Collection
from dataclasses import asdict
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.dates import as_utc, group_consecutive_days
from feedgauge.functions.measures import sums
from feedgauge.jobs.arrivals import Mark, read_new_events
from feedgauge.operators import slices
from feedgauge.operators.joins import lookup_join
from feedgauge.operators.reshape import negate_measures
from feedgauge.operators.selection import in_date_range
from feedgauge.operators.slices import MEASURES, PROFILE, SLICE_KEY, SliceRules
from feedgauge.runtime import checkpoint
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout

logger = logging.getLogger(__name__)

# Track the member count so that empty slices can be dropped.
_SUM_COLUMNS = (*MEASURES, "members")
_REPORT_LAYOUT = TableLayout(
    f"event_date date, dimension string, dimension_value string, {' bigint, '.join(_SUM_COLUMNS)} bigint"
)
_USER_DAYS_LAYOUT = TableLayout(
    f"service string, user_id bigint, event_date date, {' bigint, '.join(MEASURES)} bigint"
)
_PROFILES_LAYOUT = TableLayout(
    "user_id bigint, gender int, age int, os string, time timestamp"
)
_WATERMARKED_PROFILES_LAYOUT = TableLayout(
    f"{_PROFILES_LAYOUT.columns}, latest bigint, rows bigint"
)


def refresh_slice_report(
    spark: SparkSession,
    feed: DataFrame,
    messages: DataFrame,
    rules: SliceRules,
    state_dir: str,
    as_of: datetime,
) -> DataFrame:
    """Update the `slice_report` stored in `state_dir` with newly ingested events, and return it for all days.

    Only days with new events are recomputed. If a user's profile changes, their other days are reassigned from
    the old slices to the new ones; user-day aggregates are persisted so that this does not rescan older events.
    The first run, or a change in `rules`, triggers a full refresh.
    """
    logs = {"feed": feed, "messages": messages}
    report_table = SnapshotTable(spark, f"{state_dir}/slices", _REPORT_LAYOUT)
    user_days_table = SnapshotTable(spark, f"{state_dir}/user_days", _USER_DAYS_LAYOUT)
    history_tables = {
        name: SnapshotTable(spark, f"{state_dir}/{name}_profiles", _PROFILES_LAYOUT)
        for name in logs
    }
    # The event time is only needed to select the latest profile.
    observed_at = (
        F.col("time") if rules.latest_profile else F.lit(None).cast("timestamp")
    )
    profile_logs = {
        name: log.withColumn("time", observed_at) for name, log in logs.items()
    }
    version, metadata, increments = report_table.version(), report_table.note(), {}
    if metadata.get("rules") == asdict(rules) and metadata.get("has_user_days"):
        increments = {
            name: read_new_events(
                log, Mark.noted(metadata, name), as_of, with_days=True
            )
            for name, log in logs.items()
        }

    def read_profiles(snapshot_version: int) -> DataFrame:
        return slices.report_profiles(
            *(table.read(snapshot_version) for table in history_tables.values()), rules
        )

    if increments and all(increment.complete for increment in increments.values()):
        affected_days = sorted(
            {day for increment in increments.values() for day in increment.days}
        )
        if not affected_days:
            return report_table.read()
        logger.info("Recomputing the slices of %d days.", len(affected_days))
        watermarks = {name: increment.mark for name, increment in increments.items()}
        for name, table in history_tables.items():
            history = table.read(version)
            new_events = Mark.noted(metadata, name).beyond(profile_logs[name])
            table.commit(
                slices.profile_history(
                    history.union(new_events.select(history.columns))
                ),
                version=version + 1,
            )
        is_affected = F.col("event_date").isin([str(day) for day in affected_days])
        recomputed = slices.reportable_user_days(
            *(
                log.filter(_build_days_filter(log, affected_days))
                for log in logs.values()
            ),
            rules,
        )
        unaffected = user_days_table.read(version).filter(~is_affected)
        user_days_table.commit(
            unaffected.union(recomputed.select(unaffected.columns)), version=version + 1
        )
        deltas = _compute_slice_deltas(
            user_days_table.read(version + 1),
            is_affected,
            read_profiles(version),
            read_profiles(version + 1),
            rules,
        )
        totals = (
            report_table.read()
            .filter(~is_affected)
            .unionByName(deltas)
            .groupBy(*SLICE_KEY)
            .agg(*sums(*_SUM_COLUMNS))
        )
    else:
        watermarks = {
            name: _bootstrap_profile_history(
                history_tables[name], log, version + 1, as_of
            )
            for name, log in profile_logs.items()
        }
        user_days_table.commit(
            slices.reportable_user_days(feed, messages, rules), version=version + 1
        )
        totals = _aggregate_slices(
            user_days_table.read(version + 1), read_profiles(version + 1), rules
        )
    report_table.commit(
        totals.filter(F.col("members") > 0),
        {"rules": asdict(rules), "has_user_days": True, **watermarks},
    )
    return report_table.read()


def _bootstrap_profile_history(
    history_table: SnapshotTable, log: DataFrame, version: int, as_of: datetime
) -> Mark:
    """Write a log's full profile history and return its watermark in one scan. The watermark counts anonymous rows too."""
    ingested_at = (
        F.col("ingested_at")
        if "ingested_at" in log.columns
        else F.lit(None).cast("timestamp")
    )
    is_before_cutoff = F.ifnull(ingested_at < as_utc(as_of), F.lit(True))
    observations = log.groupBy("user_id", *PROFILE).agg(
        F.max("time").alias("time"),
        F.unix_micros(F.max(F.when(is_before_cutoff, ingested_at))).alias("latest"),
        F.count_if(is_before_cutoff).alias("rows"),
    )
    watermarked_table = SnapshotTable(
        history_table.spark, history_table.folder, _WATERMARKED_PROFILES_LAYOUT
    )
    watermarked_table.commit(observations, version=version)
    return Mark(
        *watermarked_table.read(version).agg(F.max("latest"), *sums("rows")).first()
    )


def _compute_slice_deltas(
    user_days: DataFrame,
    is_affected: Column,
    old_profiles: DataFrame,
    new_profiles: DataFrame,
    rules: SliceRules,
) -> DataFrame:
    """Return slice totals for the affected days, plus the deltas that profile changes cause on all other days."""
    affected_user_days = user_days.filter(is_affected)
    changed_users = new_profiles.subtract(old_profiles).select("user_id").distinct()
    # A new user's earlier days can only contain one-way messages (received but not answered).
    previous_profiles = checkpoint(
        changed_users.join(
            old_profiles, "user_id", "left" if rules.one_way_messages else "inner"
        )
    )
    if previous_profiles.isEmpty():
        return _aggregate_slices(affected_user_days, new_profiles, rules)
    reassigned_users = previous_profiles.select("user_id").distinct()
    reassigned_user_days = checkpoint(
        lookup_join(
            user_days.filter(~is_affected),
            reassigned_users,
            ["user_id"],
            salt_by=["event_date"],
        )
    )
    return _aggregate_slices(
        affected_user_days.union(reassigned_user_days), new_profiles, rules
    ).union(
        negate_measures(
            _aggregate_slices(reassigned_user_days, previous_profiles, rules), SLICE_KEY
        )
    )


def _aggregate_slices(
    user_days: DataFrame, profiles: DataFrame, rules: SliceRules
) -> DataFrame:
    members = slices.with_profiles(user_days, profiles, rules).withColumn(
        "members", F.lit(1)
    )
    return slices.dimension_slices(members, measures=_SUM_COLUMNS)


def _build_days_filter(log: DataFrame, days: Collection[date]) -> Column:
    return reduce(
        or_,
        (in_date_range(log, date_range) for date_range in group_consecutive_days(days)),
    )
