"""Maintain a user dimension table derived from the event logs."""

import logging
from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import as_utc, epoch_microseconds
from feedgauge.jobs.arrivals import Mark, read_new_events
from feedgauge.operators.profiles import merge_sightings, profile_sightings
from feedgauge.operators.selection import filter_by_ingestion_time
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout
from feedgauge.sources.logs import Source, read_feed, read_messages

logger = logging.getLogger(__name__)

USERS = TableLayout(
    "user_id bigint, first_seen timestamp, last_seen timestamp, feed_events bigint, message_events bigint, "
    "gender int, age int, country string, city string, os string, source string"
)


def apply_delivery(
    spark: SparkSession, *, feed: Source, messages: Source, target: str, number: int
) -> DataFrame:
    """Upsert one batch of events into the user table in the `target` directory, and return the table.

    Batches are numbered from 1, and the table version is the number of the last batch applied. An
    already applied batch is therefore skipped, and an out-of-order batch raises ValueError.
    """
    observations = profile_sightings(
        read_feed(spark, feed), read_messages(spark, messages)
    )
    table = SnapshotTable(spark, target, USERS)
    current_version = table.version()
    if number > current_version + 1:
        raise ValueError(
            f"Delivery {current_version + 1} must be applied to {target} before delivery {number}."
        )
    if number <= current_version:
        logger.info("Delivery %d is already in %s.", number, target)
    else:
        table.commit(merge_sightings(table.read().unionByName(observations)))
    return table.read()


def upsert_profiles(
    spark: SparkSession,
    *,
    feed: Source,
    messages: Source,
    target: str,
    cutoffs: Sequence[datetime | None],
) -> DataFrame:
    """Incrementally update the user table from the full logs, split into batches by ``ingested_at``.

    Each of the ascending `cutoffs` ends a batch, and a trailing None includes all remaining events. Each table version
    records its ingestion watermark and the next batch resumes from there, so a later run may repeat the same
    cutoffs or pass only new ones. A new cutoff at or before the watermark raises ValueError.
    """
    logs = {"feed": read_feed(spark, feed), "messages": read_messages(spark, messages)}
    table = SnapshotTable(spark, target, USERS)
    for cutoff in _get_pending_cutoffs(
        table, [cutoff and as_utc(cutoff) for cutoff in cutoffs]
    ):
        metadata = table.note()
        increments = {
            name: read_new_events(log, Mark.noted(metadata, name), cutoff)
            for name, log in logs.items()
        }
        applied_cutoffs = sorted(
            {*metadata.get("cutoffs", ()), *([cutoff.isoformat()] if cutoff else ())}
        )
        if not all(increment.complete for increment in increments.values()):
            logger.warning(
                "Events have turned up before the last delivery to %s, so it is built anew.",
                target,
            )
            observations = profile_sightings(
                *(filter_by_ingestion_time(log, before=cutoff) for log in logs.values())
            )
        elif applied_cutoffs != metadata.get("cutoffs") or any(
            increment.mark != Mark.noted(metadata, name)
            for name, increment in increments.items()
        ):
            observations = table.read().unionByName(
                profile_sightings(
                    *(increment.events for increment in increments.values())
                )
            )
        else:
            continue
        table.commit(
            merge_sightings(observations),
            {
                "cutoffs": applied_cutoffs,
                **{name: increment.mark for name, increment in increments.items()},
            },
        )
    return table.read()


def _get_pending_cutoffs(
    table: SnapshotTable, cutoffs: Sequence[datetime | None]
) -> list[datetime | None]:
    """Return the `cutoffs` after the table's latest watermark. All others must already have been applied."""
    if not all(
        earlier and (later is None or earlier < later)
        for earlier, later in pairwise(cutoffs)
    ):
        raise ValueError(
            f"Cutoffs must ascend, with None only at the end; got {list(cutoffs)}."
        )
    metadata = table.note()
    if table.version() and not metadata:
        raise ValueError(
            f"{table.folder} was built from numbered deliveries, so its last arrival is not known."
        )
    watermark_times = [
        watermark.latest
        for name in ("feed", "messages")
        if (watermark := Mark.noted(metadata, name)).latest is not None
    ]
    past_cutoffs = [
        cutoff
        for cutoff in cutoffs
        if cutoff
        and watermark_times
        and epoch_microseconds(cutoff) <= max(watermark_times)
    ]
    for cutoff in past_cutoffs:
        if cutoff.isoformat() not in metadata["cutoffs"]:
            raise ValueError(
                f"{table.folder} already holds later events than the cutoff {cutoff}."
            )
    return list(cutoffs[len(past_cutoffs) :])
