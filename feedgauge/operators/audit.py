"""Data quality checks on the event logs, to review before relying on a day's reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.bits import WORD_BITS, bit, has_bit
from feedgauge.functions.dates import QUARTER_HOUR, to_seconds, utc_day
from feedgauge.functions.measures import LIKE, VIEW, sums
from feedgauge.operators.joins import broadcast_limit
from feedgauge.operators.selection import both_logs
from feedgauge.sources.schemas import FEED_EVENT, MESSAGE_EVENT, PROFILE_COLUMNS

_MICROS_PER_SECOND = 1_000_000
# Approximate size of a row of two longs in a broadcast hash table.
_BYTES_PER_WORD = 64


def audit_logs(
    feed: DataFrame, messages: DataFrame, late_threshold: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Count the rows that fail each data quality check, per service and day. A row can fail several checks.

    ``unusable_rows`` are neither views nor likes, or have no receiver. ``incomplete_rows`` have a null
    profile attribute. ``repeated_rows`` are duplicates beyond the first occurrence, ignoring
    ``ingested_at``. ``late_rows`` were ingested more than `late_threshold` after their event time.

    Duplicate counts are exact, but only duplicate candidates are shuffled in full. For all other
    rows, only a hash is shuffled.
    """
    daily_stats = both_logs(
        _audit_log(feed, FEED_EVENT, F.col("action").isin(VIEW, LIKE), late_threshold),
        _audit_log(
            messages, MESSAGE_EVENT, F.col("receiver_id").isNotNull(), late_threshold
        ),
    )
    return daily_stats.select("service", *daily_stats.drop("service").columns)


def _audit_log(
    events: DataFrame,
    event_schema: StructType,
    is_usable: Column,
    late_threshold: timedelta,
) -> DataFrame:
    delay_micros = F.unix_micros("ingested_at") - F.unix_micros("time")
    # Rows known to be unique form one group per day, which each task partially aggregates before the shuffle.
    grouped = _with_duplicate_candidate(events, event_schema.names).groupBy(
        utc_day().alias("day"), "suspect"
    )
    totals = grouped.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("user_id")).alias("null_user_rows"),
        F.count_if(~is_usable.eqNullSafe(True)).alias("unusable_rows"),
        F.count_if(F.greatest(*map(F.isnull, PROFILE_COLUMNS))).alias(
            "incomplete_rows"
        ),
        F.when(F.isnotnull("suspect"), F.count("*") - 1).alias("repeated_rows"),
        F.count_if(
            delay_micros > to_seconds(late_threshold) * _MICROS_PER_SECOND
        ).alias("late_rows"),
        F.max(delay_micros).alias("delay"),
    )
    return totals.groupBy("day").agg(
        *sums(
            "row_count",
            "null_user_rows",
            "unusable_rows",
            "incomplete_rows",
            "repeated_rows",
            "late_rows",
        ),
        F.floor(F.max("delay") / _MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def _with_duplicate_candidate(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add ``suspect``: a struct of `key_columns` for duplicate candidates, or null for rows known to be unique.

    Hashes that occur more than once are recorded in a bitset capped at the broadcast limit. As with a
    Bloom filter, false positives increase as it fills up, but there are no false negatives.
    """
    num_words = max(broadcast_limit(df) // _BYTES_PER_WORD, 1)
    word_index = F.pmod(F.shiftright("row_hash", 32), F.lit(num_words)).alias("word")
    bit_index = F.pmod("row_hash", F.lit(WORD_BITS))
    hashed = df.withColumn("row_hash", F.xxhash64(*key_columns))
    duplicate_hashes = hashed.groupBy("row_hash").count().filter(F.col("count") > 1)
    bitset = duplicate_hashes.groupBy(word_index).agg(
        F.bit_or(bit(bit_index)).alias("marks")
    )
    joined = hashed.select("*", word_index).join(F.broadcast(bitset), "word", "left")
    return joined.select(
        *df.columns,
        F.when(has_bit("marks", bit_index), F.struct(*key_columns)).alias("suspect"),
    )
