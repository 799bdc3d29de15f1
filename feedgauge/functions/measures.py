"""Core product metric definitions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEW = "view"
LIKE = "like"

# Additive feed metrics.
VOLUMES = ("events", "views", "likes")

# A sketch retains at most 2^14 hashes (128 KiB). It is exact up to that many ids, and has a
# standard error of 0.8% at higher cardinalities.
SKETCH_SIZE_BITS = 14


def views() -> Column:
    """Aggregate: count views."""
    return F.count_if(F.col("action") == VIEW).alias("views")


def likes() -> Column:
    """Aggregate: count likes."""
    return F.count_if(F.col("action") == LIKE).alias("likes")


def events() -> Column:
    """Aggregate: count all rows, regardless of action."""
    return F.count("*").alias("events")


def messages_sent() -> Column:
    """Aggregate: count messages with a non-null receiver."""
    return F.count("receiver_id").alias("messages_sent")


def users() -> Column:
    """Aggregate: compute the exact distinct count of non-null user ids."""
    return F.count_distinct("user_id").alias("users")


def posts() -> Column:
    """Aggregate: compute the exact distinct count of non-null post ids."""
    return F.count_distinct("post_id").alias("posts")


def sums(*col_names: str) -> list[Column]:
    """Aggregate: sum each column, keeping its name and defaulting to 0 if it has no non-null values."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in col_names]


def id_sketch_agg(ids: Column | str) -> Column:
    """Aggregate: build a mergeable, bounded-size theta sketch for counting distinct ids.

    The sketch depends only on the set of ids, not on order, duplicates or partitioning.
    """
    return F.theta_sketch_agg(ids, SKETCH_SIZE_BITS)


def sketch_union_agg(sketches: Column | str) -> Column:
    """Aggregate: union sketches built by `id_sketch_agg` into a single sketch."""
    return F.theta_union_agg(sketches, SKETCH_SIZE_BITS)


def estimated_distinct(ids: Column | str) -> Column:
    """Aggregate: estimate the distinct count of non-null ids."""
    return F.theta_sketch_estimate(id_sketch_agg(ids))


def ctr() -> Column:
    """Compute per-row CTR as ``likes / views``, or null if there are no views."""
    return F.try_divide("likes", "views").alias("ctr")


def overall_ctr() -> Column:
    """Aggregate: compute CTR as ``sum(likes) / sum(views)``, or null if there are no views."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def round_half_even(value: Column, decimals: Column | int) -> Column:
    """Round to `decimals` places by scaling the double and rounding half to even.

    Spark's ``bround`` rounds the decimal representation instead, so it differs from numeric libraries on
    values such as 23/40.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def gender_label(gender: Column) -> Column:
    """Map a gender code to its report label: 0 is male, and anything else, including null, is female."""
    return F.when(gender == 0, "male").otherwise("female")
