"""Null-safe joins with support for skewed join keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# Maximum size of a broadcast lookup table, measured in bytes of serialized JSON.
BROADCAST_LIMIT_SETTING = "spark.feedgauge.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

SALT_BUCKETS = 64


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match. `where` is an extra join condition."""
    right_keys = {key: f"right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def broadcast_limit(df: DataFrame) -> int:
    """Return the library's broadcast threshold in bytes for the Spark session of `df`."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large, skewed `df` to a smaller lookup table of unknown size using `null_safe_join`.

    Measuring the lookup triggers a Spark action, so it should be cheap to compute or materialized. A small
    lookup is broadcast. A large one is replicated per salt bucket, and `df` is salted by hashing `salt_by`.
    Set `salt_by` if `df` is wide: the default hashes every column, which prevents column pruning.
    """
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_limit(df):
        return null_safe_join(df, F.broadcast(lookup), join_keys, how, where)
    logger.info(
        "A lookup of %d bytes is too large to broadcast; salting the join on %s.",
        size_bytes,
        list(join_keys),
    )
    salted = df.withColumn(
        "salt", F.pmod(F.hash(*salt_by or df.columns), F.lit(SALT_BUCKETS))
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return null_safe_join(
        salted, replicated_lookup.hint("merge"), [*join_keys, "salt"], how, where
    ).drop("salt")
