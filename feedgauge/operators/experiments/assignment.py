"""Assign users to experiment groups and validate the split before running tests on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.probability import chi_square_upper_tail
from feedgauge.operators.reshape import explode_variants
from feedgauge.operators.selection import filter_known_users

DEFAULT_SALT = "my_salt"
GROUP_COUNT = 5


def assign_groups(
    events: DataFrame, salt: str = DEFAULT_SALT, group_count: int = GROUP_COUNT
) -> DataFrame:
    """Assign each known user a deterministic ``split_group`` by hashing their ID with the salt.

    A new salt produces a split that is independent of earlier ones.
    """
    salted_id = F.concat(F.col("user_id").cast("string"), F.lit(salt))
    users = filter_known_users(events).select("user_id").distinct()
    return users.withColumn("split_group", hash_bucket(salted_id, group_count))


def count_users_per_group(assignments: DataFrame) -> DataFrame:
    """Count the users in each group produced by `assign_groups`."""
    return assignments.groupBy("split_group").agg(F.count("*").alias("users"))


def check_group_balance(
    feed: DataFrame, groups: Sequence[int] = range(GROUP_COUNT)
) -> DataFrame:
    """Return each group's size and overlap with other groups, with a chi-square test of equal group sizes."""
    memberships = (
        filter_known_users(feed)
        .filter(F.col("exp_group").isin(*groups))
        .groupBy("user_id")
        .agg(
            F.array([F.bool_or(F.col("exp_group") == group) for group in groups]).alias(
                "member"
            )
        )
    )
    membership_flags = [F.col("member")[index] for index in range(len(groups))]
    in_multiple_groups = (
        sum(is_member.cast("int") for is_member in membership_flags) > 1
    )
    counts = memberships.agg(
        F.array([F.count_if(is_member) for is_member in membership_flags]).alias(
            "sizes"
        ),
        F.array(
            [
                F.count_if(is_member & in_multiple_groups)
                for is_member in membership_flags
            ]
        ).alias("shared"),
    )
    sizes = [F.col("sizes")[index] for index in range(len(groups))]
    expected_size = F.col("total") / len(groups)
    group_rows = [
        {
            "exp_group": group,
            "users": sizes[index],
            "shared_users": F.col("shared")[index],
        }
        for index, group in enumerate(groups)
    ]
    return (
        counts.withColumn("total", sum(sizes))
        .withColumn(
            "chi_square",
            F.try_divide(
                sum((size - expected_size) ** 2 for size in sizes), expected_size
            ),
        )
        .select(explode_variants(group_rows), "total", "chi_square")
        .select(
            *group_rows[0],
            F.try_divide("users", "total").alias("user_share"),
            "chi_square",
            chi_square_upper_tail(F.col("chi_square"), len(groups) - 1).alias(
                "p_value"
            ),
        )
    )
