"""Evaluate all saved dashboard filters in a single pass over the feed.

Testing every event against every filter would require a nested loop join. Instead, each field has a small lookup from
a value to a bitmask of the filters that accept it, and the bitwise AND of these masks gives the filters an event
matches. The lookups are built from the filters alone, so they do not grow with the log. They are inlined as literals
when all filters fit in one bitmask, and joined as tables otherwise.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from feedgauge.functions.bits import WORD_BITS, bit, has_bit
from feedgauge.functions.dates import DAY, interval_number
from feedgauge.functions.measures import VOLUMES, ctr, events, likes, sums, views
from feedgauge.operators.joins import lookup_join

FILTERED_COLUMNS = ("time", "country", "gender", "os", "post_id")

_FIELDS = FILTERED_COLUMNS[1:]
_MIN_EPOCH_DAY = -(2**31)


def compute_saved_filter_totals(feed: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute volumes, distinct users and posts, and CTR for the events matching each saved filter.

    A null filter field or an empty country list matches everything. A null event field fails any
    condition on that field. A filter with no matches gets a row of zeros. Each user or post id is
    shuffled once per block of 64 filters, with a bitmask of the filters it appears under.
    """
    grouping_cols = ("user_id", "post_id", "exact_set")
    volumes = {
        name: F.when(F.col("exact_set").isNotNull(), F.col(name)) for name in VOLUMES
    }
    totals_by_mask = (
        with_filter_bitmasks(feed, filters)
        .withColumn("exact_set", F.col("filters"))
        .groupingSets(
            [["first_id", name] for name in grouping_cols], "first_id", *grouping_cols
        )
        .agg(F.bit_or("filters").alias("filters"), events(), views(), likes())
        .withColumns(volumes)
        .groupBy("first_id", "filters")
        .agg(
            *sums(*VOLUMES),
            F.count("user_id").alias("users"),
            F.count("post_id").alias("posts"),
        )
    )
    return (
        explode_filter_ids(totals_by_mask)
        .unionByName(filters.select("filter_id"), allowMissingColumns=True)
        .groupBy("filter_id")
        .agg(*sums(*VOLUMES, "users", "posts"))
        .select("*", ctr())
    )


def with_filter_bitmasks(feed: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per event and block of 64 filter ids from ``first_id``, with a bitmask of matching ``filters``.

    An event outside the date ranges of all filters in a block may be dropped or have a null bitmask.
    """
    bit_index = F.pmod("filter_id", F.lit(WORD_BITS))
    rules = filters.select(
        (F.col("filter_id") - bit_index).alias("first_id"),
        bit(bit_index).alias("bit"),
        F.ifnull(F.unix_date("start_date"), F.lit(_MIN_EPOCH_DAY)).alias("first_day"),
        (F.unix_date("end_date") + 1).alias("day_after"),
        F.when(F.array_size("countries") > 0, F.array_compact("countries")).alias(
            "country"
        ),
        *(
            F.when(F.col(name).isNotNull(), F.array(name)).alias(name)
            for name in ("gender", "os", "post_id")
        ),
    )
    rule_rows = rules.take(WORD_BITS + 1)
    fits_one_mask = (
        len(rule_rows) <= WORD_BITS and len({rule.first_id for rule in rule_rows}) == 1
    )
    matched = (
        _match_with_literals(feed, rule_rows)
        if fits_one_mask
        else _match_with_joins(feed, rules)
    )
    return matched.select(*feed.columns, "first_id", "filters")


def explode_filter_ids(df: DataFrame) -> DataFrame:
    """Explode the bitmasks from `with_filter_bitmasks` into one row per matching ``filter_id``."""
    exploded = df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)))
    )
    matched = exploded.filter(has_bit("filters", "place")).withColumn(
        "filter_id", F.col("first_id") + F.col("place")
    )
    return matched.drop("first_id", "filters", "place")


def _match_with_literals(feed: DataFrame, rules: list[Row]) -> DataFrame:
    """Match events against `rules` that share one ``first_id``, using lookups inlined as literals."""

    def build_mask(selected_rules: Iterable[Row]) -> Column:
        return F.lit(sum({rule.bit for rule in selected_rules})).cast("long")

    def covers(rule: Row, day: int) -> bool:
        return rule.first_day <= day and (
            rule.day_after is None or day < rule.day_after
        )

    bounds = sorted(
        {b for rule in rules for b in (rule.first_day, rule.day_after)} - {None},
        reverse=True,
    )
    dated_feed = feed.withColumn("day_number", interval_number("time", DAY))
    day = F.col("day_number")
    mask = F.coalesce(
        *(
            F.when(day >= b, build_mask(rule for rule in rules if covers(rule, b)))
            for b in bounds
        )
    )
    for name in _FIELDS:
        values = sorted({value for rule in rules for value in rule[name] or ()})
        masks = [
            build_mask(
                rule for rule in rules if rule[name] is None or value in rule[name]
            )
            for value in values
        ]
        lookup = F.map_from_arrays(
            F.lit(values).cast(ArrayType(feed.schema[name].dataType)), F.array(masks)
        )
        wildcard_mask = build_mask(rule for rule in rules if rule[name] is None)
        mask = mask.bitwiseAND(
            F.coalesce(F.try_element_at(lookup, name), wildcard_mask)
        )
    return dated_feed.withColumns(
        {"first_id": F.lit(rules[0].first_id).cast("long"), "filters": mask}
    )


def _match_with_joins(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Match events against any number of `rules` by joining lookup tables."""
    period, rule_periods = _split_date_ranges(rules)
    wildcards = [
        F.bit_or(F.when(F.isnull(name), F.col("bit")).otherwise(0)).alias(f"any_{name}")
        for name in _FIELDS
    ]
    active_masks = rule_periods.groupBy("period", "first_id").agg(
        F.bit_or("bit").alias("filters"), *wildcards
    )
    matched = lookup_join(
        feed.withColumn("period", period), active_masks, ["period"], salt_by=["time"]
    )
    for name in _FIELDS:
        allowed_values = rules.select("first_id", "bit", F.explode(name).alias(name))
        lookup = allowed_values.groupBy("first_id", name).agg(
            F.bit_or("bit").alias("named")
        )
        mask = F.col("filters").bitwiseAND(
            F.zeroifnull("named").bitwiseOR(F.col(f"any_{name}"))
        )
        matched = lookup_join(
            matched, lookup, ["first_id", name], "left", salt_by=["time"]
        )
        matched = matched.withColumn("filters", mask).drop("named")
    return matched


def _split_date_ranges(rules: DataFrame) -> tuple[Column, DataFrame]:
    """Split the filters' date ranges into disjoint periods. Return an event period column and each rule's periods.

    The boundaries are collected to the driver: there are at most two per filter and one per day.
    """
    start = F.col("first_day")
    end = F.col("day_after")
    bounds = {
        b
        for (b,) in rules.select(F.explode(F.array(start, end)))
        .dropna()
        .distinct()
        .collect()
    }
    bounds = sorted(bounds | {_MIN_EPOCH_DAY}, reverse=True)
    period = F.coalesce(*(F.when(interval_number("time", DAY) >= b, b) for b in bounds))
    covered_periods = F.filter(
        F.lit(bounds), lambda b: (b >= start) & (end.isNull() | (b < end))
    )
    return period, rules.withColumn("period", F.explode(covered_periods))
