"""Replay stored tables to a streaming job in arrival order, to rebuild its state or do a dry run."""

from collections.abc import Collection, Iterator, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.runtime import run_concurrently, session_settings

NUM_REPLAY_BATCHES = 3

# INT96, the default, is slow both to write and to read.
_INBOX_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def replay_tables(
    tables: Mapping[str, DataFrame],
    columns: Collection[str],
    folder: str,
    num_batches: int = NUM_REPLAY_BATCHES,
    order: str = "ingested_at",
) -> Iterator[dict[str, str]]:
    """Copy all rows of the tables to landing directories under `folder`, in `num_batches` batches.

    After each batch, yield a mapping of table name to landing directory for the job to process. Batches are
    equal-width ranges of `order`, a non-null timestamp or integer column, with the same boundaries in all tables.
    Only the `columns` that the job reads are copied.
    """
    landing_dirs = {name: f"{folder}/inbox/{name}" for name in tables}
    order_df = reduce(DataFrame.union, [df.select(order) for df in tables.values()])

    def append_batch(name: str, predicate: Column) -> None:
        selected_columns = [
            column for column in tables[name].columns if column in columns
        ]
        tables[name].filter(predicate).select(selected_columns).write.parquet(
            landing_dirs[name], mode="append"
        )

    for range_predicate in _build_range_predicates(order_df, order, num_batches):
        with session_settings(order_df.sparkSession, _INBOX_SETTINGS):
            run_concurrently(
                order_df.sparkSession,
                *[partial(append_batch, name, range_predicate) for name in tables],
            )
        yield landing_dirs


def _build_range_predicates(
    order_df: DataFrame, order: str, num_ranges: int
) -> list[Column]:
    """Return predicates that partition all values of `order` into `num_ranges` contiguous ranges."""
    min_value, max_value = (
        order_df.agg(F.min(order).cast("long"), F.max(order).cast("long"))
        .fillna(0)
        .first()
    )
    data_type = order_df.schema[order].dataType
    boundaries = [
        F.lit(min_value + (max_value - min_value) * i // num_ranges).cast(data_type)
        for i in range(1, num_ranges)
    ]
    meets_lower_bound = [
        F.lit(True),
        *[F.col(order) >= boundary for boundary in boundaries],
        F.lit(False),
    ]
    return [meets_lower_bound[i] & ~meets_lower_bound[i + 1] for i in range(num_ranges)]
