"""Start streaming queries and await their termination."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedgauge.functions.dates import to_seconds
from feedgauge.runtime import checkpoint, session_settings
from feedgauge.sinks import files
from feedgauge.sinks.snapshots import SnapshotTable

# On a local file system, Spark's default checkpoint file manager spawns several processes per file.
_PLAIN_FILE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


# Keep high-cardinality state off-heap and upload only each batch's changelog, unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
    few_keys: bool = False,
) -> StreamingQuery:
    """Start a query that triggers every `trigger_interval` or, without one, processes available data and stops."""
    trigger = (
        {"processingTime": f"{to_seconds(trigger_interval)} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    defaults = {} if few_keys else _STATE_DEFAULTS
    settings = {
        name: spark.conf.get(name, None) or value for name, value in defaults.items()
    }
    with session_settings(
        spark,
        settings
        | (_PLAIN_FILE_SETTINGS if files.is_local(spark, checkpoint_dir) else {}),
    ):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def start_summary_query(
    totals_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table: SnapshotTable,
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Overwrite `table` on each batch with `summarize` applied to a low-cardinality streaming aggregate.

    Spark merges each batch into `totals_df` in the state store, so no event is read twice. The summary is
    then fully recomputed from that state, in parallel. This allows earlier results to be retracted and makes
    writes idempotent when a batch is replayed after a failure.
    """
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.commit(summarize(batch_df))
    )
    return start(
        totals_df.sparkSession, writer, checkpoint_dir, trigger_interval, few_keys=True
    )


def start_incremental_summary_query(
    events_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    merge_batch: Callable[[DataFrame, DataFrame, int], DataFrame],
    table: SnapshotTable,
    checkpoint_dir: str,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Maintain a summary of a high-cardinality streaming aggregate in `table`, at a cost proportional to batch size.

    The `aggregates` are grouped by `keys` in the state store, and must ignore rows whose non-key columns are all null.
    `merge_batch` takes the current summary, one row per key in the batch, and the batch ID, and returns the updated
    summary. Each row has every aggregate twice: over all events and, prefixed with ``batch_``, over the batch alone.
    """
    totals_df = events_df.groupBy(*keys).agg(
        *(expr.alias(f"total_{name}") for name, expr in aggregates.items())
    )
    agg_exprs = [
        *(F.max(f"total_{name}").alias(name) for name in aggregates),
        *(expr.alias(f"batch_{name}") for name, expr in aggregates.items()),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because evaluating a batch is what commits its state.
        updates_df = checkpoint(batch_df.groupBy(*keys).agg(*agg_exprs))
        if is_batch_pending(table, batch_id):
            table.commit(merge_batch(table.read(), updates_df, batch_id))

    writer = (
        totals_df.unionByName(events_df, allowMissingColumns=True)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    return start(events_df.sparkSession, writer, checkpoint_dir, trigger_interval)


def is_batch_pending(table: SnapshotTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to `table`, which gets one version per batch.

    Raises RuntimeError if the table is out of sync with the stream, for example because another stream wrote it.
    """
    committed_batches = table.version()
    if committed_batches not in (batch_id, batch_id + 1):
        raise RuntimeError(
            f"The table in {table.folder} has {committed_batches} batches, but the stream is at {batch_id}."
        )
    return committed_batches == batch_id


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
