"""Ingest feed exports continuously as they arrive."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgauge.functions.measures import sums
from feedgauge.jobs.ingest import FEED_EXPORT, LineLoader
from feedgauge.sinks.snapshots import SnapshotTable
from feedgauge.sinks.tables import TableLayout
from feedgauge.sources.exports import number_lines, with_file_names
from feedgauge.sources.logs import Source, open_stream, create_stream_reader
from feedgauge.sources.schemas import EXPORT_LINES
from feedgauge.streaming.queries import is_batch_pending, start

FILE_COUNTS_LAYOUT = TableLayout("file_name string, status string, line_count bigint")


def start_feed_ingest(
    spark: SparkSession,
    *,
    lines: Source,
    target: str,
    quarantine: str,
    tally: str,
    state: str,
    every: timedelta | None = None,
    text_files: bool = False,
) -> StreamingQuery:
    """Load each export line exactly once, and maintain line counts per file and status in the `tally` directory.

    `lines` is a stream of export lines or, if `text_files` is set, a landing directory for export files. Lines are
    deduplicated against the loaded tables, however late a duplicate arrives, so the query has no unbounded state.
    `tally` is tied to the checkpoint in `state`: reset both or neither.
    """
    if text_files:
        stream = with_file_names(create_stream_reader(spark).text(lines))
    else:
        stream = open_stream(spark, lines, EXPORT_LINES, "table of export lines")
    loader = LineLoader(spark, FEED_EXPORT, target, quarantine)
    counts_table = SnapshotTable(spark, tally, FILE_COUNTS_LAYOUT)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        loader.load(
            number_lines(batch_df) if text_files else batch_df,
            before_storing=partial(_update_line_counts, counts_table, batch_id),
        )

    return start(spark, stream.writeStream.foreachBatch(load_batch), state, every)


def _update_line_counts(
    tally: SnapshotTable, batch_id: int, new_lines: DataFrame
) -> None:
    """Add a batch's new lines to the line counts table, whose version equals the number of batches counted.

    Counts are committed before the batch is written. If the write fails partway, the retry skips counting and
    writes only the remaining lines.
    """
    if is_batch_pending(tally, batch_id):
        increments_df = new_lines.select(
            "file_name", "status", F.lit(1).alias("line_count")
        )
        tally.commit(
            tally.read()
            .union(increments_df)
            .groupBy("file_name", "status")
            .agg(*sums("line_count"))
        )
