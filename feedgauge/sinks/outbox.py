"""File-based outbox for reports and alerts awaiting delivery by a chat bot or mailer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgauge.functions.dates import period_start, utc_day
from feedgauge.sinks.tables import TableLayout, open_table

MESSAGE_LAYOUT = TableLayout(
    "dedup_key string, event_time timestamp, text string, details string, month date",
    key=("dedup_key",),
    partition_by="month",
)


class Outbox:
    """An append-only outbox for messages of one `kind`. Published messages are immutable.

    Each kind has its own partition directory, so jobs that publish different kinds can run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: str):
        self._table = open_table(spark, f"{folder}/kind={kind}", MESSAGE_LAYOUT)

    def publish(self, messages_df: DataFrame) -> None:
        """Append the messages that have not been published yet.

        `messages_df` has one row per ``dedup_key``, with ``event_time`` and ``text``. Its other
        columns hold the values the text is based on and are serialized as JSON in ``details``.
        """
        detail_columns = [
            name for name in messages_df.columns if name not in self._table.schema.names
        ]
        details = F.to_json(F.struct(*detail_columns), {"timeZone": "UTC"})
        month = period_start(utc_day("event_time"), "month")
        self._table.append_missing(
            messages_df.withColumns({"details": details, "month": month})
        )

    def details(self, schema: StructType | str) -> DataFrame:
        """Parse the ``details`` JSON of published messages into columns using `schema`."""
        return (
            self._table.read()
            .select(F.from_json("details", schema).alias("figures"))
            .select("figures.*")
        )


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages of every ``kind`` for downstream delivery."""
    return spark.read.schema(f"{MESSAGE_LAYOUT.columns}, kind string").parquet(folder)
