"""Access to the directory of Parquet tables that plans read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedgauge.sources.logs import read_feed, read_messages


@dataclass(frozen=True)
class Dataset:
    """A folder with a Parquet file or folder per table, such as ``feed_actions.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("feed_actions"))

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.path("message_actions"))

    def logs(self) -> dict[str, DataFrame]:
        """Return the feed and message logs as a dict that can be unpacked into keyword arguments."""
        return {"feed": self.feed(), "messages": self.messages()}
