"""Build small input tables for tests from a few values per row."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedgauge.functions.dates import QUARTER_HOUR, as_utc
from feedgauge.sources import schemas

_PROFILE = {
    "gender": 0,
    "age": 20,
    "country": "Aland",
    "city": "Aton",
    "os": "iOS",
    "source": "organic",
}


def at(timestamp: str | datetime) -> datetime:
    """Convert an ISO 8601 string or a datetime to a UTC datetime."""
    return as_utc(
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def view(time: str | datetime, user_id: int | None = 1, **fields: object) -> dict:
    """Build a feed view event with no ingestion delay; `fields` override the default column values."""
    return _make_event(
        time, user_id, {"post_id": 1, "action": "view", "exp_group": 1, **fields}
    )


def like(time: str | datetime, user_id: int | None = 1, **fields: object) -> dict:
    return view(time, user_id, action="like", **fields)


def message(
    time: str | datetime,
    user_id: int | None = 1,
    receiver_id: int | None = 2,
    **fields: object,
) -> dict:
    return _make_event(time, user_id, {"receiver_id": receiver_id, **fields})


def make_views_per_interval(start: datetime, counts: Iterable[int]) -> list[dict]:
    """Build view events for one user, with `counts` giving the number in each 15-minute interval from `start`."""
    return [
        view(start + i * QUARTER_HOUR)
        for i, count in enumerate(counts)
        for _ in range(count)
    ]


def to_arrow_table(rows: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def append_parquet_file(
    folder: Path, rows: Iterable[Mapping | Sequence], schema: StructType
) -> str:
    """Write the rows to a new Parquet file in `folder` and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file, which Spark ignores, then rename it so a running stream never reads a partial file.
    pq.write_table(to_arrow_table(rows, schema), folder / ".incoming")
    (folder / ".incoming").rename(folder / f"{uuid4().hex}.parquet")
    return str(folder)


class DataFrameBuilder:
    """Builds DataFrames from Python rows."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def table(
        self, rows: Iterable[Mapping | Sequence], schema: StructType | str
    ) -> DataFrame:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self.spark.createDataFrame(to_arrow_table(rows, schema), schema)

    def feed(self, rows: Iterable[Mapping] = ()) -> DataFrame:
        return self.table(rows, schemas.FEED_LOG)

    def messages(self, rows: Iterable[Mapping] = ()) -> DataFrame:
        return self.table(rows, schemas.MESSAGE_LOG)

    def counting(self, df: DataFrame) -> tuple[DataFrame, Accumulator]:
        """Return a DataFrame with the same rows, and an accumulator that counts the rows Spark reads from it."""
        rows_read = self.spark.sparkContext.accumulator(0)

        def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    def lines(
        self, texts: Iterable[str | None], file_name: str = "export"
    ) -> DataFrame:
        return self.table(
            [(line_number, file_name, text) for line_number, text in enumerate(texts)],
            schemas.EXPORT_LINES,
        )

    def units(self, groups: Mapping[int, Iterable[tuple[int, int]]]) -> DataFrame:
        """Build a DataFrame of experiment units from each group's (likes, views) pairs."""
        rows = [
            (
                group,
                group * 10**6 + user_index,
                int(likes),
                int(views),
                likes / views if views else None,
            )
            for group, pairs in groups.items()
            for user_index, (likes, views) in enumerate(pairs)
        ]
        return self.table(
            rows, "exp_group int, user_id long, likes long, views long, ctr double"
        )


def _make_event(time: str | datetime, user_id: int | None, fields: dict) -> dict:
    ingested_at = at(fields.get("ingested_at", time))
    return {
        "time": at(time),
        "user_id": user_id,
        **_PROFILE,
        **fields,
        "ingested_at": ingested_at,
    }
