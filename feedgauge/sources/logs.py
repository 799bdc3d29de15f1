"""Read the input tables and validate them against their declared schemas."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StructField, StructType

from feedgauge.sources import schemas
from feedgauge.sources.schemas import MISSPELLED_RECEIVER_COLUMN, conform_to_schema

# A DataFrame, the name of a catalog table, or the path of a Parquet file or directory.
Source = DataFrame | str

# A log may be partitioned by UTC event date, which enables partition pruning for date filters.
EVENT_DATE = "event_date"

# A sentinel value for each type that is not expected to occur in any log.
_NULL_SENTINELS = {
    IntegerType: "-2147360191",
    LongType: "-9108462701355829447",
    DecimalType: "-914736019",
    StringType: "'absent 5f0c7e1a9b3d4862'",
    TimestampType: "'1901-02-03 04:05:06.789012Z'",
    TimestampNTZType: "'1901-02-03 04:05:06.789012'",
}


def is_path(location: str) -> bool:
    """Return whether `location` is a path. A path contains a slash; anything else is a catalog table name."""
    return "/" in location


def open_source(spark: SparkSession, source: Source) -> DataFrame:
    """Load a source as a DataFrame without validating its schema."""
    if not isinstance(source, str):
        return source
    return spark.read.parquet(source) if is_path(source) else spark.table(source)


def read_feed(spark: SparkSession, source: Source) -> DataFrame:
    """Read the feed log: one row per view or like."""
    return _conform_log(open_source(spark, source), schemas.FEED_LOG, "feed log")


def read_messages(spark: SparkSession, source: Source) -> DataFrame:
    """Read the message log: one row per message. Either spelling of the receiver column is accepted."""
    return _conform_log(
        _normalize_receiver_id(open_source(spark, source)),
        schemas.MESSAGE_LOG,
        "message log",
    )


def read_experiments(spark: SparkSession, source: Source) -> DataFrame:
    """Read the experiment registry: each experiment's date range and its control and test groups."""
    return conform_to_schema(
        open_source(spark, source), schemas.EXPERIMENTS, "experiment register"
    )


def read_saved_filters(spark: SparkSession, source: Source) -> DataFrame:
    """Read the filters that users have saved on the dashboards."""
    return conform_to_schema(
        open_source(spark, source), schemas.SAVED_FILTERS, "table of saved filters"
    )


def read_job_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Read the scheduler's run history: one row per job attempt."""
    return conform_to_schema(
        open_source(spark, source), schemas.JOB_RUNS, "table of job runs"
    )


def read_clock_ticks(spark: SparkSession, source: Source) -> DataFrame:
    """Read the heartbeat that provides the current time to streaming jobs: one row per clock tick."""
    return conform_to_schema(
        open_source(spark, source), schemas.CLOCK_TICKS, "table of clock ticks"
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes every file once. By default, Spark skips files more than a week old."""
    return spark.readStream.option("maxFileAge", "36500d")


def open_stream(
    spark: SparkSession, source: Source, schema: StructType, source_name: str = "stream"
) -> DataFrame:
    """Stream the columns of `schema` from an append-only table or a Parquet landing directory.

    A schema mismatch raises `SchemaError`, and a file with a missing column fails the query when it is read.
    """
    if isinstance(source, str):
        source = (
            _open_folder_stream(spark, source, schema, source_name)
            if is_path(source)
            else create_stream_reader(spark).table(source)
        )
    return conform_to_schema(_normalize_receiver_id(source), schema, source_name)


def stream_feed(
    spark: SparkSession, source: Source, columns: Collection[str] | None = None
) -> DataFrame:
    """Stream the feed log, optionally selecting only the log columns that appear in `columns`."""
    return open_stream(
        spark, source, _select_fields(schemas.FEED_LOG, columns), "feed log"
    )


def stream_messages(
    spark: SparkSession, source: Source, columns: Collection[str] | None = None
) -> DataFrame:
    """Stream the message log, like `stream_feed`. Each file may use either spelling of the receiver column."""
    return open_stream(
        spark, source, _select_fields(schemas.MESSAGE_LOG, columns), "message log"
    )


def _open_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, source_name: str
) -> DataFrame:
    """Stream a Parquet directory. Spark fills a missing column with its default, so a sentinel default detects it."""
    inferred_types = _infer_read_types(spark, folder, schema, source_name)
    fields = []
    columns = []
    for field in schema:
        presence_checks = {}
        for name in (
            (field.name, MISSPELLED_RECEIVER_COLUMN)
            if field.name == "receiver_id"
            else (field.name,)
        ):
            data_type = inferred_types.get(name, field.dataType)
            sentinel_sql = f"CAST({_NULL_SENTINELS[type(data_type)]} AS {data_type.simpleString()})"
            fields.append(
                StructField(name, data_type, metadata={"EXISTS_DEFAULT": sentinel_sql})
            )
            presence_checks[name] = ~F.col(name).eqNullSafe(F.expr(sentinel_sql))
        value = F.coalesce(
            *(
                F.when(is_present, F.col(name))
                for name, is_present in presence_checks.items()
            )
        )
        error_prefix = F.lit(
            f"The {source_name} does not fit its schema: column {field.name} is missing from "
        )
        missing_column_error = F.raise_error(
            F.concat(error_prefix, "_metadata.file_path")
        )
        columns.append(
            F.when(reduce(or_, presence_checks.values()), value)
            .otherwise(missing_column_error)
            .alias(field.name)
        )
    return (
        create_stream_reader(spark)
        .schema(StructType(fields))
        .parquet(folder)
        .select(columns)
    )


def _infer_read_types(
    spark: SparkSession, folder: str, schema: StructType, source_name: str
) -> dict[str, DataType]:
    """Validate the schema of an existing file in `folder`, if any, and return the column types to read with."""
    try:
        existing_df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return {}
        raise
    conform_to_schema(_normalize_receiver_id(existing_df), schema, source_name)
    return {
        field.name.lower(): field.dataType
        for field in existing_df.schema
        if type(field.dataType) in _NULL_SENTINELS
    }


def _select_fields(schema: StructType, columns: Collection[str] | None) -> StructType:
    return StructType(
        [field for field in schema if columns is None or field.name in columns]
    )


def _normalize_receiver_id(df: DataFrame) -> DataFrame:
    receiver_columns = [
        name
        for name in ("receiver_id", MISSPELLED_RECEIVER_COLUMN)
        if name in map(str.lower, df.columns)
    ]
    return (
        df.withColumn("receiver_id", F.coalesce(*receiver_columns))
        if MISSPELLED_RECEIVER_COLUMN in receiver_columns
        else df
    )


def _conform_log(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    if (EVENT_DATE, "date") in df.dtypes:
        schema = StructType([*schema, StructField(EVENT_DATE, DateType())])
    return conform_to_schema(df, schema, source_name, optional=["ingested_at"])
