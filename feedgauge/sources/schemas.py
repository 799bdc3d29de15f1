"""Schema definitions for the input tables, and schema validation."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Service names as they appear in reports.
FEED = "feed"
MESSENGER = "messenger"
SERVICES = (FEED, MESSENGER)

# Older messenger exports and tables misspell the receiver column.
MISSPELLED_RECEIVER_COLUMN = "reciever_id"

_PROFILE_FIELDS = [
    StructField("gender", IntegerType()),
    StructField("age", IntegerType()),
    StructField("country", StringType()),
    StructField("city", StringType()),
    StructField("os", StringType()),
    StructField("source", StringType()),
]
PROFILE_COLUMNS = tuple(field.name for field in _PROFILE_FIELDS)

# One view or like of a post.
FEED_EVENT = StructType(
    [
        StructField("time", TimestampType()),
        StructField("user_id", LongType()),
        StructField("post_id", LongType()),
        StructField("action", StringType()),
        *_PROFILE_FIELDS,
        StructField("exp_group", IntegerType()),
    ]
)

# One message, with the profile of its sender.
MESSAGE_EVENT = StructType(
    [
        StructField("time", TimestampType()),
        StructField("user_id", LongType()),
        StructField("receiver_id", LongType()),
        *_PROFILE_FIELDS,
    ]
)

# Log schemas extend the event schemas with an ingestion timestamp.
_INGESTED_AT_FIELD = StructField("ingested_at", TimestampType())
FEED_LOG = StructType([*FEED_EVENT, _INGESTED_AT_FIELD])
MESSAGE_LOG = StructType([*MESSAGE_EVENT, _INGESTED_AT_FIELD])

EXPORT_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line", StringType()),
    ]
)

EXPERIMENTS = StructType(
    [
        StructField("experiment_id", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("control_group", IntegerType()),
        StructField("test_group", IntegerType()),
    ]
)

SAVED_FILTERS = StructType(
    [
        StructField("filter_id", LongType()),
        StructField("countries", ArrayType(StringType())),
        StructField("gender", IntegerType()),
        StructField("os", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("post_id", LongType()),
    ]
)

JOB_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("job", StringType()),
        StructField("started_at", TimestampType()),
    ]
)

CLOCK_TICKS = StructType(
    [StructField("tick_id", LongType()), StructField("tick_at", TimestampType())]
)


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the columns of `schema`, or raise a `SchemaError` listing every mismatch.

    Integers of any width are accepted, and timestamps without a time zone are interpreted as UTC.
    Columns listed in `optional` may be missing. `source_name` identifies the table in the error message.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    columns, errors = [], []
    for field in schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            if field.name not in optional:
                errors.append(f"column {field.name} is missing")
        elif _is_compatible_type(actual_type, field.dataType):
            columns.append(_cast_field(field, actual_type, df.sparkSession))
        else:
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(
            f"The {source_name} does not fit its schema: {'; '.join(errors)}."
        )
    return df.select(columns)


def _is_compatible_type(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(actual_type, NullType):
        return True
    if isinstance(expected_type, IntegralType):
        return isinstance(actual_type, IntegralType) or (
            isinstance(actual_type, DecimalType) and actual_type.scale == 0
        )
    if isinstance(expected_type, TimestampType):
        return isinstance(actual_type, TimestampType | TimestampNTZType)
    if isinstance(expected_type, ArrayType):
        return isinstance(actual_type, ArrayType) and _is_compatible_type(
            actual_type.elementType, expected_type.elementType
        )
    return type(actual_type) is type(expected_type)


def _cast_field(
    field: StructField, actual_type: DataType, spark: SparkSession
) -> Column:
    column = F.col(field.name)
    if actual_type == field.dataType:
        return column
    # A plain cast allows predicate pushdown, but interprets the timestamp in the session time zone.
    if (
        isinstance(actual_type, TimestampNTZType)
        and spark.conf.get("spark.sql.session.timeZone") != "UTC"
    ):
        epoch = F.lit("1970-01-01").cast(actual_type)
        return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, column)).alias(
            field.name
        )
    return column.cast(field.dataType).alias(field.name)
