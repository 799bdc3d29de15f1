"""Read text exports of the feed and message logs and parse their lines into typed events.

Each line is assigned the first status that applies:

``bad_shape``
    The line is null or malformed.
``bad_time``
    The time is not a valid UTC timestamp in the format ``yyyy-MM-dd HH:mm:ss``.
``bad_number``
    An integer field contains a non-integer value or overflows its type.
``no_user``
    The user ID is missing.
``bad_action``, ``no_receiver``
    A feed event is neither a view nor a like; a message has no receiver.
``ok``
    The line is valid. The event columns are null for every other status.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType

from feedgauge.functions.measures import LIKE, VIEW
from feedgauge.sources.logs import Source, open_source
from feedgauge.sources.schemas import (
    EXPORT_LINES,
    FEED_EVENT,
    MESSAGE_EVENT,
    MISSPELLED_RECEIVER_COLUMN,
    conform_to_schema,
)

ACCEPTED = "ok"

# Field formats used in the exports.
_NULL_FIELDS = ("", "\\N")
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}

_COPIES_PER_ARRAY = 10_000


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read export lines from a table with ``line_id``, ``file_name`` and ``line`` columns."""
    return conform_to_schema(
        open_source(spark, source), EXPORT_LINES, "table of export lines"
    )


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read export lines from a directory of text files, with the same schema as `read_lines`."""
    return number_lines(with_file_names(spark.read.text(folder)))


def with_file_names(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` from a batch or streaming text file source."""
    return text_df.select(F.col("_metadata.file_name"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign a deterministic ``line_id`` to each line of a text file.

    Spark does not track line numbers when it splits a file. The ID is a hash of the file name,
    the text and the occurrence number, so duplicate lines within a file remain separate events.
    """
    line_counts = lines.groupBy("file_name", "line").agg(F.count("*").alias("copies"))
    # Explode in chunks so that a line repeated millions of times never needs one huge array.
    chunk_starts = F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_ARRAY))
    occurrence_numbers = F.sequence(
        "first", F.least("copies", F.col("first") + (_COPIES_PER_ARRAY - 1))
    )
    return (
        line_counts.withColumn("first", F.explode(chunk_starts))
        .withColumn("copy", F.explode(occurrence_numbers))
        .select(
            F.xxhash64("file_name", "line", "copy").alias("line_id"),
            "file_name",
            "line",
        )
    )


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated lines, adding ``status`` and the feed event columns.

    Fields are neither quoted nor trimmed; an empty field or ``\\N`` is null.
    """
    fields = F.col("fields")
    raw_values = {}
    for position, name in enumerate(FEED_EVENT.names):
        field = F.get(fields, position)
        raw_values[name] = F.when(~field.isin(*_NULL_FIELDS), field)
    return _validate_lines(
        lines.withColumn("fields", F.split("line", "\t")),
        FEED_EVENT,
        well_formed=F.array_size(fields) == len(FEED_EVENT),
        texts=raw_values,
        requirements={"bad_action": F.col("action").isin(VIEW, LIKE)},
    )


def parse_message_lines(lines: DataFrame) -> DataFrame:
    """Parse one JSON object per line, adding ``status`` and the message event columns.

    Numbers may be quoted, unknown fields are ignored, and the misspelled receiver field is used
    as a fallback when ``receiver_id`` is null.
    """
    fields_ddl = ", ".join(
        f"{name}: string"
        for name in [*MESSAGE_EVENT.names, MISSPELLED_RECEIVER_COLUMN, "guard"]
    )
    # from_json ignores anything after the first value, so wrap the line in an array, where trailing text is an error.
    # A line could still close that array or open another, but cannot forge the sentinels, which contain its own hash.
    sentinel = F.concat(F.lit('{"guard":"'), "seal", F.lit('"}'))
    wrapped_json = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        "line",
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, unparsed string",
        _STRICT_JSON,
    )
    leading, event, trailing = (F.get("parsed.items", index) for index in range(3))
    is_single_value = (
        (F.array_size("parsed.items") == 3)
        & (leading.guard == F.col("seal"))
        & (trailing.guard == F.col("seal"))
    )
    raw_values = {name: event[name] for name in MESSAGE_EVENT.names}
    raw_values["receiver_id"] = F.coalesce(
        event["receiver_id"], event[MISSPELLED_RECEIVER_COLUMN]
    )
    return _validate_lines(
        lines.withColumn("seal", F.sha2("line", 256)).withColumn("parsed", parsed),
        MESSAGE_EVENT,
        well_formed=F.isnull("parsed.unparsed") & is_single_value & event.isNotNull(),
        texts=raw_values,
        requirements={"no_receiver": F.col("receiver_id").isNotNull()},
    )


def _validate_lines(
    lines: DataFrame,
    schema: StructType,
    well_formed: Column,
    texts: Mapping[str, Column],
    requirements: Mapping[str, Column],
) -> DataFrame:
    """Cast the raw `texts`, set ``status`` to the first failed check, and null the event columns of invalid lines."""
    # Each raw value is used several times below; giving it its own column avoids repeating the extraction.
    extracted_df = lines.withColumns(
        {f"{name}_text": raw_value for name, raw_value in texts.items()}
    )
    raw_columns = {name: F.col(f"{name}_text") for name in texts}
    typed_df = extracted_df.withColumns(
        {
            field.name: _strict_cast(raw_columns[field.name], field.dataType)
            for field in schema
        }
    )
    integer_columns = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    checks = {
        "bad_shape": well_formed,
        "bad_time": F.col("time").isNotNull(),
        "bad_number": ~reduce(
            or_,
            [
                raw_columns[name].isNotNull() & F.col(name).isNull()
                for name in integer_columns
            ],
        ),
        "no_user": F.col("user_id").isNotNull(),
        **requirements,
    }
    failures = [
        F.when(~condition.eqNullSafe(True), status)
        for status, condition in checks.items()
    ]
    validated_df = typed_df.withColumn("status", F.coalesce(*failures, F.lit(ACCEPTED)))
    event_columns = [
        F.when(F.col("status") == ACCEPTED, F.col(name)).alias(name)
        for name in schema.names
    ]
    return validated_df.select(*EXPORT_LINES.names, "status", *event_columns)


def _strict_cast(raw_value: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`, returning null unless it is a valid value in exactly the expected format."""
    if isinstance(data_type, TimestampType):
        return F.when(
            raw_value.rlike(_TIME_PATTERN),
            F.concat(raw_value, F.lit("Z")).try_cast(data_type),
        )
    if isinstance(data_type, IntegralType):
        return F.when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(data_type))
    return raw_value
