import math
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
import xxhash
from pyspark.sql import functions as F

from feedgauge.functions import dates, hashing, measures, probability, text
from tests.builders import at


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_xxh64_matches_standard_test_vectors(spark):
    hashes = evaluate(
        spark, *[F.hex(hashing.xxh64(F.lit(value))) for value in ("", "a", "abc")]
    )
    assert hashes == ["EF46DB3751D8E999", "D24EC4F1A98C6E5B", "44BC2CF5AD770999"]


@pytest.mark.parametrize("buckets", [1, 5, 50, 2**31 - 1])
def test_hash_bucket_treats_hash_as_unsigned(build, buckets):
    ids = [-(2**63), -1, 2**63 - 1, *range(40)]
    df = build.table([(value,) for value in [*ids, None]], "id long")
    expected = {
        value: xxhash.xxh64_intdigest(value.to_bytes(8, "little", signed=True))
        % buckets
        for value in ids
    }
    assert dict(
        df.select("id", hashing.hash_bucket(F.col("id"), buckets)).collect()
    ) == {**expected, None: None}


@pytest.mark.parametrize("t", [0.0, 1e-9, -0.3, 1.0, 4.0, -250.0])
def test_student_t_p_values_match_closed_forms(spark, t):
    p_values = evaluate(
        spark,
        *[
            probability.student_t_two_sided_p_value(F.lit(t), F.lit(dof))
            for dof in (1.0, 2.0, 1e9)
        ],
    )
    assert p_values[0] == pytest.approx(1 - 2 * math.atan(abs(t)) / math.pi, abs=1e-13)
    assert p_values[1] == pytest.approx(1 - abs(t) / math.sqrt(2 + t * t), abs=1e-13)
    assert p_values[2] == pytest.approx(math.erfc(abs(t) / math.sqrt(2)), abs=1e-6)


def test_tail_probabilities_propagate_nulls(spark):
    null = F.lit(None).cast("double")
    tail_probabilities = (
        probability.student_t_two_sided_p_value(null, F.lit(3.0)),
        probability.normal_upper_tail(null),
        probability.chi_square_upper_tail(null, 4),
    )
    assert evaluate(spark, *tail_probabilities) == [None] * 3


def test_rounding_is_half_even_on_scaled_double(spark):
    rounded = evaluate(
        spark,
        *[
            measures.round_half_even(F.lit(value), 2)
            for value in (0.125, 0.375, 23 / 40)
        ],
    )
    assert rounded == [0.12, 0.38, 0.57]


def test_distinct_estimates_ignore_order_duplicates_and_partitioning(spark):
    ids = spark.range(200_000, numPartitions=1)
    variants = [ids, ids.union(ids).repartition(7)]
    estimates = {
        df.agg(measures.estimated_distinct("id")).first()[0] for df in variants
    }
    assert len(estimates) == 1
    assert estimates.pop() == pytest.approx(200_000, rel=0.03)
    assert (
        len(ids.agg(measures.id_sketch_agg("id")).first()[0])
        <= 8 * 2**measures.SKETCH_SIZE_BITS + 64
    )


@pytest.mark.parametrize(
    ("style", "expected"),
    [
        (text.whole_number, ["0", "0", "0", "12", "n/a"]),
        (text.two_decimals, ["0.00", "0.00", "0.12", "12.38", "n/a"]),
        (text.two_significant_digits, ["0.0", "0.0034", "0.12", "12", "n/a"]),
        (text.signed_percent, ["+0.00%", "+0.00%", "+0.12%", "+12.38%", "n/a"]),
    ],
)
def test_number_formats(spark, style, expected):
    values = (0, 0.00341, 0.125, 12.375, None)
    assert (
        evaluate(spark, *[style(F.lit(value).cast("double")) for value in values])
        == expected
    )


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = F.lit(at("1969-12-31 23:59:59.5"))
    labels = evaluate(
        spark,
        dates.utc_day(timestamp),
        dates.format_datetime_minute(dates.interval_start(timestamp)),
    )
    assert labels == [date(1969, 12, 31), "1969-12-31 23:45"]


def test_datetimes_are_normalized_to_utc():
    non_utc_time = datetime(2023, 7, 1, 1, 7, tzinfo=timezone(timedelta(hours=3)))
    assert dates.floor_time(non_utc_time, dates.DAY) == datetime(
        2023, 6, 30, tzinfo=UTC
    )
    assert dates.floor_time(datetime(2023, 7, 1, 18, 7), dates.QUARTER_HOUR) == at(
        "2023-07-01 18:00"
    )


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="Both ends"):
        dates.DateRange(first=date(2023, 1, 1)).dates()
    with pytest.raises(ValueError, match="whole seconds"):
        dates.interval_start("time", timedelta(0))
    with pytest.raises(ValueError, match="Unknown grain"):
        dates.period_start(F.col("day"), "fortnight")
