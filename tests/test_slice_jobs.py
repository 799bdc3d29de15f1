from datetime import date

import pytest

from feedgauge.functions.dates import DateRange
from feedgauge.plans.slices import daily_slices_load
from feedgauge.plans.slices_sql import YESTERDAYS_SLICES
from feedgauge.sinks.tables import Table
from tests.builders import at, like, message, view
from tests.compare import assert_matches_sql

DAY = date(2023, 6, 30)
NEXT_DAY = date(2023, 7, 1)
ANN_PROFILE = {"gender": 0, "age": 20, "os": "iOS"}
BEA_PROFILE = {"gender": 1, "age": 20, "os": "Android"}
CAT_PROFILE = {"gender": 1, "age": 30, "os": "iOS"}


def one_day(day="2023-06-30"):
    noon = f"{day} 12:00"
    feed = [
        view(noon, 1, **ANN_PROFILE),
        view(noon, 1, **ANN_PROFILE),
        like(noon, 1, **ANN_PROFILE),
        view(noon, 3, **CAT_PROFILE),
    ]
    messages = [
        *[message(noon, 1, 2, **ANN_PROFILE)] * 2,
        message(noon, 2, 1, **BEA_PROFILE),
        message(noon, 3, 1, **CAT_PROFILE),
    ]
    return feed, messages


def logs(build, *days, extra_feed=()):
    feeds, messages = zip(*map(one_day, days))
    return {
        "feed": build.feed(sum(feeds, list(extra_feed))),
        "messages": build.messages(sum(messages, [])),
    }


def collect_measures(slices_df):
    return {
        (row.dimension, row.dimension_value): tuple(row[3:9])
        for row in slices_df.collect()
    }


def test_daily_slices_load_stores_profiles_under_output_path(spark, odd_dir, tmp_path):
    assert_matches_sql(
        daily_slices_load(spark, odd_dir, output=str(tmp_path)),
        YESTERDAYS_SLICES,
        odd_dir,
    )
    assert (tmp_path / "state" / "feed_profiles").exists()
