import re

import pytest

from feedgauge.operators.audit import audit_logs
from feedgauge.operators.joins import BROADCAST_LIMIT_SETTING
from feedgauge.runtime import session_settings
from tests.builders import message, view
from tests.compare import collect_sorted_rows

NOON = "2023-07-01 12:00"


def test_unique_rows_are_not_shuffled_with_all_columns(build, capsys):
    events = [view(NOON, user, city="x" * 1000) for user in (*range(3000), 7)]
    audit = audit_logs(build.feed(events), build.messages())

    assert [(row.row_count, row.repeated_rows) for row in audit.collect()] == [
        (3001, 1)
    ]
    audit.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=[\d.]+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


@pytest.mark.parametrize(
    "settings",
    [{}, {BROADCAST_LIMIT_SETTING: "0"}],
    ids=["few suspects", "full bit set"],
)
def test_only_equal_rows_count_as_duplicates(spark, build, settings):
    # Spark's hash functions skip nulls, so these two distinct rows have the same hash.
    colliding_rows = [view(NOON, None, post_id=5), view(NOON, 5, post_id=None)]
    duplicates = [
        view(NOON, user, os=None, ingested_at="2023-07-01 13:00") for user in range(300)
    ]
    feed = build.feed(
        [
            *colliding_rows,
            *(view(NOON, user, os=None) for user in range(500)),
            *duplicates,
            duplicates[0],
        ]
    )
    with session_settings(spark, settings):
        audit = audit_logs(feed, build.messages([message(NOON, None, None)] * 2))
        counts = collect_sorted_rows(
            audit.select(
                "service", "row_count", "null_user_rows", "repeated_rows", "late_rows"
            )
        )
    assert counts == [("feed", 803, 1, 301, 301), ("messenger", 2, 2, 1, 0)]
