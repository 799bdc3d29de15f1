"""Default plan parameters, including report run times, experiment periods and incident dates."""

from datetime import UTC, date, datetime

from feedgauge.functions.dates import DateRange
from feedgauge.operators.experiments.units import Groups

TODAY = date(2023, 7, 1)
DASHBOARD_TIME = datetime(2023, 7, 1, 18, 0, tzinfo=UTC)
CHECK_TIME = datetime(2023, 7, 1, 18, 7, tzinfo=UTC)
SERIES_LOAD_TIME = datetime(2023, 6, 30, 12, 0, tzinfo=UTC)
DELIVERY_CUTOFFS = (
    datetime(2023, 6, 1, tzinfo=UTC),
    datetime(2023, 7, 1, tzinfo=UTC),
    None,
)

# Phases of the ranker experiment: group assignment, A/A validation, then A/B tests of two rankers.
SPLIT_WEEK = DateRange(date(2023, 5, 17), date(2023, 5, 23))
AA_WEEK = DateRange(date(2023, 5, 24), date(2023, 5, 30))
TEST_WEEK = DateRange(date(2023, 5, 31), date(2023, 6, 6))
AA_GROUPS = Groups(2, 3)
TEST_GROUPS = Groups(control=1, treatment=2)
SECOND_TEST_GROUPS = Groups(control=0, treatment=3)
SEED = 2023

CAMPAIGN_DAY = date(2023, 6, 13)
DROP_DAY = date(2023, 6, 22)

# Users first seen in the log's first two weeks are mostly existing users, so the model trains on later cohorts.
TRAINING_STARTS = DateRange(date(2023, 5, 29), date(2023, 6, 12))
SCORED_STARTS = DateRange(date(2023, 6, 20), date(2023, 6, 25))

DASHBOARD_LINKS = {
    "feed": "https://dashboards.example.com/feed",
    "messenger": "https://dashboards.example.com/messenger",
}
