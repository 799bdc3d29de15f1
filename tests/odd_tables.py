"""Small tables of edge cases: nulls, duplicates, ties, extreme values and exact boundaries.

All data, including the malformed export lines, is synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from feedgauge.sources import schemas
from tests.builders import to_arrow_table, at

SCHEMAS = {
    "feed_actions": schemas.FEED_LOG,
    "message_actions": schemas.MESSAGE_LOG,
    "feed_lines": schemas.EXPORT_LINES,
    "message_lines": schemas.EXPORT_LINES,
    "experiments": schemas.EXPERIMENTS,
    "dashboard_filters": schemas.SAVED_FILTERS,
    "job_runs": schemas.JOB_RUNS,
    "clock_ticks": schemas.CLOCK_TICKS,
}

_BOT_USER_ID = 7
_USERS = [None, 0, -1, -(2**63), 2**63 - 1, *range(1, 120)]
_ATTRIBUTES = {
    "gender": [0, 0, 1, 1, 2, None],
    "age": [20, 20, 31, 45, 0, -1, 2**31 - 1, None],
    # The last two values sort in opposite orders by code point and by UTF-16 code unit.
    "country": [
        "Aland",
        "Aland",
        "aland",
        "Aland ",
        "",
        "null",
        None,
        "Ａ",
        "\U0001f600",
    ],
    "city": ["Aton", "Aton", "Café", "Café", "a/b=c", "x" * 3000, None],
    "os": ["iOS", "Android", "ios", "", None],
    "source": ["organic", "organic", "ads", "ads", "ads", "Ads", "", None],
}
_ACTIONS = [*["view"] * 9, *["like"] * 4, "View", "like ", "share", "", None]
_FIRST_DAY = at("2023-05-15")
# A few days have no events.
_DAYS = [day for day in range(49) if day not in (1, 7, 8, 18, 41)]
# Start and end timestamps of the analysis periods.
_BOUNDARIES = [
    "2023-05-31",
    "2023-06-07",
    "2023-06-22",
    "2023-06-24 18:00",
    "2023-06-29",
    "2023-06-30",
    "2023-06-30 12:00",
    "2023-07-01",
    "2023-07-01 18:00",
    "2023-07-01 18:07",
]
_DELAYS = [
    *[0] * 12,
    1e-6,
    60,
    420,
    900,
    900.5,
    1200,
    1799.999999,
    1800,
    7200,
    86_400,
    260_000,
    -0.5,
    -90_000,
]

_EXPERIMENTS = [
    (1, date(2023, 5, 31), date(2023, 6, 6), 1, 2),
    (2, date(2023, 5, 31), date(2023, 6, 6), 1, 1),
    (3, date(2023, 6, 20), None, 0, 3),
    (4, date(2023, 6, 6), date(2023, 5, 31), 1, 2),
    (5, date(2023, 6, 1), date(2023, 6, 30), 9, 2),
    (-(2**63), date(2023, 6, 13), date(2023, 6, 13), 2, 9),
]
_FILTERS = [
    (1, None, None, None, None, None, None),
    (2, [], None, None, None, None, None),
    (3, [None], None, None, None, None, None),
    (4, ["Aland", None, "Aland", ""], None, None, None, date(2023, 6, 22), None),
    (5, ["null", "aland"], 1, "iOS", date(2023, 6, 1), date(2023, 7, 1), 3),
    (6, None, None, "", date(2023, 6, 30), None, None),
    (7, None, 0, None, None, None, 2**63 - 1),
    (8, None, None, None, date(2023, 6, 2), date(2023, 6, 1), None),
    (9, None, None, None, None, None, 404),
    *[
        (filter_id, None, filter_id % 3, None, None, None, None)
        for filter_id in (-(2**63), -1, 63, 64, 2**63 - 1)
    ],
]

_FEED_FIELDS = [
    "2023-06-30 10:00:00",
    "5",
    "6",
    "view",
    "1",
    "30",
    " Aland",
    '"Aton"',
    "iOS",
    "ads",
    "2",
]
_MESSAGE = {
    "time": "2023-07-01 23:59:59",
    "user_id": 5,
    "receiver_id": 6,
    "gender": 1,
    "city": 'A "b"\té',
}
_EDGE_CASE_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-02-29 10:00:00",
    "2023-06-30 24:00:00",
    "2023-06-30 10:00:60",
    "2023-03-12 02:30:00",
    "2023-6-30 10:00:00",
    "2023-06-30T10:00:00",
    "2023-06-30 10:00:00.5",
    "2023-06-30 10:00:00\n",
    "1969-12-31 23:59:59",
    "1582-10-10 00:00:00",
    "9999-12-30 23:59:59",
    "0000-00-00 00:00:00",
    "",
]
_EDGE_CASE_NUMBERS = [
    "-0",
    "007",
    "+5",
    " 5",
    "5\n",
    "5.0",
    "1e3",
    "٥",
    "-",
    "",
    str(2**31),
    str(2**63),
    str(-(2**63)),
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables to `folder` as Parquet and return its path."""
    rng = random.Random(seed)
    tables = {
        "feed_actions": _make_log_rows(rng, 4000, _make_feed_fields),
        "message_actions": _make_log_rows(rng, 1500, _make_message_fields),
        "feed_lines": _make_export_rows(_make_feed_lines()),
        "message_lines": _make_export_rows(_make_message_lines()),
        "experiments": _EXPERIMENTS,
        "dashboard_filters": _FILTERS,
        "job_runs": _make_job_runs(rng),
        "clock_ticks": _make_clock_ticks(rng),
    }
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, SCHEMAS[name]),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    """Write an empty Parquet file for each input table to `folder` and return its path."""
    for name, schema in SCHEMAS.items():
        pq.write_table(to_arrow_table([], schema), folder / f"{name}.parquet")
    return str(folder)


def _make_log_rows(
    rng: random.Random, min_rows: int, make_service_fields
) -> list[dict]:
    start_days = {
        user: rng.choice([0, 0, 0, 0, 16, 29, 29, rng.choice(_DAYS), rng.choice(_DAYS)])
        for user in _USERS
    }
    profiles = {
        user: {name: rng.choice(values) for name, values in _ATTRIBUTES.items()}
        for user in _USERS
    }
    rows = []
    while len(rows) < min_rows:
        user = _BOT_USER_ID if rng.random() < 1 / 3 else rng.choice(_USERS)
        event_time = _make_timestamp(rng)
        if user != _BOT_USER_ID and event_time < _FIRST_DAY + timedelta(
            days=start_days[user]
        ):
            continue
        # Reuse the timestamp to produce exact duplicates and ties between conflicting profiles.
        for _ in range(rng.choice([1, 1, 2, 3])):
            overrides = {
                name: rng.choice(values)
                for name, values in _ATTRIBUTES.items()
                if rng.random() < 0.1
            }
            ingested_at = event_time + timedelta(seconds=rng.choice(_DELAYS))
            row = {
                "time": event_time,
                "user_id": user,
                "ingested_at": ingested_at,
                **profiles[user],
                **overrides,
            }
            rows += [row | make_service_fields(rng, user)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_timestamp(rng: random.Random) -> datetime:
    if rng.random() < 0.08:
        return at(rng.choice(_BOUNDARIES)) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
    day = _FIRST_DAY + timedelta(
        days=rng.choice([*_DAYS, *[9, 12, 15, 16, 17, 20, 22, 29, 46, 47] * 4])
    )
    quarter_hour = rng.choice(
        [0, rng.randrange(96), rng.randrange(96), rng.randrange(68, 73)]
    )
    return day + timedelta(
        minutes=15 * quarter_hour, seconds=rng.choice([0, 0, 0.25, 300, 899])
    )


def _make_feed_fields(rng: random.Random, user: int | None) -> dict:
    exp_group = (
        (user or 0) % 5 if rng.random() < 0.9 else rng.choice([None, -1, 1, 2, 7])
    )
    post_id = rng.choice([None, 2**63 - 1, 3, 3, 3, *range(14)])
    return {"post_id": post_id, "action": rng.choice(_ACTIONS), "exp_group": exp_group}


def _make_message_fields(rng: random.Random, user: int | None) -> dict:
    return {
        "receiver_id": rng.choice(
            [None, user, _BOT_USER_ID, 1000, rng.choice(_USERS), rng.choice(_USERS)]
        )
    }


def _make_job_runs(rng: random.Random) -> list[tuple]:
    runs = []
    for slot in range(50 * 96):
        scheduled_at = _FIRST_DAY + timedelta(minutes=15 * slot)
        if slot % 96 == 0 or rng.random() < (0.9 if slot >= 45 * 96 else 0.1):
            delays = rng.choices([0, 0, 60, 300, 420, 1260], k=rng.choice([1, 1, 3]))
            runs += [
                ("anomaly_check", scheduled_at + timedelta(seconds=delay))
                for delay in delays
            ]
        if slot % 96 in (0, 44) and rng.random() < 0.5:
            runs += [
                ("kpi_report", scheduled_at),
                (rng.choice(["kpi_report", "Anomaly_check"]), scheduled_at),
            ]
    rng.shuffle(runs)
    return [(run_id, job, started_at) for run_id, (job, started_at) in enumerate(runs)]


def _make_clock_ticks(rng: random.Random) -> list[tuple]:
    """Generate clock ticks with missing, late and duplicate entries, and a one-day gap."""
    slots = [
        slot
        for slot in range(51 * 96)
        if slot // 96 != 20
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    return list(
        enumerate(
            _FIRST_DAY + timedelta(minutes=15 * slot + rng.choice([0, 0, 10]))
            for slot in slots
        )
    )


def _make_feed_lines() -> list[str | None]:
    def replace_field(position: int, text: str) -> str:
        return "\t".join(
            [*_FEED_FIELDS[:position], text, *_FEED_FIELDS[position + 1 :]]
        )

    valid = "\t".join(_FEED_FIELDS)
    return [
        *[
            valid,
            valid,
            None,
            "",
            "\t" * 10,
            valid + "\t",
            valid + "\r",
            valid[:25],
            "\t".join(schemas.FEED_EVENT.names),
        ],
        *[replace_field(0, text) for text in _EDGE_CASE_TIMESTAMPS],
        *[
            replace_field(position, text)
            for position in (1, 2, 5, 10)
            for text in _EDGE_CASE_NUMBERS
        ],
        *[replace_field(3, text) for text in ("like", "View", "view ", "share")],
        *[replace_field(position, "\\N") for position in range(len(_FEED_FIELDS))],
    ]


def _make_message_lines() -> list[str | None]:
    valid = json.dumps(_MESSAGE)
    overrides = [
        *[{"time": value} for value in (*_EDGE_CASE_TIMESTAMPS, None, 1688000000)],
        *[
            {name: value}
            for name in ("user_id", "age")
            for value in (*_EDGE_CASE_NUMBERS, None, 2**63, 5.0, True, [5])
        ],
        *[
            {"receiver_id": canonical, "reciever_id": misspelled}
            for canonical in (None, 6, "x")
            for misspelled in (None, "8", "x")
        ],
        {"user_id": None, "USER_ID": 5, "client": {"user_id": 5}},
        {
            "country": "",
            "os": "\U0001f600",
            "source": "null",
            "extra": [{"deep": "x" * 5000}],
        },
    ]
    malformed = [
        None,
        "",
        "null",
        "5",
        "{}",
        f"[{valid}]",
        valid[:-1],
        valid[:30],
        valid + " x",
        valid + valid,
    ]
    return [
        valid,
        f" {valid}\n",
        valid.replace('"', "'"),
        *malformed,
        *[json.dumps(_MESSAGE | fields) for fields in overrides],
    ]


def _make_export_rows(lines: list[str | None]) -> list[tuple]:
    rows = [
        (index - 10, f"export-{index % 3}", line) for index, line in enumerate(lines)
    ]
    return rows + rows[::4]
