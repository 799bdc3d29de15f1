"""DuckDB SQL reference queries for the plans in `loading`."""

from collections.abc import Mapping

from feedgauge.plans.common_sql import COMBINED_LOGS_CTE, latest_per_user_sql

_PROFILE_TYPES = {
    "gender": "INT",
    "age": "INT",
    "country": "TEXT",
    "city": "TEXT",
    "os": "TEXT",
    "source": "TEXT",
}
_FEED_TYPES = {
    "time": "TIMESTAMPTZ",
    "user_id": "BIGINT",
    "post_id": "BIGINT",
    "action": "TEXT",
    **_PROFILE_TYPES,
    "exp_group": "INT",
}
_MESSAGE_TYPES = {
    "time": "TIMESTAMPTZ",
    "user_id": "BIGINT",
    "receiver_id": "BIGINT",
    **_PROFILE_TYPES,
}


def _validate_lines_sql(
    fields_sql: str, column_types: Mapping[str, str], extra_check: str
) -> str:
    """Build SQL that validates and casts each line, using the ``well_formed`` flag and text fields from `fields_sql`."""
    invalid_number_condition = " OR ".join(
        f"({name} IS NOT NULL AND (NOT regexp_full_match({name}, '-?[0-9]+') OR try_cast({name} AS {dtype}) IS NULL))"
        for name, dtype in column_types.items()
        if dtype.endswith("INT")
    )
    typed_columns = ", ".join(
        f"CASE WHEN status = 'ok' THEN try_cast({name} AS {dtype}) END AS {name}"
        for name, dtype in column_types.items()
    )
    return f"""
SELECT line_id, status, {typed_columns}
FROM (
    SELECT *, CASE
        WHEN well_formed IS NOT TRUE THEN 'bad_shape'
        WHEN (strftime(try_strptime(time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = time) IS NOT TRUE
            THEN 'bad_time'
        WHEN {invalid_number_condition} THEN 'bad_number'
        WHEN user_id IS NULL THEN 'no_user'
        {extra_check}
        ELSE 'ok' END AS status
    FROM ({fields_sql})
)
"""


_FEED_FIELDS = ", ".join(
    f"nullif(nullif(fields[{position}], ''), '\\N') AS {name}"
    for position, name in enumerate(_FEED_TYPES, start=1)
)
FEED_LINE_OUTCOMES = _validate_lines_sql(
    f"""SELECT line_id, len(fields) = 11 AS well_formed, {_FEED_FIELDS}
    FROM (SELECT DISTINCT line_id, string_split(line, chr(9)) AS fields FROM feed_lines)""",
    _FEED_TYPES,
    "WHEN (action IN ('view', 'like')) IS NOT TRUE THEN 'bad_action'",
)

_MESSAGE_FIELDS = ", ".join(
    f"event ->> '{name}' AS {name}" for name in _MESSAGE_TYPES if name != "receiver_id"
)
MESSAGE_LINE_OUTCOMES = _validate_lines_sql(
    f"""SELECT line_id, json_type(event) = 'OBJECT' AS well_formed, {_MESSAGE_FIELDS},
           coalesce(event ->> 'receiver_id', event ->> 'reciever_id') AS receiver_id
    FROM (SELECT DISTINCT line_id, try_cast(line AS JSON) AS event FROM message_lines)""",
    _MESSAGE_TYPES,
    "WHEN receiver_id IS NULL THEN 'no_receiver'",
)

LOG_DEFECTS = f"""
WITH {COMBINED_LOGS_CTE}
SELECT service, day, count(*) AS row_count,
       count(*) FILTER (user_id IS NULL) AS null_user_rows,
       count(*) FILTER ((action IN ('view', 'like')) IS NOT TRUE AND receiver_id IS NULL) AS unusable_rows,
       count(*) FILTER (
           gender IS NULL OR age IS NULL OR country IS NULL OR city IS NULL OR os IS NULL OR source IS NULL
       ) AS incomplete_rows,
       count(*) - count(DISTINCT (
           time, user_id, post_id, receiver_id, action, gender, age, country, city, os, source, exp_group
       )) AS repeated_rows,
       count(*) FILTER (ingested_at > time + INTERVAL 900 SECOND) AS late_rows,
       floor(max(epoch_us(ingested_at) - epoch_us(time)) / 1e6)::BIGINT AS max_delay_seconds
FROM both_logs GROUP BY ALL
"""

USER_TABLE = f"""
WITH {COMBINED_LOGS_CTE},
visits AS (
    SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
           count(*) FILTER (service = 'feed') AS feed_events,
           count(*) FILTER (service = 'messenger') AS message_events
    FROM both_logs GROUP BY ALL
)
SELECT visits.*, gender, age, country, city, os, source
FROM visits JOIN ({latest_per_user_sql("both_logs", *_PROFILE_TYPES)}) USING (user_id)
"""

CAMPAIGN_WEEK_BY_OS = f"""
WITH {COMBINED_LOGS_CTE}
SELECT service, day, os, count(*) AS events, count(DISTINCT user_id) AS users
FROM both_logs WHERE day BETWEEN '2023-06-12' AND '2023-06-18' AND source = 'ads' GROUP BY ALL
"""
