"""DuckDB reference queries for the plans in `slices`."""

from feedgauge.plans.common_sql import (
    COMBINED_LOGS_CTE,
    LIKES,
    VIEWS,
    latest_per_user_sql,
    segments,
)

_GENDER_LABEL = "CASE WHEN gender = 0 THEN 'male' ELSE 'female' END"
_MEASURES = (
    "views",
    "likes",
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
_TOTALS = ", ".join(f"coalesce(sum({name}), 0)::BIGINT AS {name}" for name in _MEASURES)

FEED_USER_DAYS = f"""
SELECT user_id, time::DATE AS event_date, {VIEWS} AS views, {LIKES} AS likes
FROM feed_actions WHERE user_id IS NOT NULL GROUP BY ALL
"""

MESSAGE_USER_DAYS = """
WITH complete AS (
    SELECT *, time::DATE AS event_date FROM message_actions
    WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL
),
sent AS (
    SELECT user_id, event_date, count(*) AS messages, count(DISTINCT receiver_id) AS users
    FROM complete GROUP BY 1, 2
),
received AS (
    SELECT receiver_id AS user_id, event_date, count(*) AS messages, count(DISTINCT complete.user_id) AS users
    FROM complete GROUP BY 1, 2
)
SELECT user_id, event_date,
       coalesce(sent.messages, 0) AS messages_sent, coalesce(sent.users, 0) AS users_sent,
       coalesce(received.messages, 0) AS messages_received, coalesce(received.users, 0) AS users_received,
       sent.messages IS NOT NULL AND received.messages IS NOT NULL AS two_way
FROM sent FULL JOIN received USING (user_id, event_date)
"""

USER_DAY_ACTIVITY = f"""
SELECT user_id, event_date, gender, age, os, {_TOTALS}
FROM (
    FROM ({FEED_USER_DAYS})
    JOIN (SELECT DISTINCT user_id, {_GENDER_LABEL} AS gender, age, os FROM feed_actions) USING (user_id)
    UNION ALL BY NAME
    FROM (FROM ({MESSAGE_USER_DAYS}) WHERE two_way)
    JOIN (SELECT DISTINCT user_id, {_GENDER_LABEL} AS gender, age, os FROM message_actions) USING (user_id)
)
GROUP BY ALL
"""

_SLICES_OF_ACTIVITY = f"""
SELECT event_date, dimension, dimension_value, {_TOTALS}
FROM ({segments("activity", "os", "gender", "age")}) GROUP BY ALL
"""

ALL_SLICES = f"WITH activity AS ({USER_DAY_ACTIVITY}) {_SLICES_OF_ACTIVITY}"

YESTERDAYS_SLICES = f"SELECT * FROM ({ALL_SLICES}) WHERE event_date = '2023-06-30'"

LOSSLESS_SLICES = f"""
WITH {COMBINED_LOGS_CTE},
profiles AS (
    SELECT user_id, {_GENDER_LABEL} AS gender, age, os FROM ({latest_per_user_sql("both_logs", "gender", "age", "os")})
),
activity AS (
    FROM (FROM ({FEED_USER_DAYS}) UNION ALL BY NAME FROM ({MESSAGE_USER_DAYS}))
    LEFT JOIN profiles USING (user_id)
)
{_SLICES_OF_ACTIVITY}
"""

CORRECTED_SLICES = f"""
WITH early_feed AS (FROM feed_actions WHERE ingested_at < '2023-07-01'),
early_messages AS (FROM message_actions WHERE ingested_at < '2023-07-01'),
first_load AS (
    WITH feed_actions AS (FROM early_feed), message_actions AS (FROM early_messages) FROM ({ALL_SLICES})
),
changed AS (FROM ({ALL_SLICES}) EXCEPT FROM first_load)
SELECT changed.*, CASE WHEN first_load.event_date IS NULL THEN 'insert' ELSE 'update' END AS change
FROM changed
LEFT JOIN first_load
    ON first_load.event_date = changed.event_date AND first_load.dimension = changed.dimension
    AND first_load.dimension_value IS NOT DISTINCT FROM changed.dimension_value
WHERE changed.event_date < '2023-07-01'
"""

RECONCILIATION = f"""
WITH {COMBINED_LOGS_CTE},
receivers AS (
    SELECT DISTINCT day, receiver_id AS user_id, true AS received FROM both_logs
    WHERE both_logs.user_id IS NOT NULL
),
judged AS (
    SELECT day AS event_date,
           unnest(['views', 'likes', 'messages_sent']) AS measure,
           unnest([action = 'view', action = 'like', receiver_id IS NOT NULL]) AS counts,
           user_id IS NULL OR (service = 'messenger' AND received IS NULL) AS is_dropped
    FROM both_logs LEFT JOIN receivers USING (day, user_id)
),
in_logs AS (
    SELECT event_date, measure,
           count(*) FILTER (counts) AS logged, count(*) FILTER (counts AND is_dropped) AS dropped
    FROM judged GROUP BY ALL
),
in_report AS (
    SELECT event_date, measure, sum(amount)::BIGINT AS total
    FROM ({ALL_SLICES}) UNPIVOT (amount FOR measure IN (views, likes, messages_sent))
    WHERE dimension = 'os' GROUP BY ALL
)
SELECT event_date, measure, logged, dropped,
       coalesce(total, 0) - (logged - dropped) AS overcounted, coalesce(total, 0) AS reported
FROM in_logs LEFT JOIN in_report USING (event_date, measure)
"""
