"""DuckDB reference queries for the results of the plans in `streams` after all input is processed."""

from feedgauge.plans.anomalies_sql import build_series_sql, scored
from feedgauge.plans.common_sql import (
    COMBINED_LOGS_CTE,
    CTR,
    LIKES,
    ON_TIME_FILTER,
    VIEWS,
)
from feedgauge.plans.dashboards_sql import SAVED_FILTER_PREDICATE, SERVICE_OVERLAP
from feedgauge.plans.loading_sql import FEED_LINE_OUTCOMES

LINES_PER_FILE_AND_STATUS = f"""
SELECT file_name, status, count(DISTINCT line_id) AS line_count
FROM feed_lines JOIN ({FEED_LINE_OUTCOMES}) USING (line_id) GROUP BY ALL
"""

CLOSED_POINTS = f"""
WITH {COMBINED_LOGS_CTE},
closed AS (
    FROM both_logs WHERE {ON_TIME_FILTER} QUALIFY max(time) OVER (PARTITION BY service) >= t15 + INTERVAL 30 MINUTE
)
{build_series_sql("closed")}
"""

LIVE_ALERTS = f"""
WITH points AS ({CLOSED_POINTS})
SELECT service, metric, t15, value, previous, low, up FROM ({scored("points")}) WHERE is_alert
"""

SILENCES = f"""
WITH {COMBINED_LOGS_CTE},
pulses AS (
    SELECT service, time, t15, 1 AS events FROM both_logs WHERE {ON_TIME_FILTER}
    UNION ALL
    SELECT unnest(['feed', 'messenger']), tick_at, time_bucket(INTERVAL 15 MINUTE, tick_at), 0 FROM clock_ticks
),
closed AS (FROM pulses QUALIFY max(time) OVER () >= t15 + INTERVAL 30 MINUTE),
grid AS (SELECT service, unnest(generate_series(min(t15), max(t15), INTERVAL 15 MINUTE)) AS t15 FROM closed GROUP BY 1),
beats AS (
    SELECT service, t15, coalesce(sum(events), 0) AS value FROM grid LEFT JOIN closed USING (service, t15) GROUP BY ALL
)
SELECT service, t15 - INTERVAL 15 MINUTE AS silent_since,
       2 * avg(value) OVER (series ROWS BETWEEN 8 PRECEDING AND 2 PRECEDING) AS expected_events
FROM beats
WINDOW series AS (PARTITION BY service ORDER BY t15)
QUALIFY value = 0 AND lag(value) OVER series = 0 AND lag(value, 2) OVER series > 0
"""

EXACT_FILTER_PERIODS = f"""
WITH periods AS (
    SELECT filter_id, start_date, end_date, grain, time_bucket(length, time) + to_days(lag) AS period_start,
           lag, action, user_id, event.post_id
    FROM dashboard_filters AS saved JOIN feed_actions AS event ON {SAVED_FILTER_PREDICATE},
         (VALUES ('day', INTERVAL 1 DAY), ('quarter_hour', INTERVAL 15 MINUTE)) AS grains (grain, length),
         (VALUES (0), (1), (7)) AS lags (lag)
)
SELECT filter_id, grain, period_start, count(*) FILTER (lag = 0) AS events,
       count(*) FILTER (lag = 1) AS yesterday_events, count(*) FILTER (lag = 7) AS week_ago_events,
       count(*) FILTER (lag = 0 AND action = 'view') AS views, count(*) FILTER (lag = 0 AND action = 'like') AS likes,
       {CTR} AS ctr,
       count(DISTINCT user_id) FILTER (lag = 0) AS users, count(DISTINCT post_id) FILTER (lag = 0) AS posts
FROM periods
WHERE period_start <= (SELECT max(time) FROM feed_actions)
  AND coalesce(period_start::DATE >= start_date, true) AND coalesce(period_start::DATE <= end_date, true)
GROUP BY filter_id, grain, period_start
"""

EXACT_DAY_TOTALS = f"""
SELECT time::DATE AS day, grouping(source) = 1 AS is_total, source, {VIEWS} AS views, {LIKES} AS likes,
       {CTR} AS ctr, count(DISTINCT user_id) AS users, count(DISTINCT post_id) AS posts
FROM feed_actions GROUP BY time::DATE, ROLLUP (source)
"""

DAILY_OVERLAP = f"""
SELECT period_start AS day, feed_only, messenger_only, both_users, any_users
FROM ({SERVICE_OVERLAP}) WHERE grain = 'day'
"""

NEW_USERS = """
WITH first_rows AS (
    SELECT user_id, time::DATE AS start_date, source FROM feed_actions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY time, source NULLS FIRST) = 1
),
visits AS (SELECT DISTINCT user_id, time::DATE AS day FROM feed_actions)
SELECT start_date, source, count(*) AS new_users, count(day) AS next_day_users
FROM first_rows LEFT JOIN visits ON visits.user_id = first_rows.user_id AND day = start_date + 1
GROUP BY ALL
"""
