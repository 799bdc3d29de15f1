"""DuckDB reference queries for the plans in `dashboards`."""

from feedgauge.plans.common_sql import (
    COMBINED_LOGS_CTE,
    CTR,
    LIKES,
    VIEWS,
    latest_per_user_sql,
    explode_by_grain_sql,
    segments,
)

_GRAINS = ("day", "week", "month", "total")
_VOLUMES = f"count(time) AS events, {VIEWS} AS views, {LIKES} AS likes"
_USERS = "count(DISTINCT user_id) AS users"
_USER_DAYS = "count(DISTINCT (user_id, time::DATE)) FILTER (user_id IS NOT NULL)"

HEADLINE = f"""
SELECT grouping(country) = 0 AS by_country, grouping(gender) = 0 AS by_gender, grouping(os) = 0 AS by_os,
       country, gender, os, {_VOLUMES}, {CTR} AS ctr, {_USERS},
       {_USER_DAYS} / (SELECT count(DISTINCT time::DATE) FROM feed_actions) AS mean_dau
FROM feed_actions GROUP BY CUBE (country, gender, os) HAVING count(*) > 0
"""

PERIOD_TOTALS = f"""
WITH compared (period, day) AS (
    VALUES ('today', DATE '2023-07-01'), ('yesterday', DATE '2023-06-30'), ('week_ago', DATE '2023-06-24')
)
SELECT period, day, grouping(source) = 1 AS is_total, source, {_VOLUMES}, {_USERS},
       count(DISTINCT post_id) AS posts, {CTR} AS ctr
FROM compared JOIN feed_actions ON time::DATE = day WHERE hour(time) < 18
GROUP BY period, day, ROLLUP (source)
"""

TODAYS_TOTALS = (
    f"SELECT * EXCLUDE (period) FROM ({PERIOD_TOTALS}) WHERE period = 'today'"
)

DAILY_SERVICE_TOTALS = f"""
WITH {COMBINED_LOGS_CTE}
SELECT day, count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (service = 'messenger') AS messenger_users,
       feed_users + messenger_users - count(DISTINCT user_id) AS both_users,
       count(DISTINCT user_id) AS any_users,
       {VIEWS} AS views, {LIKES} AS likes, count(receiver_id) AS messages_sent
FROM both_logs GROUP BY day
"""

DAILY_VOLUMES = f"SELECT day, views, likes, messages_sent FROM ({DAILY_SERVICE_TOTALS})"

ENGAGEMENT = f"""
SELECT grain, period_start, {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM ({explode_by_grain_sql("feed_actions", "hour", *_GRAINS, start_type="TIMESTAMPTZ")}) GROUP BY grain, period_start
"""

ACTIVE_USERS = f"""
SELECT grain, period_start, {_USERS}, {_USER_DAYS} AS user_days
FROM ({explode_by_grain_sql("feed_actions", *_GRAINS)}) WHERE user_id IS NOT NULL GROUP BY ALL
"""

EXACT_ROLLING_ACTIVE_USERS = f"""
WITH {COMBINED_LOGS_CTE},
visits AS (
    SELECT DISTINCT unnest([service, 'any']) AS service, day, user_id FROM both_logs WHERE user_id IS NOT NULL
)
SELECT service, days.day, count(DISTINCT user_id) FILTER (visits.day = days.day) AS dau,
       count(DISTINCT user_id) FILTER (visits.day > days.day - 7) AS wau, count(DISTINCT user_id) AS mau
FROM (SELECT DISTINCT service, day FROM visits) AS days JOIN visits USING (service)
WHERE visits.day BETWEEN days.day - 29 AND days.day GROUP BY ALL
"""

WEEKDAYS = f"""
SELECT isodow(time)::INT AS weekday, count(DISTINCT time::DATE) AS day_count, count(*) AS events, {_USERS},
       {_USER_DAYS} / day_count AS mean_dau
FROM feed_actions GROUP BY 1
"""

TRAFFIC_SOURCES = f"""
SELECT grain, period_start, source, {_USERS},
       users / nullif(sum(users) OVER (PARTITION BY grain, period_start), 0) AS user_share,
       {_VOLUMES}, {CTR} AS ctr
FROM ({explode_by_grain_sql("feed_actions", *_GRAINS)}) GROUP BY grain, period_start, source
"""

DEMOGRAPHICS = f"""
WITH profiles AS ({latest_per_user_sql("feed_actions", "gender", "age", "country", "os")})
SELECT dimension, dimension_value, count(*) AS users,
       count(*) / (SELECT count(*) FROM profiles) AS user_share, avg(age) AS mean_age
FROM ({segments("profiles", "gender", "age", "country", "os")} UNION ALL SELECT *, 'all', NULL FROM profiles)
GROUP BY dimension, dimension_value
"""

TOP_POSTS = f"""
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY views DESC, likes DESC, post_id))::INT AS post_rank,
       post_id, views, likes, viewers, {CTR} AS ctr
FROM (
    SELECT time::DATE AS day, post_id, {VIEWS} AS views, {LIKES} AS likes,
           count(DISTINCT user_id) FILTER (action = 'view') AS viewers
    FROM feed_actions WHERE post_id IS NOT NULL GROUP BY ALL
)
WHERE views > 0 QUALIFY post_rank <= 10
"""

SAVED_FILTER_PREDICATE = """(coalesce(len(countries), 0) = 0 OR list_contains(countries, country))
    AND (saved.gender IS NULL OR saved.gender = event.gender)
    AND (saved.os IS NULL OR saved.os = event.os)
    AND (saved.post_id IS NULL OR saved.post_id = event.post_id)"""

SAVED_FILTER_TOTALS = f"""
SELECT filter_id, {_VOLUMES}, {_USERS}, count(DISTINCT event.post_id) AS posts, {CTR} AS ctr
FROM dashboard_filters AS saved
LEFT JOIN feed_actions AS event
    ON {SAVED_FILTER_PREDICATE}
    AND (start_date IS NULL OR time::DATE >= start_date)
    AND (end_date IS NULL OR time::DATE <= end_date)
GROUP BY filter_id
"""

INTRADAY_EVENTS = f"""
WITH {COMBINED_LOGS_CTE},
quarters AS (SELECT printf('%02d:%02d', step // 4, step % 4 * 15) AS hm FROM range(72) AS steps (step)),
labelled AS (SELECT day, strftime(t15, '%H:%M') AS hm FROM both_logs WHERE service = 'feed')
SELECT hm, count(*) FILTER (day = '2023-07-01') AS today_events,
       count(*) FILTER (day = '2023-06-30') AS yesterday_events,
       count(*) FILTER (day = '2023-06-24') AS week_ago_events,
       (sum(today_events) OVER (ORDER BY hm))::BIGINT AS today_running,
       (sum(yesterday_events) OVER (ORDER BY hm))::BIGINT AS yesterday_running,
       (sum(week_ago_events) OVER (ORDER BY hm))::BIGINT AS week_ago_running
FROM quarters LEFT JOIN labelled USING (hm) GROUP BY hm
"""

SERVICE_OVERLAP = f"""
WITH {COMBINED_LOGS_CTE}
SELECT grain, period_start, count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users,
       count(DISTINCT user_id) FILTER (service = 'messenger') AS messenger_users,
       feed_users + messenger_users - count(DISTINCT user_id) AS both_users,
       feed_users - both_users AS feed_only, messenger_users - both_users AS messenger_only,
       count(DISTINCT user_id) AS any_users
FROM ({explode_by_grain_sql("both_logs", *_GRAINS)}) WHERE user_id IS NOT NULL GROUP BY grain, period_start
"""

TYPICAL_USER_DAY = f"""
WITH {COMBINED_LOGS_CTE},
measures AS (SELECT unnest(['views', 'likes', 'messages_sent']) AS measure),
counts AS (
    SELECT unnest(['views', 'likes', 'messages_sent']) AS measure,
           unnest([{VIEWS}, {LIKES}, count(receiver_id)]) AS value
    FROM both_logs WHERE user_id IS NOT NULL GROUP BY user_id, day
)
SELECT measure, count(value) AS user_days, avg(value) AS mean_value, median(value) AS median_value
FROM measures LEFT JOIN counts USING (measure) GROUP BY measure
"""
