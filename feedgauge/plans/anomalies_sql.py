"""DuckDB reference queries for the plans in `anomalies`."""

from itertools import product

from feedgauge.plans.common_sql import COMBINED_LOGS_CTE, CTR, LIKES, VIEWS, segments

_MONITORING_WINDOW_FILTER = "time > '2023-06-30' AND time < '2023-07-01 18:00'"


def build_series_sql(events: str, keys: str = "service") -> str:
    """Build SQL that aggregates `events`, which are rows of ``both_logs``, into the monitored series."""
    return f"""
    SELECT {keys}, metric, t15, value
    FROM (
        SELECT {keys}, t15, count(DISTINCT user_id) AS users, {VIEWS} AS views, {LIKES} AS likes,
               count(receiver_id) AS messages_sent
        FROM {events} GROUP BY ALL
    ) UNPIVOT (value FOR metric IN (users, views, likes, messages_sent))
    WHERE metric = 'users' OR (metric = 'messages_sent') = (service = 'messenger')"""


def scored(
    points: str,
    keys: str = "service, metric",
    centered: bool = False,
    factor: float = 2.5,
    window: int = 7,
    min_change: int = 25,
) -> str:
    """Build SQL that adds quartiles, bounds and alert flags to `points`."""
    half_window = window // 2
    return f"""
    SELECT *, q75 - q25 AS iqr,
           avg(q25 - {factor} * iqr) OVER neighbours AS low, avg(q75 + {factor} * iqr) OVER neighbours AS up,
           100 * (value - previous) / nullif(previous, 0) AS change_pct,
           coalesce(value < low OR value > up, false) AS is_out,
           is_out AND coalesce(100 * abs(value - previous) > {min_change} * previous, false) AS is_alert
    FROM (
        SELECT *, lag(value) OVER series AS previous, lead(t15) OVER series IS NULL AS is_latest,
               if(count(*) OVER earlier = {window}, quantile_cont(value, 0.25) OVER earlier, NULL) AS q25,
               if(count(*) OVER earlier = {window}, quantile_cont(value, 0.75) OVER earlier, NULL) AS q75
        FROM {points}
        WINDOW series AS (PARTITION BY {keys} ORDER BY t15),
               earlier AS (series ROWS BETWEEN {window} PRECEDING AND 1 PRECEDING)
    )
    WINDOW neighbours AS (
        PARTITION BY {keys} ORDER BY t15 ROWS BETWEEN {half_window} PRECEDING AND {half_window if centered else 0} FOLLOWING
    )"""


_RECENT_POINTS = f"WITH {COMBINED_LOGS_CTE}, points AS ({build_series_sql(f'both_logs WHERE {_MONITORING_WINDOW_FILTER}')})"
_ALL_POINTS = f"WITH {COMBINED_LOGS_CTE}, points AS ({build_series_sql('both_logs')})"

FEED_INTERVALS = f"""
WITH {COMBINED_LOGS_CTE}
SELECT t15, day, strftime(t15, '%H:%M') AS hm, count(DISTINCT user_id) AS users,
       {VIEWS} AS views, {LIKES} AS likes, {CTR} AS ctr
FROM both_logs WHERE service = 'feed' AND {_MONITORING_WINDOW_FILTER} GROUP BY t15, day
"""

MESSAGE_INTERVALS = f"""
WITH {COMBINED_LOGS_CTE}
SELECT t15, day, strftime(t15, '%H:%M') AS hm, count(DISTINCT user_id) AS users,
       count(receiver_id) AS messages_sent
FROM both_logs WHERE service = 'messenger' AND {_MONITORING_WINDOW_FILTER} GROUP BY t15, day
"""

SCORED_POINTS = f"""
{_RECENT_POINTS}
SELECT service, metric, t15, value, q25, q75, iqr, low, up, is_out, abs(change_pct) AS diff, is_alert, is_latest
FROM ({scored("points", centered=True)})
"""

LATEST_ALERTS = f"""
{_RECENT_POINTS}
SELECT service, metric, t15, value, previous, low, up, change_pct
FROM ({scored("points")}) WHERE is_latest AND is_alert
"""

ANOMALY_HISTORY = f"""
{_ALL_POINTS}
SELECT service, metric, t15, live.value, live.previous, live.change_pct,
       live.is_alert AS live_alert, hindsight.is_alert AS centered_alert
FROM ({scored("points")}) AS live
JOIN ({scored("points", centered=True)}) AS hindsight USING (service, metric, t15)
WHERE live.is_alert OR hindsight.is_alert
"""

OUTAGE_ALERTS = f"""
{_ALL_POINTS},
grid AS (
    SELECT service, metric, unnest(generate_series(min(t15), max(t15), INTERVAL 15 MINUTE)) AS t15
    FROM points GROUP BY service, metric
),
filled AS (
    SELECT service, metric, t15, coalesce(points.value, 0) AS value, points.value IS NULL AS is_empty
    FROM grid LEFT JOIN points USING (service, metric, t15)
)
SELECT service, metric, t15, value, previous, low, up, is_empty FROM ({scored("filled")}) WHERE is_alert
"""

SEGMENT_ALERTS = f"""
WITH {COMBINED_LOGS_CTE},
points AS (
    SELECT dimension, dimension_value, t15, count(DISTINCT user_id) AS value
    FROM ({segments("both_logs", "country", "city", "os", "source")})
    WHERE service = 'feed' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT dimension, dimension_value, t15, value, previous, low, up
FROM ({scored("points", keys="dimension, dimension_value")}) WHERE is_alert
"""

ALERTS_PER_SETTING = _ALL_POINTS + " UNION ALL ".join(
    f"""
    SELECT service, metric, {factor}::DOUBLE AS factor, {window} AS n, {min_change} AS min_change,
           count(low) AS scored, count(*) FILTER (is_alert) AS alerts,
           count(DISTINCT t15::DATE) FILTER (is_alert) AS alert_days
    FROM ({scored("points", factor=factor, window=window, min_change=min_change)}) GROUP BY service, metric"""
    for factor, window, min_change in product((1.5, 2.5, 4), (5, 7, 11), (0, 25, 50))
)

REFRESHED_SERIES = f"""
WITH {COMBINED_LOGS_CTE},
loaded AS (FROM both_logs WHERE time < '2023-06-30' AND ingested_at < '2023-06-30 12:00'),
refreshed AS (FROM both_logs WHERE {_MONITORING_WINDOW_FILTER} AND ingested_at <= '2023-07-01 18:07')
{build_series_sql("loaded")} UNION ALL {build_series_sql("refreshed")}
"""

REPLAYED_ALERTS = f"""
WITH {COMBINED_LOGS_CTE},
run_days AS (
    SELECT run_id, started_at, unnest([started_at::DATE - 1, started_at::DATE]) AS day,
           (started_at::DATE - 1)::TIMESTAMPTZ AS opens, time_bucket(INTERVAL 15 MINUTE, started_at) AS closes
    FROM job_runs WHERE job = 'anomaly_check'
),
seen AS (
    FROM run_days JOIN both_logs USING (day) WHERE ingested_at <= started_at AND time > opens AND time < closes
),
points AS ({build_series_sql("seen", keys="run_id, started_at, service")})
SELECT service, metric, t15, run_id, value, previous
FROM ({scored("points", keys="run_id, service, metric")}) WHERE is_latest AND is_alert
QUALIFY row_number() OVER (PARTITION BY service, metric, t15 ORDER BY started_at, run_id) = 1
"""

ROOT_CAUSES = f"""
{_ALL_POINTS},
preceded AS (SELECT *, lag(t15) OVER (PARTITION BY service, metric ORDER BY t15) AS before FROM points),
alerts AS (SELECT *, value - previous AS change FROM ({scored("preceded")}) WHERE is_alert),
segments AS ({segments("both_logs", "country", "city", "os", "source", "user_id")}),
own AS ({build_series_sql("segments", "service, dimension, dimension_value")}),
moves AS (
    SELECT alerts.service, alerts.metric, alerts.t15, dimension, dimension_value, previous, change,
           sum(if(own.t15 = before, own.value, 0))::BIGINT AS segment_previous,
           sum(if(own.t15 = before, -own.value, own.value))::BIGINT AS segment_change
    FROM (SELECT *, unnest([before, t15]) AS point FROM alerts) AS alerts
    JOIN own ON own.service = alerts.service AND own.metric = alerts.metric AND own.t15 = point
    GROUP BY ALL
)
FROM moves QUALIFY row_number() OVER (
    PARTITION BY service, metric, t15, dimension
    ORDER BY sign(change) * segment_change DESC, dimension_value NULLS FIRST
) = 1
"""
