"""DuckDB SQL reference queries for the plans in `kpis`."""

from feedgauge.plans.common_sql import CTR, LIKES, VIEWS

EXACT_DAILY_KPIS = f"""
SELECT time::DATE AS day, count(DISTINCT post_id) AS posts, {VIEWS} AS views, {LIKES} AS likes,
       round_even({CTR} * 10000, 0) / 10000 AS ctr, count(DISTINCT user_id) AS dau
FROM feed_actions GROUP BY 1
"""

REPORT_DAY_KPIS = f"""
SELECT day, strftime(day, '%d/%m/%Y') AS day_label, posts, views, likes, ctr, 100 * ctr AS ctr_pct, dau
FROM ({EXACT_DAILY_KPIS}) WHERE day BETWEEN '2023-06-23' AND '2023-06-30'
"""

KPI_TREND = f"""
SELECT day, day_label, unnest(['views', 'likes', 'ctr_pct', 'dau']) AS metric,
       unnest([views, likes, ctr_pct, dau]) AS value
FROM ({REPORT_DAY_KPIS})
"""

KPI_CHANGES = f"""
WITH figures AS (
    SELECT day, unnest(['dau', 'views', 'likes', 'ctr', 'likes_per_user', 'likes_per_post']) AS metric,
           unnest([dau, views, likes, ctr, likes / nullif(dau, 0), likes / nullif(posts, 0)]) AS value
    FROM ({EXACT_DAILY_KPIS})
)
SELECT this.day, this.metric, this.value,
       (this.value - day_ago.value) / if(this.metric = 'ctr', 1, nullif(day_ago.value, 0)) AS vs_day,
       (this.value - week_ago.value) / if(this.metric = 'ctr', 1, nullif(week_ago.value, 0)) AS vs_week
FROM figures AS this
LEFT JOIN figures AS day_ago ON day_ago.metric = this.metric AND day_ago.day = this.day - 1
LEFT JOIN figures AS week_ago ON week_ago.metric = this.metric AND week_ago.day = this.day - 7
"""

REPLAYED_REPORTS = f"""
WITH publishers AS (
    SELECT started_at::DATE - 1 AS day, run_id, started_at, count(*) OVER (PARTITION BY day) AS runs
    FROM job_runs WHERE job = 'kpi_report'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY started_at, run_id) = 1
)
SELECT day, run_id, runs,
       count(DISTINCT user_id) FILTER (ingested_at <= started_at) AS dau,
       count(*) FILTER (action = 'view' AND ingested_at <= started_at) AS views,
       count(*) FILTER (action = 'like' AND ingested_at <= started_at) AS likes,
       count(DISTINCT user_id) - dau AS missed_dau,
       {VIEWS} - views AS missed_views,
       {LIKES} - likes AS missed_likes
FROM publishers LEFT JOIN feed_actions ON time::DATE = day
GROUP BY day, run_id, runs
"""
