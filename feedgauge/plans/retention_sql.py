"""DuckDB reference queries for the plans in `retention`."""

from feedgauge.plans.common_sql import (
    COMBINED_LOGS_CTE,
    latest_per_user_sql,
    explode_by_grain_sql,
    segments,
)

_VISITS = """
WITH visits AS (
    SELECT *, time::DATE AS day, min(time::DATE) OVER (PARTITION BY user_id) AS start_date
    FROM feed_actions WHERE user_id IS NOT NULL
)"""

COHORT_ACTIVITY = f"""{_VISITS}
SELECT source, start_date, day AS activity_date, count(DISTINCT user_id) AS active_users
FROM visits WHERE day <= '2023-07-01' AND start_date >= '2023-06-11' AND source IN ('organic', 'ads')
GROUP BY ALL
"""

RETENTION_RATES = f"""
WITH cohorts AS ({COHORT_ACTIVITY}),
starters AS (SELECT source, start_date, active_users AS size FROM cohorts WHERE activity_date = start_date)
SELECT source, start_date, activity_date, (activity_date - start_date + 1)::INT AS day_of_using,
       active_users, active_users / size AS rate
FROM cohorts LEFT JOIN starters USING (source, start_date)
"""

_DAY_COLUMNS = ", ".join(
    f"max(value) FILTER (day_of_using = {day}) AS day_{day}" for day in range(1, 22)
)
RETENTION_MATRIX = f"""
SELECT source, start_date, measure, {_DAY_COLUMNS}
FROM (
    SELECT *, unnest(['users', 'rate']) AS measure,
           unnest([active_users, round_even(rate * 100, 0) / 100]) AS value
    FROM ({RETENTION_RATES})
)
GROUP BY ALL
"""

GAP_BY_COHORT = f"""
WITH rates AS ({RETENTION_RATES}),
gaps AS (
    SELECT start_date, 100 * (organic.rate - ads.rate) AS gap
    FROM rates AS organic JOIN rates AS ads USING (start_date, activity_date)
    WHERE organic.source = 'organic' AND ads.source = 'ads'
)
SELECT start_date, count(gap) AS days_compared, avg(gap) AS gap_points
FROM (SELECT DISTINCT start_date FROM rates) LEFT JOIN gaps USING (start_date) GROUP BY ALL
"""

OVERALL_GAP = f"SELECT count(gap_points) AS cohorts, avg(gap_points) AS gap_points FROM ({GAP_BY_COHORT})"

WEEKLY_RETENTION = f"""
WITH {COMBINED_LOGS_CTE},
visits AS (
    SELECT service, user_id, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY service, user_id) AS cohort_week,
           max(week) OVER (PARTITION BY service) AS last_week,
           (week - cohort_week) // 7 + 1 AS week_of_using
    FROM both_logs WHERE user_id IS NOT NULL
),
grid AS (
    SELECT service, cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(1, (max(last_week) - cohort_week) // 7 + 1))::INT AS week_of_using
    FROM visits GROUP BY service, cohort_week
)
SELECT service, cohort_week, grid.week_of_using, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS rate
FROM grid LEFT JOIN visits USING (service, cohort_week, week_of_using) GROUP BY 1, 2, 3, 4
"""

_AUDIENCE_FLOW = f"""{_VISITS},
active AS (
    SELECT DISTINCT grain, period_start, user_id, if(grain = 'day', 1, 7) AS step,
           period_start = min(period_start) OVER (PARTITION BY grain, user_id) AS is_new
    FROM ({explode_by_grain_sql("visits", "day", "week")})
),
states AS (
    SELECT grain, period_start, is_new, is_new IS NOT NULL AS is_active, coalesce(was_active, false) AS was_active
    FROM active
    FULL JOIN (SELECT grain, period_start + step AS period_start, user_id, true AS was_active FROM active)
        USING (grain, period_start, user_id)
),
calendar AS (
    SELECT grain, unnest(generate_series(min(period_start), max(period_start), to_days(step)))::DATE AS period_start
    FROM active GROUP BY grain, step
)"""

AUDIENCE_CHURN = f"""{_AUDIENCE_FLOW}
SELECT grain, period_start, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (was_active AND NOT is_active) AS churned_users,
       churned_users / nullif(churned_users + retained_users, 0) AS churn_rate
FROM calendar LEFT JOIN states USING (grain, period_start) GROUP BY grain, period_start
"""

AUDIENCE_COMPOSITION = f"""{_AUDIENCE_FLOW}
SELECT grain, period_start, count(*) FILTER (is_active) AS active_users, count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (NOT is_new AND NOT was_active) AS returned_users
FROM calendar LEFT JOIN states USING (grain, period_start) GROUP BY grain, period_start
"""

_JOURNEYS = f"""{_VISITS},
journeys AS (
    SELECT start_date, start_date = '2023-06-13' AS on_campaign_day,
           count(*) FILTER (source = 'ads' AND day = start_date) > 0 AS from_ads,
           list(DISTINCT day - start_date + 1) AS days_of_using,
           (SELECT max(day) FROM visits) - start_date + 1 AS reach
    FROM visits GROUP BY user_id, start_date
)"""

CAMPAIGN_RETENTION = f"""{_JOURNEYS},
days AS (SELECT unnest(generate_series(1, max(day) - DATE '2023-06-13' + 1))::INT AS day_of_using FROM visits)
SELECT day_of_using,
       count(*) FILTER (on_campaign_day) AS campaign_users,
       count(*) FILTER (on_campaign_day AND list_contains(days_of_using, day_of_using)) AS campaign_active,
       campaign_active / nullif(campaign_users, 0) AS campaign_rate,
       count(*) FILTER (NOT on_campaign_day) AS other_users,
       count(*) FILTER (NOT on_campaign_day AND list_contains(days_of_using, day_of_using)) AS other_active,
       other_active / nullif(other_users, 0) AS other_rate
FROM days LEFT JOIN journeys ON from_ads AND day_of_using <= reach GROUP BY day_of_using
"""

CAMPAIGN_ACTIVE_DAYS = f"""{_JOURNEYS}
SELECT *, users / sum(users) OVER (PARTITION BY cohort) AS user_share
FROM (
    SELECT CASE WHEN NOT from_ads THEN 'not_ads' WHEN on_campaign_day THEN 'campaign' ELSE 'other_ads' END AS cohort,
           len([day FOR day IN days_of_using IF day <= 14])::INT AS active_days, count(*) AS users
    FROM journeys WHERE reach >= 14 GROUP BY 1, 2
)
"""

SEGMENT_LOSSES = f"""{_VISITS},
counted AS (
    SELECT dimension, dimension_value,
           count(DISTINCT (user_id, day)) FILTER (day < '2023-06-22') AS user_days,
           count(DISTINCT user_id) FILTER (day = '2023-06-22') AS day_users
    FROM ({segments("visits", "country", "city", "os", "source", "gender", "age")})
    WHERE day BETWEEN '2023-06-15' AND '2023-06-22' GROUP BY ALL
)
SELECT dimension, dimension_value, user_days / 7 AS baseline_users, day_users,
       (user_days - 7 * day_users) / 7 AS loss, loss / nullif(baseline_users, 0) AS loss_share,
       (rank() OVER (PARTITION BY dimension ORDER BY loss DESC))::INT AS loss_rank
FROM counted
"""

MISSING_USERS = f"""
WITH {COMBINED_LOGS_CTE},
known AS (FROM both_logs WHERE user_id IS NOT NULL),
week AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY user_id) AS active_days
    FROM known WHERE day BETWEEN '2023-06-15' AND '2023-06-21'
),
drop_day AS (FROM known WHERE day = '2023-06-22')
SELECT user_id, active_days::INT AS active_days, time AS last_seen, country, city, os,
       NOT EXISTS (
           FROM drop_day
           WHERE country IS NOT DISTINCT FROM sighting.country AND city IS NOT DISTINCT FROM sighting.city
       ) AS city_silent,
       user_id IN (SELECT user_id FROM known WHERE day > '2023-06-22') AS came_back
FROM ({latest_per_user_sql("week", "country", "city", "os")}) AS sighting
WHERE user_id NOT IN (SELECT user_id FROM drop_day)
"""
