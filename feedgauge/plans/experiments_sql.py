"""DuckDB SQL reference queries for the plans in `experiments`."""

from feedgauge.plans.common_sql import CTR, LIKES, VIEWS, segments
from feedgauge.plans.statistics_sql import mann_whitney, welch, with_user_hash

_OVERALL_CTR = "sum(likes) / nullif(sum(views), 0)"
_UNIT_COUNTS = f"{LIKES} AS likes, {VIEWS} AS views, {CTR} AS ctr"

_TEST_WEEK_CTES = f"""
WITH week AS (
    FROM feed_actions
    WHERE time::DATE BETWEEN '2023-05-31' AND '2023-06-06' AND exp_group IS NOT NULL AND user_id IS NOT NULL
),
units AS (SELECT exp_group, user_id, {_UNIT_COUNTS} FROM week GROUP BY exp_group, user_id),
metrics AS (
    SELECT *, sum(likes) OVER own / nullif(sum(views) OVER own, 0) AS group_ctr,
           (likes + 5 * group_ctr) / (views + 5) AS smoothed_ctr,
           likes - (SELECT {_OVERALL_CTR} FROM units) * views AS linearized_pooled,
           likes - (SELECT {_OVERALL_CTR} FROM units WHERE exp_group = 1) * views AS linearized_control
    FROM units WINDOW own AS (PARTITION BY exp_group)
),
buckets AS (
    SELECT exp_group, (user_hash % 50)::INT AS bucket, count(*) AS users,
           sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views, {_OVERALL_CTR} AS bucket_ctr
    FROM ({with_user_hash("units")}) WHERE exp_group IN (1, 2) GROUP BY 1, 2
),
points AS (
    SELECT user_id, gender, age, country, os, likes, views, ctr
    FROM units JOIN (SELECT DISTINCT user_id, gender, age, country, os FROM feed_actions) USING (user_id)
    WHERE exp_group = 2
)"""


def _arm_columns_sql(
    metric_expr: str, control: object = 1, treatment: object = 2
) -> str:
    return f"if(exp_group = {control}, {metric_expr}, NULL) AS a, if(exp_group = {treatment}, {metric_expr}, NULL) AS b"


UNITS = f"{_TEST_WEEK_CTES} SELECT * FROM units"

_GROUP_TOTALS = f"""exp_group, count(*) AS users, count(ctr) AS viewers,
       sum(likes)::BIGINT AS likes, sum(views)::BIGINT AS views,
       {_OVERALL_CTR} AS global_ctr, avg(ctr) AS mean_ctr"""

GROUP_SUMMARY = f"{_TEST_WEEK_CTES} SELECT {_GROUP_TOTALS}, median(ctr) AS median_ctr FROM units GROUP BY 1"

GROUP_MOMENTS = f"{_TEST_WEEK_CTES} SELECT {_GROUP_TOTALS}, var_samp(ctr) AS var_ctr FROM units GROUP BY 1"

GROUP_BALANCE = f"""{_TEST_WEEK_CTES},
members AS (
    SELECT exp_group, user_id, count(*) OVER (PARTITION BY user_id) > 1 AS is_shared
    FROM units WHERE exp_group BETWEEN 0 AND 4
),
sizes AS (
    SELECT exp_group, count(user_id) AS users, count(*) FILTER (is_shared) AS shared_users,
           nullif(avg(users) OVER (), 0) AS expected
    FROM (SELECT unnest([0, 1, 2, 3, 4]) AS exp_group) LEFT JOIN members USING (exp_group) GROUP BY 1
)
SELECT exp_group, users, shared_users, users / (5 * expected) AS user_share,
       sum((users - expected) ^ 2 / expected) OVER () AS chi_square,
       exp(-chi_square / 2) * (1 + chi_square / 2) AS p_value
FROM sizes
"""

WELCH_ON_CTR = f"{_TEST_WEEK_CTES}, samples AS (SELECT {_arm_columns_sql('ctr')} FROM units) {welch('samples')}"

MANN_WHITNEY_ON_CTR = f"{_TEST_WEEK_CTES}, samples AS (SELECT {_arm_columns_sql('ctr')} FROM units) {mann_whitney('samples')}"

SMOOTHED_CTR = f"""{_TEST_WEEK_CTES}
SELECT exp_group, user_id, likes, views, group_ctr, smoothed_ctr FROM metrics WHERE exp_group IN (1, 2)
"""

WELCH_ON_SMOOTHED_CTR = f"""{_TEST_WEEK_CTES},
own AS (SELECT {_arm_columns_sql("smoothed_ctr")} FROM metrics),
pooled AS (
    SELECT (likes + 5 * (SELECT max(group_ctr) FROM metrics WHERE exp_group = 1)) / (views + 5) AS a,
           (likes + 5 * (SELECT max(group_ctr) FROM metrics WHERE exp_group = 2)) / (views + 5) AS b
    FROM units WHERE exp_group IN (1, 2)
)
SELECT 'own' AS population, * FROM ({welch("own")}) UNION ALL SELECT 'pooled', * FROM ({welch("pooled")})
"""

BUCKETS = f"{_TEST_WEEK_CTES} SELECT * FROM buckets"

TESTS_ON_BUCKETS = f"""{_TEST_WEEK_CTES},
samples AS (SELECT {_arm_columns_sql("bucket_ctr")} FROM buckets)
SELECT 'welch' AS method, n_a, n_b, t_stat AS statistic, p_value, rejected FROM ({welch("samples")})
UNION ALL
SELECT 'mann_whitney', n_a, n_b, if(p_value IS NULL, NULL, u_a), p_value, rejected
FROM ({mann_whitney("samples")})
"""

LINEARIZED_LIKES = f"""{_TEST_WEEK_CTES}
SELECT exp_group, user_id, likes, views, linearized_pooled, linearized_control FROM metrics
"""

WELCH_ON_LINEARIZED_LIKES = f"""{_TEST_WEEK_CTES},
samples AS (
    SELECT group_a, group_b, {_arm_columns_sql("linearized_pooled", "group_a", "group_b")}
    FROM (VALUES (1, 2), (0, 3)) AS pairs (group_a, group_b)
    LEFT JOIN metrics ON exp_group IN (group_a, group_b)
)
{welch("samples", "group_a", "group_b")}
"""

WELCH_PER_EXPERIMENT = f"""
WITH sides AS (
    SELECT *, unnest(['a', 'b']) AS side, unnest([control_group, test_group]) AS side_group FROM experiments
),
units AS (
    SELECT experiment_id, side, user_id, {_UNIT_COUNTS}
    FROM sides JOIN feed_actions ON exp_group = side_group
    WHERE user_id IS NOT NULL AND time::DATE >= start_date AND (end_date IS NULL OR time::DATE <= end_date)
    GROUP BY experiment_id, side, user_id
),
baselines AS (SELECT experiment_id, {_OVERALL_CTR} AS baseline FROM units WHERE side = 'a' GROUP BY 1),
samples AS (
    SELECT experiment_id, metric, if(side = 'a', value, NULL) AS a, if(side = 'b', value, NULL) AS b
    FROM (
        SELECT experiment_id, side, unnest(['ctr', 'linearized_likes']) AS metric,
               unnest([ctr, likes - baseline * views]) AS value
        FROM experiments LEFT JOIN units USING (experiment_id) LEFT JOIN baselines USING (experiment_id)
    )
)
{welch("samples", "experiment_id", "metric")}
"""

WELCH_PER_SEGMENT = f"""{_TEST_WEEK_CTES},
segment_units AS (
    SELECT dimension, dimension_value, exp_group, user_id, {_UNIT_COUNTS}
    FROM ({segments("week", "gender", "age", "os", "country", "source")})
    WHERE exp_group IN (1, 2) GROUP BY 1, 2, 3, 4
),
samples AS (SELECT dimension, dimension_value, {_arm_columns_sql("ctr")} FROM segment_units)
{welch("samples", "dimension", "dimension_value")}
"""

WELCH_AFTER_EACH_DAY = f"""{_TEST_WEEK_CTES},
days AS (SELECT DATE '2023-05-31' + unnest(range(7))::INT AS day),
so_far AS (
    SELECT day, exp_group, user_id, {_UNIT_COUNTS} FROM days JOIN week ON time::DATE <= day GROUP BY 1, 2, 3
),
baselines AS (SELECT day, {_OVERALL_CTR} AS baseline FROM so_far GROUP BY day),
samples AS (
    SELECT day, {_arm_columns_sql("likes - baseline * views")}
    FROM days LEFT JOIN so_far USING (day) LEFT JOIN baselines USING (day)
)
{welch("samples", "day")}
"""

METRIC_HISTOGRAMS = f"""{_TEST_WEEK_CTES},
samples AS (
    FROM (
        SELECT exp_group, unnest(['ctr', 'smoothed_ctr', 'linearized_likes']) AS metric,
               unnest([ctr, smoothed_ctr, linearized_pooled]) AS value
        FROM metrics
        UNION ALL
        SELECT exp_group, 'bucket_ctr', bucket_ctr FROM buckets
    )
    WHERE exp_group IN (1, 2) AND value IS NOT NULL
),
bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin
    FROM (SELECT metric, min(value) AS lo, max(value) AS hi, unnest([1, 2]) AS exp_group FROM samples GROUP BY 1)
)
SELECT metric, exp_group, bin,
       lo + (bin - 1) * (hi - lo) / 20 AS bin_low, lo + bin * (hi - lo) / 20 AS bin_high,
       count(value) FILTER (bin = if(hi = lo, 1, least(1 + floor(20 * (value - lo) / (hi - lo)), 20))) AS frequency
FROM bins LEFT JOIN samples USING (metric, exp_group) GROUP BY metric, exp_group, bin, lo, hi
"""

PROFILE_POINTS = f"{_TEST_WEEK_CTES} SELECT * FROM points"

BOX_PLOTS = f"""{_TEST_WEEK_CTES},
boxed AS (
    SELECT dimension, dimension_value, ctr,
           quantile_cont(ctr, 0.25) OVER segment AS q25, quantile_cont(ctr, 0.5) OVER segment AS median,
           quantile_cont(ctr, 0.75) OVER segment AS q75,
           ctr BETWEEN q25 - 1.5 * (q75 - q25) - 1e-12 AND q75 + 1.5 * (q75 - q25) + 1e-12 AS is_inside
    FROM ({segments("points", "country", "os", "gender")}) WHERE views > 0
    WINDOW segment AS (PARTITION BY dimension, dimension_value)
)
SELECT dimension, dimension_value, count(*) AS points, q25, median, q75,
       min(ctr) FILTER (is_inside) AS whisker_low, max(ctr) FILTER (is_inside) AS whisker_high,
       count(*) FILTER (NOT is_inside) AS outliers
FROM boxed GROUP BY ALL
"""

CTR_BY_AGE_AND_GENDER = f"""{_TEST_WEEK_CTES}
SELECT age, gender, count(*) AS points, count(DISTINCT user_id) AS users,
       avg(ctr) AS mean_ctr, min(ctr) AS min_ctr, max(ctr) AS max_ctr
FROM points WHERE views > 0 GROUP BY ALL
"""
