"""SQL fragments shared by the plans' DuckDB reference queries.

The queries expect each table to be registered as a view of the same name, and the session time zone to be UTC.
"""

VIEWS = "count(*) FILTER (action = 'view')"
LIKES = "count(*) FILTER (action = 'like')"
CTR = "likes / nullif(views, 0)"

COMBINED_LOGS_CTE = """both_logs AS (
    SELECT *, time::DATE AS day, time_bucket(INTERVAL 15 MINUTE, time) AS t15
    FROM (
        SELECT 'feed' AS service, * FROM feed_actions
        UNION ALL BY NAME
        SELECT 'messenger' AS service, * FROM message_actions
    )
)"""

# Matches events that arrive in time to be counted in the live series.
ON_TIME_FILTER = "time <= ingested_at AND ingested_at < t15 + INTERVAL 30 MINUTE"


def segments(table: str, *dimensions: str) -> str:
    """Build SQL that emits each row of `table` once per dimension, adding ``dimension`` and ``dimension_value``."""
    return " UNION ALL ".join(
        f"SELECT *, '{name}' AS dimension, {name}::VARCHAR AS dimension_value FROM {table}"
        for name in dimensions
    )


def explode_by_grain_sql(table: str, *grains: str, start_type: str = "DATE") -> str:
    """Build SQL that emits each row of `table` once per time grain, adding ``grain`` and ``period_start``."""
    period_starts = {
        grain: "NULL" if grain == "total" else f"date_trunc('{grain}', time)"
        for grain in grains
    }
    return " UNION ALL ".join(
        f"SELECT *, '{grain}' AS grain, {start}::{start_type} AS period_start FROM {table}"
        for grain, start in period_starts.items()
    )


def latest_per_user_sql(table: str, *attributes: str) -> str:
    """Build SQL that selects the latest row per non-null ``user_id``, breaking ties by `attributes` descending."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in ("time", *attributes))
    return f"""
    SELECT * FROM {table} WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY {order_by}) = 1"""
