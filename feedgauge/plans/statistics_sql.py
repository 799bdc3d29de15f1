"""Statistical tests and hashing in DuckDB SQL, which has neither tail probabilities nor XXH64."""

# The five primes of the XXH64 specification.
_XXH64_PRIMES = (
    11400714785074694791,
    14029467366897019727,
    1609587929392839161,
    9650029242287828579,
    2870177450012600261,
)

_SIMPSON_STEPS = 4000


def _integral_sql(integrand: str, upper: str) -> str:
    """Build SQL that integrates an expression in ``{x}`` from 0 to `upper` using Simpson's rule."""
    weight = (
        f"CASE WHEN i IN (0, {_SIMPSON_STEPS}) THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    )
    term = integrand.format(x=f"(i * {upper} / {_SIMPSON_STEPS})")
    return f"list_sum([{weight} * {term} FOR i IN range({_SIMPSON_STEPS + 1})]) * {upper} / {3 * _SIMPSON_STEPS}"


def welch(samples: str, *keys: str) -> str:
    """Build SQL for Welch's t-test on columns ``a`` and ``b`` of `samples`, grouped by `keys`."""
    key_columns = "".join(f"{key}, " for key in keys)
    return f"""
    SELECT {key_columns} n_a, n_b, mean_a, mean_b, t_stat, df,
           1 - 2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())
               * {_integral_sql("pow(cos({x}), df - 1)", "angle")} AS p_value,
           p_value <= 0.05 AS rejected
    FROM (
        SELECT *, (mean_a - mean_b) / nullif(sqrt(error_a + error_b), 0) AS t_stat,
               (error_a + error_b) ^ 2 / nullif(error_a ^ 2 / (n_a - 1) + error_b ^ 2 / (n_b - 1), 0) AS df,
               atan(abs(t_stat) / sqrt(df)) AS angle
        FROM (
            SELECT {key_columns} count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
                   var_samp(a) * (min(a) < max(a))::INT / count(a) AS error_a,
                   var_samp(b) * (min(b) < max(b))::INT / count(b) AS error_b
            FROM {samples} GROUP BY ALL
        )
    )"""


def mann_whitney(samples: str) -> str:
    """Build SQL for the Mann-Whitney U test on columns ``a`` and ``b`` of `samples`."""
    return f"""
    SELECT n_a, n_b, u_a, n_a * n_b - u_a AS u_b,
           1 - sqrt(2 / pi()) * {_integral_sql("exp(-({x} ^ 2) / 2)", "z")} AS p_value, p_value <= 0.05 AS rejected
    FROM (
        SELECT count(*) FILTER (in_a) AS n_a, count(*) - n_a AS n_b,
               coalesce(sum(midrank) FILTER (in_a), 0) - n_a * (n_a + 1) / 2 AS u_a,
               greatest(abs(u_a - n_a * n_b / 2) - 0.5, 0)
                   / nullif(sqrt(n_a * n_b * var_samp(midrank) / count(*)), 0) AS z
        FROM (
            SELECT in_a, rank() OVER (ORDER BY value) + (count(*) OVER (PARTITION BY value) - 1) / 2 AS midrank
            FROM (SELECT unnest([true, false]) AS in_a, unnest([a, b]) AS value FROM {samples})
            WHERE value IS NOT NULL
        )
    )"""


def with_user_hash(table: str) -> str:
    """Build SQL that adds ``user_hash`` to `table`: the unsigned XXH64 (seed 0) of the 8-byte ``user_id``."""
    p1, p2, p3, p4, p5, modulus = (
        f"{number}::UHUGEINT" for number in (*_XXH64_PRIMES, 2**64)
    )
    steps = (
        f"user_hash * {p2}",
        f"((user_hash << 31) | (user_hash >> 33)) % {modulus} * {p1}",
        f"xor(user_hash, {p5} + 8)",
        f"((user_hash << 27) | (user_hash >> 37)) % {modulus} * {p1} + {p4}",
        f"xor(user_hash, user_hash >> 33) * {p2}",
        f"xor(user_hash, user_hash >> 29) * {p3}",
        "xor(user_hash, user_hash >> 32)",
    )
    query = f"SELECT *, (user_id::HUGEINT + {2**64})::UHUGEINT % {modulus} AS user_hash FROM {table}"
    for step in steps:
        query = f"SELECT * REPLACE (({step}) % {modulus} AS user_hash) FROM ({query})"
    return query
