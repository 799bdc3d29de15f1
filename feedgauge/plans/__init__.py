"""Predefined analyses: functions that take a SparkSession and a directory of Parquet tables.

A plan combines readers, operators and jobs. Its dates and groups are keyword arguments whose default
values come from `defaults`. Plans that write tables take an `output` directory, which defaults to
a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module with equivalent reference queries in plain DuckDB SQL, which
are not optimized for scale. The tests validate the plans against those queries.
"""

# Modules that define plans.
AREAS = (
    "loading",
    "slices",
    "kpis",
    "anomalies",
    "experiments",
    "models",
    "retention",
    "dashboards",
    "streams",
)
