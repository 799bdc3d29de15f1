import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators.ranking import quantile, rank_values, get_top_n_per_group

PROBABILITIES = (0.0, 0.1, 0.25, 0.5, 0.9, 1.0)


def test_quantiles_match_numpy(build):
    rng = np.random.default_rng(0)
    samples = {
        "wide": [
            *rng.normal(size=300) * 10.0 ** rng.integers(-300, 300, 300),
            0.0,
            -0.0,
            5e-324,
        ],
        "tied": [*[1.0] * 500, *rng.integers(-3, 9, 200).astype(float)],
        "narrow": list(1e9 + rng.random(100)),
        None: [4.0],
    }
    df = build.table(
        [(name, v) for name, values in samples.items() for v in values],
        "name string, v double",
    )
    ranked_df = rank_values(df.groupBy("name", "v").count(), ["name"], "v", "count")
    results = dict(
        ranked_df.groupBy("name")
        .agg(F.array([quantile("v", p) for p in PROBABILITIES]))
        .collect()
    )
    for name, values in samples.items():
        assert results[name] == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-12, abs=0
        )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_is_exact_below_and_above_window_group_limit_threshold(spark, count):
    df = spark.range(6000).withColumn("group", F.col("id") % 3 == 0)
    top_df = (
        get_top_n_per_group(df, ["group"], [F.desc("id")], count, "rank")
        .filter("group")
        .orderBy("rank")
    )
    assert [(row.rank, row.id) for row in top_df.collect()] == list(
        enumerate(range(5997, 0, -3), start=1)
    )[:count]
