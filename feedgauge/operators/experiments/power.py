"""Monte Carlo power analysis of the A/B tests, simulated on users who were not in an experiment."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.measures import likes, views
from feedgauge.functions.probability import (
    normal_upper_tail,
    student_t_two_sided_p_value,
)
from feedgauge.operators.experiments.significance import ALPHA
from feedgauge.operators.experiments.units import PRIOR_VIEWS
from feedgauge.operators.joins import broadcast_limit
from feedgauge.operators.ranking import with_running_totals
from feedgauge.operators.selection import filter_known_users
from feedgauge.runtime import checkpoint

SAMPLE_SIZES = (500, 2000)
LIFTS_PCT = (0, 2, 5)
TRIALS = 2000

_NUMBERING_BLOCKS = 2048
_BYTES_PER_VIEWER = 64


def estimate_power(
    events: DataFrame,
    seed: int,
    sample_sizes: Sequence[int] = SAMPLE_SIZES,
    lifts_pct: Sequence[int] = LIFTS_PCT,
    trials: int = TRIALS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Estimate the ``power`` of four tests at each sample size and lift as their rejection rate over `trials`.

    Each trial samples both arms with replacement from the viewers in `events`, then doubles each like in arm b with
    probability equal to the lift. An undefined test counts as not rejected. Viewers are indexed once and trials sample
    indices, so trial cost does not grow with the log size, and samples depend only on the seed and the trial.
    """
    if (
        not sample_sizes
        or min(sample_sizes) < 2
        or not all(0 <= lift <= 100 for lift in lifts_pct)
    ):
        raise ValueError(
            "Expected sample sizes of two or more, and lifts between 0 and 100 percent."
        )
    sizes = sorted(set(sample_sizes))
    lifts = sorted(set(lifts_pct))
    viewers = (
        filter_known_users(events)
        .groupBy("user_id")
        .agg(likes(), views())
        .filter(F.col("views") > 0)
    )
    block = F.pmod(F.xxhash64("user_id"), F.lit(_NUMBERING_BLOCKS))
    indexed = checkpoint(
        with_running_totals(viewers, [], block, "user_id", F.lit(1)).select(
            "before", "likes", "views"
        )
    )
    num_viewers = indexed.count()
    spark = events.sparkSession
    samples = (
        spark.range(trials if num_viewers else 0)
        .toDF("trial")
        .repartition(spark.sparkContext.defaultParallelism, "trial")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(2 * sizes[-1]))))
        .withColumn(
            "before",
            F.pmod(seeded_hash(seed, "trial", "draw"), F.lit(max(num_viewers, 1))),
        )
        .join(
            indexed.hint(
                "broadcast"
                if num_viewers * _BYTES_PER_VIEWER <= broadcast_limit(events)
                else "merge"
            ),
            "before",
        )
    )

    def compute_welch_t(
        a: np.ndarray, b: np.ndarray
    ) -> tuple[float | None, float | None]:
        se_squared = np.array(
            [sample.var(ddof=1) if np.ptp(sample) else 0 for sample in (a, b)]
        ) / len(a)
        if not se_squared.any():
            return None, None
        return (a.mean() - b.mean()) / se_squared.sum() ** 0.5, (
            len(a) - 1
        ) * se_squared.sum() ** 2 / (se_squared**2).sum()

    def compute_mann_whitney_z(
        a: np.ndarray, b: np.ndarray
    ) -> tuple[float | None, None]:
        size, (_, inverse, tie_counts) = len(a), np.unique(
            [a, b], return_inverse=True, return_counts=True
        )
        u_a = (np.cumsum(tie_counts) - (tie_counts - 1) / 2)[
            inverse.ravel()[:size]
        ].sum() - size * (size + 1) / 2
        variance = (
            size**2
            / 12
            * (
                2 * size
                + 1
                - (tie_counts**3.0 - tie_counts).sum() / (2 * size * (2 * size - 1))
            )
        )
        return (
            (abs(u_a - size**2 / 2) - 0.5) / variance**0.5
            if len(tie_counts) > 1
            else None
        ), None

    def simulate_trial(trial: pa.Table) -> pa.Table:
        trial, results = trial.sort_by("draw"), []
        all_likes, all_views = (
            trial[name].to_numpy().reshape(2, -1) for name in ("likes", "views")
        )
        for size, lift in product(sizes, lifts):
            like_counts = all_likes[:, :size].copy()
            view_counts = all_views[:, :size]
            rng = np.random.default_rng(
                [seed % 2**64, trial["trial"][0].as_py(), size, lift]
            )
            like_counts[1] += rng.binomial(like_counts[1], lift / 100)
            arm_ctr = like_counts.sum(axis=1, keepdims=True) / view_counts.sum(
                axis=1, keepdims=True
            )
            test_stats = {
                "welch": compute_welch_t(*like_counts / view_counts),
                "mann_whitney": compute_mann_whitney_z(*like_counts / view_counts),
                "smoothed_welch": compute_welch_t(
                    *(like_counts + PRIOR_VIEWS * arm_ctr) / (view_counts + PRIOR_VIEWS)
                ),
                "linearized_welch": compute_welch_t(
                    *like_counts - like_counts.sum() / view_counts.sum() * view_counts
                ),
            }
            results += [
                (method, size, lift, *stats) for method, stats in test_stats.items()
            ]
        return pa.Table.from_pylist(
            [dict(zip(result_schema.names, row)) for row in results], result_schema
        )

    key_fields = {
        "method": pa.string(),
        "sample_size": pa.int32(),
        "lift_pct": pa.int32(),
    }
    result_schema = pa.schema(
        {**key_fields, "statistic": pa.float64(), "df": pa.float64()}
    )
    statistic, dof = F.col("statistic"), F.col("df")
    p_value = F.when(dof.isNull(), 2 * normal_upper_tail(statistic)).otherwise(
        student_t_two_sided_p_value(statistic, dof)
    )
    return (
        samples.groupBy("trial")
        .applyInArrow(
            simulate_trial,
            "method string, sample_size int, lift_pct int, statistic double, df double",
        )
        .withColumn("p_value", p_value)
        .groupBy(*key_fields)
        .agg(
            F.lit(trials).alias("trials"),
            (F.count_if(F.col("p_value") <= alpha) / trials).alias("power"),
        )
    )
