"""Bootstrap resampling, random sampling and A/A tests.

Every random number generator is seeded from the caller's seed and the data it applies to, never from a
partition or task. Results are therefore deterministic for a given seed, regardless of input order,
partitioning or task retries. Functions that run on executors are closures that depend only on NumPy and
Arrow, so this package does not need to be installed on the executors.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.measures import sums
from feedgauge.operators.experiments.significance import (
    ALPHA,
    moments,
    with_welch_result,
)
from feedgauge.operators.experiments.units import Groups, baseline_ctr, tally
from feedgauge.operators.joins import broadcast_limit
from feedgauge.operators.ranking import with_running_totals, get_top_n_per_group
from feedgauge.operators.reshape import explode_variants

REPLICATES = 2000
AA_TESTS = 10_000
SAMPLE_SIZE = 500

_NUMBERING_BLOCKS = 2048
_BYTES_PER_NUMBERED_UNIT = 64
_POSITIONS_PER_BATCH = 1_000_000


def run_poisson_bootstrap(
    units: DataFrame, seed: int, replicates: int = REPLICATES
) -> DataFrame:
    """Compute each group's totals and overall CTR per bootstrap replicate, using a Poisson(1) weight per unit.

    The sum of n such weights is Poisson(n), so units with the same likes and views share a single
    draw. The cost scales with the number of rows in `tally` rather than the number of users.
    """
    total_columns = ["weighted_users", "weighted_likes", "weighted_views"]

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals_by_group = defaultdict(
                lambda: np.zeros((len(total_columns), replicates), np.int64)
            )
            for row in batch.to_pylist():
                weights = np.random.default_rng(row["stream"] % 2**64).poisson(
                    row["users"], replicates
                )
                totals_by_group[row["exp_group"]] += np.outer(
                    [1, row["likes"], row["views"]], weights
                )
            for group, totals in totals_by_group.items():
                keys = [
                    np.full(replicates, group, np.int32),
                    np.arange(1, replicates + 1, dtype=np.int32),
                ]
                yield pa.record_batch(
                    [*keys, *totals], names=["exp_group", "rep", *total_columns]
                )

    return (
        tally(units)
        .withColumn("stream", seeded_hash(seed, "exp_group", "likes", "views"))
        # Spark could coalesce the small frequency table into one partition, but each row is expensive to process.
        .repartition(units.sparkSession.sparkContext.defaultParallelism, "stream")
        .mapInArrow(
            resample_batches,
            "exp_group int, rep int, "
            + ", ".join(f"{name} long" for name in total_columns),
        )
        .groupBy("exp_group", "rep")
        .agg(*sums(*total_columns))
        .withColumn("ctr", F.try_divide("weighted_likes", "weighted_views"))
    )


def compute_replicate_differences(replicates: DataFrame, groups: Groups) -> DataFrame:
    """Return both groups' CTRs and their ``difference`` (b minus a) for each `run_poisson_bootstrap` replicate."""
    ctr_a, ctr_b = groups.sides("ctr")
    return (
        replicates.groupBy("rep")
        .agg(F.max(ctr_a).alias("ctr_a"), F.max(ctr_b).alias("ctr_b"))
        .withColumn("difference", F.col("ctr_b") - F.col("ctr_a"))
    )


def summarize_ctr_difference(
    units: DataFrame, differences: DataFrame, groups: Groups, alpha: float = ALPHA
) -> DataFrame:
    """Return the observed difference in overall CTR with its bootstrap percentile confidence interval.

    `differences` is the output of `compute_replicate_differences`.
    """
    sorted_diffs = F.array_sort(F.collect_list("difference"))
    # Sum in sorted order so that the floating-point mean is bitwise reproducible across runs.
    mean = F.try_divide(
        F.aggregate(sorted_diffs, F.lit(0.0), lambda acc, x: acc + x),
        F.count("difference"),
    )
    interval = differences.agg(
        mean.alias("mean_diff"),
        F.percentile("difference", alpha / 2).alias("ci_low"),
        F.percentile("difference", 1 - alpha / 2).alias("ci_high"),
    )
    ctr_a, ctr_b = (baseline_ctr(units, group) for group in groups)
    return interval.select(
        ctr_a.alias("ctr_a"),
        ctr_b.alias("ctr_b"),
        (ctr_b - ctr_a).alias("observed_diff"),
        *interval.columns,
        F.lit(0).between(F.col("ci_low"), F.col("ci_high")).alias("covers_zero"),
    )


def sample_units(units: DataFrame, seed: int, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample exactly `size` viewers per group without replacement, or all viewers if the group has fewer."""
    viewers = units.filter(F.col("views") > 0).withColumn(
        "lot", seeded_hash(seed, "exp_group", "user_id")
    )
    return get_top_n_per_group(
        viewers, ["exp_group"], [F.col("lot"), F.col("user_id")], size, "draw"
    ).select(units.columns)


class Population(NamedTuple):
    """Viewer counts of the two groups and the per-group sample size for A/A tests."""

    n_a: int
    n_b: int
    sample_size: int


def count_aa_population(
    units: DataFrame, groups: Groups, sample_size: int = SAMPLE_SIZE
) -> Population:
    """Count the viewers in each group and choose the A/A sample size.

    If either group has fewer than `sample_size` viewers, use half the size of the smaller group.
    """
    n_a, n_b = units.agg(*map(F.count, groups.sides("ctr"))).first()
    min_group_size = min(n_a, n_b)
    return Population(
        n_a, n_b, sample_size if min_group_size >= sample_size else min_group_size // 2
    )


def run_aa_tests(
    units: DataFrame,
    groups: Groups,
    population: Population,
    seed: int,
    tests: int = AA_TESTS,
) -> DataFrame:
    """Run Welch's t-test on `tests` independent pairs of samples, each drawn without replacement.

    Viewers are indexed once and each test samples indices, so test cost does not grow with group size.
    No tests are run if the sample size is less than two. `units` is read several times and should be
    materialized or cached.
    """
    indexed = _index_viewers(units, groups, population)
    can_broadcast = (
        population.n_a + population.n_b
    ) * _BYTES_PER_NUMBERED_UNIT <= broadcast_limit(units)
    positions = _sample_positions(
        units.sparkSession, population, seed, tests if population.sample_size > 1 else 0
    )
    in_a = F.col("position") < population.n_a
    sample_stats = (
        positions.join(
            indexed.hint("broadcast" if can_broadcast else "merge"), "position"
        )
        .groupBy("rep")
        .agg(*moments(F.when(in_a, F.col("ctr")), F.when(~in_a, F.col("ctr"))))
    )
    sample_size = F.lit(population.sample_size).alias("sample_size")
    return with_welch_result(sample_stats).select(
        "rep", sample_size, "mean_a", "var_a", "mean_b", "var_b", "p_value"
    )


def compute_false_positive_rate(
    p_values: DataFrame,
    population: Population,
    tests: int = AA_TESTS,
    alpha: float = ALPHA,
) -> DataFrame:
    """Compute the rejection count and rate of `run_aa_tests`. For a valid split, the rate is close to `alpha`."""
    num_rejected = F.count_if(F.col("p_value") <= alpha)
    return p_values.agg(
        F.lit(population.n_a).cast("long").alias("n_a"),
        F.lit(population.n_b).cast("long").alias("n_b"),
        F.lit(population.sample_size).alias("sample_size"),
        F.lit(tests).alias("tests"),
        num_rejected.alias("rejected"),
        F.try_divide(num_rejected * 100, F.lit(tests)).alias("rejected_pct"),
    )


def _index_viewers(
    units: DataFrame, groups: Groups, population: Population
) -> DataFrame:
    """Index each viewer's ``ctr`` by ``position``: arm a takes the first ``n_a`` positions, arm b the next ``n_b``."""
    ctr_a, ctr_b = groups.sides("ctr")
    viewers = units.select(
        "user_id",
        explode_variants([{"in_a": True, "ctr": ctr_a}, {"in_a": False, "ctr": ctr_b}]),
    ).filter(F.col("ctr").isNotNull())
    block = F.pmod(F.xxhash64("user_id"), F.lit(_NUMBERING_BLOCKS))
    position = F.col("before") + F.when(F.col("in_a"), 0).otherwise(population.n_a)
    return with_running_totals(viewers, ["in_a"], block, "user_id", F.lit(1)).select(
        position.alias("position"), "ctr"
    )


def _sample_positions(
    spark: SparkSession, population: Population, seed: int, tests: int
) -> DataFrame:
    """Return the ``position`` of every viewer sampled in each ``rep``."""
    n_a, n_b, size = population
    reps_per_batch = max(_POSITIONS_PER_BATCH // max(2 * size, 1), 1)

    def sample_both_arms(rep: int) -> np.ndarray:
        rng = np.random.default_rng([seed % 2**64, rep])
        a, b = (
            rng.choice(group_size, size, replace=False, shuffle=False)
            for group_size in (n_a, n_b)
        )
        return np.concatenate([a, b + n_a])

    def generate_position_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), reps_per_batch):
                reps = batch["rep"].to_numpy()[start : start + reps_per_batch]
                positions = np.concatenate(
                    [sample_both_arms(rep) for rep in reps.tolist()]
                )
                yield pa.record_batch(
                    [np.repeat(reps, 2 * size), positions], names=["rep", "position"]
                )

    reps = spark.range(1, tests + 1).select(F.col("id").cast("int").alias("rep"))
    return reps.mapInArrow(generate_position_batches, "rep int, position long")
