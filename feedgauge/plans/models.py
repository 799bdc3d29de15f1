"""Plans that fit models of user CTR and new-user retention."""

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange
from feedgauge.jobs.models import explain_ctr, score_new_users, train_return_model
from feedgauge.models.ctr_mixture import fit_ctr_mixture
from feedgauge.operators.experiments.units import Groups
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import (
    SCORED_STARTS,
    SEED,
    TEST_GROUPS,
    TEST_WEEK,
    TRAINING_STARTS,
)
from feedgauge.plans.experiments import user_ctr
from feedgauge.runtime import new_run_dir


def ctr_mode_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    groups: Groups = TEST_GROUPS,
) -> DataFrame:
    """Fit a two-component mixture model to each group and return each component's size and like rate.

    Well-separated rates suggest that the treatment raised CTR for some users and lowered it for others.
    """
    return fit_ctr_mixture(user_ctr(spark, data_dir, days=days, groups=groups), groups)


def ctr_profile_model(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DateRange = TEST_WEEK,
    group: int = TEST_GROUPS.treatment,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Return each treated user's observed CTR and its out-of-sample prediction from profile features.

    The saved share of variance explained indicates whether profiles account for users' response to the treatment.
    """
    feed = Dataset(spark, data_dir).feed()
    output = output or new_run_dir(spark, "profile-model")
    return explain_ctr(
        spark, feed=feed, output=output, days=days, group=group, seed=seed
    )


def new_user_return_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_days: DateRange = TRAINING_STARTS,
    scoring_days: DateRange = SCORED_STARTS,
    output: str | None = None,
) -> DataFrame:
    """Predict each new user's probability of returning within a week, using only first-day features.

    Averaging the scores of a campaign's users estimates its quality the next day instead of a week later.
    """
    feed = Dataset(spark, data_dir).feed()
    model_dir = output or new_run_dir(spark, "return-model")
    train_return_model(spark, feed=feed, models=model_dir, days=training_days)
    return score_new_users(spark, feed=feed, models=model_dir, days=scoring_days)
