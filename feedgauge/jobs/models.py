"""Train, save and apply the CTR and user return models."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.dates import DateRange
from feedgauge.models import profile_ctr, user_return
from feedgauge.operators.experiments.units import filter_experiment_events
from feedgauge.runtime import checkpoint
from feedgauge.sinks.tables import store
from feedgauge.sources.logs import Source, read_feed

_RETURN_MODEL = "return_model"


def explain_ctr(
    spark: SparkSession,
    *,
    feed: Source,
    output: str,
    days: DateRange,
    group: int,
    seed: int,
) -> DataFrame:
    """Predict per-user CTR from profile features for one experiment group, using cross-validation.

    Writes two tables to the `output` directory: the out-of-fold ``predictions``, and ``fit``, the fraction
    of CTR variance they explain.
    """
    viewers = profile_ctr.build_viewer_profiles(
        filter_experiment_events(read_feed(spark, feed), days, [group]), seed
    )
    predictions = store(profile_ctr.predict_out_of_fold(viewers), output, "predictions")
    store(profile_ctr.explained_variance(predictions), output, "fit")
    return predictions


def train_return_model(
    spark: SparkSession, *, feed: Source, models: str, days: DateRange
) -> DataFrame:
    """Train a model on users first seen during `days` to predict whether a user returns within a week.

    Saves the model to the `models` directory and returns its predicted probabilities for those users. The log must
    extend a week beyond `days`.
    """
    features = checkpoint(
        user_return.build_first_day_features(read_feed(spark, feed), days)
    )
    model = user_return.fit_return_model(features)
    model.write().overwrite().save(f"{models}/{_RETURN_MODEL}")
    return user_return.predict_return_probabilities(model, features)


def score_new_users(
    spark: SparkSession, *, feed: Source, models: str, days: DateRange
) -> DataFrame:
    """Use the saved model to predict the return probability of each user first seen during `days`."""
    model = LogisticRegressionModel.load(f"{models}/{_RETURN_MODEL}")
    return user_return.predict_return_probabilities(
        model, user_return.build_first_day_features(read_feed(spark, feed), days)
    )
