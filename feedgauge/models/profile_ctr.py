"""Measure how well user profiles explain CTR, using cross-validated ridge regression."""

from functools import partial, reduce

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.hashing import seeded_hash
from feedgauge.functions.measures import likes, overall_ctr, views
from feedgauge.operators.profiles import latest
from feedgauge.runtime import checkpoint, run_concurrently

NUM_FOLDS = 5

_CATEGORICAL_COLUMNS = ("gender", "os", "country")
_INPUT_COLUMNS = ("age", *_CATEGORICAL_COLUMNS)
# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
_NUM_HASH_FEATURES = 256
# Regularization strength: the effect of a category with this many users is shrunk by half.
_PRIOR_USERS = 50
# Age is encoded as a centered linear term, plus buckets that capture nonlinear effects. A missing or invalid
# age is imputed with the central age and gets its own bucket.
_CENTRAL_AGE = 30
_YEARS_PER_BAND = 5
_VALID_AGE_RANGE = (1, 120)


def build_viewer_profiles(
    events: DataFrame, seed: int, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each viewer's CTR, latest profile and a 1-based ``fold`` assigned by hashing the user ID with `seed`."""
    return (
        events.groupBy("user_id", *_INPUT_COLUMNS)
        .agg(likes(), views(), F.max("time").alias("time"))
        .groupBy("user_id")
        .agg(overall_ctr().alias("ctr"), latest("time", _INPUT_COLUMNS))
        .filter(F.col("ctr").isNotNull())
        .select("user_id", "ctr", "latest.*")
        .withColumn(
            "fold",
            (F.pmod(seeded_hash(seed, "user_id"), F.lit(num_folds)) + 1).cast("int"),
        )
    )


def predict_out_of_fold(viewers: DataFrame) -> DataFrame:
    """Predict CTR for each row of `build_viewer_profiles`, using a model trained only on the other folds.

    The prediction is null if there are no other folds.
    """
    viewers = checkpoint(viewers)
    fold_sizes = dict(viewers.groupBy("fold").count().collect())
    columns = ("user_id", "ctr", "fold", "predicted_ctr")
    if len(fold_sizes) < 2:
        return viewers.withColumn("predicted_ctr", F.lit(None).cast("double")).select(
            *columns
        )
    # Fitting each distinct profile's mean CTR, weighted by user count, is equivalent to fitting individual users.
    profiles = viewers.groupBy("fold", *_INPUT_COLUMNS).agg(
        F.avg("ctr").alias("ctr"), F.count("*").alias("users")
    )
    training_df = checkpoint(_with_features(profiles))
    scoring_df = _with_features(viewers)

    def predict_fold(fold: int) -> DataFrame:
        regression = LinearRegression(
            labelCol="ctr",
            weightCol="users",
            predictionCol="predicted_ctr",
            regParam=_PRIOR_USERS / (sum(fold_sizes.values()) - fold_sizes[fold]),
            standardization=False,
            solver="normal",
        )
        model = regression.fit(training_df.filter(F.col("fold") != fold))
        return model.transform(scoring_df.filter(F.col("fold") == fold)).select(
            *columns
        )

    predictions = run_concurrently(
        viewers.sparkSession,
        *[partial(predict_fold, fold) for fold in sorted(fold_sizes)]
    )
    return reduce(DataFrame.union, predictions)


def explained_variance(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE and the fraction of CTR variance explained (R-squared) for `predict_out_of_fold` output.

    An R-squared near or below zero means that the profile does not explain CTR.
    """
    mse = F.avg((F.col("ctr") - F.col("predicted_ctr")) ** 2)
    return predictions.filter(F.col("predicted_ctr").isNotNull()).agg(
        F.count("*").alias("users"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, F.var_pop("ctr"))).alias("variance_explained"),
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    centered_age = F.when(
        F.col("age").between(*_VALID_AGE_RANGE), F.col("age") - _CENTRAL_AGE
    )
    age_band = F.coalesce(
        F.floor(centered_age / _YEARS_PER_BAND).cast("string"), F.lit("unknown")
    )
    inputs = profiles.withColumns(
        {"years": F.coalesce(centered_age, F.lit(0)), "age_band": age_band}
    )
    categorical_cols = [*_CATEGORICAL_COLUMNS, "age_band"]
    hasher = FeatureHasher(
        inputCols=categorical_cols,
        categoricalCols=categorical_cols,
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="categories",
    )
    return VectorAssembler(
        inputCols=["years", "categories"], outputCol="features"
    ).transform(hasher.transform(inputs))
