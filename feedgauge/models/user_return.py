"""Predict user retention from first-day activity, to assess traffic quality a week early."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.functions.dates import DAY, DateRange, utc_day
from feedgauge.functions.measures import events, likes, sums
from feedgauge.operators.profiles import latest
from feedgauge.operators.reshape import add_placeholder_rows
from feedgauge.operators.selection import (
    in_date_range,
    filter_known_users,
    filter_by_date_range,
)

RETURN_DAYS = 7

_CATEGORICAL_COLUMNS = ("source", "gender", "os", "country")
_COUNT_COLUMNS = ("events", "likes")
# Feature hashing bounds the model size regardless of cardinality and handles unseen categories.
_NUM_HASH_FEATURES = 256
# The precision of a normal prior on each coefficient; it matters only for small cohorts.
_PRIOR_PRECISION = 4.0


def build_first_day_features(
    feed: DataFrame, cohort_range: DateRange, return_days: int = RETURN_DAYS
) -> DataFrame:
    """Return one row of first-day activity and profile attributes per user first seen within `cohort_range`.

    The ``returned`` label indicates whether the user returned within `return_days`. It is the only column
    that depends on later events.
    """
    history = filter_known_users(
        filter_by_date_range(
            feed,
            DateRange(last=cohort_range.last and cohort_range.last + return_days * DAY),
        )
    )
    # Outside the cohort range only the activity dates matter, so null out the attributes to reduce the shuffle.
    in_cohort_range = in_date_range(history, cohort_range)
    user_days = (
        history.groupBy(
            "user_id",
            utc_day().alias("day"),
            in_cohort_range.alias("may_be_start"),
            *[
                F.when(in_cohort_range, F.col(name)).alias(name)
                for name in _CATEGORICAL_COLUMNS
            ],
        )
        .agg(events(), likes(), F.max("time").alias("time"))
        .groupBy("user_id", "day", "may_be_start")
        .agg(*sums(*_COUNT_COLUMNS), latest("time", _CATEGORICAL_COLUMNS))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    returned = (
        F.datediff(F.lead("day").over(user_window), "day") <= return_days
    ).eqNullSafe(True)
    return (
        user_days.withColumns(
            {"is_first": F.lag("day").over(user_window).isNull(), "returned": returned}
        )
        .filter(F.col("is_first") & F.col("may_be_start"))
        .select(
            "user_id",
            F.col("day").alias("start_date"),
            "returned",
            *_COUNT_COLUMNS,
            "latest.*",
        )
    )


def fit_return_model(users: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression of ``returned`` on `build_first_day_features` output, which should be materialized."""
    # One pseudo-observation per class keeps the coefficients finite for an empty or single-class cohort.
    training_df = add_placeholder_rows(users, [{"returned": True}, {"returned": False}])
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / (users.count() + 2),
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    return regression.fit(
        _with_features(training_df).withColumn(
            "label", F.col("returned").cast("double")
        )
    )


def predict_return_probabilities(
    model: LogisticRegressionModel, users: DataFrame
) -> DataFrame:
    """Predict the return ``probability`` of each user in `build_first_day_features` output."""
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_with_features(users)).select(
        "user_id", "start_date", "returned", probability
    )


def _with_features(users: DataFrame) -> DataFrame:
    filled_df = users.fillna(0, list(_COUNT_COLUMNS))
    numeric_features = {
        "log_events": F.log1p("events"),
        "like_share": (F.col("likes") + 1) / (F.col("events") + 5),
    }
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_COLUMNS),
        categoricalCols=list(_CATEGORICAL_COLUMNS),
        numFeatures=_NUM_HASH_FEATURES,
        outputCol="categories",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "categories"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(filled_df.withColumns(numeric_features))
    )
