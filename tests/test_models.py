import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.jobs.models import score_new_users
from feedgauge.models import ctr_mixture, profile_ctr
from feedgauge.plans import experiments, models
from feedgauge.plans.dataset import Dataset
from feedgauge.plans.defaults import SCORED_STARTS, TEST_GROUPS
from tests.builders import like, view
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

TREATED_VIEWERS_SQL = """
    SELECT user_id, count(*) FILTER (action = 'like') / count(*) FILTER (action = 'view') AS ctr,
           arg_max_null(age, time) AS age
    FROM feed_actions WHERE exp_group = 2 AND user_id IS NOT NULL AND time::DATE BETWEEN '2023-05-31' AND '2023-06-06'
    GROUP BY user_id HAVING bool_or(action = 'view')"""

NEW_USERS_SQL = """
    SELECT user_id, start_date, bool_or(day - start_date BETWEEN 1 AND 7) AS returned,
           count(*) FILTER (day = start_date) AS events
    FROM (SELECT user_id, time::DATE AS day, min(day) OVER (PARTITION BY user_id) AS start_date FROM feed_actions)
    WHERE user_id IS NOT NULL AND start_date BETWEEN '2023-06-20' AND '2023-06-25' GROUP BY ALL"""


def fit_reference_model(likes, views):
    weights = np.array([0.5, 0.5])
    rates = np.array([0.1, 0.3])
    for _ in range(25):
        log_probs = (
            np.log(weights)
            + np.outer(likes, np.log(rates))
            + np.outer(views - likes, np.log(1 - rates))
        )
        responsibilities = np.exp(log_probs - np.logaddexp(*log_probs.T)[:, None])
        weights = responsibilities.mean(axis=0)
        updated_rates = np.clip(
            (likes @ responsibilities) / (views @ responsibilities), 1e-6, 1 - 1e-6
        )
        rates = np.where(responsibilities.sum(axis=0) < 1e-9, rates, updated_rates)
    return zip(weights.tolist(), rates.tolist())


def compute_roc_auc(scores, labels):
    score_diffs = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_mixture_matches_per_user_reference_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    viewers_pdf = (
        experiments.user_ctr(spark, data_dir, groups=TEST_GROUPS).toPandas().dropna()
    )
    expected = []
    for group, group_pdf in viewers_pdf.groupby("exp_group"):
        components = fit_reference_model(
            np.minimum(group_pdf.likes, group_pdf.views).to_numpy(),
            group_pdf.views.to_numpy(),
        )
        expected += [
            (int(group), index, len(group_pdf), *component)
            for index, component in enumerate(components, start=1)
        ]
    assert_same_rows(models.ctr_mode_mixture(spark, data_dir), expected)


def test_empty_mixture_component_keeps_its_rate(build):
    components_df = ctr_mixture.fit_ctr_mixture(
        build.units({1: [(0, 10**9)], 2: [(5, 0)]}), TEST_GROUPS, iterations=3
    )
    assert collect_sorted_rows(components_df) == [
        (1, 1, 1, 1.0, 0.000001),
        (1, 2, 1, 0.0, 0.3),
    ]


def test_profile_model_rmse_is_comparable_to_linear_age_baseline(
    spark, large_dir, tmp_path
):
    predictions_pdf = models.ctr_profile_model(
        spark, large_dir, output=str(tmp_path)
    ).toPandas()
    users_pdf = (
        connect_duckdb(large_dir).sql(TREATED_VIEWERS_SQL).df().merge(predictions_pdf)
    )
    age = users_pdf.age.astype(float).fillna(users_pdf.age.mean())
    baseline_rmse = (
        users_pdf.ctr - np.polyval(np.polyfit(age, users_pdf.ctr, 1), age)
    ).std(ddof=0)
    rmse = np.sqrt(((users_pdf.ctr - users_pdf.predicted_ctr) ** 2).mean())
    assert set(users_pdf.fold) == {1, 2, 3, 4, 5}
    assert rmse <= 1.02 * baseline_rmse
    r_squared = 1 - rmse**2 / users_pdf.ctr.var(ddof=0)
    assert spark.read.parquet(f"{tmp_path}/fit").first() == pytest.approx(
        (len(users_pdf), rmse, r_squared)
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_models_keep_users_with_edge_case_profiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = models.ctr_profile_model(spark, data_dir).where(
        F.col("predicted_ctr").between(0, 10)
    )
    assert_matches_sql(
        predictions_df.select("user_id", "ctr"),
        f"SELECT user_id, ctr FROM ({TREATED_VIEWERS_SQL})",
        data_dir,
    )
    scored_df = models.new_user_return_model(spark, data_dir).where(
        F.col("probability").between(0, 1)
    )
    assert_matches_sql(
        scored_df.drop("probability"),
        f"SELECT * EXCLUDE (events) FROM ({NEW_USERS_SQL})",
        data_dir,
    )


def test_out_of_fold_predictions_have_no_target_leakage(build):
    def predict(extra_events):
        events = [
            make_event("2023-06-01", user_id, age=20 + user_id)
            for user_id in range(30)
            for make_event in (view, like)[: user_id % 3]
        ]
        viewers_df = profile_ctr.build_viewer_profiles(
            build.feed(events + extra_events), seed=1
        )
        return {
            row.user_id: row.predicted_ctr
            for row in profile_ctr.predict_out_of_fold(viewers_df).collect()
        }

    before = predict([])
    after = predict([like("2023-06-01", 1, age=21)] * 5)
    assert after[1] == pytest.approx(before[1])
    assert after != pytest.approx(before)


@pytest.mark.parametrize(("users", "prediction"), [(1, None), (12, 0.0)])
def test_profile_model_handles_degenerate_training_data(build, users, prediction):
    viewers_df = profile_ctr.build_viewer_profiles(
        build.feed([view("2023-06-01", user_id) for user_id in range(users)]), seed=1
    )
    assert (
        collect_sorted_rows(
            profile_ctr.predict_out_of_fold(viewers_df).select("predicted_ctr")
        )
        == [(prediction,)] * users
    )


def test_saved_return_model_ranks_later_users_using_only_first_day_features(
    spark, large_dir, tmp_path
):
    scored_df = models.new_user_return_model(spark, large_dir, output=str(tmp_path))
    users_pdf = (
        connect_duckdb(large_dir)
        .sql(NEW_USERS_SQL)
        .df()
        .drop(columns="start_date")
        .merge(scored_df.toPandas())
    )
    assert len(users_pdf) == scored_df.count() >= 500
    assert (
        compute_roc_auc(users_pdf.probability, users_pdf.returned)
        >= compute_roc_auc(users_pdf.events, users_pdf.returned) - 0.03
    )
    assert users_pdf.probability.mean() == pytest.approx(
        users_pdf.returned.mean(), abs=0.1
    )

    feed_df = Dataset(spark, large_dir).feed()
    first_day_events_df = feed_df.join(scored_df, "user_id").where(
        F.to_date("time") == F.col("start_date")
    )
    rescored_df = score_new_users(
        spark, feed=first_day_events_df, models=str(tmp_path), days=SCORED_STARTS
    )
    assert_same_rows(rescored_df.drop("returned"), scored_df.drop("returned"))
