"""Test the models against brute-force results on edge-case data and for accuracy on sample data."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns
from shelfcast.models import forecasts, selection, what_if
from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest
from shelfcast.plans import forecasting
from tests.helpers import INF, assert_rows, day, make_df, history, collect_rows

SERIES_KEY = ["store_nbr", "family"]
NUMERIC_FEATURES = ["day_of_year", "day_of_week", "month", "onpromotion"]


def with_calendar_features(pdf: pd.DataFrame, date_col: str) -> pd.DataFrame:
    dates = pd.to_datetime(pdf[date_col]).dt
    return pdf.assign(
        day_of_year=dates.dayofyear,
        day_of_week=(dates.dayofweek + 1) % 7 + 1,
        month=dates.month,
    )


def load_valid_sales(data_dir: str) -> pd.DataFrame:
    sales = pd.read_parquet(f"{data_dir}/sales_history.parquet")
    return sales.dropna(subset=[*SERIES_KEY, "sale_date", "sales"]).sort_values(
        ["sale_date", "id"]
    )


def load_training_rows(data_dir: str) -> pd.DataFrame:
    return with_calendar_features(load_valid_sales(data_dir).dropna(), "sale_date")


def split(
    sales: pd.DataFrame, weeks_back: int = 1
) -> tuple[pd.DataFrame, pd.DataFrame]:
    cutoff = sales.sale_date.max() - dt.timedelta(weeks=weeks_back)
    holdout = sales[sales.sale_date > cutoff]
    return (
        sales[sales.sale_date <= cutoff],
        holdout[holdout.sale_date <= cutoff + dt.timedelta(weeks=1)],
    )


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_covers_the_grid(forecast: pd.DataFrame, sales: pd.DataFrame) -> None:
    days = [sales.sale_date.max() + dt.timedelta(days=n) for n in range(1, 8)]
    grid = pd.MultiIndex.from_product(
        [sales.store_nbr.unique(), sales.family.unique(), days]
    )
    assert sorted(forecast.set_index([*SERIES_KEY, "forecast_date"]).index) == sorted(
        grid
    )
    assert (
        forecast.groupby(["family", "forecast_date"]).predicted_sales.nunique() == 1
    ).all()


def assert_correlates_with_family_means(
    families: pd.Series, predicted: pd.Series, sales: pd.DataFrame
) -> None:
    assert predicted.between(sales.sales.min(), sales.sales.max()).all()
    assert predicted.corr(families.map(sales.groupby("family").sales.mean())) >= 0.7


def test_forest_forecast_covers_grid_and_correlates_with_family_means(
    spark, sample_dir
):
    forecast = forecasting.forest_forecast(spark, sample_dir).toPandas()
    sales = load_training_rows(sample_dir)
    assert_covers_the_grid(forecast, sales)
    assert_correlates_with_family_means(
        forecast.family, forecast.predicted_sales, sales
    )


def test_forest_forecast_reproduces_sunday_peak(spark):
    rows = [
        (day(n), 1, "TEA", 90.0 if day(n).isoweekday() == 7 else 10.0, 0)
        for n in range(70)
    ]
    forecast = forecasts.forecast_with_forest(
        history(spark, rows), ForestSettings(features_per_split="all")
    )
    assert_rows(
        forecast.select(
            F.date_format("forecast_date", "E") == "Sun", "predicted_sales"
        ),
        [(True, 90.0)] + [(False, 10.0)] * 6,
    )


def test_forest_predictions_are_unchanged_by_repartitioning_and_reloading(
    spark, tmp_path
):
    rows = [(day(n % 11), 1, f"F{n % 60}", float(n % 97), n % 3) for n in range(900)]
    sales = history(spark, rows)
    scoring_df = history(
        spark, [(day(20), 1, name, 0.0, 0) for name in ("F1", "F59", "NEW", None)]
    )
    fit_forest(aggregate_lossless_cells(sales, "onpromotion")).save(str(tmp_path))
    cells = aggregate_lossless_cells(sales.repartition(5), "onpromotion")
    refitted_forest = fit_forest(replace(cells, table=cells.table.repartition(3)))
    predictions = collect_rows(refitted_forest.predict(scoring_df))
    assert_rows(SalesForest.load(spark, str(tmp_path)).predict(scoring_df), predictions)
    assert all(0 <= row[-1] <= 96 for row in predictions)


@pytest.mark.parametrize("families", [1, 2, 45])
def test_forest_fits_single_row_per_family(spark, families):
    sales = history(spark, [(day(1), 1, f"F{n}", 5.0 + n, 0) for n in range(families)])
    predictions = [
        value
        for (value,) in collect_rows(
            forecasts.forecast_with_forest(sales), "predicted_sales"
        )
    ]
    assert len(predictions) == 7 * families
    assert 5 <= min(predictions) <= max(predictions) <= 4 + families


@pytest.mark.parametrize("days", [28, 29])
def test_single_day_family_prediction_matches_row_level_forest(spark, days):
    rows = [(day(n), "A", 10.0, 1_000) for n in range(days)] + [
        (day(9), "B", 1000.0, 50_000)
    ]
    distinct_df = make_df(
        spark, "sale_date date, family string, sales double, copies int", rows
    )
    distinct_df = distinct_df.withColumns(
        {"onpromotion": F.lit(0), **calendar_columns("sale_date")}
    )
    sales = distinct_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    scoring_df = distinct_df.where("family = 'B'")

    stages = [
        StringIndexer(inputCol="family", outputCol="number"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "number"], outputCol="features"),
        RandomForestRegressor(labelCol="sales", maxBins=40, seed=42),
    ]
    expected = (
        Pipeline(stages=stages).fit(sales).transform(scoring_df).first().prediction
    )
    predicted = (
        fit_forest(aggregate_lossless_cells(sales, "onpromotion"))
        .predict(scoring_df)
        .first()
        .predicted_sales
    )
    assert predicted == pytest.approx(expected, rel=0.1)


def test_forecast_distinguishes_store_levels_three_percent_apart(spark):
    rows = [
        (day(n), store, "TEA", float(store), 0)
        for store in (500, 515)
        for n in range(60)
    ]
    settings = ForestSettings(features_per_split="all")
    forecast = forecasts.forecast_with_store_level(
        history(spark, rows), settings, horizon=1
    )
    assert_rows(
        forecast.select("store_nbr", "predicted_sales"), [(500, 500.0), (515, 515.0)]
    )


def test_feature_importances_match_normalised_impurity_decrease(spark):
    rows = [
        (day(n % 45), 1, f"F{n % 4}", n % 4 * 50.0 + n % 3 * 9, n % 3)
        for n in range(900)
    ]
    forest = fit_forest(
        aggregate_lossless_cells(history(spark, rows), "onpromotion"),
        settings=ForestSettings(5),
    )
    gains = np.zeros(len(forest.features))
    nodes = [tree.rootNode() for tree in forest.model._java_obj.trees()]
    for node in nodes:
        if node.numDescendants():
            gains[node.split().featureIndex()] += (
                node.gain() * node.impurityStats().count()
            )
            nodes += [node.leftChild(), node.rightChild()]
    assert list(forest.importances().values()) == pytest.approx(gains / gains.sum())


def test_store_aware_forecast_correlates_with_series_levels(spark, sample_dir):
    forecast = forecasting.store_aware_forecast(spark, sample_dir).toPandas()
    levels = (
        load_training_rows(sample_dir)
        .groupby(SERIES_KEY)
        .tail(7)
        .groupby(SERIES_KEY)
        .sales.mean()
    )
    assert len(forecast) == 7 * len(levels)
    assert forecast.groupby(SERIES_KEY).recent_level.mean().to_dict() == pytest.approx(
        levels.to_dict()
    )
    values = forecast[["predicted_sales", "recent_level"]]
    within_family = values - values.groupby(forecast.family).transform("mean")
    assert values.predicted_sales.corr(values.recent_level) >= 0.8
    assert within_family.predicted_sales.corr(within_family.recent_level) >= 0.4


def test_prediction_intervals_cover_most_holdout_sales(spark, sample_dir):
    forecast = forecasting.forecast_intervals(spark, sample_dir).toPandas()
    sales = load_training_rows(sample_dir)
    is_held_out = sales.sale_date > sales.sale_date.max() - dt.timedelta(days=28)
    assert_covers_the_grid(forecast, sales)
    assert_correlates_with_family_means(
        forecast.family, forecast.predicted_sales, sales[~is_held_out]
    )
    bounds = with_calendar_features(forecast, "forecast_date").drop_duplicates(
        ["family", "day_of_week"]
    )
    holdout = sales[is_held_out].merge(bounds, on=["family", "day_of_week"])
    assert (
        holdout.groupby("family").sales.transform("size") == holdout.error_rows
    ).all()
    assert (
        0.8
        <= holdout.sales.between(holdout.lower_sales, holdout.upper_sales).mean()
        <= 0.97
    )


def test_pooled_forecasts_handle_edge_cases_and_stay_in_range(
    spark, awkward_dir, small_tasks
):
    sales = load_training_rows(awkward_dir)
    forecast = forecasting.forest_forecast(spark, awkward_dir).toPandas()
    assert_covers_the_grid(forecast, sales)
    assert_correlates_with_family_means(
        forecast.family, forecast.predicted_sales, sales
    )

    uplift = forecasting.promotion_uplift_forecast(spark, awkward_dir).toPandas()
    assert sorted(uplift[uplift.is_best_day].family) == sorted(set(sales.family))
    assert_correlates_with_family_means(uplift.family, uplift.promo_sales, sales)

    store_forecast = forecasting.store_aware_forecast(spark, awkward_dir).toPandas()
    levels = sales.groupby(SERIES_KEY).tail(7).groupby(SERIES_KEY).sales.mean()
    assert store_forecast.groupby(
        SERIES_KEY
    ).recent_level.mean().to_dict() == pytest.approx(levels.to_dict())
    assert_correlates_with_family_means(
        store_forecast.family, store_forecast.predicted_sales, sales
    )


def test_linear_forecast_matches_least_squares_fit(spark, awkward_dir):
    sales = load_training_rows(awkward_dir)
    forecast = forecasting.linear_forecast(spark, awkward_dir).toPandas()
    assert_covers_the_grid(forecast, sales)

    def build_design_matrix(pdf):
        return np.column_stack(
            [pdf[NUMERIC_FEATURES], pd.get_dummies(pdf.family)]
        ).astype(float)

    weights = np.linalg.lstsq(build_design_matrix(sales), sales.sales)[0]
    future_features = with_calendar_features(forecast, "forecast_date").assign(
        onpromotion=0
    )
    assert forecast.predicted_sales.to_numpy() == pytest.approx(
        build_design_matrix(future_features) @ weights
    )


def test_linear_forecast_handles_constant_and_collinear_features(spark):
    # From Sunday to Wednesday of the same week, day_of_week and day_of_year are collinear.
    sales = history(spark, [(day(n), 1, "TEA", 10.0 * n, 0) for n in range(2, 6)])
    expected = [(1, "TEA", day(n), 10.0 * n) for n in (6, 7)]
    assert_rows(forecasts.forecast_with_linear_regression(sales, horizon=2), expected)


def test_total_promotion_uplift_is_positive_with_one_best_day_per_family(
    spark, sample_dir
):
    uplift = forecasting.promotion_uplift_forecast(spark, sample_dir).toPandas()
    sales = load_training_rows(sample_dir)
    assert len(uplift) == 7 * sales.family.nunique() and uplift.uplift.sum() > 0
    assert (uplift.uplift == uplift.promo_sales - uplift.plain_sales).all()
    assert_correlates_with_family_means(uplift.family, uplift.plain_sales, sales)
    ranked = uplift.sort_values(["uplift", "forecast_date"], ascending=[False, True])
    assert set(ranked.groupby("family").head(1).index) == set(
        uplift[uplift.is_best_day].index
    )


def test_model_comparison_matches_reference_least_squares_and_rmse(spark, awkward_dir):
    training, test = split(load_training_rows(awkward_dir))
    result = forecasting.model_comparison(spark, awkward_dir).toPandas().set_index("id")
    assert sorted(result.index) == sorted(test.id)
    result = result.loc[test.id]
    counts = training.family.value_counts()
    families = sorted(counts.index, key=lambda name: (-counts[name], name))

    def build_design_matrix(pdf):
        return np.column_stack(
            [pdf[NUMERIC_FEATURES], pdf.family.map(families.index), np.ones(len(pdf))]
        )

    weights = np.linalg.lstsq(build_design_matrix(training), training.sales)[0]
    assert result.linear_sales.to_numpy() == pytest.approx(
        build_design_matrix(test) @ weights
    )
    predictions = {
        "linear_rmse": result.linear_sales,
        "forest_rmse": result.forest_sales,
        "mean_rmse": training.sales.mean(),
    }
    for metric, predicted in predictions.items():
        assert result[metric].to_numpy() == pytest.approx(
            root_mean_square(result.sales - predicted)
        )


def test_holdout_sales_do_not_leak_into_predictions(spark):
    def get_predictions(last_week_sales):
        rows = [(day(n), 1, "AB"[n % 2], float(n % 5), n % 3) for n in range(30)]
        rows += [(day(n), 1, "ABC"[n % 3], last_week_sales, 0) for n in range(30, 37)]
        comparison = selection.compare_models(
            history(spark, rows), ForestSettings(trees=3, depth=2)
        )
        return comparison.select("id", "linear_sales", "forest_sales")

    assert_rows(get_predictions(1.0), collect_rows(get_predictions(999.0)))


def test_tuned_forests_beat_mean_baseline_and_lowest_rmse_is_best(spark, filled_dir):
    result = forecasting.forest_tuning(spark, filled_dir).toPandas()
    training, test = split(load_training_rows(filled_dir))
    result = result.set_index(["num_trees", "max_depth"]).sort_index()
    assert list(result.index) == [
        (trees, depth) for trees in (10, 20) for depth in (3, 5, 8)
    ]
    assert set(zip(result.train_rows, result.test_rows)) == {(len(training), len(test))}
    baseline_rmse = root_mean_square(test.sales - training.sales.mean())
    assert result.mean_rmse.to_numpy() == pytest.approx(baseline_rmse)
    assert (result.rmse < 0.85 * baseline_rmse).all() and result.rmse[
        20, 5
    ] < 0.8 * baseline_rmse
    assert list(result[result.is_best].index) == [result.rmse.idxmin()]


def test_family_has_highest_feature_importance(spark, filled_dir):
    result = (
        forecasting.feature_importance(spark, filled_dir)
        .toPandas()
        .set_index("feature")
    )
    assert set(result.index) == {*NUMERIC_FEATURES, "family"}
    assert set(result.train_rows) == {len(load_training_rows(filled_dir))}
    assert result.importance.sum() == pytest.approx(1)
    assert result.importance["family"] > 0.5 and result.importance["onpromotion"] > 0
    assert list(result.sort_values("importance").importance_rank) == [5, 4, 3, 2, 1]


def test_backtest_baselines_match_brute_force(spark, awkward_dir, small_tasks):
    result = forecasting.rolling_backtest(spark, awkward_dir)
    sales = load_training_rows(awkward_dir)
    expected = []
    for weeks_back in range(1, 5):
        training, test = split(sales, weeks_back)
        levels = (
            training.groupby(SERIES_KEY)
            .tail(7)
            .groupby(SERIES_KEY)
            .sales.mean()
            .rename("level")
        )
        level = test.join(levels, on=SERIES_KEY).level.fillna(training.sales.mean())
        errors = [
            root_mean_square(test.sales - baseline)
            for baseline in (training.sales.mean(), level)
        ]
        cutoff = sales.sale_date.max() - dt.timedelta(weeks=weeks_back)
        expected.append((cutoff, len(training), len(test), *errors, True))
    beats_mean = F.col("forest_rmse") < F.col("mean_rmse")
    assert_rows(result.withColumn("forest_rmse", beats_mean), expected)


def run_and_check_what_if(query, spark, data_dir) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Run a what-if query and return its non-null predictions and training rows.

    Also assert the invariants shared by the per-series and pooled models.
    """
    predictions = query(spark, data_dir).toPandas()
    sales = load_valid_sales(data_dir)
    scenarios = pd.read_parquet(f"{data_dir}/what_if_scenarios.parquet")
    assert sorted(predictions.scenario_id) == sorted(scenarios.scenario_id)
    series_stats = sales.groupby(SERIES_KEY).sales.agg(["size", "min", "max", "mean"])
    predictions = predictions.join(series_stats, on=SERIES_KEY)
    assert (predictions.history_rows == predictions["size"].fillna(0)).all()
    is_scorable = (predictions.history_rows > 10) & predictions.target_date.notna()
    assert (predictions.predicted_sales.notna() == is_scorable).all()
    predictions = predictions[is_scorable].rename(columns={"target_date": "sale_date"})
    identical_scenarios = predictions.groupby([*SERIES_KEY, "sale_date", "is_promo"])
    assert (identical_scenarios.predicted_sales.nunique() == 1).all()
    return predictions, sales.assign(is_promo=sales.onpromotion > 0)


def test_series_forests_stay_in_range_and_beat_series_mean(spark, sample_dir):
    predictions, sales = run_and_check_what_if(
        forecasting.what_if_job, spark, sample_dir
    )
    assert predictions.predicted_sales.between(
        predictions["min"], predictions["max"]
    ).all()
    in_sample = predictions.merge(sales)
    error = (in_sample.sales - in_sample.predicted_sales).abs().sum()
    assert error < 0.7 * (in_sample.sales - in_sample["mean"]).abs().sum()


def test_pooled_forest_stays_in_range_and_beats_global_mean(spark, filled_dir):
    predictions, sales = run_and_check_what_if(
        forecasting.what_if_pooled, spark, filled_dir
    )
    assert predictions.predicted_sales.between(
        sales.sales.min(), sales.sales.max()
    ).all()
    in_sample = predictions.merge(sales)
    error = (in_sample.sales - in_sample.predicted_sales).abs().sum()
    assert error < 0.75 * (in_sample.sales - sales.sales.mean()).abs().sum()


def test_series_forests_handle_edge_cases(spark, awkward_dir, small_tasks):
    predictions, _ = run_and_check_what_if(forecasting.what_if_job, spark, awkward_dir)
    assert predictions.predicted_sales.between(
        predictions["min"], predictions["max"]
    ).all()


def test_series_prediction_requires_eleven_valid_rows(spark):
    rows = [
        (day(n), store, "TEA", 4.0, None) for store in (10, 11) for n in range(store)
    ]
    rows += [(day(20), 10, "TEA", INF, 0), (None, 10, "TEA", 4.0, 0)]
    scenarios = [
        (n, store, "TEA", day(40), None) for n, store in enumerate((10, 11, 12, None))
    ]
    predictions = what_if.predict_per_series(
        history(spark, rows), make_df(spark, "what_if_scenarios", scenarios)
    )
    assert_rows(
        predictions.select("store_nbr", "is_promo", "history_rows", "predicted_sales"),
        [
            (10, False, 10, None),
            (11, False, 11, 4.0),
            (12, False, 0, None),
            (None, False, 0, None),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        forecasting.forecast_job,
        forecasting.forest_forecast,
        forecasting.store_aware_forecast,
        forecasting.linear_forecast,
        forecasting.promotion_uplift_forecast,
        forecasting.model_comparison,
        forecasting.forest_tuning,
        forecasting.rolling_backtest,
        forecasting.what_if_job,
        forecasting.what_if_pooled,
        forecasting.stream_model_scoring,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_history_returns_no_rows(spark, empty_dir, query):
    assert_rows(query(spark, empty_dir), [])


def test_one_week_of_history_is_insufficient_for_model_evaluation(spark):
    sales = history(spark, [(day(n), 1, "TEA", 5.0, 0) for n in range(7)])
    for evaluate in (
        selection.compare_models,
        selection.tune_forest,
        selection.backtest,
    ):
        assert_rows(evaluate(sales), [])
    assert collect_rows(selection.rank_features(sales), "importance") == [(0.0,)] * 5
