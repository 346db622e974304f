"""Tests for forests trained on aggregated bootstrap samples, as used for long histories. All data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from shelfcast.models import forest, resamples, selection
from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forecasts import forecast_with_store_level
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest
from shelfcast.models.what_if import predict_pooled
from tests.helpers import assert_rows, day, collect_rows

DAYS, STORES = 40, 200
ROW_COUNT = DAYS * STORES * 2
SMALL_FOREST_SETTINGS = ForestSettings(
    trees=2, depth=2, bins=8, features_per_split="all"
)


@pytest.fixture
def sales(spark):
    """Build a history where family F0 sells 0 to 10 units, depending on the store, and F1 sells 100 more."""
    return spark.range(ROW_COUNT, numPartitions=2).select(
        "id",
        F.date_add(F.lit(day(1)), F.expr(f"int(id DIV {2 * STORES})")).alias(
            "sale_date"
        ),
        F.expr(f"id DIV 2 % {STORES} AS store_nbr"),
        F.expr("concat('F', id % 2) AS family"),
        F.expr(f"id % 2 * 100 + id DIV 2 % {STORES} / 20 AS sales"),
        F.lit(0).alias("onpromotion"),
    )


@pytest.fixture
def fitted_rows(monkeypatch):
    """Force training on aggregated samples and record the input row count of each MLlib fit."""
    row_counts = []
    original_fit = RandomForestRegressor.fit

    def fit_spy(regressor, df):
        row_counts.append(df.count())
        return original_fit(regressor, df)

    monkeypatch.setattr(forest, "MAX_UNSUMMED_ROWS", 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", fit_spy)
    return row_counts


def test_each_tree_samples_individual_rows_instead_of_whole_cells(spark, monkeypatch):
    monkeypatch.setattr(resamples, "_CELLS_PER_TASK", 1000)
    cells_df = spark.range(4000).selectExpr(
        "id DIV 2 family_idx", "id % 2D sales", "50L row_count"
    )
    samples_pdf = resamples.aggregate_bootstrap_samples(
        cells_df, ["family_idx"], size=4000, row_count=200_000, trees=2, bins=40, seed=1
    ).toPandas()
    for column, expected in {
        "draws_0": 100,
        "total_0": 50,
        "draws_1": 100,
        "total_1": 50,
    }.items():
        assert samples_pdf[column].mean() == pytest.approx(expected, rel=0.02)
        assert samples_pdf[column].var() == pytest.approx(expected, rel=0.15)
    assert (
        len(samples_pdf) == 2000
        and abs(samples_pdf.draws_0.corr(samples_pdf.draws_1)) < 0.1
    )


def test_aggregated_forest_matches_row_level_fit_and_is_reproducible_after_reload(
    spark, tmp_path, sales, request
):
    cells = aggregate_lossless_cells(sales, "onpromotion")
    input_df = sales.where("id < 2")
    stump_settings = replace(SMALL_FOREST_SETTINGS, depth=1)
    row_level_predictions_df = fit_forest(cells, settings=stump_settings).predict(
        input_df
    )
    expected = dict(collect_rows(row_level_predictions_df, "id", "predicted_sales"))
    request.getfixturevalue("fitted_rows")
    aggregated_model = fit_forest(cells, settings=stump_settings)
    predictions_df = aggregated_model.predict(input_df)
    assert dict(collect_rows(predictions_df, "id", "predicted_sales")) == pytest.approx(
        expected, abs=0.2
    )
    assert aggregated_model.importances()["family_idx"] == 1

    retrained_model = fit_forest(
        replace(cells, table=cells.table.repartition(3)), settings=stump_settings
    )
    retrained_model.save(str(tmp_path))
    assert_rows(
        SalesForest.load(spark, str(tmp_path)).predict(input_df),
        collect_rows(predictions_df),
    )


def test_tuning_fits_each_distinct_tree_once_on_aggregated_samples(sales, fitted_rows):
    scores = selection.tune_forest(
        sales, (1, 2), (1, 2), SMALL_FOREST_SETTINGS
    ).collect()
    assert max(fitted_rows) <= 2 * DAYS and len(fitted_rows) == len(scores) == 4
    assert all(
        row.train_rows == (DAYS - 7) * STORES * 2 and row.rmse < 3 for row in scores
    )


def test_backtest_refits_trees_on_aggregated_samples_for_each_origin(
    sales, fitted_rows
):
    scores = selection.backtest(sales, 2, SMALL_FOREST_SETTINGS).collect()
    assert (
        max(fitted_rows) <= 2 * DAYS
        and len(fitted_rows) == 2 * SMALL_FOREST_SETTINGS.trees
    )
    assert {row.train_rows for row in scores} == {
        (DAYS - n) * STORES * 2 for n in (7, 14)
    }
    assert all(row.forest_rmse < 3 for row in scores)


def test_pooled_forest_aggregates_stores_with_similar_sales_levels(sales, fitted_rows):
    scenario_exprs = (
        "id scenario_id",
        "store_nbr",
        "family",
        "sale_date target_date",
        "false is_promo",
    )
    predictions_df = predict_pooled(
        sales,
        sales.where(f"id < {2 * STORES}").selectExpr(*scenario_exprs),
        SMALL_FOREST_SETTINGS,
    )
    joined_rows = predictions_df.join(
        sales.selectExpr("id scenario_id", "sales"), "scenario_id"
    ).collect()
    assert (
        max(fitted_rows) <= DAYS * SMALL_FOREST_SETTINGS.bins
        and len(joined_rows) == 2 * STORES
    )
    assert all(abs(row.predicted_sales - row.sales) < 3 for row in joined_rows)


def test_store_aware_forest_aggregates_rows_with_similar_sales_levels(
    sales, fitted_rows
):
    forecast = forecast_with_store_level(
        sales, SMALL_FOREST_SETTINGS, horizon=1
    ).collect()
    assert (
        max(fitted_rows) <= DAYS * SMALL_FOREST_SETTINGS.bins
        and len(forecast) == 2 * STORES
    )
    assert all(abs(row.predicted_sales - row.recent_level) < 3 for row in forecast)


def test_binning_caps_codegen_method_size_at_jit_limit(
    spark, sales, fitted_rows, monkeypatch
):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    limits = []
    original_materialize = forest.materialize_observed

    def materialize_spy(df, purpose):
        limits.append(int(spark.conf.get(config_key)))
        return original_materialize(df, purpose)

    monkeypatch.setattr(forest, "materialize_observed", materialize_spy)
    fit_forest(
        aggregate_lossless_cells(sales, "onpromotion"), settings=SMALL_FOREST_SETTINGS
    )
    assert limits == [8000] and spark.conf.get(config_key, None) is None
