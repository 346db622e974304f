"""What-if predictions of a series' sales on a given date, with or without a promotion.

The per-series and pooled methods both return every scenario with its series' ``history_rows`` and
``predicted_sales``. The prediction is null if the scenario has no date or too little history.
"""

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns, promo_flag
from shelfcast.functions.numbers import format_whole_units
from shelfcast.models import series_forest
from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forest import ForestSettings, fit_forest
from shelfcast.operators.cleaning import filter_valid_sales
from shelfcast.operators.lookup import Lookup, prefilter_by_keys
from shelfcast.operators.panels import filter_series
from shelfcast.operators.partitioning import get_shuffle_partitions
from shelfcast.schemas import SERIES_KEY, TABLE_SCHEMAS
from shelfcast.session import literal_frame

# A series needs more rows than this to get a prediction.
MIN_HISTORY_ROWS = 10

# One model must distinguish all series, so it is deeper and considers every feature at each split.
POOLED_SETTINGS = ForestSettings(depth=8, features_per_split="all")

_FEATURES = ("day_of_year", "day_of_week", "promo_flag")
_PREDICTION_COLUMNS = (
    "scenario_id",
    *SERIES_KEY,
    "target_date",
    "is_promo",
    "history_rows",
    "predicted_sales",
)

# Large enough to amortise NumPy's per-call overhead, small enough for the arrays to stay in cache.
_SERIES_PER_CALL = 16

Batches = Iterator[pa.RecordBatch]

cloudpickle.register_pickle_by_value(series_forest)


def has_enough_history() -> Column:
    """Return whether a scenario's series has enough history rows for a prediction."""
    return F.col("history_rows") > MIN_HISTORY_ROWS


def predict_per_series(
    history: DataFrame, scenarios: DataFrame, num_trees: int = 20, seed: int = 42
) -> DataFrame:
    """Predict each scenario with a fully grown forest trained only on its own series.

    A series' sales and scenarios are first aggregated into cells, one per day of year, weekday and
    promotion flag. Each series reaches the Python worker as one row of at most 366 * 7 * 2 cells,
    regardless of how many sales or scenarios it has.
    """
    cell_key = [*SERIES_KEY, *_FEATURES]
    queries = _prepare_scenarios(scenarios).withColumns(calendar_columns("target_date"))
    query_keys = queries.select(*cell_key).dropna(subset=list(SERIES_KEY))
    sales = prefilter_by_keys(filter_valid_sales(history), query_keys, SERIES_KEY)
    training_rows = sales.withColumns(
        {**calendar_columns("sale_date"), "promo_flag": promo_flag()}
    )
    cells = (
        training_rows.select(*cell_key, "sales")
        .unionByName(query_keys, allowMissingColumns=True)
        .groupBy(*cell_key)
        .agg(
            F.count("sales").alias("row_count"),
            F.avg("sales").alias("mean_sales"),
            F.bool_or(F.isnull("sales")).alias("is_asked"),
        )
    )
    cell_struct = F.struct(*_FEATURES, "row_count", "mean_sales", "is_asked")
    series = cells.groupBy(*SERIES_KEY).agg(
        F.sum("row_count").alias("history_rows"),
        F.bool_or("is_asked").alias("is_asked"),
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("day_of_year"), cell_struct))
        ).alias("cells"),
    )
    series = Lookup(series.where("is_asked"), SERIES_KEY)
    predictions = (
        series.table.where(
            has_enough_history() & F.array_contains("cells.is_asked", True)
        )
        .repartition(get_shuffle_partitions(cells), *SERIES_KEY)
        .mapInArrow(
            _make_batch_predictor(num_trees, seed),
            query_keys.withColumn("predicted_sales", F.lit(0.0)).schema,
        )
    )
    queries_with_counts = (
        series.select("history_rows")
        .join_to(queries, "left")
        .fillna({"history_rows": 0})
    )
    return (
        Lookup(predictions, cell_key)
        .join_to(queries_with_counts, "left")
        .select(*_PREDICTION_COLUMNS)
    )


def predict_scenario(
    history: DataFrame,
    store: int,
    family: str,
    target_date: dt.date,
    is_promo: bool,
    seed: int = 42,
) -> dict:
    """Run :func:`predict_per_series` for one scenario and add the prediction as display text."""
    scenario_rows = [(0, store, family, target_date, is_promo)]
    scenario = literal_frame(
        history.sparkSession, scenario_rows, TABLE_SCHEMAS["what_if_scenarios"]
    )
    prediction = predict_per_series(
        filter_series(history, store, family), scenario, seed=seed
    )
    display_text = format_whole_units("predicted_sales").alias("predicted_sales_text")
    return (
        prediction.select("history_rows", "predicted_sales", display_text)
        .first()
        .asDict()
    )


def _make_batch_predictor(num_trees: int, seed: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that maps series rows to one prediction row per queried cell."""

    def predict_batch(series: pa.RecordBatch) -> pa.RecordBatch:
        cells = series["cells"].flatten()
        cell_arrays = {
            f.name: cells.field(f.name).to_numpy(zero_copy_only=False)
            for f in cells.type
        }
        offsets = series["cells"].offsets.to_numpy()
        query_idx = np.flatnonzero(cell_arrays["is_asked"])
        predictions = series_forest.fit_predict_forests(
            bounds=offsets - offsets[0],
            features=np.column_stack([cell_arrays[name] for name in _FEATURES]),
            row_counts=cell_arrays["row_count"],
            means=cell_arrays["mean_sales"],
            asked=query_idx,
            trees=num_trees,
            seed=seed,
        )
        series_idx = series["cells"].value_parent_indices().take(query_idx)
        return pa.record_batch(
            {
                **{name: series[name].take(series_idx) for name in SERIES_KEY},
                **{name: cell_arrays[name][query_idx] for name in _FEATURES},
                "predicted_sales": predictions,
            }
        )

    def predict_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, _SERIES_PER_CALL):
                yield predict_batch(batch.slice(start, _SERIES_PER_CALL))

    return predict_batches


def predict_pooled(
    history: DataFrame, scenarios: DataFrame, settings: ForestSettings = POOLED_SETTINGS
) -> DataFrame:
    """Predict all scenarios with a single forest trained on all series.

    The store is target-encoded as its mean sales for the family. Unlike a store number, this is a
    feature that trees can generalise over, for any number of stores.
    """
    sales = filter_valid_sales(history)
    aggregates = F.count("*").alias("history_rows"), F.avg("sales").alias("level")
    series_stats = Lookup(sales.groupBy(*SERIES_KEY).agg(*aggregates), SERIES_KEY)
    # Grouping by level is high-cardinality, so map-side aggregation would buffer a whole input split.
    cells = aggregate_lossless_cells(
        series_stats.join_in_small_tasks(sales),
        promo_flag().alias("promo_flag"),
        "level",
    )
    forest = fit_forest(cells, (*_FEATURES, "family_idx", "level"), settings)
    queries = series_stats.join_to(_prepare_scenarios(scenarios), "left").fillna(
        {"history_rows": 0}
    )
    scored = forest.predict(queries, day="target_date")
    prediction = F.when(has_enough_history(), F.col("predicted_sales"))
    return scored.withColumn("predicted_sales", prediction).select(*_PREDICTION_COLUMNS)


def _prepare_scenarios(scenarios: DataFrame) -> DataFrame:
    filled = scenarios.fillna({"is_promo": False})
    return filled.withColumn("promo_flag", F.col("is_promo").cast("int"))
