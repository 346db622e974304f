"""Score streaming sales with a saved model to find where demand deviates from the prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numbers import finite_or_null
from shelfcast.models.cells import aggregate_lossless_cells
from shelfcast.models.forest import ForestSettings, SalesForest, fit_forest
from shelfcast.operators.cleaning import filter_trainable_rows
from shelfcast.storage.tables import Table
from shelfcast.streaming.runner import StreamOptions, start_foreach_batch


def train_if_missing(
    history: DataFrame, model_path: str, settings: ForestSettings = ForestSettings()
) -> None:
    """Train a forest on ``history`` and save it, unless a saved model already exists."""
    if not SalesForest.is_saved(history.sparkSession, model_path):
        cells = aggregate_lossless_cells(filter_trainable_rows(history), "onpromotion")
        fit_forest(cells, settings=settings).save(model_path)


def score_updates(updates: DataFrame, forest: SalesForest) -> DataFrame:
    """Return each update's prediction and residual (actual minus predicted sales)."""
    residual = finite_or_null("sales") - F.col("predicted_sales")
    scored = forest.predict(updates)
    return scored.select(
        "update_id", "sales", "predicted_sales", residual.alias("residual")
    )


def start_scoring(
    updates: DataFrame, model_path: str, table_path: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a table with one score per update, deduplicating redelivered updates."""
    spark = updates.sparkSession
    scores = score_updates(updates, SalesForest.load(spark, model_path))
    table = Table(spark, table_path, key=["update_id"])
    table.create_if_missing(scores.schema)
    return start_foreach_batch(
        scores, lambda batch, _: table.upsert(batch.distinct()), options
    )
