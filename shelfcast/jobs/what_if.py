"""Batch scoring of what-if scenarios.

Planners ask what a series would sell on a date, with or without a promotion. The chain-wide forest
can't distinguish between stores, so a separate model is trained for each requested series.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.what_if import predict_per_series, has_enough_history
from shelfcast.scratch import observe_metrics
from shelfcast.storage.tables import Table


def publish_answers(
    history: DataFrame, scenarios: DataFrame, output_path: str, seed: int = 42
) -> dict[str, int]:
    """Replace the output with per-series forest predictions; return scenario counts by outcome."""
    predictions, observation = observe_metrics(
        predict_per_series(history, scenarios, seed=seed),
        answered=F.count("predicted_sales"),
        refused_for_short_history=F.count_if(~has_enough_history()),
        without_date=F.count_if(has_enough_history() & F.col("target_date").isNull()),
    )
    Table(history.sparkSession, output_path).replace(predictions)
    report = observation.get
    return {"scenarios": report.pop("rows"), **report}
