"""MongoDB import and export of forecasts and alerts, for front ends that read from MongoDB."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import to_utc_date, format_utc_timestamp
from shelfcast.functions.rules import REALTIME_SPIKE
from shelfcast.schemas import PRODUCT_STORE_KEY, SERIES_KEY
from shelfcast.scratch import materialize_observed, observe_metrics
from shelfcast.sources.databases import (
    COLLECTION_TABLES,
    read_collection,
    replace_collection,
)
from shelfcast.sources.tables import table_path


def import_documents(
    spark: SparkSession, database: str, data_dir: str
) -> dict[str, int]:
    """Copy both collections to Parquet tables in ``data_dir``. The tables must not exist yet."""
    report = {}
    for collection, table in COLLECTION_TABLES.items():
        documents, observation = observe_metrics(
            read_collection(spark, database, collection)
        )
        documents.write.parquet(table_path(data_dir, table))
        report[collection] = observation.get["rows"]
    return report


def export_documents(
    forecasts: DataFrame, alerts: DataFrame, database: str
) -> dict[str, int]:
    """Replace both collections with typed forecasts and alerts, writing dates as strings.

    Unlike publishing a table, replacing a collection is not atomic. Documents are materialized
    first to minimize the time that the collection is incomplete.
    """
    alert_date = F.when(
        F.col("alert_type") == REALTIME_SPIKE, format_utc_timestamp("alert_time")
    ).otherwise(to_utc_date("alert_time").cast("string"))
    exports = {
        "forecasts": forecasts.select(
            *SERIES_KEY, F.col("forecast_date").cast("string"), "predicted_sales"
        ),
        "alerts": alerts.select(
            *SERIES_KEY,
            *PRODUCT_STORE_KEY,
            alert_date.alias("alert_date"),
            "alert_type",
            "message",
            "severity"
        ),
    }
    report = {}
    for collection, df in exports.items():
        documents, metrics = materialize_observed(df, collection)
        replace_collection(documents, database, collection)
        report[collection] = metrics["rows"]
    return report
