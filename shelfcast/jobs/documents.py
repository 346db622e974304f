"""Clean stored forecast and alert documents and publish them as tables.

A document store enforces neither a schema nor unique keys, so dates must be parsed and records
deduplicated before downstream jobs can rely on them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.rules import CRITICAL, REALTIME_SPIKE
from shelfcast.operators.alerts import deduplicate_forecasts, forecast_rejection_reason
from shelfcast.operators.keyed import join_null_safe
from shelfcast.schemas import PRODUCT_STORE_KEY
from shelfcast.sources.documents import (
    deduplicate_realtime_alerts,
    parse_forecast_documents,
)
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table, replace_atomically


def publish_forecast_snapshot(
    documents: DataFrame, forecasts_path: str, quarantine_path: str
) -> dict[str, int]:
    """Replace the forecasts with one valid document per series and day, even if there are none.

    Invalid documents are quarantined unmodified, with the first invalid field as ``reason``.
    """
    spark = documents.sparkSession
    parsed = parse_forecast_documents(
        documents.withColumn("document", F.struct(*documents.columns))
    )
    invalid = parsed.select(
        "document.*", forecast_rejection_reason().alias("reason")
    ).dropna(subset="reason")
    quarantined_count, published_count = replace_atomically(
        {
            Table(spark, quarantine_path): invalid,
            Table(spark, forecasts_path): deduplicate_forecasts(
                parse_forecast_documents(documents)
            ),
        }
    )
    return {"forecasts": published_count, "quarantined_documents": quarantined_count}


def compact_realtime_alerts(documents: DataFrame, output_path: str) -> dict[str, int]:
    """Publish deduplicated real-time alerts to a separate table, leaving the source unchanged."""
    table = Table(documents.sparkSession, output_path)
    return {"alerts": table.replace(deduplicate_realtime_alerts(documents))}


def import_realtime_alerts(documents: DataFrame, alerts_path: str) -> dict[str, int]:
    """Insert the documents' real-time alerts for windows that are not yet in the alert store."""
    table = AlertStore(documents.sparkSession, alerts_path).realtime
    alerts = deduplicate_realtime_alerts(documents).select(
        *PRODUCT_STORE_KEY,
        F.col("alert_time").alias("alert_date"),
        "total_sales",
        F.lit(REALTIME_SPIKE).alias("alert_type"),
        "message",
        F.lit(CRITICAL).alias("severity"),
    )
    if table.exists():
        alerts = join_null_safe(alerts, table.read(), table.key, "anti")
    return {"imported_alerts": table.upsert(alerts).row_count}
