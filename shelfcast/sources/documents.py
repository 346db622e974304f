"""Read forecast and alert documents from a schemaless store that stores dates as strings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_date, parse_utc_timestamp, utc_midnight
from shelfcast.functions.rules import REALTIME_SPIKE
from shelfcast.operators.keyed import newest
from shelfcast.schemas import PRODUCT_STORE_KEY, TABLE_SCHEMAS
from shelfcast.session import empty_frame
from shelfcast.sources.tables import read_parquet_table, read_table
from shelfcast.storage import files
from shelfcast.storage.alert_store import AlertStore
from shelfcast.storage.tables import Table

log = logging.getLogger(__name__)

# Maximum number of digits guaranteed to fit in a 64-bit integer.
_MAX_DIGITS = 18


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecasts from ``data_dir`` and parse them with :func:`parse_forecast_documents`."""
    return parse_forecast_documents(read_table(spark, data_dir, "stored_forecasts"))


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read alerts from ``data_dir`` and parse them with :func:`parse_alert_documents`."""
    return parse_alert_documents(read_table(spark, data_dir, "stored_alerts"))


def read_forecasts_at(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed forecasts from a published table or Parquet documents (empty if missing)."""
    table = Table(spark, path)
    if table.exists():
        return _as_documents(table.read())
    return parse_forecast_documents(_read_documents_at(spark, path, "stored_forecasts"))


def read_alerts_at(spark: SparkSession, path: str) -> DataFrame:
    """Read parsed alerts from an alert store or Parquet documents (empty if missing)."""
    store = AlertStore(spark, path)
    if store.exists():
        return store.read()
    return parse_alert_documents(_read_documents_at(spark, path, "stored_alerts"))


def _read_documents_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    if files.exists(spark, path):
        return read_parquet_table(spark, path, name)
    log.warning("nothing is stored at %s; going on without", path)
    return empty_frame(spark, TABLE_SCHEMAS[name])


def parse_forecast_documents(documents: DataFrame) -> DataFrame:
    """Parse ``forecast_date`` as a date. Unparseable values become null."""
    return documents.withColumn("forecast_date", parse_date(F.col("forecast_date")))


def _as_documents(snapshot: DataFrame) -> DataFrame:
    """Convert a published forecast table to the :func:`parse_forecast_documents` output schema.

    All rows were written at once, so the generated IDs sort by date, store and family.
    """
    doc_id = F.format_string(
        "%s/%020d/%s", F.col("forecast_date").cast("string"), "store_nbr", "family"
    )
    return snapshot.select(
        doc_id.alias("doc_id"),
        "store_nbr",
        "family",
        "forecast_date",
        "predicted_sales",
    )


def parse_alert_documents(documents: DataFrame) -> DataFrame:
    """Add a UTC ``alert_time`` column, which is null if ``alert_date`` is unparseable.

    Real-time alerts are stored with a timestamp and batch alerts with a date. For batch alerts,
    ``alert_date`` is parsed as that date and ``alert_time`` is midnight UTC.
    """
    raw_date = F.col("alert_date")
    alert_date = parse_date(raw_date)
    alert_time = F.coalesce(utc_midnight(alert_date), parse_utc_timestamp(raw_date))
    return documents.withColumns({"alert_date": alert_date, "alert_time": alert_time})


def deduplicate_realtime_alerts(documents: DataFrame) -> DataFrame:
    """Deduplicate real-time alerts by product, store and window, counting stored ``copies``.

    Keeps the alert with the highest total, breaking ties by the most recently stored. The total is
    the first number in the message.
    """
    digits = F.regexp_extract("message", "[0-9]+", 0)
    total = F.when(F.length(digits).between(1, _MAX_DIGITS), digits.try_cast("bigint"))
    alerts = documents.where(F.col("alert_type") == REALTIME_SPIKE).select(
        *PRODUCT_STORE_KEY,
        parse_utc_timestamp(F.col("alert_date")).alias("alert_time"),
        "doc_id",
        total.alias("total_sales"),
        "message",
    )
    return newest(
        alerts.where(F.col("alert_time").isNotNull()),
        [*PRODUCT_STORE_KEY, "alert_time"],
        ["total_sales", "doc_id"],
        copies=F.count("*"),
    )
