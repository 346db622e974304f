"""The alert store, shared by the batch jobs and the real-time monitor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import utc_midnight
from shelfcast.schemas import PRODUCT_STORE_KEY
from shelfcast.session import empty_frame
from shelfcast.storage.tables import Table

_SCHEMA = (
    "doc_id string, family string, store_nbr bigint, product_id string, store_id string, "
    "alert_time timestamp, alert_type string, message string, severity string, units double"
)


class AlertStore:
    """Stores alerts in one table per writer type, so writers can't overwrite each other's alerts.

    Each forecast run overwrites ``batch`` and each stock check overwrites ``stock``. ``realtime``
    is upserted by product, store and window. ``documents`` holds legacy alerts as they were stored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.batch = Table(spark, f"{path}/batch")
        self.realtime = Table(
            spark, f"{path}/realtime", key=[*PRODUCT_STORE_KEY, "alert_date"]
        )
        self.stock = Table(spark, f"{path}/stock")
        self.documents = Table(spark, f"{path}/documents")

    def exists(self) -> bool:
        """Return whether any of the alert tables has been published."""
        return any(
            map(Table.exists, (self.batch, self.realtime, self.stock, self.documents))
        )

    def read(self) -> DataFrame:
        """Read all alerts with a common schema; ``units`` is the predicted or observed quantity."""
        alerts = empty_frame(self.spark, _SCHEMA)
        columns = alerts.columns
        for table, alert_time, units in (
            (self.batch, utc_midnight("alert_date"), F.col("predicted_sales")),
            (self.realtime, F.col("alert_date"), F.col("total_sales").cast("double")),
            (self.stock, utc_midnight("alert_date"), F.col("forecast_units")),
            (self.documents, F.col("alert_time"), F.lit(None)),
        ):
            if table.exists():
                df = table.read().withColumns(
                    {"alert_time": alert_time, "units": units}
                )
                alerts = alerts.unionByName(df, allowMissingColumns=True).select(
                    *columns
                )
        return alerts
