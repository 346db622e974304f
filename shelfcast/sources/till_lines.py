"""Parse raw point-of-sale (POS) JSON lines into sale events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_timestamp
from shelfcast.functions.fields import expand_struct

STATUS_OK = "ok"

# Read the timestamp as a string, because Spark's JSON parser would apply the session time zone.
_LINE_SCHEMA = "timestamp string, product_id string, store_id string, sales int, _unreadable string"
_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_unreadable"}


def parse_till_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_time``, ``product_id``, ``store_id``, ``sales`` and ``status`` to raw lines.

    Supports batch and streaming input and never drops rows. Missing or invalid fields are null;
    ``sales`` must be a 32-bit JSON integer. ``status`` is the first of ``not_object``,
    ``no_timestamp``, ``no_sales`` and ``no_id`` that applies, or ``ok``.
    """
    # The parser flags both malformed JSON and invalid fields, so reparse only the ambiguous lines.
    is_object = F.expr(
        "_unreadable IS NULL AND timestamp IS NOT NULL OR json_object_keys(line) IS NOT NULL"
    )
    fields = {
        "event_time": parse_iso_timestamp(F.col("timestamp")),
        "product_id": F.col("product_id"),
        "store_id": F.col("store_id"),
        "sales": F.col("sales"),
        "_is_object": F.lit(True),
    }
    event = F.struct(
        *[F.when(is_object, value).alias(name) for name, value in fields.items()]
    )
    status = (
        F.when(F.col("_is_object").isNull(), "not_object")
        .when(F.col("event_time").isNull(), "no_timestamp")
        .when(F.col("sales").isNull(), "no_sales")
        .when(F.col("product_id").isNull() | F.col("store_id").isNull(), "no_id")
        .otherwise(STATUS_OK)
    )
    return (
        lines.select(
            "*", expand_struct(F.from_json("line", _LINE_SCHEMA, _JSON_OPTIONS))
        )
        .select(*lines.columns, expand_struct(event))
        .withColumn("status", status)
        .drop("_is_object")
    )
