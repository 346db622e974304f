"""Feature engineering for the pooled models, shared by training and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns
from shelfcast.models.numbering import FamilyNumbering

CALENDAR_FEATURES = ("day_of_year", "day_of_week", "month")
FEATURES = (*CALENDAR_FEATURES, "family_idx", "onpromotion")


def with_model_features(
    df: DataFrame, numbering: FamilyNumbering, date_col: str = "sale_date"
) -> DataFrame:
    """Add the family index and the calendar features derived from ``date_col``."""
    return numbering.encode(df).withColumns(calendar_columns(date_col))


def encode_updates(updates: DataFrame, numbering: FamilyNumbering) -> DataFrame:
    """Drop updates missing a date or promotion count, deduplicate, and add a ``features`` array."""
    columns = ["update_id", "sale_date", "family", "onpromotion", "sales"]
    valid_updates = (
        updates.dropna(subset=["sale_date", "onpromotion"]).select(*columns).distinct()
    )
    features = F.array(*FEATURES).cast("array<double>").alias("features")
    return with_model_features(valid_updates, numbering).select(
        "update_id", "family_idx", features, "sales"
    )
