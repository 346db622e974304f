"""Calendar features and the training table for the forecast model."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns, promo_flag
from shelfcast.operators.averages import baselines, row_moving_average
from shelfcast.operators.cleaning import (
    filter_sales,
    drop_null_keys,
    filter_trainable_rows,
)
from shelfcast.schemas import HISTORY_ORDER

# Default start date (inclusive) of the sales history used for forecasts and alert baselines.
PERIOD_START = dt.date(2017, 7, 1)


def with_calendar_features(sales: DataFrame) -> DataFrame:
    """Add the date parts of ``sale_date`` and the promotion flag."""
    return sales.withColumns(
        {
            "year": F.year("sale_date"),
            "day_of_month": F.dayofmonth("sale_date"),
            **calendar_columns("sale_date"),
            "is_promo": promo_flag(),
        }
    )


def build_training_table(
    history: DataFrame,
    since: dt.date | None = PERIOD_START,
    order: Sequence[str] = HISTORY_ORDER,
) -> DataFrame:
    """Return the valid rows from ``since`` onwards with calendar features and a moving average.

    The date filter is applied first, so averages restart at ``since``. Cleaning is applied last, so
    a row dropped at that step still contributes to the averages of later rows.
    """
    period_sales = drop_null_keys(filter_sales(history, since=since))
    moving_averages = row_moving_average(period_sales, order)
    return filter_trainable_rows(moving_averages).withColumns(
        calendar_columns("sale_date")
    )


def compute_period_baselines(
    history: DataFrame, since: dt.date | None = PERIOD_START
) -> DataFrame:
    """Compute each series' alert baselines from the output of :func:`build_training_table`."""
    return baselines(build_training_table(history, since))
