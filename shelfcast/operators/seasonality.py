"""Weekly and monthly patterns in sales, and the effect of promotions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import SATURDAY, SUNDAY, count_distinct_days
from shelfcast.schemas import SERIES_KEY


def compute_weekday_pattern(sales: DataFrame) -> DataFrame:
    """Compute mean daily sales per series and weekday, and the ratio to the series' daily mean."""
    series_window = Window.partitionBy(*SERIES_KEY)
    mean_sales = F.col("units") / F.col("day_count")
    series_mean = F.sum("units").over(series_window) / F.sum("day_count").over(
        series_window
    )
    return (
        sales.groupBy(
            *SERIES_KEY,
            F.dayofweek("sale_date").alias("day_of_week"),
            F.year("sale_date")
        )
        .agg(
            count_distinct_days("sale_date").alias("day_count"),
            F.sum("sales").alias("units"),
        )
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "day_of_week")
        .agg(F.sum("day_count").alias("day_count"), F.sum("units").alias("units"))
        .withColumns(
            {
                "mean_sales": mean_sales,
                "weekday_index": F.try_divide(mean_sales, series_mean),
            }
        )
        .drop("units")
    )


def compute_monthly_pattern(sales: DataFrame) -> DataFrame:
    """Compute total sales, daily mean and month-over-month growth per series and calendar month."""
    month_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_mean = F.when(is_consecutive, F.lag("daily_mean").over(month_window))
    return (
        sales.groupBy(*SERIES_KEY, F.trunc("sale_date", "month").alias("month_start"))
        .agg(
            F.sum("sales").alias("total_sales"),
            count_distinct_days("sale_date").alias("day_count"),
        )
        .withColumn("daily_mean", F.col("total_sales") / F.col("day_count"))
        .withColumn("growth_ratio", F.try_divide("daily_mean", previous_mean))
    )


def compute_promotion_lift(sales: DataFrame) -> DataFrame:
    """Compare promo sales per family and weekday with non-promo sales on that day and on weekends."""
    promo_sales = F.when(F.col("onpromotion") > 0, F.col("sales"))
    non_promo_sales = F.when(F.col("onpromotion") <= 0, F.col("sales"))

    def sum_over_weekend(value_col: str) -> Column:
        weekend_value = F.when(
            F.col("day_of_week").isin(SATURDAY, SUNDAY), F.col(value_col)
        )
        return F.sum(weekend_value).over(Window.partitionBy("family"))

    return (
        sales.groupBy("family", F.dayofweek("sale_date").alias("day_of_week"))
        .agg(
            F.count(promo_sales).alias("promo_rows"),
            F.count(non_promo_sales).alias("plain_rows"),
            F.avg(promo_sales).alias("promo_mean"),
            F.avg(non_promo_sales).alias("plain_mean"),
            F.sum(non_promo_sales).alias("plain_units"),
        )
        .withColumns(
            {
                "lift": F.try_divide("promo_mean", "plain_mean"),
                "weekend_plain_mean": F.try_divide(
                    sum_over_weekend("plain_units"), sum_over_weekend("plain_rows")
                ),
            }
        )
        .withColumn("beats_weekend", F.col("promo_mean") > F.col("weekend_plain_mean"))
        .drop("plain_units")
    )
