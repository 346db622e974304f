"""KPIs and selector options.

All exact KPIs derive from :func:`compute_series_totals`, so the history is scanned once and distinct
values are counted over one row per series rather than over every sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numbers import sum_or_zero, nan_safe_sum, format_whole_units
from shelfcast.operators.cleaning import drop_null_keys
from shelfcast.operators.ordered import number_rows
from shelfcast.schemas import SERIES_KEY
from shelfcast.scratch import materialize

# Drill-down levels below the overall total and their grouping columns, ordered by grouping id.
LEVELS = {"series": SERIES_KEY, "store": ("store_nbr",), "family": ("family",)}

# 2**14 HyperLogLog registers give distinct counts a standard error below 1%.
SKETCH_BITS = 14


def compute_series_totals(history: DataFrame) -> DataFrame:
    """Compute row count, total sales and date range per store and family, including null keys."""
    return history.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        nan_safe_sum("sales").alias("total_sales"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        F.min("id").alias("first_id"),
    )


def _kpi_aggregates() -> list[Column]:
    return [
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("total_sales").alias("total_sales"),
        F.count_distinct("store_nbr").alias("stores"),
        F.count_distinct("family").alias("families"),
    ]


def compute_overall_kpis(series_totals: DataFrame) -> DataFrame:
    """Return one row of overall KPIs: total sales (also as text) and row, family and store counts."""
    return series_totals.agg(*_kpi_aggregates()).select(
        "row_count",
        "total_sales",
        format_whole_units("total_sales").alias("total_sales_text"),
        "families",
        "stores",
    )


def compute_kpis_by_level(series_totals: DataFrame) -> DataFrame:
    """Compute KPIs at the overall, store, family and series levels."""
    valid_series = series_totals.dropna(subset=list(SERIES_KEY))
    level = F.lit(list(LEVELS))[F.grouping_id().cast("int")].alias("level")
    subtotals = valid_series.groupingSets(list(LEVELS.values()), *SERIES_KEY).agg(
        level, *_kpi_aggregates()
    )
    # Aggregate the overall total separately: a grouping set would return no row for an empty history.
    overall = valid_series.agg(F.lit("all").alias("level"), *_kpi_aggregates())
    kpis = subtotals.unionByName(overall, allowMissingColumns=True)
    return kpis.select(
        "level", *SERIES_KEY, "row_count", "total_sales", "stores", "families"
    )


def get_selector_choices(series_totals: DataFrame) -> DataFrame:
    """Return the distinct stores and families, each numbered in order of first appearance."""
    choices = (
        series_totals.select(
            "first_id", *[F.col(name).cast("string") for name in SERIES_KEY]
        )
        .unpivot("first_id", list(SERIES_KEY), "dimension", "choice")
        .where(F.col("choice").isNotNull())
        .groupBy("dimension", "choice")
        .agg(F.min("first_id").alias("first_id"))
    )
    numbered = number_rows(
        materialize(choices, "choices"),
        ["dimension"],
        ["first_id", "choice"],
        "list_position",
    )
    return numbered.drop("first_id")


def estimate_monthly_kpis(history: DataFrame) -> DataFrame:
    """Compute KPIs per month and for ``all``, with approximate store, family and series counts.

    Row counts and sales are exact. For each distinct count, only one HyperLogLog sketch per month
    and partition is shuffled; the overall row merges the monthly sketches.
    """
    sketch_columns = {
        "stores": ["store_nbr"],
        "families": ["family"],
        "series": SERIES_KEY,
    }
    monthly_sketches = (
        drop_null_keys(history)
        .groupBy(F.trunc("sale_date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            nan_safe_sum("sales").alias("total_sales"),
            *[
                F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_BITS).alias(name)
                for name, columns in sketch_columns.items()
            ],
        )
    )
    aggregates = [
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero("total_sales").alias("total_sales"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ],
    ]
    period = F.format_string("%04d-%02d", F.year("month"), F.month("month")).alias(
        "period"
    )
    overall = monthly_sketches.agg(F.lit("all").alias("period"), *aggregates)
    return monthly_sketches.groupBy(period).agg(*aggregates).unionByName(overall)
