"""Spark SQL views and functions that expose the demand rules.

After calling :func:`register_demand_views`::

    SELECT * FROM forecast_baselines;   -- forecasts with both baselines
    SELECT * FROM demand_classes;       -- classified with the registered thresholds
    SELECT * FROM classify_demand(stock_limit => 250, baseline_gate => 5, change => 0.2);
"""

from pyspark.sql import DataFrame

from shelfcast.functions.rules import DROP, NORMAL, RESTOCK, SPIKE, DemandRules

BASELINES_VIEW = "forecast_baselines"
CLASSES_VIEW = "demand_classes"

_CLASS_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION demand_class(
    demand DOUBLE, baseline DOUBLE, stock_limit DOUBLE, baseline_gate DOUBLE, change DOUBLE
) RETURNS STRING
RETURN CASE
    WHEN demand > stock_limit THEN '{RESTOCK}'
    WHEN baseline <= baseline_gate THEN '{NORMAL}'
    WHEN try_divide(demand - baseline, baseline) > change THEN '{SPIKE}'
    WHEN try_divide(demand - baseline, baseline) < -change THEN '{DROP}'
    ELSE '{NORMAL}'
END
"""

_TABLE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION classify_demand(
    stock_limit DOUBLE DEFAULT {rules.stock_limit:.17e},
    baseline_gate DOUBLE DEFAULT {rules.baseline_gate:.17e},
    change DOUBLE DEFAULT {rules.change:.17e}
) RETURNS TABLE
RETURN SELECT *,
    demand_class(predicted_sales, max_ma, stock_limit, baseline_gate, change) AS class_by_max,
    demand_class(predicted_sales, latest_ma, stock_limit, baseline_gate, change) AS class_by_latest
FROM {view}
"""


def register_demand_views(
    forecast_baselines: DataFrame, rules: DemandRules = DemandRules()
) -> DataFrame:
    """Register temporary SQL views and functions over the input, and return ``demand_classes``."""
    spark = forecast_baselines.sparkSession
    forecast_baselines.createOrReplaceTempView(BASELINES_VIEW)
    spark.sql(_CLASS_FUNCTION)
    spark.sql(_TABLE_FUNCTION.format(rules=rules, view=BASELINES_VIEW))
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {CLASSES_VIEW} AS SELECT * FROM classify_demand()"
    )
    return spark.table(CLASSES_VIEW)
