"""Comparison of a fixed threshold with the distribution of the values it applies to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of an approximate quantile is at most the group size divided by this number.
ACCURACY = 2000


def compute_threshold_profile(
    df: DataFrame, group_col: str, value_col: str, threshold: float
) -> DataFrame:
    """Compute exact counts, the maximum and approximate quantiles of ``value_col`` per group.

    The quantiles come from mergeable sketches, so a whole group is never held in memory.
    """
    approx_quantiles = F.percentile_approx(
        value_col, list(QUANTILES.values()), ACCURACY
    )
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(value_col) > threshold).alias("over_threshold"),
        F.max(value_col).alias("maximum"),
        *[approx_quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )
