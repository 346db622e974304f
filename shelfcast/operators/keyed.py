"""Per-key deduplication, top-N and joins. Deduplication and top-N reduce rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **summaries: Column
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order`` values.

    A single ``order`` column must be non-null; with several, nulls sort lowest. Rows that tie
    within a key must be exact duplicates. ``summaries`` are aggregates over all the key's rows;
    they add columns or replace existing ones.
    """
    value_cols = [name for name in rows.columns if name not in key]
    if len(order) == 1:
        # Avoiding a struct lets Spark use hash aggregation for fixed-width columns.
        latest_exprs = {name: f"max_by({name}, {order[0]})" for name in value_cols}
    else:
        struct_fields = ", ".join(dict.fromkeys([*order, *value_cols]))
        latest_exprs = {
            name: f"max(struct({struct_fields})).{name}" for name in value_cols
        }
    aggregates = {
        name: F.expr(f"{expr} AS {name}") for name, expr in latest_exprs.items()
    }
    aggregates |= {name: summary.alias(name) for name, summary in summaries.items()}
    return rows.groupBy(*key).agg(*aggregates.values())


def get_latest_rows_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows per key by ``order``, with ``recency`` 1 for the most recent.

    Spark applies the limit within each input partition first, so a key of any size sends at most
    ``limit`` rows per partition into the shuffle.
    """
    window = Window.partitionBy(*key).orderBy(*[F.desc(name) for name in order])
    ranked = rows.withColumn("recency", F.row_number().over(window))
    return ranked.where(F.col("recency") <= limit)


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on ``key`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )
