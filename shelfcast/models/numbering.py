"""Encoding of product families as integer indices for the models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ordered import number_rows
from shelfcast.operators.partitioning import broadcast_if_small
from shelfcast.scratch import materialize_observed


@dataclass(frozen=True)
class FamilyNumbering:
    """A zero-based index of the ``size`` known families; unseen families map to ``size``.

    The mapping is stored as a DataFrame (``family_idx``, ``family``, ``row_count``) and applied
    with a join, so it scales to any number of families.
    """

    table: DataFrame
    size: int

    @classmethod
    def learn(cls, counts: DataFrame) -> "FamilyNumbering":
        """Index families by descending total ``row_count``, breaking ties in code point order."""
        family_counts = counts.groupBy("family").agg(
            F.sum("row_count").alias("row_count")
        )
        ranked = number_rows(
            family_counts.withColumn("rarity", -F.col("row_count")),
            [],
            ["rarity", "family"],
            "place",
        )
        indexed = ranked.selectExpr(
            "int(place - 1) AS family_idx", "family", "row_count"
        )
        table, metrics = materialize_observed(indexed, "families")
        return cls(table, metrics["rows"])

    def families(self) -> DataFrame:
        """Return each known ``family`` with its ``family_idx``."""
        return self.table.drop("row_count")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``family_idx``, if missing, to a batch or streaming DataFrame with a ``family``."""
        if "family_idx" in df.columns:
            return df
        joined = df.join(
            broadcast_if_small(self.families(), self.size), "family", "left"
        )
        return joined.withColumn(
            "family_idx", F.coalesce("family_idx", F.lit(self.size))
        )

    def listing(self) -> DataFrame:
        """Return the mapping table plus a null-family row for the unseen-family index."""
        unseen_row = self.table.sparkSession.range(1).select(
            F.lit(self.size).alias("family_idx"),
            F.lit(0).cast("bigint").alias("row_count"),
        )
        return self.table.unionByName(unseen_row, allowMissingColumns=True)
