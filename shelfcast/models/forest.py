"""Pooled random forest: a single MLlib sales model for all stores and families."""

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.cells import SalesCells
from shelfcast.models.inputs import FEATURES, with_model_features
from shelfcast.models.numbering import FamilyNumbering
from shelfcast.models.resamples import (
    get_tree_sample_stats,
    aggregate_bootstrap_samples,
)
from shelfcast.operators.cleaning import all_not_null
from shelfcast.scratch import materialize_observed, scratch_folder
from shelfcast.session import cached, run_concurrently, default_settings
from shelfcast.storage.versions import VersionedFolder

# Each tree level takes one pass over the data. Using n tasks for n * n times this many rows
# balances the work per task against the cost of merging the tasks' statistics.
_MAX_SINGLE_TASK_ROWS = 12_000

# MLlib stores a per-tree count for every row and visits the row at each level of each tree. Above
# this threshold, it is cheaper to pre-aggregate the bootstrap samples and fit each tree separately.
MAX_UNSUMMED_ROWS = 2_000_000
_SUMS_PER_TASK = 250_000

# The JVM does not JIT-compile methods over 8,000 bytes, a size that binning several features
# exceeds. This limit makes Spark fall back from whole-stage codegen to smaller methods.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Duplicate rows are shuffled as one row with a count, in chunks of at most this many rows.
_ROWS_PER_BUNDLE = 1_000

_FEATURES_COL = "_features"
_DEVIATION_COL = "_deviation"
_DRAWS_COL = "_draws"
_PREDICTION_COL = "_prediction"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters. ``features_per_split`` is ``featureSubsetStrategy``; ``auto`` uses a third."""

    trees: int = 20
    depth: int = 5
    bins: int = 40
    seed: int = 42
    features_per_split: str = "auto"


@dataclass(frozen=True)
class SalesForest:
    """A fitted random forest with its family index and last training date.

    The target is centred on ``mean``, so a tree with an empty bootstrap sample predicts the mean
    rather than 0. ``limits`` holds the minimum and maximum sales in the training data.
    If the training set was empty, ``model`` is ``None`` and all predictions are null.
    """

    model: RandomForestRegressionModel | None
    numbering: FamilyNumbering
    features: Sequence[str]
    last_date: dt.date | None = None
    mean: float | None = None
    limits: Sequence[float] = ()

    def predict(
        self, rows: DataFrame, day: str = "sale_date", name: str = "predicted_sales"
    ) -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame; null if any feature is null.

        A null or unseen family is scored with the unseen-family index, not treated as missing.
        """
        if self.model is None:
            return rows.withColumn(name, F.lit(None).cast("double"))
        features_df = with_model_features(rows, self.numbering, day)
        predictions = self.model.transform(
            _with_feature_vector(features_df, self.features, self.numbering)
        )
        # Clip to the limits, since rounding can exceed them when the mean is added back.
        min_sales, max_sales = map(F.lit, self.limits)
        clipped_sales = F.greatest(
            min_sales, F.least(max_sales, F.col(_PREDICTION_COL) + self.mean)
        )
        prediction = F.when(all_not_null(self.features), clipped_sales)
        return predictions.select(*rows.columns, prediction.alias(name))

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total squared-error reduction, or 0 without splits.

        MLlib's built-in importances weight all trees equally, however little a tree explains.
        """
        gains = {}
        if self.model is not None:
            spark = self.numbering.table.sparkSession
            model_path = scratch_folder(spark, "trees")
            self.model.save(model_path)
            nodes = spark.read.parquet(f"{model_path}/data").select("nodeData.*")
            splits = nodes.where("leftChild >= 0").groupBy("split.featureIndex")
            gains = dict(splits.agg(F.expr("sum(gain * impurityStats[0])")).collect())
        total_gain = sum(gains.values()) or 1.0
        return {
            name: gains.get(i, 0.0) / total_gain for i, name in enumerate(self.features)
        }

    def save(self, path: str) -> None:
        """Publish the model and family index as one version, replacing any forest at ``path``."""
        versions = VersionedFolder(self.numbering.table.sparkSession, path)
        part = versions.new_part()
        self.numbering.table.write.parquet(f"{versions.location(part)}/families")
        metadata = {"features": list(self.features), "families": self.numbering.size}
        if self.model is not None:
            self.model.save(f"{versions.location(part)}/trees")
            metadata |= {"mean": self.mean, "limits": self.limits}
            metadata["last_date"] = self.last_date.isoformat()
        versions.publish(part, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SalesForest":
        """Load the latest forest saved at ``path``."""
        versions = VersionedFolder(spark, path)
        metadata = versions.require_latest()
        part_path = versions.location(metadata["parts"][0])
        numbering = FamilyNumbering(
            spark.read.parquet(f"{part_path}/families"), metadata["families"]
        )
        if not numbering.size:
            return cls(None, numbering, metadata["features"])
        model = RandomForestRegressionModel.load(f"{part_path}/trees")
        last_date = dt.date.fromisoformat(metadata["last_date"])
        return cls(
            model,
            numbering,
            metadata["features"],
            last_date,
            metadata["mean"],
            metadata["limits"],
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a saved forest to :meth:`load`."""
        return VersionedFolder(spark, path).latest() is not None


def fit_forest(
    cells: SalesCells,
    features: Sequence[str] = FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> SalesForest:
    """Fit a forest on ``aggregate_lossless_cells`` output, bootstrapping the underlying rows."""
    return fit_forests(cells, features, [settings])[0]


def fit_forests(
    cells: SalesCells, features: Sequence[str], candidates: Sequence[ForestSettings]
) -> list[SalesForest]:
    """Fit one forest per candidate concurrently on the same cells."""
    numbering = FamilyNumbering.learn(cells.table)
    if not cells.size:
        return [SalesForest(None, numbering, features) for _ in candidates]

    # Round the mean so that floating-point summation order does not affect the trees.
    mean = float(f"{cells.mean_sales:.6g}")
    fit_fn = (
        _fit_on_rows if cells.row_count <= MAX_UNSUMMED_ROWS else _fit_on_aggregates
    )
    models = fit_fn(cells, features, numbering, mean, candidates)
    train_stats = cells.last_date, mean, (cells.least_sales, cells.most_sales)
    return [SalesForest(model, numbering, features, *train_stats) for model in models]


def _fit_on_rows(
    cells: SalesCells,
    features: Sequence[str],
    numbering: FamilyNumbering,
    mean: float,
    candidates: Sequence[ForestSettings],
) -> list[RandomForestRegressionModel]:
    assembled_df = _with_feature_vector(
        _expand_cells_to_rows(cells, features, numbering), features, numbering
    )
    deviation = (F.col("sales") - mean).alias(_DEVIATION_COL)
    with cached(assembled_df.select(_FEATURES_COL, deviation)) as train_df:
        regressors = [
            _build_regressor(settings, numbering.size) for settings in candidates
        ]
        fit_jobs = [partial(regressor.fit, train_df) for regressor in regressors]
        return run_concurrently(train_df.sparkSession, *fit_jobs)


def _fit_on_aggregates(
    cells: SalesCells,
    features: Sequence[str],
    numbering: FamilyNumbering,
    mean: float,
    candidates: Sequence[ForestSettings],
) -> list[RandomForestRegressionModel]:
    """Fit each tree on its aggregated bootstrap sample. Candidates reuse identical trees."""
    spark = cells.table.sparkSession
    features_df = with_model_features(cells.table, numbering)
    unique_specs = dict.fromkeys(
        spec for settings in candidates for spec in _get_tree_settings(settings)
    )
    fitted = {}
    for seed, bins in {(settings.seed, settings.bins) for settings in candidates}:
        tree_specs = [
            (i, settings)
            for i, settings in unique_specs
            if (settings.seed, settings.bins) == (seed, bins)
        ]
        sums = aggregate_bootstrap_samples(
            features_df,
            features,
            size=cells.size,
            row_count=cells.row_count,
            trees=1 + max(i for i, _ in tree_specs),
            bins=bins,
            seed=seed,
        )
        with default_settings(spark, _CODEGEN_SETTINGS):
            sums, metrics = materialize_observed(sums, "resamples")
        num_partitions = math.ceil(metrics["rows"] / _SUMS_PER_TASK)
        partitioned_df = sums.repartition(
            num_partitions, *features
        ).sortWithinPartitions(*features)
        with cached(
            _with_feature_vector(partitioned_df, features, numbering).drop(*features)
        ) as train_df:
            fit_jobs = [
                partial(_fit_tree, train_df, numbering.size, mean, *spec)
                for spec in tree_specs
            ]
            fitted.update(zip(tree_specs, run_concurrently(spark, *fit_jobs)))
    return [
        _combine_trees(spark, [fitted[spec] for spec in _get_tree_settings(settings)])
        for settings in candidates
    ]


def _get_tree_settings(settings: ForestSettings) -> list[tuple[int, ForestSettings]]:
    """Return each tree's index and settings. For a single tree, ``auto`` means all features."""
    if settings.features_per_split == "auto" and settings.trees > 1:
        settings = replace(settings, features_per_split="onethird")
    return [(i, replace(settings, trees=1)) for i in range(settings.trees)]


def _fit_tree(
    sums: DataFrame, families: int, mean: float, number: int, settings: ForestSettings
) -> RandomForestRegressionModel:
    draws, mean_sales = get_tree_sample_stats(number)
    sample_df = sums.select(
        _FEATURES_COL,
        draws.alias(_DRAWS_COL),
        F.zeroifnull(mean_sales - mean).alias(_DEVIATION_COL),
    )
    # MLlib may add a bin for zero. The minimum weight only excludes leaves with no sampled rows.
    seed = hash((settings.seed, number))
    regressor = _build_regressor(
        replace(settings, bins=settings.bins + 1, seed=seed), families
    )
    regressor.setParams(
        bootstrap=False, weightCol=_DRAWS_COL, minWeightFractionPerNode=1e-15
    )
    return regressor.fit(sample_df)


def _combine_trees(
    spark: SparkSession, single_trees: Sequence[RandomForestRegressionModel]
) -> RandomForestRegressionModel:
    """Merge single-tree forests into one model via the JVM, as PySpark has no such constructor."""
    jvm_regression = spark._jvm.org.apache.spark.ml.regression
    first_model = single_trees[0]
    gateway = spark.sparkContext._gateway
    java_trees = gateway.new_array(
        jvm_regression.DecisionTreeRegressionModel, len(single_trees)
    )
    for i, tree_model in enumerate(single_trees):
        java_trees[i] = tree_model._java_obj.trees()[0]
    model = RandomForestRegressionModel(
        jvm_regression.RandomForestRegressionModel(
            first_model.uid, java_trees, first_model.numFeatures
        )
    )
    model.set(model.numTrees, len(single_trees))
    model.set(model.maxDepth, first_model.getMaxDepth())
    return model.setFeaturesCol(_FEATURES_COL).setPredictionCol(_PREDICTION_COL)


def _expand_cells_to_rows(
    cells: SalesCells, features: Sequence[str], numbering: FamilyNumbering
) -> DataFrame:
    """Explode ``cells`` into individual rows with deterministic partitioning and ordering.

    MLlib bootstraps per partition, so this makes a seed reproducible regardless of cluster size or
    input file layout. Heavily duplicated rows are spread across partitions in chunks to avoid skew.
    """
    num_partitions = math.ceil(math.sqrt(cells.row_count / _MAX_SINGLE_TASK_ROWS))
    key_cols = [*features, "sales", "first_row", "row_count"]
    chunk_starts = F.explode(F.expr(f"sequence(1L, row_count, {_ROWS_PER_BUNDLE}L)"))
    chunks = (
        with_model_features(cells.table, numbering)
        .withColumn("first_row", chunk_starts)
        .select(*key_cols)
    )
    last_row = F.least(F.col("first_row") + _ROWS_PER_BUNDLE - 1, "row_count")
    row_numbers = F.explode(F.sequence("first_row", last_row))
    return (
        chunks.repartition(num_partitions, *key_cols)
        .sortWithinPartitions(*key_cols)
        .select("*", row_numbers)
    )


def _build_regressor(settings: ForestSettings, families: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol=_FEATURES_COL,
        labelCol=_DEVIATION_COL,
        predictionCol=_PREDICTION_COL,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=max(settings.bins, families),
        featureSubsetStrategy=settings.features_per_split,
        seed=settings.seed,
    )


def _with_feature_vector(
    df: DataFrame, features: Sequence[str], numbering: FamilyNumbering
) -> DataFrame:
    """Assemble the feature vector, marking ``family_idx`` as categorical.

    Only known families are declared, since MLlib rejects more categories than training rows.
    At each split, an unseen family therefore follows the branch with the most families.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": numbering.size}}
    family_idx = (
        F.col("family_idx").cast("double").alias("family_idx", metadata=metadata)
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=_FEATURES_COL, handleInvalid="keep"
    )
    return assembler.transform(df.withColumn("family_idx", family_idx))
