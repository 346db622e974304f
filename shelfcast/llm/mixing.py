"""Temperature-based sampling of corpus sources within a token budget.

A source's weight is its token share raised to an exponent between 0 (uniform) and 1 (proportional
to size), then normalised. Its documents are hashed into blocks, and each epoch reads the blocks in
a new random order until the source's token quota is reached. Only the small block table needs a
source-wide ordering, so a source of any size is distributed across many tasks.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.execution import materialize_and_count, step
from shelfcast.operators.partitioning import broadcast_if_small

_BISECTION_STEPS = 50

# Cumulative sums over a source's blocks are split into 2 ** _BLOCK_GROUP_BITS window partitions.
_BLOCK_GROUP_BITS = 10


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Find the value nearest ``end`` that satisfies ``predicate``, which must hold at ``start``."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        midpoint = (start + end) / 2
        start, end = (midpoint, end) if predicate(midpoint) else (start, midpoint)
    return start


@dataclass(frozen=True)
class MixtureSettings:
    """Sampling constraints for a source mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of the uniform distribution's
    entropy. No source is read more than ``max_epochs`` times; this limit takes precedence if the
    two conflict. ``budget`` is in tokens and defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must lie between 0 and 1, and the limits be positive"
            )

    def exponent(self, tokens: np.ndarray, source_counts: np.ndarray) -> float:
        """Compute the exponent given ``source_counts[i]`` sources of ``tokens[i]`` tokens each."""
        total_tokens = float(source_counts @ tokens)
        budget = total_tokens if self.budget is None else self.budget
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"the corpus can't fill the budget in {self.max_epochs} epochs"
            )

        def get_weights(exponent: float) -> np.ndarray:
            raw_weights = (tokens / total_tokens) ** exponent
            return raw_weights / (source_counts @ raw_weights)

        def meets_min_entropy(exponent: float) -> bool:
            entropy = -source_counts @ (
                get_weights(exponent) * np.log(get_weights(exponent))
            )
            return entropy >= self.entropy * math.log(source_counts.sum())

        def meets_epoch_limit(exponent: float) -> bool:
            return (get_weights(exponent) * budget / tokens).max() <= self.max_epochs

        return max(
            _bisect_boundary(meets_min_entropy, 0.0, 1.0),
            _bisect_boundary(meets_epoch_limit, 1.0, 0.0),
        )


def estimate_token_count(text: Column | str) -> Column:
    """Estimate tokens as the word count plus one end-of-text token. Null text counts as one."""
    word_count = F.regexp_count(
        F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    return word_count.cast("long") + 1


def compute_source_quotas(totals_df: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Add ``weight`` and ``quota`` (in tokens) to a table of each source's ``total`` tokens."""
    # Safe to collect: sources totalling n tokens have fewer than sqrt(2n) distinct sizes.
    histogram = totals_df.groupBy("total").count().toArrow().sort_by("total")
    tokens = histogram["total"].to_numpy().astype(float)
    source_counts = histogram["count"].to_numpy()
    exponent = settings.exponent(tokens, source_counts) if len(histogram) else 1.0
    budget = float(
        source_counts @ tokens if settings.budget is None else settings.budget
    )
    weight = F.pow("total", F.lit(exponent)) / (
        float(source_counts @ tokens**exponent) or 1.0
    )
    # The tolerance keeps floating-point error from rounding an integer quota down by one token.
    return totals_df.withColumns(
        {"weight": weight, "quota": F.floor(weight * budget * (1 + 1e-14))}
    )


def _exclusive_cumsum(value_col: str, partition_cols: list[str], *order: str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _assign_block_epochs(blocks_df: DataFrame, seed: int) -> DataFrame:
    """Return the epochs in which each block is read, with its token offsets within the source."""
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("quota") / F.col("total")).cast("int") - 1
    )
    schedule_df = blocks_df.where("quota > 0").withColumn("epoch", F.explode(epochs))
    schedule_df = schedule_df.withColumn(
        "turn", F.xxhash64("source", "block", "epoch", F.lit(seed))
    )
    schedule_df = schedule_df.withColumn(
        "shelf", F.shiftright("turn", 64 - _BLOCK_GROUP_BITS)
    )
    group_cols = ["source", "epoch", "shelf"]
    groups_df = schedule_df.groupBy(*group_cols).agg(F.sum("tokens").alias("tokens"))
    groups_df = groups_df.select(
        *group_cols,
        _exclusive_cumsum("tokens", group_cols[:2], "shelf").alias("shelved"),
    )
    offset = F.col("shelved") + _exclusive_cumsum("tokens", group_cols, "turn", "block")
    schedule_df = schedule_df.join(groups_df, group_cols).withColumn(
        "start", F.expr("epoch * total") + offset
    )
    sampled_blocks = schedule_df.where("start < quota").groupBy("source", "block")
    return sampled_blocks.agg(
        F.collect_list(F.struct("epoch", "start")).alias("visits")
    )


def mix_sources(
    docs_df: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    tokens: Column | None = None,
    *,
    columns: Sequence[str] = ("*",),
    block_tokens: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Sample a mixture of sources, returning one row per sampled document and epoch.

    Each row has ``doc`` (a struct of the input's ``columns``), ``n_tokens``, ``epoch``, the source's
    ``weight``, and ``position``. Sorting by ``position`` interleaves the sources by weight. Each
    source stops before the first document that would exceed its quota, so the budget is never
    exceeded, and the sample counts of any two documents in a source differ by at most one.

    ``tokens`` defaults to :func:`estimate_token_count` of the text; counts that are null or below
    one are set to one. Null is treated as a separate source. Duplicate rows and rows with a null id
    are treated as ordinary documents. The result is deterministic for a given ``seed``, regardless
    of input partitioning.
    """
    token_count = (
        estimate_token_count(text_col) if tokens is None else tokens.cast("long")
    )
    prepared_df = docs_df.select(
        F.struct(*columns).alias("doc"),
        F.coalesce(F.concat(F.lit(":"), F.col(source_col)), F.lit("")).alias("source"),
        F.xxhash64(id_col, text_col, F.lit(seed)).alias("draw"),
        F.greatest(token_count, F.lit(1)).alias("n_tokens"),
    )
    sizes_df = step(prepared_df.drop("doc"), "document-sizes")
    totals_df = sizes_df.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    totals_df, num_sources = materialize_and_count(totals_df, "source-totals")
    quotas_df = broadcast_if_small(
        compute_source_quotas(totals_df, settings), num_sources
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        block_id = F.pmod("draw", F.ceil(F.col("total") / block_tokens))
        return df.join(quotas_df, "source").withColumn("block", block_id)

    blocks_df = assign_blocks(sizes_df).groupBy("source", "block", "total", "quota")
    blocks_df = step(blocks_df.agg(F.sum("n_tokens").alias("tokens")), "blocks")
    schedule_df = step(_assign_block_epochs(blocks_df, seed), "block-visits")
    offset_in_block = _exclusive_cumsum("n_tokens", ["source", "block"], "draw")
    scheduled_docs_df = (
        assign_blocks(prepared_df)
        .join(schedule_df, ["source", "block"])
        .withColumn("within", offset_in_block)
    )
    sampled_df = scheduled_docs_df.select("*", F.inline("visits")).where(
        "start + within + n_tokens <= quota"
    )
    return sampled_df.selectExpr(
        "doc",
        "n_tokens",
        "epoch",
        "weight",
        "(start + within + n_tokens / 2) / quota AS position",
    )
