"""Cluster near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

Bucket members are compared only with the bucket's hub (its smallest id), so a bucket of n costs
n - 1 comparisons. This resolves nearly every bucket. However, two members can be similar to each
other but not to the hub, so a bucket remains unresolved (``contested``) if its non-hub members span
multiple clusters. Those that could still link are compared exactly, so no link between two members
of a bucket is missed.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.execution import materialize_and_count, map_texts, step, encode_utf8
from shelfcast.llm.minhash import SKETCH_SCHEMA, MinHasher
from shelfcast.llm.selection import row_key, select_rows_by_key
from shelfcast.llm.set_tiles import find_links_within_groups, meets_jaccard_threshold
from shelfcast.operators.lookup import prefilter_by_keys
from shelfcast.session import cached


def _find_multi_cluster_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-cluster buckets with their hub, and the row count."""
    buckets = members.groupBy("bucket").agg(
        F.min("doc").alias("hub"),
        F.expr("min(component) < max(component) AS contested"),
    )
    with cached(buckets.where("contested").drop("contested")) as hubs:
        prefiltered = prefilter_by_keys(members.drop("hub"), hubs, ["bucket"])
        return materialize_and_count(prefiltered.join(hubs, "bucket"), "members")


def _build_shingle_sets(
    texts: DataFrame, members: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Build each member's full shingle set, prefiltering so that few other texts are shuffled."""
    member_texts = prefilter_by_keys(texts, members, ["doc"]).join(
        members.select("doc").distinct(), "doc", "semi"
    )
    hashes = map_texts(
        lambda text: hasher.shingle_hashes(text).view(np.int64),
        F.col("text"),
        "array<long>",
    )
    shingle_sets = step(
        member_texts.select("doc", hashes.alias("shingles")), "shingle-sets"
    )
    return shingle_sets.where("size(shingles) > 0")


def _verify_candidate_edges(
    candidates: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the member-to-hub edges whose exact Jaccard similarity meets ``threshold``."""
    edges = candidates.select("doc", "hub").distinct()
    pairs = edges.join(shingle_sets, "doc").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    intersection_size = F.size(F.array_intersect("shingles", "hub_shingles")).cast(
        "long"
    )
    size_sum = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.where(
        meets_jaccard_threshold(intersection_size, size_sum, threshold)
    ).select("doc", "hub")


def _relabel_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.drop("component").join(
        components.toDF("doc", "component"), "doc", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc"))


def _filter_linkable_members(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the members that share enough shingles with other clusters to possibly link to one.

    Boilerplate fills buckets with otherwise unrelated documents. Counting the shingles each shares
    with all other clusters combined prunes them in linear time, with no false negatives.
    """
    candidates = members.select("doc", "component").distinct().join(shingle_sets, "doc")
    shingles = candidates.selectExpr(
        "doc", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) < max(component) AS several")
    )
    with cached(shingle_flags.where("several").select("shingle")) as shared_shingles:
        counts = (
            shingles.join(shared_shingles, "shingle", "semi")
            .groupBy("doc", "size")
            .count()
        )
        linkable = counts.where(
            meets_jaccard_threshold(
                F.col("count"), F.col("size") + F.col("count"), threshold
            )
        )
        return members.join(step(linkable.select("doc"), "linkable"), "doc", "semi")


def _cluster_shingle_sets(
    sketches: DataFrame, texts: DataFrame, hasher: MinHasher, threshold: Fraction
) -> DataFrame:
    """Find the connected components of distinct shingle sets, each represented by one document."""
    members, _ = _find_multi_cluster_buckets(
        sketches.selectExpr("explode(buckets) AS bucket", "doc", "doc AS component")
    )
    shingle_sets = _build_shingle_sets(texts, members, hasher)
    candidates = members.where("doc != hub")
    components = connected_components(
        _verify_candidate_edges(candidates, shingle_sets, threshold)
    )

    unresolved, num_unresolved = _find_multi_cluster_buckets(
        _relabel_components(candidates, components)
    )
    if num_unresolved:
        unresolved, num_unresolved = _find_multi_cluster_buckets(
            _filter_linkable_members(unresolved, shingle_sets, threshold)
        )
    if not num_unresolved:
        return components
    groups = unresolved.select("hub", "doc", "component").distinct()
    return connected_components(
        components.union(find_links_within_groups(groups, shingle_sets, threshold))
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking shingle sets with Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``id_col`` (an integer), ``n_shingles``, ``component_id`` (the
    smallest reachable id), ``kept`` and ``row_key``. Other columns are ignored. Identical shingle
    sets are deduplicated first, so each is bucketed only once. Texts that are null or have no words
    are never linked. Neither are rows with a null id, which are kept with a null component.
    Duplicate rows get the same result. If different texts share an id, the clusters represented by
    that id are merged.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"),
        encode_utf8(text_col).alias("text"),
        row_key(id_col, text_col).alias("row_key"),
    )
    sketch = map_texts(hasher.sketch, F.col("text"), SKETCH_SCHEMA)
    sketched = texts.select("doc", "row_key", sketch.alias("sketch"))
    sketches = step(sketched.select("doc", "row_key", "sketch.*"), "sketches")

    can_link = F.expr("size > 0 AND doc IS NOT NULL")
    by_set = sketches.where(can_link).groupBy("digest", "size", "buckets")
    distinct_sets = step(by_set.agg(F.min("doc").alias("doc")), "distinct-sets")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    components = _cluster_shingle_sets(
        distinct_sets, texts.drop("row_key"), hasher, exact_threshold
    )

    clusters = _relabel_components(distinct_sets, components).select(
        "digest", "component"
    )
    clustered = sketches.where(can_link).join(clusters, "digest")
    singletons = sketches.where(~can_link).withColumn("component", F.col("doc"))
    return clustered.unionByName(singletons).select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.expr("doc <=> component AS kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: MinHasher = MinHasher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows :func:`find_near_duplicates` keeps, unchanged. Duplicate rows appear once."""
    retained = find_near_duplicates(docs, threshold, hasher, id_col, text_col).where(
        "kept"
    )
    return select_rows_by_key(
        docs, step(retained.select("row_key"), "kept-rows"), id_col, text_col
    )
