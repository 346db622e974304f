"""Detect license notices in documents using only built-in Spark functions.

Texts are split into overlapping windows of word shingles, and templates into probes that fit in a
window at any offset. MinHash LSH retrieves candidate templates whose probes are similar to a
window. Each candidate is then verified by its exact containment: the fraction of its shingles that
occur in the text around the window.

Shingles that occur in no template are excluded from a window's sketch. This can only increase the
window's similarity to a probe, and it avoids shuffling the document text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.execution import step
from shelfcast.llm.license_templates import TEMPLATES
from shelfcast.llm.selection import row_key
from shelfcast.operators.partitioning import get_shuffle_partitions
from shelfcast.session import literal_frame

SHINGLE_WORDS = 3

# Texts are split into cells of this many shingles. A window is two cells, and a probe at most one.
CELL_SIZE = 8

# All tables derived from the templates are broadcast, so the total template length is capped.
MAX_TEMPLATE_CHARACTERS = 1_000_000

_MAX_HASHES = 256


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``bands`` keys, each built from ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def for_similarity(cls, similarity: float, recall: float) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at ``similarity``.

        Rows per band are added for as long as the total hash count stays within ``_MAX_HASHES``.
        """

        def with_rows(rows: int) -> "Banding":
            return cls(
                math.ceil(math.log1p(-recall) / math.log1p(-(similarity**rows))), rows
            )

        best = with_rows(1)
        while (
            candidate := with_rows(best.rows + 1)
        ).bands * candidate.rows <= _MAX_HASHES:
            best = candidate
        return best

    def keys(self, shingles_col: str) -> Column:
        """Compute the LSH band keys for an array column of shingles."""

        def band_key(band: Column) -> Column:
            def min_hash(row: int) -> Column:
                return F.array_min(
                    F.transform(shingles_col, lambda s: F.xxhash64(s, band, F.lit(row)))
                )

            return F.xxhash64(*map(min_hash, range(self.rows)))

        return F.transform(F.sequence(F.lit(1), F.lit(self.bands)), band_key)


def _explode_shingles(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per shingle, with the index of its first word (``at``)."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = texts.withColumn("words", words).drop("text")
    tokenized = tokenized.select("*", F.posexplode_outer("words").alias("at", "word"))
    next_words = [
        F.get("words", F.col("at") + offset) for offset in range(1, SHINGLE_WORDS)
    ]
    in_bounds = tokenized.where(F.col("at") + SHINGLE_WORDS <= F.size("words"))
    return in_bounds.withColumn("shingle", F.concat_ws(" ", "word", *next_words)).drop(
        "words", "word"
    )


def _build_template_catalog(
    docs: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per template, with its shingles in text order."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_CHARACTERS} characters")
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = literal_frame(
        docs.sparkSession, rows, "template int, license string, text string"
    )
    ordered_shingles = F.expr(
        "sort_array(collect_list(struct(at, shingle))).shingle AS wording"
    )
    return step(
        _explode_shingles(texts).groupBy("template", "license").agg(ordered_shingles),
        "templates",
    )


def _build_probes(catalog: DataFrame) -> DataFrame:
    """Split templates evenly into probes of at most one cell, with cell counts before and after."""
    chunks = catalog.selectExpr(
        "*", "size(wording) AS size", f"ceil(size(wording) / {CELL_SIZE}) AS n"
    )
    chunks = chunks.selectExpr("*", "explode(sequence(0, n - 1)) AS piece")
    start = "size * piece DIV n"
    end = "size * (piece + 1) DIV n"
    return chunks.selectExpr(
        "template",
        f"array_distinct(slice(wording, int({start} + 1), int({end} - {start}))) AS shingles",
        "piece AS cells_before",
        "n - 1 - piece AS cells_after",
    )


def _min_jaccard_similarity(probe_size: int, min_containment: float) -> float:
    """Return the Jaccard similarity of a probe and a window that just meets ``min_containment``."""
    intersection_size = max(1.0, min_containment * probe_size)
    return intersection_size / (2 * CELL_SIZE + probe_size - intersection_size)


def _retrieve_candidates(
    cells: DataFrame, probes: DataFrame, banding: Banding
) -> DataFrame:
    """Find templates whose probes share a band key with a window, and the cell range to verify."""
    window_cells = cells.selectExpr(
        "doc", "explode(array(cell - 1, cell)) AS window", "found.shingle"
    )
    # Windows are small but expensive to sketch, so their partitions must not be coalesced by size.
    by_window = window_cells.repartition(
        get_shuffle_partitions(cells), "doc", "window"
    ).groupBy("doc", "window")
    windows = by_window.agg(F.flatten(F.collect_list("shingle")).alias("shingles"))
    band = F.explode(banding.keys("shingles")).alias("band")
    probe_index = probes.select("template", "cells_before", "cells_after", band)
    candidates = windows.select("doc", "window", band).join(
        F.broadcast(probe_index), "band"
    )
    # Pad the range by one cell on each side to allow for inserted words.
    return candidates.selectExpr(
        "doc",
        "template",
        "window - cells_before - 1 AS low",
        "window + cells_after + 2 AS high",
    ).distinct()


def _verify_candidates(
    candidates: DataFrame, cells: DataFrame, catalog: DataFrame, min_containment: float
) -> DataFrame:
    """Return the best match per document and template that meets ``min_containment``."""
    template_shingles = catalog.selectExpr(
        "template",
        "license",
        "size(array_distinct(wording)) AS size",
        "explode(array_distinct(wording)) AS shingle",
    )
    candidate_cells = candidates.withColumn(
        "cell", F.explode(F.sequence("low", "high"))
    )
    doc_shingles = candidate_cells.join(cells, ["doc", "cell"]).select(
        "doc", "template", "low", F.inline("found")
    )
    shared_shingles = doc_shingles.join(
        F.broadcast(template_shingles), ["template", "shingle"]
    )
    spans = shared_shingles.groupBy("doc", "template", "license", "size", "low").agg(
        F.expr("size(collect_set(shingle)) / size AS containment"),
        F.expr("min(at) AS first_word"),
        F.expr(f"max(at) + {SHINGLE_WORDS - 1} AS last_word"),
    )
    match = F.struct("license", "containment", "size", "first_word", "last_word")
    sort_key = F.struct("containment", -F.col("first_word"), -F.col("last_word"))
    verified = spans.where(F.col("containment") >= min_containment)
    return verified.groupBy("doc", "template").agg(
        F.max_by(match, sort_key).alias("match")
    )


def _drop_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Collect matches per document, dropping any that overlap a higher-ranked match.

    Overlaps occur because related licenses share wording.
    """
    is_outranked = """exists(matches, other ->
        other.first_word <= own.last_word AND own.first_word <= other.last_word
        AND (other.containment, other.size) > (own.containment, own.size))"""
    notices_expr = f"""sort_array(transform(filter(matches, own -> NOT {is_outranked}), own -> named_struct(
        'first_word', own.first_word, 'last_word', own.last_word,
        'license', own.license, 'containment', own.containment)))"""
    matches_by_doc = matches.groupBy("doc").agg(
        F.collect_list("match").alias("matches")
    )
    return matches_by_doc.select("doc", F.expr(notices_expr).alias("notices"))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find the ``templates`` (license, text) that meet ``min_containment`` in each document.

    Matching ignores case, punctuation and line breaks. The banding is chosen so that even the
    shortest probe is retrieved with probability ``recall`` from a window that meets the threshold.

    Returns one row per input row: ``id_col`` and ``notices``, an array of ``first_word``,
    ``last_word``, ``license`` and ``containment`` in text order. Each template reports its best
    match, with ties going to the earliest. Overlapping notices are resolved by highest containment,
    then longest template; ties are all kept. Null and empty texts have no notices. Rows with
    duplicate or null ids are scanned independently. Other columns are ignored.
    """
    catalog = _build_template_catalog(docs, templates)
    probes = _build_probes(catalog)
    num_valid, min_probe_size = probes.agg(
        F.count_distinct("template"), F.min(F.size("shingles"))
    ).first()
    if not 0 < num_valid == len(templates):
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )
    banding = Banding.for_similarity(
        _min_jaccard_similarity(min_probe_size, min_containment), recall
    )

    texts = docs.select(
        row_key(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    template_shingles = catalog.select(F.explode("wording").alias("shingle")).distinct()
    matched_shingles = _explode_shingles(texts).join(
        F.broadcast(template_shingles), "shingle", "semi"
    )
    by_cell = matched_shingles.groupBy(
        "doc", F.expr(f"at DIV {CELL_SIZE}").alias("cell")
    )
    cells = step(
        by_cell.agg(F.collect_set(F.struct("at", "shingle")).alias("found")), "cells"
    )

    matches = _verify_candidates(
        _retrieve_candidates(cells, probes, banding), cells, catalog, min_containment
    )
    scanned = texts.select("doc").join(
        _drop_overlapping_matches(matches), "doc", "left"
    )
    notices = F.coalesce("notices", F.array()).alias("notices")
    return scanned.select(F.col("doc.id").alias(id_col), notices)
