"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Training
texts are clustered per language, so a language with several registers or scripts gets a centroid
for each. Texts too far from their nearest centroid are labelled undetermined.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import run_start_mask, flatten_lists, to_list_array
from shelfcast.llm.execution import map_texts, encode_utf8
from shelfcast.llm.selection import sample_training_texts
from shelfcast.operators.partitioning import broadcast_if_small
from shelfcast.scratch import materialize_observed

UNDETERMINED = "und"

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS
_LONGEST_NGRAM = 3
_CHARACTERS_AT_ONCE = 1 << 20
_CLUSTERING_STEPS = 8

# Centroids are serialized to every task and take 256 MB at this limit.
_MAX_CENTROIDS = 1024

Vector = tuple[np.ndarray, np.ndarray]


def _extract_ngram_features(characters: str, overlap: int) -> np.ndarray:
    """Hash each n-gram that contains a letter and ends after the first ``overlap`` characters."""
    codes = np.frombuffer(characters.encode("utf-32-le"), np.uint32)
    is_letter = np.char.isalpha(codes.view("<U1"))
    symbols = np.where(is_letter, codes, np.uint32(ord(" ")))
    hashes = np.zeros(len(codes) + 1, np.uint32)
    has_letter = np.zeros(len(codes) + 1, bool)
    features = []
    for offset in range(_LONGEST_NGRAM):
        hashes = ((hashes[:-1] >> 15) ^ hashes[:-1] ^ symbols[offset:]) * np.uint32(
            0x9E3779B1
        )
        has_letter = has_letter[:-1] | is_letter[offset:]
        start = max(0, overlap - offset)
        features.append(hashes[start:][has_letter[start:]] >> (32 - _FEATURE_BITS))
    return np.concatenate(features)


def count_ngrams(text: bytes) -> Vector:
    """Return the full text's distinct features and their counts, treating non-letters as spaces."""
    characters = f" {text.decode(errors='replace').lower()} "
    if len(characters) <= _CHARACTERS_AT_ONCE:
        features = np.sort(_extract_ngram_features(characters, 0))
        run_starts = np.flatnonzero(run_start_mask(features))
        return features[run_starts].astype(np.intp), np.diff(
            run_starts, append=len(features)
        )
    counts = np.zeros(_FEATURES, np.int64)
    for start in range(0, len(characters), _CHARACTERS_AT_ONCE):
        overlap = min(start, _LONGEST_NGRAM - 1)
        chunk = characters[start - overlap : start + _CHARACTERS_AT_ONCE]
        counts += np.bincount(
            _extract_ngram_features(chunk, overlap), minlength=_FEATURES
        )
    return np.flatnonzero(counts), counts[counts > 0]


def _to_tfidf_vector(text: bytes, idf: np.ndarray) -> Vector:
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _cosine_similarities(vector: Vector, centroids: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between ``vector`` and each column of ``centroids``."""
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF over all ``texts``, weighting every ``label`` equally.

    Without class balancing, the largest language's n-grams would get the lowest weights, biasing
    predictions against it on mixed-language texts.
    """

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element at the end holds the weighted total document count.
        freqs = np.zeros(_FEATURES + 1, np.int64)
        for batch in batches:
            for text, weight in zip(batch["text"], batch["weight"].to_numpy()):
                freqs[np.append(count_ngrams(text.as_py())[0], _FEATURES)] += weight
        yield pa.record_batch(
            {"feature": np.flatnonzero(freqs), "docs": freqs[freqs > 0]}
        )

    sizes, stats = materialize_observed(
        texts.groupBy("label").count(), "language-sizes", largest=F.max("count")
    )
    # Integer weights keep the sums deterministic regardless of aggregation order.
    weight = (
        F.round((stats["largest"] or 0) / F.col("count")).cast("long").alias("weight")
    )
    weighted = texts.join(broadcast_if_small(sizes, stats["rows"]), "label").select(
        "text", weight
    )
    partial_counts = weighted.mapInArrow(count_doc_freqs, "feature long, docs long")
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow()
    )
    freqs = np.zeros(_FEATURES + 1)
    freqs[totals["feature"].to_numpy()] = totals["docs"].to_numpy()
    return (1 + np.log((1 + freqs[-1]) / (1 + freqs[:-1]))).astype(np.float32)


def _compute_centroids(vectors: list[Vector], assignments: np.ndarray) -> np.ndarray:
    """Return a matrix with one L2-normalised centroid column per non-empty cluster."""
    cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
    sums = np.zeros((_FEATURES, len(cluster_ids)), np.float32)
    for (features, weights), cluster_index in zip(vectors, cluster_indices):
        sums[features, cluster_index] += weights
    return sums / np.linalg.norm(sums, axis=0)


def _fit_spherical_kmeans(
    vectors: list[Vector], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` centroids and each vector's cosine similarity to its nearest one."""
    assignments = np.arange(len(vectors)) % count
    for _ in range(_CLUSTERING_STEPS):
        centroids = _compute_centroids(vectors, assignments)
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Nearest-centroid model. Each centroid column has a language and a maximum cosine distance."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def _identify(self, text: bytes) -> tuple[str, str, float]:
        vector = _to_tfidf_vector(text, self.idf)
        if not (len(vector[0]) and self.languages):
            return UNDETERMINED, UNDETERMINED, 0.0
        similarities = _cosine_similarities(vector, self.centroids)
        best_index = similarities.argmax()
        nearest = self.languages[best_index]
        score = min(1.0, float(similarities[best_index]))
        return (
            nearest if 1 - score <= self.radii[best_index] else UNDETERMINED,
            nearest,
            score,
        )

    def identify(self, text: Column | str) -> Column:
        """Classify the full text and return a struct of ``language``, ``nearest`` and ``score``.

        ``nearest`` is the language of the nearest centroid, with ties broken by name, and ``score``
        is the cosine similarity to that centroid. ``language`` equals ``nearest``, or ``und`` if
        the text is outside the centroid's radius. If the text is null or has no letters, or the
        model has no centroids, both are ``und`` and the score is 0.
        """
        schema = "language string, nearest string, score double"
        return map_texts(self._identify, encode_utf8(text), schema)


def fit_language_identifier(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    *,
    centroids: int = 4,
    tolerance: float = 0.6,
    max_docs: int = 1000,
    max_bytes: int = 16 << 20,
) -> LanguageIdentifier:
    """Fit up to ``centroids`` centroids per language, about one for every ten documents.

    Document frequencies are computed from all labelled rows. Centroids are fitted on a random
    sample of at most ``max_docs`` texts and ``max_bytes`` per language. A prediction is accepted
    if its cosine similarity is at least ``1 - tolerance`` times the language's training median.
    Texts without letters contribute no features, and rows with a null language are ignored.
    """
    df = docs.select(
        F.col(id_col).alias("id"),
        F.col(language_col).alias("label"),
        encode_utf8(text_col).alias("text"),
    ).where("label IS NOT NULL")
    idf = _compute_idf(df)

    def fit_language(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].to_pylist()
        vectors = [
            vector for text in texts if len((vector := _to_tfidf_vector(text, idf))[0])
        ]
        centroid_matrix = np.empty((_FEATURES, 0), np.float32)
        radius = 0.0
        if vectors:
            centroid_matrix, scores = _fit_spherical_kmeans(
                vectors, min(centroids, 1 + len(vectors) // 10)
            )
            radius = 1 - (1 - tolerance) * float(np.median(scores))
        count = centroid_matrix.shape[1]
        columns = to_list_array(
            centroid_matrix.T.ravel(), np.arange(count + 1) * _FEATURES
        )
        labels = sample["label"][:count]
        return pa.table(
            {"label": labels, "radius": np.full(count, radius), "centroid": columns}
        )

    sample = sample_training_texts(
        df.drop("label"), df.drop("text"), max_docs, max_bytes
    )
    fitted = sample.groupBy("label").applyInArrow(
        fit_language, "label string, radius double, centroid array<float>"
    )
    model = fitted.limit(_MAX_CENTROIDS + 1).toArrow().sort_by("label")
    if len(model) > _MAX_CENTROIDS:
        raise ValueError(f"the languages need more than {_MAX_CENTROIDS} centroids")
    matrix = flatten_lists(model["centroid"]).reshape(-1, _FEATURES).T.copy()
    return LanguageIdentifier(
        idf, matrix, model["label"].to_pylist(), model["radius"].to_numpy()
    )
