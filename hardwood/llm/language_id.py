"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over its character n-grams. Each
language has several centroids to cover different scripts and styles. The centroid with the highest
cosine similarity determines the language, and texts far from every centroid are rejected.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, floor, isnotnull, log2, sqrt, when

from hardwood.llm.arrays import flatten_lists, to_padded_matrix
from hardwood.llm.char_ngrams import CharNgrams, sample_texts, text_hash
from hardwood.llm.rows import apply_row_udf, staging, text_bytes, expand_struct

UNDETERMINED = "und"

_CLUSTERING_STEPS = 20


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF vectorizer that converts texts to sparse unit vectors."""

    ngrams: CharNgrams
    idf: np.ndarray

    def vector(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the text's hash buckets, their weights, and its total n-gram count."""
        buckets, counts = self.ngrams.count(text)
        weights = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(buckets)
        return buckets, weights / np.sqrt(weights @ weights), int(counts.sum())


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier. ``centroids`` has one column per entry of ``languages``.

    ``usual`` holds a baseline curve for each language: the mean cosine similarity of its training
    texts as a function of the square root of their n-gram count. This accounts for short texts
    being further from every centroid.
    """

    tf_idf: TfIdf
    languages: list[str]
    centroids: np.ndarray
    usual: dict[str, np.ndarray]

    def nearest(self, text: bytes) -> tuple[str, float, int]:
        """Return the nearest centroid's language and similarity, and the text's n-gram count."""
        buckets, weights, ngram_count = self.tf_idf.vector(text)
        cosines = weights @ self.centroids.take(buckets, axis=0)
        best = cosines.argmax()
        return self.languages[best], min(float(cosines[best]), 1.0), ngram_count


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_docs_per_language: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    IDF weights and baseline similarities are computed from all of those rows. Centroids are fitted
    on at most ``max_docs_per_language`` distinct, untruncated texts per language. Each centroid
    uses 128 KB in every task, so more than ``max_languages`` labels raises ``ValueError``.
    """
    docs = docs.filter(isnotnull("lang") & _has_letter()).select("lang", "text")
    ngrams = CharNgrams(shortest=1, longest=3, bits=15, categories="LM")
    with staging(docs.sparkSession) as store:
        labels = store(
            docs.select(text_hash(), col("lang").cast("string").alias("label"))
        )
        if labels.select("label").distinct().count() > max_languages:
            raise ValueError(f"The documents name more than {max_languages} languages.")
        frequencies, doc_count = ngrams.document_frequencies(docs)
        tf_idf = TfIdf(
            ngrams, np.float32(1 + np.log((1 + doc_count) / (1 + frequencies)))
        )
        sample = sample_texts(docs, labels, max_docs_per_language, store)
        model = LanguageModel(
            tf_idf, *_fit_centroids(sample, tf_idf, centroids_per_language), {}
        )
        return replace(model, usual=_fit_baseline_cosines(docs, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_relative_similarity: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` without a shuffle.

    A text is rejected if its score is below ``min_relative_similarity`` times the baseline for that
    language and length; ``lang_pred`` still holds the nearest language. Ties are broken by code
    point order. A text that is null or has no letters is labelled ``und``, scores 0 and is
    rejected. An empty model labels every text ``und``, but rejects no additional texts.
    """

    def predict_language(text: bytes | None) -> tuple[str, float, bool]:
        if text is None or not model.languages:
            return UNDETERMINED, 0.0, text is None
        language, cosine, ngram_count = model.nearest(text)
        baseline = np.interp(ngram_count**0.5, *model.usual[language])
        return (
            language,
            cosine,
            bool(cosine <= 0 or cosine < min_relative_similarity * baseline),
        )

    return_schema = "lang_pred string, score double, rejected boolean"
    return expand_struct(
        docs,
        apply_row_udf(
            predict_language, return_schema, when(_has_letter(), text_bytes())
        ),
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _fit_centroids(
    sample: DataFrame, tf_idf: TfIdf, n_clusters: int
) -> tuple[list[str], np.ndarray]:
    """Cluster each language's sample in a separate task."""
    n_features = tf_idf.ngrams.size

    def cluster_language(texts: pa.Table) -> pa.Table:
        texts = texts.sort_by("text_hash")
        buckets, offsets = flatten_lists(texts["buckets"].combine_chunks())
        used_buckets, columns = np.unique(buckets, return_inverse=True)
        vectors = np.zeros((len(texts), len(used_buckets)), np.float32)
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        vectors[rows, columns] = flatten_lists(texts["weights"].combine_chunks())[0]
        compact_centroids = _spherical_k_means(vectors, n_clusters)
        centroids = np.zeros((len(compact_centroids), n_features), np.float32)
        centroids[:, used_buckets] = compact_centroids
        return pa.table(
            {
                "label": texts["label"][: len(compact_centroids)],
                "centroid": list(centroids),
            }
        )

    return_schema = "buckets array<int>, weights array<float>, length long"
    vectors = expand_struct(
        sample, apply_row_udf(tf_idf.vector, return_schema, text_bytes())
    ).drop("text")
    fitted = vectors.groupBy("label").applyInArrow(
        cluster_language, "label string, centroid array<float>"
    )
    fitted = fitted.toArrow().sort_by("label")
    centroids = to_padded_matrix(fitted["centroid"].combine_chunks(), n_features)
    return fitted["label"].to_pylist(), np.ascontiguousarray(centroids.T)


def _spherical_k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return unit centroids. Clusters start equally sized to avoid seeding one with an outlier."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_CLUSTERING_STEPS):
        sums = np.float32(assignments == np.unique(assignments)[:, None]) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        assignments = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _fit_baseline_cosines(
    docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Fit the baseline curves for :class:`LanguageModel`, with one point per log2 length bin."""
    prediction = apply_row_udf(
        model.nearest, "nearest string, cosine double, length long", text_bytes()
    )
    points = (
        expand_struct(docs, prediction)
        .filter("nearest = CAST(lang AS string) AND length > 0")
        .groupBy("nearest", floor(log2("length")))
        .agg(sqrt(avg("length")), avg(col("cosine").cast("decimal(9, 6)")))
    )
    curves = {language: [(0.0, 0.0)] for language in model.languages}
    for language, _, sqrt_length, cosine in sorted(points.collect()):
        curves[language].append((sqrt_length, float(cosine)))
    return {language: np.transpose(curve) for language, curve in curves.items()}
