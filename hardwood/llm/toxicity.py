"""Toxicity scoring with a bag-of-subwords classifier.

Each character n-gram has an embedding. A text is represented by the mean of its n-gram embeddings,
and a linear softmax layer over that mean gives the score (Joulin et al., 2017). The embeddings and
the softmax layer are trained jointly. A misspelt insult shares most of its n-grams, and therefore
its embeddings, with the spelling seen in training.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from hardwood.llm.arrays import flatten_lists
from hardwood.llm.char_ngrams import CharNgrams, sample_texts, text_hash
from hardwood.llm.rows import apply_row_udf, staging, text_bytes, expand_struct
from hardwood.operators.skew import lookup_join

# G-test critical value: an n-gram independent of the label exceeds it with probability 0.01.
_MIN_G_STATISTIC = 6.6
_BATCH_ROWS = 256
_LEARNING_RATE = 0.03
_MAX_DROPOUT = 0.6


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted model. ``embeddings`` has one row per ``vocabulary`` bucket; other n-grams map to 0."""

    ngrams: CharNgrams
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = 2000,
    max_vocab_size: int = 4096,
    embedding_dim: int = 16,
    num_steps: int = 500,
) -> ToxicityModel:
    """Train on the texts in ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on at most ``max_docs_per_class`` distinct, untruncated texts per class,
    with both classes weighted equally. Only the ``max_vocab_size`` most discriminative n-grams get
    embeddings. These two limits bound the amount of data collected to the driver.

    Null ids and labels are ignored, and an id with both labels is treated as toxic. With only one
    class, every text is predicted as that class; with none, every text is predicted non-toxic.
    """
    ngrams = CharNgrams(shortest=3, longest=6, bits=20, categories="LMN")
    valid_labels = labels.filter(
        isnotnull("doc_id") & col("toxic").cast("int").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("label")
    )
    labelled = lookup_join(
        docs.select("doc_id", text_hash()), valid_labels, ["doc_id"]
    ).drop("doc_id")
    with staging(docs.sparkSession) as store:
        sample = sample_texts(docs, labelled, max_docs_per_class, store)
        doc_freqs_by_class = [
            ngrams.document_frequencies(sample.filter(f"label = {label}"))
            for label in (0, 1)
        ]
        vocabulary, g_stats = _select_discriminative_buckets(
            *map(np.array, zip(*doc_freqs_by_class)), max_vocab_size
        )
        features, sample_labels = _collect_ngram_features(sample, ngrams, vocabulary)
    return ToxicityModel(
        ngrams,
        vocabulary,
        *_train(features, sample_labels, g_stats, embedding_dim, num_steps),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted`` (0 or 1).

    Each row is scored independently, with no shuffle. A null text or a text with no words maps to
    the zero vector, so its score depends only on the bias.
    """
    # The logits are linear, so each embedding can be projected first and the results averaged.
    ngrams = model.ngrams
    bucket_log_odds = np.zeros(model.ngrams.size, np.float32)
    bucket_log_odds[model.vocabulary] = model.embeddings @ (
        model.weights[:, 1] - model.weights[:, 0]
    )
    intercept = float(model.bias[1] - model.bias[0])

    def score_text(text: bytes | None) -> tuple[float, int]:
        buckets, counts = ngrams.count(text)
        log_odds = intercept + bucket_log_odds.take(buckets) @ counts / max(
            counts.sum(), 1
        )
        probability = (1 + np.tanh(log_odds / 2)) / 2
        return probability, int(probability >= 0.5)

    return expand_struct(
        docs, apply_row_udf(score_text, "score double, predicted int", text_bytes())
    )


def _select_discriminative_buckets(
    doc_freqs: np.ndarray, totals: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose document frequency differs most by class, and their G statistics.

    Insults make up a small part of a text. If every n-gram had an embedding, the model would
    overfit to the unrelated words in the few toxic examples.
    """
    active_buckets = np.flatnonzero(doc_freqs.sum(axis=0))
    if not (totals.all() and len(active_buckets)):
        return active_buckets[:0], np.empty(0)
    observed = np.stack(
        [doc_freqs[:, active_buckets], totals[:, None] - doc_freqs[:, active_buckets]]
    ).astype(np.float32)
    expected = observed.sum(axis=1, keepdims=True) * (totals / totals.sum())[:, None]
    ratios = np.divide(
        observed, expected, out=np.ones_like(expected), where=observed > 0
    )
    g_stats = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    top_indices = np.argsort(-g_stats, kind="stable")[:max_buckets]
    top_indices = top_indices[
        g_stats[top_indices] > min(_MIN_G_STATISTIC, abs(g_stats.max()) / 4)
    ]
    return active_buckets[top_indices], g_stats[top_indices]


def _collect_ngram_features(
    sample: DataFrame, ngrams: CharNgrams, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the relative frequency of each vocabulary n-gram per sampled text, and the labels."""
    bucket_to_index = np.full(ngrams.size, -1, np.int32)
    bucket_to_index[vocabulary] = np.arange(len(vocabulary))

    def vectorize_text(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = ngrams.count(text)
        vocab_indices = bucket_to_index[buckets]
        return vocab_indices[vocab_indices >= 0], np.float32(
            counts[vocab_indices >= 0] / max(counts.sum(), 1)
        )

    sparse_features = apply_row_udf(
        vectorize_text, "entries array<int>, shares array<float>", text_bytes()
    )
    table = expand_struct(sample, sparse_features).drop("text").toArrow()
    table = table.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    vocab_indices, offsets = flatten_lists(table["entries"].combine_chunks())
    features = np.zeros((len(table), len(vocabulary)), np.float32)
    row_indices = np.repeat(np.arange(len(table)), np.diff(offsets))
    features[row_indices, vocab_indices] = flatten_lists(
        table["shares"].combine_chunks()
    )[0]
    return features, table["label"].to_numpy()


def _train(
    features: np.ndarray,
    labels: np.ndarray,
    g_stats: np.ndarray,
    embedding_dim: int,
    num_steps: int,
) -> list[np.ndarray]:
    """Minimize cross-entropy with Adam and return the embeddings, softmax weights and bias.

    N-grams with a lower G statistic get a lower learning rate, so spurious features stay near zero.
    Each step applies dropout to the n-grams at a random rate to simulate misspellings.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((features.shape[1], embedding_dim), np.float32)
    weights = rng.standard_normal((embedding_dim, 2), np.float32)
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return [embeddings, weights, np.log(class_counts + [1, 0.5])]

    bias = np.zeros(2, np.float32)
    parameters = [embeddings, weights, bias]
    lr_scales = [np.sqrt(g_stats / g_stats.max(initial=0))[:, None], 1, 1]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, num_steps + 1):
        batch_indices = rng.choice(
            len(features), _BATCH_ROWS, p=0.5 / class_counts[labels]
        )
        batch = features[batch_indices] * (
            rng.random(len(embeddings)) >= rng.uniform(0, _MAX_DROPOUT)
        )
        mean_embeddings = batch @ embeddings
        logits = mean_embeddings @ weights + bias
        errors = np.exp(logits - np.logaddexp(logits[:, :1], logits[:, 1:]))
        errors[np.arange(_BATCH_ROWS), labels[batch_indices]] -= 1
        gradients = [
            batch.T @ errors @ weights.T,
            mean_embeddings.T @ errors,
            errors.sum(axis=0),
        ]
        learning_rate = _LEARNING_RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for param, gradient, lr_scale, (first_moment, second_moment) in zip(
            parameters, gradients, lr_scales, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * lr_scale
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return parameters
