"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
each order. Weights are bucketed by the longest context seen in training and its count, binned by
powers of two. They are fitted by expectation-maximisation on leave-one-out counts: each training
document is held out in turn, and its tokens are predicted from the remaining documents.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hardwood.llm.ngram_counts import TokenBlock, CountedCorpus, TrainingTotals
from hardwood.llm.rows import staging
from hardwood.session import materialize

Weights = Mapping[int, list[float]]

# Held-out tokens are grouped by each estimate's ratio to the largest, quantised to this many steps
# per halving. This bounds the cases per bucket at any corpus size. The last level represents 0.
_STEPS_PER_HALVING = 4
_LEVELS = 128
_BANDS = 64
_MAX_EM_STEPS = 500
_BASE_PRIOR = 0.1

_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, shard_ngrams: int = 500_000
) -> DataFrame:
    """Fit a model on the rows matching ``training``, then score every row.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability of the whole text), ``perplexity``, and
    ``base_score`` (the score under a unigram model with additive smoothing of 0.1).

    A null or blank text consists of only the end token. Every row is counted and returned,
    including duplicates and rows with a null id. A null condition is treated as false. With no
    training rows, every token maps to the unknown token and scores are 0. ``shard_ngrams`` does
    not affect the result.
    """
    if not 1 <= order <= 4:
        raise ValueError("order must lie between 1 and 4.")
    with staging(docs.sparkSession) as store:
        corpus = CountedCorpus(docs, training, order, shard_ngrams, store)
        return materialize(score_corpus(corpus, fit_weights(corpus)))


def fit_weights(corpus: CountedCorpus) -> Weights:
    """Fit weights for the uniform distribution and each n-gram order, per observed bucket."""
    cases = corpus.map_blocks(
        partial(_count_held_out_cases, totals=corpus.totals),
        "bucket long, levels long, tokens long",
    )
    cases = cases.groupBy("bucket", "levels").agg(F.sum("tokens").alias("tokens"))
    fitted = cases.groupBy("bucket").applyInArrow(
        _fit_bucket_weights, "bucket long, weights array<double>"
    )
    return dict(fitted.collect())


def score_corpus(corpus: CountedCorpus, weights: Weights) -> DataFrame:
    """Score the corpus with ``weights``. Missing buckets weight their available orders equally."""
    scores = corpus.map_blocks(
        partial(_score_block, totals=corpus.totals, weights=weights), _SCORES_SCHEMA
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def _estimate_token_probabilities(
    block: TokenBlock,
    counts: list[np.ndarray],
    doc_count: int,
    token_totals: np.ndarray,
    vocab_size: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its probability under the uniform distribution and each order.

    The bucket id is ``_BANDS`` times the highest order with an observed context, plus the bit
    length of that context's count.
    """
    context_counts = [
        token_totals,
        *(
            block.before(lower_order_counts, doc_count)
            for lower_order_counts in counts[:-1]
        ),
    ]
    estimates = [np.full(len(token_totals), 1 / (vocab_size + 1))]
    highest_order = np.zeros(len(token_totals), np.int8)
    frequency = token_totals
    for count, context_count in zip(counts, context_counts):
        is_observed = context_count > 0
        highest_order += is_observed
        frequency = np.where(is_observed, context_count, frequency)
        estimates.append(count / np.maximum(context_count, 1))
    return np.int64(highest_order) * _BANDS + np.frexp(frequency)[1], estimates


def _count_held_out_cases(
    block: TokenBlock, counts: list[np.ndarray], totals: TrainingTotals
) -> pa.Table:
    """Count training tokens by bucket and quantised leave-one-document-out estimates."""
    leave_one_out_counts = [
        count - block.counts_within_documents(n) for n, count in enumerate(counts, 1)
    ]
    token_totals = np.repeat(totals.tokens - np.int64(block.lengths), block.lengths)
    cases, estimates = _estimate_token_probabilities(
        block, leave_one_out_counts, totals.docs - 1, token_totals, totals.vocabulary
    )
    scaled_log_probs = _STEPS_PER_HALVING * np.log2(np.float32(estimates).clip(1e-30))
    for level in (
        np.rint(scaled_log_probs.max(axis=0) - scaled_log_probs[::-1])
        .clip(max=_LEVELS - 1)
        .astype(np.uint8)
    ):
        cases = cases * _LEVELS + level
    cases, token_counts = np.unique(
        cases[np.repeat(block.training, block.lengths)], return_counts=True
    )
    buckets, levels = np.divmod(cases, _LEVELS ** len(estimates))
    return pa.table({"bucket": buckets, "levels": levels, "tokens": token_counts})


def _fit_bucket_weights(cases: pa.Table) -> pa.Table:
    """Run expectation-maximisation for one bucket. A pseudocount of 1 keeps weights positive."""
    cases, bucket = cases.sort_by("levels"), cases["bucket"][0].as_py()
    n_components = bucket // _BANDS + 1
    levels = (
        cases["levels"].to_numpy()
        // _LEVELS ** np.arange(n_components)[:, None]
        % _LEVELS
    )
    estimates = np.where(levels < _LEVELS - 1, 2 ** (-levels / _STEPS_PER_HALVING), 0)
    token_counts = cases["tokens"].to_numpy().astype(float)
    weights = np.full(n_components, 1 / n_components)
    for _ in range(_MAX_EM_STEPS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates))) + 1
        )
        previous_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - previous_weights).max() < 1e-7:
            break
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_block(
    block: TokenBlock,
    counts: list[np.ndarray],
    totals: TrainingTotals,
    weights: Weights,
) -> pa.Table:
    weight_table = np.zeros((len(counts) + 1, (len(counts) + 1) * _BANDS))
    for bucket in range(weight_table.shape[1]):
        n_components = bucket // _BANDS + 1
        weight_table[:n_components, bucket] = weights.get(bucket, 1 / n_components)

    token_totals = np.full(len(counts[0]), totals.tokens)
    buckets, estimates = _estimate_token_probabilities(
        block, counts, totals.docs, token_totals, totals.vocabulary
    )
    interpolated_probs = sum(
        weight.take(buckets) * estimate
        for weight, estimate in zip(weight_table, estimates)
    )
    unigram_probs = (counts[0] + _BASE_PRIOR) / (
        totals.tokens + _BASE_PRIOR * (totals.vocabulary + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "training": block.training,
            "n_tokens": np.int64(block.lengths),
            "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
            "train_tokens": np.full(len(block.lengths), totals.tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
            "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
        }
    )
