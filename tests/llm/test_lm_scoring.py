"""Tests for the interpolated n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from hardwood.llm import queries
from hardwood.llm.lm_scoring import fit_weights, score_corpus, score_texts
from hardwood.llm.ngram_counts import CountedCorpus
from hardwood.llm.rows import staging
from hardwood.session import default_settings
from tests.llm.corpus import documents
from tests.support import assert_same_rows, values


def extract_trigrams(text: str | None) -> list[tuple]:
    """Return the token trigrams of the text, padded with begin and end markers."""
    tokens = ["begin", "begin", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts: list[str | None]) -> Counter:
    """Count all n-grams and their contexts. Context counts are keyed by ``(*context, None)``."""
    ngrams = [
        trigram[start:]
        for text in texts
        for trigram in extract_trigrams(text)
        for start in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def estimate_ngram_probabilities(
    trigram: tuple, counts: Counter, vocab_size: int
) -> tuple[int, list[float]]:
    probs = [1 / (vocab_size + 1)]
    longest_context_count = 0
    for start in (2, 1, 0):
        if context_count := counts[(*trigram[start:-1], None)]:
            probs.append(counts[trigram[start:]] / context_count)
            longest_context_count = context_count
    return 64 * (len(probs) - 1) + longest_context_count.bit_length(), probs


def generate_markov_text(rng: random.Random, num_words: int) -> str:
    """Generate text in which most words are determined by the previous two."""
    word_ids = [rng.randrange(9), rng.randrange(9)]
    while len(word_ids) < num_words:
        word_ids.append(
            sum(word_ids[-2:]) % 9 if rng.random() < 0.7 else rng.randrange(60)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


def test_weights_and_scores_match_reference_implementation(spark, as_if_huge):
    rng = random.Random(0)
    texts = [generate_markov_text(rng, rng.randint(2, 90)) for _ in range(120)]
    texts += [
        "never seen",
        None,
        "",
        " \t",
        " W1\x0b\x0cw2\r\nÉ é a\xa0b\x1fc ",
        texts[1],
    ]
    rows = [
        *enumerate(texts),
        (2, texts[2]),
        (None, texts[3]),
        (130, generate_markov_text(rng, 40_000)),
    ]
    train_texts = [text for doc_id, text in rows if doc_id and doc_id % 10]
    counts = count_ngrams(train_texts)
    total_tokens = counts[(None,)]
    vocab_size = sum(len(key) == 1 for key in counts) - 1

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    with default_settings(spark, small_batch_conf), staging(spark) as store:
        corpus = CountedCorpus(
            documents(spark, rows), col("doc_id") % 10 != 0, 3, 2000, store
        )
        weights, expected = fit_weights(corpus), []
        for doc_id, text in rows:
            unigram_counts = [counts[trigram[2:]] for trigram in extract_trigrams(text)]
            estimates = [
                estimate_ngram_probabilities(trigram, counts, vocab_size)
                for trigram in extract_trigrams(text)
            ]
            interpolated_probs = [
                np.average(probs, weights=weights.get(bucket))
                for bucket, probs in estimates
            ]
            base_probs = (np.array(unigram_counts) + 0.1) / (
                total_tokens + 0.1 * (vocab_size + 1)
            )
            token_stats = {
                "n_tokens": len(unigram_counts),
                "n_known": sum(map(bool, unigram_counts)),
            }
            scores = {
                "base_score": np.log10(base_probs).sum(),
                "score": np.log10(interpolated_probs).sum(),
            }
            expected.append(
                {"doc_id": doc_id, "train_tokens": total_tokens} | token_stats | scores
            )
        assert_same_rows(
            score_corpus(corpus, weights).drop("training", "perplexity"), expected
        )

    held_out_probs = defaultdict(list)
    for text in train_texts:
        leave_one_out_counts = counts - count_ngrams([text])
        for bucket, probs in (
            estimate_ngram_probabilities(trigram, leave_one_out_counts, vocab_size)
            for trigram in extract_trigrams(text)
        ):
            held_out_probs[bucket].append(probs)
    assert weights.keys() == held_out_probs.keys()
    for bucket, estimates in held_out_probs.items():
        em_weights = np.ones(len(estimates[0]))
        for _ in range(500):
            weighted_probs = np.array(estimates) * em_weights
            em_weights = (
                weighted_probs / weighted_probs.sum(axis=1, keepdims=True)
            ).sum(axis=0) + 1
        assert weights[bucket] == pytest.approx(em_weights / em_weights.sum(), abs=0.06)
        assert math.isclose(sum(weights[bucket]), 1)


def test_handles_empty_training_set_and_empty_input(spark):
    result_df = score_texts(documents(spark, [(1, "a b")]), lit(False), order=2)
    assert values(result_df) == [(1, False, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert values(score_texts(documents(spark, []), lit(True), order=1)) == []


def test_held_out_log_likelihood_exceeds_baseline(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.selectExpr("sum(score)", "sum(base_score)").first()
    assert base_score < score < 0
