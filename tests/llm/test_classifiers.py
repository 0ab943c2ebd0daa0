"""Tests for toxicity scoring and language identification, using synthetic insults and languages."""

from collections import Counter

import numpy as np
import pytest
import regex

from hardwood.llm import char_ngrams, queries
from hardwood.llm.language_id import fit_language_model, identify_languages
from hardwood.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import LABELS_SCHEMA, SYLLABLES, documents, generate_text, table
from tests.support import records, values

INSULTS = ["blockhead", "nincompoop", "jabbernowl"]


def generate_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 20)} {insult} {generate_text(-seed, 20)} {insult.upper()}!"


def test_counts_ngrams_of_padded_words_regardless_of_chunk_size(monkeypatch):
    text = "Año, año!! x 12 señor_ы"
    padded_words = [f" {word} " for word in regex.findall(r"\p{L}+", text.lower())]
    expected = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    ngrams = char_ngrams.CharNgrams(1, 3, bits=20, categories="L")
    buckets, counts = ngrams.count(text.encode())
    assert sorted(counts) == sorted(expected.values())
    monkeypatch.setattr(char_ngrams, "_CHARACTERS_AT_ONCE", 5)
    assert np.array_equal(ngrams.count(text.encode()), (buckets, counts))


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n, INSULTS[n % 3])
                if n % 4 == 0
                else generate_text(n, 40)
            ),
        )
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(202)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    rows += [(200, None), (201, ""), (None, "no id"), rows[0]]
    return fit_toxicity(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels), 100
    )


def test_flags_unseen_misspellings_as_toxic_and_scores_edge_cases(
    spark, toxicity_model
):
    toxic_texts = [
        generate_toxic_text(900, "blokhead"),
        generate_toxic_text(901, "nincommpoop"),
        generate_toxic_text(902, "jabbern0wl"),
    ]
    toxic_texts.append(generate_text(0, 60_000) + " blockhead" * 6000)
    clean_texts = [
        generate_text(903, 40),
        generate_text(904, 70_000),
        "",
        "?!",
        None,
        None,
    ]
    rows = [(None, text) for text in toxic_texts + clean_texts]
    actual = records(score_toxicity(documents(spark, rows), toxicity_model))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["predicted"] == (row["text"] in toxic_texts) == (row["score"] >= 0.5)
        assert 0 <= row["score"] <= 1 and row["a.b"] == row["_spare_0"] == "extra"


def test_toxicity_score_is_softmax_of_mean_embedding_logits(spark, toxicity_model):
    model = toxicity_model
    text = generate_text(5, 90) + " blockhead"
    embeddings = dict(zip(model.vocabulary, model.embeddings))
    ngrams = np.repeat(*model.ngrams.count(text.encode()))
    mean_embedding = np.mean(
        [embeddings.get(bucket, np.zeros(16)) for bucket in ngrams], axis=0
    )
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    actual = score_toxicity(documents(spark, [(1, text)]), model).first()["score"]
    assert actual == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(1, 1)], 1)])
def test_toxicity_handles_missing_classes(spark, labels, predicted):
    docs_df = documents(spark, [(1, "some words")])
    model = fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert values(score_toxicity(docs_df, model), "predicted") == [(predicted,)]
    assert values(score_toxicity(documents(spark, []), model), "score") == []


def test_toxicity_auc_and_accuracy_on_held_out_documents(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    toxic, score, predicted = np.transpose(
        values(held_out_df, "toxic", "score", "predicted")
    )
    assert (score[toxic == 1][:, None] > score[toxic == 0]).mean() > 0.8
    assert (predicted == toxic).mean() > 0.93


def test_identifies_languages_and_rejects_outliers(spark):
    # The language "mixed" is written in two scripts, which need a centroid each.
    lang_labels = [("aa", "aa"), ("bb", "mixed"), ("cc", "mixed")]
    rows = [
        (n, generate_text(n, 1 + n * n // 9, lang), label)
        for n in range(40)
        for lang, label in lang_labels
    ]
    rows += [(None, None, "xx"), (1, "123", "xx"), (2, "qwxz", None), rows[0]]
    model = fit_language_model(documents(spark, rows), max_docs_per_language=50)
    assert (
        set(model.languages) == {"aa", "mixed"} and model.languages.count("mixed") > 1
    )

    expected = {
        generate_text("new", size, lang): (label, False)
        for lang, label in lang_labels
        for size in (3, 80, 60_000)
    }
    expected |= dict.fromkeys([None, "", "42 ?!"], ("und", True))
    outliers = ["日本語のテキストです", "wyxq jqzw xyqwj zzqy wqjx " * 9]
    unseen_rows = [(None, text, "xx") for text in [*expected, *outliers, None]]
    actual = records(identify_languages(documents(spark, unseen_rows), model))
    assert len(actual) == len(unseen_rows)
    for row in actual:
        assert 0 <= row["score"] <= 1
        if row["text"] in outliers:
            assert row["rejected"] and row["lang_pred"] in model.languages
        else:
            assert (row["lang_pred"], row["rejected"]) == expected[row["text"]]


def test_empty_language_model_rejects_only_texts_without_letters(spark):
    model = fit_language_model(documents(spark, []))
    result_df = identify_languages(documents(spark, [(1, "words"), (2, "2")]), model)
    assert values(result_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]
    assert values(identify_languages(documents(spark, []), model), "score") == []


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            documents(spark, [(1, "a", lang) for lang in SYLLABLES]), max_languages=2
        )


def test_language_id_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = queries.read_table(spark, data_dir, "documents")
    predictions_df = queries.document_languages(spark, data_dir).filter(
        "held_out AND lang_pred != 'und'"
    )
    metric_exprs = "avg(int(lang = lang_pred))", "avg(int(rejected))"
    accuracy, rejection_rate = (
        predictions_df.join(docs_df, "doc_id").selectExpr(*metric_exprs).first()
    )
    assert accuracy > 0.98 and rejection_rate < 0.01
