"""Tests that classifiers produce identical predictions after a save/load round trip."""

import pytest

from hardwood.llm import model_files
from hardwood.llm.language_id import fit_language_model, identify_languages
from hardwood.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import LABELS_SCHEMA, documents, generate_text, table
from tests.support import values

ROWS = [
    (n, generate_text(n, 5 + 4 * n, lang), lang)
    for n, lang in enumerate(["cc", "aa", "bb"] * 6)
]


def test_toxicity_model_save_load_round_trip(spark, tmp_path):
    docs_df = documents(spark, [*ROWS, (99, None)])
    path = f"{tmp_path}/model"
    fitted = fit_toxicity(
        docs_df, table(spark, LABELS_SCHEMA, [(n, int(n % 3 == 0)) for n in range(18)])
    )
    model_files.save_toxicity_model(spark, fitted, path)
    loaded = model_files.load_toxicity_model(spark, path)
    assert values(score_toxicity(docs_df, loaded)) == values(
        score_toxicity(docs_df, fitted)
    )
    with pytest.raises(ValueError, match="holds a toxicity model"):
        model_files.load_language_model(spark, path)


def test_language_model_save_load_round_trip(spark, tmp_path):
    docs_df = documents(spark, [*ROWS, (98, "日本語"), (99, None)])
    path = f"{tmp_path}/model"
    fitted = fit_language_model(docs_df)
    model_files.save_language_model(spark, fitted, path)
    loaded = model_files.load_language_model(spark, path)
    assert values(identify_languages(docs_df, loaded)) == values(
        identify_languages(docs_df, fitted)
    )
