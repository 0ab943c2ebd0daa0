"""Save and load fitted classifiers, so that later batches are scored with the same model.

A model is serialised as a single Parquet row of numeric arrays and JSON. It can be stored on any
file system that Spark supports, and loading it never executes code from the file.
"""

import io
import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from hardwood.llm.char_ngrams import CharNgrams
from hardwood.llm.language_id import LanguageModel, TfIdf
from hardwood.llm.toxicity import ToxicityModel

_NGRAM_SETTINGS = ("shortest", "longest", "bits", "categories")


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model to a new directory."""
    arrays = [model.vocabulary, model.embeddings, model.weights, model.bias]
    _save(spark, path, "toxicity", model.ngrams, arrays, [])


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    ngrams, arrays, _ = _load(spark, path, "toxicity")
    return ToxicityModel(ngrams, *arrays)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new directory."""
    curves = (model.usual[language] for language in dict.fromkeys(model.languages))
    arrays = [model.tf_idf.idf, model.centroids, *curves]
    _save(spark, path, "language", model.tf_idf.ngrams, arrays, model.languages)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    ngrams, (idf, centroids, *curves), languages = _load(spark, path, "language")
    baseline_curves = dict(zip(dict.fromkeys(languages), curves))
    return LanguageModel(TfIdf(ngrams, idf), languages, centroids, baseline_curves)


def _save(
    spark: SparkSession,
    path: str,
    kind: str,
    ngrams: CharNgrams,
    arrays: list[np.ndarray],
    labels: list[str],
) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, *arrays)
    settings = {name: getattr(ngrams, name) for name in _NGRAM_SETTINGS}
    header = json.dumps({"kind": kind, "ngrams": settings, "labels": labels})
    row = pa.table({"header": [header], "arrays": [buffer.getvalue()]})
    spark.createDataFrame(row).write.parquet(path)


def _load(
    spark: SparkSession, path: str, kind: str
) -> tuple[CharNgrams, list[np.ndarray], list[str]]:
    row = spark.read.parquet(path).first()
    header = json.loads(row["header"])
    if header["kind"] != kind:
        raise ValueError(f"{path} holds a {header['kind']} model, not a {kind} model.")
    with np.load(io.BytesIO(row["arrays"]), allow_pickle=False) as arrays:
        return CharNgrams(**header["ngrams"]), list(arrays.values()), header["labels"]
