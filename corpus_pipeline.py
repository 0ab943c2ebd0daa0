"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from hardwood.llm.language_id import fit_language_model, identify_languages
from hardwood.llm.line_dedup import remove_repeated_lines
from hardwood.llm.mixing import (
    WORD_PATTERN,
    assign_round_robin_weights,
    plan_mix,
    replicate_rows,
)
from hardwood.llm.queries import SOURCE_WEIGHTS, in_fold, read_table, tokenize_documents
from hardwood.llm.simhash import drop_near_duplicates
from hardwood.operators.skew import repartition_small_scan
from hardwood.session import materialize_as_table, new_scratch_path


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full ``row`` as a struct, so operator output can't overwrite it."""
    return docs.select(*columns, struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    docs = repartition_small_scan(docs)
    model = fit_language_model(docs.filter(~in_fold(3, 1)))
    predictions = identify_languages(_select_with_row_struct(docs, "text"), model)
    return predictions.filter("NOT rejected").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and drop documents this leaves without words."""
    texts = docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS row")
    deduped = remove_repeated_lines(texts, min_bytes=0)
    valid_docs = deduped.filter(
        (col("removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return valid_docs.select(
        [updates.get(name, col("row")[name]).alias(name) for name in docs.columns]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match round-robin source weights of 5, 2 and 1."""
    weights = assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    plan = plan_mix(_select_with_row_struct(docs, "doc_id", "text", "source"), weights)
    return replicate_rows(plan).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each text into its best segmentations, decoding each as a round-trip check."""
    return tokenize_documents(repartition_small_scan(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
