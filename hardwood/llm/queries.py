"""Predefined queries over a folder with the ``documents``, ``labels`` and ``embeddings`` tables.

Each query applies one operator to a full table. Where the result can be expressed in DuckDB, the
reference SQL is defined as a constant next to the query, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32

from hardwood.llm.embedding_dedup import group_similar_embeddings
from hardwood.llm.language_id import fit_language_model, identify_languages
from hardwood.llm.line_dedup import remove_repeated_lines
from hardwood.llm.lm_scoring import score_texts
from hardwood.llm.mixing import assign_round_robin_weights, plan_mix
from hardwood.llm.sentence_pieces import PieceModel, encode_pieces
from hardwood.llm.simhash import group_near_duplicates
from hardwood.llm.substring_dedup import remove_repeated_passages
from hardwood.llm.top_k_search import quantize, find_top_inner_products
from hardwood.llm.toxicity import fit_toxicity, score_toxicity
from hardwood.operators.skew import repartition_small_scan

SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids match no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def _read_documents(spark: SparkSession, folder: str, *extra_columns: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, folder, "documents").select("doc_id", "text", *extra_columns)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one fifth of the documents."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages, returning each document's text and the removed spans."""
    return remove_repeated_passages(_read_documents(spark, folder))


def texts_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen runs of lines, returning each document's text and the removed runs."""
    return remove_repeated_lines(_read_documents(spark, folder), min_bytes=0)


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's top three segmentations and whether they all decode to its text."""
    return tokenize_documents(_read_documents(spark, folder))


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with its default-model segmentations and the best one's token count."""
    encoded = encode_pieces(docs, PieceModel.load()).drop("text")
    return encoded.withColumn("n_tokens", array_size(col("segmentations")[0]["ids"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict document languages, rejecting those with no close match. One third is held out."""
    docs = _read_documents(spark, folder, "lang")
    held_out = in_fold(3, 1)
    scored = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled per document, with round-robin source weights 5, 2 and 1."""
    docs = read_table(spark, folder, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
-- The words per unit of weight if all sources that fill up sooner than this one are full.
levels AS (
    SELECT (3 * sum(source_size) OVER unfilled - 2 * sum(source_size) OVER ())
           / sum(weight) OVER unfilled AS level
    FROM sources
    WINDOW unfilled AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
       least(weight * (SELECT max(level) FROM levels), 3 * source_size)::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.93."""
    return group_similar_embeddings(
        read_table(spark, folder, "embeddings"), min_cosine=0.93
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbors of every 100th vector by quantized inner product."""
    vectors = quantize(read_table(spark, folder, "embeddings"), scale=1024)
    return find_top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND v.vec_id != q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model. One tenth is held out."""
    scores = score_texts(
        _read_documents(spark, folder), training=~in_fold(10, 0), order=3
    )
    return scores.selectExpr(
        "doc_id", "NOT training AS held_out", "* EXCEPT (doc_id, training)"
    )


UNIGRAM_SCORES_SQL = r"""
WITH lowered AS (
    SELECT doc_id, id_crc32 % 10 = 0 AS held_out,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM lowered
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint documents over 3-word shingles and group them at Hamming distance <= 2."""
    groups = group_near_duplicates(
        _read_documents(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.select("doc_id", "fingerprint", "component_id", "kept")
