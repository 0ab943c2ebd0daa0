"""Tests for the predefined full-table queries against SQL and brute force, and for their CLI."""

import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.errors import AnalysisException

from hardwood.llm import cli, queries
from tests.llm.corpus import EMBEDDINGS_SCHEMA, compute_component_ids
from tests.support import assert_same_rows, values, write_parquet


def run_reference_query(data_dir: str, sql: str) -> list[dict]:
    """Query ``documents`` in DuckDB, adding a precomputed CRC-32 column since DuckDB lacks it."""
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    checksums = [
        zlib.crc32(str(doc_id).encode()) for doc_id in documents["doc_id"].to_pylist()
    ]
    with duckdb.connect() as conn:
        conn.register(
            "documents", documents.append_column("id_crc32", pa.array(checksums))
        )
        return conn.sql(sql).to_arrow_table().to_pylist()


def test_source_mix_targets_match_sql_and_are_met(spark, data_dir):
    mix_df = queries.source_mix(spark, data_dir)
    expected = run_reference_query(data_dir, queries.SOURCE_TARGETS_SQL)
    assert_same_rows(mix_df.select(*expected[0]), expected)
    joined_df = mix_df.join(queries.read_table(spark, data_dir, "documents"), "doc_id")
    violations_sql = """SELECT source FROM {mix} GROUP BY source
        HAVING abs(sum(taken) - max(target)) > max(size) / 2 OR bool_or(taken > 3 * size)"""
    assert values(spark.sql(violations_sql, mix=joined_df)) == []


def test_token_counts_and_base_scores_match_sql(spark, data_dir):
    expected = run_reference_query(data_dir, queries.UNIGRAM_SCORES_SQL)
    assert_same_rows(
        queries.language_model_scores(spark, data_dir).select(*expected[0]), expected
    )


def test_simhash_groups_match_brute_force(spark, data_dir):
    documents = pq.read_table(f"{data_dir}/documents.parquet")
    fingerprints = []
    bit_positions = np.arange(64, dtype=np.uint64)
    for text in documents["text"].to_pylist():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 2, 1)) if words else ()
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts
        ]
        bit_counts = (np.array(hashes, np.uint64)[:, None] >> bit_positions & 1).sum(
            axis=0
        )
        fingerprints.append(
            sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
        )
    bits = np.array(fingerprints, np.uint64)
    ids = documents["doc_id"].to_pylist()
    component_ids = compute_component_ids(
        ids, zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 2))
    )
    actual_df = queries.simhash_duplicates(spark, data_dir).drop("kept")
    expected = zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    assert_same_rows(actual_df, [dict(zip(actual_df.columns, row)) for row in expected])


def test_cli_saves_result_and_refuses_to_overwrite(spark, tmp_path):
    rows = [{"vec_id": 0, "embedding": [1.0]}, {"vec_id": 1, "embedding": [0.5]}]
    write_parquet(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, rows)
    command = [
        "top-k-search",
        "--tables",
        str(tmp_path),
        "--save-to",
        f"{tmp_path}/best",
    ]
    cli.main(command)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(command)
    assert values(spark.read.parquet(f"{tmp_path}/best")) == [(0, 1, 1, 524_288)]
