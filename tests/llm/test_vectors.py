"""Tests for embedding deduplication and exact top-k search against brute force."""

from itertools import product

import duckdb
import numpy as np
import pytest

from hardwood.llm import queries
from hardwood.llm.cap_filters import CapFilters, normalize_rows
from hardwood.llm.embedding_dedup import group_similar_embeddings
from hardwood.llm.top_k_search import SortedLists, quantize, find_top_inner_products
from tests.llm.corpus import EMBEDDINGS_SCHEMA, compute_component_ids, table
from tests.support import assert_same_rows, values

INVALID_VECTORS = [None, [None, 1.0], [float("nan"), 1.0], [float("-inf"), 1.0]]


def generate_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, generate another with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


def test_list_decode_returns_all_matching_filters():
    filters = CapFilters(codes=1, books=3, words=12, height=0.25, seed=1)
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*filters.codebooks(0))]
    )
    points = filters.project(np.random.default_rng(0).standard_normal((50, 7)), 0)
    cosines = points @ directions.T
    expected = np.nonzero(cosines >= cosines.max(axis=1, keepdims=True).clip(max=0.25))
    assert len(expected[0]) > 200 and np.array_equal(
        filters.list_decode(points, 0), expected
    )


@pytest.mark.parametrize("rivals, dimensions", [(100, 3), (5000, 64), (10**6, 300)])
def test_pairs_at_similarity_threshold_share_a_filter(rivals, dimensions):
    rng = np.random.default_rng(5)
    filters = CapFilters.design(rivals, 0.93, 0.999, seed=0)
    base = normalize_rows(rng.standard_normal((600, dimensions)))
    sides = [base, generate_vectors_at_cosine(base, 0.93, rng)]
    matched_rows = set()
    for code in range(filters.codes):
        a, b = (
            set(zip(*filters.list_decode(filters.project(s, code), code)))
            for s in sides
        )
        matched_rows |= {row for row, _ in a & b}
    assert len(matched_rows) / len(base) > 0.99


def test_neighbor_counts_and_groups_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((60, 24)))
    neighbors = generate_vectors_at_cosine(base[:20], 0.95, rng)
    cluster = generate_vectors_at_cosine(np.repeat(base[[30]], 70, axis=0), 0.97, rng)
    cluster = np.concatenate(
        [
            cluster,
            generate_vectors_at_cosine(np.repeat(base[[30]], 90, axis=0), 0.995, rng),
        ]
    )
    below_threshold = generate_vectors_at_cosine(base[40:50], 0.929, rng)
    parts = [
        base,
        neighbors,
        generate_vectors_at_cosine(neighbors, 0.95, rng),
        cluster,
        below_threshold,
        base[:5],
        base[25:31] * 1e30,
    ]
    vectors = np.float32(np.concatenate(parts))
    ids = [*rng.permutation(len(vectors) - 1).tolist(), None]
    labels = np.array([2 if row % 9 == 0 else 1 for row in range(len(vectors))])
    vectors, labels, ids = (
        vectors[[0, *range(len(ids))]],
        np.append(2, labels),
        [ids[0], *ids],
    )

    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = compute_component_ids(ids, zip(*adjacency.nonzero()))
    expected = list(zip(ids, (adjacency.sum(axis=1) - 1).tolist(), component_ids))
    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    singletons = [
        *((vector, 1) for vector in [*INVALID_VECTORS, [], [0.0, -0.0]]),
        (base[0].tolist(), None),
    ] * 2
    for vec_id, row in enumerate([*singletons, (base[0, :23].tolist(), 2)], 1000):
        rows.append((vec_id, *row))
        expected.append((vec_id, 0, vec_id))

    actual_df = group_similar_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, rows), recall=0.999999, part_rows=16
    )
    expected_with_flag = [
        (*row, row[0] is not None and row[0] == row[2]) for row in expected
    ]
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row)) for row in expected_with_flag]
    )


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.integers(-3, 4, (150, 4)) / 2 - 1e-4).astype(np.float32).tolist()
    vectors += [
        [0.0] * 4,
        [],
        [1.0, -2.0],
        [3e30, 0.0, 0.0, 1.0],
        [2e6, -2e6, 2e6, 2e6, 1.0],
    ]
    rows = [*enumerate(vectors + INVALID_VECTORS), (7, vectors[7]), (None, vectors[3])]
    limit = 2**63
    quantized = [
        [min(int(np.floor(x * 1024)), limit - 1) for x in vector] for vector in vectors
    ]
    expected = []
    for query in [*range(0, 150, 7), *range(150, 155)]:
        products = (
            sum(a * b for a, b in zip(quantized[query], other)) for other in quantized
        )
        clipped = (min(max(exact, -limit), limit - 1) for exact in products)
        scores = [(-score, n) for n, score in enumerate(clipped) if n != query]
        expected += [
            (query, rank, n, -s) for rank, (s, n) in enumerate(sorted(scores)[:10], 1)
        ]

    quantized_df = quantize(table(spark, EMBEDDINGS_SCHEMA, rows))
    queries_df = quantized_df.filter("vec_id % 7 = 0 OR vec_id >= 150")
    assert (
        values(find_top_inner_products(queries_df, quantized_df, block_values=100))
        == expected
    )


def test_search_terminates_early_at_threshold():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-1000, 1000, (20_000, 3))
    query = np.array([5, -2, 0])
    _, scores, num_scored = SortedLists(np.arange(20_000), vectors).search(
        query, -1, 10
    )
    assert scores.tolist() == sorted(vectors @ query)[:-11:-1] and num_scored < 2000


def test_handles_small_and_empty_inputs(spark):
    pair_df = quantize(table(spark, EMBEDDINGS_SCHEMA, [(0, [1.0]), (1, [-0.5])]))
    assert values(find_top_inner_products(pair_df, pair_df)) == [
        (0, 1, 1, -524_288),
        (1, 1, 0, -524_288),
    ]
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert values(find_top_inner_products(pair_df, quantize(empty_df))) == []
    assert values(find_top_inner_products(quantize(empty_df), pair_df)) == []
    assert values(group_similar_embeddings(empty_df)) == []


def test_nearest_embeddings_match_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table().to_pylist()
    assert expected
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)
