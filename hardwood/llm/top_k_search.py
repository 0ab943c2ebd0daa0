"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors are hash-partitioned into shards, and each shard keeps one sorted list per dimension. A
query scans each list from its highest-scoring end and scores every vector it encounters. The
values at the current depth give an upper bound on the score of any unseen vector, so the search
stops once the k-th best score exceeds that bound. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
)

from hardwood.llm.arrays import to_padded_matrix
from hardwood.llm.rows import is_finite_vector
from hardwood.operators.ranking import top_per_group

_LONG = np.iinfo(np.int64)
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component x as the long ``floor(scale * x)``.

    Vectors that are null or have a null or non-finite component are dropped.
    """
    quantized = transform(
        "embedding", lambda value: floor(value.cast("double") * scale)
    )
    return vectors.filter(is_finite_vector()).select(
        "vec_id", quantized.alias("embedding")
    )


def find_top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10, block_values: int = 2**20
) -> DataFrame:
    """Return the top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``embedding``. A query never matches its own id, and
    ties go to the smaller id. Rows with a null id, vector or component are ignored, and identical
    rows are deduplicated. Different queries with the same id share one ranking. Shorter vectors
    are zero-padded. Scores are clamped to the range of a long.

    Each task holds one shard and one query block, each of about ``block_values`` components.
    """
    vectors, num_shards = _partition_vectors(vectors, "shard", block_values)
    queries, num_blocks = _partition_vectors(queries, "block", block_values)
    vectors = vectors.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    queries = queries.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    cogrouped = queries.groupBy("shard", "block").cogroup(
        vectors.groupBy("shard", "block")
    )
    output_schema = "query_id long, vec_id long, score long"
    hits = cogrouped.applyInArrow(
        lambda query_block, shard: _search_shard(query_block, shard, k), output_schema
    )
    top_hits = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    df: DataFrame, partition_col: str, block_values: int
) -> tuple[DataFrame, int]:
    """Deduplicate valid rows, assign hash partitions, and return them with the partition count."""
    df = df.filter(isnotnull("vec_id") & forall("embedding", isnotnull)).select(
        col("vec_id").cast("long"), col("embedding").cast("array<long>")
    )
    num_values = df.agg(F.sum(size("embedding") + 1)).first()[0] or 1
    num_partitions = math.ceil(num_values / block_values)
    return (
        df.distinct().withColumn(
            partition_col, pmod(F.hash("vec_id", "embedding"), num_partitions)
        ),
        num_partitions,
    )


class SortedLists:
    """Index of a shard's vectors, with row indices sorted by ascending value in each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors.T, axis=1)

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids, their scores, and the number of vectors scored."""
        num_vectors = len(self.ids)
        negative_dims = np.flatnonzero(query < 0)
        positive_dims = np.flatnonzero(query > 0)
        is_pending = self.ids != query_id
        ids = self.ids[:0]
        scores = self.ids[:0]
        num_scored = 0
        depth = 0
        while is_pending.any():
            next_depth = min(num_vectors, max(k, depth + depth // 2 + 1))
            # An all-zero query has no lists to scan: every vector ties.
            is_seen = np.full(num_vectors, not query.any())
            is_seen[self.lists[negative_dims, depth:next_depth]] = True
            is_seen[
                self.lists[
                    positive_dims, num_vectors - next_depth : num_vectors - depth
                ]
            ] = True
            new_indices = np.flatnonzero(is_seen & is_pending)
            is_pending[new_indices], num_scored, depth = (
                False,
                num_scored + len(new_indices),
                next_depth,
            )

            products = np.clip(
                self.vectors[new_indices] @ query, _LONG.min, _LONG.max
            ).astype(np.int64)
            ids, scores = _select_top_k(
                np.append(ids, self.ids[new_indices]), np.append(scores, products), k
            )
            upper_bound = (
                self.vectors[self.lists[negative_dims, depth - 1], negative_dims]
                @ query[negative_dims]
            )
            upper_bound += (
                self.vectors[
                    self.lists[positive_dims, num_vectors - depth], positive_dims
                ]
                @ query[positive_dims]
            )
            # The comparison is strict because an unseen vector could still win the tie-break.
            if len(ids) == k and int(scores[-1]) > max(upper_bound, _LONG.min):
                break
        return ids, scores, num_scored


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, ~scores))[:k]
    return ids[order], scores[order]


def _search_shard(query_block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not (len(query_block) and len(shard)):
        return _HITS_SCHEMA.empty_table()
    embedding_arrays = [
        table["embedding"].combine_chunks() for table in (query_block, shard)
    ]
    num_dims = max(
        1, *(pc.max(array.value_lengths()).as_py() for array in embedding_arrays)
    )
    queries, vectors = (to_padded_matrix(array, num_dims) for array in embedding_arrays)
    max_magnitudes = [
        max(int(matrix.max()), -int(matrix.min())) for matrix in (queries, vectors)
    ]
    if num_dims * math.prod(max_magnitudes) > _LONG.max:
        queries, vectors = queries.astype(object), vectors.astype(object)

    index = SortedLists(shard["vec_id"].to_numpy(), vectors)
    hits = []
    for query_id, query in zip(query_block["vec_id"].to_numpy(), queries):
        ids, scores, _ = index.search(query, query_id, k)
        hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)
