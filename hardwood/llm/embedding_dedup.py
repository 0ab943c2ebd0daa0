"""Near-duplicate detection for embeddings, using spherical-cap filters to find candidate pairs.

Filters are ordered by descending bucket size, and a pair is counted only in its first shared
filter. Two optimisations avoid all-pairs comparison in large clusters of near-duplicates. First,
vectors with the same primary (largest) bucket need not be compared in any other bucket. Second, in
an oversized primary bucket, vectors within half the threshold angle of the centroid form a clique,
by the triangle inequality.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exists,
    expr,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hardwood.llm.arrays import flatten_lists, to_padded_matrix
from hardwood.llm.buckets import (
    pairs_from_mask,
    find_component_roots,
    drop_singleton_buckets,
    assign_component_ids,
    iter_tile_sides,
    build_tiles,
)
from hardwood.llm.cap_filters import CapFilters, normalize_rows
from hardwood.llm.rows import Store, is_finite_vector, staging
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

_VECTOR_BATCH_SIZE = 2048
_ROUNDING_MARGIN = 1e-9


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.999,
    part_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Vectors with the same ``label`` and dimension are linked if they share a filter and their
    double-precision cosine similarity is at least ``min_cosine``. A pair exactly at the threshold
    is found with probability ``recall``, more similar pairs with higher probability, and identical
    vectors always. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and ``kept`` is true if the row has that id.

    A row has no links if its label is null, or if its vector is null, empty, zero or has a null or
    non-finite element. Duplicate rows are linked to each other. Rows with a null id can be linked
    but are never kept. ``part_rows`` bounds memory per task and does not affect the result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine must lie in (0, 1] and recall in (0, 1).")
    is_valid = (
        isnotnull("label") & is_finite_vector() & exists("embedding", lambda x: x != 0)
    )
    hashes = (xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    content_hash = when(is_valid, struct(*hashes)).alias("content")
    rows = vectors.select("vec_id", "label", "embedding", content_hash)

    with staging(vectors.sparkSession) as store:
        # Deduplicate identical vectors into a single node.
        nodes = store(
            rows.filter("content IS NOT NULL")
            .groupBy("content", "label", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
            .withColumn("space", xxhash64("label", F.size("embedding")))
        )
        max_nodes_per_label = (
            nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
        )
        assign_filters = partial(
            _assign_filters,
            filters=CapFilters.design(max_nodes_per_label, min_cosine, recall, seed),
        )
        embeddings = nodes.select("node", "space", "embedding")
        assignments = embeddings.mapInArrow(
            assign_filters, "node long, space long, code long, direction long"
        )
        assignments = store(
            assignments.selectExpr("node", "xxhash64(space, code, direction) AS bucket")
        )
        buckets_by_size = sort_array(collect_list(struct("size", "bucket")), asc=False)
        node_filters = store(
            drop_singleton_buckets(assignments)
            .groupBy("node")
            .agg(buckets_by_size.alias("filters"))
        )
        cliques = store(
            _find_cliques(nodes, node_filters, min_cosine, part_rows, store)
        )
        verified = _compute_verified_links(
            nodes,
            _build_candidate_buckets(node_filters, cliques),
            min_cosine,
            part_rows,
        )
        links = store(verified.unionByName(cliques))

        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = assign_component_ids(nodes.drop("label", "embedding"), links)
        return materialize(
            rows.join(components.join(degrees, "node", "left"), "content", "left")
            .selectExpr(
                "vec_id",
                "nvl(copies - 1, 0) + nvl(links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            )
            .withColumn("kept", expr("nvl(vec_id = component_id, false)"))
        )


def _assign_filters(
    batches: Iterator[pa.RecordBatch], filters: CapFilters
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node and matching filter."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim = batch.filter(dims == dim)
            for start in range(0, len(same_dim), _VECTOR_BATCH_SIZE):
                chunk = same_dim.slice(start, _VECTOR_BATCH_SIZE)
                unit_vectors = normalize_rows(to_padded_matrix(chunk["embedding"], dim))
                for code in range(filters.codes):
                    rows, directions = filters.list_decode(
                        filters.project(unit_vectors, code), code
                    )
                    node_columns = {
                        name: chunk[name].take(rows) for name in ("node", "space")
                    }
                    filter_columns = {
                        "code": np.full(len(rows), code),
                        "direction": directions,
                    }
                    yield pa.record_batch(node_columns | filter_columns)


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _find_cliques(
    nodes: DataFrame,
    node_filters: DataFrame,
    min_cosine: float,
    part_rows: int,
    store: Store,
) -> DataFrame:
    """Return ``links`` and ``root`` for nodes near the centroid of an oversized primary bucket."""
    primary_buckets = node_filters.selectExpr(
        "node", "filters[0].bucket AS home", "filters[0].size AS size"
    )
    candidates = nodes.join(primary_buckets.filter(col("size") > part_rows), "node")
    candidates = store(
        candidates.withColumn("length", sqrt(_dot("embedding", "embedding")))
    )
    # Vectors whose squares would overflow or underflow go to tile verification, which scales first.
    candidates = candidates.filter(col("length").between(1e-100, 1e100))
    centroids = (
        candidates.selectExpr(
            "home", "space", "length", "posexplode(embedding) AS (axis, value)"
        )
        .groupBy("home", "space", "axis")
        .agg(expr("sum(value / length) AS value"))
        .groupBy("home", "space")
        .agg(expr("sort_array(collect_list((axis, value))).value AS centre"))
    )
    norm_product = col("length") * sqrt(_dot("centre", "centre"))
    half_angle_cosine = ((1 + min_cosine) / 2) ** 0.5 + _ROUNDING_MARGIN
    is_near_centroid = (
        try_divide(_dot("embedding", "centre"), norm_product) >= half_angle_cosine
    )
    clique_nodes = lookup_join(candidates, centroids, ["home", "space"]).filter(
        is_near_centroid
    )
    clique_nodes = store(clique_nodes.select("home", "space", "node", "copies"))
    clique_stats = clique_nodes.groupBy("home", "space").agg(
        F.min("node").alias("root"), F.sum("copies").alias("all_copies")
    )
    members = lookup_join(clique_nodes, clique_stats, ["home", "space"])
    return members.selectExpr("node", "root", "all_copies - copies AS links")


def _build_candidate_buckets(node_filters: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return members of buckets with pairs left to compare, along with their ``earlier`` filters.

    Clique links are already counted, so a clique member lists its primary bucket in ``earlier``
    even within that bucket. Members already compared in the same primary bucket form a group
    (``circle``), and ``acquainted`` flags the largest such group in each bucket.
    """
    members = (
        node_filters.join(cliques.select("node", "root"), "node", "left")
        .selectExpr("*", "posexplode(filters) AS (place, filter)")
        .selectExpr(
            "filter.*",
            "node",
            "slice(filters, 1, if(root IS NULL, place, greatest(place, 1))).bucket AS earlier",
        )
        .withColumn("circle", get("earlier", 0))
    )
    largest_groups = (
        members.groupBy("bucket", "circle")
        .agg(count("circle").alias("members"))
        .groupBy("bucket")
        .agg(expr("max((members, circle)) AS largest"))
    )
    return (
        lookup_join(members, largest_groups, ["bucket"])
        .withColumn("acquainted", expr("nvl(circle = largest.circle, false)"))
        .withColumn("n_acquainted", col("largest.members"))
        .filter("n_acquainted < size")
    )


def _compute_verified_links(
    nodes: DataFrame, candidate_buckets: DataFrame, min_cosine: float, part_rows: int
) -> DataFrame:
    """Join the embeddings to their candidate buckets and verify the pairs in each tile."""
    members = candidate_buckets.join(nodes, "node")
    tiles = build_tiles(
        members, part_rows, ["copies", "embedding", "earlier"], apart=["space"]
    )
    verify = partial(_verify_tile_pairs, min_cosine=min_cosine)
    return tiles.mapInArrow(verify, "node long, root long, links long")


def _verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Emit each linked node's number of linked rows and component root within its tile.

    A pair is counted only in its first shared filter, so counts can be summed across tiles.
    """
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        copies = members.field("copies").to_numpy()
        values, value_offsets = flatten_lists(members.field("embedding"))
        earlier_buckets, earlier_offsets = flatten_lists(members.field("earlier"))
        roots = nodes.copy()
        links = np.zeros(len(nodes), np.int64)
        for _, span, left, right in iter_tile_sides(batch):
            size = span.stop - span.start
            unit_vectors = normalize_rows(
                values[value_offsets[span.start] : value_offsets[span.stop]].reshape(
                    size, -1
                )
            )
            is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            if np.count_nonzero(is_similar) <= (size if left is right else 0):
                continue
            incidence = _build_incidence_matrix(
                earlier_buckets, earlier_offsets[span.start : span.stop + 1]
            )
            is_new_link = is_similar & (incidence[left] @ incidence[right].T == 0)
            src, dst = pairs_from_mask(is_new_link, left, right)
            if len(src):
                np.add.at(links[span], src, copies[span][dst])
                np.add.at(links[span], dst, copies[span][src])
                roots[span] = nodes[span][find_component_roots(size, src, dst)]
        yield pa.record_batch({"node": nodes, "root": roots, "links": links}).filter(
            links > 0
        )


def _build_incidence_matrix(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a binary membership matrix with one row per list and one column per distinct value."""
    distinct, columns = np.unique(values[offsets[0] : offsets[-1]], return_inverse=True)
    matrix = np.zeros((len(offsets) - 1, len(distinct)), np.float32)
    matrix[np.repeat(np.arange(len(matrix)), offsets[1:] - offsets[:-1]), columns] = 1
    return matrix
