"""Pairwise matching of nodes within buckets of any size, and grouping into connected components.

Each bucket is split into blocks of bounded size, and each pair of blocks forms a tile that any
task can process. A tile emits one row per matched node rather than per pair, so large groups of
near-duplicates add compute cost but little output.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hardwood.llm.arrays import lengths_to_offsets
from hardwood.models.networks import connected_components
from hardwood.operators.skew import lookup_join


def drop_singleton_buckets(members_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``bucket`` has more than one member, and add the bucket ``size``."""
    sizes_df = members_df.groupBy("bucket").agg(count("*").alias("size"))
    return lookup_join(members_df, sizes_df.filter("size > 1"), ["bucket"])


def build_tiles(
    members_df: DataFrame,
    block_size: int,
    payload_cols: Sequence[str] = (),
    apart: Sequence[str] = (),
) -> DataFrame:
    """Return one row per tile with its ``members``, covering each pair in a bucket exactly once.

    There are two exceptions. Nodes that differ in the ``apart`` columns are never paired, even if
    their bucket hashes collide. Members that the caller has flagged as ``acquainted``
    (``n_acquainted`` per bucket), if any, are paired only with unflagged members.
    """
    if "acquainted" not in members_df.columns:
        members_df = members_df.withColumns(
            {"acquainted": lit(False), "n_acquainted": lit(0)}
        )
    # Number the unflagged blocks first, so that flagged members can pair with just that range.
    unflagged_blocks = ceil((col("size") - col("n_acquainted")) / block_size)
    flagged_blocks = ceil(col("n_acquainted") / block_size)
    node_hash = xxhash64("node")
    block_id = when(
        col("acquainted"), unflagged_blocks + pmod(node_hash, flagged_blocks)
    ).otherwise(pmod(node_hash, unflagged_blocks))
    paired_blocks = when(col("acquainted"), unflagged_blocks).otherwise(
        unflagged_blocks + flagged_blocks
    )
    tile_key = expr("least(part, other) AS a"), expr("greatest(part, other) AS b")
    return (
        members_df.withColumn("part", block_id)
        .withColumn(
            "other",
            explode(when(unflagged_blocks > 0, sequence(lit(0), paired_blocks - 1))),
        )
        .withColumn("on_right", col("part") > col("other"))
        .groupBy("bucket", *apart, *tile_key)
        .agg(collect_list(struct("on_right", "node", *payload_cols)).alias("members"))
        .filter("size(members) > 1")
        .selectExpr("bucket", "a = b AS diagonal", "members")
    )


def iter_tile_sides(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
    """Yield each tile's bucket, its slice of the flattened members, and left and right indices.

    Indices are relative to the slice. A diagonal tile uses the same array for both sides.
    """
    offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy()).tolist()
    on_right = (
        batch["members"].flatten().field("on_right").to_numpy(zero_copy_only=False)
    )
    tiles = zip(
        batch["bucket"].to_pylist(), batch["diagonal"].to_pylist(), offsets, offsets[1:]
    )
    for bucket, is_diagonal, start, end in tiles:
        left = right = np.arange(end - start)
        if not is_diagonal:
            left = left[~on_right[start:end]]
            right = right[on_right[start:end]]
        yield bucket, slice(start, end), left, right


def pairs_from_mask(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique member pairs selected by a left-by-right mask, excluding self-pairs."""
    rows, columns = mask.nonzero()
    if left is right:
        upper_triangle = rows < columns
        rows = rows[upper_triangle]
        columns = columns[upper_triangle]
    return left[rows], right[columns]


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each tile member's connected component, using union-find."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's connected component.

    ``edges_df`` has the columns ``node`` and ``root``.
    """
    labels_df = connected_components(
        edges_df.filter("node != root").selectExpr("node AS a", "root AS b")
    )
    min_ids_df = (
        labels_df.join(nodes_df, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("least"))
    )
    min_ids_df = lookup_join(labels_df, min_ids_df, ["component"]).select(
        "node", "least"
    )
    return nodes_df.join(min_ids_df, "node", "left").selectExpr(
        "* EXCEPT (least)", "coalesce(least, first_id) AS component_id"
    )
