"""SimHash near-duplicate detection, with candidate pruning based on the pigeonring principle.

Each fingerprint is split into a ring of ``m`` segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``n`` consecutive segments differs
in at most ``n * d / m`` bits (Qin and Xiao, 2018). Chains with a threshold below one bit must match
exactly and serve as bucket keys. Longer chains prune the candidate pairs, and only the remaining
pairs get a full Hamming distance check. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from hardwood.llm.buckets import (
    pairs_from_mask,
    find_component_roots,
    drop_singleton_buckets,
    assign_component_ids,
    iter_tile_sides,
    build_tiles,
)
from hardwood.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    apply_row_udf,
    unused_column_name,
    staging,
    text_bytes,
)
from hardwood.operators.ranking import top_per_group
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1


@dataclass(frozen=True)
class SegmentRing:
    """Splits 64 bits into ``2 * max_distance + 1`` segments, so matches share a chain of two."""

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def chains(self, start: int) -> list[tuple[int, int]]:
        """Return each distance threshold, from 0 up, with its longest chain's signed bit mask."""
        masks, mask = {}, 0
        for length in range(1, self.segments + 1):
            segment = (start + length - 1) % self.segments
            low, high = (
                64 * boundary // self.segments for boundary in (segment, segment + 1)
            )
            mask |= 2**high - 2**low
            masks[length * self.max_distance // self.segments] = mask - (
                mask >> 63 << 64
            )
        return list(masks.items())


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        shifted = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = [
            xxhash.xxh64_digest(shingle, _SEED)
            for shingle in map(b" ".join, zip(*shifted))
        ]
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    part_rows: int = 1024,
) -> DataFrame:
    """Return each row's document key, ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Tokenization lowercases A-Z and splits on ASCII whitespace. A text with too few words forms a
    single shingle. Null or blank texts have fingerprint 0, which is matched like any other.
    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. Rows with null ids are also linked; a group of only
    such rows has a null ``component_id``. ``kept`` flags the first document of each group,
    including all its duplicate rows. ``part_rows`` limits task memory without affecting results.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must lie between 0 and 31.")
    ring = SegmentRing(max_distance)
    simhash = apply_row_udf(
        partial(fingerprint, shingle_words=shingle_words), "long", text_bytes()
    )
    with staging(docs.sparkSession) as store:
        hashed = store(
            docs.select(*alias_columns(document_key()), "doc_id", simhash.alias("node"))
        )
        # Collapse all documents with the same fingerprint into a single node.
        first_id = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first_id")
        nodes = store(hashed.groupBy("node").agg(first_id))
        tiles = build_tiles(
            drop_singleton_buckets(_assign_chain_buckets(nodes, ring)), part_rows
        )
        edges = tiles.mapInArrow(
            partial(_link_tiles, ring=ring), "node long, root long"
        )
        groups = lookup_join(hashed, assign_component_ids(nodes, edges), ["node"])
        return materialize(
            groups.selectExpr(
                *DOCUMENT_KEY,
                "doc_id",
                "lower(lpad(hex(node), 16, '0')) AS fingerprint",
                "component_id.doc_id AS component_id",
                f"struct({', '.join(DOCUMENT_KEY)}, doc_id) <=> component_id AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the first document, from each :func:`group_near_duplicates` group.

    If that document has multiple rows, keep the one whose other columns sort first as a string.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_col = unused_column_name(docs)
    keys_to_keep = (
        groups.filter("kept").select(struct(*DOCUMENT_KEY).alias(key_col)).distinct()
    )
    keyed = docs.withColumn(key_col, struct(*alias_columns(document_key())))
    # Drop duplicate rows before the only shuffle of the text; the join reuses its partitioning.
    sort_key = struct("*").dropFields("text").cast("string")
    rank_col = unused_column_name(keyed)
    deduplicated = top_per_group(keyed, [key_col], [sort_key], 1, rank_col)
    return deduplicated.join(keys_to_keep, key_col, "left_semi").drop(key_col, rank_col)


def _assign_chain_buckets(nodes: DataFrame, ring: SegmentRing) -> DataFrame:
    """Bucket nodes by the hash of each exact-match chain, with its start index in the low bits."""
    bucket_exprs = []
    for start in range(ring.segments):
        _, mask = ring.chains(start)[0]
        bucket_exprs.append(f"shiftleft(xxhash64(node & {mask}L), 6) | {start}")
    return nodes.selectExpr(
        "node", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], ring: SegmentRing
) -> Iterator[pa.RecordBatch]:
    """Link each node to the root (first member) of its connected component within the tile."""
    chains = [ring.chains(start) for start in range(ring.segments)]
    for batch in batches:
        nodes = batch["members"].flatten().field("node").to_numpy()
        roots = nodes.copy()
        for bucket, span, left, right in iter_tile_sides(batch):
            (_, exact_mask), *longer_chains = chains[bucket % 64]
            tile_nodes = nodes[span]
            is_candidate = (
                tile_nodes[left, None] ^ tile_nodes[right]
            ) & exact_mask == 0
            src, dst = pairs_from_mask(is_candidate, left, right)
            # The last chain covers the whole ring, so it checks the full Hamming distance.
            for threshold, mask in longer_chains:
                diff_bits = ((tile_nodes[src] ^ tile_nodes[dst]) & mask).view(np.uint64)
                within_threshold = np.bitwise_count(diff_bits) <= threshold
                src = src[within_threshold]
                dst = dst[within_threshold]
            roots[span] = tile_nodes[find_component_roots(len(tile_nodes), src, dst)]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
