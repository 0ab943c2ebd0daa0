"""Distributed suffix array construction and repeat detection over many integer sequences.

The input has one row per element: its ``symbol``, its position ``at``, and ``last``, the final
position of its sequence. Positions are consecutive within a sequence, and their order determines
which of two occurrences is earlier.

All joins here are sort-merge joins. The rank tables grow with the input but compress so well that
Spark would underestimate them from their file size and decompress them in memory to broadcast them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, monotonically_increasing_id

from hardwood.llm.rows import Store
from hardwood.operators.ranking import add_global_row_number
from hardwood.operators.reshape import union_batches
from hardwood.operators.skew import lookup_join

# Sentinel rank for positions past the end of a sequence. It sorts before every other rank.
_END = -1
_BLOCKS_PER_MERGE = 64


def find_longest_earlier_matches(
    elements: DataFrame, store: Store, block_rows: int
) -> DataFrame:
    """For each position ``at``, return the ``length`` of its longest match at an earlier position.

    Positions with no match are omitted. Each task scans ``block_rows`` suffixes at a time.
    """
    suffixes, levels = rank_suffixes(elements, store)
    entries = add_global_row_number(
        suffixes.groupBy("rank").agg(F.min("at").alias("at")), ["rank"], "slot"
    )
    # Identical suffixes share one suffix array entry. All but the first are full-length matches.
    first_occurrences = entries.selectExpr("rank", "at AS first")
    duplicates = lookup_join(suffixes, first_occurrences.hint("merge"), ["rank"])
    duplicates = duplicates.filter("at > first").selectExpr(
        "at", "last - at + 1 AS length"
    )

    matches = [duplicates]
    pending_entries = with_lcp_lengths(entries, levels, store)
    pending_entries = pending_entries.selectExpr("*", "0L AS length")
    num_entries = entries.count()
    while True:
        blocks = pending_entries.withColumn(
            "block", expr(f"slot DIV {block_rows}")
        ).groupBy("block")
        output_schema = "slot long, at long, common long, length long, settled boolean"
        scanned = store(blocks.applyInArrow(_scan_intervals, output_schema))
        if block_rows > num_entries:
            return union_batches(*matches, scanned.select("at", "length")).filter(
                "length > 0"
            )
        matches.append(scanned.filter("settled").select("at", "length"))
        pending_entries = scanned.filter("NOT settled")
        block_rows = block_rows * _BLOCKS_PER_MERGE


def rank_suffixes(
    elements: DataFrame, store: Store
) -> tuple[DataFrame, list[DataFrame]]:
    """Sort all suffixes by prefix doubling (Manber and Myers, 1993). Symbols must be non-negative.

    Returns (``at``, ``last``, ``rank``), where ranks order the suffixes and identical suffixes tie,
    and one table per doubling that maps each rank to its ``head`` and ``tail`` ranks. Only distinct
    pairs are sorted, so even a very frequent substring adds just one row to the sort.
    """
    sequence_window = Window.partitionBy("last").orderBy("at")
    ranked = elements.select("at", "last", col("symbol").alias("rank"))
    levels, num_ranks = [], None
    while True:
        tail_rank = lead("rank", 2 ** len(levels), _END).over(sequence_window)
        pairs = store(
            ranked.select(
                "at", "last", col("rank").alias("head"), tail_rank.alias("tail")
            )
        )
        distinct_pairs = pairs.select("head", "tail").distinct().orderBy("head", "tail")
        level = store(distinct_pairs.withColumn("rank", monotonically_increasing_id()))
        # Once a doubling adds no distinct ranks, no later doubling can.
        prev_num_ranks = num_ranks
        num_ranks = level.count()
        if num_ranks in (0, prev_num_ranks):
            return pairs.selectExpr("at", "last", "head AS rank"), levels
        levels.append(level)
        ranked = pairs.join(level.hint("merge"), ["head", "tail"])


def with_lcp_lengths(
    entries: DataFrame, levels: list[DataFrame], store: Store
) -> DataFrame:
    """Return each entry's ``slot``, ``at`` and ``common``, its LCP length with the previous entry.

    The longest common prefix (LCP) is found by decomposing both ranks level by level: if the heads
    match, their length is added and the comparison continues with the tails. Each level's result
    is staged so that no query plan contains every level.
    """
    prev_entries = entries.selectExpr("slot + 1 AS slot", "rank AS other")
    pairs = entries.selectExpr("slot", "at", "rank AS own", "0L AS common")
    pairs = pairs.join(prev_entries.hint("merge"), "slot", "left")
    for level_idx, level in reversed(list(enumerate(levels))):
        for side in ("own", "other"):
            half_ranks = level.toDF(f"{side}_head", f"{side}_tail", side)
            pairs = pairs.join(half_ranks.hint("merge"), side, "left")
        pairs = pairs.selectExpr(
            "slot",
            "at",
            "if(own_head = other_head, own_tail, own_head) AS own",
            "if(own_head = other_head, other_tail, other_head) AS other",
            f"common + if(own_head = other_head, {2**level_idx}, 0) AS common",
        )
        pairs = store(pairs)
    return pairs.select("slot", "at", "common")


def _scan_intervals(block: pa.Table) -> pa.Table:
    """Traverse the LCP intervals of one suffix array block bottom-up.

    The suffixes in an interval share a prefix as long as its depth, so all but the earliest have a
    match of that length. An entry is ``settled`` if no longer match can exist outside the block;
    its match then represents it in later scans. At most two entries per depth remain pending for a
    scan over a larger block.
    """
    block = block.sort_by("slot")
    lcp = block["common"].to_numpy().copy()
    positions = block["at"].to_numpy().tolist()
    match_lengths = block["length"].to_numpy().tolist()
    stack = []
    for earliest_idx, depth in enumerate([*lcp[1:].tolist(), 0]):
        while stack and stack[-1][0] >= depth:
            prefix_length, later_idx = stack.pop()
            if positions[later_idx] < positions[earliest_idx]:
                earliest_idx, later_idx = later_idx, earliest_idx
            match_lengths[later_idx] = max(match_lengths[later_idx], prefix_length)
        stack.append((depth, earliest_idx))

    left_min_lcp = np.minimum.accumulate(lcp)
    right_min_lcp = np.minimum.accumulate(
        np.append(lcp[1:], np.iinfo(np.int64).max)[::-1]
    )[::-1]
    is_settled = np.array(match_lengths) >= np.maximum(left_min_lcp, right_min_lcp)
    pending_indices = np.flatnonzero(~is_settled)
    lcp[pending_indices] = np.minimum.reduceat(
        lcp, np.append(0, pending_indices[:-1] + 1)
    )
    columns = {
        "at": positions,
        "common": lcp,
        "length": match_lengths,
        "settled": is_settled,
    }
    return pa.table({"slot": block["slot"], **columns})
