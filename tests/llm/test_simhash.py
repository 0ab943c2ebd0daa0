"""Tests for SimHash fingerprints and near-duplicate grouping against brute force."""

from itertools import combinations

import pytest
import xxhash

from hardwood.llm.simhash import (
    SegmentRing,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.corpus import documents, generate_text, compute_component_ids
from tests.support import assert_same_rows, values


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_segment_chains_cover_all_bit_flips_within_distance(distance):
    ring = SegmentRing(distance)
    chains_by_start = [ring.chains(start) for start in range(ring.segments)]
    for bits in combinations(range(64), distance):
        diff_mask = sum(1 << bit for bit in bits)
        assert any(
            all((diff_mask & mask).bit_count() <= max_bits for max_bits, mask in chains)
            for chains in chains_by_start
        )
    assert {chains[-1] for chains in chains_by_start} == {(distance, -1)}


def test_groups_match_brute_force(spark, as_if_huge):
    texts = [
        f"{generate_text(n % 3, 300)} {generate_text(-n, n % 7)}" for n in range(150)
    ]
    texts += [generate_text(n, 30) for n in range(500, 520)] + [
        generate_text("long", 70_000)
    ]
    texts += [
        None,
        "",
        " \n",
        "One",
        "one",
        "É two",
        "é\x0btwo",
        "a\xa0b c d",
        "a b c d",
    ]
    rows = [
        *enumerate(reversed(texts)),
        (0, texts[-1]),
        (None, texts[0]),
        (None, "only no id"),
    ]
    ids = [row[0] for row in rows]
    fingerprints = [compute_reference_simhash(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in pairs
    }
    assert {0, 1, 2, 3} <= set(distances.values())
    component_ids = compute_component_ids(
        ids, (pair for pair, distance in distances.items() if distance <= 2)
    )

    actual_df = group_near_duplicates(documents(spark, rows), part_rows=4)
    columns = ["doc_id", "fingerprint", "component_id"]
    expected = zip(
        ids, (f"{fingerprint:016x}" for fingerprint in fingerprints), component_ids
    )
    assert_same_rows(
        actual_df.select(columns), [dict(zip(columns, row)) for row in expected]
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, "a b c", "y"),
        (5, "a b c", "x"),
        (7, "A  b c"),
        (5, "other words"),
        (8, None),
    ]
    docs_df = documents(
        spark, [*rows, (9, ""), (None, "no id"), (None, "no id"), (None, "a b c")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id", "text", "lang") == [
        (5, "a b c", "x"),
        (5, "other words", None),
        (8, None, None),
        (None, "no id", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_near_duplicates(documents(spark, [])), "doc_id") == []
