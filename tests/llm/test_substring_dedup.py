"""Tests for content-defined chunking and passage deduplication."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hardwood.llm.substring_dedup import (
    GEAR,
    chunk_bounds,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import documents, generate_text
from tests.support import records, values


def split_into_chunks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start:end] for start, end in pairwise(chunk_bounds(data, 20))]


@settings(deadline=None)
@given(st.binary(max_size=80))
def test_gear_hashes_match_bytewise_rolling_hash(data):
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@settings(deadline=None)
@given(st.text(min_size=1, max_size=300))
def test_chunks_split_on_character_boundaries_and_cover_text(text):
    assert (
        all(split_into_chunks(text))
        and "".join(chunk.decode() for chunk in split_into_chunks(text)) == text
    )


def test_insertion_changes_only_adjacent_chunks():
    for text in (generate_text(1, 2000), generate_text(2, 2000, "cc").replace(" ", "")):
        before = split_into_chunks(text)
        after = split_into_chunks(f"new {text[:4000]}inserted{text[4000:]}")
        assert len(before) > 200 and len(set(before) - set(after)) <= 5


def deduplicate_brute_force(texts: dict, max_extension: int) -> dict:
    """Deduplicate texts in order, trying every extension of each run of duplicate chunks."""
    seen, deduped = {}, {}
    for doc_id, text in texts.items():
        data, chunks, removed_offsets = (text or "").encode(), [], set()
        for start, end in pairwise(chunk_bounds(data, 20)) if data else []:
            chunks.append((start, end, seen.get(data[start:end])))
            context = (
                data[max(start - max_extension, 0) : start],
                data[end : end + max_extension],
            )
            seen.setdefault(data[start:end], context)
        for run in (
            list(run)
            for is_duplicate, run in groupby(chunks, lambda chunk: bool(chunk[2]))
            if is_duplicate
        ):
            (start, _, (before, _)), (_, end, (_, after)) = run[0], run[-1]
            starts = range(max(start - max_extension, 0), start)
            starts = (i for i in starts if i == 0 or data[i - 1 : i] == b" ")
            ends = range(end, min(end + max_extension, len(data)) + 1)
            ends = (i for i in ends if i == len(data) or b" " in data[i - 1 : i + 1])
            span_start = min(
                (i for i in starts if before.endswith(data[i:start])), default=start
            )
            span_end = max(
                (i for i in ends if after.startswith(data[end:i])), default=end
            )
            removed_offsets.update(
                range(span_start, span_end) if span_end - span_start >= 100 else ()
            )
        deduped[doc_id] = (
            text
            and bytes(
                b for i, b in enumerate(data) if i not in removed_offsets
            ).decode()
        )
    return deduped


@pytest.mark.parametrize("reach", [0, 160])
def test_passage_deduplication_matches_brute_force(spark, as_if_huge, reach):
    passage = generate_text("shared", 60)
    intra_doc_passage = generate_text("own", 70)
    phrase = generate_text("phrase", 8)
    texts = [
        f"{generate_text(n, 30 + n)} {passage} {generate_text(-n - 1, 25)}"
        for n in range(30)
    ]
    texts += [
        f"{generate_text(n, 40)} {phrase} {generate_text(-n - 1, 40)}"
        for n in range(30, 40)
    ]
    texts += [
        texts[35],
        f"{intra_doc_passage} and then {intra_doc_passage}",
        generate_text("long", 50_000) * 2,
        "a" * 9000,
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[36])]

    expected = deduplicate_brute_force(dict(rows), reach)
    actual = records(remove_repeated_passages(documents(spark, rows), reach=reach))
    assert len(actual) == len(rows)
    for row in actual:
        assert row["text"] == expected[row["doc_id"]] and row["doc_order"] == "extra"
        remaining = bytearray((dict(rows)[row["doc_id"]] or "").encode())
        for span in reversed(row["removed_spans"]):
            del remaining[span["start"] : span["end"]]
        assert remaining.decode() == (row["text"] or "")
    changed_ids = {row["doc_id"] for row in actual if row["removed_bytes"]}
    assert (
        changed_ids == {*range(1, 30), 40, 41, 42, 43, None}
        and expected[40] == expected[None] == ""
    )


def test_removes_entire_duplicate_passage_at_word_boundaries(spark, as_if_huge):
    rows, expected = [], {}
    for n in range(60):
        passage = generate_text(f"passage {n}", 55, ("aa", "bb", "cc")[n % 3])
        # Words next to the duplicate partially match those next to the original and must be kept.
        before = f"{generate_text(f'before {n}', n % 7)} é{n}x "
        after = f" x{n}é {generate_text(f'after {n}', 9)}"
        original = f"{generate_text(n, 20)} è{n}x {passage} x{n}è" if n % 2 else passage
        rows += [(n, original), (100 + n, before + passage + after), (200 + n, passage)]
        expected |= {n: original, 100 + n: before + after, 200 + n: ""}
    rows += [*rows[:3], (300, None), (301, "")]

    actual = records(remove_repeated_passages(documents(spark, rows)))
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["text"] or "").split() == expected.get(row["doc_id"], "").split()
        assert row["n_chunks"] == (
            len(split_into_chunks(text)) if (text := dict(rows)[row["doc_id"]]) else 0
        )


def test_min_size_applies_to_full_passage_not_matched_chunks(spark):
    rows, expected = [], {}
    for n in range(80):
        size = (90, 110)[n % 2]
        passage = generate_text(f"passage {n}", 40)[: size - 1] + "."
        before = f"{generate_text(f'before {n}', 9)} é{n}x "
        after = f" x{n}é {generate_text(f'after {n}', 9)}"
        original = f"{generate_text(n, 9)} è{n}x {passage} x{n}è"
        duplicate = before + passage + after
        if (
            0
            < sum(
                map(
                    len,
                    set(split_into_chunks(original))
                    & set(split_into_chunks(duplicate)),
                )
            )
            < 100
        ):
            rows += [(n, original), (100 + n, duplicate)]
            expected |= {
                n: original,
                100 + n: before + after if size >= 100 else duplicate,
            }
    assert sum(expected[n] != text for n, text in rows) >= 15

    actual = values(remove_repeated_passages(documents(spark, rows)), "doc_id", "text")
    assert {n: text.split() for n, text in actual} == {
        n: t.split() for n, t in expected.items()
    }


def test_removes_periodic_duplicates_regardless_of_start_word(spark):
    # The spam patterns are synthetic test data.
    patterns = ["spam ", "buy now ", "one two three four ", "哈", "=-"]
    rows, expected = [], {}
    for n, pattern in enumerate(patterns):
        periodic_text = (pattern * 120).strip()
        before = f"{generate_text(f'before {n}', 9)} é{n}x "
        after = f" x{n}é {generate_text(f'after {n}', 9)}"
        duplicate = before + periodic_text.split(" ", 1)[-1] + after
        rows += [
            (n, f"{generate_text(n, 9)} è{n}x {periodic_text} x{n}è"),
            (100 + n, duplicate),
        ]
        expected[100 + n] = before, after, pattern
        assert max(map(len, split_into_chunks(duplicate))) <= 80

    actual = dict(
        values(remove_repeated_passages(documents(spark, rows)), "doc_id", "text")
    )
    for doc_id, (before, after, pattern) in expected.items():
        assert actual[doc_id].startswith(before) and actual[doc_id].endswith(
            after.lstrip()
        )
        assert len(actual[doc_id].encode()) <= len((before + after).encode()) + 60
        assert pattern in actual[doc_id - 100]


def test_near_duplicate_keeps_only_changed_word(spark):
    head = generate_text("head", 80)
    tail = generate_text("tail", 80)
    rows = [
        (1, f"{head} old {tail}"),
        (2, f"{head} new {tail}"),
        (3, f"{generate_text(3, 60)} " * 3),
    ]
    actual = values(remove_repeated_passages(documents(spark, rows)), "doc_id", "text")
    assert actual == [rows[0], (2, "new "), (3, f"{generate_text(3, 60)} ")]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(documents(spark, []))) == []
