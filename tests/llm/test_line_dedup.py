"""Tests for line deduplication and its suffix array, which is checked against brute force."""

import random
from os.path import commonprefix

from hardwood.llm.line_dedup import remove_repeated_lines
from hardwood.llm.queries import texts_without_repeated_lines
from hardwood.llm.rows import staging
from hardwood.llm.suffix_array import find_longest_earlier_matches, rank_suffixes
from hardwood.schemas import Schema
from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, generate_text
from tests.support import create_dataframe, records, values, write_parquet


def build_suffix_array_input(spark, sequences: list[list[int]]):
    """Return the suffix array input DataFrame for the sequences, and the suffix at each position."""
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    rows = [
        {"at": pos, "last": pos + len(s) - 1, "symbol": s[0]}
        for pos, s in enumerate(suffixes)
    ]
    return (
        create_dataframe(
            spark, Schema.of("at bigint, last bigint, symbol bigint"), rows
        ),
        suffixes,
    )


def test_suffix_ranks_match_lexicographic_order(spark):
    elements_df, suffixes = build_suffix_array_input(
        spark, [[1, 0, 2, 0, 2, 0], [2, 0, 2, 1], [2, 0]]
    )
    with staging(spark) as store:
        ranks = [
            rank
            for _, rank in values(rank_suffixes(elements_df, store)[0], "at", "rank")
        ]
    assert [[a < b for a in ranks] for b in ranks] == [
        [a < b for a in suffixes] for b in suffixes
    ]


def test_finds_longest_earlier_matches_across_block_boundaries(spark):
    rng = random.Random(3)
    sequences = [
        rng.choices(range(3), [6, 3, 1], k=rng.randint(1, 14)) for _ in range(80)
    ]
    elements_df, suffixes = build_suffix_array_input(
        spark, [*sequences, [0] * 15, sequences[0]]
    )
    expected = [
        (
            pos,
            max(
                (len(commonprefix([suffix, other])) for other in suffixes[:pos]),
                default=0,
            ),
        )
        for pos, suffix in enumerate(suffixes)
    ]
    with staging(spark) as store:
        actual = values(find_longest_earlier_matches(elements_df, store, block_rows=4))
    assert actual == [(pos, length) for pos, length in expected if length]


def test_removes_later_duplicate_runs_and_handles_edge_cases(spark, as_if_huge):
    banner, first, second = (
        generate_text(seed, 14) for seed in ("banner", "first", "second")
    )
    long_text = "\n".join(f"line {number}" for number in range(20_000))
    cases = [
        (1, f"{banner}\n{first}\nYes.\n{second}\nNo.", None, []),
        (1, f"{banner}\n{first}\nYes.\n{second}\nNo.", None, []),
        (2, f"own\n  {banner}\r\nmore\nYes.\nNo.", "own\nmore\nYes.\nNo.", [(1, 2)]),
        (3, f"\nYes.\n\n{second}\nNo.\n\nend", "\n\nend", [(1, 5)]),
        (
            4,
            "\n".join([generate_text("self", 14)] * 4),
            generate_text("self", 14),
            [(1, 4)],
        ),
        (5, f"{long_text}\n{first}\nYes.", long_text, [(20_000, 20_002)]),
        (6, "", None, []),
        (7, None, None, []),
        (8, " \n\n", None, []),
        (None, banner, "", [(0, 1)]),
    ]
    actual = records(
        remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    )
    actual.sort(key=lambda row: row["doc_id"] or 99)
    for row, (doc_id, text, deduped_text, runs) in zip(actual, cases, strict=True):
        assert (row["doc_id"], row["text"], row["at"]) == (
            doc_id,
            deduped_text if runs else text,
            "extra",
        )
        assert [tuple(run.values()) for run in row["removed_runs"]] == runs
        assert row["removed_lines"] == sum(end - start for start, end in runs)


def test_keeps_duplicate_runs_shorter_than_min_lines(spark):
    docs_df = documents(spark, enumerate(["a\nb\nc\nd", "a\nb\nx\nb\nc\nd"]))
    result_df = remove_repeated_lines(docs_df, min_lines=3, min_bytes=0)
    assert values(result_df, "doc_id", "text") == [(0, "a\nb\nc\nd"), (1, "a\nb\nx")]


def test_query_removes_short_duplicate_lines_regardless_of_frequency(spark, tmp_path):
    # The copyright notice is synthetic test data.
    duplicate_lines = ["All rights reserved."] * 30 + ["x"] * 2
    texts = [
        f"{generate_text(n, 9)}\n{line}\n{generate_text(-n - 1, 9)}"
        for n, line in enumerate(duplicate_lines)
    ]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    expected = {
        n: f"{generate_text(n, 9)}\n{generate_text(-n - 1, 9)}" for n in range(32)
    }
    expected |= {n: texts[n] for n in (0, 30)}
    result_df = texts_without_repeated_lines(spark, str(tmp_path))
    assert values(result_df, "doc_id", "text") == list(expected.items())


def test_keeps_unique_lines_between_duplicate_runs(spark):
    header = generate_text("head", 14)
    footer = generate_text("foot", 14)
    texts = [
        f"{header}\nfirst\n{footer}",
        f"{header}\nsecond\n\nthird\n{footer}",
        f"{footer}\n\n{header}\nend",
    ]
    result_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert values(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, "second\n\nthird"),
        (2, "end"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_lines(documents(spark, []))) == []


def test_joins_per_plan_do_not_grow_with_match_length(spark, staged_plans):
    elements_df, _ = build_suffix_array_input(spark, [[0] * 9])
    with staging(spark) as store:
        actual = values(
            find_longest_earlier_matches(elements_df, store, block_rows=100)
        )
    assert actual == [(pos, 9 - pos) for pos in range(1, 9)]
    assert max(plan.count("Join") for plan in staged_plans) == 3
