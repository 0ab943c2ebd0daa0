"""Tests for data mixing: source targets, sampling rates and copy counts."""

import math
import random
import re
from collections import Counter

import pytest

from hardwood.llm.mixing import assign_round_robin_weights, plan_mix, replicate_rows
from hardwood.schemas import Schema
from tests.llm.corpus import documents, table
from tests.support import records, values

WEIGHTS_SCHEMA = Schema.of("source string, weight double")


def generate_source_documents(
    source: str | None, num_words: int, start_id: int
) -> list[tuple]:
    """Generate documents with skewed sizes that total ``num_words`` words."""
    rng, rows = random.Random(start_id), []
    while num_words:
        size = min(num_words, int(rng.paretovariate(1.5) * 5), 150)
        rows.append((start_id + len(rows), " w\xa0w\t" * size, None, source))
        num_words -= size
    return rows


def test_exponentially_tilted_rates_meet_source_targets(spark, capsys):
    # Sources sort by code point as B, a, c, é, then null, with weights 5, 2, 1, 5 and 2.
    # B hits its cap immediately, and é only after B's excess is redistributed.
    # The other three split the remaining 12,000 words in a 2:1:2 ratio.
    word_counts = {"B": 100, "a": 2000, "c": 15_500, "é": 3500, None: 1700}
    targets = {"B": 300, "a": 4800, "c": 2400, "é": 10_500, None: 4800}
    rows = [
        row
        for n, source in enumerate(word_counts)
        for row in generate_source_documents(source, word_counts[source], n * 10_000)
    ]
    rows += [(None, None, None, "a"), (None, None, None, "a"), (-1, " \n", None, "c")]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, assign_round_robin_weights(docs_df, [5, 2, 1]))
    actual = records(plan_df)
    assert len(actual) == len(rows) and {row["a.b"] for row in actual} == {"extra"}

    for source, target in targets.items():
        source_rows = [row for row in actual if row["source"] == source]
        assert {
            (row["source_size"], round(row["target"], 6)) for row in source_rows
        } == {(word_counts[source], target)}
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=1e-4
        )
        sampled_words = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_words - target) <= max(row["size"] for row in source_rows) / 2
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 3
            for row in source_rows
        )
        uncapped_rows = [row for row in source_rows if row["size"] and row["rate"] < 3]
        assert (
            len(
                {round(math.log(row["rate"]) / row["size"], 9) for row in uncapped_rows}
            )
            <= 1
        )

    copy_counts = Counter(row["doc_id"] for row in actual for _ in range(row["copies"]))
    reordered_plan_df = plan_mix(
        documents(spark, rows[::-1]).repartition(5),
        assign_round_robin_weights(docs_df, [5, 2, 1]),
    )
    assert (
        Counter(
            doc_id for (doc_id,) in values(replicate_rows(reordered_plan_df), "doc_id")
        )
        == copy_counts
    )
    plan_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_unweighted_or_empty_sources_get_zero_copies(spark):
    rows = [
        (1, "w " * 200_000, None, "long"),
        (2, "a b", None, "unlisted"),
        (3, "", None, "blank"),
    ]
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("long", 1.0), ("long", None), ("blank", 9.0), ("gone", 4.0)],
    )
    plan_df = plan_mix(
        documents(spark, [*rows, rows[0]]), weights_df, share=5.0, max_copies=2
    )
    expected = [(1, 800_000.0, 2), (1, 800_000.0, 2), (2, 0.0, 0), (3, 0.0, 0)]
    assert values(plan_df, "doc_id", "target", "copies") == expected


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        records(
            replicate_rows(plan_mix(docs_df, assign_round_robin_weights(docs_df, [1])))
        )
        == []
    )
