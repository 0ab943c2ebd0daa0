"""Validate window operations on groups of any size against plain Python reference results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from hardwood.operators import sequences
from hardwood.operators.ranking import add_global_row_number, rank_by_score
from hardwood.operators.sequences import Sequences
from hardwood.operators.skew import lookup_join
from hardwood.schemas import Schema
from hardwood.session import default_settings
from tests.support import assert_same_rows, create_dataframe, records, values

STEPS_SCHEMA = Schema.of("owner string, step bigint, value bigint")


@pytest.fixture(scope="module")
def steps() -> list[dict]:
    """Return skewed rows with a hot key, a null key and a long run of null values."""
    rng = random.Random(0)
    return [
        {
            "owner": rng.choice(["hot"] * 8 + ["a", "b", None]),
            "step": step,
            "value": None if 100 < step < 220 else rng.choice([None, -2, 1, 1, 1, 5]),
        }
        for step in range(300)
    ]


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_python_reference(spark, as_if_huge, steps, split):
    history, expected = defaultdict(list), []
    for row in steps:
        preceding = [
            step["value"] for step in history[row["owner"]] if step["value"] is not None
        ]
        history[row["owner"]].append(row)
        aggregates = {
            "total": sum(preceding) + (row["value"] or 0),
            "previous": preceding[-1] if preceding else None,
            "latest": row["value"] or (preceding[-1] if preceding else None),
            "greatest": max(preceding, default=None),
            "last_three": [step["step"] for step in history[row["owner"]][-3:]],
            "ninety_before": [step["step"] for step in history[row["owner"]][-91:-1]],
        }
        expected.append(row | aggregates)

    value, step = col("value"), col("step")
    actual_df = Sequences(["owner"], ["step"], split).scan(
        create_dataframe(spark, STEPS_SCHEMA, steps[::-1]),
        total=sequences.running_sum(value),
        previous=sequences.previous_non_null(value),
        latest=sequences.last_non_null(value),
        greatest=sequences.preceding_max(value),
        last_three=sequences.trailing_values(step, 3),
        ninety_before=sequences.trailing_values(step, 90, with_current=False),
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("split", [False, True])
def test_run_numbers_streaks_totals_and_as_of_join(spark, as_if_huge, split):
    inputs = [1, 1, None, None, 1, 2, 1, 1]
    df = create_dataframe(
        spark,
        STEPS_SCHEMA,
        [{"step": step, "value": value} for step, value in enumerate(inputs)],
    )
    by_owner = Sequences(["owner"], ["step"], split)

    def collect_ordered(result_df, column):
        return [value for _, value in values(result_df, "step", column)]

    assert collect_ordered(by_owner.stretches(df, "value"), "stretch_no") == [
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        5,
    ]
    assert collect_ordered(by_owner.streaks(df, expr("value = 1")), "streak") == [
        1,
        2,
        0,
        0,
        1,
        0,
        1,
        2,
    ]
    assert (
        collect_ordered(by_owner.totals(df, total=F.sum("value")), "total") == [7] * 8
    )
    updates_df = df.filter("step IN (2, 5)").selectExpr(
        "owner", "step", "10 * step AS news"
    )
    joined_df = by_owner.as_of(df, updates_df, time="step", value="news")
    assert collect_ordered(joined_df, "news") == [None, None, 20, 20, 20, 50, 50, 50]


@pytest.mark.parametrize(
    "owner, split", [("id % 1000", False), ("if(id % 3 = 0, 0, id)", True)]
)
def test_split_is_enabled_only_for_skewed_groups(spark, owner, split):
    df = spark.range(600_000).selectExpr("id", f"{owner} AS owner")
    assert Sequences.measure(df, ["owner"], ["id"]).split is split


def test_global_row_numbers_are_consecutive_across_partitions(spark, as_if_huge):
    numbered_df = add_global_row_number(spark.range(1000), [desc("id")])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert records(numbered_df) == [
        {"position": n + 1, "id": 999 - n} for n in range(1000)
    ]
    assert records(add_global_row_number(spark.range(0), ["id"])) == []


def test_ties_share_a_rank(spark):
    df = create_dataframe(
        spark, STEPS_SCHEMA, [{"value": value} for value in (9, 9, 7, 7, 7, 1)]
    )
    ranks = values(rank_by_score(df, ["owner"], "value").distinct(), "value", "place")
    assert ranks == [(1, 6), (7, 3), (9, 1)]


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, as_if_huge):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "id"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with default_settings(spark, skew_settings):
        assert joined_df.toArrow().num_rows == 200_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
