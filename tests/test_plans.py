"""Check query plans for scans, shuffles, pushdown, join strategies and Python execution."""

import datetime as dt
import re

import pytest

from hardwood.operators.key_set import KeySet
from hardwood.operators.serving import filter_box_scores
from hardwood.queries import analytics, lake, live
from hardwood.schemas import BOX_SCORES
from hardwood.session import default_settings
from hardwood.sources.lake import Lake
from hardwood.sources.landing import Landing
from tests.support import create_dataframe

RUN_DATE = dt.date(2026, 1, 1)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan_text: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [analytics.game_possessions, analytics.player_stints, analytics.player_plus_minus],
)
def test_per_game_queries_use_one_scan_and_one_shuffle(spark, data_dir, plan, query):
    plan_text = plan(query(spark, data_dir))
    assert (
        count_plan_operators(plan_text, "Scan parquet"),
        count_plan_operators(plan_text, "Exchange"),
    ) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [lake.player_box_scores, live.fact_sheets_shots, analytics.lineup_scoring],
)
def test_queries_avoid_python_udfs_and_cross_joins(spark, data_dir, plan, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plan(query(spark, data_dir))
    )


# A result set is parsed in steps: the document and its validation, the first set, then each row.
@pytest.mark.parametrize(
    "query, parses", [(lake.game_results, 4), (live.fact_sheets_shots, 2)]
)
def test_filters_do_not_duplicate_json_parsing(spark, data_dir, query, parses):
    with default_settings(spark, {"spark.sql.debug.maxToStringFields": 1000}):
        optimized_plan = (
            query(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
        )
    assert optimized_plan.count("from_json(") == parses


def test_box_scores_prune_description_column(spark, data_dir, plan):
    assert "description" not in plan(lake.player_box_scores(spark, data_dir))


@pytest.mark.parametrize("query", [live.latest_feed, analytics.season_leaders])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, data_dir, plan, query):
    assert re.search(r", (10|12), Partial", plan(query(spark, data_dir)))


def test_season_and_run_date_filters_are_pushed_down_to_landing_scan(
    spark, data_dir, plan
):
    documents_df = Landing(spark, data_dir).documents(
        "team_documents", ["2024-25"], as_of=RUN_DATE
    )
    assert re.search(
        r"PushedFilters:.*EqualTo\(season.*LessThan\(ingested_at", plan(documents_df)
    )


def test_key_set_uses_pushdown_when_small_and_semi_join_when_large(
    spark, data_dir, plan
):
    documents_df = Landing(spark, data_dir).read("game_documents")
    small_df, large_df = (
        spark.range(n).selectExpr("string(id) AS game_id") for n in (20, 5000)
    )
    assert re.search(
        r"PushedFilters:.*In\(game_id", plan(KeySet(small_df).select(documents_df))
    )
    assert "LeftSemi" in plan(KeySet(large_df).select(documents_df))


def test_serving_prunes_season_and_date_partitions(spark, tmp_path, plan):
    gold = Lake(spark, str(tmp_path)).box_scores
    gold.replace(
        create_dataframe(
            spark, BOX_SCORES, [{"season": "2025-26", "game_date": RUN_DATE}]
        )
    )
    plan_text = plan(filter_box_scores(gold.read(), "2025-26", RUN_DATE))
    (partition_filters,) = re.findall("PartitionFilters:.*", plan_text)
    assert "2025-26" in partition_filters and str(RUN_DATE) in partition_filters


@pytest.mark.parametrize(
    "most, join", [(2500, "BroadcastHashJoin"), (2499, "SortMergeJoin")]
)
def test_distinct_key_count_determines_join_strategy(spark, plan, most, join):
    games_df = spark.range(3000).selectExpr("string(id) AS game_id")
    keys_df = spark.range(1_000_000).selectExpr("string(id % 2500) AS game_id")
    with default_settings(spark, {"spark.hardwood.maxBroadcastKeys": most}):
        unmatched_df = KeySet(keys_df).exclude(games_df)
    assert sorted(int(game_id) for (game_id,) in unmatched_df.collect()) == list(
        range(2500, 3000)
    )
    assert set(re.findall(r"\w+Join\b", plan(unmatched_df))) == {join}
