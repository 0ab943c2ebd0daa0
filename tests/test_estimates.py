"""Tests for sketch-based estimates against exact counts and ranks."""

from bisect import bisect_left, bisect_right

from hardwood.analytics.summaries import estimate_active_players
from hardwood.queries import analytics, live
from tests.support import query_duckdb, records


def assert_near_quantile(
    estimate: float, sorted_values: list[float], quantile: float
) -> None:
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.002 * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate must be one of the values"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_active_player_estimates_are_within_tolerance(spark, either_dir):
    exact = query_duckdb(
        either_dir,
        """SELECT 2 - bit_count(grouping(season, action_type)) AS level, season, action_type,
            count(DISTINCT personid) AS players, count(DISTINCT game_id) AS games
        FROM (SELECT *, lower(actiontype) AS action_type FROM game_actions WHERE personid <> 0)
        GROUP BY ROLLUP (season, action_type)""",
    )
    actual = records(analytics.approx_active_players(spark, either_dir))
    estimates = {
        (row["level"], row["season"], row["action_type"]): row for row in actual
    }
    assert len(actual) == len(estimates) == len(exact)
    for row in exact:
        estimate = estimates[row["level"], row["season"], row["action_type"]]
        assert all(
            abs(estimate[n] - row[n]) <= 0.03 * row[n] for n in ("players", "games")
        )


def test_active_player_estimates_are_accurate_at_high_cardinality(spark):
    actions_df = spark.range(1, 300_001).selectExpr(
        "id AS personid",
        "string(id div 3) AS game_id",
        "'2025-26' AS season",
        "string(id % 2) AS actiontype",
    )
    total = estimate_active_players(actions_df).filter("level = 0").first()
    assert (
        abs(total.players / 300_000 - 1) < 0.03
        and abs(total.games / 100_000 - 1) < 0.03
    )


def test_shot_distance_quantiles_are_within_rank_tolerance(spark, either_dir):
    exact = query_duckdb(
        either_dir,
        """SELECT season, teamid, list(shotdistance ORDER BY shotdistance) AS distances
        FROM {{plays}} WHERE actiontype ILIKE '%pt%' AND shotdistance BETWEEN 0 AND 94
        GROUP BY ALL""",
    )
    distances = {(row["season"], row["teamid"]): row["distances"] for row in exact}
    for row in records(analytics.approx_shot_distance_quantiles(spark, either_dir)):
        team_distances = distances.pop((row["season"], row["teamid"]))
        assert row["shots"] == len(team_distances)
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p90", 0.9)):
            assert_near_quantile(row[name], team_distances, quantile)
    assert not distances


def test_delay_quantiles_are_within_rank_tolerance(spark, either_dir):
    exact = query_duckdb(
        either_dir,
        """SELECT to_timestamp(epoch_us(arrived_at) // 3600000000 * 3600) AS hour_start,
            list_sort(list((epoch_us(arrived_at) - epoch_us(action_timestamp)) / 1e6)) AS delays
        FROM {{live_plays}} WHERE action_timestamp IS NOT NULL GROUP BY ALL""",
    )
    delays = {row["hour_start"]: row["delays"] for row in exact}
    for row in records(live.live_delay_quantiles(spark, either_dir)):
        hour_delays = delays.pop(row["hour_start"])
        assert row["messages"] == len(hour_delays)
        assert_near_quantile(row["p50"], hour_delays, 0.5)
        assert_near_quantile(row["p95"], hour_delays, 0.95)
    assert not delays
