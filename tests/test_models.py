"""Validate the models against closed-form solutions, brute force and holdout metrics."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from hardwood.models import archetypes, neighbours, networks, predictions, ratings
from hardwood.models.fixed_point import solve_fixed_point
from hardwood.operators.box_scores import build_credited_box_scores
from hardwood.operators.serving import RADAR_AXES
from hardwood.queries import models
from hardwood.schemas import FLAT_ACTIONS, Schema
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_dataframe,
    records,
    values,
)

SHARE_COLUMNS = ["share_2pt", "share_3pt", "share_reb", "share_ast"]


def index_by(rows: list[dict], *keys: str) -> dict:
    indexed = {tuple(row[key] for key in keys): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def test_elo_matches_sequential_monthly_updates(spark, either_dir):
    games_by_month = defaultdict(lambda: defaultdict(list))
    for game in query_duckdb(either_dir, "FROM {{team_games}}"):
        games_by_month[game["game_date"].replace(day=1)][game["team_id"]].append(game)
    elo, expected = defaultdict(lambda: 1500.0), []
    for month in sorted(games_by_month):
        prev_elo = elo.copy()
        for team, games in games_by_month[month].items():
            elo_diffs = np.array(
                [prev_elo[game["opponent_id"]] - prev_elo[team] for game in games]
            )
            won = np.array([game["pts"] > game["pts_allowed"] for game in games])
            elo[team] += float(64 * np.mean(won - 1 / (1 + 10 ** (elo_diffs / 400))))
            expected.append(
                {
                    "team_id": team,
                    "month_start": month,
                    "games": len(games),
                    "rating": elo[team],
                }
            )
    assert_same_rows(models.team_elo_ratings(spark, either_dir), expected)


def test_power_ratings_match_linear_system_solution(spark, either_dir):
    games = query_duckdb(either_dir, "FROM {{team_games}}")
    team_index = {
        team: i for i, team in enumerate({(g["season"], g["team_id"]) for g in games})
    }
    matrix = 5.0 * np.eye(len(team_index))
    margins = np.zeros(len(team_index))
    for game in games:
        row_idx = team_index[game["season"], game["team_id"]]
        matrix[row_idx, row_idx] += 1
        matrix[row_idx, team_index[game["season"], game["opponent_id"]]] -= 1
        margins[row_idx] += game["pts"] - game["pts_allowed"]
    expected = 100 + np.linalg.solve(matrix, margins)

    actual = index_by(
        records(models.team_power_ratings(spark, either_dir)), "season", "team_id"
    )
    assert actual.keys() == team_index.keys()
    for team, i in team_index.items():
        assert (actual[team]["games"], actual[team]["margin"]) == (
            matrix[i, i] - 5,
            margins[i],
        )
        assert actual[team]["rating"] == pytest.approx(expected[i], rel=2e-5)


def test_adjusted_plus_minus_matches_ridge_solution(spark, either_dir):
    possessions = query_duckdb(
        either_dir,
        """WITH fives AS {{fives_on_court}}
        SELECT p.points, own.five AS offense, other.five AS defense
        FROM {{game_possessions}} p
        JOIN fives own ON own.game_id = p.game_id AND own.actionnumber = first_action
        JOIN fives other ON other.game_id = p.game_id AND other.actionnumber = first_action
        WHERE own.teamid = p.teamid AND other.teamid <> p.teamid""",
    )
    counts = Counter(
        player for row in possessions for player in {*row["offense"], *row["defense"]}
    )
    players = list(counts)
    X = np.array([np.isin(players, row["offense"]) for row in possessions], dtype=float)
    X -= np.array([np.isin(players, row["defense"]) for row in possessions])
    points = np.array([row["points"] for row in possessions])
    ridge_matrix = X.T @ X + 500 * np.eye(len(players))
    expected = 100 * (
        points.mean() + np.linalg.solve(ridge_matrix, X.T @ (points - points.mean()))
    )

    actual = records(models.adjusted_plus_minus(spark, either_dir))
    assert {row["player_id"]: row["possessions"] for row in actual} == counts
    actual_ratings = {row["player_id"]: row["rating"] for row in actual}
    assert actual_ratings == pytest.approx(dict(zip(players, expected)), rel=2e-4)


def compute_exact_page_rank(edges: list[tuple[int, int]]) -> dict[int, float]:
    node_index = {player: i for i, player in enumerate(set(itertools.chain(*edges)))}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    matrix = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(node_index, np.linalg.solve(matrix, np.full(len(node_index), 0.15)))
    )


def test_playmaker_rank_matches_exact_page_rank(spark, either_dir):
    assists = query_duckdb(
        either_dir, "SELECT scorer_id, passer_id, assists FROM {{assist_pairs}}"
    )
    edges = [
        (a["scorer_id"], a["passer_id"]) for a in assists for _ in range(a["assists"])
    ]
    actual = records(models.playmaker_rank(spark, either_dir))
    scores = {row["player_id"]: row["score"] for row in actual}
    assert scores == pytest.approx(compute_exact_page_rank(edges), rel=5e-4)
    assist_counts = Counter(passer for _, passer in edges)
    assert all(row["assists"] == assist_counts[row["player_id"]] for row in actual)


def test_playmaker_rank_handles_hub_long_chain_and_cycle(spark):
    edges = [(player, 1) for player in range(100, 400)]
    edges += [(player, player + 1) for player in range(1, 25)] + [
        (50, 51),
        (51, 50),
        (100, 50),
    ]
    assists_df = spark.createDataFrame(
        edges, ["personid", "assistpersonid"]
    ).selectExpr(
        "*",
        "string(personid) AS game_id",
        "assistpersonid AS actionnumber",
        "'Made' AS shotresult",
    )
    actual = values(networks.compute_playmaker_rank(assists_df), "player_id", "score")
    assert dict(actual) == pytest.approx(compute_exact_page_rank(edges), rel=5e-4)


def test_fixed_point_variable_without_edges_keeps_base_value(spark, as_if_huge):
    equations = [("a", 2.0, 1e-9), ("b", 1.0, 1e-9)]
    variables_df = spark.createDataFrame(equations, ["id", "base", "tolerance"])
    edges_df = spark.createDataFrame([("b", "b", 0.5)], ["source", "target", "weight"])
    assert dict(values(solve_fixed_point(variables_df, edges_df))) == pytest.approx(
        {"a": 2.0, "b": 2.0}
    )


def test_teammate_components_match_merged_rosters(spark, either_dir):
    rosters = query_duckdb(
        either_dir,
        """SELECT list(personid) AS players FROM game_actions
        WHERE teamid IS NOT NULL AND personid <> 0 GROUP BY game_id, teamid""",
    )
    components = []
    for roster in (set(row["players"]) for row in rosters):
        merged = roster.union(
            *(component for component in components if component & roster)
        )
        components = [
            component for component in components if not component & roster
        ] + [merged]
    expected = [
        {
            "player_id": player,
            "circle_id": min(component),
            "circle_size": len(component),
        }
        for component in components
        for player in component
    ]
    assert_same_rows(models.teammate_circles(spark, either_dir), expected)


def test_long_chain_and_isolated_node_form_two_components(spark):
    edges_df = spark.range(1500).selectExpr("id AS a", "id + 1 AS b")
    edges_df = edges_df.union(spark.range(-1, 0).selectExpr("id", "id"))
    sizes_df = networks.connected_components(edges_df).groupBy("component").count()
    assert values(sizes_df, "count") == [(1,), (1501,)]


def assert_exact_neighbours(
    actual: list[dict], points: dict[tuple, list[float]]
) -> None:
    by_key = defaultdict(list)
    for row in sorted(actual, key=lambda row: row["neighbour_no"]):
        by_key[row["season"], row["player_id"]].append(row)
    player_ids = np.array([key[1] for key in points])
    vectors = np.array(list(points.values()))
    for key, point in points.items():
        expected = np.sort(
            np.linalg.norm(vectors[player_ids != key[1]] - point, axis=1)
        )[:5]
        neighbour_keys = [
            (row["other_season"], row["other_player_id"]) for row in by_key[key]
        ]
        assert [row["neighbour_no"] for row in by_key[key]] == list(
            range(1, len(expected) + 1)
        )
        assert len(set(neighbour_keys)) == len(neighbour_keys) and all(
            k[1] != key[1] for k in neighbour_keys
        )
        true_distances = [
            np.linalg.norm(np.subtract(points[k], point)) for k in neighbour_keys
        ]
        assert [row["distance"] for row in by_key[key]] == pytest.approx(
            expected, abs=1e-12
        )
        assert true_distances == pytest.approx(expected, abs=1e-12)


def test_similar_players_match_brute_force_nearest_neighbours(spark, either_dir):
    profiles = query_duckdb(
        either_dir,
        """SELECT season, player_id, [least(pts / games / 40, 1), least(reb / games / 15, 1),
            least(ast / games / 12, 1), least((stl + blk) / games / 6, 1), pct_fg] AS point
        FROM {{player_season_totals}} WHERE season IS NOT NULL""",
    )
    points = {(row["season"], row["player_id"]): row["point"] for row in profiles}
    assert_exact_neighbours(records(models.similar_players(spark, either_dir)), points)


@pytest.mark.parametrize("players, cell_points", [(1, 8), (2, 1), (400, 8), (400, 100)])
def test_neighbours_are_exact_across_cells_with_ties_and_duplicates(
    spark, players, cell_points
):
    rng = random.Random(players)
    samplers = [
        lambda: [0.0] * 5,
        lambda: [rng.randrange(3) / 2 for _ in range(5)],
        lambda: [rng.random() ** 3 for _ in range(5)],
    ]
    points = {
        (season, n): rng.choice(samplers)() for n in range(players) for season in "abc"
    }
    df = spark.createDataFrame(
        [(*key, *point) for key, point in points.items()],
        ["season", "player_id", *RADAR_AXES],
    )
    actual_df = neighbours.find_nearest_seasons(df, cell_points=cell_points)
    assert_exact_neighbours(records(actual_df), points)


def compute_inertia_and_nearest_centroid_share(rows: list[dict]) -> tuple[float, float]:
    points = np.array([[row[name] for name in SHARE_COLUMNS] for row in rows])
    labels = np.array([row["archetype"] for row in rows])
    centroids = np.array(
        [points[labels == k].mean(axis=0) for k in range(labels.max() + 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    return assigned_sq_distances.sum(), np.mean(
        assigned_sq_distances <= sq_distances.min(axis=1) + 1e-15
    )


def compute_best_kmeans_inertia(points: np.ndarray) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(100):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        inertias.append(
            ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1).sum()
        )
    return min(inertias)


def test_archetype_clusters_converge_with_low_inertia(spark, either_dir):
    expected_shares = query_duckdb(
        either_dir,
        """SELECT player_id, avg((kind = '2pt')::INT) AS share_2pt,
            avg((kind = '3pt')::INT) AS share_3pt, avg((kind = 'rebound')::INT) AS share_reb,
            avg((kind = 'pass')::INT) AS share_ast
        FROM (SELECT personid AS player_id, lower(actiontype) AS kind FROM {{plays}}
              WHERE kind IN ('2pt', '3pt', 'rebound')
              UNION ALL SELECT assistpersonid, 'pass' FROM {{plays}})
        WHERE player_id <> 0 GROUP BY player_id HAVING count(*) >= 20""",
    )
    actual_df = models.player_archetypes(spark, either_dir)
    assert_same_rows(actual_df.drop("archetype"), expected_shares)
    assert values(actual_df.select("archetype").distinct()) == [(0,), (1,), (2,), (3,)]
    inertia, nearest_centroid_share = compute_inertia_and_nearest_centroid_share(
        records(actual_df)
    )
    assert nearest_centroid_share >= 0.99
    assert inertia <= 1.05 * compute_best_kmeans_inertia(
        np.array(values(actual_df, *SHARE_COLUMNS))
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_archetypes_separate_nearly_identical_points(spark, distinct_points):
    offsets = [1e-4 * (player % distinct_points) for player in range(12)]
    rows = [
        (n, 0.31 + offset, 0.25 - offset, 0.23, 0.21)
        for n, offset in enumerate(offsets)
    ]
    actual_df = archetypes.cluster_styles(
        spark.createDataFrame(rows, ["player_id", *SHARE_COLUMNS])
    )
    assert actual_df.select("archetype").distinct().count() == distinct_points
    assert compute_inertia_and_nearest_centroid_share(
        records(actual_df)
    ) == pytest.approx((0, 1))


def simulate_games(season_years: dict[str, int], games: int = 120) -> list[dict]:
    """Generate synthetic games where closer shots go in more often and some players shoot more."""
    rng, rows = random.Random(3), []
    for (season, year), game in itertools.product(season_years.items(), range(games)):
        for action_no in range(80):
            team = 1 + action_no % 2
            distance_ft = rng.uniform(0, 30)
            row = {
                "game_id": f"{year}-{game}",
                "season": season,
                "timeactual": f"{dt.date(year, 1, 1) + dt.timedelta(game)}T20:00:00Z",
                "actionnumber": action_no,
                "period": 1 + action_no // 20,
                "clock": (
                    f"PT{11 - action_no % 20 * 12 // 20}M00S"
                    if action_no % 7
                    else "soon"
                ),
                "actiontype": "3pt" if distance_ft > 23 else "2pt",
                "shotdistance": distance_ft,
                "shotresult": (
                    "Made" if rng.random() < 0.75 - distance_ft / 60 else "Missed"
                ),
                "teamid": team,
                "personid": (
                    10 * team + int(6 * rng.random() ** 2) if action_no % 9 else None
                ),
            }
            rows.append(row)
    return rows


@pytest.fixture(scope="module")
def two_seasons(spark):
    return create_dataframe(
        spark, FLAT_ACTIONS, simulate_games({"old": 2025, "new": 2026})
    ).checkpoint()


def log_loss(labels: np.ndarray, probabilities) -> float:
    return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))


def test_shot_model_beats_make_rate_baseline_on_holdout(two_seasons):
    actual_df = predictions.predict_shot_probabilities(two_seasons, ["old"], "new")
    made, p_made = np.array(values(actual_df, "made", "p_made")).T
    assert len(made) == 120 * 80 and ((0 < p_made) & (p_made < 1)).all()
    assert log_loss(made, p_made) < 0.96 * log_loss(made, made.mean())


def test_shot_model_has_no_label_leakage(two_seasons):
    all_missed_df = two_seasons.selectExpr(
        "* EXCEPT (shotresult)",
        "if(season = 'new', 'Missed', shotresult) AS shotresult",
    )
    original_probs, altered_probs = (
        np.array(
            values(predictions.predict_shot_probabilities(df, ["old"], "new"), "p_made")
        )
        for df in (two_seasons, all_missed_df)
    )
    assert original_probs == pytest.approx(altered_probs, abs=1e-4)


def test_win_probability_is_accurate_and_monotonic_in_margin(two_seasons):
    actual_df = predictions.predict_win_probabilities(two_seasons, ["old"], "new")
    won, p_win = np.array(values(actual_df, "a_won", "p_a_wins")).T
    assert np.mean((won - p_win) ** 2) < 0.19
    with_clock_df = actual_df.join(two_seasons, ["game_id", "actionnumber"])
    game_states = values(with_clock_df, "period", "clock", "margin", "p_a_wins")
    assert all(
        a[:2] != b[:2] or a[3] <= b[3] for a, b in itertools.pairwise(game_states)
    )


def test_forecast_beats_mean_baseline_without_lookahead_bias(two_seasons):
    box_scores_df = build_credited_box_scores(two_seasons)
    cutoff = dt.date(2025, 7, 1)
    forecast_df = predictions.forecast_points(box_scores_df, cutoff)
    actual_pts, predicted_pts = np.array(values(forecast_df, "pts", "predicted_pts")).T
    assert np.mean((actual_pts - predicted_pts) ** 2) < 0.8 * actual_pts.var()

    altered_box_scores_df = box_scores_df.selectExpr(
        "* EXCEPT (pts)", "if(game_date >= '2026-01-01', 99, pts) AS pts"
    )
    altered_forecast_df = predictions.forecast_points(altered_box_scores_df, cutoff)
    assert_same_rows(
        *(
            df.filter("game_id = '2026-0'").drop("pts")
            for df in (forecast_df, altered_forecast_df)
        )
    )


def test_models_score_every_row_with_empty_training_set(spark):
    actions_df = create_dataframe(
        spark, FLAT_ACTIONS, simulate_games({"new": 2026}, games=3)
    )
    shot_probs_df = predictions.predict_shot_probabilities(actions_df, ["old"], "new")
    assert values(shot_probs_df, "p_made") == [(0.5,)] * 240
    win_probs_df = predictions.predict_win_probabilities(actions_df, ["old"], "new")
    assert set(values(win_probs_df, "p_a_wins")) == {(0.5,)}


@pytest.mark.parametrize("games_before", [0, 2, 3])
def test_forecast_handles_small_constant_training_set(spark, games_before):
    schema = Schema.of("player_id bigint, game_id string, game_date date, pts bigint")
    games = [
        {
            "player_id": 1,
            "game_id": str(day),
            "game_date": dt.date(2025, 1, day),
            "pts": 7,
        }
        for day in range(1, 6)
    ]
    cutoff = dt.date(2025, 1, 1 + games_before)
    forecast_df = predictions.forecast_points(
        create_dataframe(spark, schema, games), cutoff
    )
    assert np.array(values(forecast_df, "predicted_pts")) == pytest.approx(7)


@pytest.mark.parametrize(
    "query, prediction, examples",
    [
        (
            models.shot_make_model,
            "p_made",
            """SELECT game_id, actionnumber, (shotresult ILIKE 'made')::INT AS made FROM {{plays}}
            WHERE season = '2025-26' AND actiontype ILIKE '%pt%' AND shotdistance BETWEEN 0 AND 94
              AND lower(shotresult) IN ('made', 'missed')""",
        ),
        (
            models.win_probability_model,
            "p_a_wins",
            """SELECT game_id, actionnumber, margin, (final_margin > 0)::INT AS a_won
            FROM {{score_margins}} JOIN {{lead_changes}} USING (game_id)
            JOIN {{season_label_audit}} USING (game_id)
            WHERE final_margin <> 0 AND season = '2025-26'""",
        ),
        (
            models.points_forecast,
            "predicted_pts",
            """SELECT player_id, game_id, pts FROM {{player_rolling_form}}
            WHERE game_no > 1 AND game_date >= '2025-07-01'""",
        ),
    ],
    ids=["shots", "wins", "points"],
)
def test_every_example_gets_a_prediction(
    spark, either_dir, query, prediction, examples
):
    actual_df = query(spark, either_dir)
    assert_same_rows(actual_df.drop(prediction), query_duckdb(either_dir, examples))
    assert all(0 <= value < float("inf") for (value,) in values(actual_df, prediction))


def test_adjusted_plus_minus_is_empty_without_matchups(spark):
    empty_matchups_df = ratings.compute_lineup_matchups(
        create_dataframe(spark, FLAT_ACTIONS, [])
    )
    assert ratings.compute_adjusted_plus_minus(empty_matchups_df).count() == 0
