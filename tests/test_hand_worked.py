"""Query tests with hand-calculated results and inputs on both sides of each threshold.

All games, teams and players are synthetic.
"""

import json

import pytest

from hardwood.queries.catalog import all_queries
from tests.support import (
    assert_same_rows,
    make_game_document,
    write_landing_tables,
    make_result_set_document,
    parse_utc,
)


@pytest.fixture
def check(request, spark, tmp_path):
    """Run the query matching the test name and compare selected columns with the expected rows."""

    def assert_query_results(columns: str, expected: list[tuple], **tables) -> None:
        query = all_queries()[request.node.name.removeprefix("test_")]
        actual_df = query(spark, write_landing_tables(tmp_path, **tables)).select(
            columns.split()
        )
        assert_same_rows(
            actual_df,
            [dict(zip(actual_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_results


def make_action(
    team: int | None, player: int, kind: str, subtype: str | None = None, **overrides
) -> dict:
    return {
        "teamid": team,
        "personid": player,
        "actiontype": kind,
        "subtype": subtype,
    } | overrides


def made(team: int, player: int, points: int = 2, **overrides) -> dict:
    kind = "freethrow" if points == 1 else f"{points}pt"
    return make_action(team, player, kind, shotresult="Made", **overrides)


def make_missed_shot(team: int, player: int, **overrides) -> dict:
    return make_action(team, player, "2pt", shotresult="Missed", **overrides)


def make_game_actions(*actions: dict, name: str = "g", day: int = 1) -> list[dict]:
    defaults = {"game_id": name, "season": "s", "period": 1, "clock": "PT12M00.00S"}
    defaults["timeactual"] = f"2026-01-0{day}T20:00:00Z"
    numbered_actions = enumerate(actions, 1)
    return [
        defaults | {"actionnumber": n, "ordernumber": n} | action
        for n, action in numbered_actions
    ]


def make_game_log_documents(*games: tuple, more_rows: tuple = ()) -> list[dict]:
    """Build one game log document from (id, day, home team, away team, home pts, away pts) tuples."""
    rows = list(more_rows)
    for game_id, day, home, away, home_pts, away_pts in games:
        rows.append([game_id, f"2026-01-{day:02d}", "A vs. B", home, home_pts])
        rows.append([game_id, f"2026-01-{day:02d}", "B @ A", away, away_pts])
    headers = ["GAME_ID", "GAME_DATE", "MATCHUP", "TEAM_ID", "PTS"]
    return [make_result_set_document("s", "2026-02-01", headers, rows)]


def make_player_document(timestamp_suffix: str, *rows: list) -> dict:
    return make_result_set_document(
        "s",
        f"2026-01-{timestamp_suffix}",
        ["PLAYER_ID", "TEAM_ID", "PLAYER_NAME"],
        list(rows),
    )


SUBSTITUTION_ACTIONS = make_game_actions(
    *(make_missed_shot(1, player) for player in range(1, 6)),
    made(2, 21, 3),
    make_action(1, 5, "substitution", "out", clock="PT06M00.00S"),
    made(1, 1, 2),
    make_action(1, 10, "substitution", "in"),
    make_action(1, 10, "substitution", "in"),
    made(1, 10, 1),
    make_action(1, 5, "substitution", "IN", clock="PT03M00.00S"),
    made(2, 21, 2, clock="PT00M00.00S"),
)
# Team 1 scores 90 in each game against team 2. The last three games share a date.
POINTS_CONCEDED = [80, 80, 80, 93, 80, 80, 93, 80, 80, 93, 93]
SEASON_GAME_LOGS = make_game_log_documents(
    *(
        (f"{n:02d}", min(n, 9), 1, 2, 90, points)
        for n, points in enumerate(POINTS_CONCEDED, 1)
    ),
    ("a", 1, 3, 4, 70, 60),
    ("b", 1, 3, 4, 70, 71),
)


def test_player_season_totals(check):
    rebounds = [make_action(1, 7, "rebound")] * 10
    actions = make_game_actions(*[made(1, 7)] * 5, *rebounds)
    actions += make_game_actions(
        *[made(2, 7, 3)] * 3, make_missed_shot(2, 7), *rebounds, name="h"
    )
    check(
        "games pts best_pts pct_fg double_doubles",
        [(2, 19, 10, 8 / 9, 1)],
        game_actions=actions,
    )


def test_season_leaders(check):
    player_points = enumerate([12, 11, 10, 9, 8, 7, 6, 5, 4, 3, 3, 2, 20], 1)
    actions = make_game_actions(
        *(made(1, player, 1) for player, points in player_points for _ in range(points))
    )
    actions += make_game_actions(
        *(make_missed_shot(1, player) for player in range(1, 13)), name="h"
    )
    expected = [(player, min(player, 10)) for player in range(1, 12)]
    check("player_id place", expected, game_actions=actions)


def test_player_rolling_form(check):
    games = zip("badcef", [1, 1, 3, 4, 5, 9], [12, 10, 9, 10, 10, 4])
    actions = sum(
        (
            make_game_actions(*[made(1, 7, 1)] * pts, name=game_id, day=day)
            for game_id, day, pts in games
        ),
        [],
    )
    expected = [
        ("a", 1, 10.0, 10, None, 1),
        ("b", 2, 11.0, 22, 0, 2),
        ("d", 3, 31 / 3, 31, 2, 0),
        ("c", 4, 10.25, 41, 1, 1),
        ("e", 5, 10.2, 51, 1, 2),
        ("f", 6, 9.0, 55, 4, 0),
    ]
    check(
        "game_id game_no last5_pts career_pts days_since streak",
        expected,
        game_actions=actions,
    )


def test_player_team_history(check):
    documents = [
        make_player_document("01", [7, 2], [7, 1]),
        make_player_document("02", [7, 1]),
    ]
    documents += [
        make_player_document("03", [8, 1]),
        make_player_document("04", [7, 2]),
    ]
    expected = [
        (7, 1, 1, 2, parse_utc("2026-01-04")),
        (7, 2, 2, 1, None),
        (8, 1, 1, 1, None),
    ]
    check(
        "player_id spell_no team_id sightings valid_to",
        expected,
        player_documents=documents,
    )


def test_box_scores_with_profiles(check):
    documents = [
        make_player_document("01", [7, 1, "Old"]),
        make_player_document("03", [7, 1, "New"], [8, 1, "New"]),
    ]
    documents.append(
        make_player_document(
            "02T23:59", [7, 3, "A"], [7, 2, "C"], [7, 2, "B"], [7, None, "A"]
        )
    )
    tables = {
        "game_actions": make_game_actions(made(1, 7), made(1, 8), day=3),
        "player_documents": documents,
    }
    check("player_id team_id player_name", [(7, 2, "B"), (8, None, None)], **tables)


def test_assist_pairs(check):
    passes = [(1, 2, 3), (1, 2, 2), (1, 3, 2), (2, 1, 2), (1, 1, 2), (0, 1, 2)]
    made_shots = (
        made(1, scorer, points, assistpersonid=passer)
        for passer, scorer, points in passes
    )
    expected = [(1, 2, 2, 5, 2 / 3, 1), (1, 3, 1, 2, 1 / 3, 0), (2, 1, 1, 2, 1.0, 2)]
    actions = make_game_actions(*made_shots, make_missed_shot(1, 2, assistpersonid=1))
    check(
        "passer_id scorer_id assists points share returned",
        expected,
        game_actions=actions * 2,
    )


def test_period_line_scores(check):
    made_shots = (
        made(1, 7, points, period=period)
        for period, points in [(1, 2), (4, 3), (5, 1), (6, 2)]
    )
    expected = [(1, 2, 0, 0, 3, 3, 8), (2, 0, 0, 0, 0, 0, 0)]
    check(
        "teamid q1 q2 q3 q4 overtime total",
        expected,
        game_actions=make_game_actions(*made_shots, make_missed_shot(2, 8)),
    )


POSSESSION_ACTIONS = make_game_actions(
    made(1, 7, possession=1),
    make_missed_shot(2, 8, possession=0),
    made(2, 8, 1, possession=1),
    make_missed_shot(1, 7, possession=1, period=2),
    made(2, 8, 3, possession=2, period=2, ordernumber=None),
    make_missed_shot(1, 7, possession=1, period=2, ordernumber=4),
)


def test_game_possessions(check):
    expected = [(1, 1, 1, 3, 2, 2), (2, 1, 4, 6, 2, 0), (3, 2, 5, 5, 1, 3)]
    columns = "possession_no teamid first_action last_action actions points"
    check(columns, expected, game_actions=POSSESSION_ACTIONS)


def test_team_efficiency(check):
    # Team 1 has two points from two possessions, and team 2 has three from one.
    expected = [(1, 1.5, 100.0, 300.0), (2, 1.5, 300.0, 100.0)]
    check(
        "teamid pace offensive_rating defensive_rating",
        expected,
        game_actions=POSSESSION_ACTIONS,
    )


def test_scoring_runs(check):
    eight_point_run = [
        made(1, 7, 3),
        made(1, 7, 3),
        make_missed_shot(2, 8),
        made(1, 7, period=2),
    ]
    actions = make_game_actions(*eight_point_run, made(2, 8, 3), made(2, 8), made(2, 8))
    check(
        "first_action last_action period scores points",
        [(1, 4, 1, 3, 8)],
        game_actions=actions,
    )


def test_lead_changes(check):
    # Team 1's margin goes -2, 0, -1, 2, 0, -3.
    scores = [(2, 2), (1, 2), (2, 1), (1, 3), (2, 2), (2, 3)]
    actions = make_game_actions(*(made(team, 7, points) for team, points in scores))
    columns = "lead_changes times_tied biggest_lead_a biggest_lead_b final_margin"
    check(
        columns,
        [(2, 2, 2, 3, -3)],
        game_actions=actions + make_game_actions(made(1, 7), name="one team"),
    )


def test_clutch_scoring(check):
    actions = make_game_actions(
        make_action(None, 0, "timeout", scorehome="75", scoreaway="80"),
        made(1, 1, period=4, clock="PT05M00.00S", scorehome="-", scoreaway="99"),
        made(1, 2, period=4, clock="PT05M00.10S"),
        made(1, 3, period=3, clock="PT01M00S"),
        make_missed_shot(
            1, 4, period=5, clock="PT01M00S", scorehome="81", scoreaway="75"
        ),
        made(1, 5, period=5, clock="PT01M00S"),
    )
    check("personid pts fga fgm", [(1, 2, 1, 1), (4, 0, 1, 0)], game_actions=actions)


def test_player_stints(check):
    expected = [(player, 1, None, None, 13) for player in (1, 2, 3, 4, 21)]
    expected += [(5, 1, None, 7, 6), (5, 2, 12, None, 2), (10, 1, 9, None, 5)]
    check(
        "personid stint_no start_action end_action actions",
        expected,
        game_actions=SUBSTITUTION_ACTIONS,
    )


def test_player_minutes(check):
    expected = [(player, True, 12.0) for player in (1, 2, 3, 4, 21)]
    expected += [(5, True, 9.0), (10, False, 6.0)]
    check("personid started minutes", expected, game_actions=SUBSTITUTION_ACTIONS)


def test_player_plus_minus(check):
    expected = [
        *((player, 3, 5) for player in (1, 2, 3, 4)),
        (5, 0, 5),
        (10, 1, 2),
        (21, 5, 3),
    ]
    check(
        "personid points_for points_against",
        expected,
        game_actions=SUBSTITUTION_ACTIONS,
    )


def test_lineup_scoring(check):
    expected = [("1,2,3,4,5", 0, 3), ("1,2,3,4,10", 1, 0)]
    check(
        "lineup points_for points_against", expected, game_actions=SUBSTITUTION_ACTIONS
    )


def test_team_four_factors(check):
    rebounds = [
        make_action(1, 0, "rebound", "offensive"),
        *[make_action(2, 8, "rebound", "defensive")] * 3,
    ]
    actions = make_game_actions(
        made(1, 7, 3),
        make_missed_shot(1, 7),
        made(1, 7, 1),
        make_action(1, 7, "turnover"),
        *rebounds,
    )
    expected = [(1, 0.75, 1 / 3.44, 0.25, 0.5), (2, 0.0, 0.0, 0.0, 0.0)]
    check("teamid efg tov_rate oreb_rate ft_rate", expected, game_actions=actions)


def test_team_standings(check):
    expected = [(1, 7, 58, 1, 3, -2, 6), (2, 4, -58, 4, 2, 2, 4)]
    expected += [(3, 1, 9, 2, 1, -1, 1), (4, 1, -9, 2, 1, 1, 1)]
    columns = (
        "team_id wins point_diff place longest_win_streak current_streak last10_wins"
    )
    check(columns, expected, game_log_documents=SEASON_GAME_LOGS)


def test_head_to_head(check):
    expected = [(1, 11, 7, -3), (2, 11, 4, 3), (3, 2, 1, -1), (4, 2, 1, 1)]
    check(
        "team_id games wins last_margin", expected, game_log_documents=SEASON_GAME_LOGS
    )


def test_scoring_rollup(check):
    actions = make_game_actions(made(1, 7), made(None, 7, 1)) + make_game_actions(
        made(1, 7, 3), name="h"
    )
    expected = [
        (3, 1, 7, 2, 5),
        (3, None, 7, 1, 1),
        (2, 1, None, 2, 5),
        (2, None, None, 1, 1),
    ]
    expected += [(1, None, None, 2, 6), (0, None, None, 2, 6)]
    check("level teamid personid games points", expected, game_actions=actions * 2)


def test_shot_chart(check):
    coordinates = [(50.0, 100.0), (50.5, 100.0), (5.0, 4.9), (100.1, 50.0)]
    actions = make_game_actions(
        *(made(1, 7, x=x, y=y) for x, y in coordinates),
        make_missed_shot(2, 8, x=95.0, y=95.1),
    )
    expected = [
        (1, 9, 19, 1.0, 1.0),
        (1, 9, 0, 1.0, 1.0),
        (1, 1, 0, 1.0, 0.5),
        (2, 1, 0, 0.0, 0.5),
    ]
    check("teamid cell_x cell_y pct season_pct", expected, game_actions=actions)


def test_approx_frequent_play_sequences(check):
    actions = make_game_actions(
        *[make_action(1, 7, "Foul")] * 5,
        made(1, 7),
        make_action(1, 7, "foul", period=2),
    )
    expected = [
        ("foul: > foul: > foul: > foul:", 2),
        ("foul: > foul: > foul: > 2pt:made", 1),
    ]
    check("sequence occurrences", expected, game_actions=actions)


def test_game_timeline(check):
    clocks = [
        (6, "PT04M00S"),
        (1, "PT11M30.50S"),
        (1, "junk"),
        (1, None),
        (1, "PT11M30.50S"),
    ]
    actions = make_game_actions(
        *(made(1, 7, period=period, clock=clock) for period, clock in clocks)
    )
    expected = [
        (1, 4, 720.0),
        (2, 2, 29.5),
        (3, 5, 29.5),
        (4, 3, 720.0),
        (5, 1, 3240.0),
    ]
    check("position actionnumber game_seconds", expected, game_actions=actions)


def test_game_results(check):
    duplicate_key_rows = [["fine", "2026-01-01", "B @ A", "2", 80.0]]
    duplicate_key_rows.append(["disputed", "2026-01-02", "B @ A", 2, 81])
    games = [(game_id, 2, 1, 2, 90, 80) for game_id in ("fine", "disputed")]
    games += [
        ("tied", 2, 1, 2, 80, 80),
        ("alone", 2, 1, 1, 90, 80),
        ("half", 2, 1, 2, 90, "-"),
    ]
    logs = make_game_log_documents(*games, more_rows=duplicate_key_rows)
    expected = [("fine", parse_utc("2026-01-01").date(), 1, 90, 80)]
    check(
        "game_id game_date home_team_id home_pts away_pts",
        expected,
        game_log_documents=logs,
    )


def test_document_revisions(check):
    def make_revision(day: int, *actions: tuple[int, int]) -> dict:
        raw_actions = [
            {"actionNumber": n, "period": 1, "personId": player, "x": day}
            for n, player in actions
        ]
        return make_game_document("g", f"2026-01-0{day}", raw_actions)

    documents = [make_revision(1, (1, 7), (2, 7), (3, 7)), make_revision(2)]
    documents.append(make_revision(3, (1, 8), (1, 7), (2, 8), (4, 7), (5, 7)))
    expected = [(parse_utc("2026-01-01"), 2, 1, 1, 1)]
    check(
        "previous_at added removed changed unchanged",
        expected,
        game_documents=documents * 2,
    )


def test_missing_games(check):
    logs = make_game_log_documents(
        *((game_id, 1, 1, 2, 90, 80) for game_id in ("stored", "a", "b", "c"))
    )
    documents = [make_game_document(game_id, "2026-01-02", []) for game_id in "bbc"]
    documents.append(make_game_document("c", "2026-01-01", [{}]))
    check(
        "game_id downloads status",
        [("a", 0, "not_fetched"), ("b", 1, "unusable"), ("c", 2, "ready")],
        game_log_documents=logs,
        game_documents=documents,
        game_actions=make_game_actions(made(1, 7), name=" stored\t"),
    )


def test_narration_context(check):
    replies = [None, "", "c", "d", "e", "f", "g", "h"]
    narrations = [
        {
            "narration_id": narration_id,
            "game_id": "g",
            "prompt": "plays",
            "reply": reply,
        }
        for narration_id, reply in enumerate(replies)
    ]
    contents = ["(no commentary)", *replies[1:]]
    histories = [
        contents[:0],
        contents[:1],
        contents[:2],
        contents[:3],
        contents[:4],
        contents[:5],
        contents[:6],
        contents[1:7],
    ]
    expected = [
        (narration_id, *message)
        for narration_id, history in enumerate(histories)
        for message in enumerate(
            ["You are a live basketball commentator.", *history, "plays"], 1
        )
    ]
    check("narration_id position content", expected, narrations=narrations)


def test_score_reconciliation(check):
    logs = make_game_log_documents(("g", 1, 1, 2, 5, 4), ("h", 1, 1, 2, 5, 4))
    actions = make_game_actions(made(1, 7, 3), made(1, 7))
    check(
        "team_id logged_pts action_pts stored_pts difference",
        [(1, 5, 5, 8, 0), (2, 4, 0, 0, -4)],
        game_log_documents=logs,
        game_actions=[*actions, actions[0]],
    )


def test_live_stored_reconciliation(check):
    live_actions = [
        (1, "foul"),
        (1, "REBOUND"),
        (2, "rebound "),
        (4, "foul"),
        (5, "foul"),
    ]
    messages = [
        {"seq": seq, "message_key": "g", "arrived_at": parse_utc("2026-01-01")}
        | {
            "payload": json.dumps(
                {"actionNumber": action_number, "actionType": kind, "personId": 7}
            )
        }
        for seq, (action_number, kind) in enumerate(live_actions)
    ]
    tables = {
        "live_messages": messages,
        "game_actions": make_game_actions(*[make_action(None, 7, "rebound")] * 3),
    }
    check("agreeing differing live_only stored_only", [(1, 1, 2, 1)], **tables)
