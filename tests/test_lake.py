"""Tests for lake layers and loads with hand-calculated results. All names and plays are synthetic."""

import dataclasses
import datetime as dt
import json
from pathlib import Path

import pytest

from hardwood.operators import serving
from hardwood.operators.actions import get_latest_actions
from hardwood.operators.audits import (
    profile_action_fields,
    build_document_inventory,
    failed_downloads,
)
from hardwood.operators.box_scores import (
    build_credited_box_scores,
    build_gold_box_scores,
    loaded_box_scores,
)
from hardwood.operators.dimensions import build_silver_players, build_silver_teams
from hardwood.operators.documents import RESULT_SET, parse_latest_valid_documents
from hardwood.operators.games import (
    get_current_schedule,
    build_game_catalog,
    get_recent_final_games,
)
from hardwood.operators.reshape import normalize_columns
from hardwood.plans import bronze, dimension_loads
from hardwood.schemas import BOX_SCORES, GAME_DOCUMENTS, LEAGUE_DOCUMENTS
from hardwood.sources.document_files import scan_game_documents
from hardwood.sources.lake import Lake
from hardwood.sources.landing import Landing
from hardwood.sources.table import Table
from tests.support import (
    assert_same_rows,
    create_dataframe,
    make_game_document,
    write_landing_tables,
    records,
    make_result_set_document,
    values,
)


def make_raw_action(
    action_number: int,
    utc_time: str,
    action_type: str,
    player_id: int,
    team_tricode: str | None = None,
    **overrides,
) -> dict:
    timestamp = f"2024-01-02T{utc_time}:00.0Z"
    player_fields = {
        "personId": player_id,
        "playerName": f"Player {player_id}",
        "teamTricode": team_tricode,
    }
    action_fields = {
        "actionNumber": action_number,
        "period": 1,
        "timeActual": timestamp,
        "actionType": action_type,
    }
    return action_fields | player_fields | overrides


# The game passes midnight in New York before its last play.
RAW_GAME_ACTIONS = [
    make_raw_action(1, "04:50", "period", 0),
    make_raw_action(2, "04:51", "3pt", 11, "AAA", shotResult="Made", assistPersonId=12),
    make_raw_action(
        3, "04:52", "2pt", 21, "BBB", shotResult="Missed", blockPersonId=12
    ),
    make_raw_action(4, "04:53", "rebound", 12, "AAA"),
    make_raw_action(5, "04:54", "2pt", 11, "AAA", shotResult="Made", assistPersonId=13),
    make_raw_action(
        6, "04:55", "turnover", 21, "BBB", turnoverTotal=1, stealPersonId=11
    ),
    make_raw_action(7, "04:56", "freethrow", 12, "AAA", shotResult="Made"),
    make_raw_action(8, "04:57", "freethrow", 12, "AAA", shotResult="Missed"),
    make_raw_action(9, "04:58", "rebound", 0, "BBB"),
    make_raw_action(10, "05:01", "turnover", 21, "BBB", turnoverTotal=2),
]


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


def build_silver_actions(spark, actions: list):
    documents_df = create_dataframe(
        spark, GAME_DOCUMENTS, [make_game_document("001", "2024-01-03", actions)]
    )
    return get_latest_actions(documents_df).checkpoint()


def test_box_scores_match_hand_calculated_stats(spark):
    silver_df = build_silver_actions(spark, RAW_GAME_ACTIONS)
    assert values(silver_df.groupBy("day").count()) == [(1, 9), (2, 1)]

    stat_columns = ["player_id", "pts", "reb", "ast", "stl", "blk", "tov"]
    gold_df = loaded_box_scores(silver_df)
    assert values(gold_df, *stat_columns, "opponent", "pct_fg", "pct_3", "pct_ft") == [
        (11, 5, 0, 0, 0, 0, 0, "BBB", 1.0, 1.0, 0.0),
        (12, 1, 1, 1, 0, 0, 0, "BBB", 0.0, 0.0, 0.5),
        (21, 0, 0, 0, 1, 1, 3, "AAA", 0.0, 0.0, 0.0),
    ]
    assert set(values(gold_df, "game_date", "plus_minus")) == {(dt.date(2024, 1, 1), 0)}
    assert values(build_credited_box_scores(silver_df), *stat_columns) == [
        (11, 5, 0, 0, 1, 0, 0),
        (12, 1, 1, 1, 0, 1, 0),
        (13, 0, 0, 1, 0, 0, 0),
        (21, 0, 0, 0, 0, 0, 2),
    ]


def test_box_scores_are_consistent_regardless_of_partitioning(spark, data_dir):
    actions_df = Landing(spark, data_dir).actions()
    gold_df = build_gold_box_scores(actions_df)
    assert_same_rows(
        build_gold_box_scores(actions_df.repartition(5).sortWithinPartitions("clock")),
        gold_df,
    )
    for row in records(gold_df):
        assert row["pts"] == 2 * row["fgm"] + row["3pm"] + row["ftm"]
        assert row["3pm"] <= row["fgm"] <= row["fga"] and row["ftm"] <= row["fta"]


def test_action_parsing_is_case_insensitive_and_preserves_unknown_fields(spark):
    action = {
        "personId": 1,
        "PERSONID": "7",
        "isFieldGoal": True,
        "season": "own",
        "camera": 3,
    }
    actual = values(
        build_silver_actions(spark, [action]),
        "personid",
        "isfieldgoal",
        "season",
        "extra",
    )
    assert actual == [(7, 1, "2025-26", [("camera", "3")])]


def test_direct_and_lenient_parsing_agree(spark):
    base_action = RAW_GAME_ACTIONS[1] | {
        "x": 3,
        "isTargetScoreLastPeriod": False,
        "personIdsFilter": [11, None],
    }
    direct_df, lenient_df = (
        build_silver_actions(spark, [base_action | overrides])
        for overrides in ({}, {"edited": None})
    )
    assert_same_rows(direct_df, lenient_df)


def test_duplicate_keys_use_last_value_regardless_of_case_or_whitespace(spark):
    actions_json = '{"personId": 1, "PersonId"\n: 2}, {"personId": 1, "personId": "2"}'
    content = '{"game": {"actions": [' + actions_json + "]}}"
    document = make_game_document("001", "2024-01-03", []) | {"raw_content": content}
    actions_df = get_latest_actions(create_dataframe(spark, GAME_DOCUMENTS, [document]))
    assert values(actions_df, "personid") == [(2,), (2,)]


def test_field_profile_counts_duplicate_keys_once(spark):
    content = '{"game": {"actions": [{"x": 1, "x": "1", "": null}]}}'
    document = make_game_document("001", "2024-01-03", []) | {"raw_content": content}
    profile_df = profile_action_fields(
        create_dataframe(spark, GAME_DOCUMENTS, [document])
    )
    actual = values(
        profile_df, "field", "actions", "null_values", "text_values", "declared"
    )
    assert actual == [("", 1, 1, 0, False), ("x", 1, 0, 1, True)]


def test_number_in_string_column_preserves_formatting(spark):
    content = '{"resultSets": [{"headers": ["COLLEGE", "player_id"], "rowSet": [[12.50, 1e1]]}]}'
    document = make_result_set_document("2024-25", "2025-01-01", [], []) | {
        "raw_content": content
    }
    players_df = build_silver_players(
        create_dataframe(spark, LEAGUE_DOCUMENTS, [document]), dt.date(2026, 1, 1)
    )
    assert values(players_df, "player_id", "college") == [(10, "12.50")]


def make_league_documents(spark, *contents: str):
    """Build a DataFrame of one league's documents, ingested on consecutive days."""
    rows = [
        make_result_set_document("2024-25", f"2025-01-0{day}", [], [])
        | {"raw_content": content}
        for day, content in enumerate(contents, 1)
    ]
    return create_dataframe(spark, LEAGUE_DOCUMENTS, rows)


def make_game_log_json(rows: list, *extra_result_sets) -> str:
    return json.dumps(
        {"resultSets": [{"headers": ["GAME_ID"], "rowSet": rows}, *extra_result_sets]}
    )


# The malformed content in these documents is synthetic.
@pytest.mark.parametrize(
    "newest, games, failures",
    [
        (make_game_log_json([["new"]], "note"), ["new"], []),
        (make_game_log_json([["new"]], [1]), ["new"], []),
        (make_game_log_json([["a"], "-", {"b": 1}, None, 7, ["c"]]), ["a", "c"], []),
        (make_game_log_json([["new"]]) + '],"x":[1', ["old"], [("malformed",)]),
        (
            make_game_log_json([["new"]]) + '],"closed":true} and more',
            ["old"],
            [("malformed",)],
        ),
        ('{"resultSets": ["note"]}', ["old"], [("no_records",)]),
    ],
)
def test_malformed_result_set_content_does_not_drop_valid_records(
    spark, newest, games, failures
):
    documents_df = make_league_documents(spark, make_game_log_json([["old"]]), newest)
    assert values(build_game_catalog(documents_df), "game_id") == [
        (game_id,) for game_id in games
    ]
    assert (
        values(failed_downloads({"logs": (documents_df, RESULT_SET)}), "reason")
        == failures
    )


def test_malformed_schedule_entries_do_not_drop_valid_records(spark):
    # The malformed entries are synthetic.
    first_game = {
        "gameId": "a",
        "homeTeam": "TBD",
        "awayTeam": {"teamId": 2, "teamTricode": "BBB"},
    }
    date_entry = {
        "gameDate": "03/08/2026 00:00:00",
        "games": [first_game, "TBD", {"gameId": "c", "x": 1}],
    }
    content = json.dumps(
        {"leagueSchedule": {"gameDates": ["soon", date_entry, {"games": "none"}]}}
    )
    schedule_df = get_current_schedule(make_league_documents(spark, content))
    assert values(
        schedule_df.selectExpr("game_id", "day(game_date)", "away_tricode", "fields.x")
    ) == [
        ("a", 8, "BBB", None),
        ("c", 8, None, "1"),
        (None, 8, None, None),
    ]


def test_older_document_is_parsed_only_if_latest_is_invalid(spark):
    fail_on_old_sql = "assert_true(NOT contains(raw_content, 'old'), 'parsed') IS NULL"
    document_type = dataclasses.replace(
        RESULT_SET, usable=f"{fail_on_old_sql} AND {RESULT_SET.usable}"
    )
    old_json = make_game_log_json([["old"]])
    new_json = make_game_log_json([["new"]])
    assert (
        parse_latest_valid_documents(
            make_league_documents(spark, old_json, new_json), document_type
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="parsed"):
        parse_latest_valid_documents(
            make_league_documents(spark, old_json, "{}"), document_type
        ).count()


def test_team_abbreviation_falls_back_to_slug_only_if_column_is_missing(spark):
    headers = ["TeamID", "TeamCity", "TeamName", "TeamSlug"]
    documents = [
        make_result_set_document(
            "2023-24", "2024-01-01T23:59", headers, [[1, "Alpha", "Ants", "ants"]]
        ),
        make_result_set_document(
            "2024-25",
            "2025-01-01",
            [*headers, "Abbreviation"],
            [[1, None, "Ants", "a"]],
        ),
    ]
    teams_df = build_silver_teams(
        create_dataframe(spark, LEAGUE_DOCUMENTS, documents), logo_url="logos/{}.svg"
    )
    assert values(
        teams_df, "full_name", "abbreviation", "logo_url", "ingested_date"
    ) == [
        ("Alpha Ants", "ants", "logos/1.svg", dt.date(2024, 1, 1)),
        (None, None, "logos/1.svg", dt.date(2025, 1, 1)),
    ]


def test_recent_final_games_cover_previous_three_days(spark):
    games = [(f"day {day}", dt.date(2026, 1, day), 3) for day in (6, 7, 9, 9, 10)]
    games += [("unfinished", dt.date(2026, 1, 9), 2), (None, dt.date(2026, 1, 9), 3)]
    schedule_df = spark.createDataFrame(games, ["game_id", "game_date", "game_status"])
    assert values(get_recent_final_games(schedule_df, dt.date(2026, 1, 10))) == [
        ("day 7",),
        ("day 9",),
    ]


def test_columns_are_normalized(spark):
    df = spark.range(1).selectExpr("id AS gameId", "NULL AS Note")
    assert normalize_columns(df).dtypes == [("gameid", "bigint"), ("note", "string")]
    with pytest.raises(ValueError, match="only in case"):
        normalize_columns(df.toDF("a", "A"))


def test_archive_keeps_latest_document_per_day_regardless_of_load_order(spark, lake):
    for batch in (
        [("001", "2026-03-08T10:00"), ("002", "2026-03-08T10:00")],
        [("001", "2026-03-08T23:59"), ("001", "2026-03-09T00:00")],
        [("001", "2026-03-08T12:00")],
        [],
    ):
        documents = [
            make_game_document(game_id, ingested_at, [])
            for game_id, ingested_at in batch
        ]
        bronze.archive_games(lake, create_dataframe(spark, GAME_DOCUMENTS, documents))
    archived_rows = values(lake.game_archive.read(), "game_id", "day", "ingested_at")
    actual = [
        (game_id, day, ingested_at.hour) for game_id, day, ingested_at in archived_rows
    ]
    assert actual == [("001", 8, 23), ("001", 9, 0), ("002", 8, 10)]


def test_refresh_players_rejects_missing_ids_and_archives_snapshots(
    spark, lake, tmp_path
):
    snapshot = make_result_set_document(
        "2024-25", "2025-01-01", ["PLAYER_ID", "AGE"], [[1, 20], ["-", 30]]
    )
    landing = Landing(
        spark, write_landing_tables(tmp_path, player_documents=[snapshot])
    )
    for run_date in (dt.date(2025, 1, 1), dt.date(2024, 12, 31)):
        dimension_loads.refresh_players(landing, lake, run_date)
    assert values(lake.players.read(), "player_id", "ingested_date") == [
        (1, dt.date(2025, 1, 1))
    ]
    assert values(lake.rejected_players.read(), "age", "reason") == [
        (30, "missing player_id")
    ]
    archived_rows = values(
        lake.snapshot_archive.read(), "entity", "league_id", "raw_content"
    )
    assert archived_rows == [("players", "001", snapshot["raw_content"])]


def write_files(base_dir: Path, contents: dict[str, bytes]) -> None:
    for relative_path, content in contents.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content)


def test_scan_reads_whole_files_and_tolerates_corrupt_files(spark, tmp_path):
    # The corrupt file and the invalid date are synthetic.
    landing_files = {
        "2026/03/08/001_raw.json": b'{"game": {"actions": [{}]}}',
        "2026/03/09/001_raw.json": b'{"game":\r\n {"actions": [{}, {}]}}\n',
        "2026/03/09/002_raw.json": b"\xff\xfe cut off",
        "2026/03/09/003_raw.json": b"{}",
        "2026/13/40/001_raw.json": b"{}",
        "2026/03/09/notes.json": b"not a game",
    }
    games_df = create_dataframe(
        spark,
        GAME_DOCUMENTS,
        [{"game_id": game_id} for game_id in ("001", "002", "004")],
    )
    assert values(scan_game_documents(games_df, str(tmp_path / "landed"))) == []
    write_files(tmp_path / "landed", landing_files)
    inventory_df = build_document_inventory(
        scan_game_documents(games_df, str(tmp_path / "landed"))
    )
    assert values(inventory_df, "game_id", "actions") == [("001", 2), ("002", 0)]
    assert set(values(inventory_df, "ingested_date")) == {(dt.date(2026, 3, 9),)}


def test_scan_reads_only_requested_files_and_logs_unreadable_files(
    spark, tmp_path, caplog
):
    def get_bytes_read() -> int:
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats)

    landing_dir = tmp_path / "landed files"
    file_size = 100_000
    write_files(
        landing_dir,
        {f"2026/03/08/{game_id}_raw.json": b"x" * file_size for game_id in range(100)},
    )
    games_df = create_dataframe(spark, GAME_DOCUMENTS, [{"game_id": "7"}])
    bytes_before = get_bytes_read()
    assert values(scan_game_documents(games_df, str(landing_dir)), "game_id") == [
        ("7",)
    ]
    assert (
        file_size <= get_bytes_read() - bytes_before < 2 * file_size
        and "Skipped" not in caplog.text
    )

    # A deliberate checksum mismatch makes the newer file unreadable.
    checksum = b"crc\0" + (512).to_bytes(4) + b"none"
    write_files(
        landing_dir / "2026/03/09", {"7_raw.json": b"{}", ".7_raw.json.crc": checksum}
    )
    assert values(scan_game_documents(games_df, str(landing_dir)), "raw_content") == [
        ("x" * file_size,)
    ]
    assert "2026/03/09/7_raw.json, which cannot be read" in caplog.text


def test_leaderboard_filters_by_date_game_and_name(spark):
    first_date = dt.date(2026, 1, 1)
    second_date = dt.date(2026, 1, 2)
    rows = [
        {"game_id": " 1\t", "game_date": first_date, "player_name": "Ames", "pts": 9},
        {"game_id": " 1\t", "game_date": first_date, "player_name": None, "pts": 30},
        {"game_id": "2", "game_date": second_date, "player_name": "Bell", "pts": 20},
        {"game_id": "3", "game_date": second_date, "player_name": "Abel", "pts": 20},
    ]
    gold_df = create_dataframe(
        spark, BOX_SCORES, [row | {"season": "s"} for row in rows]
    )

    def get_player_names(**filters):
        return [
            row["player_name"]
            for row in records(serving.build_leaderboard(gold_df, "s", **filters))
        ]

    assert get_player_names(game_id="ALL", search="  ") == [
        None,
        "Bell",
        "Abel",
        "Ames",
    ]
    assert get_player_names(day=second_date, search=" ^A|[$] ") == ["Abel"]
    assert get_player_names(game_id="1") == [None, "Ames"]
    assert (
        "opponent" not in serving.build_leaderboard(gold_df, "s", game_id="1").columns
    )
    comparison_df = serving.compare_players(gold_df, [2, 9, 2, 0, 1])
    assert values(comparison_df, "pick", "player_name") == [(1, "Bell"), (3, "Bell")]


def test_radar_profile_caps_scores_and_rounds_half_to_even(spark):
    box_score = {
        "player_id": 7,
        "opponent": "BBB",
        "pts": 50,
        "reb": 3,
        "ast": 6,
        "stl": 1,
        "blk": 2,
    }
    profile_df = serving.add_radar_profile(
        create_dataframe(spark, BOX_SCORES, [box_score | {"pct_fg": 0.0625}])
    )
    actual = values(profile_df, *serving.RADAR_AXES, "fg_text", "caption")
    assert actual == [(1.0, 0.2, 0.5, 0.5, 0.0625, "6.2%", "None vs BBB")]
