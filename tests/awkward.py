"""Generate a small landing zone full of edge cases and malformed data.

All names, plays and corrupt payloads are synthetic. Ids are drawn from small ranges so that
duplicates, ties and key collisions are common.
"""

import datetime as dt
import json
import random

from tests.support import parse_utc

SEASONS = ["2023-24", "2024-25", "2025-26"]
GAMES = [f"00{number}" for number in range(10, 22)]
NAMES = ["Kelby", "ØRNvex", "Ørn ", "kelvex\n", "Ávila", "Zed", "", None]
TYPES = [
    "2pt",
    "2PT",
    "3pt",
    "freethrow",
    "rebound",
    "Rebound",
    "turnover",
    "substitution",
]
RARE_TYPES = ["foul", "steal", "block", "jumpball", "timeout", "shot"]
RARE_TYPES += ["rebound ", "attempt", "", None]
CLOCK_VALUES = ["PT04M30.50S", "PT5M00S", "PT05M00.1S", "PT11M5.0S"]
CLOCK_VALUES += ["PT45S", "3:10", "xPT0M1Sx", "", None]
SUBTYPES = ["in", "in", "IN", "out", "in ", "offensive", "Defensive", None]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"game": {"actions": []}}',
    '{"game": 7}',
]


class RandomSampler(random.Random):
    def mostly(self, default, *alternatives, odds: float = 0.85):
        return default if self.random() < odds else self.choice(alternatives)

    def number(self, value: int):
        return self.mostly(value, str(value), float(value), value + 0.5, "n/a", None)

    def time(self, day: str):
        minute = f"{day}T{self.randrange(3, 6):02d}:{self.randrange(60):02d}"
        edge_cases = [f"{minute}:07", f"{minute}:07-04:00", day, "soon", None]
        return self.mostly(f"{minute}:07.4Z", *edge_cases)

    def download(self, content: dict) -> str | None:
        text = json.dumps(content)
        return self.mostly(
            text,
            text[:-1],
            text[:40],
            text + "}",
            text + " x",
            *INVALID_PAYLOADS,
            odds=0.7,
        )

    def instants(self, count: int, start: str, hours: int) -> list[dt.datetime]:
        return [
            parse_utc(start) + dt.timedelta(hours=hour)
            for hour in self.sample(range(hours), count)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows, len(rows))


def _generate_flat_actions(dice: RandomSampler) -> list[dict]:
    rows = []
    for index, game_id in enumerate([*GAMES[:9], f"\t{GAMES[0]} ", f"{GAMES[9]} "]):
        season = dice.mostly(
            SEASONS[-1 - index % 3 // 2 - index % 4 // 3], None, "N/A", ""
        )
        day = f"{dice.choice([2024, 2025, 2026])}-{dice.choice(['03-10', '08-15'])}"
        team_ids = dice.mostly([1, 2 + index % 2], [1], [1, 2, 3], odds=0.8)
        for action_number in dice.sample(range(400), dice.choice([3, 120, 200])):
            team_id = dice.choice(team_ids)

            def generate_player_id(player_team_id: int = team_id):
                return dice.mostly(
                    10 * player_team_id + dice.randrange(6), 0, None, 11, odds=0.95
                )

            action_type = dice.mostly(dice.choice(TYPES), *RARE_TYPES)
            row = {
                "game_id": game_id,
                "season": dice.mostly(season, None, SEASONS[0], odds=0.95),
                "actionnumber": action_number,
                "ordernumber": dice.mostly(
                    action_number // 3, None, dice.randrange(100)
                ),
                "period": dice.mostly(1 + action_number // 70, 0, 4),
                "clock": dice.choice(CLOCK_VALUES),
                "timeactual": dice.time(day),
                "actiontype": action_type,
                "subtype": dice.choice(SUBTYPES),
                "shotresult": dice.mostly(
                    "Made", "MADE", "Missed", "made ", None, odds=0.6
                ),
                "teamid": dice.mostly(team_id, None, odds=0.95),
                "teamtricode": (
                    None
                    if index == 3
                    else dice.mostly(f"T{team_id}", None, "", "t1", odds=0.97)
                ),
                "possession": dice.mostly(
                    team_ids[action_number // 9 % len(team_ids)], 0, None, 9
                ),
                "personid": generate_player_id(),
                "playername": dice.mostly(NAMES[team_id], *NAMES),
                "assistpersonid": dice.choice([None, generate_player_id()]),
                "stealpersonid": dice.mostly(None, generate_player_id(2)),
                "blockpersonid": dice.mostly(None, generate_player_id(7)),
                "turnovertotal": dice.mostly(None, 1, 2),
                "scorehome": dice.mostly(
                    str(dice.randrange(9)), "-", "1000", "7\n", None
                ),
                "scoreaway": dice.mostly(str(dice.randrange(9)), " 3", "", "007"),
                "x": dice.mostly(dice.randrange(21) * 5.0, -1.0, 100.5, None),
                "y": dice.mostly(dice.uniform(0, 100), 0.0, 100.0, float("nan")),
                "shotdistance": dice.mostly(
                    dice.uniform(0, 30), 94.0, 94.5, -1.0, None
                ),
            }
            rows.append(row)
    # Add a game with only the non-nullable columns populated.
    rows += [
        {"game_id": "", "actionnumber": action_number, "period": 1}
        for action_number in range(-5, 5)
    ]
    return dice.with_repeats(rows)


def _generate_raw_action(dice: RandomSampler) -> dict:
    team_number = dice.randrange(1, 3)
    action = {
        "actionNumber": dice.number(dice.randrange(30)),
        "period": dice.number(dice.randrange(1, 3)),
        "clock": dice.mostly(CLOCK_VALUES[0], *CLOCK_VALUES, odds=0.6),
        "timeActual": dice.time("2026-03-08"),
        "actionType": dice.mostly(dice.choice(TYPES), *RARE_TYPES, odds=0.7),
        "subType": dice.choice(["Offensive", "1 of 2", "Pérdida", "", None]),
        "shotResult": dice.mostly("Made", "missed", "Made ", None, odds=0.7),
        "teamId": dice.number(4_100_000_000 + team_number),
        "teamTricode": dice.mostly(f"T{team_number}", "", None),
        "personId": dice.number(dice.mostly(11, 0, 12, 21)),
        "playerName": dice.mostly("Kelby", *NAMES),
        "assistPersonId": dice.number(dice.choice([0, 11, 99])),
        "assistPlayerNameInitial": dice.choice(["K. Zed", "", None]),
        "shotActionNumber": dice.number(dice.randrange(30)),
        "shotDistance": dice.choice([0, 0.0, "0", 23.75, 7, "", None]),
        "scoreHome": dice.choice(["0", 0, "12", 12, "", None]),
        "homeScore": dice.choice([5, None]),
        "scoreAway": dice.choice(["3", 0]),
        "pointsTotal": dice.number(8),
        "isTargetScoreLastPeriod": dice.choice([True, False, 1]),
        "qualifiers": dice.choice([[], ["fast", None], None]),
        "personIdsFilter": dice.choice([[], [11, "12", 13.0, "x"], None]),
        "description": dice.mostly(
            'He says "go": 3, null}\n', "", None, "back\\slash\\"
        ),
    }
    action = {key: value for key, value in action.items() if dice.random() < 0.93}
    extra_fields = [{"PersonId": 77}, {"PERIOD": None}, {"season": "own"}]
    extra_fields += [{"x,period": 9}, {"review": {"period": 9}}]
    return {**action, **dice.mostly({}, *extra_fields)}


def _generate_game_documents(dice: RandomSampler) -> list[dict]:
    rows = []
    for game_id in GAMES[4:]:
        actions = [_generate_raw_action(dice) for _ in range(25)]
        for ingested_at in dice.instants(4, "2026-03-08T00:00", 90):
            actions = [
                dice.mostly(action, _generate_raw_action(dice)) for action in actions
            ]
            payload_actions = dice.mostly(
                actions, [{"period": 1}], [7, *actions, None], actions[:1]
            )
            content = dice.download({"game": {"actions": payload_actions}})
            season = dice.mostly(SEASONS[-1], "N/A", "")
            download = {"raw_content": content, "ingested_at": ingested_at}
            rows.append({"game_id": game_id, "season": season, **download})
    return dice.with_repeats(rows)


def _generate_league_documents(
    dice: RandomSampler, generate_content, start: str = "2025-06-01", hours: int = 7000
) -> list[dict]:
    rows = [
        {
            "league_id": league_id,
            "season": season,
            "raw_content": dice.download(generate_content(dice)),
            "ingested_at": ingested_at,
        }
        for season in SEASONS
        for ingested_at in dice.instants(4, start, hours)
        for league_id in ("001", "002")
    ]
    return dice.with_repeats(rows)


def _generate_result_set(dice: RandomSampler, rows: list[dict]) -> dict:
    headers = dice.sample(list(rows[0]), len(rows[0]) - dice.mostly(0, 1))
    row_set = [
        [row[name] for name in headers][: dice.mostly(None, 2, odds=0.95)]
        for row in rows
    ]
    mixed_case_headers = [dice.mostly(name, name.lower()) for name in headers]
    result_set = {"headers": mixed_case_headers, "rowSet": row_set + row_set[:1]}
    multi_set_variants = [
        [result_set, {"headers": {"a": 1}}],
        [{"headers": headers}, result_set],
    ]
    return {"resultSets": dice.mostly([result_set], *multi_set_variants)}


def _generate_game_log(dice: RandomSampler) -> dict:
    rows = []
    for game_id in [
        *dice.sample(GAMES, 6),
        *(f"9{number}" for number in dice.sample(range(150), 30)),
    ]:
        # Seed by game id so that logs listing the same game agree, apart from injected errors.
        game_rng = random.Random(game_id)
        day = f"2025-{game_rng.randrange(9, 13):02d}-0{game_rng.randrange(1, 3)}"
        for team_id, matchup in zip(
            game_rng.choices(range(1, 5), k=2), ("A vs. B", "B @ A")
        ):
            row = {
                "GAME_ID": dice.mostly(game_id, None, odds=0.97),
                "GAME_DATE": dice.mostly(
                    day, "2025-02-30", "2025-01-01", "TBD", None, odds=0.95
                ),
                "TEAM_ID": dice.number(team_id),
                "MATCHUP": dice.mostly(matchup, "A vs B", None, odds=0.97),
                "PTS": dice.number(
                    game_rng.randrange(90, 99) + dice.mostly(0, 1, odds=0.95)
                ),
            }
            rows.append(row)
    return _generate_result_set(dice, rows)


def _generate_players(dice: RandomSampler) -> dict:
    def generate_player() -> dict:
        return {
            "PLAYER_ID": dice.number(dice.randrange(10, 14)),
            "PLAYER_NAME": dice.choice(NAMES),
            "TEAM_ID": dice.number(dice.randrange(1, 3)),
            "AGE": dice.number(25),
            "COUNTRY": dice.choice(["Norway", None]),
            "PLAYER_WEIGHT": dice.number(210),
        }

    return _generate_result_set(dice, [generate_player() for _ in range(6)])


def _generate_teams(dice: RandomSampler) -> dict:
    def generate_team() -> dict:
        return {
            "TeamID": dice.number(dice.randrange(1, 4)),
            "TeamCity": dice.choice(["Alpha", None]),
            "TeamName": "Ants",
            "TeamSlug": "ants",
            "Abbreviation": dice.choice(["ALA", None]),
            "WINS": dice.number(12),
            "HOME": dice.choice(["12-7", " 012-7\t", "0-0", "12345-1", "12 - 7", None]),
            "Dec": dice.choice(["3-1", "-"]),
        }

    return _generate_result_set(dice, [generate_team() for _ in range(6)])


def _generate_schedule(dice: RandomSampler) -> dict:
    def generate_game() -> dict:
        return {
            "gameId": dice.mostly(dice.choice(GAMES), None),
            "gameStatus": dice.mostly(3, 2, None),
            "homeTeam": dice.mostly({"teamId": 1}, None, {}),
        }

    dates = [f"03/{day:02d}/2026 00:00:00" for day in range(5, 11)]
    game_dates = [
        {"gameDate": date, "games": [generate_game() for _ in range(dice.randrange(2))]}
        for date in [*dates, "02/30/2026 00:00:00", "TBD", None]
    ]
    return {"leagueSchedule": {"gameDates": game_dates}}


def _generate_matchups(dice: RandomSampler) -> list[dict]:
    def generate_team() -> dict | None:
        names = {
            "teamCity": dice.choice([" Alpha", "", None]),
            "teamName": dice.choice(NAMES),
        }
        return dice.mostly(
            {**names, "teamTricode": dice.choice(["ALA", "", None])}, None, {}
        )

    rows = [
        {
            "game_id": game_id,
            "raw_content": dice.download(
                {"game": {"homeTeam": generate_team(), "awayTeam": generate_team()}}
            ),
            "ingested_at": ingested_at,
        }
        for game_id in GAMES[1:]
        for ingested_at in dice.instants(2, "2026-03-01T00:00", 50)
    ]
    return dice.with_repeats(rows)


def live_messages(dice: RandomSampler, count: int = 900) -> list[dict]:
    """Generate messages in arrival order, with gaps exactly at the jobs' time thresholds."""
    rows = []
    arrived_at = parse_utc("2026-03-08T03:00")
    for index in range(count):
        gap_seconds = dice.mostly(
            dice.choice([0, 0, 1, 5]), 30, 60, 600, 600.000001, 9000, odds=0.93
        )
        arrived_at += dt.timedelta(seconds=gap_seconds)
        game_id_variants = [
            {"gameId": GAMES[0]},
            {"gameId": "", "game_id": GAMES[-1]},
            {"gameId": None},
        ]
        game_id_fields = dice.mostly({}, *game_id_variants)
        action = {**_generate_raw_action(dice), **game_id_fields}
        row = {
            "seq": 3 * index,
            "message_key": dice.mostly(GAMES[1], *GAMES[:5], "", None, odds=0.5),
            "payload": dice.mostly(json.dumps(action), dice.download(action)),
            "arrived_at": arrived_at,
        }
        rows.append(row)
    return rows


def _generate_narrations(dice: RandomSampler) -> list[dict]:
    return [
        {
            "narration_id": narration_id,
            "game_id": dice.mostly(GAMES[0], *GAMES[:4], odds=0.5),
            "game_clock": dice.choice(["Q1 - 12:00", None]),
            "prompt": dice.choice(["Kelby scores", "", None]),
            "reply": dice.choice([f"What a play, number {narration_id}! 🏀", "", None]),
            "narrated_at": parse_utc("2026-02-01T23:59:59.999999")
            + dt.timedelta(seconds=777 * narration_id),
        }
        for narration_id in dice.sample(range(200), 60)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    dice = RandomSampler(seed)
    messages = live_messages(dice)
    return {
        "game_actions": _generate_flat_actions(dice),
        "game_documents": _generate_game_documents(dice),
        "schedule_documents": _generate_league_documents(
            dice, _generate_schedule, "2026-03-08", hours=90
        ),
        "game_log_documents": _generate_league_documents(dice, _generate_game_log),
        "player_documents": _generate_league_documents(dice, _generate_players),
        "team_documents": _generate_league_documents(dice, _generate_teams),
        "matchup_documents": _generate_matchups(dice),
        "live_messages": dice.sample(messages, len(messages)),
        "narrations": _generate_narrations(dice),
    }
