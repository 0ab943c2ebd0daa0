"""Explicit schemas for all inputs and lake tables. Schema inference is never used."""

import re
from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Schema:
    """An ordered mapping of column names to SQL types, plus the non-nullable columns."""

    types: Mapping[str, str]
    required: tuple[str, ...] = ()

    @classmethod
    def of(cls, columns: str, required: tuple[str, ...] = ()) -> "Schema":
        """Parse a schema from ``name type`` pairs separated by a comma and whitespace."""
        return cls(
            dict(column.split() for column in re.split(r",\s", columns)), required
        )

    @property
    def names(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    @property
    def struct(self) -> str:
        """The schema as a SQL ``struct<...>`` type string."""
        fields = ",".join(
            f"{name}:{data_type}" for name, data_type in self.types.items()
        )
        return f"struct<{fields}>"

    def plus(self, columns: str) -> "Schema":
        return Schema({**self.types, **Schema.of(columns).types}, self.required)

    def only(self, *names: str) -> "Schema":
        required = tuple(name for name in self.required if name in names)
        return Schema({name: self.types[name] for name in names}, required)

    def without(self, *names: str) -> "Schema":
        return self.only(*(name for name in self.types if name not in names))


# Downloads: the provider's raw response, with the request parameters and ingestion time.
GAME_DOCUMENTS = Schema.of(
    "game_id string, season string, raw_content string, ingested_at timestamp"
)
LEAGUE_DOCUMENTS = Schema.of(
    "league_id string, season string, raw_content string, ingested_at timestamp"
)
MATCHUP_DOCUMENTS = GAME_DOCUMENTS.without("season")

MESSAGES = Schema.of(
    "seq bigint, message_key string, payload string, arrived_at timestamp"
)

NARRATIONS = Schema.of(
    """narration_id bigint, game_id string, game_clock string, score_line string,
    prompt string, reply string, narrated_at timestamp"""
)

# Action fields with the provider's original names (including misspellings), plus derived columns.
_SOURCE_CASE_ACTIONS = Schema.of(
    """game_id string, season string, actionNumber bigint, orderNumber bigint,
    action_timestamp timestamp, year int, month tinyint, day tinyint,
    clock string, timeActual string, period bigint, periodType string,
    actionType string, subType string, description string, qualifiers array<string>,
    descriptor string, edited string, isFieldGoal bigint, isTargetScoreLastPeriod bigint,
    x double, y double, xLegacy bigint, yLegacy bigint, area string, areaDetail string,
    side string, shotDistance double, shotResult string,
    teamId bigint, teamTricode string, possession bigint, scoreHome string, scoreAway string,
    personId bigint, playerName string, playerNameI string, personIdsFilter array<bigint>,
    jumpBallRecoveredName string, jumpBallRecoverdPersonId bigint,
    jumpBallWonPlayerName string, jumpBallWonPersonId bigint,
    jumpBallLostPlayerName string, jumpBallLostPersonId bigint,
    shotActionNumber bigint, reboundTotal bigint, reboundDefensiveTotal bigint,
    reboundOffensiveTotal bigint, pointsTotal bigint,
    assistPersonId bigint, assistPlayerNameInitial string, assistTotal bigint,
    officialId bigint, foulPersonalTotal bigint, foulTechnicalTotal bigint,
    foulDrawnPersonId bigint, foulDrawnPlayerName string, turnoverTotal bigint,
    stealPersonId bigint, stealPlayerName string, blockPersonId bigint, blockPlayerName string"""
)
_TIME_COLUMNS = ("action_timestamp", "year", "month", "day")

# Keys in the action payload itself. The game ID and season come from the download metadata.
ACTION_KEYS = _SOURCE_CASE_ACTIONS.without("game_id", "season", *_TIME_COLUMNS)

# Silver tables use the provider's field names in lowercase.
ACTIONS = Schema(
    {name.lower(): data_type for name, data_type in _SOURCE_CASE_ACTIONS.types.items()},
    required=("game_id", "actionnumber", "period"),
)

# Actions flattened upstream: typed, but without the derived time columns.
FLAT_ACTIONS = ACTIONS.without(*_TIME_COLUMNS)

# Stored actions add their position in the source document, that document's download time, and a
# map of the fields that have no dedicated column.
STORED_ACTIONS = ACTIONS.plus(
    "action_pos int, loaded_at timestamp, extra map<string,string>"
)

PLAYERS = Schema.of(
    """season string, player_id bigint, player_name string, team_id bigint,
    team_abbreviation string, age double, player_height string, player_height_inches double,
    player_weight string, college string, country string,
    draft_year string, draft_round string, draft_number string,
    gp bigint, pts double, reb double, ast double, net_rating double, oreb_pct double,
    dreb_pct double, usg_pct double, ts_pct double, ast_pct double, ingested_date date""",
    required=("player_id", "season"),
)

TEAMS = Schema.of(
    """teamid bigint, teamcity string, teamname string, full_name string, abbreviation string,
    teamslug string, logo_url string, season string, ingested_date date,
    leagueid string, conference string, division string,
    leaguerank bigint, playoffrank bigint, playoffseeding string, clinchindicator string,
    clinchedconferencetitle bigint, clincheddivisiontitle bigint, clinchedplayoffbirth bigint,
    clinchedplayin bigint, clinchedpostseason bigint,
    eliminatedconference bigint, eliminateddivision bigint,
    wins bigint, losses bigint, winpct double,
    record string, conferencerecord string, divisionrecord string,
    conferencegamesback double, divisiongamesback double, leaguegamesback double,
    home string, road string, l10 string, last10home string, last10road string, ot string,
    threeptsorless string, tenptsormore string,
    longhomestreak bigint, strlonghomestreak string, longroadstreak bigint,
    strlongroadstreak string, longwinstreak bigint, longlossstreak bigint,
    currenthomestreak bigint, strcurrenthomestreak string, currentroadstreak bigint,
    strcurrentroadstreak string, currentstreak bigint, strcurrentstreak string,
    aheadathalf string, behindathalf string, tiedathalf string,
    aheadatthird string, behindatthird string, tiedatthird string,
    score100pts string, oppscore100pts string, oppover500 string,
    leadinfgpct string, leadinreb string, fewerturnovers string, neutral string,
    jan string, feb string, mar string, apr string, may string, jun string,
    jul string, aug string, sep string, oct string, nov string, dec string,
    pointspg double, opppointspg double, diffpointspg double,
    totalpoints bigint, opptotalpoints bigint, difftotalpoints bigint,
    score_80_plus string, opp_score_80_plus string, score_below_80 string,
    opp_score_below_80 string,
    vseast string, vsatlantic string, vscentral string, vssoutheast string,
    vswest string, vsnorthwest string, vspacific string, vssouthwest string""",
    required=("teamid", "season"),
)

BOX_SCORES = Schema.of(
    """game_id string, player_id bigint, player_name string, team string, game_date date,
    season string, opponent string,
    pts bigint, reb bigint, ast bigint, stl bigint, blk bigint, tov bigint,
    fga bigint, fgm bigint, 3pa bigint, 3pm bigint, fta bigint, ftm bigint,
    pct_fg double, pct_3 double, pct_ft double, plus_minus int""",
    required=("game_id", "player_id", "pts", "season"),
)

LOADED_BOX_SCORES = BOX_SCORES.plus("loaded_at timestamp")

SCHEDULE_HISTORY = Schema.of(
    """league_id string, season string, game_id string, game_date date, game_status bigint,
    tipoff_at timestamp, series_text string, home_team_id bigint, home_tricode string,
    away_team_id bigint, away_tricode string, ingested_at timestamp, valid_to timestamp,
    documents bigint"""
)
