"""Build the silver player and team dimension tables from season snapshots."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from hardwood.functions.dates import utc_date
from hardwood.functions.text import fill_template
from hardwood.operators.documents import (
    RESULT_SET,
    parse_latest_valid_documents,
    unpack_result_set,
    parse_valid_documents,
)
from hardwood.operators.reshape import conform_schema
from hardwood.schemas import PLAYERS, TEAMS, Schema

LOGO_URL = "https://cdn.example/logos/{}.svg"

_PLAYER_SOURCE_SCHEMA = PLAYERS.without("season", "ingested_date")
_TEAM_SOURCE_SCHEMA = TEAMS.without("season", "ingested_date", "full_name", "logo_url")


def _extract_typed_rows(documents: DataFrame, schema: Schema) -> DataFrame:
    return conform_schema(
        unpack_result_set(documents, schema.names), schema, keep_extra=True
    )


def extract_player_profiles(documents: DataFrame) -> DataFrame:
    """Extract typed player rows and ``ingested_at`` from all valid snapshots, past and current."""
    return _extract_typed_rows(
        parse_valid_documents(documents, RESULT_SET), _PLAYER_SOURCE_SCHEMA
    ).drop("headers")


def build_silver_players(documents: DataFrame, run_date: dt.date) -> DataFrame:
    """Build distinct, unvalidated player rows from the latest snapshot per league and season."""
    players = _extract_typed_rows(
        parse_latest_valid_documents(documents, RESULT_SET), _PLAYER_SOURCE_SCHEMA
    )
    return conform_schema(
        players.withColumn("ingested_date", lit(run_date)), PLAYERS
    ).distinct()


def derive_team_attributes(teams: DataFrame, logo_url: str = LOGO_URL) -> DataFrame:
    """Add ``full_name`` and ``logo_url``. Snapshots without abbreviations use the team's slug."""
    abbreviation = "if(array_contains(headers, 'abbreviation'), abbreviation, teamslug)"
    return teams.withColumns(
        {
            "full_name": concat("teamcity", lit(" "), "teamname"),
            "logo_url": fill_template(logo_url, col("teamid")),
            "abbreviation": expr(abbreviation),
        }
    )


def build_silver_teams(documents: DataFrame, logo_url: str = LOGO_URL) -> DataFrame:
    """Build distinct, unvalidated team rows from the latest standings per league and season.

    Standings are as reported by the provider. ``ingested_date`` is the UTC download date.
    """
    teams = _extract_typed_rows(
        parse_latest_valid_documents(documents, RESULT_SET), _TEAM_SOURCE_SCHEMA
    )
    teams = derive_team_attributes(teams, logo_url)
    teams = teams.withColumn("ingested_date", utc_date("ingested_at"))
    return conform_schema(teams, TEAMS).distinct()
