"""Load the players and teams dimension tables by overwriting whole seasons."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hardwood.functions.dates import ROSTER_SEASON_START_MONTH, season_label_for_date
from hardwood.operators.dimensions import build_silver_players, build_silver_teams
from hardwood.operators.games import schedule_history
from hardwood.operators.validation import split_valid
from hardwood.plans.bronze import archive_snapshots
from hardwood.schemas import PLAYERS, TEAMS, Schema
from hardwood.session import materialize, run_concurrently
from hardwood.sources.lake import Lake
from hardwood.sources.landing import Landing
from hardwood.sources.table import Table


def backfill_players(
    landing: Landing, lake: Lake, seasons: Sequence[str], run_date: dt.date
) -> None:
    """Overwrite ``seasons`` in the players table from their latest snapshots."""
    _load_players(lake, landing.documents("player_documents", seasons), run_date)


def refresh_players(landing: Landing, lake: Lake, run_date: dt.date) -> None:
    """Overwrite the run date's season in the players table, using snapshots as of that date."""
    _load_players(
        lake, _read_current_season(landing, "player_documents", run_date), run_date
    )


def backfill_teams(landing: Landing, lake: Lake, seasons: Sequence[str]) -> None:
    """Overwrite ``seasons`` in the teams table from their latest standings."""
    _load_teams(lake, landing.documents("team_documents", seasons))


def refresh_teams(landing: Landing, lake: Lake, run_date: dt.date) -> None:
    """Overwrite the run date's season in the teams table, using snapshots as of that date."""
    _load_teams(lake, _read_current_season(landing, "team_documents", run_date))


def load_schedule_history(
    landing: Landing, lake: Lake, seasons: Sequence[str] | None = None
) -> None:
    """Overwrite ``seasons`` (all by default) in the schedule history table."""
    documents = landing.documents("schedule_documents", seasons)
    lake.schedule_history.replace(schedule_history(documents))


def _read_current_season(landing: Landing, table: str, run_date: dt.date) -> DataFrame:
    return landing.documents(
        table,
        [season_label_for_date(run_date, ROSTER_SEASON_START_MONTH)],
        as_of=run_date,
    )


def _load_players(lake: Lake, documents: DataFrame, run_date: dt.date) -> None:
    players = build_silver_players(documents, run_date)
    run_concurrently(
        lake.spark,
        lambda: archive_snapshots(lake, players=documents),
        lambda: _replace_seasons(players, PLAYERS, lake.players, lake.rejected_players),
    )


def _load_teams(lake: Lake, documents: DataFrame) -> None:
    teams = build_silver_teams(documents)
    run_concurrently(
        lake.spark,
        lambda: archive_snapshots(lake, teams=documents),
        lambda: _replace_seasons(teams, TEAMS, lake.teams, lake.rejected_teams),
    )


def _replace_seasons(
    df: DataFrame, schema: Schema, table: Table, quarantine: Table
) -> None:
    valid, rejected = split_valid(materialize(df), schema)
    run_concurrently(
        table.spark, lambda: table.replace(valid), lambda: quarantine.replace(rejected)
    )
