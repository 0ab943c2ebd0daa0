"""Queries for the data lake loads and their output tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.functions.plays import is_made
from hardwood.operators import games, timeline
from hardwood.operators.actions import get_latest_actions
from hardwood.operators.box_scores import (
    SCORED_COLUMNS,
    build_gold_box_scores,
    loaded_box_scores,
)
from hardwood.operators.reshape import conform_schema
from hardwood.plans import bronze, dimension_loads
from hardwood.queries import CURRENT_SEASON, PAST_SEASONS, TODAY
from hardwood.schemas import ACTIONS, BOX_SCORES, LOADED_BOX_SCORES, STORED_ACTIONS
from hardwood.session import materialize
from hardwood.sources.lake import create_scratch_lake
from hardwood.sources.landing import Landing

# One run in the summer, when the previous season is still current, and two in the new season.
DIMENSION_RUN_DATES = (dt.date(2025, 8, 15), dt.date(2026, 1, 15), TODAY)

_CONTENT_CHECKSUM_EXPRS = (
    "bigint(octet_length(raw_content)) AS content_bytes",
    "sha2(raw_content, 256) AS content_sha256",
)


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold box scores from all stored actions, using the dashboard's existing rules."""
    return build_gold_box_scores(Landing(spark, data_dir).actions())


def players_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past seasons and return the players table."""
    lake = create_scratch_lake(spark)
    dimension_loads.backfill_players(
        Landing(spark, data_dir), lake, PAST_SEASONS, TODAY
    )
    return lake.players.read()


def players_weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the players table after three scheduled refreshes, each for its run date's season."""
    lake = create_scratch_lake(spark)
    for run_date in DIMENSION_RUN_DATES:
        dimension_loads.refresh_players(Landing(spark, data_dir), lake, run_date)
    return lake.players.read()


def teams_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill past seasons and return the teams table."""
    lake = create_scratch_lake(spark)
    dimension_loads.backfill_teams(Landing(spark, data_dir), lake, PAST_SEASONS)
    return lake.teams.read()


def teams_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams table after three scheduled refreshes, each for its run date's season."""
    lake = create_scratch_lake(spark)
    for run_date in DIMENSION_RUN_DATES:
        dimension_loads.refresh_teams(Landing(spark, data_dir), lake, run_date)
    return lake.teams.read()


def game_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all game downloads and return each document's size and checksum."""
    lake = create_scratch_lake(spark)
    bronze.archive_games(lake, Landing(spark, data_dir).read("game_documents"))
    return lake.game_archive.read().selectExpr(
        "game_id",
        "year",
        "month",
        "day",
        "season",
        "ingested_at",
        *_CONTENT_CHECKSUM_EXPRS
    )


def snapshot_bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all player and team downloads and return each document's size and checksum."""
    landing = Landing(spark, data_dir)
    lake = create_scratch_lake(spark)
    bronze.archive_snapshots(
        lake,
        players=landing.read("player_documents"),
        teams=landing.read("team_documents"),
    )
    return lake.snapshot_archive.read().selectExpr(
        "entity",
        "league_id",
        "season",
        "ingested_date",
        "ingested_at",
        *_CONTENT_CHECKSUM_EXPRS
    )


def schedule_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all games in each league's latest schedule."""
    return games.flatten_schedule(
        Landing(spark, data_dir).documents("schedule_documents")
    )


def schedule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all schedules and return when each game was rescheduled, finished or removed."""
    lake = create_scratch_lake(spark)
    dimension_loads.load_schedule_history(Landing(spark, data_dir), lake)
    return lake.schedule_history.read()


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the games played in all seasons, from the game logs."""
    return games.build_game_catalog(
        Landing(spark, data_dir).documents("game_log_documents")
    )


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each game's authoritative final result from the game logs."""
    return games.extract_game_results(
        Landing(spark, data_dir).documents("game_log_documents")
    )


def game_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-game lookup of team names and codes used by the live job."""
    return games.extract_team_names(Landing(spark, data_dir).read("matchup_documents"))


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's stored actions in game clock order, with the clock in seconds."""
    return timeline.build_game_timeline(Landing(spark, data_dir).actions())
