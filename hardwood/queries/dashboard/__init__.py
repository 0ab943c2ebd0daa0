"""Queries for the dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from hardwood.operators import serving
from hardwood.queries import CURRENT_SEASON
from hardwood.queries.lake import player_box_scores
from hardwood.sources.lake import create_scratch_lake
from hardwood.sources.landing import Landing

# Sample user input: a search pattern and a selection of leaderboard positions.
SEARCH_TERM = " ^(ØRN|Kel)|VEX$ "
SELECTION = (7, 2, 12, 1, 5)


def _current_season_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filter_box_scores(player_box_scores(spark, data_dir), CURRENT_SEASON)


def season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each season with its latest game date and counts, for the season picker."""
    return serving.build_season_overview(player_box_scores(spark, data_dir))


def game_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current season's games with labels, newest first, for the game picker."""
    return serving.build_game_list(_current_season_box_scores(spark, data_dir))


def player_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the current season's leaderboard by a player name pattern."""
    box_scores = player_box_scores(spark, data_dir)
    return serving.build_leaderboard(box_scores, CURRENT_SEASON, search=SEARCH_TERM)


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's latest game date and the row count of the player search."""
    box_scores = player_box_scores(spark, data_dir)
    return serving.summarize_selection(box_scores, CURRENT_SEASON, search=SEARCH_TERM)


def game_day_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a leaderboard for every game on each season's latest game date."""
    return serving.build_latest_day_leaderboards(player_box_scores(spark, data_dir))


def radar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each player game on the five radar chart axes."""
    return serving.add_radar_profile(player_box_scores(spark, data_dir)).select(
        *("game_id", "player_id", "player_name", "team", "def_actions"),
        *serving.RADAR_AXES,
        *("fg_text", "caption", "headshot_url"),
    )


def compare_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first four selected rows of the current season's leaderboard."""
    return serving.compare_players(
        _current_season_box_scores(spark, data_dir), SELECTION
    )
