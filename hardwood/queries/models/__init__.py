"""Ratings, networks, similarity and predictions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hardwood.models import archetypes, neighbours, networks, predictions, ratings
from hardwood.queries import CURRENT_SEASON, PAST_SEASONS
from hardwood.queries.analytics import credited_box_scores, player_season_totals
from hardwood.queries.lake import game_results
from hardwood.sources.landing import Landing

CURRENT_SEASON_BEGAN = dt.date(2025, 7, 1)


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's monthly Elo rating."""
    return ratings.compute_elo_ratings(game_results(spark, data_dir))


def team_power_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring margin per season, adjusted for opponent strength."""
    return ratings.compute_power_ratings(game_results(spark, data_dir))


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on scoring, controlling for teammates and opponents."""
    return ratings.compute_adjusted_plus_minus(
        ratings.compute_lineup_matchups(Landing(spark, data_dir).actions())
    )


def playmaker_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank playmakers by PageRank on the assist network."""
    return networks.compute_playmaker_rank(Landing(spark, data_dir).actions())


def teammate_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return networks.find_teammate_components(Landing(spark, data_dir).actions())


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player season's five nearest neighbours among other players' seasons."""
    return neighbours.find_similar_players(player_season_totals(spark, data_dir))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles based on their on-court actions."""
    return archetypes.cluster_styles(
        archetypes.compute_style_shares(Landing(spark, data_dir).actions())
    )


def shot_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the make probability of each current-season shot, training on past seasons."""
    actions = Landing(spark, data_dir).actions()
    return predictions.predict_shot_probabilities(actions, PAST_SEASONS, CURRENT_SEASON)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict win probability after each current-season scoring play, training on past seasons."""
    actions = Landing(spark, data_dir).actions()
    return predictions.predict_win_probabilities(actions, PAST_SEASONS, CURRENT_SEASON)


def points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast points for each current-season player game from the preceding games."""
    return predictions.forecast_points(
        credited_box_scores(spark, data_dir), CURRENT_SEASON_BEGAN
    )
