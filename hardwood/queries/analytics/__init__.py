"""Player, game, lineup and team statistics."""

from pyspark.sql import DataFrame, SparkSession

from hardwood.analytics import game_flow, lineups, players, summaries, teams
from hardwood.operators import box_scores
from hardwood.operators.dimensions import extract_player_profiles, build_silver_teams
from hardwood.queries import PAST_SEASONS
from hardwood.queries.lake import game_results
from hardwood.schemas import TEAMS
from hardwood.sources.landing import Landing


def _load_player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_player_profiles(
        Landing(spark, data_dir).documents("player_documents")
    )


def credited_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build box scores for analysis, deduplicating actions and crediting defenders."""
    return box_scores.build_credited_box_scores(Landing(spark, data_dir).actions())


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, averages and shooting percentages per player and season."""
    return players.compute_season_totals(credited_box_scores(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's top ten in points, rebounds, assists, steals and blocks per game."""
    return players.rank_season_leaders(player_season_totals(spark, data_dir))


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling form after every game."""
    return players.compute_rolling_form(credited_box_scores(spark, data_dir))


def player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's team history from the periodic snapshots."""
    return players.build_team_history(_load_player_profiles(spark, data_dir))


def box_scores_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each box score to the player's latest profile before the game date."""
    credited = credited_box_scores(spark, data_dir)
    return players.join_profiles_as_of(credited, _load_player_profiles(spark, data_dir))


def assist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate assists and points by season, passer and scorer."""
    return players.compute_assist_pairs(Landing(spark, data_dir).actions())


def period_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's points by quarter and in overtime for every game."""
    return game_flow.compute_period_line_scores(Landing(spark, data_dir).actions())


def game_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each game into possessions, with the points scored in each."""
    return game_flow.compute_possessions(Landing(spark, data_dir).actions()).drop(
        "first_order"
    )


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of eight or more unanswered points."""
    return game_flow.find_scoring_runs(Landing(spark, data_dir).actions())


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead changes, ties and largest leads per game."""
    return game_flow.compute_lead_changes(Landing(spark, data_dir).actions())


def clutch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player scoring in the last five minutes of close games."""
    return game_flow.compute_clutch_scoring(Landing(spark, data_dir).actions())


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's on-court intervals."""
    return lineups.compute_player_stints(Landing(spark, data_dir).actions())


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive minutes played per player and game, which the feed does not provide."""
    return lineups.compute_player_minutes(Landing(spark, data_dir).actions())


def player_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual plus-minus per player and game, which the gold table leaves at zero."""
    return lineups.compute_player_plus_minus(Landing(spark, data_dir).actions())


def lineup_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points scored and allowed by each five-player lineup."""
    return lineups.compute_lineup_scoring(Landing(spark, data_dir).actions())


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting, turnover, offensive rebound and free throw rates per team and season."""
    return teams.compute_four_factors(Landing(spark, data_dir).actions())


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pace and points scored and allowed per 100 possessions, by team and season."""
    return teams.compute_efficiency(Landing(spark, data_dir).actions())


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against each opponent, for previews and commentary."""
    return teams.compute_head_to_head(game_results(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league's standings, streaks and recent form from game results."""
    return teams.compute_standings(game_results(spark, data_dir))


def scoring_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up points, actions and games from the player level to the grand total."""
    return summaries.compute_scoring_rollup(Landing(spark, data_dir).actions())


def shot_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each team's shots on a half-court grid and compare each cell to the season average."""
    return summaries.build_shot_chart(Landing(spark, data_dir).actions())


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and games per season and action type, with totals."""
    return summaries.estimate_active_players(Landing(spark, data_dir).actions())


def approx_shot_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shot distance quantiles per team and season."""
    return summaries.estimate_shot_distance_quantiles(
        Landing(spark, data_dir).actions()
    )


def approx_frequent_play_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent sequences of four consecutive plays."""
    return summaries.find_frequent_play_sequences(Landing(spark, data_dir).actions())
