"""Team analytics: standings, records, the four factors and efficiency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regexp_extract

from hardwood.analytics.game_flow import compute_possessions, get_two_team_games
from hardwood.functions.numbers import safe_divide
from hardwood.functions.plays import REBOUND, null_safe_equals
from hardwood.functions.text import strip
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.box_scores import get_game_metadata, stat_increments
from hardwood.operators.games import unpivot_results_by_team
from hardwood.operators.ranking import rank_by_score
from hardwood.operators.sequences import Sequences, trailing_values
from hardwood.session import materialize

RECENT_GAMES = 10

# Standard estimate of the fraction of free throws that end a possession.
FREE_THROW_WEIGHT = 0.44

# Columns in the teams table that hold a win-loss record such as "12-7".
SPLITS = (
    "record home road l10 ot conferencerecord divisionrecord "
    "jan feb mar apr may jun jul aug sep oct nov dec"
).split()
_WIN_LOSS_PATTERN = r"\A([0-9]{1,4})-([0-9]{1,4})\z"


def compute_standings(results: DataFrame) -> DataFrame:
    """Compute standings per league and season from game results, with streaks and recent form.

    ``current_streak`` is negative for losing streaks. Teams with the same ``win_pct`` share a rank.
    """
    team_keys = ["league_id", "season", "team_id"]
    games = unpivot_results_by_team(materialize(results)).withColumn(
        "won", expr("pts > pts_allowed")
    )
    seasons = Sequences.measure(games, team_keys, ["game_date", "game_id"])
    games = seasons.scan(games, recent=trailing_values(col("won"), RECENT_GAMES))
    streaks = (
        seasons.stretches(games, "won")
        .groupBy(*team_keys, "stretch_no", "won")
        .agg(
            expr("count(*) AS games"),
            expr("count_if(at_home) AS home_games"),
            expr("sum(pts - pts_allowed) AS margin"),
            expr("max_by(size(array_remove(recent, false)), row_no) AS recent_wins"),
        )
    )
    records = streaks.groupBy(team_keys).agg(
        expr("sum(if(won, games, 0)) AS wins"),
        expr("sum(if(won, 0, games)) AS losses"),
        expr("sum(if(won, home_games, 0)) AS home_wins"),
        expr("sum(margin) AS point_diff"),
        expr("sum(if(won, games, 0)) / sum(games) AS win_pct"),
        expr("max(if(won, games, 0)) AS longest_win_streak"),
        expr("max_by(if(won, games, -games), stretch_no) AS current_streak"),
        expr("bigint(max_by(recent_wins, stretch_no)) AS last10_wins"),
    )
    *record_columns, longest_streak, current_streak, recent_wins = records.columns
    ranked = rank_by_score(materialize(records), ["league_id", "season"], "win_pct")
    return ranked.select(
        *record_columns, "place", longest_streak, current_streak, recent_wins
    )


def compute_head_to_head(results: DataFrame) -> DataFrame:
    """Compute each team's all-time record against each opponent, with the latest date and margin."""
    return (
        unpivot_results_by_team(results)
        .withColumn("margin", expr("pts - pts_allowed"))
        .groupBy("team_id", "opponent_id")
        .agg(
            expr("count(*) AS games"),
            expr("count_if(margin > 0) AS wins"),
            expr("avg(margin) AS average_margin"),
            expr("max(game_date) AS last_met"),
            expr("max_by(margin, (game_date, game_id)) AS last_margin"),
        )
    )


def parse_standings_splits(teams: DataFrame) -> DataFrame:
    """Parse the teams table's win-loss strings into one row per team, split and distinct value."""
    record = col("written")
    wins, losses = (
        regexp_extract(record, _WIN_LOSS_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    )
    return (
        teams.unpivot(["season", "teamid"], SPLITS, "split", "written")
        .withColumn("written", strip(record))
        .filter(record.rlike(_WIN_LOSS_PATTERN))
        .select("season", "teamid", "split", wins.alias("wins"), losses.alias("losses"))
        .distinct()
        .withColumn("win_pct", safe_divide("wins", expr("wins + losses")))
    )


def compute_four_factors(actions: DataFrame) -> DataFrame:
    """Compute eFG% and turnover, offensive rebound and free throw rates per team and season."""
    stat_columns = stat_increments("fga", "fgm", "3pm", "fta", "tov")
    for name, subtype in (("oreb", "offensive"), ("dreb", "defensive")):
        stat_columns[name] = (
            null_safe_equals("actiontype", REBOUND)
            & null_safe_equals("subtype", subtype)
        ).cast("int")
    stat_sums = [F.sum(name).alias(name) for name in stat_columns]

    plays = actions.filter("teamid IS NOT NULL").withColumns(stat_columns)
    game_totals = (
        deduplicate_actions(plays, "season", "teamid", *stat_columns)
        .groupBy("game_id", "season", "teamid")
        .agg(*stat_sums)
        .join(get_two_team_games(actions), "game_id", "left_semi")
    )
    game_dreb = F.sum("dreb").over(Window.partitionBy("game_id"))
    team_dreb = F.sum("dreb").over(Window.partitionBy("game_id", "teamid"))
    season_totals = (
        game_totals.withColumn("opp_dreb", game_dreb - team_dreb)
        .groupBy("season", "teamid")
        .agg(count("*").alias("games"), F.sum("opp_dreb").alias("opp_dreb"), *stat_sums)
    )
    return season_totals.select(
        "season",
        "teamid",
        "games",
        safe_divide(expr("fgm + 0.5D * 3pm"), "fga").alias("efg"),
        safe_divide("tov", expr(f"fga + {FREE_THROW_WEIGHT}D * fta + tov")).alias(
            "tov_rate"
        ),
        safe_divide("oreb", expr("oreb + opp_dreb")).alias("oreb_rate"),
        safe_divide("fta", "fga").alias("ft_rate"),
    )


def compute_efficiency(actions: DataFrame) -> DataFrame:
    """Compute points scored and allowed per 100 possessions by team and season, in two-team games.

    ``pace`` is possessions per game, averaged over the team and its opponents.
    """
    possession_totals = (
        compute_possessions(actions)
        .groupBy("game_id", "teamid")
        .agg(count("*").alias("held"), F.sum("points").alias("points"))
        .join(get_two_team_games(actions), "game_id")
        .filter("teamid IN (team_a, team_b)")
        .join(get_game_metadata(actions), "game_id")
    )
    unpivot_sql = """stack(2,
        teamid, held, points, 0L, 0L,
        if(teamid = team_a, team_b, team_a), 0L, 0L, held, points
    ) AS (teamid, held, scored, faced, allowed)"""
    return (
        possession_totals.selectExpr("season", "game_id", unpivot_sql)
        .groupBy("season", "teamid")
        .agg(
            expr("count(DISTINCT game_id) AS games"),
            expr("sum(held + faced) / 2 / count(DISTINCT game_id) AS pace"),
            (100 * safe_divide(F.sum("scored"), F.sum("held"))).alias(
                "offensive_rating"
            ),
            (100 * safe_divide(F.sum("allowed"), F.sum("faced"))).alias(
                "defensive_rating"
            ),
        )
        .withColumn("net_rating", expr("offensive_rating - defensive_rating"))
    )
