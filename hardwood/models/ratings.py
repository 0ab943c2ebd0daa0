"""Team and player strength ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc

from hardwood.analytics.game_flow import build_game_sequences, compute_possessions
from hardwood.analytics.lineups import play_position, with_lineups
from hardwood.models.fixed_point import solve_fixed_point
from hardwood.operators.games import unpivot_results_by_team
from hardwood.operators.reshape import union_batches
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize
from hardwood.sources.storage import scratch_tables

ELO_START = 1500
ELO_SCALE = 400
ELO_MONTHLY_STEP = 64

AVERAGE_POWER = 100
POWER_PRIOR_GAMES = 5
_POWER_TOLERANCE = 1e-3

RIDGE_PENALTY = 500
_EFFECT_TOLERANCE = 2e-5


def compute_elo_ratings(results: DataFrame) -> DataFrame:
    """Compute each team's Elo rating at the end of every month in which it played.

    All games in a month use the start-of-month ratings, so they are processed in parallel and
    only one iteration is needed per calendar month.
    """
    with scratch_tables(results.sparkSession) as checkpoint:
        matchups = checkpoint(
            unpivot_results_by_team(results)
            .groupBy(
                trunc("game_date", "month").alias("month_start"),
                "team_id",
                "opponent_id",
            )
            .agg(expr("count(*) AS games"), expr("count_if(pts > pts_allowed) AS wins"))
            .sortWithinPartitions("month_start")
        )
        months = sorted(
            month for (month,) in matchups.select("month_start").distinct().collect()
        )
        initial_exprs = (
            "date(NULL) AS month_start",
            "0L AS games",
            f"{ELO_START}D AS rating",
        )
        history = [
            checkpoint(
                matchups.select("team_id").distinct().selectExpr("*", *initial_exprs)
            )
        ]
        for month in months:
            month_df = matchups.filter(f"month_start = DATE '{month}'")
            history.append(
                checkpoint(
                    _apply_monthly_elo_update(
                        history[-1].select("team_id", "rating"), month_df
                    )
                )
            )
        return materialize(union_batches(*history).filter("games > 0"))


def _apply_monthly_elo_update(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Update ratings from one month's matchups, carrying forward teams that did not play."""
    opponents = ratings.toDF("opponent_id", "opponent_rating")
    rated_matchups = lookup_join(
        lookup_join(matchups, opponents, ["opponent_id"]), ratings, ["team_id"]
    )
    win_residual = (
        f"wins - games / (1 + pow(10, (opponent_rating - rating) / {ELO_SCALE}))"
    )
    rating_delta = f"coalesce({ELO_MONTHLY_STEP} * sum({win_residual}) / sum(games), 0)"
    return (
        union_batches(rated_matchups, ratings)
        .groupBy("team_id")
        .agg(
            expr("max(month_start) AS month_start"),
            expr("sum(games) AS games"),
            expr(f"max(rating) + {rating_delta} AS rating"),
        )
    )


def compute_power_ratings(results: DataFrame) -> DataFrame:
    """Rate each team per season as 100 plus its opponent-adjusted scoring margin per game.

    A prior of a few tied games against an average opponent shrinks the ratings of teams with
    few games towards the mean.
    """
    matchups = materialize(
        unpivot_results_by_team(results)
        .groupBy(
            expr("(season, team_id) AS id"),
            expr("(season, opponent_id AS team_id) AS source"),
        )
        .agg(expr("count(*) AS met"), expr("sum(pts - pts_allowed) AS margin"))
    )
    teams = matchups.groupBy("id").agg(
        F.sum("met").alias("games"), F.sum("margin").alias("margin")
    )
    denominator = f"(games + {POWER_PRIOR_GAMES})"
    # The prior damps the system, so the scaled residuals bound each rating's error.
    tolerance = f"{_POWER_TOLERANCE * POWER_PRIOR_GAMES}D / {denominator} AS tolerance"
    strengths = solve_fixed_point(
        teams.selectExpr("id", f"margin / {denominator} AS base", tolerance),
        lookup_join(matchups.drop("margin"), teams, ["id"]).selectExpr(
            "source", "id AS target", f"met / {denominator} AS weight"
        ),
    )
    return teams.join(strengths, "id").selectExpr(
        "id.*", "games", "margin", f"{AVERAGE_POWER} + value AS rating"
    )


def compute_lineup_matchups(actions: DataFrame) -> DataFrame:
    """Aggregate ``possessions`` and ``points`` by ``offense`` and ``defense`` lineup."""
    games = build_game_sequences(actions)
    possession_starts = compute_possessions(actions, games).select(
        "game_id",
        "teamid",
        "points",
        play_position("first_order", "first_action").alias("moment"),
    )
    return (
        with_lineups(games, possession_starts, actions)
        .groupBy("game_id", "moment", "points")
        .agg(
            expr("max(lineup) FILTER (WHERE acting) AS offense"),
            expr("max(lineup) FILTER (WHERE NOT acting) AS defense"),
        )
        .dropna(subset=["offense", "defense"])
        .groupBy("offense", "defense")
        .agg(count("*").alias("possessions"), F.sum("points").alias("points"))
    )


def compute_adjusted_plus_minus(
    matchups: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Estimate player scoring effects by ridge regression, adjusting for teammates and opponents.

    ``rating`` is the average points per 100 possessions plus the player's effect. Each matchup
    contributes a fixed 10x10 block to the normal equations, which are summed before the shuffle
    and are much smaller than the possession-level data.
    """
    matchups = materialize(matchups)
    mean_points = (
        matchups.selectExpr("try_divide(sum(points), sum(possessions))").first()[0]
        or 0.0
    )
    player_signs = """transform(array_union(offense, defense), id ->
        (id AS id, int(array_contains(offense, id)) - int(array_contains(defense, id)) AS sign))"""
    appearances = matchups.selectExpr(
        "possessions",
        f"points - {mean_points!r}D * possessions AS surplus",
        f"{player_signs} AS on_court",
    ).selectExpr("*", "inline(on_court)")
    coefficients = materialize(
        appearances.selectExpr("*", "inline(on_court) AS (source, source_sign)")
        .groupBy("id", "source")
        .agg(expr("sum(sign * source_sign * possessions) AS shared"))
        .selectExpr(
            "id", "source", f"shared + if(id = source, {penalty!r}D, 0) AS term"
        )
    )
    # Divide each equation by the L1 norm of its coefficients so fixed-point iteration converges.
    row_norms = coefficients.groupBy("id").agg(expr("sum(abs(term)) AS scale"))
    players = appearances.groupBy("id").agg(
        expr("sum(possessions) AS possessions"), expr("sum(sign * surplus) AS surplus")
    )
    effects = solve_fixed_point(
        players.join(row_norms, "id").selectExpr(
            "id",
            "surplus / scale AS base",
            f"{_EFFECT_TOLERANCE * penalty!r}D / scale AS tolerance",
        ),
        lookup_join(coefficients, row_norms, ["id"]).selectExpr(
            "source", "id AS target", "int(id = source) - term / scale AS weight"
        ),
    )
    return players.join(effects, "id").selectExpr(
        "id AS player_id", "possessions", f"100 * ({mean_points!r}D + value) AS rating"
    )
