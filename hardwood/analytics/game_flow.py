"""Game flow analytics: line scores, possessions, scoring runs, lead changes and clutch scoring.

Every metric is computed from typed actions and counts duplicate actions once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, min_by, when

from hardwood.functions.clock import REGULAR_PERIODS, parse_clock_seconds
from hardwood.functions.plays import is_player, play_order, points
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.box_scores import stat_increments
from hardwood.operators.sequences import (
    Sequences,
    previous_non_null,
    running_count,
    running_sum,
)

MIN_RUN_POINTS = 8
CLUTCH_SECONDS = 300
CLUTCH_MARGIN = 5

_SCORE_PATTERN = r"\A[0-9]{1,3}\z"


def build_game_sequences(actions: DataFrame) -> Sequences:
    """Build sequences over ``actions``, keyed by game and sorted in play order."""
    return Sequences.measure(actions, ["game_id"], play_order(), row_id="actionnumber")


def prepare_plays(
    games: Sequences, actions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the key and ordering columns plus ``columns``, deduplicated for ``games`` scans."""
    return games.distinct(
        actions.select("game_id", "ordernumber", "actionnumber", *columns)
    )


def get_scoring_plays(actions: DataFrame) -> DataFrame:
    """Return scoring actions with a non-null team id, adding a ``points`` column."""
    return actions.withColumn("points", points()).filter(
        "points > 0 AND teamid IS NOT NULL"
    )


def get_two_team_games(actions: DataFrame) -> DataFrame:
    """Return games with exactly two team ids, as ``team_a`` (the smaller id) and ``team_b``."""
    return (
        actions.groupBy("game_id")
        .agg(
            F.min("teamid").alias("team_a"),
            F.max("teamid").alias("team_b"),
            count_distinct("teamid").alias("teams"),
        )
        .filter("teams = 2")
        .drop("teams")
    )


def _first_and_last_action_aggs() -> list[Column]:
    return [
        min_by("actionnumber", "row_no").alias("first_action"),
        max_by("actionnumber", "row_no").alias("last_action"),
    ]


def compute_period_line_scores(actions: DataFrame) -> DataFrame:
    """Compute each team's quarter, overtime and total points in each game."""
    filters = {
        f"q{period}": f"period = {period}" for period in range(1, REGULAR_PERIODS + 1)
    }
    filters |= {"overtime": f"period > {REGULAR_PERIODS}", "total": "true"}
    # Non-scoring actions only record that a team played, so collapse them before the shuffle.
    team_actions = (
        actions.filter("teamid IS NOT NULL")
        .withColumn("points", points())
        .withColumn("actionnumber", expr("if(points > 0, actionnumber, NULL)"))
    )
    return (
        deduplicate_actions(team_actions, "teamid", "period", "points")
        .groupBy("game_id", "teamid")
        .agg(
            *(
                expr(f"sum(if({cond}, points, 0)) AS {name}")
                for name, cond in filters.items()
            )
        )
    )


def compute_possessions(
    actions: DataFrame, games: Sequences | None = None
) -> DataFrame:
    """Group consecutive actions with the same period and team in possession into possessions.

    Actions with no team in possession are skipped and do not end a possession. ``first_order`` is
    the order number of the first action.
    """
    games = games or build_game_sequences(actions)
    offense_points = (
        when(expr("teamid = possession"), points()).otherwise(0).alias("points")
    )
    plays = prepare_plays(
        games, actions.filter("possession != 0"), "period", "possession", offense_points
    )
    return (
        games.stretches(plays, "period", "possession")
        .withColumnsRenamed({"stretch_no": "possession_no", "possession": "teamid"})
        .groupBy("game_id", "possession_no", "period", "teamid")
        .agg(
            min_by("ordernumber", "row_no").alias("first_order"),
            *_first_and_last_action_aggs(),
            count("*").alias("actions"),
            F.sum("points").alias("points"),
        )
    )


def find_scoring_runs(
    actions: DataFrame, min_points: int = MIN_RUN_POINTS
) -> DataFrame:
    """Find runs of at least ``min_points`` unanswered points. Period breaks do not end a run."""
    games = build_game_sequences(actions)
    scoring_plays = prepare_plays(
        games, get_scoring_plays(actions), "teamid", "period", "points"
    )
    return (
        games.stretches(scoring_plays, "teamid")
        .groupBy("game_id", "stretch_no")
        .agg(
            *_first_and_last_action_aggs(),
            F.min("teamid").alias("teamid"),
            min_by("period", "row_no").alias("period"),
            count("*").alias("scores"),
            F.sum("points").alias("points"),
        )
        .filter(col("points") >= min_points)
        .drop("stretch_no")
    )


def compute_score_margins(
    games: Sequences, actions: DataFrame, *columns: str
) -> DataFrame:
    """Return scoring plays in two-team games with ``score_no`` and ``team_a``'s running ``margin``."""
    scoring_plays = prepare_plays(
        games, get_scoring_plays(actions), "teamid", "points", *columns
    )
    scoring_plays = games.attach(scoring_plays, get_two_team_games(actions))
    margin_delta = expr("if(teamid = team_a, points, -points)")
    return games.scan(
        scoring_plays, margin=running_sum(margin_delta), score_no=running_count()
    )


def compute_lead_changes(actions: DataFrame) -> DataFrame:
    """Compute lead changes, ties, biggest leads and the final margin for each two-team game."""
    games = build_game_sequences(actions)
    last_lead = previous_non_null(expr("nullif(margin, 0)"))
    lead_stats = (
        games.scan(compute_score_margins(games, actions), last_lead=last_lead)
        .groupBy("game_id")
        .agg(
            expr("count_if(sign(margin) = -sign(last_lead)) AS lead_changes"),
            expr("count_if(margin = 0) AS times_tied"),
            expr("greatest(max(margin), 0) AS biggest_lead_a"),
            expr("greatest(-min(margin), 0) AS biggest_lead_b"),
            expr("max_by(margin, score_no) AS final_margin"),
        )
    )
    return get_two_team_games(actions).join(lead_stats, "game_id", "left").fillna(0)


def compute_clutch_scoring(
    actions: DataFrame, seconds: int = CLUTCH_SECONDS, max_margin: int = CLUTCH_MARGIN
) -> DataFrame:
    """Compute each player's scoring per season in the last ``seconds`` of close games.

    A game is close if the feed's last valid score before the action is within ``max_margin``.
    """
    reported_margin = expr(
        f"""CASE WHEN scorehome RLIKE r'{_SCORE_PATTERN}' AND scoreaway RLIKE r'{_SCORE_PATTERN}'
            THEN int(scorehome) - int(scoreaway) END AS shown_margin"""
    )
    is_late_game = (col("period") >= REGULAR_PERIODS) & (
        parse_clock_seconds("clock", exact=True) <= seconds
    )
    stat_columns = stat_increments("pts", "fga", "fgm")
    games = build_game_sequences(actions)
    plays = prepare_plays(
        games,
        actions.withColumns({"closing": is_late_game, **stat_columns}),
        *("season", "personid", reported_margin, "closing", *stat_columns),
    )
    return (
        games.scan(plays, margin_before=previous_non_null(col("shown_margin")))
        .filter(f"closing AND abs(coalesce(margin_before, 0)) <= {max_margin}")
        .filter(is_player("personid"))
        .groupBy("season", "personid")
        .agg(
            count_distinct("game_id").alias("games"),
            *(F.sum(name).alias(name) for name in stat_columns),
        )
    )
