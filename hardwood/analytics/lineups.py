"""Player stints, lineups and on-court scoring, derived from substitutions.

Plays are never joined to all of a game's stints. Stint metrics are differences of running
totals, and plays are matched to lineups with an as-of join, so the cost stays linear.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from hardwood.analytics.game_flow import (
    prepare_plays,
    build_game_sequences,
    get_scoring_plays,
    get_two_team_games,
)
from hardwood.functions.clock import (
    period_length,
    seconds_before_period,
    parse_clock_seconds,
)
from hardwood.functions.plays import is_player, points, null_safe_equals
from hardwood.operators.sequences import (
    Sequences,
    preceding_max,
    previous_non_null,
    running_count,
    running_sum,
)

LINEUP_SIZE = 5

_PLAYER_KEY = ["game_id", "teamid", "personid"]
_ORDER_COLUMNS = ["ordernumber", "actionnumber"]

# Play position phases, in sort order. Actions with a null order number sort after all others.
_GAME_START, _ORDERED, _UNORDERED, _GAME_END = range(4)


def _play_position_sql(
    phase: object, order: str = "0L", action: str = "bigint(NULL)"
) -> str:
    return f"({phase} AS phase, {order} AS ordernumber, {action} AS actionnumber)"


def play_position(order: str = "ordernumber", action: str = "actionnumber") -> Column:
    """Return an action's position in play order as a sortable struct."""
    return expr(
        _play_position_sql(
            f"if({order} IS NULL, {_UNORDERED}, {_ORDERED})", order, action
        )
    )


def _prepare_stint_plays(
    games: Sequences, actions: DataFrame, counted: str, *columns: str
) -> DataFrame:
    """Return substitutions, with a boolean ``enters``, and plays matching SQL predicate ``counted``.

    Other plays only record participation, so they are collapsed to one row per player.
    """
    is_sub_in = expr(
        "CASE lower(subtype) WHEN 'in' THEN true WHEN 'out' THEN false END"
    )
    plays = actions.withColumn(
        "enters", when(null_safe_equals("actiontype", "substitution"), is_sub_in)
    )
    plays = _nullify_unless(plays, f"enters IS NOT NULL OR {counted}", *_ORDER_COLUMNS)
    return prepare_plays(games, plays, "teamid", "personid", "enters", *columns)


def _nullify_unless(plays: DataFrame, condition: str, *columns: str) -> DataFrame:
    return plays.withColumns(
        {name: expr(f"if({condition}, {name}, NULL)") for name in columns}
    )


def _build_stints(
    games: Sequences,
    plays: DataFrame,
    value_columns: list[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Build one row per stint, with ``<name>_in`` and ``<name>_out`` for each of ``value_columns``.

    These hold the column's values at the substitutions that start and end the stint, or null if
    the stint starts or ends with the game. The ``totals`` columns pass through unchanged.
    """
    player_plays = plays.filter(isnotnull("teamid") & is_player("personid"))
    boundary_columns = list(dict.fromkeys([*_ORDER_COLUMNS, *value_columns]))
    player_plays = _nullify_unless(
        player_plays, "enters IS NOT NULL", *boundary_columns
    )
    player_plays = player_plays.select(
        *_PLAYER_KEY, "enters", *boundary_columns, *totals
    ).distinct()

    # Sort substitutions first. The row for a player's other plays then falls into the last stint,
    # or forms a single full-game stint if the player has no substitutions.
    players = games.within("teamid", "personid").ordered_by(
        isnull("enters"), *games.order
    )
    player_plays = players.scan(
        player_plays, was_on=previous_non_null(col("enters"))
    ).selectExpr(
        "*",
        "enters AND NOT was_on <=> true AS opens",
        "NOT enters AND NOT was_on <=> false AS closes",
    )
    is_new_stint = expr("opens OR (closes AND was_on IS NULL)")
    return (
        players.scan(player_plays, stint_no=running_count(is_new_stint))
        .groupBy(*_PLAYER_KEY, *totals, expr("greatest(stint_no, 1) AS stint_no"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE opens) AS {name}_in")
                for name in value_columns
            ),
            *(
                expr(f"max({name}) FILTER (WHERE closes) AS {name}_out")
                for name in value_columns
            ),
        )
    )


def _stint_delta_sql(column: str) -> str:
    """Return SQL for the increase in a running total over a stint."""
    return f"coalesce({column}_out, {column}_at_end) - coalesce({column}_in, 0)"


def compute_player_stints(actions: DataFrame) -> DataFrame:
    """Return one row per stint, a continuous interval that a player spent on court.

    Players start on court unless their first substitution brings them in. Redundant substitutions
    are ignored. A stint covers the ``actions`` from its start action (inclusive) to its end
    action (exclusive).
    """
    games = build_game_sequences(actions)
    plays = games.scan(
        _prepare_stint_plays(games, actions, counted="true"), play_no=running_count()
    )
    plays = games.totals(plays, played_at_end=count("*"))
    plays = plays.withColumn("played", expr("play_no - 1"))
    return _build_stints(
        games, plays, ["actionnumber", "played"], ["played_at_end"]
    ).selectExpr(
        *_PLAYER_KEY,
        "stint_no",
        "actionnumber_in AS start_action",
        "actionnumber_out AS end_action",
        f"{_stint_delta_sql('played')} AS actions",
    )


def compute_player_minutes(actions: DataFrame) -> DataFrame:
    """Compute minutes played, stint count and a starter flag for each player and game.

    Elapsed time never decreases: an invalid or out-of-order clock falls back to the running maximum.
    """
    games = build_game_sequences(actions)
    period = col("period")
    period_elapsed = greatest(
        period_length(period) - parse_clock_seconds("clock"), lit(0.0)
    )
    timed_actions = actions.withColumn(
        "shown", seconds_before_period(period) + period_elapsed
    )
    plays = _prepare_stint_plays(games, timed_actions, "true", "shown")
    plays = games.scan(plays, reached=preceding_max(col("shown")))
    plays = games.totals(plays, elapsed_at_end=F.max("shown"))
    plays = plays.withColumn("elapsed", greatest("shown", "reached"))
    return (
        _build_stints(games, plays, ["elapsed"], ["elapsed_at_end"])
        .groupBy(_PLAYER_KEY)
        .agg(
            expr("bool_or(elapsed_in IS NULL) AS started"),
            expr("count(*) AS stints"),
            expr(f"sum({_stint_delta_sql('elapsed')}) / 60 AS minutes"),
        )
    )


def compute_player_plus_minus(actions: DataFrame) -> DataFrame:
    """Compute on-court points for, points against and plus-minus for each player and game."""
    games = build_game_sequences(actions)
    teams = games.within("teamid")
    pts = col("points")
    team_actions = actions.filter("teamid IS NOT NULL").withColumn("points", points())
    plays = _prepare_stint_plays(games, team_actions, "points > 0", "points")
    plays = games.totals(
        games.scan(plays, game=running_sum(pts)), game_at_end=F.sum(pts)
    )
    plays = teams.totals(teams.scan(plays, own=running_sum(pts)), own_at_end=F.sum(pts))
    return (
        _build_stints(games, plays, ["game", "own"], ["game_at_end", "own_at_end"])
        .groupBy(_PLAYER_KEY)
        .agg(
            expr(f"sum({_stint_delta_sql('own')}) AS points_for"),
            expr(
                f"sum({_stint_delta_sql('game')}) - sum({_stint_delta_sql('own')}) AS points_against"
            ),
        )
        .withColumn("plus_minus", expr("points_for - points_against"))
    )


def build_lineup_intervals(games: Sequences, actions: DataFrame) -> DataFrame:
    """Build the ``[since, until)`` play position intervals in which a five-player lineup was on court.

    ``lineup`` lists the player ids in ascending order. Intervals are numbered per game and team, so
    a stint covers a range of numbers and is exploded only over the intervals that it overlaps.
    """
    plays = _prepare_stint_plays(games, actions, counted="false").withColumn(
        "moment", play_position()
    )
    stints = _build_stints(games, plays, ["moment"]).selectExpr(
        *_PLAYER_KEY,
        f"coalesce(moment_in, {_play_position_sql(_GAME_START)}) AS since",
        f"coalesce(moment_out, {_play_position_sql(_GAME_END)}) AS until",
    )
    teams = games.within("teamid").ordered_by("moment", "personid")
    changes = stints.selectExpr("*", "stack(2, since, 1, until, -1) AS (moment, step)")
    changes = teams.scan(changes, on_court=running_sum(col("step")))
    is_interval_start = col("on_court") == LINEUP_SIZE
    changes = teams.scan(changes, spells=running_count(is_interval_start))
    prior_intervals = col("spells") - is_interval_start.cast("int")

    # A stint also bounds its adjacent intervals: the previous one must end by the time the stint
    # starts, and the next one cannot start before the stint ends.
    stint_intervals = (
        changes.groupBy(*stints.columns)
        .agg(
            F.min(prior_intervals).alias("before"),
            (F.max(prior_intervals) + 1).alias("after"),
        )
        .selectExpr("*", "explode(sequence(before, after)) AS spell_no")
    )
    return (
        stint_intervals.groupBy("game_id", "teamid", "spell_no")
        .agg(
            expr(
                "collect_list(personid) FILTER (WHERE spell_no NOT IN (before, after))"
            ),
            expr(
                "max(CASE spell_no WHEN before THEN NULL WHEN after THEN until ELSE since END)"
            ),
            expr(
                "min(CASE spell_no WHEN before THEN since WHEN after THEN NULL ELSE until END)"
            ),
        )
        .toDF("game_id", "teamid", "spell_no", "five", "since", "until")
        .filter("since < until")
        .selectExpr("game_id", "teamid", "sort_array(five) AS lineup", "since", "until")
    )


def with_lineups(games: Sequences, events: DataFrame, actions: DataFrame) -> DataFrame:
    """Join events (``game_id``, ``teamid``, ``moment``) in two-team games to the on-court lineups.

    Each event yields one row per team with exactly five players on court. ``teamid`` is set to
    that team, and ``acting`` indicates whether the event belongs to it.
    """
    team_events = (
        games.attach(events, get_two_team_games(actions))
        .selectExpr("*", "explode(array(team_a, team_b)) AS side")
        .withColumns({"acting": expr("side = teamid"), "teamid": col("side")})
        .drop("team_a", "team_b", "side")
    )
    intervals = build_lineup_intervals(games, actions).selectExpr(
        "game_id", "teamid", "since AS moment", "struct(lineup, until) AS spell"
    )
    return (
        games.within("teamid")
        .as_of(team_events, intervals, time="moment", value="spell")
        .filter("moment < spell.until")
        .selectExpr("* EXCEPT (spell)", "spell.lineup")
    )


def compute_lineup_scoring(actions: DataFrame) -> DataFrame:
    """Compute points for and against every five-player lineup that a team has used."""
    games = build_game_sequences(actions)
    scoring_plays = prepare_plays(games, get_scoring_plays(actions), "teamid", "points")
    scoring_plays = scoring_plays.select(
        "game_id", "teamid", "points", play_position().alias("moment")
    )
    return (
        with_lineups(games, scoring_plays, actions)
        .withColumn("lineup", array_join(col("lineup").cast("array<string>"), ","))
        .groupBy("teamid", "lineup", "game_id")
        .agg(
            expr("sum(if(acting, points, 0)) AS points_for"),
            expr("sum(if(acting, 0, points)) AS points_against"),
        )
        .groupBy("teamid", "lineup")
        .agg(
            count("*").alias("games"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
        )
    )
