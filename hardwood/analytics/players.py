"""Player analytics: season totals, leaders, rolling form, assists and team history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    date_add,
    desc,
    expr,
    greatest,
    least,
)

from hardwood.functions.dates import utc_date
from hardwood.functions.numbers import safe_divide
from hardwood.functions.plays import is_assist, points
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.ranking import first_per_group, top_per_group
from hardwood.operators.sequences import (
    Sequences,
    previous_non_null,
    running_sum,
    trailing_values,
)
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

CATEGORIES = ["pts", "reb", "ast", "stl", "blk"]
DOUBLE_FIGURES = 10
FORM_GAMES = 5


def compute_season_totals(box_scores: DataFrame) -> DataFrame:
    """Aggregate credited box scores into totals, averages and percentages per player and season."""
    double_figure_count = " + ".join(
        f"int({name} >= {DOUBLE_FIGURES})" for name in CATEGORIES
    )
    return box_scores.groupBy("season", "player_id").agg(
        count("*").alias("games"),
        *(F.sum(name).alias(name) for name in [*CATEGORIES, "tov"]),
        expr("sum(pts) / count(*) AS pts_per_game"),
        F.max("pts").alias("best_pts"),
        safe_divide(F.sum("fgm"), F.sum("fga")).alias("pct_fg"),
        safe_divide(F.sum("ftm"), F.sum("fta")).alias("pct_ft"),
        expr(f"count_if({double_figure_count} >= 2) AS double_doubles"),
    )


def rank_season_leaders(
    totals: DataFrame, top_n: int = 10, min_games: int = 2
) -> DataFrame:
    """Rank each season's category leaders by per-game average. Ties share a rank and are all kept."""
    eligible_players = (
        totals.filter(f"season IS NOT NULL AND games >= {min_games}")
        .unpivot(["season", "player_id", "games"], CATEGORIES, "category", "total")
        .filter("total > 0")
        .withColumn("per_game", expr("total / games"))
    )
    leaders = top_per_group(
        eligible_players,
        ["season", "category"],
        [desc("per_game")],
        top_n,
        "place",
        ties=True,
    )
    return leaders.selectExpr(
        "season",
        "category",
        "player_id",
        "bigint(place) AS place",
        "games",
        "total",
        "per_game",
    )


def build_career_sequences(
    box_scores: DataFrame, *columns: str
) -> tuple[Sequences, DataFrame]:
    """Return per-player game sequences and the credited box scores with a non-null game date."""
    dated_box_scores = box_scores.filter("game_date IS NOT NULL")
    games = materialize(
        dated_box_scores.select("player_id", "game_id", "game_date", *columns)
    )
    return Sequences.measure(games, ["player_id"], ["game_date", "game_id"]), games


def compute_rolling_form(box_scores: DataFrame) -> DataFrame:
    """Compute rolling scoring average, career points, rest and double-figure streak after each game."""
    players, games = build_career_sequences(box_scores, "pts")
    pts = col("pts")
    games = players.scan(
        games,
        recent=trailing_values(pts, FORM_GAMES),
        career_pts=running_sum(pts),
        last_played=previous_non_null(col("game_date")),
    )
    return players.streaks(games, pts >= DOUBLE_FIGURES).selectExpr(
        "player_id",
        "game_id",
        "game_date",
        "row_no AS game_no",
        "pts",
        "aggregate(recent, 0L, (total, more) -> total + more) / size(recent) AS last5_pts",
        "career_pts",
        "date_diff(game_date, last_played) AS days_since",
        "streak",
    )


def compute_assist_pairs(actions: DataFrame) -> DataFrame:
    """Aggregate assists and points by season, passer and scorer.

    ``share`` is the pair's fraction of the passer's assists; ``returned`` counts scorer-to-passer ones.
    """
    assists = deduplicate_actions(
        actions.filter(is_assist()),
        "season",
        col("assistpersonid").alias("passer_id"),
        col("personid").alias("scorer_id"),
        points().alias("points"),
    )
    pairs = assists.groupBy("season", "passer_id", "scorer_id").agg(
        count("*").alias("assists"), F.sum("points").alias("points")
    )
    passer_totals = assists.groupBy("season", "passer_id").agg(
        count("*").alias("all_assists")
    )
    pair_window = Window.partitionBy(
        "season", least("passer_id", "scorer_id"), greatest("passer_id", "scorer_id")
    )
    return lookup_join(pairs, passer_totals, ["season", "passer_id"]).select(
        *pairs.columns,
        expr("assists / all_assists AS share"),
        (F.sum("assists").over(pair_window) - col("assists")).alias("returned"),
    )


def build_team_history(profiles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, with rows valid until the next team change.

    If several teams list a player at the same timestamp, the smallest team id is used. Absence
    from a snapshot does not close the current interval.
    """
    snapshots = materialize(
        profiles.groupBy("player_id", "ingested_at")
        .agg(F.min("team_id").alias("team_id"))
        .dropna()
    )
    players = Sequences.measure(snapshots, ["player_id"], ["ingested_at"])
    intervals = (
        players.stretches(snapshots, "team_id")
        .groupBy("player_id", col("stretch_no").alias("spell_no"), "team_id")
        .agg(F.min("ingested_at").alias("valid_from"), count("*").alias("sightings"))
    )
    latest_first = players.ordered_by(desc("spell_no"))
    return latest_first.scan(
        intervals, valid_to=previous_non_null(col("valid_from"))
    ).select("player_id", "spell_no", "team_id", "valid_from", "valid_to", "sightings")


def join_profiles_as_of(box_scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join each box score to the player's latest profile ingested before the game date."""
    tiebreakers = ["team_id", "player_name", "country", "age"]
    dated_profiles = profiles.select(
        "player_id", "ingested_at", *tiebreakers
    ).withColumn("game_date", date_add(utc_date("ingested_at"), 1))
    order = [desc("ingested_at"), *(asc_nulls_last(name) for name in tiebreakers)]
    history = first_per_group(
        dated_profiles, ["player_id", "game_date"], order
    ).withColumn(
        "profile",
        expr("(ingested_at AS profile_at, player_name, team_id, country, age)"),
    )
    games = materialize(box_scores.select("game_id", "player_id", "game_date", "pts"))
    players = Sequences.measure(games, ["player_id"], ["game_date"])
    joined = players.as_of(games, history, time="game_date", value="profile")
    return joined.select(*games.columns, "profile.*")
