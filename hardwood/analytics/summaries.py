"""Rollups, shot charts and approximate aggregates for dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    hll_sketch_agg,
    lit,
    lower,
    percentile_approx,
    size,
    try_divide,
    xxhash64,
)

from hardwood.analytics.game_flow import prepare_plays, build_game_sequences
from hardwood.functions.plays import (
    FIELD_GOAL,
    is_made,
    is_player,
    points,
    action_type_contains,
)
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.reshape import union_batches
from hardwood.operators.sequences import trailing_values
from hardwood.operators.skew import lookup_join
from hardwood.session import materialize

COURT_FEET = 94

# Court coordinates range from 0 to 100 on both axes.
COURT_SIZE = 100
CELL_SIZE = 5

# 2**14 buckets give distinct counts a standard error below 1%, in about 8 KB per sketch.
_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _rollup(df: DataFrame, keys: list[str], *aggregates: str) -> DataFrame:
    """Aggregate by every prefix of ``keys``, with the prefix length as ``level``.

    A placeholder row of nulls guarantees a grand total on empty input without affecting other levels.
    """
    placeholder = df.sparkSession.range(1, numPartitions=1).selectExpr("false AS _real")
    level = f"int({len(keys)} - bit_count(grouping_id())) AS level"
    return (
        union_batches(df.selectExpr("*", "true AS _real"), placeholder)
        .rollup(*keys)
        .agg(*map(expr, (level, "bool_or(_real) AS _real", *aggregates)))
        .filter("_real OR level = 0")
        .selectExpr("level", "* EXCEPT (level, _real)")
    )


def filter_valid_distance_shots(actions: DataFrame) -> DataFrame:
    """Return field goal attempts with a distance between zero and the court length."""
    return actions.filter(
        action_type_contains(FIELD_GOAL) & col("shotdistance").between(0, COURT_FEET)
    )


def compute_scoring_rollup(actions: DataFrame) -> DataFrame:
    """Roll up actions, games and points by player (level 3), team (2), season (1) and overall (0)."""
    keys = ["season", "teamid", "personid"]
    per_game = (
        deduplicate_actions(actions, *keys, points().alias("points"))
        .groupBy(*keys, "game_id")
        .agg(count("*").alias("actions"), F.sum("points").alias("points"))
    )
    return _rollup(
        per_game,
        keys,
        "coalesce(sum(actions), 0) AS actions",
        "count(DISTINCT game_id) AS games",
        "coalesce(sum(points), 0) AS points",
    )


def build_shot_chart(actions: DataFrame) -> DataFrame:
    """Aggregate shots by season, team and half-court cell, with each cell's all-team percentage."""
    half_court = COURT_SIZE // 2

    def cell_index_sql(axis: str, length: int) -> str:
        mirrored = f"if(x > {half_court}, {COURT_SIZE} - {axis}, {axis})"
        max_index = length // CELL_SIZE - 1
        return (
            f"int(least(floor({mirrored} / {CELL_SIZE}), {max_index})) AS cell_{axis}"
        )

    on_court = f"x BETWEEN 0 AND {COURT_SIZE} AND y BETWEEN 0 AND {COURT_SIZE}"
    shots = deduplicate_actions(
        actions.filter(on_court).filter(action_type_contains(FIELD_GOAL)),
        "season",
        "teamid",
        expr(cell_index_sql("x", half_court)),
        expr(cell_index_sql("y", COURT_SIZE)),
        is_made().alias("made"),
    )
    team_stats = shots.groupBy("season", "teamid", "cell_x", "cell_y").agg(
        expr("count(*) AS attempts"),
        expr("count_if(made) AS makes"),
        expr("count_if(made) / count(*) AS pct"),
    )
    join_keys = ["season", "cell_x", "cell_y"]
    season_stats = shots.groupBy(join_keys).agg(
        expr("count_if(made) / count(*) AS season_pct")
    )
    return lookup_join(team_stats, season_stats, join_keys)


def estimate_active_players(actions: DataFrame) -> DataFrame:
    """Estimate distinct players and games per season and action type, per season and overall.

    HyperLogLog sketches are built once, then merged for the higher rollup levels.
    """
    id_columns = {"players": "personid", "games": "game_id"}
    sketches = (
        actions.filter(is_player("personid"))
        .groupBy("season", lower("actiontype").alias("action_type"))
        .agg(
            *(
                hll_sketch_agg(xxhash64(column), _SKETCH_BITS).alias(name)
                for name, column in id_columns.items()
            )
        )
    )
    estimates = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in id_columns
    )
    return _rollup(sketches, ["season", "action_type"], *estimates)


def estimate_shot_distance_quantiles(actions: DataFrame) -> DataFrame:
    """Compute shot counts and approximate shot distance quantiles per season and team."""
    quantiles = percentile_approx("shotdistance", [0.25, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        deduplicate_actions(
            filter_valid_distance_shots(actions), "season", "teamid", "shotdistance"
        )
        .groupBy("season", "teamid")
        .agg(count("*").alias("shots"), quantiles.alias("at"))
        .selectExpr("* EXCEPT (at)", "at[0] AS p25", "at[1] AS p50", "at[2] AS p90")
    )


def find_frequent_play_sequences(
    actions: DataFrame, length: int = 4, min_support: float = 0.002
) -> DataFrame:
    """Find within-period n-grams of ``length`` plays with relative frequency >= ``min_support``.

    Play types have low cardinality, so map-side aggregation is effective and counts can be exact.
    """
    token = expr(
        "lower(nvl(actiontype, '')) || ':' || lower(nvl(shotresult, '')) AS token"
    )
    games = build_game_sequences(actions)
    plays = prepare_plays(games, actions, "period", token)
    counts = materialize(
        games.within("period")
        .scan(plays, tokens=trailing_values(col("token"), length))
        .filter(size("tokens") == length)
        .groupBy(array_join("tokens", " > ").alias("sequence"))
        .agg(count("*").alias("occurrences"))
    )
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.filter(try_divide("occurrences", lit(total)) >= min_support)
