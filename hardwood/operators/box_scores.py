"""Aggregate actions into player box scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode

from hardwood.functions import plays
from hardwood.functions.dates import local_date, parse_timestamp
from hardwood.functions.numbers import safe_divide
from hardwood.operators.actions import deduplicate_actions
from hardwood.operators.ranking import Order, first_per_group, top_per_group
from hardwood.schemas import BOX_SCORES

UNKNOWN_OPPONENT = "Unknown"

# The silver action columns read by loaded_box_scores.
SCORED_COLUMNS = """game_id season loaded_at action_pos timeactual actiontype shotresult personid
    playername teamtricode assistpersonid stealpersonid blockpersonid turnovertotal""".split()

# Maps each counting statistic to (action type keyword, whether only made shots count).
_STAT_DEFINITIONS = {
    "reb": (plays.REBOUND, False),
    "tov": (plays.TURNOVER, False),
    "fga": (plays.FIELD_GOAL, False),
    "fgm": (plays.FIELD_GOAL, True),
    "3pa": (plays.THREE_POINTER, False),
    "3pm": (plays.THREE_POINTER, True),
    "fta": (plays.FREE_THROW, False),
    "ftm": (plays.FREE_THROW, True),
}


def stat_increments(*names: str) -> dict[str, Column]:
    """Return expressions for an action's contribution to the acting player's named statistics."""

    def build_indicator(keyword: str, only_made: bool) -> Column:
        condition = (
            plays.action_type_contains(keyword) & plays.is_made()
            if only_made
            else plays.action_type_contains(keyword)
        )
        return condition.cast("int")

    return {
        name: (
            plays.points()
            if name == "pts"
            else build_indicator(*_STAT_DEFINITIONS[name])
        )
        for name in names
    }


def compute_player_game_counts(actions: DataFrame) -> DataFrame:
    """Aggregate the gold table's counting statistics by game, player id, player name and team."""
    increments = {
        **stat_increments("pts", "reb", "fga", "fgm", "3pa", "3pm", "fta", "ftm"),
        "tov": expr("coalesce(turnovertotal, 0)"),
        "stl": expr("int(stealpersonid IS NOT NULL)"),
        "blk": expr("int(blockpersonid IS NOT NULL)"),
    }
    return (
        actions.filter(plays.is_player("personid"))
        .groupBy("game_id", "personid", "playername", "teamtricode")
        .agg(*(F.sum(increment).alias(name) for name, increment in increments.items()))
        .withColumnsRenamed(
            {
                "personid": "player_id",
                "playername": "player_name",
                "teamtricode": "team",
            }
        )
    )


def count_player_assists(actions: DataFrame) -> DataFrame:
    """Count assists (``ast``) per game and player."""
    return (
        actions.filter(plays.is_player("assistpersonid"))
        .groupBy("game_id", col("assistpersonid").alias("player_id"))
        .agg(count("*").alias("ast"))
    )


def game_team_sets(actions: DataFrame) -> DataFrame:
    """Return each game's two smallest team codes, which are enough to derive every opponent.

    Games without a team code are omitted.
    """
    team_codes = (
        actions.filter("teamtricode != ''").select("game_id", "teamtricode").distinct()
    )
    first_codes = top_per_group(team_codes, ["game_id"], ["teamtricode"], 2, "code_no")
    return first_codes.groupBy("game_id").agg(
        expr("sort_array(collect_list(teamtricode)) AS teams")
    )


def get_game_metadata(
    actions: DataFrame, order: Order | None = None, *extra_columns: str
) -> DataFrame:
    """Return ``season``, ``game_date`` and ``extra_columns`` from each game's first action.

    The first action is used even if its values are null. ``order`` defaults to play order.
    """
    first_actions = first_per_group(actions, ["game_id"], order or plays.play_order())
    game_date = local_date(parse_timestamp("timeactual")).alias("game_date")
    return first_actions.select("game_id", "season", game_date, *extra_columns)


def add_shooting_percentages(stats: DataFrame) -> DataFrame:
    """Add ``pct_fg``, ``pct_3`` and ``pct_ft`` as makes / attempts, or 0 with no attempts."""
    return stats.withColumns(
        {
            "pct_fg": safe_divide("fgm", "fga"),
            "pct_3": safe_divide("3pm", "3pa"),
            "pct_ft": safe_divide("ftm", "fta"),
        }
    )


def derive_opponent(stats: DataFrame) -> DataFrame:
    """Add ``opponent``: the first of the game's ``teams`` that is not the player's ``team``."""
    opponent = f"""CASE
        WHEN size(teams) < 2 THEN '{UNKNOWN_OPPONENT}'
        WHEN teams[0] <=> team THEN teams[1]
        ELSE teams[0]
    END"""
    return stats.withColumn("opponent", expr(opponent))


def build_gold_box_scores(
    actions: DataFrame, order: Order | None = None, *extra_columns: str
) -> DataFrame:
    """Build the gold table, with one row per game, player id, player name variant and team.

    The dashboard's existing rules are preserved so its metrics stay comparable over time:
    duplicate actions are counted; ``tov`` sums the feed's running turnover total; ``stl`` and
    ``blk`` are attributed to the player who lost the ball or was blocked; and ``plus_minus`` is 0.
    Use :func:`build_credited_box_scores` for analysis. Games without a team code are omitted.
    ``order`` and ``extra_columns`` are passed to :func:`get_game_metadata`.

    Each of the four aggregations scans its own columns, so ``actions`` should be a stored table.
    """
    games = get_game_metadata(actions, order, *extra_columns).join(
        game_team_sets(actions), "game_id"
    )
    stats = (
        compute_player_game_counts(actions)
        .join(count_player_assists(actions), ["game_id", "player_id"], "left")
        .join(games, "game_id")
        .withColumns({"ast": expr("coalesce(ast, 0)"), "plus_minus": lit(0)})
    )
    return derive_opponent(add_shooting_percentages(stats)).select(
        *BOX_SCORES.names, *extra_columns
    )


def loaded_box_scores(silver_actions: DataFrame) -> DataFrame:
    """Build gold rows from newly flattened actions, with the ingestion time as ``loaded_at``."""
    return build_gold_box_scores(silver_actions, ["action_pos"], "loaded_at")


def aggregate_player_stats(
    actions: DataFrame, actor_stats: list[str], roles: dict[str, str]
) -> DataFrame:
    """Aggregate each player's statistics per game from deduplicated actions.

    ``actor_stats`` names the :func:`stat_increments` credited to the acting player. ``roles`` maps
    other statistics to the credited player's id column, such as ``ast`` to ``assistpersonid``.
    """
    increments_df = actions.withColumns(stat_increments(*actor_stats))
    deduplicated_df = deduplicate_actions(
        increments_df, "personid", *roles.values(), *actor_stats
    )
    participants = posexplode(array("personid", *roles.values())).alias(
        "role", "player_id"
    )
    return (
        deduplicated_df.select("game_id", participants, *actor_stats)
        .filter(plays.is_player("player_id"))
        .groupBy("game_id", "player_id")
        .agg(
            *(
                expr(f"sum(if(role = 0, `{name}`, 0)) AS `{name}`")
                for name in actor_stats
            ),
            *(
                expr(f"count_if(role = {role}) AS {name}")
                for role, name in enumerate(roles, 1)
            ),
        )
    )


def build_credited_box_scores(actions: DataFrame) -> DataFrame:
    """Build box scores for analysis, with one row per game and player id.

    Actions are deduplicated, turnovers are counted rather than summed, and steals and blocks are
    credited to the defender. Players with only assists, steals or blocks are included.
    """
    actor_stats = ["pts", "reb", "tov", "fga", "fgm", "fta", "ftm"]
    roles = {"ast": "assistpersonid", "stl": "stealpersonid", "blk": "blockpersonid"}
    stats = aggregate_player_stats(actions, actor_stats, roles).join(
        get_game_metadata(actions), "game_id"
    )
    return stats.select(
        "game_id",
        "player_id",
        "season",
        "game_date",
        *actor_stats[:2],
        *roles,
        *actor_stats[2:],
    )
