"""Live per-game statistics derived from the action ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hardwood.analytics.game_flow import get_scoring_plays
from hardwood.functions.dates import MICROS_PER_SECOND
from hardwood.functions.plays import (
    FIELD_GOAL,
    is_made,
    is_player,
    action_type_contains,
)
from hardwood.operators.box_scores import aggregate_player_stats
from hardwood.operators.sequences import Sequences, preceding_max
from hardwood.schemas import Schema
from hardwood.streaming.ledger import (
    GameView,
    get_current_actions,
    get_first_deliveries,
)
from hardwood.streaming.runs import BY_GAME, LiveTable

MOMENTUM_WINDOW = "10 minutes"
MOMENTUM_STEP = "2 minutes"
MIN_HOT_STREAK_LENGTH = 3
LATE_AFTER_SECONDS = 60


def running_box_scores(ledger: DataFrame) -> DataFrame:
    """Compute player box scores from the current version of every action."""
    player_stats = ["pts", "reb", "tov", "fga", "fgm"]
    return aggregate_player_stats(
        get_current_actions(ledger), player_stats, {"ast": "assistpersonid"}
    )


def momentum(ledger: DataFrame) -> DataFrame:
    """Aggregate each team's scoring over sliding event-time windows, including all late plays."""
    window = F.window("action_timestamp", MOMENTUM_WINDOW, MOMENTUM_STEP)
    return (
        get_scoring_plays(get_first_deliveries(ledger))
        .groupBy("game_id", "teamid", window["start"].alias("window_start"))
        .agg(count("*").alias("scores"), F.sum("points").alias("points"))
    )


def hot_hands(ledger: DataFrame, min_streak: int = MIN_HOT_STREAK_LENGTH) -> DataFrame:
    """Return the made field goals that bring a player's streak to at least ``min_streak``.

    Only first deliveries are used, in arrival order, so a correction never retracts an alert.
    """
    attempts = get_first_deliveries(ledger).filter(
        action_type_contains(FIELD_GOAL) & is_player("personid")
    )
    shooter_sequences = Sequences.measure(attempts, ["game_id", "personid"], ["seq"])
    alerts = shooter_sequences.streaks(attempts, is_made()).filter(
        col("streak") >= min_streak
    )
    return alerts.select("seq", "game_id", "personid", "actionnumber", "streak")


def feed_health(ledger: DataFrame) -> DataFrame:
    """Compute per-game metrics on duplicate, missing, out-of-order and late messages."""
    delay_sql = "unix_micros(first.arrived_at) - unix_micros(first.action_timestamp)"
    game_sequences = Sequences.measure(ledger, ["game_id"], ["seq"])
    actions = ledger.selectExpr(
        "game_id", "actionnumber", "deliveries", "first.seq", f"{delay_sql} AS delay"
    )
    expected_count_sql = (
        "try_add(try_subtract(max(actionnumber), min(actionnumber)), 1)"
    )
    return (
        game_sequences.scan(actions, furthest=preceding_max(col("actionnumber")))
        .groupBy("game_id")
        .agg(
            expr("sum(deliveries) AS messages"),
            expr("count(*) AS actions"),
            expr(f"{expected_count_sql} - count(*) AS missing"),
            expr("count_if(furthest > actionnumber) AS out_of_order"),
            expr(f"count_if(delay > {LATE_AFTER_SECONDS * MICROS_PER_SECOND}) AS late"),
        )
    )


def _table(name: str, schema_ddl: str, *extra_key_columns: str) -> LiveTable:
    return LiveTable(
        name, Schema.of(schema_ddl), ["game_id", *extra_key_columns], BY_GAME
    )


BOX_SCORES = GameView(
    _table(
        "box_scores",
        """game_id string, player_id bigint, pts bigint, reb bigint, ast bigint, tov bigint,
        fga bigint, fgm bigint""",
        "player_id",
    ),
    running_box_scores,
)
MOMENTUM = GameView(
    _table(
        "momentum",
        "game_id string, teamid bigint, window_start timestamp, scores bigint, points bigint",
        "teamid",
        "window_start",
    ),
    momentum,
)
HOT_HANDS = GameView(
    _table(
        "hot_hands",
        "seq bigint, game_id string, personid bigint, actionnumber bigint, streak bigint",
        "seq",
    ),
    hot_hands,
)
FEED_HEALTH = GameView(
    _table(
        "feed_health",
        """game_id string, messages bigint, actions bigint, missing bigint, out_of_order bigint,
        late bigint""",
    ),
    feed_health,
)
ALL_VIEWS = (BOX_SCORES, MOMENTUM, HOT_HANDS, FEED_HEALTH)
