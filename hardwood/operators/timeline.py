"""Order play-by-play actions by the game clock."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from hardwood.functions.clock import (
    PERIOD_SECONDS,
    period_length,
    seconds_before_period,
    parse_clock_seconds,
)
from hardwood.operators.sequences import Sequences, running_count


def add_elapsed_time(actions: DataFrame) -> DataFrame:
    """Add ``seconds_left`` in the period and the elapsed seconds in the period and the game.

    An unparseable clock is treated as the end of its period.
    """
    period = col("period")
    return (
        actions.withColumn(
            "seconds_left", coalesce(parse_clock_seconds("clock"), lit(0.0))
        )
        .withColumn("period_seconds", period_length(period) - col("seconds_left"))
        .withColumn(
            "game_seconds", seconds_before_period(period) + col("period_seconds")
        )
    )


def build_game_timeline(actions: DataFrame) -> DataFrame:
    """Number each game's actions, including duplicates, by period, clock and action number.

    An action with a null clock sorts as if a full regulation period remained.
    """
    clock_order = expr(f"if(clock IS NULL, {PERIOD_SECONDS}, seconds_left)").desc()
    # A unique tiebreaker lets range partitioning split even heavily duplicated actions.
    order = ["period", clock_order, "actionnumber", "copy"]
    game_sequences = Sequences.measure(actions, ["game_id"], order)
    actions_with_id = actions.select(
        "game_id",
        "actionnumber",
        "period",
        "clock",
        monotonically_increasing_id().alias("copy"),
    )
    timeline = game_sequences.scan(
        add_elapsed_time(actions_with_id), position=running_count()
    )
    return timeline.selectExpr(
        "game_id", "position", "* EXCEPT (game_id, position, clock, copy)"
    )
