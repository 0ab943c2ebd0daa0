"""Views over the narration log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    format_string,
    lit,
    pmod,
    posexplode,
    struct,
    transform,
)

from hardwood.functions.dates import time_bucket
from hardwood.operators.ranking import top_per_group
from hardwood.operators.sequences import Sequences, trailing_values

SYSTEM_PROMPT = "You are a live basketball commentator."
NO_COMMENTARY = "(no commentary)"
HISTORY_LENGTH = 6
FEED_LENGTH = 12


def _reply_or_default() -> Column:
    return coalesce("reply", lit(NO_COMMENTARY))


def _message(role: str, content: Column) -> Column:
    return struct(lit(role).alias("role"), content.alias("content"))


def build_narration_context(
    narrations: DataFrame,
    system_prompt: str = SYSTEM_PROMPT,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Build the chat context for each narration, with one row per message.

    The context is the system prompt, the game's preceding narrations (oldest first) and the new plays.
    """
    game_sequences = Sequences.measure(narrations, ["game_id"], ["narration_id"])
    with_history = game_sequences.scan(
        narrations.select("narration_id", "game_id", "prompt", "reply"),
        history=trailing_values(
            _reply_or_default(), history_length, with_current=False
        ),
    )
    messages = concat(
        array(_message("system", lit(system_prompt))),
        transform("history", lambda reply: _message("assistant", reply)),
        array(_message("user", col("prompt"))),
    )
    return with_history.select(
        "narration_id", "game_id", posexplode(messages)
    ).selectExpr(
        "narration_id", "pos + 1 AS position", "game_id", "col.role", "col.content"
    )


def get_latest_feed(narrations: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return each game's latest narrations, ranked newest first, with their UTC time of day."""
    latest = top_per_group(
        narrations, ["game_id"], [desc("narration_id")], limit, "position"
    )
    hour, minute, second = (
        pmod(time_bucket("narrated_at", bucket_seconds), modulus)
        for bucket_seconds, modulus in ((3600, 24), (60, 60), (1, 60))
    )
    return latest.select(
        "game_id",
        "position",
        "narration_id",
        format_string("%02d:%02d:%02d", hour, minute, second).alias("shown_time"),
        "game_clock",
        "score_line",
        _reply_or_default().alias("narration"),
    )
