"""Parse live messages into typed play records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from hardwood.functions.dates import parse_timestamp
from hardwood.functions.json_text import with_pushdown_barrier, parse_json_strict
from hardwood.functions.text import first_non_empty
from hardwood.operators.actions import extract_fields
from hardwood.operators.reshape import conform_schema
from hardwood.schemas import Schema

PLAYS = Schema.of(
    """game_id string, actionnumber bigint, seq bigint, arrived_at timestamp,
    action_timestamp timestamp, period bigint, clock string, actiontype string,
    shotresult string, teamid bigint, personid bigint, assistpersonid bigint,
    shotactionnumber bigint"""
)

_PAYLOAD_COLUMNS = PLAYS.without(
    "game_id", "seq", "arrived_at", "action_timestamp"
).names


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse every message into the :data:`PLAYS` columns, setting ``reason`` on invalid ones.

    A valid play is a JSON object with a game id and an action number. Its fields are extracted
    and cast the same way as those of stored actions.
    """
    action = col("action")
    parsed_df = messages_df.withColumn(
        "action", parse_json_strict("payload", "map<string,string>")
    )
    extracted_df = extract_fields(
        parsed_df, "action", [*_PAYLOAD_COLUMNS, "timeactual"]
    ).withColumns(
        {
            "game_id": first_non_empty(
                action["gameId"], action["game_id"], "message_key"
            ),
            "action_timestamp": parse_timestamp("timeactual"),
        }
    )
    reason_expr = """CASE
        WHEN action IS NULL THEN 'no_json_object'
        WHEN game_id IS NULL THEN 'no_game_id'
        WHEN actionnumber IS NULL THEN 'no_action_number'
    END AS reason"""
    play = with_pushdown_barrier(struct(*PLAYS.names, expr(reason_expr)))
    typed_df = conform_schema(extracted_df, PLAYS, keep_extra=True).withColumn(
        "play", play
    )
    return typed_df.select("message_key", "payload", "play.*")


def filter_valid_plays(parsed_df: DataFrame) -> DataFrame:
    """Return the valid plays from parsed messages, including redeliveries and corrections."""
    return parsed_df.filter("reason IS NULL").select(PLAYS.names)
