"""Streaming job that archives every raw message and publishes plays enriched for display."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hardwood.functions.clock import format_clock
from hardwood.functions.dates import date_parts, utc_date
from hardwood.functions.json_text import LOSSLESS_JSON_OPTIONS
from hardwood.functions.numbers import integer_sql
from hardwood.functions.text import first_non_empty
from hardwood.operators.key_set import KeySet
from hardwood.operators.skew import MAX_BROADCAST_BYTES, lookup_join, stream_lookup_join
from hardwood.schemas import MESSAGES, Schema
from hardwood.session import materialize
from hardwood.sources.topics import EARLIEST, Topic, path_to_identifier
from hardwood.streaming.fact_sheets import SHEET_KEYS, add_fact_sheet
from hardwood.streaming.payloads import display_value_sql, value_sql, with_action
from hardwood.streaming.runs import StreamRun, await_queries

# Display defaults for unknown team names and missing play descriptions.
UNKNOWN_HOME = "Equipo Local"
UNKNOWN_AWAY = "Equipo Visitante"
NO_DESCRIPTION = "Acción de juego"

# ``seq`` and ``arrived_at`` come from the raw message, so consumers can order and group events.
EVENTS = Schema.of(
    """seq bigint, game_id string, game_name string, score_display string, clock string,
    period bigint, description string, ai_input string, ingestion_time timestamp,
    arrived_at timestamp"""
)
TIMED_EVENTS = EVENTS.plus("named_at timestamp")
ARCHIVED_MESSAGES = MESSAGES.plus("year int, month int, day int")
_ARCHIVE_NAME = "raw_archive"
_TEAM_NAME_COLUMNS = ["game_id", "home_full", "away_full"]


def enrich_live_events(
    messages: DataFrame,
    team_names: DataFrame,
    default_game_id: str | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Parse and enrich raw messages, batch or streaming, into :data:`EVENTS` rows.

    Drops messages that are not JSON objects and plays whose description is null or empty. The
    game ID comes from the payload, falling back to the message key and then ``default_game_id``.
    """
    plays = _parse_plays(messages, default_game_id)
    team_lookup = team_names.select(_TEAM_NAME_COLUMNS)
    return _build_events(
        stream_lookup_join(plays, team_lookup, "game_id", "seq", max_broadcast_bytes)
    )


def _parse_plays(messages: DataFrame, default_game_id: str | None = None) -> DataFrame:
    payload_game_ids = (expr(value_sql(key)) for key in ("gameId", "game_id"))
    game_id = first_non_empty(
        *payload_game_ids, "message_key", lit(default_game_id).cast("string")
    )
    return (
        add_fact_sheet(
            with_action(messages, [*SHEET_KEYS, "gameId", "game_id", "description"])
        )
        .withColumn("game_id", game_id)
        .selectExpr(
            *("seq", "arrived_at", "game_id", "ai_input"),
            f"{display_value_sql('scoreHome', '0')} || ' - ' || {display_value_sql('scoreAway', '0')} AS score",
            f"{value_sql('clock', '00:00')} AS clock",
            f"{value_sql('period', '0')} AS period",
            f"{value_sql('description', NO_DESCRIPTION)} AS description",
        )
        .filter("description != ''")
    )


def _build_events(plays_with_teams: DataFrame) -> DataFrame:
    schema = TIMED_EVENTS if "named_at" in plays_with_teams.columns else EVENTS
    if schema is TIMED_EVENTS:
        is_known_at_arrival = col("named_at") <= col("arrived_at")
        as_of_columns = {
            name: when(is_known_at_arrival, col(name))
            for name in (*_TEAM_NAME_COLUMNS[1:], "named_at")
        }
        plays_with_teams = plays_with_teams.withColumns(as_of_columns)
    home_sql = f"nvl(home_full, '{UNKNOWN_HOME}')"
    away_sql = f"nvl(away_full, '{UNKNOWN_AWAY}')"
    events = plays_with_teams.withColumns(
        {
            "game_name": expr(f"concat_ws(' ', {home_sql}, 'vs', {away_sql})"),
            "score_display": expr(f"concat_ws(' ', {home_sql}, score, {away_sql})"),
            "clock": format_clock(col("clock")),
            "period": expr(integer_sql("period")),
            "ingestion_time": current_timestamp(),
        }
    )
    return events.select(schema.names)


def to_messages(events: DataFrame) -> DataFrame:
    """Serialize events to JSON messages, including null fields, keyed by game to preserve order."""
    payload = to_json(struct(*events.columns), LOSSLESS_JSON_OPTIONS).alias("payload")
    return events.select(
        "seq", col("game_id").alias("message_key"), payload, "arrived_at"
    )


def from_messages(messages: DataFrame, schema: Schema = EVENTS) -> DataFrame:
    """Deserialize published messages, batch or streaming, into events."""
    return messages.select(
        inline(array(from_json("payload", schema.ddl, LOSSLESS_JSON_OPTIONS)))
    )


def archive_messages(run: StreamRun, messages: DataFrame) -> StreamingQuery:
    """Archive all messages, even malformed ones, as JSON Lines partitioned by UTC arrival date."""
    dated_messages = messages.withColumns(date_parts(utc_date("arrived_at")))
    writer = dated_messages.writeStream.format("json").partitionBy(
        "year", "month", "day"
    )
    return run.start(
        _ARCHIVE_NAME, writer.options(path=archive_folder(run), **LOSSLESS_JSON_OPTIONS)
    )


def archive_folder(run: StreamRun) -> str:
    return f"{run.output}/{_ARCHIVE_NAME}"


def open_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the unmodified raw messages archived at ``path``."""
    return (
        spark.read.schema(ARCHIVED_MESSAGES.ddl)
        .options(**LOSSLESS_JSON_OPTIONS)
        .json(path)
    )


def read_archive(run: StreamRun) -> DataFrame:
    """Read the messages archived by ``run``."""
    return open_archive(run.spark, archive_folder(run))


def publish_events(
    run: StreamRun,
    messages: DataFrame,
    load_team_names: Callable[[], DataFrame],
    topic: Topic,
) -> StreamingQuery:
    """Enrich raw messages and publish them to the topic that the broadcast jobs consume.

    Each micro-batch reloads the team names for its games, so new names apply as soon as they land.
    If the names have a ``named_at`` column, the lookup is point-in-time: messages that arrived
    earlier do not get them, so a replay reproduces the live output. The output schema is then
    :data:`TIMED_EVENTS`.
    """

    def publish_batch(plays: DataFrame, batch_id: int) -> None:
        plays = materialize(plays)
        game_ids = KeySet(plays.select("game_id").dropna())
        team_lookup = game_ids.select(load_team_names())
        team_lookup = team_lookup.select(
            *_TEAM_NAME_COLUMNS, *{"named_at"} & set(team_lookup.columns)
        )
        events = _build_events(lookup_join(plays, team_lookup, ["game_id"], "left"))
        topic.publish(
            to_messages(events),
            f"{path_to_identifier(run.checkpoints)}-{batch_id:010d}",
        )

    return run.for_each_batch("published_events", _parse_plays(messages), publish_batch)


def run_live_job(
    run: StreamRun,
    source_topic: Topic,
    load_team_names: Callable[[], DataFrame],
    sink_topic: Topic,
    starting_offsets: str = EARLIEST,
) -> None:
    """Run the archive and publish queries. Each resumes independently from its own checkpoint."""
    messages = run.subscribe(source_topic, starting_offsets)
    await_queries(
        archive_messages(run, messages),
        publish_events(run, messages, load_team_names, sink_topic),
    )
