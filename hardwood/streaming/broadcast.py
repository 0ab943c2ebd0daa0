"""Serving tables for the live app: the game registry, scoreboards and play digests.

The transforms accept batch or streaming DataFrames of enriched events. They use partial
aggregation before the shuffle, so even a skewed game shuffles only one row per task and window.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from hardwood.functions.dates import time_bucket, utc_date
from hardwood.functions.text import to_display_string
from hardwood.operators.skew import lookup_join
from hardwood.schemas import Schema
from hardwood.session import materialize
from hardwood.streaming.batches import MicroBatch
from hardwood.streaming.runs import BY_GAME_AND_DAY, LiveTable, StreamRun

DIGEST_SECONDS = 5
DIGEST_SEPARATOR = "\n---\n"

REGISTRY = LiveTable(
    "game_registry",
    Schema.of(
        "game_id string, game_name string, first_seq bigint, first_seen timestamp"
    ),
    key=["game_id"],
)
SCOREBOARD = LiveTable(
    "scoreboard",
    Schema.of(
        "game_id string, last_seq bigint, score_display string, game_clock string, events bigint"
    ),
    key=["game_id"],
)
DIGESTS = LiveTable(
    "digests",
    Schema.of(
        """game_id string, window_start timestamp, events bigint, first_seq bigint,
        last_seq bigint, digest string"""
    ),
    key=["game_id", "window_start"],
)
DIGESTED_EVENTS = LiveTable(
    "digested_events",
    Schema.of(
        """seq bigint, arrived_at timestamp, game_id string, score_display string, period bigint,
        clock string, ai_input string"""
    ),
    key=["arrived_at", "seq"],
    partition_by=BY_GAME_AND_DAY,
)


def window_start() -> Column:
    """Return the start of the five-second tumbling window that contains ``arrived_at``."""
    return timestamp_seconds(time_bucket("arrived_at", DIGEST_SECONDS) * DIGEST_SECONDS)


def _latest_event_aggregates() -> list[Column]:
    game_clock = concat(
        lit("Q"), to_display_string("period"), lit(" - "), to_display_string("clock")
    )
    return [
        F.max("seq").alias("last_seq"),
        max_by("score_display", "seq").alias("score_display"),
        max_by(game_clock, "seq").alias("game_clock"),
    ]


def build_game_registry(events: DataFrame) -> DataFrame:
    """Return one row per game with its first-seen name and the ``day`` of its latest event."""
    return (
        events.filter("game_id IS NOT NULL")
        .groupBy("game_id")
        .agg(
            min_by("game_name", "seq").alias("game_name"),
            F.min("seq").alias("first_seq"),
            min_by("arrived_at", "seq").alias("first_seen"),
            utc_date(F.max("arrived_at")).alias("day"),
        )
    )


def build_scoreboard(events: DataFrame) -> DataFrame:
    """Return each game's score and clock from its latest arrival, even if that is an older play."""
    return (
        events.filter("game_id IS NOT NULL")
        .groupBy("game_id")
        .agg(
            *_latest_event_aggregates(),
            count("*").alias("events"),
            utc_date(F.max("arrived_at")).alias("day"),
        )
    )


def build_game_digests(events: DataFrame) -> DataFrame:
    """Concatenate fact sheets per game and five-second window, with the window's latest score."""
    fact_sheets = sort_array(collect_list(struct("seq", "ai_input")))["ai_input"]
    return (
        events.filter("game_id IS NOT NULL")
        .groupBy("game_id", window_start().alias("window_start"))
        .agg(
            count("*").alias("events"),
            F.min("seq").alias("first_seq"),
            *_latest_event_aggregates(),
            array_join(fact_sheets, DIGEST_SEPARATOR).alias("digest"),
        )
        .withColumn("day", utc_date("window_start"))
    )


def get_events_by_game_name(
    events: DataFrame, registry: DataFrame, game_name: str | None = None
) -> DataFrame:
    """Return the events for ``game_name``, or for every display name if it is omitted.

    A name shared by several games resolves to the game that was seen first.
    """
    if game_name is not None:
        registry = registry.filter(col("game_name") == game_name)
    first_games = registry.groupBy("game_name").agg(
        min_by("game_id", "first_seq").alias("game_id")
    )
    return lookup_join(events, first_games.select("game_id"), ["game_id"], "left_semi")


def start_registry_stream(run: StreamRun, events: DataFrame) -> StreamingQuery:
    """Start the query that upserts into :data:`REGISTRY`. State is one small row per game."""
    return run.upsert(REGISTRY, build_game_registry(events))


def start_scoreboard_stream(run: StreamRun, events: DataFrame) -> StreamingQuery:
    """Start the query that upserts into :data:`SCOREBOARD`. State is one small row per game."""
    return run.upsert(SCOREBOARD, build_scoreboard(events))


def build_event_batch(run: StreamRun, events: DataFrame, batch_id: int) -> MicroBatch:
    """Build a micro-batch of the events with a ``game_id``, selecting the columns digests need."""
    columns = DIGESTED_EVENTS.schema.names
    return MicroBatch(
        run, batch_id, materialize(events.filter("game_id IS NOT NULL").select(columns))
    )


def digest_batch(run: StreamRun, events: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to the event log and recompute the affected windows. Safe to retry."""
    batch = build_event_batch(run, events, batch_id)
    affected_windows = batch.rows.select(
        "game_id", window_start().alias("window_start")
    ).distinct()
    digests = build_game_digests(batch.log(DIGESTED_EVENTS, DIGEST_SECONDS))
    batch.append(
        DIGESTS, digests.join(affected_windows, list(DIGESTS.key), "left_semi")
    )


def start_digest_stream(run: StreamRun, events: DataFrame) -> StreamingQuery:
    """Start the query that maintains :data:`DIGESTS`.

    There is no watermark, so late events are never dropped.
    """
    return run.for_each_batch(DIGESTS.name, events, partial(digest_batch, run))
