"""Arrival-time analytics: broadcast sessions, delivery delays and rebound-to-shot matching.

All deliveries are counted, including duplicates. Spark's session windows and stream-stream outer
joins only emit a result once a later message finalizes it, but live consumers need the most recent
results. Each micro-batch therefore recomputes the results for its games: sessions from per-action
delivery spans, and rebounds from the last few minutes of the delivery log.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    percentile_approx,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from hardwood.analytics.summaries import QUANTILE_ACCURACY
from hardwood.functions.dates import MICROS_PER_SECOND, utc_date
from hardwood.functions.plays import REBOUND, null_safe_equals
from hardwood.operators.reshape import union_batches
from hardwood.operators.sequences import Sequences, preceding_max, last_non_null
from hardwood.schemas import Schema
from hardwood.session import materialize, run_concurrently
from hardwood.streaming.batches import MicroBatch
from hardwood.streaming.plays import PLAYS, filter_valid_plays, parse_messages
from hardwood.streaming.runs import BY_GAME, BY_GAME_AND_DAY, LiveTable, StreamRun

SESSION_GAP_SECONDS = 600
REBOUND_TOLERANCE_SECONDS = 60

_SESSION_GAP_MICROS = SESSION_GAP_SECONDS * MICROS_PER_SECOND
_REBOUND_TOLERANCE_MICROS = REBOUND_TOLERANCE_SECONDS * MICROS_PER_SECOND

DELIVERIES = LiveTable(
    "deliveries", PLAYS, key=["arrived_at", "seq"], partition_by=BY_GAME_AND_DAY
)
# One row per action and session, regardless of how long a game is replayed.
SPANS = LiveTable(
    "delivery_spans",
    Schema.of(
        """game_id string, actionnumber bigint, first_at timestamp, last_at timestamp,
        messages bigint"""
    ),
    key=["game_id", "actionnumber", "first_at"],
    partition_by=BY_GAME,
)
SESSIONS = LiveTable(
    "broadcast_sessions",
    Schema.of(
        "game_id string, started_at timestamp, ended_at timestamp, messages bigint, actions bigint"
    ),
    key=["game_id", "started_at"],
    partition_by=BY_GAME,
)
REBOUNDS = LiveTable(
    "shot_rebounds",
    Schema.of(
        """seq bigint, game_id string, rebounder_id bigint, shot_seq bigint, shooter_id bigint,
        same_team boolean"""
    ),
    key=["seq"],
    version=["shot_seq"],
)
DELAYS = LiveTable(
    "delay_quantiles",
    Schema.of("hour_start timestamp, messages bigint, p50 double, p95 double"),
    key=["hour_start"],
)

Refresh = Callable[[MicroBatch], None]


def compute_delay_quantiles(plays: DataFrame) -> DataFrame:
    """Compute the approximate p50 and p95 delivery delay, in seconds, per arrival hour."""
    delay_sql = f"(unix_micros(arrived_at) - unix_micros(action_timestamp)) / {MICROS_PER_SECOND}"
    quantiles = percentile_approx(expr(delay_sql), [0.5, 0.95], QUANTILE_ACCURACY)
    return (
        plays.filter("action_timestamp IS NOT NULL")
        .groupBy(window("arrived_at", "1 hour"))
        .agg(count("*").alias("messages"), quantiles.alias("delays"))
        .selectExpr(
            "window.start AS hour_start",
            "messages",
            "delays[0] AS p50",
            "delays[1] AS p95",
        )
        .withColumn("day", utc_date("hour_start"))
    )


def merge_delivery_spans(
    plays: DataFrame, existing_spans: DataFrame | None = None
) -> DataFrame:
    """Merge plays into ``existing_spans``, returning :data:`SPANS` rows plus ``started_at``.

    A session ends after a gap of more than ten minutes. New plays can merge sessions but never
    split one, so a span never contains a session boundary.
    """
    spans = plays.groupBy(
        "game_id", "actionnumber", col("arrived_at").alias("first_at")
    ).agg(F.max("arrived_at").alias("last_at"), count("*").alias("messages"))
    if existing_spans is not None:
        spans = spans.unionByName(existing_spans)
    game_sequences = Sequences.measure(spans, ["game_id"], ["first_at"])
    spans = game_sequences.scan(spans, heard_at=preceding_max(col("last_at")))
    gap_micros = unix_micros("first_at") - unix_micros("heard_at")
    session_start = when(gap_micros <= _SESSION_GAP_MICROS, None).otherwise(
        col("first_at")
    )
    return (
        game_sequences.ordered_by("first_at", "heard_at")
        .scan(spans, started_at=last_non_null(session_start))
        .groupBy("game_id", "started_at", "actionnumber")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("messages").alias("messages"),
        )
    )


def aggregate_broadcast_sessions(spans: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`merge_delivery_spans` to one row per game and session."""
    return spans.groupBy("game_id", "started_at").agg(
        F.max("last_at").alias("ended_at"),
        F.sum("messages").alias("messages"),
        count("*").alias("actions"),
    )


def match_rebounds_to_shots(plays: DataFrame) -> DataFrame:
    """Match each rebound to the latest delivery of its shot within one minute on either side.

    A range join would pair every duplicate of a rebound with every duplicate of its shot. Instead,
    time is bucketed into blocks the size of the match window, so each window covers the end of one
    block and the start of the next. A running maximum finds the latest delivery in each part,
    scanning forward in time for the start of a block and backward for the end.
    """
    directed_plays = plays.selectExpr(
        "*", "unix_micros(arrived_at) AS time", "explode(array(-1, 1)) AS direction"
    )
    shots = directed_plays.selectExpr(
        "game_id",
        "actionnumber",
        "direction",
        "time",
        "struct(seq, personid, teamid) AS shot",
    )
    window_bounds = directed_plays.filter(
        null_safe_equals("actiontype", REBOUND)
    ).selectExpr(
        "game_id",
        "shotactionnumber AS actionnumber",
        "direction",
        f"time + direction * {_REBOUND_TOLERANCE_MICROS} AS time",
        "struct(seq, personid, teamid, arrived_at) AS rebound",
    )
    timeline = union_batches(shots, window_bounds).selectExpr(
        "*", f"time - pmod(time, {2 * _REBOUND_TOLERANCE_MICROS}) AS block"
    )
    order_by = [expr("direction * time"), asc_nulls_last("shot.seq"), "rebound.seq"]
    block_sequences = Sequences.measure(
        timeline, ["game_id", "actionnumber", "block", "direction"], order_by
    )

    # Also track the second-latest delivery, so that a rebound referencing its own action number
    # does not match itself.
    timeline = block_sequences.scan(timeline, best=preceding_max(col("shot")))
    runner_up_candidate = expr(
        "if(shot IS NULL OR best IS NULL, NULL, least(shot, best))"
    )
    return (
        block_sequences.scan(timeline, runner_up=preceding_max(runner_up_candidate))
        .filter("rebound IS NOT NULL")
        .groupBy("game_id", "rebound")
        .agg(expr("max(if(best.seq = rebound.seq, runner_up, best)) AS shot"))
        .select(
            "rebound.seq",
            "game_id",
            expr("rebound.personid AS rebounder_id"),
            expr("shot.seq AS shot_seq"),
            expr("shot.personid AS shooter_id"),
            expr("shot.teamid = rebound.teamid AS same_team"),
            utc_date("rebound.arrived_at").alias("day"),
        )
    )


def refresh_sessions(batch: MicroBatch) -> None:
    """Recompute the sessions that the batch's plays start, extend or merge."""
    spans = materialize(merge_delivery_spans(batch.rows, batch.stored(SPANS)))
    run_concurrently(
        batch.run.spark,
        lambda: batch.update(SPANS, spans),
        lambda: batch.update(SESSIONS, aggregate_broadcast_sessions(spans)),
    )


def refresh_rebounds(batch: MicroBatch) -> None:
    """Match new rebounds, and rematch existing rebounds whose shot may be in this batch."""
    plays = batch.log(DELIVERIES, 2 * REBOUND_TOLERANCE_SECONDS)
    # Plays before the affected time range are still needed, but only as candidate shots.
    is_affected = (
        unix_micros("arrived_at") >= batch.first_arrival - _REBOUND_TOLERANCE_MICROS
    )
    plays = plays.withColumn("actiontype", when(is_affected, col("actiontype")))
    batch.append(REBOUNDS, match_rebounds_to_shots(plays))


def log_batch(
    run: StreamRun, plays: DataFrame, batch_id: int, refreshes: Sequence[Refresh]
) -> None:
    """Run the arrival-time ``refreshes`` concurrently on a micro-batch of plays. Safe to retry."""
    batch = MicroBatch(run, batch_id, materialize(plays))
    run_concurrently(run.spark, *(partial(refresh, batch) for refresh in refreshes))


def start_delivery_log_stream(
    run: StreamRun,
    messages: DataFrame,
    refreshes: Sequence[Refresh] = (refresh_sessions, refresh_rebounds),
) -> StreamingQuery:
    """Start the query that maintains :data:`DELIVERIES`, :data:`SESSIONS` and :data:`REBOUNDS`."""
    process_batch = partial(log_batch, run, refreshes=refreshes)
    return run.for_each_batch(
        DELIVERIES.name, filter_valid_plays(parse_messages(messages)), process_batch
    )


def start_delay_quantiles_stream(run: StreamRun, messages: DataFrame) -> StreamingQuery:
    """Start the query that upserts into :data:`DELAYS`. State is one quantile sketch per hour."""
    return run.upsert(
        DELAYS, compute_delay_quantiles(filter_valid_plays(parse_messages(messages)))
    )
