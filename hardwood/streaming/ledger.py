"""The live action ledger, which deduplicates redelivered actions and applies corrections.

For each game and action number it stores the first delivery, the latest delivery and the delivery
count. Corrections can arrive hours late, so this state never expires and is kept in a table rather
than in executor memory. Each micro-batch reads the rows for its games, recomputes their views and
appends the changes, which retracts any view rows that a correction invalidates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from hardwood.functions.dates import utc_date
from hardwood.operators.reshape import union_batches
from hardwood.operators.skew import scale_shuffle_partitions
from hardwood.schemas import MESSAGES, Schema
from hardwood.session import materialize, run_concurrently
from hardwood.streaming.batches import MicroBatch
from hardwood.streaming.plays import PLAYS, filter_valid_plays, parse_messages
from hardwood.streaming.runs import BY_GAME, LiveTable, StreamRun

_ACTION_KEY_COLUMNS = ["game_id", "actionnumber"]
_DELIVERY_SCHEMA = PLAYS.without(*_ACTION_KEY_COLUMNS, "shotactionnumber")

LEDGER = LiveTable(
    "actions",
    Schema.of(
        f"""game_id string, actionnumber bigint, first {_DELIVERY_SCHEMA.struct}, last {_DELIVERY_SCHEMA.struct},
        deliveries bigint, batch_id bigint"""
    ),
    key=_ACTION_KEY_COLUMNS,
    partition_by=BY_GAME,
)
REJECTED_MESSAGES = LiveTable(
    "rejected_messages", MESSAGES.plus("reason string"), key=["seq"]
)


@dataclass(frozen=True)
class GameView:
    """A materialized view of the ledger, recomputed per game."""

    table: LiveTable
    derive: Callable[[DataFrame], DataFrame]


def merge_ledger_rows(
    plays: DataFrame, existing_ledger: DataFrame | None = None, batch_id: int = 0
) -> DataFrame:
    """Merge deliveries into ``existing_ledger``, returning one row per action.

    Actions present in ``plays`` are assigned ``batch_id``; the rest keep their existing batch ID.
    """
    delivery = struct(*_DELIVERY_SCHEMA.names)
    ledger_rows = plays.select(
        *_ACTION_KEY_COLUMNS, delivery.alias("first"), delivery.alias("last")
    ).selectExpr("*", "1L AS deliveries", "bigint(NULL) AS batch_id")
    if existing_ledger is not None:
        ledger_rows = union_batches(ledger_rows, existing_ledger)
    return ledger_rows.groupBy(_ACTION_KEY_COLUMNS).agg(
        min_by("first", "first.seq").alias("first"),
        max_by("last", "last.seq").alias("last"),
        F.sum("deliveries").alias("deliveries"),
        expr(f"max(nvl(batch_id, {batch_id})) AS batch_id"),
    )


def get_current_actions(ledger: DataFrame) -> DataFrame:
    """Return the latest delivery of each action."""
    fields = (
        f"last.{name}" for name in _DELIVERY_SCHEMA.without("seq", "arrived_at").names
    )
    return ledger.selectExpr(
        *_ACTION_KEY_COLUMNS, "last.seq AS last_seq", "deliveries", *fields
    )


def get_first_deliveries(ledger: DataFrame) -> DataFrame:
    """Return the first delivery of each action."""
    return ledger.select(*_ACTION_KEY_COLUMNS, "first.*")


def record_batch(
    run: StreamRun, parsed: DataFrame, batch_id: int, views: Sequence[GameView] = ()
) -> None:
    """Upsert a batch of parsed messages into the ledger and refresh its views. Safe to retry."""
    rejected_payload = expr("if(reason IS NULL, NULL, payload)")
    parsed = materialize(parsed.withColumn("payload", rejected_payload))
    rejected_messages = parsed.filter("reason IS NOT NULL").withColumn(
        "day", utc_date("arrived_at")
    )
    batch = MicroBatch(run, batch_id, filter_valid_plays(parsed))
    with scale_shuffle_partitions(parsed):
        run_concurrently(
            run.spark,
            lambda: batch.append(REJECTED_MESSAGES, rejected_messages),
            lambda: _update_ledger_and_views(batch, views),
        )


def start_ledger_stream(
    run: StreamRun, messages: DataFrame, views: Sequence[GameView] = ()
) -> StreamingQuery:
    """Start the query that maintains :data:`LEDGER` and ``views``.

    Messages that are not valid plays are quarantined in :data:`REJECTED_MESSAGES`.
    """
    process_batch = partial(record_batch, run, views=views)
    return run.for_each_batch(LEDGER.name, parse_messages(messages), process_batch)


def _update_ledger_and_views(batch: MicroBatch, views: Sequence[GameView]) -> None:
    actions = merge_ledger_rows(batch.rows, batch.stored(LEDGER), batch.number)
    actions = materialize(actions) if views else actions

    def refresh_view(view: GameView) -> None:
        batch.update(view.table, view.derive(actions))

    run_concurrently(
        batch.run.spark,
        lambda: batch.append(LEDGER, actions.filter(col("batch_id") == batch.number)),
        *(partial(refresh_view, view) for view in views),
    )
