"""Queries for the live feed's jobs and logs. Each job consumes the whole topic until caught up."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hardwood.operators import narration_log
from hardwood.operators.audits import reconcile_feed
from hardwood.operators.skew import repartition_small_scan
from hardwood.queries.lake import game_team_names
from hardwood.session import materialize
from hardwood.sources.landing import Landing
from hardwood.sources.topics import FolderTopic
from hardwood.streaming import (
    arrivals,
    broadcast,
    enrichment,
    game_views,
    ledger,
    narration,
)
from hardwood.streaming.fact_sheets import SHEET_KEYS, SHOT_TYPES, add_fact_sheet
from hardwood.streaming.payloads import with_action
from hardwood.streaming.plays import filter_valid_plays, parse_messages
from hardwood.streaming.runs import create_scratch_run, await_queries


def _topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(Landing(spark, data_dir).path("live_messages"))


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _topic(spark, data_dir).read(spark)


def _stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(Landing(spark, data_dir).read("live_messages"))


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    team_names = game_team_names(spark, data_dir)
    return enrichment.enrich_live_events(_message_stream(spark, data_dir), team_names)


def _fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_fact_sheet(with_action(_stored_messages(spark, data_dir), SHEET_KEYS))


def _run_game_view(
    spark: SparkSession, data_dir: str, view: ledger.GameView
) -> DataFrame:
    run = create_scratch_run(spark)
    await_queries(
        ledger.start_ledger_stream(run, _message_stream(spark, data_dir), [view])
    )
    return run.read(view.table)


def live_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic as JSON lines and read the archive back."""
    run = create_scratch_run(spark)
    await_queries(enrichment.archive_messages(run, _message_stream(spark, data_dir)))
    return enrichment.read_archive(run)


def live_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched events that the live job publishes while archiving raw messages."""
    run = create_scratch_run(spark)
    events_topic = FolderTopic(f"{run.output}/events")
    load_team_names = partial(game_team_names, spark, data_dir)
    enrichment.run_live_job(run, _topic(spark, data_dir), load_team_names, events_topic)
    return enrichment.from_messages(events_topic.stored(spark)).drop("arrived_at")


def fact_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-line header of each play's fact sheet."""
    return _fact_sheets(spark, data_dir).select("seq", "action_type", "header")


def fact_sheets_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact sheets for shots and free throws."""
    shots = _fact_sheets(spark, data_dir).filter(col("action_type").isin(*SHOT_TYPES))
    return shots.select("seq", "action_type", "ai_input")


def fact_sheets_other_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact sheets for plays other than shots and free throws."""
    other_plays = _fact_sheets(spark, data_dir).filter(
        ~col("action_type").isin(*SHOT_TYPES)
    )
    return other_plays.select("seq", "action_type", "ai_input")


def live_game_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games in the feed, each with its first-seen display name."""
    run = create_scratch_run(spark)
    await_queries(broadcast.start_registry_stream(run, _event_stream(spark, data_dir)))
    return run.read(broadcast.REGISTRY)


def live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live game's current score line and game clock."""
    run = create_scratch_run(spark)
    await_queries(
        broadcast.start_scoreboard_stream(run, _event_stream(spark, data_dir))
    )
    return run.read(broadcast.SCOREBOARD)


def live_game_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each game's fact sheets into five-second windows for the commentator."""
    run = create_scratch_run(spark)
    await_queries(broadcast.start_digest_stream(run, _event_stream(spark, data_dir)))
    return run.read(broadcast.DIGESTS)


def live_narration_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish events, narrate them with a deterministic stub and return the narration feed."""
    run = create_scratch_run(spark)
    events_topic = FolderTopic(f"{run.output}/events")
    messages = _message_stream(spark, data_dir)
    load_team_names = partial(game_team_names, spark, data_dir)
    await_queries(
        enrichment.publish_events(run, messages, load_team_names, events_topic)
    )
    events = enrichment.from_messages(events_topic.read(spark))
    await_queries(
        narration.start_narration_stream(run, events, narration.fingerprint_narrator)
    )
    return narration.read_feed(run)


def events_for_game_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each display name to a game and return that game's events."""
    team_names = game_team_names(spark, data_dir)
    events = enrichment.enrich_live_events(
        _stored_messages(spark, data_dir), team_names
    )
    output_columns = [
        "seq",
        "game_name",
        "game_id",
        "score_display",
        "period",
        "clock",
        "description",
    ]
    events = materialize(events.select(*output_columns, "arrived_at"))
    return broadcast.get_events_by_game_name(
        events, broadcast.build_game_registry(events)
    ).select(output_columns)


def live_current_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each live action, deduplicating redeliveries."""
    run = create_scratch_run(spark)
    await_queries(ledger.start_ledger_stream(run, _message_stream(spark, data_dir)))
    return ledger.get_current_actions(run.read(ledger.LEDGER))


def live_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live messages rejected as invalid plays, each with its rejection reason."""
    run = create_scratch_run(spark)
    await_queries(ledger.start_ledger_stream(run, _message_stream(spark, data_dir)))
    return run.read(ledger.REJECTED_MESSAGES)


def live_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running player box scores with corrections applied."""
    return _run_game_view(spark, data_dir, game_views.BOX_SCORES)


def live_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's points over sliding ten-minute event-time windows."""
    return _run_game_view(spark, data_dir, game_views.MOMENTUM)


def live_hot_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for players who have made three or more consecutive field goals."""
    return _run_game_view(spark, data_dir, game_views.HOT_HANDS)


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, missing, out-of-order and late messages per game."""
    return _run_game_view(spark, data_dir, game_views.FEED_HEALTH)


def live_broadcast_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's feed by inactivity gaps to identify outages and replays."""
    run = create_scratch_run(spark)
    messages = _message_stream(spark, data_dir)
    await_queries(
        arrivals.start_delivery_log_stream(run, messages, [arrivals.refresh_sessions])
    )
    return run.read(arrivals.SESSIONS)


def live_shot_rebounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each live rebound to its shot, regardless of arrival order."""
    run = create_scratch_run(spark)
    messages = _message_stream(spark, data_dir)
    await_queries(
        arrivals.start_delivery_log_stream(run, messages, [arrivals.refresh_rebounds])
    )
    return run.read(arrivals.REBOUNDS)


def live_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly quantiles of the latency between a play and its arrival on the topic."""
    run = create_scratch_run(spark)
    await_queries(
        arrivals.start_delay_quantiles_stream(run, _message_stream(spark, data_dir))
    )
    return run.read(arrivals.DELAYS)


def live_stored_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live feed actions against batch-loaded actions for each game."""
    plays = filter_valid_plays(parse_messages(_stored_messages(spark, data_dir)))
    live_actions = ledger.get_current_actions(ledger.merge_ledger_rows(plays))
    return reconcile_feed(live_actions, Landing(spark, data_dir).actions())


def narration_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the message list used to generate each logged narration."""
    return narration_log.build_narration_context(
        Landing(spark, data_dir).read("narrations")
    )


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve latest narration log entries per game."""
    return narration_log.get_latest_feed(Landing(spark, data_dir).read("narrations"))
