"""Run the live app's streaming jobs and summarize their output per game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by

from hardwood.sources.topics import EARLIEST, Topic
from hardwood.streaming import broadcast, narration
from hardwood.streaming.enrichment import from_messages
from hardwood.streaming.runs import StreamRun, await_queries


def run_broadcast(
    run: StreamRun,
    events_topic: Topic,
    narrator: narration.Narrator,
    start: str = EARLIEST,
) -> None:
    """Run the registry, scoreboard, digest and narration streams on the published events."""
    events = from_messages(run.subscribe(events_topic, start))
    await_queries(
        broadcast.start_registry_stream(run, events),
        broadcast.start_scoreboard_stream(run, events),
        broadcast.start_digest_stream(run, events),
        narration.start_narration_stream(run, events, narrator),
    )


def build_broadcast_overview(run: StreamRun, events: DataFrame) -> DataFrame:
    """Return each game's published and processed event counts, and its current state in the app."""
    games = (
        events.filter("game_id IS NOT NULL")
        .groupBy("game_id")
        .agg(expr("count(*) published"))
    )
    last_narration = max_by("narration", "entry_no").alias("last_narration")
    feeds = (
        narration.read_feed(run)
        .groupBy("game_id")
        .agg(count("*").alias("entries"), last_narration)
    )
    for state_df in (
        run.read(broadcast.REGISTRY),
        run.read(broadcast.SCOREBOARD),
        feeds,
    ):
        games = games.join(state_df, "game_id", "left")
    return games.selectExpr(
        *(
            "game_id",
            "published",
            "nvl(events, 0) AS seen",
            "game_name",
            "first_seq",
            "last_seq",
        ),
        *(
            "score_display",
            "game_clock",
            "nvl(entries, 0) AS entries",
            "last_narration",
        ),
    )
