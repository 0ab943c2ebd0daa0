"""Build the narration feed by passing each digest and the game's recent history to a narrator.

Each response is part of the next request, so a game's digests must be narrated sequentially. Spark
builds and sorts the digests; a task then iterates over them one entry at a time, so memory use does
not grow with a game's backlog. A late event for an already narrated window reprocesses its game
from that window onward, so the feed does not depend on micro-batch boundaries.
"""

import datetime as dt
import hashlib
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnull,
    lit,
    sort_array,
    struct,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from hardwood.functions.dates import utc_date
from hardwood.operators.narration_log import (
    HISTORY_LENGTH,
    NO_COMMENTARY,
    SYSTEM_PROMPT,
)
from hardwood.operators.ranking import top_per_group
from hardwood.operators.reshape import conform_schema
from hardwood.operators.skew import lookup_join
from hardwood.schemas import Schema
from hardwood.session import materialize, register_pickle_by_value
from hardwood.streaming.batches import MicroBatch
from hardwood.streaming.broadcast import (
    DIGEST_SECONDS,
    DIGESTED_EVENTS,
    build_event_batch,
    build_game_digests,
    window_start,
)
from hardwood.streaming.runs import BY_GAME, BY_GAME_AND_DAY, LiveTable, StreamRun

# Takes the game's previous narrations, oldest first, and the digest of its new plays.
Narrator = Callable[[Sequence[str], str], str]

_DISPLAY_SCHEMA = Schema.of(
    """game_id string, entry_no bigint, window_start timestamp, game_clock string,
    score_display string, narration string"""
)
# ``history`` and ``digest`` are the narrator's inputs. Only a game's last entry keeps its history.
_ENTRY_SCHEMA = _DISPLAY_SCHEMA.plus("history array<string>, digest string")

FEED = LiveTable(
    "narration_feed",
    _DISPLAY_SCHEMA.plus("batch_id bigint, narrated_at timestamp"),
    key=["game_id", "entry_no"],
    partition_by=BY_GAME_AND_DAY,
    version=["batch_id", "narrated_at"],
)
LAST_ENTRIES = LiveTable(
    "narration_history",
    _ENTRY_SCHEMA.without("digest").plus("batch_id bigint"),
    ["game_id"],
    BY_GAME,
)
NARRATED_EVENTS = replace(DIGESTED_EVENTS, name="narrated_events")

_ENTRIES_PER_BATCH = 1024


def fingerprint_narrator(history: Sequence[str], digest: str) -> str:
    """Return the SHA-256 of the history and digest, as a deterministic narrator for dry runs.

    Raises on digests that contain a timeout play, so that dry runs also exercise the fallback.
    """
    if "TIMEOUT" in digest:
        raise TimeoutError("The rehearsal narrator does not cover timeouts.")
    return hashlib.sha256("\n".join([*history, digest]).encode()).hexdigest()


def make_chat_narrator(
    completion_fn: Callable[[list[dict[str, str]]], str],
    system_prompt: str = SYSTEM_PROMPT,
) -> Narrator:
    """Create a chat model narrator. ``completion_fn`` sends messages and returns the reply."""

    def narrate_digest(history: Sequence[str], digest: str) -> str:
        history_turns = (("assistant", narration) for narration in history)
        turns = [("system", system_prompt), *history_turns, ("user", digest)]
        return completion_fn([{"role": role, "content": text} for role, text in turns])

    return narrate_digest


def _call_narrator(narrator: Narrator, entry: dict) -> str:
    try:
        response = narrator(tuple(entry["history"]), entry["digest"])
    except Exception as error:
        logging.getLogger(__name__).info(
            "No commentary for game %s: %r", entry["game_id"], error
        )
        return NO_COMMENTARY
    return response if isinstance(response, str) else NO_COMMENTARY


def _narrate_game(rows: Iterable[dict], narrator: Narrator) -> Iterator[dict]:
    """Yield one game's new entries. ``rows`` is an optional prior-state row, then the digests."""
    entry_no, history, entry = 0, [], None
    for row in rows:
        if row["entry_no"] is not None:
            entry_no = row["entry_no"]
            history = row["history"]
            continue
        if entry:
            yield {**entry, "history": None}
        entry_no += 1
        entry = {**row, "entry_no": entry_no, "history": history[-HISTORY_LENGTH:]}
        entry |= {"narration": _call_narrator(narrator, entry), "digest": None}
        history = [*entry["history"], entry["narration"]]
    if entry:
        yield entry


def narrate(
    digests: DataFrame, narrator: Narrator, prior_state: DataFrame | None = None
) -> DataFrame:
    """Generate one feed entry per digest.

    Each game resumes from its ``entry_no`` and ``history`` in ``prior_state``. If the narrator
    fails, a fixed fallback message is used and added to the history like any other narration.
    """
    input_df = conform_schema(digests, _ENTRY_SCHEMA)
    if prior_state is not None:
        input_df = input_df.union(conform_schema(prior_state, _ENTRY_SCHEMA))
    arrow_schema = to_arrow_schema(input_df.schema.toNullable())
    # Python only passes timestamps through, and epoch microseconds are much faster than datetimes.
    input_df = input_df.withColumn("window_start", unix_micros("window_start"))

    def narrate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_rows = (row for batch in batches for row in batch.to_pylist())
        rows_by_game = groupby(sorted_rows, itemgetter("game_id"))
        entries = (
            entry
            for _, game_rows in rows_by_game
            for entry in _narrate_game(game_rows, narrator)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    register_pickle_by_value(__name__)
    # Narrator calls are slow regardless of input size, so repartition the games across all cores.
    num_partitions = input_df.sparkSession.sparkContext.defaultParallelism
    return (
        input_df.repartition(num_partitions, "game_id")
        .sortWithinPartitions("game_id", isnull("entry_no"), "window_start")
        .mapInArrow(narrate_partition, _ENTRY_SCHEMA.ddl)
    )


def _get_prior_narrations(batch: MicroBatch, games: DataFrame) -> DataFrame:
    """Return each game's last entry number and most recent narrations before ``since``.

    ``games`` holds each game's last entry. That is sufficient unless a late event falls in an
    earlier window, in which case the history is rebuilt from the feed.
    """
    on_time_state = games.where("since >= window_start").selectExpr(
        "game_id",
        "if(since > window_start, entry_no, entry_no - 1) AS entry_no",
        "if(since > window_start, array_append(history, narration), history) AS history",
    )
    late_games = games.where("since < window_start").select("game_id", "since")
    feed = lookup_join(
        replace(batch, rows=late_games).stored(FEED), late_games, ["game_id"]
    )
    prior_entries = feed.where("window_start < since")
    recent_entries = top_per_group(
        prior_entries, ["game_id"], [desc("entry_no")], HISTORY_LENGTH, "age"
    )
    history = sort_array(collect_list(struct("entry_no", "narration")))["narration"]
    return on_time_state.union(
        recent_entries.groupBy("game_id").agg(F.max("entry_no"), history)
    )


def narrate_batch(
    run: StreamRun, events: DataFrame, batch_id: int, narrator: Narrator
) -> None:
    """Append a batch's entries to the feed, then update each game's history. Safe to retry."""
    batch = build_event_batch(run, events, batch_id)
    earliest_windows = batch.rows.groupBy("game_id").agg(
        F.min(window_start()).alias("since")
    )
    games = earliest_windows.join(
        batch.stored(LAST_ENTRIES, own=True), "game_id", "left"
    )
    games = materialize(games.where(~col("batch_id").eqNullSafe(batch_id)))
    logged_events = batch.log(NARRATED_EVENTS, DIGEST_SECONDS)
    candidate_events = lookup_join(
        logged_events, games.select("game_id", "since"), ["game_id"]
    )
    digests = build_game_digests(candidate_events.where("arrived_at >= since"))
    metadata_columns = {
        "narrated_at": lit(dt.datetime.now(dt.timezone.utc)),
        "day": utc_date("window_start"),
    }
    entries = materialize(
        narrate(digests, narrator, _get_prior_narrations(batch, games))
    )
    batch.append(FEED, entries.withColumns(metadata_columns))
    batch.append(LAST_ENTRIES, entries.where("history IS NOT NULL"))


def start_narration_stream(
    run: StreamRun, events: DataFrame, narrator: Narrator
) -> StreamingQuery:
    """Start the query that narrates every game in a stream of enriched events."""
    return run.for_each_batch(
        FEED.name,
        events,
        lambda batch_df, batch_id: narrate_batch(run, batch_df, batch_id, narrator),
    )


def read_feed(run: StreamRun) -> DataFrame:
    """Read the narration feed, returning the latest version of each entry."""
    return run.read(FEED).select(_DISPLAY_SCHEMA.names)
