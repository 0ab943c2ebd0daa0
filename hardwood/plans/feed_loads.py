"""Load finished games from the live feed, to be served until a batch download replaces them.

Loads are incremental: a run parses only the archive's day partitions that have new files since the
last run, plus any other days with plays from the same games. Progress is committed last, so an
interrupted run is fully reprocessed by the next one.
"""

import datetime as dt
import json
import re
from collections import Counter
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date, max_by

from hardwood.functions.dates import (
    GAME_SEASON_START_MONTH,
    season_label_for_date,
    utc_date,
)
from hardwood.functions.plays import null_safe_equals
from hardwood.operators.actions import parse_feed_actions
from hardwood.operators.box_scores import build_gold_box_scores
from hardwood.operators.key_set import KeySet
from hardwood.operators.reshape import union_batches
from hardwood.operators.skew import lookup_join, repartition_small_scan
from hardwood.operators.validation import (
    fail_on_violations,
    find_violations,
    split_valid,
)
from hardwood.schemas import BOX_SCORES, STORED_ACTIONS
from hardwood.session import run_concurrently
from hardwood.sources.lake import BATCH, LIVE, Lake, filter_games_by_source
from hardwood.sources.storage import scratch_tables
from hardwood.streaming.enrichment import open_archive
from hardwood.streaming.plays import parse_messages

_DAY_PARTITION_PATTERN = re.compile(r"/year=(\d+)/month=(\d+)/day=(\d+)/[^/]+$")


def load_finished_games(lake: Lake, archive_dir: str, run_date: dt.date) -> None:
    """Load the archive's finished games into silver and gold, under the season of ``run_date``.

    Actions are deduplicated to their latest version. If that version is invalid it is quarantined,
    with no fallback to an earlier one. A game is finished if it has a valid game-end action, and is
    deleted from the lake if a correction retracts that action. Games with batch rows are skipped.
    """
    archive = open_archive(lake.spark, archive_dir)
    progress_dir = lake.feed_days.root
    progress_files = progress_dir.names("_progress-*.json")
    file_counts = _count_files_per_day(archive)
    previous_counts = (
        json.loads(progress_dir.read_text(progress_files[-1])) if progress_files else {}
    )
    changed_days = {
        day for day, count in file_counts.items() if previous_counts.get(day) != count
    }
    if not changed_days:
        return
    with scratch_tables(lake.spark) as stage:
        plays = _read_changed_games(lake, archive, changed_days, stage)
        season = lit(season_label_for_date(run_date, GAME_SEASON_START_MONTH))
        actions = parse_feed_actions(plays.withColumn("season", season))
        _sync_finished_games(
            lake, stage(actions.withColumn("source", lit(LIVE))), stage
        )
    progress_dir.create_text(
        f"_progress-{len(progress_files) + 1:09d}.json", json.dumps(file_counts)
    )


def _count_files_per_day(archive: DataFrame) -> Counter:
    """Count files per day. The archive only appends whole files, so the count detects changes."""
    partitions = (
        _DAY_PARTITION_PATTERN.search(path).groups() for path in archive.inputFiles()
    )
    return Counter(dt.date(*map(int, parts)).isoformat() for parts in partitions)


def _deduplicate_plays(plays: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep each play's latest version. Map-side aggregation limits the shuffle for replayed games."""
    return plays.groupBy("game_id", "actionnumber", *extra_keys).agg(
        F.max("seq").alias("seq"), max_by("payload", "seq").alias("payload")
    )


def _read_plays_for_days(archive: DataFrame, days: Collection[str]) -> DataFrame:
    """Read the plays for ``days``, with a ``day`` column. All other partitions are pruned."""
    partition_filter = make_date("year", "month", "day").cast("string").isin(*days)
    plays = parse_messages(
        repartition_small_scan(archive.filter(partition_filter))
    ).filter("reason IS NULL")
    day = utc_date("arrived_at").alias("day")
    return plays.select("game_id", "actionnumber", "seq", "payload", day)


def _read_changed_games(
    lake: Lake,
    archive: DataFrame,
    changed_days: set[str],
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the latest payloads of games that have plays on ``changed_days`` and no batch rows."""
    plays = stage(
        _deduplicate_plays(_read_plays_for_days(archive, changed_days), "day")
    )
    lake.feed_days.replace(plays.select("game_id", "day").distinct())

    games = stage(plays.select("game_id").distinct())
    batch_games = (
        filter_games_by_source(BATCH, table, games)
        for table in (lake.actions, lake.box_scores)
    )
    games_to_load = KeySet(
        stage(games.join(union_batches(*batch_games), "game_id", "left_anti"))
    )
    # Safe to collect: at most one row per calendar day.
    days = (
        games_to_load.select(lake.feed_days.read())
        .select(col("day").cast("string"))
        .distinct()
    )
    if other_days := {day for (day,) in days.collect()} - changed_days:
        plays = union_batches(plays, _read_plays_for_days(archive, other_days))
    return games_to_load.select(_deduplicate_plays(plays))


def _sync_finished_games(
    lake: Lake, actions: DataFrame, stage: Callable[[DataFrame], DataFrame]
) -> None:
    """Upsert the finished games in ``actions`` into the lake and delete the unfinished ones."""
    valid, rejected = split_valid(actions, STORED_ACTIONS)
    end_actions = valid.filter(
        null_safe_equals("actiontype", "game") & null_safe_equals("subtype", "end")
    )
    finished = lookup_join(
        valid, stage(end_actions.select("game_id").distinct()), ["game_id"]
    )
    box_scores = stage(build_gold_box_scores(finished, None, "source"))
    fail_on_violations(find_violations(box_scores, BOX_SCORES, "box_scores"))
    run_concurrently(
        lake.spark,
        lambda: lake.actions.replace(finished, also_delete=actions, stored=True),
        lambda: lake.box_scores.replace(box_scores, also_delete=actions, stored=True),
        lambda: lake.rejected_actions.replace(rejected, also_delete=actions),
    )
