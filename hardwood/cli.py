"""Command-line interface: ``python -m hardwood <command> --help``.

Each command is a function below. Its parameters after the SparkSession become its CLI options.
"""

import argparse
import datetime as dt
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hardwood.operators import serving
from hardwood.operators.games import get_current_schedule, extract_team_names
from hardwood.plans import bronze, dimension_loads, feed_loads, game_loads
from hardwood.plans.schema_check import check_layers
from hardwood.queries.catalog import all_queries
from hardwood.schemas import GAME_DOCUMENTS
from hardwood.session import build_session
from hardwood.sources.lake import Lake
from hardwood.sources.landing import Landing
from hardwood.sources.storage import Folder
from hardwood.sources.topics import EARLIEST, LATEST, open_topic, stream_parquet
from hardwood.streaming import app, arrivals, enrichment, ledger
from hardwood.streaming.game_views import ALL_VIEWS
from hardwood.streaming.lake_refresh import keep_lake_current
from hardwood.streaming.runs import StreamRun, await_queries

_TOPIC_HELP = "a folder of Parquet files, or kafka://host:port/name"
_OPTIONS = {
    "landing": {"help": "the folder of landed tables"},
    "lake": {"help": "the root folder of the lake"},
    "archive": {"help": "the folder raw_archive in the output of live-enrich"},
    "run_date": {
        "type": dt.date.fromisoformat,
        "help": "the UTC date of the run, as YYYY-MM-DD",
    },
    "seasons": {"nargs": "+", "help": "seasons, such as 2024-25"},
    "strict": {"action": "store_true", "help": "fail if there is any violation"},
    "season": {"help": "a season, such as 2024-25"},
    "day": {"type": dt.date.fromisoformat, "help": "only this game day"},
    "game": {"help": "only this game id"},
    "search": {"help": "only players whose name matches this regular expression"},
    "picks": {
        "nargs": "+",
        "type": int,
        "help": "positions on the leaderboard; four are shown",
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "save_to": {
        "help": "write all rows to this new Parquet folder, rather than show the first"
    },
    "source": {"type": open_topic, "help": f"the raw messages: {_TOPIC_HELP}"},
    "events": {"type": open_topic, "help": f"the enriched events: {_TOPIC_HELP}"},
    "narrator": {
        "type": pkgutil.resolve_name,
        "help": "the narrator, as module:function",
    },
    "output": {"help": "the folder for the job's tables"},
    "checkpoints": {"help": "the shared folder in which the job keeps its progress"},
    "interval": {
        "help": "keep running at this pace, such as '5 seconds', rather than catch up"
    },
    "start": {
        "choices": [EARLIEST, LATEST],
        "default": EARLIEST,
        "help": "where in the topic the first start begins; a restart resumes where it stopped",
    },
    "batch_size": {
        "type": int,
        "help": "the most Kafka messages, or files, in one batch",
    },
}


def daily_refresh(spark, landing, lake, run_date):
    """Load the games that finished in the last three days."""
    game_loads.daily_refresh(Landing(spark, landing), Lake(spark, lake), run_date)


def backfill_games(spark, landing, lake, seasons):
    """Backfill all games for the given seasons."""
    game_loads.historical_backfill(Landing(spark, landing), Lake(spark, lake), seasons)


def import_actions(spark, landing, lake):
    """Load the silver and gold layers from the flat actions landing table."""
    actions_df = Landing(spark, landing).actions()
    game_loads.import_actions(Lake(spark, lake), actions_df)
    game_loads.import_box_scores(Lake(spark, lake), actions_df)


def load_live_games(spark, archive, lake, run_date):
    """Load the games that finished on the live feed and have not been downloaded yet."""
    feed_loads.load_finished_games(Lake(spark, lake), archive, run_date)


def rebuild(spark, lake, save_to=None):
    """Rebuild the silver and gold layers from the archive and report each game's load status."""
    _write_or_show(game_loads.rebuild_from_archive(Lake(spark, lake)), save_to)


def refresh_players(spark, landing, lake, run_date):
    """Overwrite the current season in the players table."""
    dimension_loads.refresh_players(
        Landing(spark, landing), Lake(spark, lake), run_date
    )


def backfill_players(spark, landing, lake, seasons, run_date):
    """Overwrite the given seasons in the players table."""
    dimension_loads.backfill_players(
        Landing(spark, landing), Lake(spark, lake), seasons, run_date
    )


def refresh_teams(spark, landing, lake, run_date):
    """Overwrite the current season in the teams table."""
    dimension_loads.refresh_teams(Landing(spark, landing), Lake(spark, lake), run_date)


def backfill_teams(spark, landing, lake, seasons):
    """Overwrite the given seasons in the teams table."""
    dimension_loads.backfill_teams(Landing(spark, landing), Lake(spark, lake), seasons)


def refresh_schedule(spark, landing, lake, seasons=None):
    """Overwrite the given seasons (default: all) in the schedule history."""
    dimension_loads.load_schedule_history(
        Landing(spark, landing), Lake(spark, lake), seasons
    )


def quarantine(spark, landing, lake):
    """Copy invalid downloads to quarantine."""
    bronze.quarantine_downloads(Landing(spark, landing), Lake(spark, lake))


def check_schemas(spark, landing, seasons, run_date, strict=False, save_to=None):
    """Report every schema violation that the loads would encounter."""
    _write_or_show(
        check_layers(Landing(spark, landing), seasons, run_date, strict), save_to
    )


def leaderboard(spark, lake, season, day=None, game=None, search=None, save_to=None):
    """Rank a season's player box scores in the gold table by points."""
    gold_df = Lake(spark, lake).box_scores.read()
    _write_or_show(
        serving.build_leaderboard(gold_df, season, day, game, search), save_to
    )


def season_list(spark, lake, save_to=None):
    """List the seasons in the gold table, newest first."""
    _write_or_show(
        serving.build_season_overview(Lake(spark, lake).box_scores.read()), save_to
    )


def game_list(spark, lake, season, day=None, save_to=None):
    """List a season's games in the gold table, optionally filtered to one day."""
    gold_df = Lake(spark, lake).box_scores.read()
    _write_or_show(
        serving.build_game_list(serving.filter_box_scores(gold_df, season, day)),
        save_to,
    )


def summary(spark, lake, season, day=None, game=None, search=None, save_to=None):
    """Show a season's latest game day and the number of matching player box scores."""
    gold_df = Lake(spark, lake).box_scores.read()
    _write_or_show(
        serving.summarize_selection(gold_df, season, day, game, search), save_to
    )


def compare(spark, lake, season, picks, day=None, game=None, search=None, save_to=None):
    """Compare the player box scores at the given leaderboard positions."""
    gold_df = Lake(spark, lake).box_scores.read()
    filtered_df = serving.filter_box_scores(gold_df, season, day, game, search)
    _write_or_show(serving.compare_players(filtered_df, picks), save_to)


def schedule(spark, landing, save_to=None):
    """Show the current schedule with all fields for each game."""
    _write_or_show(
        get_current_schedule(Landing(spark, landing).documents("schedule_documents")),
        save_to,
    )


def query(spark, name, landing, save_to=None):
    """Run a predefined query from the catalog."""
    _write_or_show(all_queries()[name](spark, landing), save_to)


def live_enrich(
    spark,
    landing,
    source,
    events,
    output,
    checkpoints,
    interval=None,
    start=EARLIEST,
    batch_size=None,
):
    """Archive the raw live messages, and publish them as enriched events."""

    def load_team_names() -> DataFrame:
        return extract_team_names(Landing(spark, landing).read("matchup_documents"))

    Folder(spark, Landing(spark, landing).path("matchup_documents")).create()
    run = StreamRun(spark, output, checkpoints, interval)
    enrichment.run_live_job(
        run, replace(source, batch_size=batch_size), load_team_names, events, start
    )


def live_broadcast(
    spark,
    events,
    narrator,
    output,
    checkpoints,
    interval=None,
    start=EARLIEST,
    batch_size=None,
):
    """Maintain the game registry, scoreboard, digests and narration feed from enriched events."""
    run = StreamRun(spark, output, checkpoints, interval)
    app.run_broadcast(run, replace(events, batch_size=batch_size), narrator, start)


def live_stats(
    spark, source, output, checkpoints, interval=None, start=EARLIEST, batch_size=None
):
    """Maintain live actions, their statistics and feed health metrics from raw messages."""
    run = StreamRun(spark, output, checkpoints, interval)
    messages_df = run.subscribe(replace(source, batch_size=batch_size), start)
    await_queries(
        ledger.start_ledger_stream(run, messages_df, ALL_VIEWS),
        arrivals.start_delivery_log_stream(run, messages_df),
        arrivals.start_delay_quantiles_stream(run, messages_df),
    )


def follow_documents(spark, landing, lake, checkpoints, interval=None, batch_size=None):
    """Incrementally update the silver and gold layers as game documents land."""
    source_path = Landing(spark, landing).path("game_documents")
    run = StreamRun(spark, lake, checkpoints, interval)
    await_queries(
        keep_lake_current(
            run, stream_parquet(spark, source_path, GAME_DOCUMENTS, batch_size)
        )
    )


_COMMANDS: list[Callable] = [
    *(daily_refresh, backfill_games, import_actions, load_live_games, rebuild),
    *(
        refresh_players,
        backfill_players,
        refresh_teams,
        backfill_teams,
        refresh_schedule,
    ),
    *(quarantine, check_schemas, schedule, query),
    *(season_list, game_list, leaderboard, summary, compare),
    *(live_enrich, live_broadcast, live_stats, follow_documents),
]


def _write_or_show(df: DataFrame, save_to: str | None) -> None:
    if save_to:
        df.write.parquet(save_to)
    else:
        df.show(50, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hardwood")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for param in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{param.name.replace('_', '-')}"
            required = param.default is param.empty
            subparser.add_argument(flag, required=required, **_OPTIONS[param.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hardwood").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    options.pop("command")(
        SparkSession.getActiveSession() or build_session(), **options
    )
