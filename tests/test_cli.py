"""End-to-end tests for the CLI commands."""

import datetime as dt
import shlex

import pytest

from hardwood.cli import main
from hardwood.queries.statements import load_statement
from hardwood.schemas import BOX_SCORES
from hardwood.sources.lake import Lake
from hardwood.streaming import arrivals, broadcast, game_views, narration
from hardwood.streaming.runs import StreamRun
from tests.support import assert_same_rows, query_duckdb, create_dataframe, values

PAST_SEASONS_ARGS = "--seasons 2023-24 2024-25"
RUN_DATE_ARGS = "--run-date 2026-03-10"


def hardwood(command: str) -> None:
    main(shlex.split(command))


@pytest.mark.parametrize(
    "command, columns, expected",
    [
        ("season-list", ["season", "games"], [("new", 2), ("old", 1)]),
        (
            "game-list --season new --day 2026-01-02",
            ["label"],
            [("AAA vs BBB (02/01)",)],
        ),
        ("summary --season new --search ^a", ["records"], [(2,)]),
        (
            "compare --season new --game 2 --picks 2 1",
            ["pick", "pts"],
            [(1, 10), (2, 20)],
        ),
    ],
)
def test_dashboard_reads_only_selected_season_partition(
    spark, tmp_path, command, columns, expected
):
    stat_lines = [("old", "0", 1, "Ames", 50), ("new", "1", 1, "Ames", 30)]
    stat_lines += [("new", "2", 2, "Abel", 10), ("new", "2", 2, "Bell", 20)]
    rows = [
        {"season": season, "game_id": game_id, "game_date": dt.date(2026, 1, day)}
        | {"player_name": name, "pts": pts, "team": "BBB", "opponent": "AAA"}
        for season, game_id, day, name, pts in stat_lines
    ]
    Lake(spark, str(tmp_path)).box_scores.replace(
        create_dataframe(spark, BOX_SCORES, rows)
    )
    if "--season" in command:
        # Deliberately corrupt a file in the other season's partition so that reading it fails.
        next(tmp_path.glob("gold/box_scores/season=old/*/*.parquet")).write_bytes(
            b"damaged"
        )
    hardwood(f"{command} --lake {tmp_path} --save-to {tmp_path}/view")
    assert values(spark.read.parquet(f"{tmp_path}/view"), *columns) == expected


@pytest.mark.parametrize(
    "command, table, expected",
    [
        (f"daily-refresh {RUN_DATE_ARGS}", "box_scores", "daily_load 2026-03-10"),
        (
            "follow-documents --checkpoints {lake}/progress",
            "box_scores",
            "loaded_box_scores",
        ),
        (f"backfill-teams {PAST_SEASONS_ARGS}", "teams", "teams_backfill"),
        (
            f"backfill-players {PAST_SEASONS_ARGS} {RUN_DATE_ARGS}",
            "players",
            "players_backfill",
        ),
        ("quarantine", "failed_downloads", "failed_downloads"),
    ],
)
def test_load_commands_populate_target_tables(
    spark, awkward_dir, tmp_path, command, table, expected
):
    hardwood(
        f"{command.format(lake=tmp_path)} --landing {awkward_dir} --lake {tmp_path}"
    )
    rows = query_duckdb(awkward_dir, "FROM {{" + expected + "}}")
    assert_same_rows(
        getattr(Lake(spark, str(tmp_path)), table).read().select(*rows[0]), rows
    )


def test_live_commands_run_end_to_end(spark, awkward_dir, tmp_path):
    source_args = f"--source {awkward_dir}/live_messages.parquet"
    events_args = f"--events {tmp_path}/events"
    output_args = f"--output {tmp_path}/live --checkpoints {tmp_path}/progress"
    narrator_args = "--narrator hardwood.streaming.narration:fingerprint_narrator"
    hardwood(
        f"live-broadcast {events_args} {output_args} {narrator_args} --start latest"
    )
    hardwood(
        f"live-enrich --landing {awkward_dir} {source_args} {events_args} {output_args}"
    )
    hardwood(
        f"live-broadcast {events_args} {output_args} {narrator_args} --start latest --batch-size 100"
    )
    hardwood(f"live-stats {source_args} {output_args}")
    run = StreamRun(spark, f"{tmp_path}/live", f"{tmp_path}/progress")
    assert narration.read_feed(run).count() == run.read(broadcast.DIGESTS).count() > 0
    for table in (broadcast.SCOREBOARD, game_views.MOMENTUM.table, arrivals.SESSIONS):
        assert_same_rows(
            run.read(table),
            query_duckdb(awkward_dir, load_statement(f"live_{table.name}")),
        )


def test_query_command_prints_results(spark, awkward_dir, capsys):
    hardwood(f"query --name latest_feed --landing {awkward_dir}")
    assert "(no commentary)" in capsys.readouterr().out


def test_reports_missing_required_options(capsys):
    with pytest.raises(SystemExit):
        hardwood("daily-refresh --landing somewhere")
    assert "--lake, --run-date" in capsys.readouterr().err
