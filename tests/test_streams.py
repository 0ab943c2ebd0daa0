"""The streaming jobs, stopped and resumed between batches, against results over the whole topic."""

import dataclasses
import datetime as dt
import hashlib
import itertools
import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from hardwood.operators.games import extract_team_names
from hardwood.queries import live
from hardwood.queries.statements import load_statement
from hardwood.schemas import GAME_DOCUMENTS, MESSAGES
from hardwood.session import (
    default_settings,
    run_concurrently,
    register_pickle_by_value,
)
from hardwood.sources import partitioned
from hardwood.sources.landing import Landing
from hardwood.sources.partitioned import PartitionedFiles
from hardwood.sources.topics import FolderTopic
from hardwood.streaming import (
    arrivals,
    broadcast,
    enrichment,
    game_views,
    ledger,
    narration,
)
from hardwood.streaming.plays import filter_valid_plays, parse_messages
from hardwood.streaming.runs import StreamRun, await_queries
from tests.support import (
    assert_same_rows,
    query_duckdb,
    create_dataframe,
    records,
    parse_utc,
    values,
    write_parquet,
)


@pytest.fixture
def run(spark, tmp_path) -> StreamRun:
    return StreamRun(spark, str(tmp_path / "tables"), str(tmp_path / "checkpoints"))


@pytest.fixture(scope="module")
def waves(spark, awkward_dir) -> list[list[dict]]:
    """The topic in three parts, each cut between two messages of one game and one instant."""
    messages = records(Landing(spark, awkward_dir).read("live_messages").orderBy("seq"))
    windows = query_duckdb(
        awkward_dir, "FROM {{live_game_digests}} WHERE events > 1 ORDER BY last_seq"
    )
    cuts = [windows[len(windows) * third // 3]["last_seq"] for third in (1, 2)]
    parts = itertools.groupby(
        messages, lambda message: sum(message["seq"] >= cut for cut in cuts)
    )
    return [list(part) for _, part in parts]


@pytest.fixture
def in_waves(waves, tmp_path):
    """Run a job once after each wave has arrived, so that it stops and resumes twice."""

    def deliver(start) -> None:
        for number, wave in enumerate(waves):
            write_parquet(
                tmp_path / "topic" / f"{number}.parquet", MESSAGES, wave[::-1]
            )
            await_queries(*start(FolderTopic(str(tmp_path / "topic"))))

    return deliver


@pytest.fixture
def team_names(spark, awkward_dir):
    return extract_team_names(Landing(spark, awkward_dir).read("matchup_documents"))


def build_expected_feed(data_dir: str) -> list[dict]:
    digests = query_duckdb(
        data_dir,
        """SELECT d.game_id, window_start, digest, score_display,
            'Q' || coalesce(period::VARCHAR, 'None') || ' - ' || coalesce(clock, 'None')
                AS game_clock
        FROM {{live_game_digests}} d JOIN {{enriched_events}} ON seq = last_seq
        ORDER BY window_start""",
    )
    said = defaultdict(list)
    for entry in digests:
        history = said[entry["game_id"]]
        digest = entry.pop("digest")
        answer = hashlib.sha256("\n".join(history[-6:] + [digest]).encode()).hexdigest()
        history.append("(no commentary)" if "TIMEOUT" in digest else answer)
        entry.update(entry_no=len(history), narration=history[-1])
    return digests


def test_published_events_match_sql(spark, either_dir):
    events = live.live_enrichment(spark, either_dir)
    expected = query_duckdb(
        either_dir, "SELECT * EXCLUDE (arrived_at) FROM {{enriched_events}}"
    )
    assert_same_rows(
        events.filter("ingestion_time IS NOT NULL").drop("ingestion_time"), expected
    )


def test_narration_feed_matches_a_replay(spark, data_dir):
    assert_same_rows(
        live.live_narration_feed(spark, data_dir), build_expected_feed(data_dir)
    )


def test_live_job_and_broadcast_resume(spark, run, in_waves, team_names, awkward_dir):
    published = FolderTopic(f"{run.output}/events")

    def start(topic):
        enrichment.run_live_job(run, topic, lambda: team_names, published)
        events = enrichment.from_messages(published.read(spark))
        return [
            broadcast.start_registry_stream(run, events),
            broadcast.start_scoreboard_stream(run, events),
            broadcast.start_digest_stream(run, events),
            narration.start_narration_stream(
                run, events, narration.fingerprint_narrator
            ),
        ]

    in_waves(start)
    for found, name in [
        (enrichment.read_archive(run), "live_raw_archive"),
        (run.read(broadcast.REGISTRY), "live_game_registry"),
        (run.read(broadcast.SCOREBOARD), "live_scoreboard"),
        (run.read(broadcast.DIGESTS), "live_game_digests"),
    ]:
        assert_same_rows(found, query_duckdb(awkward_dir, load_statement(name)))
    assert_same_rows(narration.read_feed(run), build_expected_feed(awkward_dir))
    assert (
        run.read(narration.LAST_ENTRIES).selectExpr("max(size(history))").first()[0]
        == 6
    )
    for message in records(published.stored(spark)):
        event = json.loads(message["payload"])
        assert (
            list(event) == enrichment.EVENTS.names
            and event["game_id"] == message["message_key"]
        )


def assert_ledger_is_complete(
    run: StreamRun, data_dir: str, views=game_views.ALL_VIEWS
) -> None:
    current = ledger.get_current_actions(run.read(ledger.LEDGER))
    assert_same_rows(
        current, query_duckdb(data_dir, load_statement("live_current_actions"))
    )
    for view in views:
        assert_same_rows(
            run.read(view.table),
            query_duckdb(data_dir, load_statement(f"live_{view.table.name}")),
        )
    others = query_duckdb(
        data_dir, "FROM live_messages ANTI JOIN {{live_plays}} USING (seq)"
    )
    assert_same_rows(run.read(ledger.REJECTED_MESSAGES).select(MESSAGES.names), others)


def assert_arrivals_are_complete(run: StreamRun, data_dir: str) -> None:
    for table in (arrivals.SESSIONS, arrivals.REBOUNDS):
        assert_same_rows(
            run.read(table),
            query_duckdb(data_dir, load_statement(f"live_{table.name}")),
        )


def test_live_statistics_resume(spark, run, in_waves, awkward_dir):
    in_waves(
        lambda topic: [
            ledger.start_ledger_stream(run, topic.read(spark), game_views.ALL_VIEWS),
            arrivals.start_delivery_log_stream(run, topic.read(spark)),
            arrivals.start_delay_quantiles_stream(run, topic.read(spark)),
        ]
    )
    assert_ledger_is_complete(run, awkward_dir)
    assert_arrivals_are_complete(run, awkward_dir)
    assert_same_rows(
        run.read(arrivals.DELAYS), live.live_delay_quantiles(spark, awkward_dir)
    )


LIVE_TABLES = [
    *(
        ledger.LEDGER,
        ledger.REJECTED_MESSAGES,
        *(view.table for view in game_views.ALL_VIEWS),
    ),
    *(arrivals.DELIVERIES, arrivals.SPANS, arrivals.SESSIONS, arrivals.REBOUNDS),
    *(broadcast.DIGESTED_EVENTS, broadcast.DIGESTS),
    *(narration.NARRATED_EVENTS, narration.FEED, narration.LAST_ENTRIES),
]


def apply_broadcast_batch(run: StreamRun, messages, batch_id: int, team_names) -> None:
    events = enrichment.enrich_live_events(messages, team_names).checkpoint()
    run_concurrently(
        run.spark,
        lambda: broadcast.digest_batch(run, events, batch_id),
        lambda: narration.narrate_batch(
            run, events, batch_id, narration.fingerprint_narrator
        ),
    )


def apply_batch(run: StreamRun, messages, batch_id: int, team_names) -> None:
    """Give a batch to every job that keeps its state in tables."""
    parsed = parse_messages(messages).checkpoint()
    refreshes = [arrivals.refresh_sessions, arrivals.refresh_rebounds]
    run_concurrently(
        run.spark,
        lambda: ledger.record_batch(run, parsed, batch_id, game_views.ALL_VIEWS),
        lambda: arrivals.log_batch(
            run, filter_valid_plays(parsed), batch_id, refreshes
        ),
        lambda: apply_broadcast_batch(run, messages, batch_id, team_names),
    )


def test_batches_may_be_retried_and_come_out_of_order(
    spark, run, waves, awkward_dir, team_names
):
    for batch_id, wave in enumerate([waves[2], waves[0], waves[1]]):
        apply_batch(run, create_dataframe(spark, MESSAGES, wave), batch_id, team_names)
    run_concurrently(
        spark, *(lambda t=t: run.compact(t, dt.timedelta(0)) for t in LIVE_TABLES)
    )
    folders = [path.parent for path in Path(run.output).rglob("*.parquet")]
    assert len(folders) == len(set(folders))

    apply_batch(run, create_dataframe(spark, MESSAGES, waves[1]), 2, team_names)
    assert_ledger_is_complete(run, awkward_dir)
    assert_arrivals_are_complete(run, awkward_dir)
    assert_same_rows(
        run.read(broadcast.DIGESTS),
        query_duckdb(awkward_dir, load_statement("live_game_digests")),
    )
    assert_same_rows(narration.read_feed(run), build_expected_feed(awkward_dir))


def test_aggregates_take_batches_out_of_order(
    spark, run, waves, awkward_dir, team_names, tmp_path
):
    for wave in (waves[2], waves[0], waves[1]):
        write_parquet(tmp_path / "topic" / f"{wave[0]['seq']}.parquet", MESSAGES, wave)
    messages = FolderTopic(str(tmp_path / "topic"), batch_size=1).read(spark)
    events = enrichment.enrich_live_events(messages, team_names)
    await_queries(
        broadcast.start_registry_stream(run, events),
        broadcast.start_scoreboard_stream(run, events),
    )
    for table in (broadcast.REGISTRY, broadcast.SCOREBOARD):
        assert_same_rows(
            run.read(table),
            query_duckdb(awkward_dir, load_statement(f"live_{table.name}")),
        )


def test_no_event_is_too_late_for_its_digest_and_entry(spark, run, team_names):
    def message(seq: int, game: str, time: str) -> dict:
        sent = {
            "payload": json.dumps({"clock": f"PT0{seq}M00.00S"}),
            "message_key": game,
        }
        return sent | {"seq": seq, "arrived_at": parse_utc(f"2026-03-08T{time}")}

    batches = [[message(1, "1", "10:00:00")], [message(2, "1", "10:00:20")]]
    batches.append([message(3, "1", "10:00:12"), message(4, "2", "02:00:00")])
    for batch_id in (0, 1, 2, 2):
        apply_broadcast_batch(
            run,
            create_dataframe(spark, MESSAGES, batches[batch_id]),
            batch_id,
            team_names,
        )
    at_once = dataclasses.replace(run, output=f"{run.output}-at-once")
    apply_broadcast_batch(
        at_once, create_dataframe(spark, MESSAGES, sum(batches, [])), 0, team_names
    )
    assert_same_rows(run.read(broadcast.DIGESTS), at_once.read(broadcast.DIGESTS))
    assert_same_rows(narration.read_feed(run), narration.read_feed(at_once))
    assert values(narration.read_feed(run), "game_id", "entry_no", "game_clock") == [
        ("1", 1, "Q0 - 01:00"),
        ("1", 2, "Q0 - 03:00"),
        ("1", 3, "Q0 - 02:00"),
        ("2", 1, "Q0 - 04:00"),
    ]


def make_shot_messages(
    spark, *deliveries: tuple[int, int, int], game: str = "001", day: int = 8
):
    """Made-up made shots of one game, each as (seq, action number, player)."""
    shot = {"actionType": "2pt", "shotResult": "Made"}
    rows = [
        {
            "seq": seq,
            "message_key": game,
            "payload": json.dumps({**shot, "actionNumber": number, "personId": player}),
            "arrived_at": parse_utc(f"2026-03-{day:02d}T01:{seq % 60:02d}"),
        }
        for seq, number, player in deliveries
    ]
    return create_dataframe(spark, MESSAGES, rows)


def test_a_batch_costs_the_same_whatever_else_is_stored(
    spark, run, team_names, as_if_huge, monkeypatch
):
    def cost(run: StreamRun, history) -> tuple[int, int, int]:
        """The files listed, the rows in them and the rows written, for five more messages."""
        apply_batch(run, history, 0, team_names)
        before = set(Path(run.output).rglob("*.parquet"))
        listed = []
        read = PartitionedFiles.read

        def read_and_note(table, folders=None):
            rows = read(table, folders)
            listed.extend(rows.inputFiles())
            return rows

        with monkeypatch.context() as patch:
            patch.setattr(PartitionedFiles, "read", read_and_note)
            apply_batch(
                run,
                make_shot_messages(spark, *((n, n, 7) for n in range(3, 8))),
                1,
                team_names,
            )
        after = set(Path(run.output).rglob("*.parquet"))
        assert before < after, "a reader must find every file that it has listed"
        sizes = [
            [pq.read_metadata(f).num_rows for f in fs]
            for fs in (listed, after - before)
        ]
        return len(listed), *map(sum, sizes)

    own = history = make_shot_messages(spark, (1, 1, 7), (2, 2, 8))
    for number, day in enumerate([1, 2, 8, 8], 1):
        history = history.union(
            make_shot_messages(
                spark, (number * 60, 1, 9), game=f"other {number}", day=day
            )
        )
    alone = cost(dataclasses.replace(run, output=f"{run.output}-alone"), own)
    assert all(alone) and cost(run, history) == alone


def test_a_busy_game_is_compacted_as_it_goes(spark, run, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_SPARE_FILES", 2)
    for seq in range(4):
        ledger.record_batch(
            run, parse_messages(make_shot_messages(spark, (seq, 1, seq))), seq
        )
    assert len(run.table(ledger.LEDGER).read().inputFiles()) == 2
    found = ledger.get_current_actions(run.read(ledger.LEDGER, "001"))
    assert values(found, "deliveries", "personid") == [(4, 3)]
    assert values(run.read(ledger.LEDGER, "002")) == []


def test_a_batch_survives_the_compaction_that_it_sets_off(
    spark, run, team_names, monkeypatch
):
    monkeypatch.setattr(partitioned, "MAX_SPARE_FILES", 1)
    run = dataclasses.replace(run, compact_every=2)
    for batch_id, seq in enumerate([1, 61]):
        events = enrichment.enrich_live_events(
            make_shot_messages(spark, (seq, seq, 7)), team_names
        )
        broadcast.digest_batch(run, events, batch_id)
    assert len(run.table(broadcast.DIGESTED_EVENTS).read().inputFiles()) == 1
    assert values(run.read(broadcast.DIGESTS), "first_seq", "last_seq") == [(1, 61)]


def test_a_running_job_learns_the_teams_of_new_games(spark, run, tmp_path):
    source = FolderTopic(str(tmp_path / "topic"))
    published = FolderTopic(str(tmp_path / "events"))
    known = ["another game"]

    def load_names():
        names = (
            f"'{known[-1]}' AS game_id",
            "'Ants' AS home_full",
            "'Bees' AS away_full",
        )
        return spark.range(1).selectExpr(*names)

    endless = dataclasses.replace(run, interval="1 second")
    job = enrichment.publish_events(endless, source.read(spark), load_names, published)
    try:
        for seq in (1, 2):
            for _ in range(2):
                source.publish(make_shot_messages(spark, (seq, seq, 7)), f"sent-{seq}")
            job.processAllAvailable()
            job.processAllAvailable()
            known.append("001")
    finally:
        job.stop()
    found = values(
        enrichment.from_messages(published.stored(spark)), "seq", "game_name"
    )
    assert found == [(1, "Equipo Local vs Equipo Visitante"), (2, "Ants vs Bees")]


def test_a_start_at_the_latest_message_skips_the_backlog_once(
    spark, run, team_names, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"), batch_size=1)
    for sent in ([1], [2, 3]):
        for seq in sent:
            topic.publish(make_shot_messages(spark, (seq, seq, 7)), f"sent-{seq}")
        events = enrichment.enrich_live_events(
            run.subscribe(topic, "latest"), team_names
        )
        await_queries(broadcast.start_scoreboard_stream(run, events))
    assert values(run.read(broadcast.SCOREBOARD), "last_seq", "events") == [(3, 2)]
    assert values(run.table(broadcast.SCOREBOARD).read(), "events") == [(1,), (2,)]


def test_a_correction_empties_the_box_score_but_withdraws_no_alert(spark, run):
    views = [game_views.BOX_SCORES, game_views.HOT_HANDS]
    streak = parse_messages(make_shot_messages(spark, (1, 1, 7), (2, 2, 7), (3, 3, 7)))
    for _ in range(2):
        ledger.record_batch(run, streak, 0, views)
    assert values(run.read(game_views.BOX_SCORES.table), "player_id", "pts") == [(7, 6)]

    corrections = parse_messages(
        make_shot_messages(spark, (4, 1, 0), (5, 2, 0), (6, 3, 0))
    )
    ledger.record_batch(run, corrections, 1, views)
    assert values(run.read(game_views.BOX_SCORES.table)) == []
    assert values(
        run.read(game_views.HOT_HANDS.table), "seq", "personid", "streak"
    ) == [(3, 7, 3)]


def test_a_retried_batch_is_not_narrated_twice(spark, run, team_names):
    def count_history(history, digest):
        return f"after {len(history)}"

    for batch_id, seq in [(0, 1), (0, 1), (1, 2), (1, 2)]:
        events = enrichment.enrich_live_events(
            make_shot_messages(spark, (seq, seq, 7)), team_names
        )
        narration.narrate_batch(run, events, batch_id, count_history)
    appended = values(run.table(narration.FEED).read(), "entry_no", "narration")
    assert appended == [(1, "after 0"), (2, "after 1")]


def test_a_narrator_may_build_on_the_library():
    def shouting(history, digest):
        return narration.fingerprint_narrator(history, digest).upper()

    register_pickle_by_value(narration.__name__)
    assert cloudpickle.loads(cloudpickle.dumps(shouting))([], "plays") == shouting(
        [], "plays"
    )


def test_a_chat_model_gets_the_prompt_the_history_and_the_plays():
    # The chat turns are made up for this test; the "model" echoes what it is sent.
    narrator = narration.make_chat_narrator(json.dumps, system_prompt="Be brief.")
    assert json.loads(narrator(["one", "two"], "plays")) == [
        {"role": "system", "content": "Be brief."},
        {"role": "assistant", "content": "one"},
        {"role": "assistant", "content": "two"},
        {"role": "user", "content": "plays"},
    ]


def test_a_lookup_too_large_to_broadcast_is_salted(spark, run, team_names, awkward_dir):
    messages = FolderTopic(Landing(spark, awkward_dir).path("live_messages")).read(
        spark
    )
    events = enrichment.enrich_live_events(messages, team_names, max_broadcast_bytes=0)
    await_queries(broadcast.start_scoreboard_stream(run, events))
    expected = query_duckdb(awkward_dir, load_statement("live_scoreboard"))
    assert_same_rows(run.read(broadcast.SCOREBOARD), expected)


GAME_IDS = [f"{number:03d}" for number in range(100)]


def make_shot_messages_for_games(spark, games: list[str], number: int):
    """One made-up shot for each of the games, all with this action number and in this minute."""
    shot = records(make_shot_messages(spark, (number, number, 7)))[0]
    rows = [
        shot | {"seq": number * 1000 + int(game), "message_key": game} for game in games
    ]
    return create_dataframe(spark, MESSAGES, rows)


def list_partition_dirs(run: StreamRun, live) -> set[Path]:
    return {path.parent for path in Path(run.output, live.name).rglob("*.parquet")}


def test_many_games_share_few_folders(spark, run):
    view = game_views.FEED_HEALTH
    for batch_id, (games, number) in enumerate([(GAME_IDS, 1), (GAME_IDS[:9], 3)]):
        parsed = parse_messages(make_shot_messages_for_games(spark, games, number))
        ledger.record_batch(run, parsed, batch_id, [view])
    expected = [
        (game, 2, 1) if game in GAME_IDS[:9] else (game, 1, 0) for game in GAME_IDS
    ]
    assert values(run.read(view.table), "game_id", "messages", "missing") == expected
    assert values(run.read(view.table, "005"), "game_id", "messages") == [("005", 2)]
    assert all(
        len(list_partition_dirs(run, table)) <= 64
        for table in (ledger.LEDGER, view.table)
    )


def test_a_table_with_a_folder_for_each_game_is_not_taken_for_empty(spark, run):
    Path(run.output, ledger.LEDGER.name, "game_key=17").mkdir(parents=True)
    with pytest.raises(ValueError, match="new output and new checkpoints"):
        run.read(ledger.LEDGER)


def test_box_scores_of_games_that_share_a_folder_are_left_alone(spark, run, as_if_huge):
    view = game_views.BOX_SCORES
    for batch_id, games in enumerate([GAME_IDS, GAME_IDS[:9]]):
        parsed = parse_messages(
            make_shot_messages_for_games(spark, games, batch_id + 1)
        )
        ledger.record_batch(run, parsed, batch_id, [view])
    expected = [(game, 4 if game in GAME_IDS[:9] else 2) for game in GAME_IDS]
    assert values(run.read(view.table), "game_id", "pts") == expected
    changed = (
        run.table(view.table).read().filter("batch_id = 1").select("game_id").distinct()
    )
    assert values(changed) == [(game,) for game in GAME_IDS[:9]]
    assert len(list_partition_dirs(run, view.table)) <= 64


def test_a_backlog_in_few_row_groups_is_dealt_over_short_tasks(spark, run, tmp_path):
    files = spark.sparkContext.defaultParallelism + 3
    per_file = 2000
    sizes = []
    for number in range(files):
        rows = [{"seq": number * per_file + seq} for seq in range(per_file)]
        write_parquet(tmp_path / "topic" / f"{number}.parquet", MESSAGES, rows)

    def note_sizes(batch, _):
        tasks = batch.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        sizes.extend(size for _, size in tasks.collect())

    messages = FolderTopic(str(tmp_path / "topic")).read(spark)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        await_queries(run.for_each_batch("sizes", messages, note_sizes))
    assert sum(sizes) == files * per_file and max(sizes) <= per_file / 2


def test_games_that_share_a_folder_keep_their_own_history(spark, run, team_names):
    def count_history(history, digest):
        return f"after {len(history)}"

    expected = []
    for batch_id, games in enumerate([GAME_IDS, GAME_IDS[:9]]):
        events = enrichment.enrich_live_events(
            make_shot_messages_for_games(spark, games, batch_id), team_names
        )
        narration.narrate_batch(run, events, batch_id, count_history)
        start = parse_utc(f"2026-03-08T01:0{batch_id}")
        expected += [(game, start, f"after {batch_id}") for game in games]
    found = values(narration.read_feed(run), "game_id", "window_start", "narration")
    assert found == sorted(expected)
    tables = (narration.NARRATED_EVENTS, narration.FEED, narration.LAST_ENTRIES)
    assert all(len(list_partition_dirs(run, table)) <= 64 for table in tables)


def test_a_backlog_is_dealt_out_without_being_sorted(spark, run, tmp_path, as_if_huge):
    sent = list(range(2000, 0, -1))
    tasks = defaultdict(list)
    write_parquet(
        tmp_path / "topic" / "0.parquet", MESSAGES, [{"seq": seq} for seq in sent]
    )

    def note_order(batch, _):
        for task, seq in batch.selectExpr("spark_partition_id()", "seq").collect():
            tasks[task].append(seq)

    messages = FolderTopic(str(tmp_path / "topic")).read(spark)
    await_queries(run.for_each_batch("order", messages, note_order))
    assert len(tasks) > 1 and sorted(sum(tasks.values(), []), reverse=True) == sent
    assert all(dealt == sorted(dealt, reverse=True) for dealt in tasks.values())


def test_a_larger_backlog_makes_more_ledger_tasks_rather_than_longer_ones(spark, run):
    games, per_game, sizes = GAME_IDS[:32], 500, []

    def note_sizes(actions):
        tasks = (
            actions.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        sizes.extend(size for _, size in tasks.collect())
        return game_views.running_box_scores(actions)

    game = records(
        make_shot_messages(spark, *((number, number, 7) for number in range(per_game)))
    )
    sent = enumerate(itertools.product(games, game))
    rows = [shot | {"seq": seq, "message_key": key} for seq, (key, shot) in sent]
    parsed = parse_messages(
        create_dataframe(spark, MESSAGES, rows).repartition(len(games))
    )
    view = ledger.GameView(game_views.BOX_SCORES.table, note_sizes)
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        ledger.record_batch(run, parsed, 0, [view])
    assert sum(sizes) == len(rows) and max(sizes) <= 2 * per_game
    assert values(run.read(view.table), "game_id", "pts") == [
        (key, 2 * per_game) for key in games
    ]
