"""Tests for fact sheets and enriched events built from individual synthetic messages."""

import pytest

from hardwood.schemas import MESSAGES, Schema
from hardwood.sources import topics
from hardwood.streaming.enrichment import enrich_live_events, from_messages, to_messages
from tests.support import assert_same_rows, create_dataframe, records, parse_utc, values

TEAM_NAMES_SCHEMA = Schema.of("game_id string, home_full string, away_full string")


@pytest.fixture
def enrich(spark):
    def enrich_payloads(*payloads: str, **options):
        arrived_at = parse_utc("2026-03-08T01:02:03.000004")
        rows = [
            {"seq": n, "payload": text, "arrived_at": arrived_at}
            for n, text in enumerate(payloads)
        ]
        team_names_df = create_dataframe(
            spark,
            TEAM_NAMES_SCHEMA,
            [{"game_id": "001", "home_full": "Ants", "away_full": "Bees"}],
        )
        return enrich_live_events(
            create_dataframe(spark, MESSAGES, rows), team_names_df, **options
        ).orderBy("seq")

    return enrich_payloads


def test_made_three_pointer_fact_sheet_preserves_raw_values(enrich):
    payload = """{"gameId": "001", "actionType": "3PT", "subType": "Jump Shot", "period": 2.0,
        "clock": "PT5M07.90S", "playerName": null, "scoreHome": 0, "homeScore": 10,
        "scoreAway": "0", "awayScore": 8, "shotResult": "made", "shotDistance": 24.50,
        "pointsTotal": 1, "pointsTotal": 3, "assistPlayerNameInitial": "A. Abel",
        "replay": {"clock": "ignored"}}"""
    (event,) = records(enrich(payload))
    assert event["ai_input"].split("\n") == [
        "FICHA TÉCNICA DE ACCIÓN:",
        "- TIPO: 3PT (jump shot)",
        "- PROTAGONISTA: None (N/A)",
        "- CONTEXTO: Cuarto 2.0 | Reloj: PT5M07.90S | Marcador: 10-0",
        "- RESULTADO: MADE",
        "- PUNTOS EN LA ACCIÓN: +3",
        "- PUNTOS TOTALES JUGADOR: 3",
        "- DISTANCIA: 24.50 pies",
        "- ASISTENCIA DE: A. Abel (Total: 0)",
    ]
    assert event["score_display"] == "Ants 0 - 0 Bees"
    assert (event["clock"], event["period"]) == ("05:07", 2)


def test_uppercasing_uses_full_unicode_case_mapping(enrich):
    (event,) = records(enrich('{"actionType": "turnover", "subType": "Fuß"}'))
    assert "- CAUSA: FUSS" in event["ai_input"]


def test_empty_json_object_uses_defaults(enrich):
    events_df = enrich(
        "{}", '{"description": null}', '{"description": ""}', "[{}]", '"{}"', "7"
    )
    columns = ["seq", "game_id", "game_name", "clock", "period", "description"]
    assert values(events_df, *columns) == [
        (0, None, "Equipo Local vs Equipo Visitante", "00:00", 0, "Acción de juego")
    ]
    assert values(enrich("{}", default_game_id="001"), "game_name") == [
        ("Ants vs Bees",)
    ]


def test_events_round_trip_through_kafka_records(enrich):
    events_df = enrich('{"game_id": "001", "period": null}', "{}").checkpoint()
    sent_df = topics.to_kafka_records(to_messages(events_df))
    received_df = topics.from_kafka_records(
        sent_df.selectExpr(
            "binary(key) AS key",
            "binary(value) AS value",
            "int(key IS NULL) AS partition",
            "5L AS offset",
            "current_timestamp() AS timestamp",
        )
    )
    assert_same_rows(from_messages(received_df), events_df)
    assert [key for _, key in values(received_df, "seq", "message_key")] == [
        "001",
        None,
    ]
    assert received_df.select("seq").distinct().count() == 2


def test_kafka_messages_are_ordered_by_arrival_across_partitions(spark):
    ordered_rows = [(0, 900_000, 1), (1, 7, 2), (1, 8, 2), (0, 900_001, 3)]
    received_df = spark.createDataFrame(
        ordered_rows, ["partition", "offset", "second"]
    ).selectExpr(
        "*",
        "NULL AS key",
        "offset AS value",
        "timestamp_seconds(1800000000 + second) AS timestamp",
    )
    messages = values(topics.from_kafka_records(received_df), "seq", "payload")
    assert [payload for _, payload in messages] == ["900000", "7", "8", "900001"]


def test_kafka_options_include_starting_offsets_and_batch_size():
    options = topics.KafkaTopic("a:1", "plays", batch_size=5).reading_options(
        topics.LATEST
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "5",
    )


def test_open_topic_resolves_type_from_location():
    assert topics.open_topic("/data/topic") == topics.FolderTopic("/data/topic")
    assert topics.open_topic("kafka://a:1,b:2/plays") == topics.KafkaTopic(
        "a:1,b:2", "plays"
    )
    with pytest.raises(ValueError, match="Expected"):
        topics.open_topic("kafka://a:1")
