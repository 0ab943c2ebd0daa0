"""Render each play as a fact sheet, the multi-line text summary passed to the narrator."""

from string import Formatter

from pyspark.sql import DataFrame

from hardwood.streaming.payloads import is_set_sql, non_empty_sql, display_value_sql

FIELD_GOAL_TYPES = ("2pt", "3pt", "shot")
SHOT_TYPES = (*FIELD_GOAL_TYPES, "freethrow")

_MADE = "result = 'MADE'"

# Line templates for the Spanish-language narrator. "{key:default}" renders a payload value, or
# the default if the key is missing; other placeholders are defined in _DERIVED_FIELDS_SQL. A
# (template, condition) pair is rendered only when its SQL condition is true.
_HEADER_TEMPLATES = [
    "FICHA TÉCNICA DE ACCIÓN:",
    "- TIPO: {type_upper} ({sub})",
    "- PROTAGONISTA: {playerName:Jugador} ({teamTricode:N/A})",
    "- CONTEXTO: Cuarto {period:1} | Reloj: {clock:00:00} | Marcador: {home}-{away}",
]
_DETAIL_TEMPLATES = {
    FIELD_GOAL_TYPES: [
        "- RESULTADO: {result}",
        ("- PUNTOS EN LA ACCIÓN: +{worth}", _MADE),
        ("- PUNTOS TOTALES JUGADOR: {pointsTotal:N/A}", _MADE),
        (
            "- DISTANCIA: {shotDistance} pies",
            f"{_MADE} AND {is_set_sql('shotDistance')}",
        ),
        (
            "- ASISTENCIA DE: {assistPlayerNameInitial} (Total: {assistTotal:0})",
            f"{_MADE} AND {non_empty_sql('assistPlayerNameInitial')} IS NOT NULL",
        ),
    ],
    ("freethrow",): [
        "- INTENTO: {sub}",
        "- RESULTADO: {result}",
        ("- PUNTOS TOTALES JUGADOR: {pointsTotal:N/A}", _MADE),
    ],
    ("rebound",): [
        "- CLASE: {sub_upper}",
        "- TOTAL REBOTES JUGADOR: {reboundTotal:N/A}",
    ],
    ("jumpball",): [
        "- GANADOR: {jumpBallWonPlayerName:N/A}",
        "- PERDEDOR: {jumpBallLostPlayerName:N/A}",
        "- RECUPERADO POR: {jumpBallRecoveredName:N/A}",
    ],
    ("block",): ["- DEFENSOR: {blockPlayerName:None}", "- SOBRE: {playerName:Jugador}"],
    ("steal",): ["- DEFENSOR: {stealPlayerName:None}", "- SOBRE: {playerName:Jugador}"],
    ("foul",): [
        "- INFRACTOR: {playerName:Jugador}",
        "- RECIBE FALTA: {foulDrawnPlayerName:N/A}",
        "- FALTAS TOTALES: {foulPersonalTotal:N/A}",
    ],
    ("turnover",): [
        "- CAUSA: {sub_upper}",
        "- PÉRDIDAS TOTALES JUGADOR: {turnoverTotal:N/A}",
    ],
}


def _score_sql(key: str, legacy_key: str) -> str:
    return f"if({is_set_sql(key)}, {display_value_sql(key, '')}, {display_value_sql(legacy_key, '0')})"


_SUBTYPE_SQL = f"coalesce(lower({non_empty_sql('subType')}), 'acción')"
_DERIVED_FIELDS_SQL = {
    "type_upper": "upper(action_type)",
    "sub": _SUBTYPE_SQL,
    "sub_upper": f"upper({_SUBTYPE_SQL})",
    "home": _score_sql("scoreHome", "homeScore"),
    "away": _score_sql("scoreAway", "awayScore"),
    "result": "result",
    "worth": "if(action_type = '3pt', '3', '2')",
}

# All payload keys that a fact sheet can reference.
SHEET_KEYS = """actionType subType playerName teamTricode period clock
    scoreHome scoreAway homeScore awayScore shotResult shotDistance pointsTotal
    assistPlayerNameInitial assistTotal reboundTotal
    jumpBallWonPlayerName jumpBallLostPlayerName jumpBallRecoveredName
    blockPlayerName stealPlayerName foulDrawnPlayerName foulPersonalTotal turnoverTotal""".split()


def _line_sql(line: str | tuple[str, str]) -> str:
    if isinstance(line, tuple):
        template, condition = line
        return f"if({condition}, {_line_sql(template)}, NULL)"
    parts = []
    for literal_text, field_name, default, _ in Formatter().parse(line):
        parts.append(f"'{literal_text}'")
        if field_name:
            parts.append(
                _DERIVED_FIELDS_SQL.get(field_name)
                or display_value_sql(field_name, default)
            )
    return f"concat({', '.join(parts)})"


def _lines_sql(lines: list) -> str:
    return rf"concat_ws('\n', {', '.join(map(_line_sql, lines))})"


def add_fact_sheet(plays: DataFrame) -> DataFrame:
    """Add ``action_type``, the four-line ``header`` and the full fact sheet as ``ai_input``.

    ``plays`` comes from :func:`hardwood.streaming.payloads.with_action` with :data:`SHEET_KEYS`.
    """
    when_clauses = " ".join(
        f"WHEN action_type IN ({', '.join(map(repr, action_types))}) THEN {_lines_sql(lines)}"
        for action_types, lines in _DETAIL_TEMPLATES.items()
    )
    return (
        plays.selectExpr(
            "*",
            f"lower({display_value_sql('actionType', '')}) AS action_type",
            f"upper({display_value_sql('shotResult', '')}) AS result",
        )
        .selectExpr("*", f"{_lines_sql(_HEADER_TEMPLATES)} AS header")
        .selectExpr(
            "*", rf"concat_ws('\n', header, CASE {when_clauses} END) AS ai_input"
        )
        .drop("result")
    )
