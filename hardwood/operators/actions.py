"""Parse play-by-play documents into the silver table, with one typed row per action."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json

from hardwood.functions.dates import (
    LEAGUE_ZONE,
    date_parts,
    local_date,
    parse_timestamp,
)
from hardwood.functions.json_text import with_pushdown_barrier
from hardwood.operators.documents import PLAY_BY_PLAY, parse_latest_valid_documents
from hardwood.operators.reshape import conform_schema
from hardwood.schemas import ACTION_KEYS, ACTIONS, FLAT_ACTIONS, STORED_ACTIONS

_ACTION_LEVEL_COLUMNS = FLAT_ACTIONS.without("game_id", "season")

# Stored as 0 or 1, but the feed may send booleans, and usually does for the second column.
_FLAG_COLUMNS = ("isfieldgoal", "istargetscorelastperiod")
_STANDARD_ACTION_SCHEMA = ACTION_KEYS.plus("isTargetScoreLastPeriod boolean")


def flatten_actions(documents: DataFrame) -> DataFrame:
    """Explode parsed documents into one row per action.

    ``action`` is the JSON string without whitespace, and ``action_pos`` is its zero-based index.
    """
    return documents.selectExpr(
        "* EXCEPT (records)", "posexplode(records) AS (action_pos, action)"
    )


def extract_fields(df: DataFrame, map_column: str, names: Sequence[str]) -> DataFrame:
    """Extract a string column from ``map_column`` for each of the lowercase ``names``.

    Key matching is case-insensitive. If several keys match, the last one is used.
    """
    # One find_in_set call per field keeps the generated code small. Dozens of inlined map
    # lookups exceed the JVM's JIT method size limit and run several times slower.
    keys = f"transform(map_keys({map_column}), name -> replace(name, ',', ';'))"
    fields = [
        f"get(_values, find_in_set('{name}', _keys) - 1) AS {name}" for name in names
    ]
    return df.selectExpr(
        "*",
        f"lower(array_join(reverse({keys}), ',')) AS _keys",
        f"reverse(map_values({map_column})) AS _values",
    ).selectExpr("* EXCEPT (_keys, _values)", *fields)


def localize_event_time(actions: DataFrame, timezone: str = LEAGUE_ZONE) -> DataFrame:
    """Add ``action_timestamp`` from ``timeactual``, and its year, month and day in ``timezone``."""
    timestamp = parse_timestamp("timeactual")
    parts = date_parts(local_date(timestamp, timezone))
    typed_parts = {name: part.cast(ACTIONS.types[name]) for name, part in parts.items()}
    return actions.withColumns({"action_timestamp": timestamp, **typed_parts})


def _parse_standard_actions(raw_actions: DataFrame) -> DataFrame:
    """Parse each action into the struct ``usual``, setting ``is_usual`` if all fields parsed."""
    parsed = from_json(
        "action", _STANDARD_ACTION_SCHEMA.ddl, {"allowNonNumericNumbers": "false"}
    )
    non_null_count = " + ".join(
        f"int(usual.{key} IS NOT NULL)" for key in _STANDARD_ACTION_SCHEMA.names
    )
    # Every key ends in a quote and a colon, so this is an upper bound on the number of keys.
    max_key_count = (
        """octet_length(action) - octet_length(replace(action, '":', ':'))"""
    )
    is_fully_parsed = f"{max_key_count} = {non_null_count} AS is_usual"
    return raw_actions.withColumn("usual", with_pushdown_barrier(parsed)).selectExpr(
        "*", is_fully_parsed
    )


def _parse_lenient(df: DataFrame, action_json: Column) -> DataFrame:
    """Parse an action's JSON into typed columns, collecting undeclared fields in ``extra``."""
    fields_df = df.withColumn(
        "fields", with_pushdown_barrier(from_json(action_json, "map<string,string>"))
    )
    is_undeclared = f"lower(name) NOT IN {tuple(FLAT_ACTIONS.names)}"
    derived_columns = {
        "extra": expr(
            f"coalesce(map_filter(fields, (name, value) -> {is_undeclared}), map())"
        ),
        **{
            flag: expr(f"decode({flag}, 'true', '1', 'false', '0', {flag})")
            for flag in _FLAG_COLUMNS
        },
    }
    extracted_df = extract_fields(
        fields_df, "fields", _ACTION_LEVEL_COLUMNS.names
    ).withColumns(derived_columns)
    return conform_schema(extracted_df, _ACTION_LEVEL_COLUMNS, keep_extra=True)


def build_silver_actions(
    documents: DataFrame, timezone: str = LEAGUE_ZONE
) -> DataFrame:
    """Build typed, unvalidated action rows from parsed documents.

    Values that fail to cast become null, duplicates are retained, and undeclared fields are
    kept in ``extra``. The document's game and season override those in the action.

    Most actions match the standard schema's key names and types and take the fast path. Lenient
    parsing is several times more expensive, so it is only used as a fallback.
    """
    parsed_df = _parse_standard_actions(flatten_actions(documents))
    parsed_df = _parse_lenient(parsed_df, expr("if(is_usual, NULL, action)"))
    field_exprs = (
        f"if(is_usual, CAST(usual.{key} AS {data_type}), {key.lower()}) AS {key.lower()}"
        for key, data_type in ACTION_KEYS.types.items()
    )
    actions = parsed_df.selectExpr(
        "game_id",
        "season",
        *field_exprs,
        "action_pos",
        "ingested_at AS loaded_at",
        "extra",
    )
    return conform_schema(localize_event_time(actions, timezone), STORED_ACTIONS)


def parse_feed_actions(plays: DataFrame, timezone: str = LEAGUE_ZONE) -> DataFrame:
    """Parse live plays (``game_id``, ``season``, ``payload``) as in :func:`build_silver_actions`.

    Live plays have no source document, so ``action_pos`` and ``loaded_at`` are null.
    """
    parsed_df = _parse_lenient(
        plays.select("game_id", "season", "payload"), col("payload")
    )
    return conform_schema(localize_event_time(parsed_df, timezone), STORED_ACTIONS)


def get_latest_actions(documents: DataFrame) -> DataFrame:
    """Return typed, unvalidated actions from each game's latest valid document."""
    return build_silver_actions(parse_latest_valid_documents(documents, PLAY_BY_PLAY))


def deduplicate_actions(actions: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of ``game_id``, ``actionnumber`` and ``columns``.

    Rows with the same game and action number are assumed to be exact duplicates.
    """
    return actions.select("game_id", "actionnumber", *columns).distinct()
