"""Parse live payloads for display, preserving each value exactly as it appears in the feed.

Display rules distinguish a missing key from a null value, and the number 0 from the string ``"0"``.
A parsed struct loses both distinctions, so numbers and nulls are encoded as sentinel-prefixed
strings before parsing. The ``*_sql`` functions decode a single key of the ``action`` column.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from hardwood.functions.json_text import prefix_unquoted_values, parse_json_strict
from hardwood.functions.text import NULL_TEXT

# A Unicode noncharacter, which is reserved for internal use and does not occur in real text.
_SENTINEL_PREFIX = chr(0xFDD0)
_NULL_SENTINEL = f"{_SENTINEL_PREFIX}null"
_ZERO_PATTERN = rf"\A{_SENTINEL_PREFIX}-?0(\.0+)?([eE].*)?\z"


def with_action(messages: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse the exact ``keys`` into ``action``, dropping payloads that are not JSON objects."""
    fields_ddl = ", ".join(f"{key} string" for key in dict.fromkeys(keys))
    action = parse_json_strict(
        prefix_unquoted_values("payload", _SENTINEL_PREFIX), f"struct<{fields_ddl}>"
    )
    return messages.withColumn("action", action).filter("action IS NOT NULL")


def value_sql(key: str, default: str | None = None) -> str:
    """Return SQL for the key's string value, or ``default`` if missing. JSON null stays null."""
    encoded_sql = (
        f"action.{key}" if default is None else f"coalesce(action.{key}, '{default}')"
    )
    return f"if(action.{key} <=> '{_NULL_SENTINEL}', NULL, replace({encoded_sql}, '{_SENTINEL_PREFIX}'))"


def display_value_sql(key: str, default: str) -> str:
    """Return SQL for the key's display string, rendering null as ``NULL_TEXT``."""
    return f"coalesce({value_sql(key, default)}, '{NULL_TEXT}')"


def non_empty_sql(key: str) -> str:
    """Return SQL for the key's string value, which is null if missing, null or empty."""
    return f"nullif({value_sql(key)}, '')"


def is_set_sql(key: str) -> str:
    """Return a SQL predicate for whether the key is present and not null, empty or numeric 0."""
    return f"({non_empty_sql(key)} IS NOT NULL AND action.{key} NOT RLIKE r'{_ZERO_PATTERN}')"
