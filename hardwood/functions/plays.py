"""Play-by-play action classification. Matching is case-insensitive but whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import asc, asc_nulls_last, coalesce, col, expr, lit, lower

# Keywords that identify an action's type.
FIELD_GOAL = "pt"
THREE_POINTER = "3pt"
TWO_POINTER = "2pt"
FREE_THROW = "free"
REBOUND = "rebound"
TURNOVER = "turnover"


def null_safe_equals(column: str, value: str) -> Column:
    """Return whether the lowercased column equals ``value``; false if the column is null."""
    return lower(column).eqNullSafe(value)


def action_type_contains(keyword: str) -> Column:
    """Return whether the action type contains ``keyword``; false if the type is null."""
    return coalesce(lower("actiontype").contains(keyword), lit(False))


def is_made() -> Column:
    """Return whether the action is a made shot or free throw."""
    return null_safe_equals("shotresult", "made")


def points() -> Column:
    """Return the points scored by the action."""
    return expr(f"""CASE
            WHEN NOT lower(shotresult) <=> 'made' THEN 0
            WHEN contains(lower(actiontype), '{THREE_POINTER}') THEN 3
            WHEN contains(lower(actiontype), '{TWO_POINTER}') THEN 2
            WHEN contains(lower(actiontype), '{FREE_THROW}') THEN 1
            ELSE 0
        END""")


def is_player(column: str) -> Column:
    """Return whether an ID column refers to a player. The feed uses 0 for team and game events."""
    return col(column) != 0


def is_assist() -> Column:
    """Return whether the action is a made shot assisted by a different player."""
    has_both_players = is_player("personid") & is_player("assistpersonid")
    return is_made() & has_both_players & (col("personid") != col("assistpersonid"))


def play_order() -> list[Column]:
    """Return chronological sort keys for a game's actions. Action numbers alone are not enough."""
    return [asc_nulls_last("ordernumber"), asc("actionnumber")]
