"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, regexp_replace

# Placeholder for null values in captions, score lines and fact sheets.
NULL_TEXT = "None"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and line breaks."""
    return regexp_replace(text, r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z", "")


def first_non_empty(*columns: Column | str) -> Column:
    """Return the first value that is neither null nor empty, or null if there is none."""
    return coalesce(*(nullif(column, lit("")) for column in columns))


def to_display_string(value: Column | str) -> Column:
    """Cast a value to a string for display, replacing null with ``NULL_TEXT``."""
    column = col(value) if isinstance(value, str) else value
    return coalesce(column.cast("string"), lit(NULL_TEXT))


def fill_template(template: str, value: Column) -> Column:
    """Substitute ``value`` for the ``{}`` in ``template``, or return null if the value is null."""
    prefix, suffix = template.split("{}")
    return concat(lit(prefix), value.cast("string"), lit(suffix))
