"""Lenient parsing of numeric fields that arrive as ``7``, ``"7"``, ``7.0`` or invalid values.

The ``*_sql`` functions take and return SQL strings. They are applied to as many as ninety columns
at once, and one ``selectExpr`` is far faster to plan than that many chains of Column calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_NUMBER_PATTERN = r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\s*\z"


def _decimal_sql(expr: str) -> str:
    return f"try_cast({expr} AS decimal(38, 18))"


def integer_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to bigint, truncating any fraction; null if non-numeric."""
    return (
        f"CASE WHEN {expr} RLIKE r'{_INTEGER_PATTERN}' THEN CAST({expr} AS bigint) "
        f"WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({_decimal_sql(expr)} AS bigint) END"
    )


def double_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to double; null if non-numeric, such as ``NaN`` or ``7f``."""
    return f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast({expr} AS double) END"


def whole_number_sql(expr: str) -> str:
    """Build SQL that casts ``expr`` to bigint; null unless it is a whole number."""
    return f"CASE WHEN {_decimal_sql(expr)} % 1 = 0 THEN {integer_sql(expr)} END"


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
