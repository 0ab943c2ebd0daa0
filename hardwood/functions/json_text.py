"""Strict JSON parsing on top of Spark's permissive ``from_json``.

``from_json`` accepts trailing text after a complete value, and can return a partial result for
a truncated download. To detect both, the text is wrapped in an envelope that parses to exactly
its two sentinel keys only if the text is a single complete value.
"""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    forall,
    from_json,
    lit,
    map_keys,
    regexp_replace,
    size,
    transform,
    when,
)

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Preserve null fields and microsecond precision in JSON that this library round-trips.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# JSON token patterns (RFC 8259). The quantifiers are possessive so that long
# strings are matched without backtracking or recursion.
_STRING_TAIL_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,\]}])"

# The envelope's sentinel keys are Unicode noncharacters, which are reserved for internal use.
_OPENING, _CLOSING = chr(0xFDD1), chr(0xFDD2)


def _wrap_in_envelope(text: Column | str) -> Column:
    opening_key, closing_key = map(json.dumps, (_OPENING, _CLOSING))
    return concat(
        lit(f'{{"parts":{{{opening_key}:['), text, lit(f"],{closing_key}:null}}}}")
    )


def _parse_envelope(envelope: Column, data_type: str) -> Column:
    """Parse the envelope into a single-element array so that a lambda can reuse the result."""
    schema = f"parts map<string, array<{data_type}>>, rejected string"
    return array(from_json(envelope, schema, _STRICT_PARSE_OPTIONS))


def _has_single_value(parsed: Column) -> Column:
    has_expected_keys = map_keys(parsed["parts"]) == lit([_OPENING, _CLOSING])
    return (has_expected_keys & (size(parsed["parts"][_OPENING]) == 1)).eqNullSafe(True)


def _is_valid_envelope(envelope: Column) -> Column:
    # Any value can be read as a string, so only a syntax error is rejected here.
    as_string = _parse_envelope(envelope, "string")
    return forall(
        as_string,
        lambda parsed: _has_single_value(parsed) & parsed["rejected"].isNull(),
    )


def is_well_formed(text: Column | str) -> Column:
    """Return whether the text is exactly one valid JSON value."""
    return _is_valid_envelope(_wrap_in_envelope(text))


def with_pushdown_barrier(expr: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters.

    Use only to define a new column. This works because Spark never pushes a filter below the
    generator that produces its input.
    """
    return explode(array(expr))


def parse_json_strict(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as the SQL type ``data_type``, or return null if it is malformed.

    Use only to define a new column. In well-formed JSON, values that do not match ``data_type``
    become null.
    """

    def extract_value(parsed: Column) -> Column:
        is_valid = parsed["rejected"].isNull() | _is_valid_envelope(parsed["rejected"])
        return when(_has_single_value(parsed) & is_valid, parsed["parts"][_OPENING][0])

    return with_pushdown_barrier(
        transform(_parse_envelope(_wrap_in_envelope(text), data_type), extract_value)[0]
    )


def quote_numbers(text: Column | str) -> Column:
    """Quote every number in a JSON document to preserve its original representation.

    Parsing would otherwise reformat ``1.50`` as ``1.5`` and large numbers in scientific notation.
    """
    skip_pattern = rf'[^"0-9-]*+(?:"{_STRING_TAIL_PATTERN}[^"0-9-]*+)*+'
    return regexp_replace(
        text, rf"\G({skip_pattern})({_NUMBER_PATTERN}){_VALUE_END_LOOKAHEAD}", '$1"$2"'
    )


def prefix_unquoted_values(text: Column | str, prefix: str) -> Column:
    """Convert numbers and nulls to prefixed strings, for keys that end in a word character."""
    # A quote right after a letter can only close a string, and a following colon makes it a key.
    key_end_pattern = r'"(?<=\w")[ \t\r\n]*+:[ \t\r\n]*+'
    return regexp_replace(
        text,
        f"{key_end_pattern}({_NUMBER_PATTERN}|null){_VALUE_END_LOOKAHEAD}",
        f'":"{prefix}$1"',
    )


def prefix_strings(text: Column | str, prefix: str) -> Column:
    """Prepend ``prefix`` to every key and string value in a well-formed JSON document."""
    return regexp_replace(text, f'"({_STRING_TAIL_PATTERN})', f'"{prefix}$1')
