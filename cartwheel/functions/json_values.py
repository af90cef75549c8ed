"""Strict JSON object parsing that preserves value types and numeric precision.

``from_json`` alone cannot distinguish ``"9.99"`` from ``9.99`` or a null from a missing key. It
also parses fractions as doubles and ignores trailing content. To avoid this, each scalar is first
rewritten as a tagged string: ``"9.99"`` as ``"|9.99"``, and ``9.99`` or ``null`` as ``"9.99|"`` or
``"null|"``. The object is then parsed as the first element of an array that must end in a sentinel.
The type checks and accessors take a tagged value, which is null only if its key is missing.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# An unterminated string consumes the rest of the input; otherwise matching would restart at each
# escaped quote. The rewritten input then ends in a string, so it is still not a valid object.
_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)(?:"|\\?\z)'
_SCALAR = rf"(?s){_STRING}|(?<=[:,\[\s])({_NUMBER}|null)(?!\s*+:)"
_UNESCAPED = r'[^"\\\x00-\x1f]*+'
_ESCAPE = r'\\(?:["\\/bfnrt]|u\p{XDigit}{4})'
_STRICT_SCALAR = rf'(?:"({_UNESCAPED}(?:{_ESCAPE}{_UNESCAPED})*+)"|({_NUMBER}|null))'
_TAG = "|"
_NULL = f"null{_TAG}"
_END = "end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Safe as a delimiter because valid JSON cannot contain this character unescaped.
_SEPARATOR = "\x01"


def parse_fields(payload: Column, keys: Sequence[str]) -> Column:
    """Return an array of tagged values for ``keys``, or null unless given one UTF-8 JSON object.

    Duplicate keys use the last value. Objects with exactly these keys, in this order, are parsed
    about twice as fast as others.
    """
    text = payload.cast("string")
    values = F.coalesce(_parse_in_order(text, keys), _parse_in_any_order(text, keys))
    return F.when(F.is_valid_utf8(text), values)


def _parse_in_order(text: Column, keys: Sequence[str]) -> Column:
    """Parse the expected layout with a single regex match. Return null for any other layout."""
    members_pattern = ", ?".join(
        f'"{re.escape(key)}": ?{_STRICT_SCALAR}' for key in keys
    )
    replacement = _SEPARATOR.join(
        f"${2 * n + 2}{_TAG}${2 * n + 1}" for n in range(len(keys))
    )

    def split_values(delimited: Column) -> Column:
        json_array = F.concat(
            F.lit('["'),
            F.replace(delimited, F.lit(_SEPARATOR), F.lit('","')),
            F.lit('"]'),
        )
        return (
            F.when(delimited == text, None)
            .when(delimited.contains("\\"), F.from_json(json_array, "array<string>"))
            .otherwise(F.split(delimited, _SEPARATOR))
        )

    return _let(
        F.regexp_replace(text, rf"\A\{{{members_pattern}\}}\z", replacement),
        split_values,
    )


def _parse_in_any_order(text: Column, keys: Sequence[str]) -> Column:
    tagged_keys = [_TAG + key for key in keys]
    fields_ddl = ", ".join(f"`{name}` string" for name in [_END, *tagged_keys])

    def extract_values(parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(), F.array(*(parsed[name] for name in tagged_keys))
        )

    return _let(_parse_object(text, f"struct<{fields_ddl}>"), extract_values)


def parse_entries(payload: Column) -> Column:
    """Return all top-level members as (key, value) structs, both tagged, keeping duplicate keys."""
    text = payload.cast("string")
    return F.when(
        F.is_valid_utf8(text), F.map_entries(_parse_object(text, "map<string, string>"))
    )


def _parse_object(text: Column, object_type: str) -> Column:
    tagged = F.regexp_replace(text, _SCALAR, f'"$2{_TAG}$1"')
    wrapped = F.concat(F.lit("["), tagged, F.lit(f', {{"{_END}": ""}}]'))
    parsed = F.from_json(wrapped, f"array<{object_type}>", _STRICT)
    return _let(
        parsed, lambda items: F.when(F.get(items, 1)[_END].isNotNull(), F.get(items, 0))
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)


def is_string(value: Column) -> Column:
    return value.startswith(_TAG)


def is_null(value: Column) -> Column:
    """Check whether the value is JSON null or its key is missing."""
    return value.isNull() | (value == _NULL)


def is_number(value: Column) -> Column:
    """Check for a JSON number: only numbers (leading digit or minus) sort before a colon."""
    return value < ":"


def string(value: Column) -> Column:
    """Return the text of a JSON string, or null for any other type."""
    return F.when(is_string(value), F.substr(value, F.lit(len(_TAG) + 1)))


def number(value: Column) -> Column:
    """Return the original text of a JSON number, or null for any other type."""
    return F.when(is_number(value), F.substring_index(value, _TAG, 1))


def type_name(value: Column) -> Column:
    return (
        F.when(is_null(value), "null")
        .when(is_string(value), "string")
        .when(is_number(value), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )
