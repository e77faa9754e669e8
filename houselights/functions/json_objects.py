"""Parse JSON objects with dynamic keys while preserving the original text of their values."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from houselights.functions.binding import with_value

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's JSON parser stops after the first value, so this sentinel is appended to detect trailing content.
# It is randomly generated per process so that input documents cannot spoof it.
END_SENTINEL = secrets.token_hex(8)

_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_INTEGER = r"-?(?:0|[1-9]\d*+)"
# Numeric literals that the JSON parser reformats when reading them as strings, such as 1.50, 1e3 and -0.
_NON_CANONICAL_NUMBER = (
    rf"(?:{_INTEGER}(?:\.\d++)?[eE][+-]?\d++|{_INTEGER}\.\d++|-0)(?=\s*+[,}}])"
)
# Matches from the previous match to the next such number, skipping string literals so their contents stay unchanged.
_UP_TO_NON_CANONICAL_NUMBER = rf"""\G((?:{_STRING}|[^"':]++|:(?!\s*+{_NON_CANONICAL_NUMBER}))*+:\s*+)({_NON_CANONICAL_NUMBER})"""


def preserve_number_literals(document: Column) -> Column:
    """Quote numeric member values that the parser would reformat, so that ``1.50`` stays ``1.50``."""
    quoted = F.regexp_replace(document, _UP_TO_NON_CANONICAL_NUMBER, '$1"$2"')
    return F.when(document.rlike(rf":\s*+{_NON_CANONICAL_NUMBER}"), quoted).otherwise(
        document
    )


def members(json_object: str | Column) -> Column:
    """Parse a JSON object into a string map. Duplicate keys are retained; :func:`get_member` returns the last value."""
    return F.from_json(json_object, "map<string,string>", _STRICT)


def get_member(parsed: Column, key: str, absent: str) -> Column:
    """Return the last value for ``key`` in a :func:`members` map: null for a JSON null, ``absent`` if missing."""
    reverse_position = F.array_position(F.reverse(F.map_keys(parsed)), key).cast("int")
    return F.when(
        reverse_position > 0, F.element_at(F.map_values(parsed), -reverse_position)
    ).otherwise(absent)


def parse_nested_members(document: Column, field: str) -> Column:
    """Parse the object in a top-level field into a map, or return null if any part of the document is invalid JSON."""
    schema = f"array<struct<`{field}`:map<string,string>>>"
    parsed = F.from_json(
        F.concat(
            F.lit("["), document, F.lit(f',{{"{field}":{{"{END_SENTINEL}":""}}}}]')
        ),
        schema,
        _STRICT,
    )

    def extract_if_valid(pair: Column) -> Column:
        return F.when(
            (F.size(pair) == 2)
            & F.map_contains_key(F.get(pair, 1)[field], END_SENTINEL),
            pair[0][field],
        )

    return with_value(parsed, extract_if_valid)


def mask_object_like_strings(document: Column) -> Column:
    """Prepend a space to every string value that starts with a brace, or return null if there are none.

    Members are parsed as strings, which makes such values look like nested objects. After masking, only real objects
    start with a brace.
    """
    pattern = r'"(?=\{|\\u007[bB])'
    may_need_masking = document.contains('"{') | document.contains('"\\u007')
    return F.when(may_need_masking, F.regexp_replace(document, pattern, '" '))


def filter_object_members(parsed: Column, masked: Column) -> Column:
    """Return the ``(key, value)`` entries whose values are objects, considering only the last entry for each key.

    ``masked`` is the same object parsed from :func:`mask_object_like_strings`, or null if there was nothing to mask.
    """
    keys = F.map_keys(parsed)
    masked_values = F.map_values(F.coalesce(masked, parsed))

    def is_object(_: Column, position: Column) -> Column:
        return masked_values[position].startswith("{")

    def is_last_object(entry: Column, position: Column) -> Column:
        return is_object(entry, position) & (
            F.array_position(F.reverse(keys), entry["key"]) + position == F.size(keys)
        )

    entries = F.map_entries(parsed)
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(entries, is_last_object)).otherwise(
        F.filter(entries, is_object)
    )
