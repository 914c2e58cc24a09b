"""Strict parsing of JSON objects with ``from_json``.

By default, ``from_json`` ignores trailing content and does not distinguish ``"true"`` from ``true``. To work around
this, every string in the input, including keys, is prefixed with a marker. A value's first character then identifies
its type, and an unmarked sentinel key appended to the input confirms that all of it was parsed.

This is expensive and can be skipped when a regex confirms that the input has only plain keys and numeric values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "s"
STRING_TOKEN_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# The grammar of a JSON number.
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Matches a key without escapes or control characters, followed by a numeric value.
NUMERIC_MEMBER_PATTERN = rf'{WHITESPACE_PATTERN}"[^"\\\x00-\x1f]*+"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN}{NUMBER_PATTERN}{WHITESPACE_PATTERN}'
NUMERIC_OBJECT_PATTERN = rf"{WHITESPACE_PATTERN}\{{(?:{NUMERIC_MEMBER_PATTERN}(?:,{NUMERIC_MEMBER_PATTERN})*+|{WHITESPACE_PATTERN})\}}{WHITESPACE_PATTERN}"

MEMBERS_SCHEMA = "map<string, string>"
# By default the parser rejects numbers longer than 1,000 digits. Spark cannot override its other two limits: input
# nested more than 1,000 levels deep, or with a key longer than 50,000 characters, is treated as malformed.
UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxNumLen", "maxStringLen"], str(2**31 - 1))
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def parse_object(text: Column) -> Column:
    """Parse text into a map of marked members. Return null unless it is exactly one strictly valid JSON object."""
    marked = F.regexp_replace(text, STRING_TOKEN_PATTERN, f'"{STRING_MARKER}$1')
    wrapped = F.concat(F.lit('{"items": ['), marked, F.lit(', {"end": 1}]}'))

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_fully_parsed = (
            parsed["error"].isNull()
            & (F.size(items) == 2)
            & F.map_contains_key(F.get(items, 1), "end")
        )
        return F.when(is_fully_parsed, F.get(items, 0))

    return _bind(
        F.from_json(
            wrapped,
            f"items array<{MEMBERS_SCHEMA}>, error string",
            STRICT_JSON_OPTIONS | UNLIMITED_LENGTH_OPTIONS,
        ),
        extract_single_object,
    )


def parse_nested_object(value: Column) -> Column:
    """Parse a member's value into a map of marked members, or return null if it is not an object."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, MEMBERS_SCHEMA, UNLIMITED_LENGTH_OPTIONS),
    )


def has_member(members: Column, key: str) -> Column:
    """Check whether an object contains ``key``, even if its value is null."""
    return F.map_contains_key(members, STRING_MARKER + key)


def get_member(members: Column, key: str) -> Column:
    """Return the marked value for ``key``, using the last occurrence of a duplicate key."""
    matches = F.filter(
        F.map_entries(members), lambda entry: entry["key"] == STRING_MARKER + key
    )
    return F.try_element_at(matches, F.lit(-1))["value"]


def as_number(value: Column) -> Column:
    """Cast a marked value to double, or null if it is not a JSON number. Strips the parser's quotes from infinities."""
    return F.btrim(value, F.lit('"')).try_cast("double")


def coerce_number(value: Column) -> Column:
    """Like ``as_number``, but also accepts booleans and strings containing exactly one JSON number."""
    return (
        F.when(value == "true", 1.0)
        .when(value == "false", 0.0)
        .when(~value.startswith(STRING_MARKER), as_number(value))
        .when(
            value.rlike(rf"\A{STRING_MARKER}{NUMBER_PATTERN}\z"),
            as_number(F.substr(value, F.lit(2))),
        )
    )


def to_numeric_map(members: Column, convert: Callable[[Column], Column]) -> Column:
    """Build a map from unmarked keys to ``convert(value)``, keeping the last occurrence of each duplicate key."""

    def build_entry(pair: Column, index: Column) -> Column:
        key = F.substr(pair["key"], F.lit(2))
        return F.struct(
            key.alias("name"),
            index.alias("place"),
            convert(pair["value"]).alias("number"),
        )

    def deduplicate_keys(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(entries, i + 1)["name"]),
        )

    deduplicated = _bind(
        F.sort_array(F.transform(F.map_entries(members), build_entry)), deduplicate_keys
    )
    return _bind(
        deduplicated,
        lambda entries: F.map_from_arrays(entries["name"], entries["number"]),
    )


def has_unique_keys(members: Column) -> Column:
    """Check that a map has no duplicate keys, which ``from_json`` preserves. Return false for a null map."""
    keys = F.map_keys(members)
    return F.coalesce(
        F.array_size(F.array_distinct(keys)) == F.array_size(keys), F.lit(False)
    )


def all_values_non_null(numeric_map: Column) -> Column:
    """Check whether every value in a ``to_numeric_map`` result was converted successfully."""
    return F.forall(F.map_values(numeric_map), lambda value: value.isNotNull())


def numeric_map_to_json(numeric_map: Column) -> Column:
    """Serialize a map of doubles to JSON, replacing Spark's infinity strings with literals that overflow a double."""
    text = F.to_json(numeric_map)
    for sign in ("", "-"):
        text = F.replace(text, F.lit(f':"{sign}Infinity"'), F.lit(f":{sign}1e999"))
    return text
