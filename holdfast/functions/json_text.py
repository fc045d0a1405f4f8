"""Strict parsing of JSON objects whose schema is not known in advance.

`from_json` does the parsing, but on its own it ignores trailing text and doesn't distinguish "7"
from 7. `parse_object_members` handles both cases. In the map it returns, every JSON string, key or
value, starts with STRING_PREFIX, and every other value is kept as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_PREFIX = " "
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Once these are rewritten as Unicode escapes, every remaining quote is a string delimiter.
ESCAPES = (("\\\\", "\\u005c"), ('\\"', "\\u0022"))


def parse_object_members(text: Column) -> Column:
    """Parse a JSON object into a map with prefixed strings, keeping order and duplicate keys; null if invalid."""
    normalized = text
    for escape, unicode_escape in ESCAPES:
        normalized = F.replace(normalized, F.lit(escape), F.lit(unicode_escape))
    # A space after an opening quote prefixes the string; after a closing quote it is insignificant whitespace.
    prefixed = F.replace(
        F.when(text.contains("\\"), normalized).otherwise(text),
        F.lit('"'),
        F.lit('"' + STRING_PREFIX),
    )
    # The parser reaches the sentinel object only if the input is one complete value. The input can't spoof
    # the sentinel, because its own keys are prefixed and so never empty.
    wrapped = F.concat(F.lit("["), prefixed, F.lit(',{"":""}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON_OPTIONS)
    return F.transform(F.array(parsed), _extract_single_object)[0]


def _extract_single_object(objects: Column) -> Column:
    reached_sentinel = (F.size(objects) == 2) & F.map_contains_key(
        F.get(objects, 1), ""
    )
    return F.when(reached_sentinel, F.get(objects, 0))


def mark(text: str) -> str:
    return STRING_PREFIX + text


def is_string(value: Column) -> Column:
    return value.startswith(STRING_PREFIX)


def unmark(value: Column) -> Column:
    """Strip STRING_PREFIX from a parsed JSON string."""
    return F.substr(value, F.lit(len(STRING_PREFIX) + 1))


def canonical(text: Column) -> Column:
    """Return the canonical form of a flat JSON object, independent of key order and whitespace.

    Duplicate keys keep their last value. Return null if the text isn't a single JSON object.
    """

    def canonicalize_members(members: Column) -> Column:
        keys = F.reverse(F.map_keys(members))
        entries = F.reverse(F.map_entries(members))
        deduped = F.filter(
            entries,
            lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
        )
        return F.to_json(F.sort_array(deduped))

    return F.transform(F.array(parse_object_members(text)), canonicalize_members)[0]
