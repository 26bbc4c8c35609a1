"""Strict, lossless JSON parsing.

Spark's JSON parser is lenient in ways that would let bad data through: it ignores text after the
first value, parses unquoted fractional numbers as doubles, and returns the same text for a nested
object and for a string containing that object's JSON. The expressions here handle those cases.

During parsing, fractional numbers and object-like strings are prefixed with a marker.
`strip_markers` removes it, so keys, strings and digits are preserved exactly as received.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = "quotelake: end of document"

# Randomized to avoid collisions with document content.
_MARKER = f"~{secrets.token_hex(12)}~"

# Both _UP_TO_* patterns scan from the start and skip whole JSON strings, so they never match inside one.
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_BRACE = r"(?:\{|\\u007[bB])"
_UP_TO_FRACTION = (
    rf'\G((?:[^"\d-]++|"{_REST_OF_STRING}|-?\d++(?![.eE]))*+)(-?\d++[.eE][-+\deE]++)'
)
_UP_TO_BRACED_STRING = (
    rf'\G((?:[^"]++|"(?!{_BRACE}){_REST_OF_STRING})*+)"({_REST_OF_STRING})'
)
_MAY_HAVE_FRACTION = r"[:,\[]\s*+-?\d++[.eE]"


def object_keys(column: str) -> Column:
    """Return the top-level keys in `column`, or null unless it holds exactly one well-formed JSON object.

    The text is parsed as the first element of an array that ends with a sentinel. Trailing text
    either makes that array malformed or displaces the sentinel from the second position.
    """
    wrapped = F.concat(F.lit("["), column, F.lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def get_keys_if_single_object(values: Column) -> Column:
        is_single_object = (F.size(values) == 2) & F.map_contains_key(
            F.get(values, 1), _SENTINEL_KEY
        )
        return F.when(is_single_object, F.map_keys(F.get(values, 0)))

    return F.get(F.transform(F.array(parsed), get_keys_if_single_object), 0)


def parse_document(text: Column, schema: str) -> Column:
    """Parse a well-formed JSON document, leaving markers in the fields that `schema` declares as strings.

    Such a field starts with `{` only if its value is an object. A field that doesn't match the
    schema is null and doesn't affect its siblings.
    """
    numbers_marked = F.when(
        text.rlike(_MAY_HAVE_FRACTION),
        F.regexp_replace(text, _UP_TO_FRACTION, f'$1"{_MARKER}$2"'),
    ).otherwise(text)
    fully_marked = F.when(
        text.contains('"{') | text.contains('"\\u007'),
        F.regexp_replace(numbers_marked, _UP_TO_BRACED_STRING, f'$1"{_MARKER}$2'),
    ).otherwise(numbers_marked)
    return F.from_json(fully_marked, schema, _STRICT_JSON_OPTIONS)


def strip_markers(marked: str) -> str:
    """Build SQL that removes the markers from a key or value returned by `parse_document`."""
    unmarked = (
        rf"""regexp_replace({marked}, r'"{_MARKER}(-?\d[^"]*)"|{_MARKER}', '$1')"""
    )
    return f"if(contains({marked}, '{_MARKER}'), {unmarked}, {marked})"


def with_fields(records: DataFrame, record: str, keys: Mapping[str, str]) -> DataFrame:
    """Extract a record's fields as raw string columns, which are null if the record isn't an object.

    `record` names a column holding a value from `parse_document`; `keys` maps each new column to
    its JSON key.
    """
    marked = records.select(
        "*", F.json_tuple(_object_or_null(record), *keys.values()).alias(*keys)
    )
    return marked.selectExpr(
        *records.columns, *(f"{strip_markers(name)} AS {name}" for name in keys)
    )


def record_keys(record: Column) -> Column:
    """Return the distinct keys of a value from `parse_document`, or null if it isn't an object."""
    return F.array_distinct(F.json_object_keys(_object_or_null(record)))


def _object_or_null(record: Column | str) -> Column:
    text = F.col(record) if isinstance(record, str) else record
    return F.when(text.startswith("{"), text)
