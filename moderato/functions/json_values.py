"""Strict parsing of untrusted JSON.

Spark's JSON functions are lenient: they accept single quotes, unescaped control characters and trailing
content, and they coerce numbers to strings. Whether a payload is a valid message, page or response
depends on those details, so this module adds the missing checks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get_json_object,
    lit,
    ltrim,
    regexp_replace,
    replace,
    schema_of_variant,
    substring_index,
    when,
)

_HAS_CONTROL_CHARACTER = r"[\x00-\x1f]"
_NO_CONTROL_CHARACTER_IN_STRINGS = r'\A(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z'
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UP_TO_LONE_SURROGATE = (
    r"(?i)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+)\\u...."
)
_NUMBER_TYPES = ("BIGINT", "DECIMAL", "DOUBLE")


def is_json(document: Column) -> Column:
    """Check whether the string is exactly one valid JSON value. Returns false for null."""
    # Replace apostrophes with "?", which is equally valid inside a string but cannot act as a delimiter.
    sanitized = replace(
        replace(document, lit("'"), lit("?")), lit("u0027"), lit("u003f")
    )
    # The apostrophe is now a safe sentinel: it is at index 1 only if exactly one value precedes it.
    with_sentinel = concat(lit("["), sanitized, lit(""","'"]"""))
    is_single_value = get_json_object(with_sentinel, "$[1]").eqNullSafe("'")
    is_escaped = ~document.rlike(_HAS_CONTROL_CHARACTER) | document.rlike(
        _NO_CONTROL_CHARACTER_IN_STRINGS
    )
    return is_single_value & is_escaped


def opens_object(document: Column) -> Column:
    """Check whether the document is a JSON object, assuming it is valid JSON."""
    return ltrim(document, lit(" \t\r\n")).startswith("{")


def is_json_object(document: Column) -> Column:
    return opens_object(document) & is_json(document)


def get_first_member(document: Column, name: str) -> Column:
    """Extract the first non-null top-level member called `name` from valid JSON.

    Strings are returned as is and other values as compact JSON. Numbers keep their original formatting,
    and lone surrogates (e.g. from a truncated emoji) become U+FFFD.
    """
    sanitized = regexp_replace(
        document, _UP_TO_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    # Quote numbers so the parser cannot round them. A colon tags the type: 12.5 becomes "12.5:" and "a" becomes ":a".
    tagged = regexp_replace(
        sanitized, rf'"({_STRING_CONTENT})"|(-?\d[\d.eE+-]*+)', '"$2:$1"'
    )
    member = get_json_object(tagged, f"$[':{name}']")
    return regexp_replace(
        member,
        rf'(?s)\A([^{{\[:]*+):(.*)|("):({_STRING_CONTENT}")|"([^:]++):"',
        "$1$2$3$4$5",
    )


def as_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_number(value: Column) -> Column:
    """Return the variant's value if it is a JSON number, otherwise null."""
    return when(_type_name(value).isin(*_NUMBER_TYPES), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast the variant to int if it equals an integer (1, 1.0, true), otherwise return null ("1", 0.5)."""
    int_value = value.try_cast("int")
    is_numeric = _type_name(value).isin("BOOLEAN", *_NUMBER_TYPES)
    return when(is_numeric & (int_value == value.try_cast("double")), int_value)


def _type_name(value: Column) -> Column:
    return substring_index(schema_of_variant(value), "(", 1)
