"""Column expressions for message text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

from moderato import defaults

# Unicode White_Space plus U+001C to U+001F: the 29 code points that Python's str.strip() removes.
# Spark's plain trim() removes U+0020 only.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

WORD_PATTERN = r"\p{L}+"


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or all whitespace. Stops scanning at the first non-whitespace character."""
    return ltrim(text, lit(WHITESPACE)) == ""


def preview(text: Column | str, length: int = defaults.PREVIEW_LENGTH) -> Column:
    """Truncate the text to `length` code points for display. Classification always uses the full text."""
    return substring(text, 1, length)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 hash of the exact text, used as a fixed-size key in shuffles and state."""
    return unhex(sha2(text, 256))


def tokenize(text: Column | str) -> Column:
    """Lowercase the text and split it into tokens of consecutive letters."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
