"""Expressions that extract one column from a CSV document with a header row.

Spark's CSV source applies one schema to all files by position and expects one kind of line ending per file.
The dumps have different schemas and mix LF, CRLF and CR, so they are parsed with regular expressions instead.
Quoted fields may contain commas, line breaks and doubled quotes; backslashes are literal. All quantifiers are
possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+[^,\n]*+'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_REST_OF_RECORD = rf"(?:,{_FIELD})*+(?:\n|\z)"


def normalize(document: Column | str) -> Column:
    """Strip the byte-order mark and convert all line endings to LF, including those inside fields."""
    return regexp_replace(ltrim(document, lit("\N{BYTE ORDER MARK}")), r"\r\n?", "\n")


def first_record(records: Column | str) -> Column:
    """Return the first raw record, including its line ending."""
    return regexp_extract(records, rf"\A{_FIELD}{_REST_OF_RECORD}", 0)


def after_first_record(records: Column | str) -> Column:
    return substr(records, length(first_record(records)) + 1)


def ends_inside_quoted_field(lines: Column) -> Column:
    """Check whether the text ends inside a quoted field. Expects complete lines starting at a record boundary."""
    return ~lines.rlike(rf"\A(?:{_CLOSED_FIELD}[,\n])*+\z")


def unquote(field: Column) -> Column:
    """Unquote a raw field and unescape doubled quotes. Text after the closing quote is kept."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*)'
    unescaped = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(unescaped, regexp_extract(field, pattern, 2))
    ).otherwise(field)


def column_index(document: Column | str, name: str) -> Column:
    """Return the zero-based index of the last header field matching `name`, or null if there is none."""
    fields = regexp_extract_all(
        concat(lit(","), first_record(document)), lit(rf"\G,({_FIELD})"), 1
    )
    return array_max(
        transform(fields, lambda field, index: when(unquote(field) == name, index))
    )


def fields_at(records: Column | str, index: Column) -> Column:
    """Extract the raw field at `index` from every record. Records with too few fields yield an empty string."""
    skip_fields = concat(lit(f"(?:{_FIELD},){{"), index.cast("string"), lit("}+"))
    pattern = concat(
        lit(r"\G(?:"), skip_fields, lit(f"({_FIELD})|{_FIELD}){_REST_OF_RECORD}")
    )
    return regexp_extract_all(records, pattern, 1)


def drop_empty_cells(fields: Column) -> Column:
    """Drop fields whose unquoted value is empty. Whitespace-only fields are kept."""
    return F.filter(fields, lambda field: ~field.isin("", '"', '""'))
