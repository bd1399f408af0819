"""Lossless parsing of CSV text into records and fields.

Spark's CSV reader assumes one header for all files, cannot distinguish missing fields from empty
ones and rewrites CRLF inside quotes. All three limitations matter for files from multiple sources.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewheel.functions.characters import trim

# A quote is special only at the start of a field. Empty lines do not match as records.
FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
RECORD = rf"(?:\A\ufeff)?+(?![\r\n]|\z)({FIELD}(?:,{FIELD})*+)"
QUOTED_TAIL = r'(?:[^"]++|"")*+"'
CLOSED_FIELD = rf'(?:"{QUOTED_TAIL}|(?!"))[^,]*+'
MAX_SLICE_LENGTH = 2**30


def leaves_quote_open(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether the line ends inside a quoted field, given whether it starts inside one."""
    first_field = f"{QUOTED_TAIL}[^,]*+" if starts_in_quotes else CLOSED_FIELD
    is_closed = line.rlike(rf"\A{first_field}(?:,{CLOSED_FIELD})*+\z")
    return F.when(line.contains('"'), ~is_closed).otherwise(starts_in_quotes)


def header_record(csv_text: Column) -> Column:
    """Return the raw header record, or an empty string if the file has no records."""
    return F.regexp_extract(csv_text, RECORD, 1)


def body_records(csv_text: Column) -> Column:
    """Return the raw records after the header."""
    return F.slice(
        F.regexp_extract_all(csv_text, F.lit(RECORD), 1), 2, MAX_SLICE_LENGTH
    )


def field_count(record: Column) -> Column:
    """Count the fields of a record."""
    return F.size(_extract_raw_fields(record))


def fields(record: Column) -> Column:
    """Return the unquoted values of a record. An empty field is null; nothing is trimmed."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(is_quoted, unescaped)
            .otherwise(field)
        )

    return F.transform(_extract_raw_fields(record), unquote)


def format_record(values: Column) -> Column:
    """Format strings as a CSV record, quoting only where needed. Null becomes an empty field."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)

    return F.array_join(F.transform(values, quote_if_needed), ",", "")


def column_name(header_field: Column) -> Column:
    """Trim and lowercase a header field, and replace each space with an underscore."""
    return F.replace(
        F.lower(trim(F.coalesce(header_field, F.lit("")))), F.lit(" "), F.lit("_")
    )


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), 1)
