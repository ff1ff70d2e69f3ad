"""Column expressions that split whole CSV documents into records and fields.

Spark's CSV reader requires a single schema for all input, but each report payload has its own header
and must be accepted or rejected as a whole. The regexes use possessive quantifiers, so they match in
linear time and constant stack space regardless of document length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_LINE_END = r"\r?\n"

# A quote is a literal character unless it starts a field.
_LITERAL_QUOTE = r'(?<=[^,\n])"'

_VALID_DOCUMENT = rf'\A(?:[^"]++|{_LITERAL_QUOTE}|{_QUOTED}(?=,|{_LINE_END}|\z))*+\z'
_NEXT_RECORD = (
    rf'\G(?:{_LINE_END})*+((?:[^"\r\n]++|{_LITERAL_QUOTE}|{_QUOTED}|\r(?!\n))++)'
)
_NEXT_FIELD = rf"\G({_QUOTED}|[^,]*+),"


def has_valid_quotes(document: Column) -> Column:
    """Return false if a quoted field is unterminated or has text after its closing quote."""
    return ~document.contains('"') | document.rlike(_VALID_DOCUMENT)


def split_document(document: Column) -> Column:
    """Split a well-formed CSV document into an array of record strings, skipping empty lines."""
    return regexp_extract_all(document, lit(_NEXT_RECORD), 1)


def has_at_most_fields(record: Column, max_fields: Column) -> Column:
    """Check that a record has at most `max_fields` fields. Quotes are parsed only if it has too many commas."""
    commas = octet_length(record) - octet_length(replace(record, lit(",")))
    return (commas < max_fields) | (
        regexp_count(concat(record, lit(",")), lit(_NEXT_FIELD)) <= max_fields
    )


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_FIELD), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
