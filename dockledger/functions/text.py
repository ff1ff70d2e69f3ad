"""String predicates and conversions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    concat,
    create_map,
    from_json,
    json_array_length,
    lit,
    nullif,
    regexp_replace,
    size,
    sort_array,
    trim,
    try_element_at,
    upper,
    when,
)

from dockledger.functions import ColumnOrName, as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UP_TO_NEXT_JSON_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
_WRAPPED_JSON_NUMBER = r'\[0,"(-?\d[^"]*+)"\]'


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as non-empty; the result is never null."""
    return coalesce(as_column(text) != "", lit(False))


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or contains only Unicode whitespace."""
    return as_column(text).rlike(r"(?U)\A\s*+\z")


def upper_trim(text: ColumnOrName) -> Column:
    """Trim and uppercase a string to normalize manually entered names for comparison."""
    return upper(trim(text))


def contains_ignore_case(text: ColumnOrName, substring: str) -> Column:
    return upper(text).contains(upper(lit(substring)))


def decode_codes(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label. Unknown codes and nulls pass through unchanged."""
    lookup = create_map(*(lit(text) for pair in labels.items() for text in pair))
    return coalesce(try_element_at(lookup, as_column(code)), code)


def flag_label(condition: Column, true_label: str, false_label: str) -> Column:
    """Return `true_label` if the condition is true, or `false_label` if it is false or null."""
    return when(condition, true_label).otherwise(false_label)


def join_sorted_values(values: ColumnOrName, separator: str) -> Column:
    """Concatenate an array's non-null strings in code point order, returning null if there are none."""
    non_null_values = array_compact(values)
    return when(
        size(non_null_values) > 0, array_join(sort_array(non_null_values), separator)
    )


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object using `schema`. Fields are null unless the entire string is one valid object."""
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(is_single_value, from_json(text, schema, _STRICT_JSON))


def extract_json_field(text: ColumnOrName, name: str) -> Column:
    """Extract a field from a JSON object, returning strings unquoted and other values as compact JSON.

    Spark's parser would round fractional numbers to doubles. To preserve precision, each number is wrapped as
    [0,"digits"] before parsing. The wrapper cannot collide with input data because every number is wrapped.
    """
    wrapped_text = regexp_replace(text, _UP_TO_NEXT_JSON_NUMBER, '$1[0,"$2"]')
    parsed, wrapped = (
        parse_json_object(source, f"{name} string")[name]
        for source in (text, wrapped_text)
    )
    return when(
        parsed != wrapped, regexp_replace(wrapped, _WRAPPED_JSON_NUMBER, "$1")
    ).otherwise(parsed)
