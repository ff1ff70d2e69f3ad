"""Parsing and normalization of numeric strings. IDs are normalized as strings and never cast to double."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    split,
    transform,
    when,
)

from dockledger.functions import ColumnOrName, as_column

QUANTITY = "decimal(28,10)"
TOTAL_TYPE = "decimal(38,10)"
# Spark reduces the scale by one when adding or subtracting totals, unless they have a spare digit of precision.
ADDABLE_TOTAL_TYPE = "decimal(37,10)"

# Expanding a longer exponent would produce megabyte-sized strings and could exceed the row size limit.
EXPONENT_DIGITS = 6

_INTEGER = r"\A[+-]?\d++\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_PLAIN_DECIMAL = r"\A-?[1-9]\d*+\.\d*+\z"


def is_number(text: ColumnOrName) -> Column:
    """Check whether the untrimmed string is a number with an optional sign, decimal point and exponent."""
    return as_column(text).rlike(_NUMBER)


def parse_number(text: ColumnOrName, kind: str = "double") -> Column:
    """Parse a string as a double or decimal, returning null if it is not numeric or does not fit the type."""
    return when(is_number(text), as_column(text).try_cast(kind))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer as a bigint, returning null on invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_exact_decimal(text: ColumnOrName, kind: str) -> Column:
    """Parse a string as decimal type `kind`, returning null if the cast would lose precision."""

    def significant_digits(number: ColumnOrName) -> Column:
        return btrim(regexp_replace(number, r"[+.-]|[eE].*", ""), lit("0"))

    value = parse_number(text, kind)
    return when(
        significant_digits(text) == significant_digits(value.cast("string")), value
    )


def parse_rounded_integer(text: ColumnOrName) -> Column:
    """Parse a number as a bigint with half-even rounding, returning null on invalid input or overflow.

    Only values with one decimal place can be ties. All others are cast directly to avoid double rounding.
    """
    tenths = parse_exact_decimal(text, "decimal(21,1)")
    rounded = coalesce(bround(tenths), parse_number(text, "decimal(20,0)"))
    return coalesce(parse_integer(text), rounded.try_cast("bigint"))


def strip_trailing_zeros(decimal_text: Column) -> Column:
    """Strip trailing zeros, e.g. '12.50' to '12.5' and '12.0' to '12'. The input must contain a decimal point."""
    return rtrim(rtrim(decimal_text, lit("0")), lit("."))


def plain_number(text: ColumnOrName, exponent_digits: int = EXPONENT_DIGITS) -> Column:
    """Normalize float-formatted strings to plain notation: '12.0' and '1.2E1' become '12'.

    Only numbers with a decimal point are rewritten, so codes such as '007' and '1E5' are preserved. Numbers
    whose exponent has more than `exponent_digits` digits are also left unchanged.
    """
    text = as_column(text)
    decimal_pattern = (
        rf"\A[+-]?(?:\d++\.\d*+|\.\d++)(?:[eE][+-]?0*\d{{1,{exponent_digits}}})?\z"
    )
    return (
        when(~text.contains("."), text)
        .when(text.rlike(_PLAIN_DECIMAL), strip_trailing_zeros(text))
        .when(text.rlike(decimal_pattern), _expand_scientific_notation(text))
        .otherwise(text)
    )


def _expand_scientific_notation(number: Column) -> Column:
    """Zero-pad the digits, shift the decimal point by the exponent, then strip redundant zeros.

    Using a higher-order function splits the number only once and keeps this rare case out of codegen. For a
    table with ten ID columns, the generated code would otherwise be too large for the JVM to compile.
    """

    def shift_decimal_point(parts: Column) -> Column:
        integer_part = parts[0]
        fraction = parts[1]
        exponent = parts[2].cast("int")
        pad_length = F.abs(exponent) + 1
        padding = repeat(lit("0"), pad_length)
        point_position = pad_length + length(integer_part) + exponent + 1
        return overlay(
            concat(padding, integer_part, fraction, padding),
            lit("."),
            point_position,
            0,
        )

    unsigned = concat(ltrim(number, lit("+-")), lit("e0"))
    digits = transform(array(split(unsigned, "[.eE]")), shift_decimal_point)[0]
    sign = regexp_extract(number, r"\A(-)[0.]*[1-9]", 1)
    return concat(sign, strip_trailing_zeros(regexp_replace(digits, r"\A0+(?=\d)", "")))


def total(quantity: ColumnOrName) -> Column:
    """Aggregate to an exact decimal sum, defaulting to 0 when there are no non-null values."""
    return coalesce(F.sum(quantity), lit(0)).cast(TOTAL_TYPE)
