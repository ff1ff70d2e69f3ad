"""Loader cleansing: normalize and deduplicate column names, cast values to strings, convert placeholders to null."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    btrim,
    col,
    concat,
    get,
    isnan,
    lit,
    lower,
    replace,
    sequence,
    size,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from dockledger.functions import ColumnOrName
from dockledger.functions.numbers import plain_number, strip_trailing_zeros
from dockledger.functions.text import is_blank
from dockledger.functions.times import exact_text, instant_as_utc

# Applied in order to the lowercased column name. _x0020_ is an XML-escaped space.
NAME_REPLACEMENTS = ((" ", "_"), ("_x0020_", ""), ("-", "_"))

# String representations of missing values produced by pandas.
NULL_PLACEHOLDERS = ("nan", "None", "NaT")

TimeFormat = Callable[[Column], Column]


def clean_name(name: str) -> str:
    name = name.lower()
    for old, new in NAME_REPLACEMENTS:
        name = name.replace(old, new)
    return name.strip("_")


def deduplicate_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Resolve case-insensitive name collisions left to right by appending the lowest unused suffix (_1, _2, ...)."""
    seen = set(map(str.lower, taken))
    unique_names = []
    for name in names:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(unique_names[-1].lower())
    return unique_names


def clean_header(header: ColumnOrName) -> Column:
    """Apply the `clean_name` and `deduplicate_names` rules to an array column of header names."""

    def normalize_name(name: Column) -> Column:
        name = lower(name)
        for old, new in NAME_REPLACEMENTS:
            name = replace(name, lit(old), lit(new))
        return btrim(name, lit("_"))

    def append_unique(acc: Column, name: Column) -> Column:
        suffixes = sequence(lit(1), size(acc)).cast("array<string>")
        available = array_except(
            F.transform(suffixes, lambda n: concat(name, lit("_"), n)), acc
        )
        return array_append(
            acc, when(array_contains(acc, name), get(available, 0)).otherwise(name)
        )

    return aggregate(
        F.transform(header, normalize_name),
        array().cast("array<string>"),
        append_unique,
    )


def as_text(
    value: Column, kind: DataType, time_format: TimeFormat = exact_text
) -> Column:
    """Convert a column of any type to string: numbers without exponents, timestamps in UTC, NaN as null."""
    if isinstance(kind, StringType):
        return value
    if isinstance(kind, DecimalType) and kind.scale > 0:
        # try_cast avoids scientific notation even in sessions where cast would use it.
        return strip_trailing_zeros(value.try_cast("string"))
    if isinstance(kind, (FloatType, DoubleType)):
        return when(~isnan(value), plain_number(value.cast("string")))
    if isinstance(kind, TimestampNTZType):
        return time_format(value)
    if isinstance(kind, TimestampType):
        return time_format(instant_as_utc(value))
    if isinstance(kind, BinaryType):
        return F.hex(value)
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return to_json(value)
    return value.cast("string")


def placeholders_to_null(text: Column) -> Column:
    """Replace blank strings and exact placeholder matches with null. Other values are not trimmed."""
    return when(~(text.isin(*NULL_PLACEHOLDERS) | is_blank(text)), text)


def cast_to_strings(df: DataFrame, time_format: TimeFormat = exact_text) -> DataFrame:
    """Cast every column to string, preserving column names."""
    return _transform_columns(
        df, df.columns, lambda value, field: as_text(value, field.dataType, time_format)
    )


def cleanse(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean all column names and values in one projection, except for the metadata columns in `keep`."""

    def clean_value(value: Column, field: StructField) -> Column:
        if field.name in keep:
            return value
        if isinstance(field.dataType, StringType):
            return placeholders_to_null(value)
        return as_text(value, field.dataType)

    cleaned_names = iter(
        deduplicate_names(
            (clean_name(name) for name in df.columns if name not in keep), keep
        )
    )
    return _transform_columns(
        df,
        [name if name in keep else next(cleaned_names) for name in df.columns],
        clean_value,
    )


def _transform_columns(
    df: DataFrame,
    names: Sequence[str],
    transform: Callable[[Column, StructField], Column],
) -> DataFrame:
    """Transform and rename columns by position, since a query result may have duplicate column names."""
    aliases = [f"c{position}" for position in range(len(names))]
    exprs = (
        transform(col(alias), field).alias(name)
        for alias, field, name in zip(aliases, df.schema, names)
    )
    return df.toDF(*aliases).select(*exprs)
