"""Parse a raw extract into typed columns according to a mart definition."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from dockledger import defaults
from dockledger.functions import numbers, times
from dockledger.functions.rules import EXPORT_ORDER_TYPE
from dockledger.functions.text import is_non_empty
from dockledger.operators import columns
from dockledger.operators.cleansing import as_text, clean_name
from dockledger.session import run_concurrently
from dockledger.sources.files import write_parquet
from dockledger.sources.schemas import EXTRACT_COLUMNS


@dataclass(frozen=True)
class MartSettings:
    """Configuration for a mart refresh.

    `as_of` is in local time and defaults to now. With `all_or_nothing`, any rejected row raises an error
    and leaves the existing mart unchanged.
    """

    as_of: datetime | None = None
    zone: str = defaults.ZONE
    exempt_order_type: str = EXPORT_ORDER_TYPE
    all_or_nothing: bool = False

    def __post_init__(self):
        if self.as_of is None:
            object.__setattr__(self, "as_of", times.local_now(self.zone))

    @property
    def today(self) -> date:
        return self.as_of.date()


@dataclass(frozen=True)
class ColumnType:
    """Parsing rule for a string column, given the local time zone.

    An invalid value becomes null or, if `strict` is set, causes the row to be rejected.
    """

    read: Callable[[Column, str], Column]
    temporal: bool = False
    strict: bool = False


TEXT = ColumnType(lambda text, zone: numbers.plain_number(text))
NUMBER = ColumnType(lambda text, zone: numbers.parse_number(text))
INTEGER = ColumnType(lambda text, zone: numbers.parse_rounded_integer(text))
DAY = ColumnType(lambda text, zone: times.parse_day(text), temporal=True)
ISO_DAY = ColumnType(lambda text, zone: times.parse_iso_day(text), temporal=True)
DAY_FIRST_TIME = ColumnType(
    lambda text, zone: times.parse_day_first_time(text), temporal=True
)
SHORT_TIME = ColumnType(lambda text, zone: times.parse_short_time(text), temporal=True)
STRICT_SHORT_TIME = ColumnType(SHORT_TIME.read, temporal=True, strict=True)
STRICT_ISO_TIME = ColumnType(times.parse_iso_time, temporal=True, strict=True)


@dataclass(frozen=True)
class Mart:
    """Rules for transforming a report extract into a mart. Unlisted columns pass through unchanged.

    `labels` sets the column names in the output files. Returned DataFrames use the normalized form of
    each label, so 'Inventory Organization' becomes inventory_organization.
    """

    report: str
    types: Mapping[str, ColumnType]
    dropped: tuple[str, ...] = ()
    labels: Mapping[str, str] = field(default_factory=dict)
    derive: Callable[[DataFrame, MartSettings], DataFrame] = lambda df, settings: df

    @property
    def strict_columns(self) -> list[str]:
        return [name for name, col_type in self.types.items() if col_type.strict]

    def split(
        self, extract_df: DataFrame, settings: MartSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Return the parsed valid rows with column labels applied, and the raw rejected rows with `failing_column`."""
        raw_df = self._checked_text(extract_df)
        parsed_cols = {
            name: col_type.read(col(name), settings.zone)
            for name, col_type in self.types.items()
        }
        strict_cols = struct(
            *(parsed_cols[name].alias(name) for name in self.strict_columns)
        )
        parsed_cols.update({name: col("_strict")[name] for name in self.strict_columns})
        parse_errors = (
            when(is_non_empty(name) & parsed_cols[name].isNull(), name)
            for name in self.strict_columns
        )
        failing_column = coalesce(*parse_errors, lit(None).cast("string"))

        df = (
            raw_df.select("*", columns.prevent_filter_pushdown(_strict=strict_cols))
            if self.strict_columns
            else raw_df
        )
        valid_df = (
            df.filter(failing_column.isNull())
            .withColumns(parsed_cols)
            .drop("_strict")
            .transform(columns.drop_columns, self.dropped)
            .transform(self.derive, settings)
            .transform(columns.rename_columns, self.labels)
        )
        rejected_df = df.filter(failing_column.isNotNull()).withColumn(
            "failing_column", failing_column
        )
        return valid_df, rejected_df.drop("_strict")

    def publish(
        self, extract_df: DataFrame, folder: str, settings: MartSettings
    ) -> tuple[DataFrame, DataFrame]:
        """Overwrite `<folder>/marts/<report>` and its quarantine; return the published and rejected rows."""
        valid_df, rejected_df = self.split(extract_df, settings)
        if settings.all_or_nothing and (row := rejected_df.first()):
            raise ValueError(
                f"extract {self.report}: {row.failing_column} is no time: {row[row.failing_column]!r}"
            )
        write_mart = partial(write_parquet, valid_df, f"{folder}/marts/{self.report}")
        if self.strict_columns:
            write_rejected = partial(
                write_parquet, rejected_df, f"{folder}/quarantine/{self.report}"
            )
            mart_df, rejected_df = run_concurrently(
                extract_df.sparkSession, write_mart, write_rejected
            )
        else:
            mart_df = write_mart()
        normalized_names = {label: clean_name(label) for label in self.labels.values()}
        return columns.rename_columns(mart_df, normalized_names), rejected_df

    def _checked_text(self, extract_df: DataFrame) -> DataFrame:
        """Validate and reorder the extract's columns, casting already typed parser inputs back to strings."""
        expected_columns = list(EXTRACT_COLUMNS[self.report])
        extract_df = columns.lowercase_names(extract_df)
        columns.require_columns(extract_df, expected_columns, f"extract {self.report}")
        string_casts = {
            name: partial(as_text, kind=extract_df.schema[name].dataType)
            for name, dtype in extract_df.dtypes
            if name in self.types and dtype != "string"
        }
        return columns.reorder_columns(
            columns.transform_columns(extract_df, string_casts), expected_columns
        )
