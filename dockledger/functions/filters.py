"""Time windows and user-supplied filters. Arguments are passed as literals, which prevents SQL injection."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit

from dockledger.functions import ColumnOrName, as_column
from dockledger.functions.times import (
    as_datetime,
    day_of,
    instant_literal,
    month_of,
    time_literal,
)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class TimeWindow:
    """A UTC time interval. The factory methods implement the four boundary conventions used by reports."""

    start: datetime
    end: datetime
    includes_end: bool

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError(
                f"the window ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def half_open(cls, start: date, end: date) -> "TimeWindow":
        """Create a window from `start` (inclusive) to `end` (exclusive)."""
        return cls(as_datetime(start), as_datetime(end), includes_end=False)

    @classmethod
    def closed(cls, start: date, end: date) -> "TimeWindow":
        """Create a window with inclusive bounds. If `end` is a date, the window ends at 00:00 on that date."""
        return cls(as_datetime(start), as_datetime(end), includes_end=True)

    @classmethod
    def whole_days(cls, first_day: date, last_day: date) -> "TimeWindow":
        """Create a window of full days from `first_day` through `last_day`."""
        return cls.half_open(first_day, last_day + ONE_DAY)

    @classmethod
    def through_next_midnight(cls, first_day: date, last_day: date) -> "TimeWindow":
        """Create a window of full days that also includes 00:00 on the day after `last_day`."""
        return cls.closed(first_day, last_day + ONE_DAY)

    def covers(self, timestamp: ColumnOrName, *, zoned: bool = False) -> Column:
        """Check whether a timestamp is in the window. Set `zoned` for TIMESTAMP_LTZ columns.

        The column is compared directly to allow predicate pushdown.
        """
        to_literal = instant_literal if zoned else time_literal
        timestamp = as_column(timestamp)
        start = to_literal(self.start)
        end = to_literal(self.end)
        return (timestamp >= start) & (
            timestamp <= end if self.includes_end else timestamp < end
        )

    def touches(self, day: ColumnOrName) -> Column:
        """Check whether a calendar day overlaps the window."""
        return as_column(day).between(
            *(day_of(time_literal(bound)) for bound in self._edge_days())
        )

    def days(self) -> list[date]:
        """Return the dates that overlap the window."""
        first, last = self._edge_days()
        return [first + n * ONE_DAY for n in range((last - first).days + 1)]

    def _edge_days(self) -> tuple[date, date]:
        return (
            self.start.date(),
            (self.end if self.includes_end else self.end - timedelta.resolution).date(),
        )


ALL_TIME = TimeWindow.closed(datetime.min, datetime.max)


def like(text: ColumnOrName, pattern: str) -> Column:
    """Match a case-sensitive SQL LIKE pattern, treating % and _ as wildcards and backslashes as literals."""
    return as_column(text).like(pattern.replace("\\", "\\\\"))


def not_like(text: ColumnOrName, pattern: str) -> Column:
    return ~like(text, pattern)


def equals(column: ColumnOrName, value: Any) -> Column:
    return as_column(column) == value


def one_of(column: ColumnOrName, values: Any) -> Column:
    return as_column(column).isin([values] if isinstance(values, str) else list(values))


def combine_optional_filters(
    *filters: tuple[str, Callable[[str, Any], Column], Any]
) -> Column:
    """Combine (column, operator, value) filters with AND, skipping those whose value is None or empty."""
    predicates = (
        op(column, value)
        for column, op, value in filters
        if value not in (None, "", (), [])
    )
    return reduce(and_, predicates, lit(True))


def is_different_month(left: ColumnOrName, right: ColumnOrName) -> Column:
    return month_of(left) != month_of(right)
