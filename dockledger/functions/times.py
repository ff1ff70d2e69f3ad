"""Formatting, parsing and arithmetic for timezone-naive timestamps (TIMESTAMP_NTZ).

Spark's pattern formatter converts naive timestamps through the session time zone, which shifts values
that fall in a daylight saving gap. These functions use casts instead, so their results never depend on
the session time zone.
"""

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    expr,
    from_utc_timestamp,
    lit,
    replace,
    rpad,
    substring,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
)

from dockledger import defaults
from dockledger.functions import ColumnOrName, as_column

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

_EPOCH = date(1970, 1, 1)
_MICROSECONDS_PER_HOUR = 3.6e9


def as_datetime(moment: date) -> datetime:
    """Return a naive datetime. Dates become midnight, and timezone-aware values are converted to UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def local_to_utc(moment: datetime, zone: str) -> datetime:
    """Convert a local datetime in `zone` to naive UTC. Timezone-aware values use their own time zone."""
    return as_datetime(moment.replace(tzinfo=moment.tzinfo or ZoneInfo(zone)))


def local_now(zone: str) -> datetime:
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None)


def local_today(zone: str = defaults.ZONE) -> date:
    return local_now(zone).date()


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the month of `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def time_literal(moment: date) -> Column:
    return expr(f"TIMESTAMP_NTZ '{as_datetime(moment).isoformat(' ')}'")


def instant_literal(utc: date) -> Column:
    return expr(f"TIMESTAMP_LTZ '{as_datetime(utc).isoformat(' ')}Z'")


def instant_as_utc(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_LTZ to a TIMESTAMP_NTZ in UTC."""
    return time_literal(_EPOCH) + unix_micros(instant) * expr(
        "INTERVAL '0.000001' SECOND"
    )


def local_time(utc: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in `zone`, truncated to seconds.

    from_utc_timestamp resolves the time zone once per task, whereas convert_timezone does so for every row.
    """
    seconds_since_year_one = (as_column(utc) - time_literal(date.min)).cast("bigint")
    instant = timestamp_seconds(
        seconds_since_year_one - (_EPOCH - date.min) // timedelta(seconds=1)
    )
    return instant_as_utc(from_utc_timestamp(instant, zone))


def day_of(moment: ColumnOrName) -> Column:
    return as_column(moment).cast("date")


def month_of(moment: ColumnOrName) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day_of(moment), "month")


def months_since(moment: ColumnOrName, start: date) -> Column:
    """Return the calendar month offset from `start`: 0 for the same month, 1 for the next, negative if earlier."""
    day = day_of(moment)
    return (F.year(day) - start.year) * 12 + F.month(day) - start.month


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(day_of(end), day_of(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in fractional hours, negative if `end` is before `start`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(19,6)")
    return (seconds * 1_000_000).cast("double") / _MICROSECONDS_PER_HOUR


def day_text(moment: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd."""
    return day_of(moment).cast("string")


def second_text(moment: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(as_column(moment).cast("string"), ".", 1)


def exact_text(moment: ColumnOrName) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss.SSSSSS, omitting the fractional seconds if they are zero."""
    text = as_column(moment).cast("string")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def format_local_minute(utc: ColumnOrName, zone: str) -> Column:
    """Format a UTC timestamp as yy/MM/dd HH:mm in `zone`, truncating the seconds."""
    text = local_time(utc, zone).cast("string")
    minute_text = substring(text, -len("yy-MM-dd HH:mm:ss"), len("yy-MM-dd HH:mm"))
    return replace(minute_text, lit("-"), lit("/"))


def _parse(
    text: ColumnOrName, pattern: str, kind: str, iso_text: Column | None = None
) -> Column:
    """Cast `text` (or `iso_text`, if provided) to `kind` when `text` fully matches `pattern`.

    Non-matching strings and invalid dates return null.
    """
    text = as_column(text)
    return when(
        text.rlike(rf"\A{pattern}\z"),
        (text if iso_text is None else iso_text).try_cast(kind),
    )


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if invalid."""
    return _parse(text, _DAY, "date")


def parse_short_time(text: ColumnOrName) -> Column:
    """Parse a strict yy/MM/dd HH:mm timestamp in the years 2000 to 2099, returning null if invalid."""
    iso_text = concat(lit("20"), replace(text, lit("/"), lit("-")))
    return _parse(text, r"\d\d/\d\d/\d\d \d\d:\d\d", "timestamp_ntz", iso_text)


def parse_day_first_time(text: ColumnOrName) -> Column:
    """Parse a strict dd/MM/yyyy HH:mm timestamp, returning null if invalid."""
    day, month, year, time_part = (
        substring(text, *span) for span in ((1, 2), (4, 2), (7, 4), (11, 6))
    )
    iso_text = concat(concat_ws("-", year, month, day), time_part)
    return _parse(text, rf"\d\d/\d\d/{_YEAR} \d\d:\d\d", "timestamp_ntz", iso_text)


def _parse_iso_ignoring_offset(text: ColumnOrName) -> Column:
    return _parse(text, rf"{_DAY}(?:{_TIME_OF_DAY}{_OFFSET}?)?", "timestamp_ntz")


def parse_iso_day(text: ColumnOrName) -> Column:
    """Parse the date part of an ISO 8601 date or timestamp, ignoring any UTC offset. Return null if invalid."""
    return day_of(_parse_iso_ignoring_offset(text))


def parse_iso_time(text: ColumnOrName, zone: str) -> Column:
    """Parse an ISO 8601 date or timestamp to local time in `zone`, returning null if invalid.

    Values without a UTC offset are treated as already local.
    """
    instant = _parse(text, f"{_DAY}{_TIME_OF_DAY}{_OFFSET}", "timestamp_ltz")
    return coalesce(
        instant_as_utc(from_utc_timestamp(instant, zone)),
        _parse_iso_ignoring_offset(text),
    )
