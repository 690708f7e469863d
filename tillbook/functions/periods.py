"""Date and time expressions over shop-local timestamps, independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    datediff,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    regexp_like,
    substring,
    to_date,
    when,
)

from tillbook.clock import MONTH_CLOSE_TIME

_REFERENCE_MONDAY = date(2024, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """A literal time without a zone; ``lit`` would shift it by the zone of the machine."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"expected a shop-local time without a zone, got {timestamp}")
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def month(day: Column | str) -> Column:
    """Return the ``yyyy-MM`` key of a date."""
    return substring(to_date(day).cast("string"), 1, 7)


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0; consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def parse_month(key: Column | str) -> Column:
    """Parse a ``yyyy-MM`` key into a :func:`month_number`, or null if the key is invalid."""
    is_valid = regexp_like(key, lit(r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"))
    year = substring(key, 1, 4)
    month_of_year = substring(key, 6, 2)
    return when(is_valid, year.try_cast("int") * 12 + month_of_year.try_cast("int") - 1)


def month_name(month_index: Column) -> Column:
    """Format a :func:`month_number` as a ``yyyy-MM`` key."""
    year = floor(month_index / 12)
    month_of_year = month_index % 12 + 1
    return concat_ws(
        "-",
        lpad(year.cast("string"), 4, "0"),
        lpad(month_of_year.cast("string"), 2, "0"),
    )


def week_index(day: Column | str, reference_monday: date = _REFERENCE_MONDAY) -> Column:
    """Return whole weeks from ``reference_monday`` to ``day``; negative for earlier dates."""
    return floor(datediff(day, lit(reference_monday)) / 7).cast("int")


def at_time(day: Column, time_of_day: time) -> Column:
    """Combine a date and a time of day into a timestamp."""
    return day.cast("timestamp_ntz") + _interval_since_midnight(time_of_day)


def last_cutoff_date(timestamp: Column | str, cutoff_time: time) -> Column:
    """Return the date of the latest daily ``cutoff_time`` strictly before ``timestamp``."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return to_date(
        timestamp
        - _interval_since_midnight(cutoff_time)
        - expr("INTERVAL 1 MICROSECOND")
    )


def closing_month(received_at: Column | str) -> Column:
    """Return the :func:`month_number` of the month whose close covers ``received_at``."""
    return month_number(last_cutoff_date(received_at, MONTH_CLOSE_TIME))


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to integer microseconds since 1970-01-01, preserving sort order."""
    elapsed = seconds_between(
        timestamp_ntz_literal(datetime(1970, 1, 1)), col(timestamp_col)
    )
    return (elapsed * 1_000_000).cast("bigint")


def _interval_since_midnight(time_of_day: time) -> Column:
    return expr(f"INTERVAL '{time_of_day:%H:%M:%S}' HOUR TO SECOND")
