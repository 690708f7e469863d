"""Job schedule and date helpers. All times in the library are shop-local and timezone-naive."""

from datetime import date, datetime, time
from zoneinfo import ZoneInfo

NIGHTLY_RUN_TIME = time(22, 5)
MONTH_CLOSE_TIME = time(9, 0)
HOURS_PER_WEEK = 7 * 24

# Jobs never read the system clock, so reruns are deterministic. These defaults apply when the
# caller omits the run time; the CLI always passes one.
DEFAULT_DAY = date(2024, 8, 1)
DEFAULT_RUN_TIME = datetime.combine(DEFAULT_DAY, NIGHTLY_RUN_TIME)
DEFAULT_CLOSE_TIME = datetime.combine(DEFAULT_DAY, MONTH_CLOSE_TIME)
DEFAULT_LOAD_TIME = datetime.combine(date(2024, 8, 31), NIGHTLY_RUN_TIME)
DEFAULT_FIRST_MONTH = "2023-01"


def get_local_now(zone: str) -> datetime:
    """Return the current time in an IANA time zone as a naive datetime, truncated to seconds."""
    return datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def month_index(day: date) -> int:
    """Return the number of months since January of year 0; consecutive months differ by one."""
    return day.year * 12 + day.month - 1


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months after ``day``."""
    year, month = divmod(month_index(day) + offset, 12)
    return date(year, month + 1, 1)


def month_key(day: date, offset: int = 0) -> str:
    """Return the ``yyyy-MM`` key of the month ``offset`` months after ``day``."""
    return f"{month_start(day, offset):%Y-%m}"


def get_close_time(day: date, offset: int = 0) -> datetime:
    """Return the time at which the close runs in the month ``offset`` months after ``day``."""
    return datetime.combine(month_start(day, offset), MONTH_CLOSE_TIME)
