"""Parse the string cells of a hand-edited sheet. Blank or malformed values become null.

Each parser takes a column name. None depends on the session time zone or ANSI mode, and a parsed
value never depends on other rows. The expressions are deliberately short: codegen parses all of a
scan's cells in one method, and the JVM does not JIT-compile methods larger than 8 kB.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

NUMBER = "decimal(14,4)"

# Accepted cell formats, as Java regexes. With (?U), \s matches Unicode White_Space.
_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"
_DIGITS = r"(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)"
_NUMBER_PATTERN = (
    rf"[+-]?(?:{_DIGITS}(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?0*[0-9]{{1,4}})?"
)
_YEAR = r"((?:19|20)[0-9]{2})"
_DAY_FIRST_DATE = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/{_YEAR}"
_DAY_FIRST_TIME = r"( [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"
_ISO_DATE = rf"{_YEAR}-([0-9]{{2}})-([0-9]{{2}})"
_ISO_TIME = r"( [0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?"


def text(name: str) -> Column:
    """Trim surrounding whitespace, preserving case, accents and inner spaces."""
    col = _quote_identifier(name)
    # Fast path: almost all IDs are ASCII and already trimmed, so they can skip the regex.
    is_trimmed_ascii = f"length({col}) = octet_length({col}) AND least({col}, substr({col}, -1)) >= '!'"
    return expr(
        f"if({is_trimmed_ascii}, {col}, regexp_substr({col}, r'{_TEXT_PATTERN}'))"
    )


def number(name: str) -> Column:
    """Parse a decimal below 10^10 with scale 4. Commas are valid only as thousands separators."""
    col = _quote_identifier(name)
    # Digits and decimal points are safe to cast directly. Validate anything else, because the cast
    # also accepts non-ASCII digits, control characters and exponents that take minutes to round.
    validated = rf"replace(regexp_extract({col}, r'(?U)\A\s*+({_NUMBER_PATTERN})\s*+\z', 1), ',')"
    return expr(f"try_cast(if({col} RLIKE '[^0-9.]', {validated}, {col}) AS {NUMBER})")


def format_decimal(value: Column) -> Column:
    """Format a decimal without trailing zeros. The result round-trips through :func:`number`."""
    return regexp_replace(value.cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")


def timestamp(name: str) -> Column:
    """Parse ``d/M/yyyy[ H:mm[:ss]]`` or ``yyyy-MM-dd[ HH:mm[:ss]]``, for years 1900 to 2099."""
    pattern = f"{_DAY_FIRST_DATE}{_DAY_FIRST_TIME}|{_ISO_DATE}{_ISO_TIME}"
    # The unmatched format's capture groups are empty, so both formats yield year-month-day.
    return _parse_as_iso(name, pattern, "$3$5-$2$6-$1$7$4$8", "timestamp_ntz")


def date(name: str) -> Column:
    """Parse a ``d/M/yyyy`` date, for years 1900 to 2099."""
    return _parse_as_iso(name, _DAY_FIRST_DATE, "$3-$2-$1", "date")


def _parse_as_iso(
    name: str, input_pattern: str, replacement: str, data_type: str
) -> Column:
    """Convert a cell to ISO format and cast it. Non-matching values reduce to dashes, then null."""
    pattern = rf"(?Us)\A\s*+(?:{input_pattern})\s*+\z|\A.+"
    return expr(
        f"try_cast(regexp_replace({_quote_identifier(name)}, r'{pattern}', '{replacement}') AS {data_type})"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
