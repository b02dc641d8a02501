"""Text and number parsing as native Spark expressions.

Spark's trim() strips only the ASCII space and its \\s class is ASCII, so
white space here is an explicit class that also covers no-break and other
Unicode spaces. The same class is valid in Java regex and in RE2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: ASCII controls, Unicode separators (Z*), NEL and the
# information separators that Python's str.isspace also accepts.
WS_CLASS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
_TRIM_PATTERN = rf"^{WS_CLASS}+|{WS_CLASS}+$"

# A plain decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Accepted posting-time shapes: date; date and time; ISO date-time with an
# optional fraction and an optional 'Z' or numeric offset.
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(( [0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"|(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?))?$"
)


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (NULL stays NULL)."""
    return F.regexp_replace(col, _TRIM_PATTERN, "")


def trim_or_empty(col: Column) -> Column:
    """Trimmed text with NULL as ''."""
    return F.coalesce(trim_ws(col), F.lit(""))


def collapse_ws(col: Column) -> Column:
    """Replace every run of white space with one space."""
    return F.regexp_replace(col, f"{WS_CLASS}+", " ")


def parse_decimal(col: Column) -> Column:
    """Trimmed text read as a decimal number; anything else gives NULL.

    Thousands separators, words and 'NaN' are rejected on purpose.
    """
    t = trim_ws(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_posting_time(col: Column) -> Column:
    """Parse a posting time to a UTC timestamp, each value on its own.

    Accepts 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' (UTC) and ISO 8601
    date-times with an optional fraction and 'Z' or a numeric offset.
    Anything else, including impossible dates, gives NULL.
    """
    t = trim_ws(col)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp"))


def title_case_runs(col: Column) -> Column:
    """Upper-case the first letter of each run of letters, lower-case the rest.

    Other characters are kept as they are: 'ui/ux designer' -> 'Ui/Ux Designer'.
    """
    pieces = F.regexp_extract_all(col, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))
        ).otherwise(p),
    )
    return F.array_join(fixed, "")


def utc_week_start(ts: Column) -> Column:
    """The Monday 00:00 UTC that starts the week of a timestamp."""
    return F.date_trunc("week", ts)
