"""Parse and format numeric dates with mixed field orders and 12-hour or 24-hour times.

All timestamps are ``timestamp_ntz``. ``to_timestamp`` and ``date_format`` are avoided because
they use the session time zone and shift times that fall in a daylight-saving gap.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import PADDING_PATTERN

# 1678 to 2261, the range of a nanosecond timestamp. This rejects sentinel dates such as 9999-12-31.
_YEAR = r"2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01]"
_MONTH = r"1[0-2]|0?[1-9]"
_DAY = r"[12]\d|3[01]|0?[1-9]"

_SAME_SEPARATOR_TWICE = r"(?=\d++-\d++-|\d++/\d++/)"
_YEAR_FIRST = rf"(?<y1>{_YEAR})[-/](?<m1>{_MONTH})[-/](?<d1>{_DAY})"
_MONTH_FIRST = rf"(?<m2>{_MONTH})[-/](?<d2>{_DAY})[-/](?<y2>{_YEAR})"
_DAY_FIRST = rf"(?<d3>{_DAY})[-/](?<m3>{_MONTH})[-/](?<y3>{_YEAR})"

_CONSISTENT_SEPARATOR = r"(?!(?:0?0|1[3-9]|2\d):\S++ [AaPp])"
_CLOCK = r"(?<clock>(?:[01]?\d|2[0-3]):[0-5]\d)(?:(?<seconds>:[0-5]\d)(?:\.\d++)?)?"
_TIME = rf"[ T]{_CONSISTENT_SEPARATOR}{_CLOCK}(?: [AaPp][Mm])?"

# Capture groups for the two date orders that didn't match are empty.
_ISO_REPLACEMENT = "${y1}${y2}${y3}-${m1}${m2}${m3}-${d1}${d2}${d3} ${clock}${seconds}"

# Two cheap prechecks that let most values skip the full regex.
_ISO_TIMESTAMP_PATTERN = r"\A20\d\d-[01]\d-[0-3]\d [0-2]\d:[0-5]\d:[0-5]\d\z"
_DATE_PRECHECK_PATTERN = r"\d[-/]\d\d?[-/]\d"


def parse_timestamp(cell: Column, *, day_first: bool = False) -> Column:
    """Parse a date and optional time with second precision. Return null for unparseable or invalid dates.

    A leading year always means year-month-day. Otherwise month-first is preferred, or day-first if
    ``day_first`` is set. The other order is the fallback, so 25/04/2024 is 25 April either way.
    """
    preferred, fallback = (
        (_DAY_FIRST, _MONTH_FIRST) if day_first else (_MONTH_FIRST, _DAY_FIRST)
    )
    date_pattern = f"{_SAME_SEPARATOR_TWICE}(?:{_YEAR_FIRST}|{preferred}|{fallback})"
    # The last alternative is a catch-all that leaves every capture group empty, so the cast returns null.
    pattern = (
        rf"\A{PADDING_PATTERN}{date_pattern}(?:{_TIME})?{PADDING_PATTERN}\z|(?s:.++)"
    )
    parsed = F.regexp_replace(
        cell, pattern, _to_numbered_group_refs(_ISO_REPLACEMENT, pattern)
    ).try_cast("timestamp_ntz")
    adjusted = parsed + F.make_dt_interval(hours=_am_pm_hour_offset(cell))
    return F.when(
        cell.rlike(_ISO_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz")
    ).when(cell.rlike(_DATE_PRECHECK_PATTERN), adjusted)


def _to_numbered_group_refs(replacement: str, pattern: str) -> str:
    """Convert named group references to numbered ones, which cost a third less because Java resolves names per value."""
    group_names = re.findall(r"\(\?<(\w+)>", pattern)
    return re.sub(
        r"\{(\w+)\}", lambda match: str(group_names.index(match[1]) + 1), replacement
    )


def _am_pm_hour_offset(cell: Column) -> Column:
    return (
        F.when(~(F.contains(cell, F.lit("M")) | F.contains(cell, F.lit("m"))), 0)
        .when(cell.rlike(r"[ T](?!12:)\d++:\S++ [Pp]"), 12)
        .when(cell.rlike(r"[ T]12:\S++ [Aa]"), -12)
        .otherwise(0)
    )


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as yyyy-MM-dd HH:mm:ss."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def concat_date_time(date: Column, time_of_day: Column) -> Column:
    """Concatenate a date and an HH:mm:ss string with a space, treating nulls as empty strings."""
    return F.concat_ws(
        " ",
        F.coalesce(date.cast("string"), F.lit("")),
        F.coalesce(time_of_day, F.lit("")),
    )


def combine_date_time(date: Column, time_of_day: Column) -> Column:
    """Combine a date and an HH:mm:ss string into a timestamp. Return null if either is null."""
    return F.concat(date.cast("string"), F.lit(" "), time_of_day).try_cast(
        "timestamp_ntz"
    )
