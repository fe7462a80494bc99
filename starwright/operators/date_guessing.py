"""Parse dates with no declared format by inferring the format of each value.

When :func:`~starwright.functions.datetimes.parse_timestamp` can't parse a value, the time zone and time of
day are extracted, the remainder is rewritten as a numeric date, and parsing is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.datetimes import parse_timestamp
from starwright.functions.text import strip

# English and Spanish month names with their usual abbreviations, from January to December.
MONTH_NAMES = (
    "jan|january|ene|enero",
    "feb|february|febrero",
    "mar|march|marzo",
    "apr|april|abr|abril",
    "may|mayo",
    "jun|june|junio",
    "jul|july|julio",
    "aug|august|ago|agosto",
    "sep|sept|september|septiembre|setiembre",
    "oct|october|octubre",
    "nov|november|noviembre",
    "dec|december|dic|diciembre",
)
# English and Spanish weekdays, from Monday to Sunday.
WEEKDAY_NAMES = (
    "mon|monday|lunes",
    "tue|tues|tuesday|martes",
    "wed|wednesday|miércoles|miercoles",
    "thu|thur|thurs|thursday|jueves",
    "fri|friday|viernes",
    "sat|saturday|sábado|sabado",
    "sun|sunday|domingo",
)
# Stop words that carry no date information.
FILLER_WORDS = "the|of|on|at|el|de|del|a las|a la"
# Two-digit years below this map to the 2000s and the rest to the 1900s, as in POSIX.
CENTURY_PIVOT = 69

_ZONE = r"(?<=:\d\d|:\d\d[.,]\d{1,9}|[ap]m|m\.) ?(z|(?:utc|gmt)?[+-]\d\d?(?::?\d\d)?|utc|gmt)\z"
# Capture groups: (1) the hour, if followed by minutes or AM/PM, (2) minutes and seconds, (3) the A or P of AM/PM.
_TIME = r"(?<![\d:])(\d\d?)(?=:\d\d| ?[ap]\.? ?m\b)(:\d\d(?::\d\d)?)?(?:[.,]\d++)?(?: ?([ap])\.? ?m\b\.?)?"
_ORDINAL_SUFFIX = r"(?<=\d)(?:st|nd|rd|th|º)(?!\p{L})"
_WEEKDAY = rf"(?<!\p{{L}})(?:{'|'.join(WEEKDAY_NAMES)})(?!\p{{L}})"
_YEAR_LAST = r"\A\D*+\d\d?[-/]"
_NON_DATE_TOKENS = (
    rf"{_TIME}|{_ORDINAL_SUFFIX}|{_WEEKDAY}|(?<!\p{{L}})(?:{FILLER_WORDS})(?!\p{{L}})"
)

# Regex rewrites that normalize a date to three numbers. Month names have already been replaced with "#<number>".
_DATE_REWRITES = (
    (r"\A(\d{4})(\d\d)(\d\d)\z", "$1 $2 $3"),
    (r"\A(\d{4}) #?(\d\d?)\z", "$1 $2 1"),
    (r"\A#?(\d\d?) (\d{4})\z", "$2 $1 1"),
    (
        rf"\A(#?\d\d? #?\d\d?) ({'|'.join(map(str, range(CENTURY_PIVOT, 100)))})\z",
        "$1 19$2",
    ),
    (r"\A(#?\d\d? #?\d\d?) (\d\d)\z", "$1 20$2"),
    (r"\A(\d\d?) #(\d\d?) (\d{4})\z", "$3 $2 $1"),
    (r"\A#(\d\d?) (\d\d?) (\d{4})\z", "$3 $1 $2"),
    (r"\A(\d{4}) #(\d\d?) (\d\d?)\z", "$1 $2 $3"),
    (" ", "-"),
)


def infer_timestamps(df: DataFrame, column: str, day_first: Column) -> DataFrame:
    """Parse a text column, adding ``local_time`` and, if the text includes a zone, ``utc_offset_minutes``.

    Supports month names, weekdays, ordinals, two-digit years, dotted and compact dates, a month without a
    day (defaults to the 1st), hours without minutes ("5 pm") and zone offsets. ``day_first`` sets the
    preferred order when day and month are both numeric. Unparseable text yields nulls.

    A weekday that matches only one of the two orders disambiguates them. If the date remains ambiguous,
    ``other_reading`` holds the timestamp in the other order. ``weekday_agrees`` is null unless the text has a weekday.
    """

    def parse_column(name: str) -> Column:
        return F.when(
            day_first, parse_timestamp(F.col(name), day_first=True)
        ).otherwise(parse_timestamp(F.col(name)))

    text = F.col("_text")
    parsed_df = (
        df.withColumn("local_time", parse_column(column))
        .withColumn(
            "_text", F.when(F.isnull("local_time"), _normalize_text(F.col(column)))
        )
        .withColumn(
            "_weekday",
            F.nullif(
                _find_name_position(WEEKDAY_NAMES, F.regexp_extract(text, _WEEKDAY, 0)),
                F.lit(0),
            ),
        )
        .withColumns(
            {
                "_zone": F.regexp_extract(text, _ZONE, 1),
                "_text": F.regexp_replace(text, _ZONE, ""),
            }
        )
        .withColumns(
            {
                "_time": _extract_time(text),
                "_text": F.regexp_replace(text, _NON_DATE_TOKENS, " "),
            }
        )
        .withColumn("_text", F.concat(_to_numeric_date(text), "_time"))
        .withColumn("local_time", F.coalesce("local_time", parse_column("_text")))
        .withColumn(
            "utc_offset_minutes",
            F.when(F.isnotnull("local_time"), _parse_offset_minutes(F.col("_zone"))),
        )
        .withColumn(
            "other_reading",
            F.when(
                F.coalesce(text, column).rlike(_YEAR_LAST),
                _swap_day_and_month(F.col("local_time")),
            ),
        )
    )
    return _disambiguate_by_weekday(parsed_df, F.col("_weekday")).drop(
        "_text", "_zone", "_time", "_weekday"
    )


def _swap_day_and_month(timestamp: Column) -> Column:
    """Return the timestamp with day and month swapped, or null if the result is invalid or unchanged."""
    swapped = F.regexp_replace(
        timestamp.cast("string"), r"-(\d\d)-(\d\d)", "-$2-$1"
    ).try_cast("timestamp_ntz")
    return F.when(F.day(timestamp) != F.month(timestamp), swapped)


def _disambiguate_by_weekday(df: DataFrame, weekday: Column) -> DataFrame:
    def matches_weekday(timestamp_col: str) -> Column:
        return F.weekday(timestamp_col) + 1 == weekday

    alternative = F.col("other_reading")
    is_resolved = F.coalesce(
        matches_weekday("local_time") != matches_weekday("other_reading"), F.lit(False)
    )
    local_time = F.when(
        is_resolved & matches_weekday("other_reading"), alternative
    ).otherwise(F.col("local_time"))
    resolved_df = df.withColumns(
        {"local_time": local_time, "other_reading": F.when(~is_resolved, alternative)}
    )
    return resolved_df.withColumn("weekday_agrees", matches_weekday("local_time"))


def _find_name_position(spellings: Sequence[str], word: Column) -> Column:
    """Return the 1-based index of the entry that contains ``word``, or 0 if there is none."""
    index_by_name = {
        name: index
        for index, names in enumerate(spellings, 1)
        for name in names.split("|")
    }
    lookup_map = F.map_from_arrays(
        F.lit(list(index_by_name)), F.lit(list(index_by_name.values()))
    )
    return F.coalesce(F.try_element_at(lookup_map, word), F.lit(0))


def _normalize_text(raw_text: Column) -> Column:
    """Lowercase the text, collapse whitespace, and separate the time from the date."""
    text = F.regexp_replace(F.lower(strip(raw_text)), r"[\p{Z}\t]++", " ")
    text = F.regexp_replace(
        text, r"\A(\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)", "$1 $2:$3:$4"
    )
    return F.regexp_replace(text, r"(?<=\d)t(?=\d)", " ")


def _to_numeric_date(text: Column) -> Column:
    month = _find_name_position(MONTH_NAMES, F.regexp_extract(text, r"\p{L}++", 0))
    date = F.regexp_replace(text, F.lit(r"\p{L}++"), F.format_string(" #%d ", month))
    date = F.trim(F.regexp_replace(date, r"[ ,./'-]++", " "))
    for pattern, replacement in _DATE_REWRITES:
        date = F.regexp_replace(date, pattern, replacement)
    return date


def _extract_time(text: Column) -> Column:
    """Return the time of day with a leading space, an empty string if there is none, or null if there are several."""
    hour, minutes_seconds, meridiem = (
        F.regexp_extract(text, _TIME, group) for group in (1, 2, 3)
    )
    time_text = F.concat(
        F.lit(" "),
        hour,
        F.when(minutes_seconds == "", ":00").otherwise(minutes_seconds),
    )
    suffix = F.when(meridiem == "", "").otherwise(
        F.concat(F.lit(" "), meridiem, F.lit("m"))
    )
    match_count = F.regexp_count(text, F.lit(_TIME))
    return F.when(match_count == 0, "").when(
        match_count == 1, F.concat(time_text, suffix)
    )


def _parse_offset_minutes(zone: Column) -> Column:
    pattern = r"[+-](\d\d??):?(\d\d)?\z"
    hours, minutes = (
        F.concat(F.lit("0"), F.regexp_extract(zone, pattern, group)).cast("int")
        for group in (1, 2)
    )
    return F.when(
        zone != "", (60 * hours + minutes) * F.when(zone.contains("-"), -1).otherwise(1)
    )
