"""Timestamp parsing and time arithmetic for the log.

Log times are wall-clock times without a time zone, so they stay ``TIMESTAMP_NTZ`` throughout and no
result depends on the session time zone. ``to_timestamp``, ``timestampdiff`` and ``date_trunc`` are
deliberately avoided: each converts through that zone and shifts times around DST transitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    contains,
    expr,
    find_in_set,
    lit,
    make_dt_interval,
    pmod,
    regexp_replace,
    regexp_substr,
    replace,
    substring,
    to_date,
    trunc,
    try_to_timestamp,
    unix_micros,
    upper,
)

_MICROS_PER_MINUTE = 60_000_000
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"

# The three main timestamp formats. Each captures month, day, year and time of day.
_YEAR_PATTERN = r"((?!0000)\d{4})"
_SLASH_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN} (\d\d?:\d\d)"
_GATE_PATTERN = (
    rf"([A-Z]{{3}})  ?(\d\d?) {_YEAR_PATTERN}  ?((?:0?[1-9]|1[0-2]):\d\d)[AP]M"
)
_LOOSE_PATTERN = rf"([A-Z]{{3}})\s+(\d\d?)\s+{_YEAR_PATTERN}\s+(\d\d?:\d\d?)[AP]M"
# Formats that only appear in individual releases.
_SLASH_SECONDS_PATTERN = rf"(\d\d?)/(\d\d?)/{_YEAR_PATTERN} (\d\d?:\d\d:\d\d)"
_SHORT_YEAR_PATTERN = r"(\d\d?)/(\d\d?)/(\d\d) (\d\d?:\d\d)"
_ISO_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d"


def slash_time(text: Column | str) -> Column:
    """Read ``M/d/yyyy H:mm``, as in ``6/1/2022 9:00``; null for any other text."""
    return _reorder_year_first(text, _SLASH_PATTERN).try_cast("timestamp_ntz")


def gate_time(text: Column | str) -> Column:
    """Read ``MMM [ ]d yyyy [ ]h:mma``, as in ``Jun  1 2022  9:05AM``; null for any other text."""
    is_pm = substring(text, -2, 1).isin("P", "p").cast("int")
    is_hour_12 = contains(text, lit("12:")).cast("int")
    return _parse_month_name_time(text, _GATE_PATTERN) + make_dt_interval(
        hours=(is_pm - is_hour_12) * 12
    )


def loose_time(text: Column | str) -> Column:
    """Parse the gate format with any spacing and a 24-hour clock. AM/PM is required but ignored."""
    return _parse_month_name_time(text, _LOOSE_PATTERN)


def slash_seconds_time(text: Column | str) -> Column:
    """Parse ``M/d/yyyy H:mm:ss``."""
    return _reorder_year_first(text, _SLASH_SECONDS_PATTERN).try_cast("timestamp_ntz")


def slash_short_year_time(text: Column | str) -> Column:
    """Parse ``M/d/yy H:mm``, mapping two-digit years to 2000-2099."""
    return concat(lit("20"), _reorder_year_first(text, _SHORT_YEAR_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def iso_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``."""
    return regexp_substr(text, lit(rf"\A{_ISO_PATTERN}\z")).try_cast("timestamp_ntz")


def parse_time_with_pattern(text: Column | str, pattern: str) -> Column:
    """Read a Spark datetime pattern without a zone, such as ``dd.MM.yyyy HH:mm``."""
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    since_epoch = unix_micros(utc_timestamp) * expr("INTERVAL 1 MICROSECOND")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch


NAMED_TIME_PARSERS = {
    "slash": slash_time,
    "gate": gate_time,
    "loose": loose_time,
    "slash_seconds": slash_seconds_time,
    "slash_short_year": slash_short_year_time,
    "iso": iso_time,
}


def parse_time(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse with the first matching format, each a ``NAMED_TIME_PARSERS`` key or a Spark pattern."""
    candidates = [
        (
            NAMED_TIME_PARSERS[fmt](text)
            if fmt in NAMED_TIME_PARSERS
            else parse_time_with_pattern(text, fmt)
        )
        for fmt in formats
    ]
    return coalesce(*candidates) if candidates else lit(None).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column, wrap_day: bool = False) -> Column:
    """Return fractional minutes from ``start`` to ``end``, optionally modulo one day."""
    micros = call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))
    if wrap_day:
        micros = pmod(micros, lit(1440 * _MICROS_PER_MINUTE))
    return micros / _MICROS_PER_MINUTE


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since 1970-01-01 00:00, treating every day as 86,400 seconds."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_date(timestamp), "month")


def _reorder_year_first(text: Column | str, regex: str) -> Column:
    """Rewrite text matching ``regex`` in year-first order for a cast, which validates the date.

    Non-matching text yields a string with no digits.
    """
    return regexp_replace(text, rf"(?is)\A(?:{regex}|.*)\z", "$3-$1-$2 $4")


def _parse_month_name_time(text: Column | str, regex: str) -> Column:
    month_name = substring(text, 1, 3)
    month_number = find_in_set(upper(month_name), lit(_MONTHS)).cast("string")
    return replace(_reorder_year_first(text, regex), month_name, month_number).try_cast(
        "timestamp_ntz"
    )
