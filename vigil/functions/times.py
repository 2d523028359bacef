"""UTC calendar expressions and the accepted ``created_at`` text forms.

Dates, hours and minutes are computed from epoch microseconds, so the
results are UTC whatever ``spark.sql.session.timeZone`` the caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _floor_div(micros: Column, unit: int) -> Column:
    return ((micros - F.pmod(micros, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_minute_of_day(ts: Column) -> Column:
    """Zero-padded 24-hour ``HH:mm`` of a timestamp in UTC; seconds dropped."""
    minute = (F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_MINUTE)).cast("int")
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d", (minute / 60).cast("int"), F.pmod(minute, F.lit(60))))


def iso_weekday(date: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


# Accepted creation-time texts: ISO date and time with an optional fraction
# and zone, or day-first without a zone (read as UTC).
ISO_TIME = r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
DAY_FIRST_TIME = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"


def _part(text: Column, pattern: str, index: int) -> Column:
    return F.regexp_extract(text, pattern, index)


def _make(year, month, day, hour, minute, second, zone) -> Column:
    valid_clock = (hour.cast("int") <= 23) & (minute.cast("int") <= 59) & (second.cast("double") < 60)
    stamp = F.try_make_timestamp(
        year.cast("int"),
        month.cast("int"),
        day.cast("int"),
        hour.cast("int"),
        minute.cast("int"),
        second.cast("decimal(8,6)"),
        zone,
    )
    return F.when(valid_clock, stamp)


def parse_created_at(text: Column) -> Column:
    """Parse a creation-time text to a UTC instant, or null when it is not valid.

    Impossible calendar dates, a time alone or a year alone are invalid.
    """
    iso = text.rlike(ISO_TIME)
    zone = _part(text, ISO_TIME, 8)
    offset_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") <= 18) & (F.substring(zone, 5, 2).cast("int") <= 59)
    )
    iso_zone = F.when((zone == "") | (zone == "Z"), F.lit("UTC")).otherwise(zone)
    iso_second = F.concat(_part(text, ISO_TIME, 6), _part(text, ISO_TIME, 7))
    iso_value = F.when(
        offset_ok,
        _make(
            _part(text, ISO_TIME, 1),
            _part(text, ISO_TIME, 2),
            _part(text, ISO_TIME, 3),
            _part(text, ISO_TIME, 4),
            _part(text, ISO_TIME, 5),
            iso_second,
            iso_zone,
        ),
    )
    day_first = text.rlike(DAY_FIRST_TIME)
    day_first_value = _make(
        _part(text, DAY_FIRST_TIME, 3),
        _part(text, DAY_FIRST_TIME, 2),
        _part(text, DAY_FIRST_TIME, 1),
        _part(text, DAY_FIRST_TIME, 4),
        _part(text, DAY_FIRST_TIME, 5),
        _part(text, DAY_FIRST_TIME, 6),
        F.lit("UTC"),
    )
    return F.when(iso, iso_value).when(day_first, day_first_value)
