"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regexes for an ISO 8601 timestamp and its optional UTC offset.
_DATE_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def period_number(instant: Column | str, interval: timedelta) -> Column:
    """Return the index of the fixed-length interval containing ``instant``, from the Unix epoch."""
    return floor_div(F.unix_micros(instant), to_micros(interval))


def hour_start(instant: Column | str) -> Column:
    return F.timestamp_micros(period_number(instant, HOUR) * to_micros(HOUR))


def hour_of_day(instant: Column | str) -> Column:
    return F.pmod(period_number(instant, HOUR), F.lit(24))


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed between two timestamps, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    # Spark only parses an offset if the seconds field is present.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return (
        F.when(text.rlike(rf"{_DATE_TIME_PATTERN}{_OFFSET_PATTERN}\z"), with_seconds)
        .when(
            text.rlike(rf"{_DATE_TIME_PATTERN}\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .try_cast("timestamp_ltz")
    )
