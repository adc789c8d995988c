"""Hourly time windows and archive filenames.

Files are named ``YYYY-MM-DD-H.json.gz`` after their UTC hour, which is not zero-padded.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.functions.numbers import floor_div
from forgelens.functions.utc import (
    DAY,
    HOUR,
    hour_of_day,
    hour_start,
    to_micros,
    micros_between,
    utc_day,
)

ARCHIVE_SUFFIX = ".json.gz"
_FILENAME_PATTERN = r"\A(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz\z"


def hour_to_filename(hour: Column | str) -> Column:
    """The name of an hour's file, such as ``2024-01-05-9.json.gz``."""
    date_str = utc_day(hour).cast("string")
    hour_str = hour_of_day(hour).cast("string")
    return F.concat(date_str, F.lit("-"), hour_str, F.lit(ARCHIVE_SUFFIX))


def filename_to_hour(filename: Column) -> Column:
    """Parse the hour from a filename, accepting zero-padding. Return null for other formats."""
    iso_timestamp = F.regexp_replace(filename, _FILENAME_PATTERN, "$1T$2:00:00Z")
    return F.when(
        filename.rlike(_FILENAME_PATTERN), iso_timestamp.try_cast("timestamp_ltz")
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@dataclass(frozen=True)
class HourWindow:
    """A range of whole UTC hours from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            bound = as_utc(getattr(self, name))
            if bound.minute or bound.second or bound.microsecond:
                raise ValueError(f"the window's {name} is not a whole hour: {bound}")
            object.__setattr__(self, name, bound)
        if self.end < self.start:
            raise ValueError(
                f"the window ends at {self.end}, before its start {self.start}"
            )

    @property
    def hours(self) -> int:
        return (self.end - self.start) // HOUR

    def hours_closed_by(self, as_of: datetime) -> int:
        """Count the hours in the window that ended at or before ``as_of``."""
        return min(max((as_utc(as_of) - self.start) // HOUR, 0), self.hours)

    def filenames(self) -> list[str]:
        hours = (self.start + offset * HOUR for offset in range(self.hours))
        return [f"{hour.date()}-{hour.hour}{ARCHIVE_SUFFIX}" for hour in hours]

    def hour_at(self, offset: Column) -> Column:
        start_micros = F.unix_micros(F.lit(self.start))
        return F.timestamp_micros(
            start_micros + offset.cast("bigint") * to_micros(HOUR)
        )

    def offset_of(self, hour: Column) -> Column:
        """Return the hour's zero-based offset, or null if it is not a whole hour in the window."""
        in_window = (hour >= F.lit(self.start)) & (hour < F.lit(self.end))
        offset = floor_div(micros_between(F.lit(self.start), hour), to_micros(HOUR))
        return F.when(in_window & (hour == hour_start(hour)), offset.cast("int"))

    def has_file(self, filename: Column) -> Column:
        """Check whether ``filename`` is the canonical filename of an hour in the window."""
        # Filenames start with the date, so Parquet predicate pushdown can skip other days.
        in_date_range = filename.between(
            str(self.start.date()), str(self.end.date() + DAY)
        )
        hour = filename_to_hour(filename)
        in_window = (hour >= F.lit(self.start)) & (hour < F.lit(self.end))
        return in_date_range & in_window & (filename == hour_to_filename(hour))


# The six-day load window used when none is specified.
DEFAULT_WINDOW = HourWindow(
    datetime(2024, 1, 15, tzinfo=UTC), datetime(2024, 1, 21, tzinfo=UTC)
)
