"""Column helpers for wall-clock times.

All helpers work on ``TIMESTAMP_NTZ`` and ``DATE`` columns only, so their
results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers, counted from 1970-01-01, of 0001-01-01 and 9999-12-31: the
# range of dates a report can print.
MIN_EPOCH_DAY = -719162
MAX_EPOCH_DAY = 2932896
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def epoch_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, fraction dropped."""
    return F.timestamp_diff("SECOND", epoch_ntz(), _col(ts))


def epoch_days(ts) -> Column:
    """Fractional days from 1970-01-01 to ``ts``, to the microsecond."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts)) / (SECONDS_PER_DAY * 1e6)


def epoch_day_number(day) -> Column:
    """Whole days from 1970-01-01 to a date."""
    return F.datediff(_col(day), epoch_date())


def add_months_keeping_month_end(ts, months: int) -> Column:
    """Move a timestamp by whole calendar months.

    A date on the last day of its month lands on the last day of the target
    month; any other date keeps its day number, clamped to the target month's
    length.  The time of day, microseconds included, is kept.
    """
    ts = _col(ts)
    day = F.to_date(ts)
    shifted = F.add_months(day, months)
    target = F.when(day == F.last_day(day), F.last_day(shifted)).otherwise(shifted)
    return F.timestamp_add("DAY", F.datediff(target, day), ts)


def add_years_clamped(ts, years: int = 1) -> Column:
    """Move a timestamp by whole years, 29 February becoming 28 February."""
    return _col(ts) + F.make_ym_interval(F.lit(years), F.lit(0))


def format_second(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp without zone."""
    return F.substring(_col(ts).cast("string"), 1, 19)


def format_day(ts) -> Column:
    """``yyyy-MM-dd`` text of a timestamp or date."""
    return F.to_date(_col(ts)).cast("string")


def date_from_epoch_day(day_number) -> Column:
    """The date of a whole day number, NULL outside years 1 to 9999."""
    n = _col(day_number)
    return F.when(n.between(MIN_EPOCH_DAY, MAX_EPOCH_DAY),
                  F.date_add(epoch_date(), n.cast("int")))


def date_plus_fractional_days(day, offset_days) -> Column:
    """The date of midnight of ``day`` plus ``offset_days`` days.

    The offset is rounded to whole seconds first.  The result is NULL when the
    offset is NULL or the date falls outside years 1 to 9999.
    """
    offset = _col(offset_days)
    # Offsets beyond a few million days are outside the printable range anyway;
    # ruling them out first keeps the long arithmetic below from overflowing.
    sane = offset.between(-5e6, 5e6)
    seconds = F.round(offset * SECONDS_PER_DAY).cast("long")
    whole_days = F.floor(seconds / SECONDS_PER_DAY)
    return F.when(sane, date_from_epoch_day(epoch_day_number(_col(day)) + whole_days))


def date_of_epoch_second(seconds) -> Column:
    """The date holding a (fractional) epoch second, NULL out of range."""
    s = _col(seconds)
    sane = s.between(MIN_EPOCH_DAY * 86400.0, (MAX_EPOCH_DAY + 1) * 86400.0)
    return F.when(sane, date_from_epoch_day(F.floor(s / SECONDS_PER_DAY)))


def wall_clock_utc(ts, zone: str) -> Column:
    """A wall-clock time recorded in ``zone``, expressed as UTC wall-clock time.

    Captures taken in other zones are converted on input, so every stored
    time reads in one zone and daily grouping is consistent.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(ts))
