"""Column expressions for the three meanings of time in the feeds.

* **Wall clock** - local time text without an offset, e.g. ``2025-03-04T10:00``.
  Kept as ``timestamp_ntz`` so no session time zone can shift it.
* **Wall clock labelled UTC** - the snapshot's historical convention: the
  local wall clock stored as if it were a UTC instant.
* **Instant** - text with an offset, e.g. ``2025-03-04T10:00:00+01:00``,
  converted to a true UTC instant.

Every expression here gives the same result whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of run stamps: the UTC run minute, e.g. ``2025-11-06_10-22``.
RUN_STAMP_PATTERN = "yyyy-MM-dd_HH-mm"

# Text ending in an explicit offset: ``Z``, ``+01:00`` or ``+0100``.
_OFFSET_SUFFIX = r"(Z|[+-]\d\d(:?\d\d)?)$"


def wall_clock(text: Column) -> Column:
    """Local time text as a ``timestamp_ntz``; null when unparseable."""
    return text.try_cast("timestamp_ntz")


def _utc_from_wall_clock(ntz: Column) -> Column:
    # A cast to text never passes through the session zone, as formatting does.
    return F.concat(ntz.cast("string"), F.lit("Z")).try_cast("timestamp")


def wall_clock_as_utc(text: Column) -> Column:
    """Local time text stored as the UTC instant with the same wall clock."""
    return _utc_from_wall_clock(wall_clock(text))


def instant(text: Column) -> Column:
    """Time text as a UTC instant: an offset in the text is applied, text
    without one is taken as UTC."""
    return F.when(text.rlike(_OFFSET_SUFFIX), text.try_cast("timestamp")).otherwise(
        wall_clock_as_utc(text)
    )


def shifted_by_offset(text: Column, offset_seconds: Column) -> Column:
    """Local wall-clock text minus a UTC offset in seconds: a true instant.

    A null offset leaves the wall clock as UTC."""
    base = wall_clock_as_utc(text)
    seconds = F.coalesce(offset_seconds.cast("long"), F.lit(0))
    return F.timestamp_micros(F.unix_micros(base) - seconds * F.lit(1_000_000))


def day_of(ts_ntz: Column) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(ts_ntz)


def midnight(day: Column) -> Column:
    """The day at 00:00 as a wall-clock timestamp."""
    return day.cast("timestamp_ntz")


def run_time(stamp: Column) -> Column:
    """A run stamp ``yyyy-MM-dd_HH-mm`` read as a UTC instant, null if it does
    not match the layout."""
    parsed = F.try_to_timestamp(
        F.concat(stamp, F.lit("+0000")), F.lit(RUN_STAMP_PATTERN + "Z")
    )
    # The parser is lenient about some field widths; keep only stamps that
    # have exactly the documented layout.
    return F.when(stamp.rlike(r"^\d{4}-\d{2}-\d{2}_\d{2}-\d{2}$"), parsed)


def run_day(stamp: Column) -> Column:
    """UTC calendar date of a run stamp."""
    return F.when(
        stamp.rlike(r"^\d{4}-\d{2}-\d{2}_"), F.substring(stamp, 1, 10).try_cast("date")
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant (session independent)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant (session independent)."""
    return F.unix_micros(ts)


def format_run_stamp(when) -> str:
    """Run stamp of a Python datetime, taken in UTC."""
    from datetime import timezone

    if when.tzinfo is not None:
        when = when.astimezone(timezone.utc)
    return when.strftime("%Y-%m-%d_%H-%M")
