"""Time parsing and UTC calendar arithmetic that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 pieces accepted for event times: a date, optionally followed by "T", a time
# with optional seconds and fraction, and optionally "Z" or a numeric offset.
ISO_DATE = r"\d{4}-\d{2}-\d{2}"
ISO_TIME = r"\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
ISO_OFFSET = r"(Z|[+-]\d{2}(:?\d{2})?)"
ISO_INSTANT = f"^{ISO_DATE}(T{ISO_TIME}{ISO_OFFSET}?)?\\z"
# The form that nearly all messages use; it needs no completion.
COMPLETE_INSTANT = f"^{ISO_DATE}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?{ISO_OFFSET}\\z"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP, or NULL; never raises.

    Accepts a date or a date-time with optional fraction and ``Z`` or offset.  Text
    without an offset is UTC.  Epoch numbers and other forms Spark's cast would take
    (``2026``, ``2026-03``, zone names) are rejected.
    """
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(?!:)", "$1:00")
    suffix = (F.when(F.length(text) == 10, F.lit("T00:00:00Z"))
              .when(text.rlike(f"{ISO_OFFSET}\\z"), F.lit(""))
              .otherwise(F.lit("Z")))
    return F.try_to_timestamp(F.when(text.rlike(COMPLETE_INSTANT), text)
                              .when(text.rlike(ISO_INSTANT), F.concat(with_seconds, suffix)))


def _whole_periods(ts: Column, seconds: int) -> Column:
    """Periods of ``seconds`` from the epoch to ``ts``, rounded down.

    The remainder is taken off first: what is left divides exactly even as a DOUBLE.
    """
    micros, width = F.unix_micros(ts), F.lit(seconds * MICROS_PER_SECOND)
    return ((micros - F.pmod(micros, width)) / width).cast("bigint")


def _floor_seconds(ts: Column, width: int) -> Column:
    return _whole_periods(ts, width) * F.lit(width)


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(_floor_seconds(ts, SECONDS_PER_HOUR))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day holding ``ts``."""
    return F.timestamp_seconds(_floor_seconds(ts, SECONDS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts`` as a DATE."""
    return F.date_from_unix_date(_whole_periods(ts, SECONDS_PER_DAY).cast("int"))


def utc_parts(ts: Column) -> tuple[Column, Column, Column]:
    """UTC year, month and day of ``ts`` as INT columns (NULL when ``ts`` is NULL)."""
    d = utc_date(ts)
    return F.year(d), F.month(d), F.dayofmonth(d)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a DOUBLE with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
