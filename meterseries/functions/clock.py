"""Time arithmetic on epoch-millisecond instants and wall-clock text.

Sites keep wall-clock time at UTC+8, so a *local day* runs from 00:00 to
24:00 at UTC+8.  All bucketing is exact integer arithmetic (``pmod``), so
results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed site offset from UTC, and the lengths of an hour and a day, in milliseconds.
LOCAL_OFFSET_MS = 8 * 3_600_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Wall-clock text as stored in documents and run logs.
WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"
WALL_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, unit_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``unit_ms`` bucket holding instant ``c``, buckets aligned at ``-offset_ms``."""
    t = _col(c)
    return t - F.pmod(t + F.lit(offset_ms), F.lit(unit_ms))


def local_day_start(c: Column | str) -> Column:
    """Epoch ms of the local (UTC+8) midnight that starts the day holding ``c``."""
    return floor_to(c, DAY_MS, LOCAL_OFFSET_MS)


def local_day_number(c: Column | str) -> Column:
    """Days since 1970-01-01 of the local date holding ``c``."""
    return F.floor((_col(c) + F.lit(LOCAL_OFFSET_MS)) / F.lit(DAY_MS)).cast("long")


def hour_start(c: Column | str) -> Column:
    """Epoch ms of the UTC hour holding ``c`` (hours are the same in UTC+8)."""
    return floor_to(c, HOUR_MS)


def local_hour_of_day(c: Column | str) -> Column:
    """Local (UTC+8) hour of day, 0 to 23."""
    return F.pmod(F.floor((_col(c) + F.lit(LOCAL_OFFSET_MS)) / F.lit(HOUR_MS)), F.lit(24)).cast("int")


def local_month(c: Column | str) -> Column:
    """'YYYY-MM' of the local (UTC+8) date of ``c``."""
    return F.date_format(F.date_from_unix_date(local_day_number(c).cast("int")), "yyyy-MM")


def is_local_midnight(c: Column | str) -> Column:
    return F.pmod(_col(c) + F.lit(LOCAL_OFFSET_MS), F.lit(DAY_MS)) == 0


def epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP (UTC instant)."""
    return F.unix_millis(_col(c))


def parse_wall(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' wall-clock text to TIMESTAMP_NTZ; other text gives NULL."""
    c = _col(c)
    return F.when(c.rlike(WALL_PATTERN), F.to_timestamp_ntz(c, F.lit(WALL_FORMAT)))


def wall_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from wall time ``start`` to wall time ``end`` (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", start, end)


def instant_to_local_wall(c: Column | str) -> Column:
    """The UTC+8 wall time (TIMESTAMP_NTZ) of a TIMESTAMP instant, independent of session zone."""
    return _micros_to_ntz(F.unix_micros(_col(c)) + F.lit(LOCAL_OFFSET_MS * 1000))


def _micros_to_ntz(micros: Column) -> Column:
    """TIMESTAMP_NTZ whose calendar fields are those of epoch ``micros`` read in UTC."""
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rem = micros - days.cast("long") * F.lit(86_400_000_000)
    date = F.date_from_unix_date(days)
    secs = rem / F.lit(1_000_000)
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("decimal(16,6)"),
    )
