"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

All functions are independent of the session time zone. They avoid ``date_trunc`` and
``timestamp_diff``, which convert through it and give wrong results at DST transitions.
"""

import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError, available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamflow.functions import ColumnLike, as_column

UTC = "UTC"
LOCAL_ZONE = "Australia/Sydney"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_UNIT_SECONDS = {
    "sec": 1,
    "second": 1,
    "min": 60,
    "minute": 60,
    "hour": HOUR_SECONDS,
    "day": DAY_SECONDS,
}


def hours(count: float) -> Column:
    """Return an interval literal of ``count`` hours."""
    return F.make_dt_interval(secs=F.lit(count * HOUR_SECONDS))


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the fractional seconds elapsed from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def hour_number(ts: ColumnLike) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def _validate_timezone(tz: str) -> None:
    try:
        ZoneInfo(tz)
    except ZoneInfoNotFoundError:
        raise ValueError(f"unknown time zone {tz!r}") from None


def resolve_timezone(name: ColumnLike, default: str) -> Column:
    """Resolve a case-insensitive name to an IANA time zone such as Australia/Perth, falling back to ``default``."""
    _validate_timezone(default)
    zones = ",".join(
        sorted(zone for zone in available_timezones() if "/" in zone or zone == UTC)
    )
    zone_lookup = F.map_from_arrays(
        F.split(F.lit(zones.lower()), ","), F.split(F.lit(zones), ",")
    )
    return F.coalesce(zone_lookup[F.lower(F.trim(name))], F.lit(default))


def local_date(ts: ColumnLike, tz: str | Column) -> Column:
    """Return the DST-aware local date of a UTC timestamp. ``tz`` is a time zone name or a column of names."""
    if isinstance(tz, str):
        _validate_timezone(tz)
        if tz == UTC:
            return F.to_date(ts)
    # from_utc_timestamp looks the zone up once per task; convert_timezone would do so for each row.
    since_epoch = as_column(ts) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    local_ts = F.from_utc_timestamp(F.timestamp_seconds(since_epoch.cast("long")), tz)
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_ts) / DAY_SECONDS).cast("int")
    )


def local_day_seconds(date: ColumnLike, tz: str) -> Column:
    """Return the length of a local day in seconds. Days with a DST transition last 23 or 25 hours."""

    def local_midnight_in_utc(day: Column) -> Column:
        return F.convert_timezone(F.lit(tz), F.lit(UTC), day.cast("timestamp_ntz"))

    return seconds_between(
        local_midnight_in_utc(as_column(date)),
        local_midnight_in_utc(F.date_add(date, 1)),
    )


def parse_step_seconds(step: str) -> int:
    """The length of a step such as ``"10 mins"`` or ``"24 hours"``, which must divide the day."""
    match = re.fullmatch(rf"(\d+) *({'|'.join(_UNIT_SECONDS)})s?", step.strip().lower())
    seconds = int(match[1]) * _UNIT_SECONDS[match[2]] if match else 0
    if seconds == 0 or DAY_SECONDS % seconds:
        raise ValueError(
            f"a time step must divide the day, as '10 mins' or '24 hours' do; got {step!r}"
        )
    return seconds


def bin_start(ts: ColumnLike, step: str) -> Column:
    """Return the start of the UTC tumbling window containing ``ts``. Spark drops rows with a null timestamp."""
    return F.window(ts, f"{parse_step_seconds(step)} seconds").start
