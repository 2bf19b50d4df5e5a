"""Time labels computed from epoch arithmetic, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_millis(ts: Column | str, offset_minutes: int) -> Column:
    """Epoch milliseconds of the wall clock at a fixed UTC offset."""
    return F.unix_millis(_col(ts)) + F.lit(offset_minutes * 60_000)


def local_day_key(ts: Column | str, offset_minutes: int, pattern: str = "yyyyMMdd") -> Column:
    """Local calendar date of an instant at a fixed offset, formatted."""
    days = F.floor(local_millis(ts, offset_minutes) / DAY_MS).cast("int")
    return F.date_format(F.date_from_unix_date(days), pattern)


def local_time_text(ts: Column | str, offset_minutes: int) -> Column:
    """'yyyy/MM/dd HH:mm:ss' wall-clock text at a fixed offset (seconds truncated)."""
    ms = local_millis(ts, offset_minutes)
    day = F.date_format(F.date_from_unix_date(F.floor(ms / DAY_MS).cast("int")), "yyyy/MM/dd")
    second_of_day = F.floor(F.pmod(ms, F.lit(DAY_MS)) / 1000).cast("int")
    clock = F.format_string("%02d:%02d:%02d", (second_of_day / 3600).cast("int"),
                            ((second_of_day % 3600) / 60).cast("int"), second_of_day % 60)
    return F.concat_ws(" ", day, clock)


def millis_to_local_midnight(ts: Column | str, offset_minutes: int) -> Column:
    """Milliseconds from an instant, cut down to the whole millisecond, to the next
    local midnight; exactly midnight gives a full day."""
    return (F.lit(DAY_MS) - F.pmod(local_millis(ts, offset_minutes), F.lit(DAY_MS))).cast("bigint")


def parse_offset_minutes(zone: str) -> int:
    """Minutes east of UTC for a fixed zone written 'UTC+08:00' or '+0800'."""
    text = zone.upper().replace("UTC", "").replace("GMT", "").strip() or "+00:00"
    sign = -1 if text.startswith("-") else 1
    digits = text.lstrip("+-").replace(":", "")
    hours, minutes = int(digits[:2]), int(digits[2:4] or 0)
    return sign * (hours * 60 + minutes)
