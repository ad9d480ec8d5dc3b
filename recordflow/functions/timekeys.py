"""UTC calendar keys of an instant that do not depend on the session time zone.

``date_format`` renders a timestamp in the session time zone, so archive
layouts built with it would move when a cluster's default changes.  These
expressions work from epoch microseconds instead, which are the same
everywhere, and stay native (no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """Calendar date of the instant in UTC."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to the whole hour (hours are the same in every zone offset
    that is a whole number of hours; here the truncation is done on UTC)."""
    micros = F.unix_micros(_c(ts))
    hour = F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(hour.cast("long"))


def _pad(v: Column, width: int) -> Column:
    return F.lpad(v.cast("string"), width, "0")


def utc_parts(ts: Column | str) -> dict[str, Column]:
    """Zero-padded UTC fields, truncated to milliseconds."""
    micros = F.unix_micros(_c(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    in_day = micros - days * F.lit(_MICROS_PER_DAY)
    date = F.date_from_unix_date(days.cast("int"))
    return {
        "yyyy": _pad(F.year(date), 4),
        "MM": _pad(F.month(date), 2),
        "dd": _pad(F.dayofmonth(date), 2),
        "HH": _pad(F.floor(in_day / F.lit(_MICROS_PER_HOUR)), 2),
        "mm": _pad(F.floor(in_day / F.lit(60_000_000)) % 60, 2),
        "ss": _pad(F.floor(in_day / F.lit(1_000_000)) % 60, 2),
        "SSS": _pad(F.floor(in_day / F.lit(1_000)) % 1000, 3),
    }


def iso_instant(ts: Column | str) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC."""
    p = utc_parts(ts)
    return F.concat(
        p["yyyy"], F.lit("-"), p["MM"], F.lit("-"), p["dd"], F.lit("T"),
        p["HH"], F.lit(":"), p["mm"], F.lit(":"), p["ss"], F.lit("."), p["SSS"], F.lit("Z"),
    )


def folder_path(ts: Column | str) -> Column:
    """'yyyy/MM/dd/HH/mm/ss/SSS' in UTC."""
    p = utc_parts(ts)
    return F.concat_ws("/", *(p[k] for k in ("yyyy", "MM", "dd", "HH", "mm", "ss", "SSS")))


def compact_stamp(ts: Column | str) -> Column:
    """'yyyyMMddTHHmmssSSSZ' in UTC."""
    p = utc_parts(ts)
    return F.concat(
        p["yyyy"], p["MM"], p["dd"], F.lit("T"), p["HH"], p["mm"], p["ss"], p["SSS"], F.lit("Z")
    )
