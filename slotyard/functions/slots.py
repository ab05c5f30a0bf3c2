"""Ten-minute slot names: ``stations.<yyyyMMddHHmm>.csv``, the slot's UTC start.

Both directions are plain column expressions, so they stay inside generated
code: a name becomes a timestamp with ``regexp_extract`` and
``try_make_timestamp``, and a timestamp becomes a name with ``date_format``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotyard.schema import SLOT_MINUTES

# A slot file name: 'stations.', twelve digits yyyyMMddHHmm, '.csv' (case matters).
SLOT_NAME_PATTERN = r"^stations\.([0-9]{12})\.csv\z"
SLOT_NAME_PREFIX = "stations."
SLOT_NAME_SUFFIX = ".csv"
SLOT_TIME_FORMAT = "yyyyMMddHHmm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slot_ts_of_name(name: Column | str, slot_minutes: int = SLOT_MINUTES) -> Column:
    """Slot start for a slot file name, else NULL.

    NULL covers other files, impossible dates and times (hour 24, 30 February),
    eleven or thirteen digits, '.CSV', and minutes off the slot grid.
    """
    digits = F.regexp_extract(_col(name), SLOT_NAME_PATTERN, 1)
    minute = F.substring(digits, 11, 2).try_cast("int")
    ts = F.try_make_timestamp(
        F.substring(digits, 1, 4).try_cast("int"),
        F.substring(digits, 5, 2).try_cast("int"),
        F.substring(digits, 7, 2).try_cast("int"),
        F.substring(digits, 9, 2).try_cast("int"),
        minute,
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when((digits != "") & (minute % slot_minutes == 0), ts)


def slot_name_of_ts(ts: Column | str) -> Column:
    """The canonical file name of a slot (UTC session)."""
    return F.concat(F.lit(SLOT_NAME_PREFIX), F.date_format(_col(ts), SLOT_TIME_FORMAT),
                    F.lit(SLOT_NAME_SUFFIX))


def batch_hour_of(ts: Column | str) -> Column:
    """The batch hour a slot belongs to."""
    return F.date_trunc("hour", _col(ts))


def slot_index_of(ts: Column | str, slot_minutes: int = SLOT_MINUTES) -> Column:
    """Whole slots since the epoch; consecutive slots differ by one."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(slot_minutes * 60 * 1_000_000))


def slot_interval(slot_minutes: int = SLOT_MINUTES) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(slot_minutes))


def slot_end_of(ts: Column | str, slot_minutes: int = SLOT_MINUTES) -> Column:
    return _col(ts) + slot_interval(slot_minutes)


def align_up_to_slot(ts: Column | str, slot_minutes: int = SLOT_MINUTES) -> Column:
    """The first slot start at or after ``ts``."""
    step = slot_minutes * 60 * 1_000_000
    return F.timestamp_micros(F.ceil(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, keeping the microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def hour_of_request(batch_date: Column | str, batch_hour: Column | str) -> Column:
    """A requested batch hour from ``yyyyMMdd`` and an hour of day, 0 to 23,
    written with or without a leading zero. Anything else gives NULL."""
    date = _col(batch_date)
    hour = _col(batch_hour)
    ok = date.rlike(r"^[0-9]{8}\z") & hour.rlike(r"^[0-9]{1,2}\z")
    ts = F.try_make_timestamp(
        F.substring(date, 1, 4).try_cast("int"),
        F.substring(date, 5, 2).try_cast("int"),
        F.substring(date, 7, 2).try_cast("int"),
        hour.try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    return F.when(ok, ts)
