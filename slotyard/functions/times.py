"""Timestamp literals pinned to UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_timestamp(value: str | datetime) -> Column:
    """A TIMESTAMP literal; ISO text or a naive datetime is read as UTC."""
    when = datetime.fromisoformat(value) if isinstance(value, str) else value
    if when.tzinfo is not None:
        when = when.astimezone(timezone.utc).replace(tzinfo=None)
    seconds = when.second + when.microsecond / 1_000_000
    return F.make_timestamp(F.lit(when.year), F.lit(when.month), F.lit(when.day),
                            F.lit(when.hour), F.lit(when.minute),
                            F.lit(seconds).cast("decimal(8,6)"), F.lit("UTC"))
