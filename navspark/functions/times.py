"""Timestamps without a time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def naive_timestamp(value: dt.datetime | str) -> Column:
    """A literal of ``value`` as written, whatever the time zone of the session."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")
