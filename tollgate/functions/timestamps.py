"""Time expressions that do not depend on the session time zone.

The engine's timestamps are UTC wall-clock values without a zone
(``TIMESTAMP_NTZ``).  Python ``datetime`` literals and ``date_trunc`` both
pass through a zoned timestamp and so through the session time zone; these
helpers stay on the zone-less clock instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ntz_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal with exactly the wall-clock value of ``value``."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_ntz(col: Column, unit: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the start of its ``day`` or ``hour`` on the same clock."""
    midnight = F.to_date(col).cast("timestamp_ntz")
    if unit == "day":
        return midnight
    if unit == "hour":
        return F.timestamp_add("HOUR", F.hour(col), midnight)
    raise ValueError(f"unsupported unit {unit!r}")


def truncate_time(col: Column, unit: str, data_type: T.DataType) -> Column:
    """Truncate a timestamp column to ``unit``, keeping its type."""
    if isinstance(data_type, T.TimestampNTZType):
        return truncate_ntz(col, unit)
    return F.date_trunc(unit, col).cast(data_type)
