"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-01, day 0 of the Unix calendar, was a Thursday; Monday is day 4.
_MONDAY = 4


def utc_monday(ts: Column) -> Column:
    """The Monday (a DATE) of the UTC week holding the instant ``ts``."""
    days = F.floor(F.unix_seconds(ts) / 86400)
    since_monday = F.pmod(days - _MONDAY, F.lit(7))
    return F.date_from_unix_date((days - since_monday).cast("int"))
