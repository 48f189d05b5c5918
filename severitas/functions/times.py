"""Times as delivered: text without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]*)?\z"


def clock_seconds(text: str) -> Column:
    """Seconds from 1970 to a time written ``YYYY-MM-DD HH:MM:SS``, taken as written.

    A fraction is ignored. NULL for anything else, also for a day that no month has.
    """
    time = F.col(text)
    part = lambda start: F.substring(time, start, 2).try_cast("bigint")
    day = F.unix_date(F.substring(time, 1, 10).try_cast("date")).cast("bigint")
    return F.when(time.rlike(TIME_PATTERN), 86_400 * day + 3_600 * part(12) + 60 * part(15) + part(18))
