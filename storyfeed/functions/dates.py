"""Dates of posts and of stored items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Posts carry `created_at` as e.g. "Wed Mar 01 01:11:12 +0200 2017".  Spark
# cannot parse a day-of-week field, so the first four characters are checked
# by pattern and the rest parsed.
CREATED_AT_PATTERN = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def created_at_timestamp(created_at: Column) -> Column:
    """The instant a post was created, or null when the text does not parse."""
    return F.when(
        created_at.rlike(CREATED_AT_PATTERN),
        F.try_to_timestamp(F.substr(created_at, F.lit(5)), F.lit(CREATED_AT_FORMAT)),
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant as yyyy-MM-dd text.

    Computed from epoch seconds so that it does not depend on the session
    time zone.
    """
    days = F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days).cast("string")


def post_day(created_at: Column) -> Column:
    """UTC yyyy-MM-dd of a post's created_at, null if unparseable."""
    return utc_day(created_at_timestamp(created_at))
