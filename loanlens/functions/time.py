"""Submission-time parsing and zone-free time arithmetic.

Times carry no zone and are read as UTC clock time into TIMESTAMP_NTZ.
Differences of two TIMESTAMP_NTZ values are day-time intervals, so no
result here depends on the session time zone or its daylight-saving rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanlens.functions.text import strip_whitespace

# Year-month-day hour:minute:second; single-letter fields accept values
# with or without leading zeros.
CREATED_AT_PATTERN = "yyyy-M-d H:m:s"

_EPOCH = "1970-01-01 00:00:00"


def try_parse_created_at(col: Column) -> Column:
    """Submission text as TIMESTAMP_NTZ; NULL for text that is not a real calendar time."""
    text = strip_whitespace(col)
    valid = is_valid_created_at(col)
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(CREATED_AT_PATTERN)))


def is_valid_created_at(col: Column) -> Column:
    """True when the text (surrounding whitespace allowed) is a real calendar time."""
    text = strip_whitespace(col)
    return F.try_to_timestamp(text, F.lit(CREATED_AT_PATTERN)).isNotNull()


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as decimal(20,6)."""
    interval = (later - earlier).cast("interval second")
    return interval.cast("decimal(20,6)")


def whole_days_between(later: Column, earlier: Column) -> Column:
    """Whole 24-hour periods from ``earlier`` to ``later``, rounded down."""
    return F.floor(seconds_between(later, earlier) / F.lit(86400)).cast("long")


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours as a double."""
    return seconds_between(later, earlier).cast("double") / F.lit(3600.0)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, as a long."""
    epoch = F.lit(_EPOCH).cast("timestamp_ntz")
    return (ts - epoch).cast("interval second").cast("long")


def hour_bucket(ts: Column) -> Column:
    """Hours since the epoch as a long; NULL times go to the lowest bucket.

    Non-decreasing in time, so it splits one customer's ordered history
    into consecutive chunks (NULL times sort first in that history).
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(days * F.lit(24) + F.hour(ts).cast("long"), F.lit(-(2**62)))
