"""Expressions that derive dates, durations, flags and remote status from a posting's string columns."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtide.functions.text import as_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)


def extract_date(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, returning null if it is missing or invalid.

    The format is checked first because a plain cast also accepts '2024' and '2024-3-7'.
    """
    date_prefix = F.substring(text, 1, 10)
    return F.when(date_prefix.rlike(r"^\d{4}-\d\d-\d\d"), date_prefix.try_cast("date"))


def is_first_seen_before(cutoff_date: datetime.date) -> Column:
    """Check whether a posting was first seen before ``cutoff_date``. Null if it has no valid date."""
    return extract_date("first_seen") < cutoff_date


def duration_days() -> Column:
    """Return the days from ``first_seen`` to ``last_processed_time``. Negative if the latter is earlier."""
    return F.datediff(extract_date("last_processed_time"), extract_date("first_seen"))


def mean_days(total: Column | str, count: Column | str) -> Column:
    """Compute the mean duration from an exact sum and count. Null if the count is zero."""
    return F.try_divide(total, count).cast("float")


def is_remote() -> Column:
    """Check whether the location or job type contains 'remote', ignoring case. Never null."""
    return F.lower(F.concat_ws(" ", "job_location", "job_type")).contains("remote")


def to_stored_flag(flag: Column | str) -> Column:
    """Convert a flag from the feed format ('true'/'false') to the table format ('t'/'f')."""
    flag = as_column(flag)
    return F.when(flag == "true", "t").when(flag == "false", "f").otherwise(flag)


def to_feed_flag(flag: Column | str) -> Column:
    """Convert a flag from the table format ('t'/'f') to the feed format ('true'/'false')."""
    flag = as_column(flag)
    return F.when(flag == "t", "true").when(flag == "f", "false").otherwise(flag)


def to_boolean_flag(flag: Column | str) -> Column:
    """Parse a flag in either format as a boolean, ignoring case. Null for unrecognized values."""
    flag = F.lower(flag)
    return F.when(flag.isin("t", "true"), True).when(flag.isin("f", "false"), False)
