"""UTC timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a TIMESTAMP_NTZ in UTC."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def format_utc(timestamp: Column) -> Column:
    """Format a timestamp as a UTC string, such as '2024-03-09 17:05:00 UTC'."""
    return F.concat(
        F.substring_index(to_utc_ntz(timestamp).cast("string"), ".", 1), F.lit(" UTC")
    )
