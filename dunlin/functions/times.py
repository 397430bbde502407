"""Parsing and arithmetic for local timestamps.

The logs contain wall-clock timestamps without a time zone. Several Spark functions convert through the session
time zone, which shifts timestamps around daylight-saving transitions. The functions here avoid that.
"""

import re
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunlin.functions.numbers import integer_divide

SECONDS_PER_DAY = 86_400
DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
TIME_PATTERN = rf"^{DATETIME_PATTERN}\z"
OFFSET_TIME_PATTERN = rf"^{DATETIME_PATTERN}(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"


def parse_time(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp in the given Spark datetime pattern, or any ISO format by default. Return null if invalid."""
    if pattern is None:
        return text.try_cast("timestamp_ntz")
    is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(is_parseable, F.to_timestamp_ntz(text, F.lit(pattern)))


def parse_full_time(text: Column) -> Column:
    """Parse like `parse_time`, but require a complete date and time so that truncated values are rejected."""
    return F.when(text.rlike(TIME_PATTERN), parse_time(text))


def parse_logged_time(
    text: Column, pattern: str | None = None, timezone: str | None = None
) -> Column:
    """Parse a complete timestamp in ISO format or the given pattern as local time. Return null if truncated or invalid.

    Timestamps with a UTC offset are converted to `timezone`, the logs' local time zone, or become null if it is unset.
    """
    pattern_has_offset = pattern is not None and re.search(
        "[XxZzOV]", re.sub("'[^']*'", "", pattern)
    )
    if pattern is not None and not pattern_has_offset:
        return parse_time(text, pattern)
    local_ts = F.lit(None).cast("timestamp_ntz") if pattern else parse_full_time(text)
    if timezone is None:
        return local_ts
    offset_ts = F.when(text.rlike(OFFSET_TIME_PATTERN), text.try_cast("timestamp"))
    instant = F.try_to_timestamp(text, F.lit(pattern)) if pattern else offset_ts
    utc_ts = F.lit("1970-01-01").cast("timestamp_ntz") + F.unix_micros(
        instant
    ) * to_interval(timedelta(microseconds=1))
    return F.coalesce(
        local_ts, F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ts)
    )


def to_interval(duration: timedelta) -> Column:
    """Convert a duration to an interval that can be added to a timestamp column."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def days_since(time: Column, reference_time: Column) -> Column:
    """Count whole 24-hour periods from `time` to `reference_time`. For example, 23:00 to 01:00 is 0 days."""
    return integer_divide(seconds_between(time, reference_time), SECONDS_PER_DAY)


def fractional_days_since(time: Column, reference_time: Column) -> Column:
    """Return the number of 24-hour periods from `time` to `reference_time`, with microsecond precision."""
    return (reference_time - time).cast("decimal(18, 6)").cast(
        "double"
    ) / SECONDS_PER_DAY


def row_latest(timestamps: Sequence[Column]) -> Column:
    """Return the latest of the timestamps in each row, ignoring nulls."""
    return F.greatest(*timestamps) if len(timestamps) > 1 else timestamps[0]


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def month_start(time: Column) -> Column:
    """Return the first date of the timestamp's calendar month."""
    return F.trunc(time.cast("date"), "month")


def month_label(time: Column) -> Column:
    """Format the timestamp's calendar month as yyyy-MM."""
    return F.substring(time.cast("date").cast("string"), 1, 7)
