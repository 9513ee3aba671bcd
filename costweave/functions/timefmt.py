"""Timestamp and month-key expressions.

Bill timestamps are zoneless text ``yyyy-MM-dd HH:mm:ss`` with an optional
fraction of up to six digits. They become ``timestamp_ntz`` values; anything
that does not match the layout or names an impossible date becomes NULL.
Months are ``yyyy-MM`` text keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

USAGE_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
FILE_MONTH_PATTERN = r"(\d{4}-\d{2})\.csv(\.zip)?$"


def parse_usage_ts(col: Column) -> Column:
    """Parse bill timestamp text into ``timestamp_ntz``; NULL when unparseable."""
    return F.when(col.rlike(USAGE_TS_PATTERN), col.try_cast("timestamp_ntz"))


def month_of_file(file_name: Column) -> Column:
    """The ``yyyy-MM`` bill month named in a bill file name."""
    return F.nullif(F.regexp_extract(file_name, FILE_MONTH_PATTERN, 1), F.lit(""))


def month_start(month_key: Column) -> Column:
    """First day of a ``yyyy-MM`` month as a date."""
    return F.to_date(F.concat(month_key, F.lit("-01")), "yyyy-MM-dd")


def add_months_key(month_key: Column, n: int) -> Column:
    """The month key ``n`` calendar months after (or before) ``month_key``."""
    return F.date_format(F.add_months(month_start(month_key), n), "yyyy-MM")


def month_index(month_key: Column) -> Column:
    """Months since year 0, so consecutive months differ by one."""
    return (F.substring(month_key, 1, 4).cast("int") * 12
            + F.substring(month_key, 6, 2).cast("int"))


def epoch_seconds(text: Column, zone: str = "UTC") -> Column:
    """Seconds since the epoch of bill timestamp text read as wall-clock time in ``zone``.

    The fraction is kept, so the result is a double.
    """
    local = parse_usage_ts(text)
    utc = local if zone == "UTC" else F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, utc) / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds (with fraction) from ``start`` to ``end``; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def hours_between(start: Column, end: Column) -> Column:
    """Hours (with fraction) from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)


def ntz_literal(value) -> Column:
    """A Python datetime as a ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
