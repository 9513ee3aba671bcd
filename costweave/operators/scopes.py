"""Month scopes of a run: which bill months a refresh covers.

Scopes are calendar arithmetic around a reference time ``as_of`` (the clock
is an argument, never read). Only ``open`` looks at the data: it needs to
know whether the current month's bill has arrived and whether the end month
is still estimated.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.timefmt import ntz_literal
from costweave.operators.versions import ESTIMATED_INVOICE

EARLIEST_MONTH = "2006-01"


def _month(d: dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def _shift(month: str, n: int) -> str:
    y, m = int(month[:4]), int(month[5:7])
    k = y * 12 + (m - 1) + n
    return f"{k // 12:04d}-{k % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Months from ``first`` through ``last`` inclusive (empty when inverted)."""
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = _shift(cur, 1)
    return out


def calendar_scope(scope: str, as_of: dt.datetime, start_month: str = "2016-01") -> list[str] | None:
    """Months of a calendar scope, or None for ``open`` (which needs the data)."""
    now = _month(as_of.date())
    if scope == "latest":
        return [now]
    if scope == "last":
        return [_shift(now, -1)]
    if scope == "all":
        return month_range(start_month, now)
    if scope == "open":
        return None
    if m := re.fullmatch(r"(\d{4}-\d{2})\.\.(\d{4}-\d{2})", scope):
        lo, hi = m.groups()
        return [] if lo > hi or lo < EARLIEST_MONTH else month_range(lo, hi)
    if m := re.fullmatch(r"trailing (\d+)", scope):
        return month_range(_shift(now, -int(m.group(1))), now)
    if re.fullmatch(r"\d{4}-\d{2}", scope):
        return [scope]
    raise ValueError(f"unknown scope: {scope}")


def open_scope(files: DataFrame, items: DataFrame, as_of: dt.datetime) -> list[str]:
    """The open months: the newest arrived month, plus the month before unless the newest is final.

    Looks only at deliveries made by ``as_of``; the answer is one or two month
    keys, so collecting it is bounded.
    """
    now = _month(as_of.date())
    visible = files.where(F.col("delivered_at") <= ntz_literal(as_of))
    arrived = visible.where(F.col("bill_month") == now).limit(1).count() > 0
    end = now if arrived else _shift(now, -1)
    latest = (visible.where(F.col("bill_month") == end).groupBy("file_name")
              .agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id")))
    estimated = (items.join(latest.select("file_id"), "file_id", "left_semi")
                 .where(F.col("invoice_id") == ESTIMATED_INVOICE).limit(1).count() > 0)
    has_end = latest.limit(1).count() > 0
    final = has_end and not estimated
    return [end] if final else [_shift(end, -1), end]


def scope_months(spark: SparkSession, scope: str, as_of: dt.datetime, files: DataFrame, items: DataFrame,
                 start_month: str = "2016-01") -> list[str]:
    """Months covered by ``scope`` at ``as_of``."""
    months = calendar_scope(scope, as_of, start_month)
    return open_scope(files, items, as_of) if months is None else months
