"""Money aggregation.

Double sums depend on the order rows arrive in, which depends on
partitioning. Sums of money are taken as decimals with ten fractional digits,
which are exact and order independent, and turned back into doubles for
ratios and output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(38,10)"
# Usage may be a few bytes counted in gigabytes or a huge count of requests, so
# its whole and fractional parts are summed apart, each with all its digits.
LARGEST_USAGE = 1e30


def money_sum(col: Column) -> Column:
    """Exact sum of money as a decimal, for sums that are added up again later."""
    return F.sum(col.cast(MONEY_DECIMAL))


def exact_sum(col: Column) -> Column:
    """Order-independent sum of a double column, returned as a double (NULL over no values)."""
    return money_sum(col).cast("double")


def exact_sum_or_zero(col: Column) -> Column:
    """Like ``exact_sum`` but an empty sum is 0."""
    return F.coalesce(exact_sum(col), F.lit(0.0))


def usage_sums(usage: Column) -> list[Column]:
    """Exact sums of a double column of any size, as ``usage_whole`` and ``usage_part`` (see ``usage_total``).

    Values beyond ``LARGEST_USAGE`` either way count as that.
    """
    bounded = F.when(usage.isNotNull(), F.least(F.greatest(usage, F.lit(-LARGEST_USAGE)), F.lit(LARGEST_USAGE)))
    part = bounded % 1
    return [F.sum((bounded - part).cast("decimal(38,0)")).alias("usage_whole"), F.sum(part.cast("decimal(38,20)")).alias("usage_part")]


def usage_total(whole: Column, part: Column) -> Column:
    """The double that ``usage_sums`` stand for."""
    return whole.cast("double") + part.cast("double")
