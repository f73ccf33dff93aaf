"""Sums of totals that stay right when rides come and go.

Sums of doubles lose digits when values are taken away again, and never recover
from an infinite one.  So totals add up as decimals, and those that are no
ordinary number are only counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.numeric import round_half_up

# A total of 10**18 dollars or more counts as infinite.
EXACT = "decimal(28,10)"


def total_sums(n: Column, total: Column) -> dict[str, Column]:
    """Columns to add up, by name: ``n`` is 1 for a ride that comes and -1 for one that goes."""
    exact = total.try_cast(EXACT)
    strange = exact.isNull() & ~F.isnan(total)
    return {
        "priced": F.when(total.isNotNull(), n),
        "total": F.when(n > 0, exact).otherwise(-exact),
        "upward": F.when(strange & (total > 0), n),
        "downward": F.when(strange & (total < 0), n),
        "unknown": F.when(F.isnan(total), n),
    }


def mean_total() -> Column:
    """The mean, rounded to cents, from columns that hold the sums; null without totals."""
    priced, total, upward, downward, unknown = (F.col(c) for c in ("priced", "total", "upward", "downward", "unknown"))
    return (
        F.when(priced == 0, F.lit(None).cast("double"))
        .when((unknown > 0) | ((upward > 0) & (downward > 0)), F.lit(float("nan")))
        .when(upward > 0, F.lit(float("inf")))
        .when(downward > 0, F.lit(float("-inf")))
        .otherwise(round_half_up(total.cast("double") / priced, 2))
    )
