"""Casts with the semantics the lake was designed for."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648


def truncate_to_int(c: Column) -> Column:
    """Double to int as a non-ANSI cast does it, without raising.

    Truncates toward zero (1.9 -> 1, -1.9 -> -1), turns NaN into 0 and
    saturates at the int bounds (+Infinity -> 2147483647, -1e10 ->
    -2147483648).  NULL stays NULL.  Spark's default ANSI cast would raise
    on NaN and overflow instead, and ``try_cast`` would give NULL.
    """
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(c), F.lit(0))
        .when(c >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(c <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(c.cast("int"))
    )
