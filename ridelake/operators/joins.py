"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side broadcast to every executor, in rows and in estimated bytes.
# The small sides in this lake are lists of files or months: a few numbers
# and a file name per row.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _estimated_size(small: DataFrame) -> tuple[int, int]:
    """Rows and estimated bytes of ``small``, measured in one aggregation.

    Numbers, booleans, dates and timestamps count 8 bytes; strings count
    their UTF-8 length; nested values count the length of their JSON text.
    """
    fixed = 0
    measured = []
    for f in small.schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            measured.append(F.octet_length(col))
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            measured.append(F.octet_length(F.to_json(F.struct(col))))
        else:
            fixed += 8
    measures = [F.count(F.lit(1)).alias("rows")]
    measures += [F.sum(m).alias(f"m{i}") for i, m in enumerate(measured)]
    row = small.agg(*measures).first()
    rows = row["rows"]
    return rows, rows * fixed + sum(row[f"m{i}"] or 0 for i in range(len(measured)))


def join_small(
    large: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    small_rows: int | None = None,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only when it is small.

    The size of ``small`` is measured first (rows and bytes).  Within both
    bounds the join is a broadcast hash join and ``large`` is never
    shuffled; beyond them it falls back to a shuffle join, where adaptive
    execution can still split skewed keys.  A caller that already knows the
    row count of a side of numbers and short names passes ``small_rows``
    to skip the measurement; the row bound then applies alone.
    """
    if small_rows is None:
        rows, size = _estimated_size(small)
        fits = rows <= max_rows and size <= max_bytes
    else:
        fits = small_rows <= max_rows
    # Spark's own estimate knows nothing of long strings, so the choice is explicit both ways.
    return large.join(F.broadcast(small) if fits else small.hint("merge"), on, how)
