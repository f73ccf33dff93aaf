"""Conforming trip files of any physical layout to the declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schemas import TRIP_SCHEMA


def resolve(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` called ``name``, matched exactly first, then ignoring case."""
    if name in df.columns:
        return name
    folded = [c for c in df.columns if c.lower() == name.lower()]
    return folded[0] if folded else None


def convert(df: DataFrame, name: str, target: T.DataType) -> Column:
    """Exact conversion of a column of ``df``; a value that does not fit the target becomes NULL.

    So does every value of a type that has no conversion to the target.
    """
    converted = F.col("`" + name.replace("`", "``") + "`").try_cast(target)
    try:
        df.select(converted)
    except AnalysisException:
        return F.lit(None).cast(target)
    return converted


def conform_trips(df: DataFrame, keep: Sequence[str] = ("delivery_id",)) -> DataFrame:
    """Trip rows of any layout, as ``keep`` columns then the 19 declared columns.

    Columns are matched by name ignoring case and converted to the declared
    types: integers widen exactly, integers outside the int range become
    NULL, timestamps keep their zone-less wall-clock values.  A declared
    column missing from the layout is NULL.  Rows are never dropped.
    """
    kept = [F.col(f"`{resolve(df, k) or k}`").alias(k) for k in keep]
    trip_cols = []
    for f in TRIP_SCHEMA.fields:
        found = resolve(df, f.name)
        if found is None:
            trip_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif df.schema[found].dataType == f.dataType:
            trip_cols.append(F.col(f"`{found}`").alias(f.name))
        else:
            trip_cols.append(convert(df, found, f.dataType).alias(f.name))
    return df.select(*kept, *trip_cols)
