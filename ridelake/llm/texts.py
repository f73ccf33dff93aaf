"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.storage import run_folder


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text``, A-Z in lower case, split at ASCII white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts in ``column`` take about ``most_bytes``, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // most_bytes
        cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def groups_of(batches: Iterator[pd.DataFrame], key: str, rows_at_once: int = 50_000) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, in parts of about ``rows_at_once`` or one group that hold whole groups."""
    held, size = [], 0
    for batch in batches:
        if len(batch):
            held.append(batch)
            size += len(batch)
            keys = batch[key].to_numpy()
            if size >= rows_at_once and held[0][key].iloc[0] != keys[-1]:
                rows = pd.concat(held, ignore_index=True)
                end = int(np.flatnonzero(rows[key].to_numpy() == keys[-1])[0])
                yield rows.iloc[:end]
                held = [rows.iloc[end:]]
                size = len(held[0])
    if held:
        yield pd.concat(held, ignore_index=True)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    Later steps read the stored rows, so nothing before this point runs
    twice and a lost executor costs only its own tasks.
    """
    path = f"{run_folder(df.sparkSession, name)[0]}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_column: str, folds: int, fold: int):
    """Whether crc32 of the id, written as text, leaves ``fold`` modulo ``folds``.

    A missing id counts as the empty text.
    """
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds == fold
