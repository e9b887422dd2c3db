"""Embedding vectors on an integer grid, on which sums and inner products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gridded(rows: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``rows`` with ``x`` in place of the vector: each entry times ``scale``, rounded down.

    Left out are rows whose vector is null or empty, holds a null, NaN or infinite entry,
    or has another number of entries than most vectors (of equally many, the longer stay).
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    most = rows.groupBy(F.size(vector).alias("entries")).count().orderBy(F.desc("count"), F.desc("entries")).first()
    rows = rows.where(F.size(vector) == (most["entries"] if most else 0))
    return rows.withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * scale))).drop(*{vector} - {"x"})


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1 if len(column) else 0)
