"""What the embedding operators share: which vectors count, and equal vectors as one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow import column


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (of doubles) of the rows that can be compared by cosine.

    Left out are null ids and vectors that are null, empty, zero, or hold a
    null, NaN or infinite component.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    out = rows.select(column(rows, id_col).cast("long").alias("id"),
                      column(rows, vector_col).cast("array<double>").alias("vector"))
    return out.where(F.col("id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1, in double precision; scaled first, so that no square overflows."""
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(1, keepdims=True)
    return v / np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]
