"""Removing repeated export rows.

The exports deliver some rows more than once; copies share their id and are
identical in every column.  Keeping one row per id is therefore the same as
keeping distinct rows, which Spark runs as a partial (map-side) hash
aggregate followed by one shuffle on the row's hash.  Selecting the needed
columns first keeps wide text columns out of that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_id(df: DataFrame, id_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``id_col`` with ``columns`` (all columns by default).

    Relies on copies being identical; rows with one id that differ all stay.
    """
    cols = [id_col] + [c for c in (columns if columns is not None else df.columns) if c != id_col]
    return df.select(*cols).distinct()


def repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids occurring in two or more rows, with their number of copies."""
    return (
        df.groupBy(F.col(id_col).alias("id"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
