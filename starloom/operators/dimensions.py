"""Hash-keyed dimensions: build, look up and merge.

A dimension here is the set of distinct values of one column, each with a
deterministic key (see ``starloom.functions.keys``).  Values compare as
exact text: case, white space and Unicode form all make distinct members.
A null value yields one member with null key and name, which validation
then rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import DEFAULT_KEY_LENGTH, surrogate_key
from starloom.runtime import bounded_broadcast


def dimension_names(column: str) -> tuple[str, str]:
    """Default (id, name) column names for a dimension over ``column``."""
    base = "person" if column == "name" else column.lower()
    return f"{base}_id", f"{base}_name"


def build_dimension(
    df: DataFrame,
    column: str,
    id_col: str | None = None,
    name_col: str | None = None,
    key_length: int = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Distinct values of ``column`` with their keys, as (id, name).

    Distinct is a partial-then-final hash aggregate, so a value that holds
    most rows is collapsed map-side before any shuffle.
    """
    d_id, d_name = dimension_names(column)
    id_col, name_col = id_col or d_id, name_col or d_name
    names = df.select(F.col(column).alias(name_col)).distinct()
    return names.select(surrogate_key(name_col, key_length).alias(id_col), F.col(name_col))


def lookup_key(
    df: DataFrame,
    column: str,
    dim: DataFrame,
    name_col: str,
    id_col: str,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Add ``id_col`` to ``df`` by exact-text lookup of ``column`` in ``dim``.

    Keeps every row of ``df``; a miss gives null.  The dimension must hold
    each name once (it does when built by ``build_dimension``).  It is
    broadcast only when its measured size fits the session's threshold;
    otherwise the join shuffles.
    """
    right = dim.select(F.col(name_col).alias("__lookup_name"), F.col(id_col)).where(
        F.col("__lookup_name").isNotNull()
    )
    right, _ = bounded_broadcast(right, max_broadcast_bytes)
    joined = df.join(right, F.col(column) == F.col("__lookup_name"), "left")
    return joined.drop("__lookup_name")


def merge_dimension(
    existing: DataFrame,
    candidates: Column | DataFrame,
    id_col: str,
    name_col: str,
    key_length: int = DEFAULT_KEY_LENGTH,
) -> DataFrame:
    """Members of ``candidates`` (one-column DataFrame of names) not yet in ``existing``.

    Returns only the new members, keyed, so the caller can append them to a
    stored dimension without touching existing rows.  Null names are ignored.
    """
    names = candidates.select(F.col(candidates.columns[0]).alias(name_col)).where(
        F.col(name_col).isNotNull()
    ).distinct()
    new = names.join(existing.select(name_col).where(F.col(name_col).isNotNull()), name_col, "left_anti")
    return new.select(surrogate_key(name_col, key_length).alias(id_col), F.col(name_col))
