"""Text normalization for spotting spelling variants of names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _fold(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).lower().split())


def _fold_batch(names: pd.Series) -> pd.Series:
    return names.map(_fold, na_action="ignore")


def fold_name(c: Column | str) -> Column:
    """Unicode NFC, lower case, trimmed, inner white space runs as one space.

    Spark has no Unicode normalization built in, so this is an Arrow-batched
    pandas UDF; apply it to distinct names, not to every row.
    """
    udf = pandas_udf(_fold_batch, "string")
    return udf(F.col(c) if isinstance(c, str) else c)
