"""Exact-value recodes."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode(c: Column | str, mapping: Mapping[str, Any]) -> Column:
    """Map exact texts to values; any other text or null gives null.

    Unlike a cast to boolean, nothing is guessed: ``yes``, ``Y`` or
    ``TRUE`` are not ``Yes``.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for text, value in mapping.items():
        out = (F.when if out is None else out.when)(c == F.lit(text), F.lit(value))
    return out if out is not None else F.lit(None)


def yes_no(c: Column | str) -> Column:
    """``Yes`` -> true, ``No`` -> false, anything else -> null."""
    return recode(c, {"Yes": True, "No": False})
