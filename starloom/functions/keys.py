"""Deterministic surrogate keys.

A key is the first ``length`` lowercase hex characters of the SHA-256
digest of a text's UTF-8 bytes.  It is a pure function of the text, so a
dimension member's id can be recomputed anywhere (no lookup join needed)
and equal texts get equal ids on every executor and every run.  A null
text gives a null key.

Fifteen hex characters are 60 bits; expect a collision with probability
about n^2 / 2^61 for n distinct texts (0.4% at 10^8 texts).  Pass a larger
``length`` where that matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_KEY_LENGTH = 15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str, length: int = DEFAULT_KEY_LENGTH) -> Column:
    """Hex prefix of SHA-256 over the UTF-8 text; null stays null."""
    if not 1 <= length <= 64:
        raise ValueError("key length must be between 1 and 64 hex characters")
    return F.substring(F.sha2(_col(c).cast("string"), 256), 1, length)


def composite_key(*parts: Column | str, length: int = DEFAULT_KEY_LENGTH) -> Column:
    """Key over the parts concatenated in order with no separator.

    ``concat`` (not ``concat_ws``) is used on purpose: any null part makes
    the whole key null instead of silently producing a valid-looking key.
    """
    if not parts:
        raise ValueError("composite_key needs at least one part")
    return surrogate_key(F.concat(*[_col(p).cast("string") for p in parts]), length)
