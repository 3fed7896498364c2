"""Strict date parsing and calendar helpers.

Exports carry dates as text in several shapes.  The star only accepts
``YYYY-MM-DD`` naming a real day; anything else (``M/D/YYYY``, impossible
days such as ``2023-09-31``, a time of day, surrounding spaces) reads as
null instead of failing the job, so bad rows can be counted and
quarantined rather than aborting a large run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MDY_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c: Column | str) -> Column:
    """Date of an exact ``YYYY-MM-DD`` text naming a real day, else null."""
    c = _col(c)
    shaped = (F.length(c) == 10) & c.rlike(ISO_DATE_PATTERN)
    return F.when(shaped, F.try_to_date(c, "yyyy-MM-dd"))


def mdy_date(c: Column | str) -> Column:
    """Date of a ``M/D/YYYY`` text (1-2 digit month and day) naming a real day."""
    c = _col(c)
    shaped = (F.length(c) <= 10) & c.rlike(MDY_DATE_PATTERN)
    return F.when(shaped, F.try_to_date(c, "M/d/yyyy"))


def parse_date(c: Column | str, fmt: str | None = None) -> Column:
    """Date of a text in one stated format; null for any other text.

    Without ``fmt`` this is ``iso_date``.  Formats are never guessed: a file
    written ``7/3/2023`` is read with ``fmt="M/d/yyyy"``.
    """
    if fmt is None:
        return iso_date(c)
    if fmt == "M/d/yyyy":
        return mdy_date(c)
    return F.try_to_date(_col(c), fmt)


def week_start(d: Column | str) -> Column:
    """Monday of the ISO week holding date ``d``."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def iso_text(d: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date column."""
    return F.date_format(_col(d), "yyyy-MM-dd")
