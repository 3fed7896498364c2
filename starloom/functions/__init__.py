"""Column expressions used throughout the star build."""

from starloom.functions.keys import composite_key, surrogate_key
from starloom.functions.dates import iso_date, mdy_date, parse_date, utc_date, week_start
from starloom.functions.recode import recode, yes_no

__all__ = [
    "surrogate_key",
    "composite_key",
    "iso_date",
    "mdy_date",
    "parse_date",
    "utc_date",
    "week_start",
    "recode",
    "yes_no",
]
