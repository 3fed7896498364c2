"""The allocation-to-entry join and the work-tracking fact.

The fact pairs every allocation row with every time-entry row of the same
(client, project, name), compared as exact text; null never matches.  An
allocation without any entry keeps one row with the entry side null (its
keys are then null and validation rejects it), unless ``unmatched='drop'``.

Plan shape.  A left join cannot broadcast its preserved side, and adaptive
skew handling cannot split the non-preserved side of an outer join, so a
plain ``alloc LEFT JOIN entries`` would shuffle the (huge) entry table and
leave a hot key in one task.  Instead the fact is built as

* matched pairs: ``entries INNER JOIN allocations``, broadcasting the
  allocation side when its measured size allows (the entry table is then
  never shuffled), otherwise a shuffle join whose skewed partitions
  adaptive execution can split on either side; plus
* unmatched allocations: ``allocations LEFT ANTI JOIN`` the distinct join
  keys of the entries, which is aggregated map-side first and stays small.

The union of the two equals the left join exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import iso_text, parse_date
from starloom.functions.keys import DEFAULT_KEY_LENGTH, composite_key, surrogate_key
from starloom.functions.recode import yes_no
from starloom.runtime import bounded_broadcast

JOIN_KEYS = ("client", "project", "name")

FACT_COLUMNS = [
    "work_tracking_id", "client_id", "project_id", "role_id", "person_id", "task_id",
    "date", "billable", "hours_logged", "estimated_hours", "task_note",
    "start_date", "end_date",
]

# Storage layout of the stored fact.
FACT_PARTITION_COLUMNS = ["date"]
FACT_CLUSTER_COLUMNS = ["project_id", "client_id", "person_id", "task_id"]


def _non_null(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def pair_rows(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = JOIN_KEYS,
    unmatched: str = "keep",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Many-to-many equi-join keeping unmatched ``left`` rows (left outer join).

    ``left`` is the smaller side (allocations), ``right`` the large one
    (entries).  Columns other than ``keys`` must not clash.  With
    ``unmatched='drop'`` this is an inner join.
    """
    if unmatched not in ("keep", "drop"):
        raise ValueError("unmatched must be 'keep' or 'drop'")
    keys = list(keys)
    small, _ = bounded_broadcast(left, max_broadcast_bytes)
    # Null keys never match; dropping them before the join keeps null-heavy
    # keys out of one shuffle partition.
    matched = right.where(_non_null(keys)).join(small, on=keys, how="inner")
    if unmatched == "drop":
        return matched
    right_keys = right.select(*keys).where(_non_null(keys)).distinct()
    lonely = left.join(right_keys, on=keys, how="left_anti")
    return matched.unionByName(lonely, allowMissingColumns=True)


def allocation_entry_pairs(
    allocations: DataFrame,
    entries: DataFrame,
    unmatched: str = "keep",
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Raw join: one row per (allocation row, matching entry row).

    The two ``task`` columns are renamed before joining: the allocation's to
    ``assigned_task``, the entry's to ``task_action``.
    """
    a = allocations.withColumnRenamed("task", "assigned_task")
    e = entries.withColumnRenamed("task", "task_action")
    return pair_rows(a, e, JOIN_KEYS, unmatched, max_broadcast_bytes)


def with_row_id(rows: DataFrame, key_length: int = DEFAULT_KEY_LENGTH) -> DataFrame:
    """Fact rows with their ``work_tracking_id``, which follows from the other ids and the date."""
    wt_id = composite_key(
        "client_id", "project_id", "task_id", "role_id", "person_id", iso_text("date"),
        length=key_length,
    )
    return rows.select(wt_id.alias("work_tracking_id"), *FACT_COLUMNS[1:])


def build_fact(
    allocations: DataFrame,
    entries: DataFrame,
    unmatched: str = "keep",
    key_length: int = DEFAULT_KEY_LENGTH,
    max_broadcast_bytes: int | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """The work-tracking fact, 13 columns in ``FACT_COLUMNS`` order (see ``fact_rows``)."""
    return with_row_id(fact_rows(allocations, entries, unmatched, key_length, max_broadcast_bytes, date_format), key_length)


def fact_rows(
    allocations: DataFrame,
    entries: DataFrame,
    unmatched: str = "keep",
    key_length: int = DEFAULT_KEY_LENGTH,
    max_broadcast_bytes: int | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """The fact without its row ids, for rows that are moved before ``with_row_id`` adds them.

    Dates are read in ``date_format`` (strict ``YYYY-MM-DD`` by default);
    other texts give null dates.

    Allocation-side keys and dates are computed once per allocation, before
    the join; only the row id is computed per pair.
    Dimension ids are recomputed from names rather than looked up, since
    each id is a pure function of its name.
    """
    a = allocations.select(
        *JOIN_KEYS,
        surrogate_key("client", key_length).alias("client_id"),
        surrogate_key("project", key_length).alias("project_id"),
        surrogate_key("role", key_length).alias("role_id"),
        surrogate_key("name", key_length).alias("person_id"),
        F.col("estimated_hours").cast("double").alias("estimated_hours"),
        parse_date("start_date", date_format).alias("start_date"),
        parse_date("end_date", date_format).alias("end_date"),
    )
    e = entries.select(
        *JOIN_KEYS,
        surrogate_key("task", key_length).alias("task_id"),
        parse_date("date", date_format).alias("date"),
        yes_no("billable").alias("billable"),
        F.col("hours").cast("double").alias("hours_logged"),
        F.col("note").alias("task_note"),
    )
    return pair_rows(a, e, JOIN_KEYS, unmatched, max_broadcast_bytes).select(*FACT_COLUMNS[1:])
