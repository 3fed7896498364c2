"""Applying a change feed to an entry snapshot.

A snapshot holds each entry as first recorded; the feed holds later
changes (``upsert`` carries the full new image, ``delete`` removes the
entry).  Feeds arrive out of order and with repeated deliveries, so the
winning change of an entry is always the one with the latest
``changed_at``, ties going to the larger ``change_id`` — never the last
delivered.  Applying a feed is therefore idempotent and order-free.

Plan shape: winners are found by a grouped ``max`` over a struct that
sorts by (changed_at, change_id), which Spark pre-aggregates map-side, so
an entry with many changes never piles up in one task.  The snapshot is
deduplicated by entry id with a partial aggregate (one shuffle); the merge
join then reuses that partitioning on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import ENTRY_VALUE_COLUMNS

ID = "entry_id"


def snapshot_by_id(entries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per entry id (copies are identical), hash-partitioned by id.

    Copies are collapsed map-side before the shuffle (a partial aggregate),
    so an entry exported a huge number of times never fills one task; the
    result comes out partitioned by id, which the merge join then reuses.
    """
    cols = columns or [c for c in entries.columns if c != ID]
    return entries.select(ID, *cols).dropDuplicates([ID])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each delivered change once (repeated deliveries are identical rows)."""
    return changes.distinct()


def winning_changes(changes: DataFrame, as_of: Column | None = None,
                    values: Sequence[str] = ENTRY_VALUE_COLUMNS) -> DataFrame:
    """Per entry, the change with the latest changed_at (ties: larger change_id).

    With ``as_of`` only changes made at or before that instant compete.
    Repeated deliveries of a change don't matter.  Columns: entry_id, op,
    changed_at, change_id and ``values``.
    """
    c = changes
    if as_of is not None:
        c = c.where(F.col("changed_at") <= as_of)
    order = F.struct(
        F.col("changed_at").alias("changed_at"),
        F.col("change_id").alias("change_id"),
        F.col("op").alias("op"),
        *[F.col(v).alias(v) for v in values],
    )
    win = c.groupBy(ID).agg(F.max(order).alias("w"))
    return win.select(ID, "w.*")


def apply_changes(snapshot: DataFrame, changes: DataFrame, as_of: Column | None = None,
                  values: Sequence[str] = ENTRY_VALUE_COLUMNS) -> DataFrame:
    """Current state: snapshot merged with the winning change of each entry.

    An upsert replaces all value columns (nulls included) or inserts an
    unknown entry; a delete removes the entry; deletes of unknown ids do
    nothing.  Columns: entry_id, ``values`` (name just those needed, and no
    others are read), logged_at (null for inserted entries) and
    last_changed_at (null when unchanged).  With ``as_of``, only snapshot rows
    logged and changes made by then count.
    """
    snap = snapshot
    if as_of is not None:
        snap = snap.where(F.col("logged_at") <= as_of)
    snap = snapshot_by_id(snap, [*values, "logged_at"])
    win = winning_changes(changes, as_of, values)
    s, w = snap.alias("s"), win.alias("w")
    merged = s.join(w, F.col(f"s.{ID}") == F.col(f"w.{ID}"), "full")
    changed = F.col("w.op").isNotNull()
    out = merged.where(F.coalesce(F.col("w.op"), F.lit("")) != F.lit("delete")).select(
        F.coalesce(F.col(f"s.{ID}"), F.col(f"w.{ID}")).alias(ID),
        *[F.when(changed, F.col(f"w.{v}")).otherwise(F.col(f"s.{v}")).alias(v) for v in values],
        F.col("s.logged_at").alias("logged_at"),
        F.col("w.changed_at").alias("last_changed_at"),
    )
    return out


def version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every entry with validity intervals.

    Version 1 is the snapshot row (valid from logged_at) when there is one,
    then each change ordered by changed_at and change_id.  ``valid_to`` is
    the next version's ``valid_from``.  Deletes are versions with
    ``is_deleted`` true and null values.

    Rows are dealt by entry once; repeated rows go and versions are numbered there.
    """
    from pyspark.sql import Window

    snap = snapshot.select(
        ID, *ENTRY_VALUE_COLUMNS, F.col("logged_at").alias("valid_from"),
        F.lit(0).alias("__kind"), F.lit(None).cast("long").alias("__change_id"),
        F.lit(False).alias("is_deleted"),
    )
    is_delete = F.col("op") == F.lit("delete")
    chg = changes.select(
        ID,
        *[F.when(is_delete, F.lit(None).cast(changes.schema[v].dataType)).otherwise(F.col(v)).alias(v)
          for v in ENTRY_VALUE_COLUMNS],
        F.col("changed_at").alias("valid_from"), F.lit(1).alias("__kind"),
        F.col("change_id").alias("__change_id"), is_delete.alias("is_deleted"),
    )
    allv = snap.unionByName(chg).repartition(ID).distinct()
    w = Window.partitionBy(ID).orderBy("__kind", "valid_from", "__change_id")
    out = allv.select(
        "*",
        F.row_number().over(w).cast("int").alias("version"),
        F.lead("valid_from").over(w).alias("valid_to"),
    )
    return out.select(ID, *ENTRY_VALUE_COLUMNS, "version", "valid_from", "valid_to", "is_deleted")


def late_changes(changes: DataFrame) -> DataFrame:
    """Changes delivered after a newer change of the same entry, and after how many.

    A change is late when some change of the same entry has a smaller
    change_id (delivered earlier) and a later changed_at.  These are counted as
    inversions: an entry's deliveries are halved again and again, and each change
    of a later half counts the newer ones of the half before it in one ordered
    pass.  An entry with n changes costs n log n rows, however many are inverted.
    """
    from pyspark.sql import Window

    delivered = Window.partitionBy(ID).orderBy("change_id")
    c = distinct_changes(changes.select("change_id", ID, "changed_at", "op")).select(
        "*", (F.row_number().over(delivered) - 1).alias("__place"), F.count(F.lit(1)).over(Window.partitionBy(ID)).alias("__n"))
    # Two places part at the highest bit in which they differ: there they are in neighbouring halves.
    halved = c.where("__n > 1").withColumn("__bit", F.explode(F.expr("sequence(0, length(bin(__n - 1)) - 1)"))).select(
        "change_id", ID, "changed_at", "op", "__bit", F.expr("shiftright(__place, __bit + 1)").alias("__pair"),
        F.expr("shiftright(__place, __bit) & 1").alias("__later"))
    # Of changes made at the same time, those of the later half come first and so count none of the others.
    newest = Window.partitionBy(ID, "__bit", "__pair").orderBy(F.desc("changed_at"), F.desc("__later")).rowsBetween(
        Window.unboundedPreceding, 0)
    counted = halved.withColumn("__newer", F.sum(1 - F.col("__later")).over(newest)).where("__later = 1 and __newer > 0")
    return counted.groupBy("change_id", ID, "changed_at", "op").agg(F.sum("__newer").alias("newer_changes"))
