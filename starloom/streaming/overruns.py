"""Alerts as soon as a person logs more hours on a client project than were planned there."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.dedup import one_per_id
from starloom.operators.facts import JOIN_KEYS
from starloom.runtime import bounded_broadcast
from starloom.streaming.entries import _finish, _run, distinct_entries

#: Hours beyond the plan that are still no overrun.
TOLERANCE = 0.001
TOTALS = ("client string, project string, name string, total double, alerted boolean, "
          "overrun struct<logged_at: timestamp, entry_id: bigint, logged_hours: double, planned_hours: double>")


def planned_hours(allocations: DataFrame) -> DataFrame:
    """Planned hours per client, project and person, each allocation once; only sums above 0."""
    once = one_per_id(allocations, "allocation_id", [*JOIN_KEYS, "estimated_hours"]).dropna(subset=list(JOIN_KEYS))
    return once.groupBy(*JOIN_KEYS).agg(F.sum("estimated_hours").alias("planned_hours")).where("planned_hours > 0")


def _add_batch(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Running total of each key after a batch, and the entry at which it first exceeded the plan, if it did in this batch.

    The total from ``before`` stands ahead of the batch's entries, which follow in order of recording.
    """
    start = before.select(*JOIN_KEYS, F.col("total").alias("hours"), (F.col("alerted") | F.col("overrun").isNotNull()).alias("alerted"))
    rows = start.unionByName(rows.withColumn("alerted", F.lit(False)), allowMissingColumns=True)
    place = F.struct("logged_at", "entry_id")
    so_far = Window.partitionBy(*JOIN_KEYS).orderBy("logged_at", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("logged_hours", F.sum("hours").over(so_far))
    over = F.col("logged_hours") > F.col("planned_hours") + TOLERANCE
    first = F.min(F.when(over, F.struct("logged_at", "entry_id", "logged_hours", "planned_hours")))
    return rows.groupBy(*JOIN_KEYS).agg(F.max_by("logged_hours", place).alias("total"), F.max("alerted").alias("alerted"),
                                        first.alias("overrun"))


def overrun_alerts_to_sink(stream: DataFrame, allocations: DataFrame, sink: str, checkpoint: str,
                           trigger_once: bool = True, delay: str | None = None) -> StreamingQuery:
    """Append one alert per client, project and person whose running total first exceeds the planned hours.

    Entries must arrive in order of logged_at, in batches of any size; repeated
    ones count once.  Each batch writes the totals after it to ``running_totals`` in
    the checkpoint folder, of which the next reads the last, and its alerts to its own
    ``batch_id`` partition of the sink.  A repeated batch replaces both, so a restart
    neither loses nor repeats any alert.
    """
    plan, _ = bounded_broadcast(planned_hours(allocations))
    rows = distinct_entries(stream, delay).join(plan, list(JOIN_KEYS)).select(
        *JOIN_KEYS, "entry_id", "logged_at", F.coalesce("hours", F.lit(0.0)).alias("hours"), "planned_hours")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        after = lambda i: os.path.join(checkpoint, "running_totals", f"batch_id={i}")
        before = spark.read.schema(TOTALS).parquet(after(batch_id - 1)) if batch_id else spark.createDataFrame([], TOTALS)
        _add_batch(batch, before).write.mode("overwrite").parquet(after(batch_id))
        new = spark.read.schema(TOTALS).parquet(after(batch_id)).where("overrun IS NOT NULL AND NOT alerted")
        new.select(*JOIN_KEYS, "overrun.entry_id", "overrun.logged_at", "overrun.logged_hours", "overrun.planned_hours").write.mode(
            "overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    w = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _finish(_run(stream.sparkSession, w, trigger_once), trigger_once)
