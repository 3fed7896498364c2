"""Fewer, ordered files for stored tables that many appends have scattered."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.validation import TableSpec
from starloom.runtime import bounded_broadcast

#: Bytes of a file after compaction, about.
FILE_BYTES = 128 << 20


def file_ranges(stored: DataFrame, partition: str, column: str) -> DataFrame:
    """Rows, bytes and smallest and largest ``column`` of each file of a stored table, with its partition value."""
    meta = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    return stored.select(F.col(partition).alias("part"), F.col(column).alias("value"), *meta).groupBy("part", "file", "bytes").agg(
        F.count(F.lit(1)).alias("rows"), F.min("value").alias("low"), F.max("value").alias("high"))


def overlapping_files(files: DataFrame) -> DataFrame:
    """Per partition, the pairs of files whose ranges share more than an end point."""
    a, b = files.alias("a"), files.alias("b")
    pairs = a.join(b, F.col("a.part").eqNullSafe(F.col("b.part")) & (F.col("a.file") < F.col("b.file"))
                   & (F.col("a.low") < F.col("b.high")) & (F.col("b.low") < F.col("a.high")))
    return pairs.groupBy(F.col("a.part").alias("part")).agg(F.count(F.lit(1)).alias("overlaps"))


def _slots(stored: DataFrame, files: DataFrame, spec: TableSpec, file_bytes: int) -> DataFrame:
    """Which file of its day each combination of cluster values goes to, for days that need several files.

    Combinations are put in order and cut where the rows before them fill the next
    file, so the files of a day follow one another.  Only one row a combination is ordered.
    """
    day, *order = spec.partition_by[0], *spec.cluster_by
    wanted = F.least("files", F.ceil(F.col("bytes") / file_bytes)).alias("wanted")
    large = files.groupBy("part").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.sum("rows").alias("all")).select(
        "part", "all", wanted).where("wanted > 1")
    large, _ = bounded_broadcast(large)
    counted = stored.join(large, F.col(day).eqNullSafe(F.col("part"))).groupBy("part", "all", "wanted", *order).agg(
        F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return counted.select("part", *order, F.floor(before * F.col("wanted") / F.col("all")).cast("int").alias("slot"))


def compact(spark: SparkSession, database: str, spec: TableSpec, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite the days of a stored table that have more files than they need, or files whose ranges overlap.

    ``spec`` has one partition column.  A day becomes one file, or several of
    about ``file_bytes`` cut by ranges of the cluster columns, never more files
    than it had.  New files go to the new ``folder``; then each day is switched to
    them in one catalog step.  Both versions of a day hold the same rows, so a
    stop at any point neither loses nor repeats any, and the job can run again.
    The old files stay where they are.
    """
    day, *order = spec.partition_by[0], *spec.cluster_by
    name = f"`{database}`.`{spec.name}`"
    stored = spark.table(name)
    files = file_ranges(stored, day, order[0])
    overlaps = overlapping_files(files)
    sizes = files.groupBy("part").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
    scattered = sizes.join(overlaps.withColumnRenamed("part", "__part"), F.col("part").eqNullSafe(F.col("__part")), "left").where(
        (F.col("files") > F.ceil(F.col("bytes") / file_bytes)) | F.col("overlaps").isNotNull())
    # Days are bounded by the calendar.
    days = [r.part for r in scattered.select("part").collect()]
    if not days:
        return
    known = [d for d in days if d is not None]
    touched = stored.where(F.col(day).isin(known) | (F.col(day).isNull() if None in days else F.lit(False)))
    slots, _ = bounded_broadcast(_slots(touched, files, spec, file_bytes))
    same = F.col(day).eqNullSafe(F.col("part"))
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    placed = touched.join(slots.select("part", *[F.col(c).alias(f"__{c}") for c in order], "slot"), same, "left").withColumn(
        "slot", F.coalesce("slot", F.lit(0)))
    # Ranges of (day, file) keep a file's rows together and neighbouring files of a day in order.
    placed.repartitionByRange(day, "slot").sortWithinPartitions(day, "slot", *order).select(*stored.columns).write.partitionBy(
        day).parquet(folder)
    for d in days:
        value, path = ("NULL", "__HIVE_DEFAULT_PARTITION__") if d is None else (f"'{d}'", str(d))
        spark.sql(f"ALTER TABLE {name} PARTITION (`{day}` = {value}) SET LOCATION '{os.path.join(folder, f'{day}={path}')}'")
    spark.catalog.refreshTable(name)


def compaction_report(spark: SparkSession, database: str, spec: TableSpec, folder: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Compact the table and return, per day, its rows, its files before and after, and overlapping pairs of files left."""
    name, day, first = f"`{database}`.`{spec.name}`", spec.partition_by[0], spec.cluster_by[0]
    earlier = [(r.part, r.files) for r in file_ranges(spark.table(name), day, first).groupBy("part").agg(
        F.count(F.lit(1)).alias("files")).collect()]
    compact(spark, database, spec, folder, file_bytes)
    files = file_ranges(spark.table(name), day, first)
    before = spark.createDataFrame(earlier, f"b {spec.schema[day].dataType.simpleString()}, files_before long")
    left = overlapping_files(files).withColumnRenamed("part", "o")
    return files.groupBy("part").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files_after")).join(
        F.broadcast(before), F.col("part").eqNullSafe(F.col("b"))).join(left, F.col("part").eqNullSafe(F.col("o")), "left").select(
        F.col("part").alias(day), "rows", "files_before", "files_after", F.coalesce("overlaps", F.lit(0)).alias("overlaps"))
