"""Catalog tables: namespace and table creation, staged writes and loads.

Tables are Parquet tables in the session catalog.  Loads bind columns by
name (``saveAsTable`` in append mode), never by position, so a stored
table whose columns are in another order is still filled correctly.
Partitioned tables are written with rows rebalanced on the partition
columns and sorted within each task, so a large day is split over several
sorted files instead of one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.validation import TableSpec


def ensure_namespace(spark: SparkSession, database: str, location: str | None = None) -> None:
    stmt = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        stmt += f" LOCATION '{location}'"
    spark.sql(stmt)


def ensure_tables(spark: SparkSession, database: str, specs: Mapping[str, TableSpec]) -> None:
    """Create each table when absent; existing tables are left as they are."""
    for spec in specs.values():
        spark.sql(spec.ddl(database))


def laid_out(df: DataFrame, spec: TableSpec, ranges: bool = False) -> DataFrame:
    """Rows arranged for the table's layout: partition, then cluster order.

    For partitioned tables the rows are rebalanced on the partition columns:
    each storage partition goes to few tasks (few files), and adaptive
    execution splits a partition that is too large (a hot day) over several
    tasks and merges small ones, without a sampling pass over the input.
    Each task then sorts its rows by partition and cluster columns.

    With ``ranges``, a large day is cut by ranges of the cluster columns, so that
    its files don't overlap and a reader of one project skips most of them.
    That samples ``df`` first, which should therefore be cheap to read twice.
    """
    order = [*spec.partition_by, *spec.cluster_by]
    if not order:
        return df
    if ranges:
        df = df.repartitionByRange(*order)
    elif spec.partition_by:
        df = df.hint("rebalance", *spec.partition_by)
    return df.sortWithinPartitions(*order)


def arranged(df: DataFrame, spec: TableSpec, ranges: bool = False,
             finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The declared columns of ``df``, laid out for writing.

    ``finish`` adds columns that follow from the others, once the rows are where
    they belong, so that these columns aren't moved.
    """
    return spec.conform(finish(laid_out(df, spec, ranges))) if finish else laid_out(spec.conform(df), spec, ranges)


def write_table(df: DataFrame, spec: TableSpec, database: str, mode: str = "append",
                file_format: str = "parquet", ranges: bool = False,
                finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write ``df`` into ``database.spec.name``, binding columns by name.

    ``file_format`` must match the table's when it already exists; for ``ranges``
    see ``laid_out``, for ``finish`` see ``arranged``.  Overwriting replaces an existing table's contents and never
    drops the table, so that a stop at any point leaves one that the next run can
    overwrite again.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    out = arranged(df, spec, ranges, finish)
    name = f"`{database}`.`{spec.name}`"
    if mode == "overwrite" and df.sparkSession.catalog.tableExists(name):
        if df.sparkSession.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "dynamic":
            # Such sessions only replace partitions that get rows; here the old ones go as well.
            df.sparkSession.sql(f"TRUNCATE TABLE {name}")
        out.select(*df.sparkSession.table(name).columns).write.mode("overwrite").insertInto(name)
        return
    writer = out.write.mode(mode).format(file_format)
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    writer.saveAsTable(name)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new ``path`` and return a DataFrame reading it back.

    Cuts the lineage: later checks and loads read the staged files instead
    of recomputing the plan, and survive the loss of the executors that
    computed it.  ``path`` must not exist yet.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_stored(spark: SparkSession, database: str, spec: TableSpec) -> DataFrame:
    """A stored table with its declared column order."""
    return spark.table(f"`{database}`.`{spec.name}`").select(*spec.columns)
