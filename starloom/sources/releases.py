"""Releases of a bundle of tables, which readers see whole or not at all.

A release lies in a folder of its own.  It comes into view through one small
record, appended after all its tables are written and checked; the latest record
names the release in view.  Nothing is ever overwritten or removed, so a stop at
any point leaves the earlier release in view, and any release can be put back.
One run publishes at a time; readers need no lock.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.validation import TableSpec, health_measures, schema_problems
from starloom.sources.warehouse import arranged

RECORD = "place long, release string"


def in_view(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """How many records there are, and the release that the latest one names (None before the first)."""
    folder = f"{root}/in_view"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return 0, None
    last = spark.read.schema(RECORD).parquet(folder).agg(F.max(F.struct("place", "release")).alias("last")).first().last
    return (last.place, last.release) if last else (0, None)


def bring_into_view(spark: SparkSession, root: str, release: str) -> None:
    """Show ``release`` to readers from now on; an earlier one is put back this way."""
    place = in_view(spark, root)[0] + 1
    spark.createDataFrame([(place, release)], RECORD).coalesce(1).write.mode("append").parquet(f"{root}/in_view")


def publish(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], root: str,
            finish: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None) -> str:
    """Write all ``tables`` as a new release under ``root``, bring it into view and return its name.

    The writes themselves count rows that break a table's declaration.  If there
    are any, or a column is missing or of another type, a ValueError names the
    tables and readers keep the release they had.  ``finish`` holds, by table, a
    function that adds the columns which follow from others (see ``arranged``).
    """
    finish = finish or {}
    bad = {name: problems for name, df in tables.items()
           if (problems := schema_problems(finish[name](df) if name in finish else df, specs[name]))}
    if bad:
        raise ValueError(f"columns differ from their declaration: {bad}")
    release = uuid.uuid4().hex
    for name, df in tables.items():
        spec, seen = specs[name], Observation()
        rows = arranged(df, spec, finish=finish.get(name))
        rows.observe(seen, *health_measures(rows, spec)).write.partitionBy(*spec.partition_by).parquet(
            f"{root}/{release}/{name}", compression="zstd")
        if seen.get["bad_rows"]:
            bad[name] = seen.get["bad_rows"]
    if bad:
        raise ValueError(f"rows without a required value: {bad}")
    bring_into_view(next(iter(tables.values())).sparkSession, root, release)
    return release


def read_release(spark: SparkSession, root: str, specs: Mapping[str, TableSpec], release: str | None = None) -> dict[str, DataFrame]:
    """The tables of ``release``, or of the one in view when this is called, which later releases don't change."""
    release = release or in_view(spark, root)[1]
    if release is None:
        raise LookupError(f"no release in {root}")
    return {name: spark.read.schema(spec.schema).parquet(f"{root}/{release}/{name}").select(*spec.columns)
            for name, spec in specs.items()}


def row_digest(df: DataFrame) -> Column:
    """128 bits of SHA-256 over all columns of ``df``: equal for rows that are equal, nulls and signed zeros included.

    Two of n different rows share a digest with a chance of about n^2 / 2^129 (10^-18 for 3 * 10^10 rows).
    """
    values = [(F.col(f"`{f.name}`") + F.lit(0).cast(f.dataType) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
               else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields]
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*values), exact), 256), 1, 32))


def changes_between(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``rows_before``, ``rows_after``, ``rows_added`` and ``rows_removed``.

    Rows equal in every column, nulls included, pair off one to one.  Both sides
    are counted per distinct row in one aggregate, without a join.  It moves a
    digest of each row (see ``row_digest``), not the row.
    """
    out = None
    for name in after:
        sides = before[name].withColumns({"\x01": F.lit(1), "\x02": F.lit(0)}).unionByName(
            after[name].withColumns({"\x01": F.lit(0), "\x02": F.lit(1)}))
        rows = sides.groupBy(row_digest(after[name]).alias("\x03")).agg(F.sum("\x01").alias("\x01"), F.sum("\x02").alias("\x02"))
        more, none = F.col("\x02") - F.col("\x01"), F.lit(0)
        counts = {"rows_before": F.col("\x01"), "rows_after": F.col("\x02"), "rows_added": F.greatest(more, none),
                  "rows_removed": F.greatest(-more, none)}
        table = rows.agg(*[F.coalesce(F.sum(c), none).cast("long").alias(n) for n, c in counts.items()]).select(
            F.lit(name).alias("table_name"), *counts)
        out = table if out is None else out.unionByName(table)
    return out
