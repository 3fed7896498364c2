"""Declared table contracts and checks against them.

A ``TableSpec`` is the single declaration of a stored table: its columns,
types and which are required, plus its storage layout.  DDL, load
schemas and validation all derive from it.

Checks:

* ``missing_column``: a declared column is absent (extra columns and
  column order are ignored);
* ``wrong_type``: a column has another type (integer passes for bigint);
* ``null_value``: a required column holds nulls.  Parquet tables accept
  nulls whatever their DDL says, so this is checked with an aggregate over
  the data before any write.

Schema checks read only the schema; value checks for all columns of a
table run as one aggregate job.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = "table_name string, column_name string, check string, bad_rows bigint"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    partition_by: tuple[str, ...] = field(default_factory=tuple)
    cluster_by: tuple[str, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.schema.fields if not f.nullable]

    def ddl(self, database: str) -> str:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.schema.fields)
        stmt = f"CREATE TABLE IF NOT EXISTS `{database}`.`{self.name}` ({cols}) USING parquet OPTIONS (compression 'zstd')"
        if self.partition_by:
            stmt += " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in self.partition_by) + ")"
        return stmt

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name, cast to their declared types."""
        return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields])


def _type_ok(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    return isinstance(declared, T.LongType) and isinstance(actual, (T.IntegerType, T.ShortType, T.ByteType))


def schema_problems(df: DataFrame, spec: TableSpec) -> list[tuple[str, str]]:
    """(column, check) pairs for missing and mistyped declared columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in spec.schema.fields:
        if f.name not in actual:
            out.append((f.name, "missing_column"))
        elif not _type_ok(actual[f.name], f.dataType):
            out.append((f.name, "wrong_type"))
    return out


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def health_measures(df: DataFrame, spec: TableSpec) -> list[Column]:
    """Aggregates ``rows``, ``bad_rows`` (any required null) and ``nulls__<column>`` per required column of ``df``."""
    present = set(df.columns)
    req = [c for c in spec.required if c in present]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(_any_null(req)).alias("bad_rows")]
    return aggs + [F.count_if(F.col(f"`{c}`").isNull()).alias(f"nulls__{c}") for c in req]


def table_health(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row with the ``health_measures`` of a table.  A single aggregate job."""
    return df.agg(*health_measures(df, spec))


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Failing (table_name, column_name, check, bad_rows) rows for one table."""
    spark = df.sparkSession
    health = table_health(df, spec)
    problems = schema_problems(df, spec)
    present = set(df.columns)
    req = [c for c in spec.required if c in present]
    parts = []
    if req:
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`nulls__{c}`").cast("long").alias("bad_rows"))
            for c in req
        ])
        nulls = health.select(F.inline(cells)).where(F.col("bad_rows") > 0).select(
            F.lit(spec.name).alias("table_name"), "column_name", F.lit("null_value").alias("check"), "bad_rows"
        )
        parts.append(nulls)
    if problems:
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(chk).alias("check")) for c, chk in problems
        ])
        listed = health.select(F.lit(spec.name).alias("table_name"), F.inline(cells), F.col("rows").alias("bad_rows"))
        parts.append(listed.select("table_name", "column_name", "check", "bad_rows"))
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_bundle(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Violations of every table that has a spec; tables without one are skipped."""
    spark: SparkSession | None = None
    out = None
    for name, df in tables.items():
        spec = specs.get(name)
        if spec is None:
            continue
        spark = df.sparkSession
        v = violations(df, spec)
        out = v if out is None else out.unionByName(v)
    if out is None:
        if spark is None:
            raise ValueError("no table of the bundle has a spec")
        return spark.createDataFrame([], REPORT_SCHEMA)
    return out
