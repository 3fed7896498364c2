"""The star with spelling variants united: one member however a name was typed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.text import fold_name
from starloom.operators.changes import snapshot_by_id
from starloom.operators.dedup import one_per_id
from starloom.operators.dimensions import dimension_names
from starloom.operators.facts import build_fact
from starloom.plans.loads import STAR_SPECS
from starloom.runtime import bounded_broadcast, new_database_name, new_run_dir, staged
from starloom.sources import tables, warehouse

#: Each dimension, the column it comes from, and whether that is one of the time entries'.
DIMENSIONS = {"dim_clients": ("client", False), "dim_projects": ("project", False), "dim_roles": ("role", False),
              "dim_persons": ("name", False), "dim_tasks": ("task", True)}


def spelling_table(*columns: DataFrame) -> DataFrame:
    """Every distinct text of the one-column tables with its conformed form.

    That is: Unicode NFC, lower case, runs of white space as one space, trimmed.
    """
    texts = None
    for c in columns:
        one = c.toDF("raw").dropna().distinct()
        texts = one if texts is None else texts.unionByName(one)
    return texts.distinct().withColumn("conformed", fold_name("raw"))


def conform(df: DataFrame, spellings: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` in its conformed form."""
    for c in columns:
        df = df.join(spellings.select(F.col("raw").alias(c), F.col("conformed").alias("__form")), c, "left").withColumn(
            c, F.col("__form")).drop("__form")
    return df


def members(source: DataFrame, column: str, spellings: DataFrame) -> DataFrame:
    """One row per conformed text: its key, its most frequent spelling and the number of spellings."""
    counted = source.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    # Of equally frequent spellings the smallest wins.
    best = F.min(F.struct((-F.col("n")).alias("n"), "raw"))
    found = counted.join(spellings, "raw").groupBy("conformed").agg(
        best.alias("best"), F.count(F.lit(1)).alias("spellings"))
    return found.select(surrogate_key("conformed").alias("member_id"), F.col("best.raw").alias("member_name"), "spellings")


def load_conformed_star(allocations: DataFrame, entries: DataFrame, database: str) -> DataFrame:
    """Write the five dimensions and the fact with conformed keys, replacing what they held.

    Returns a row per dimension and member with its spellings and its rows and
    hours in the fact.  Respelling a name in case, spacing or Unicode form changes
    no key and no total.
    """
    once = {False: one_per_id(allocations, "allocation_id"), True: staged(snapshot_by_id(entries), "entries_once")}
    shared = staged(spelling_table(
        *[once[False].select(c) for c in ("client", "project", "role", "name")],
        *[once[True].select(c) for c in ("client", "project", "name", "task")]), "spellings")
    spellings, _ = bounded_broadcast(shared)
    dims = {table: staged(members(once[from_entries], column, spellings), table)
            for table, (column, from_entries) in DIMENSIONS.items()}
    specs = {t: STAR_SPECS[t] for t in [*DIMENSIONS, "fact_work_tracking"]}
    warehouse.ensure_tables(allocations.sparkSession, database, specs)
    for table, (column, _) in DIMENSIONS.items():
        id_name, text_name = dimension_names(column)
        warehouse.write_table(dims[table].select(F.col("member_id").alias(id_name), F.col("member_name").alias(text_name)),
                              specs[table], database, "overwrite")
    fact = build_fact(conform(once[False], spellings, ["client", "project", "role", "name"]),
                      conform(once[True], spellings, ["client", "project", "name", "task"]), unmatched="drop")
    warehouse.write_table(fact, specs["fact_work_tracking"], database, "overwrite")
    ids = {table: dimension_names(column)[0] for table, (column, _) in DIMENSIONS.items()}
    stored = warehouse.read_stored(allocations.sparkSession, database, specs["fact_work_tracking"]).groupBy(*ids.values()).agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours_logged").alias("h"))
    used = stored.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("dimension"), F.col(c).alias("member_id"), "n", "h") for table, c in ids.items()])))
    totals = used.groupBy("dimension", "member_id").agg(F.sum("n").alias("fact_rows"), F.sum("h").alias("hours"))
    listed = None
    for table, rows in dims.items():
        named = rows.select(F.lit(table).alias("dimension"), "*")
        listed = named if listed is None else listed.unionByName(named)
    return listed.join(totals, ["dimension", "member_id"], "left").select(
        "dimension", "member_id", "member_name", "spellings", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
        F.coalesce("hours", F.lit(0.0)).alias("hours"))


def conformed_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and load the star with one member per name, however it is spelled."""
    root, database = new_run_dir(spark, "conformed_star"), new_database_name("conformed_star")
    warehouse.ensure_namespace(spark, database, os.path.join(root, "warehouse"))
    return load_conformed_star(tables.allocations(spark, data_dir), tables.time_entries(spark, data_dir), database)
