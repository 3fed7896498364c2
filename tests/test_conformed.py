import os

from pyspark.sql import functions as F

from starloom.plans import conformed, sql
from starloom.runtime import new_database_name, new_run_dir
from starloom.sources import tables, warehouse
from tests.compare import assert_same_rows, rows_of_spark


def test_matches_sql(spark, sf001):
    assert_same_rows(conformed.conformed_star_load(spark, sf001), sf001, sql.statement("conformed_star_load"))


def test_respelling_names_changes_no_member(spark, sf0001):
    allocations = tables.allocations(spark, sf0001).limit(60)
    entries = tables.time_entries(spark, sf0001)
    # Made-up variants of every third entry's names.
    odd = F.col("entry_id") % 3 == 0
    respelled = entries.select([F.when(odd, F.concat(F.lit(" "), F.upper(c), F.lit("\t"))).otherwise(F.col(c)).alias(c)
                                if c in ("client", "name", "task") else F.col(c) for c in entries.columns])

    def run(e):
        database = new_database_name("respelled")
        warehouse.ensure_namespace(spark, database, os.path.join(new_run_dir(spark, "respelled"), "wh"))
        return rows_of_spark(conformed.load_conformed_star(allocations, e, database).selectExpr(
            "dimension", "member_id", "fact_rows", "round(hours, 4)"))

    assert run(entries) == run(respelled)
