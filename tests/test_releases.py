import re
from datetime import datetime

import pytest
from pyspark.sql import types as T

from starloom.operators.changes import apply_changes
from starloom.operators.facts import build_fact
from starloom.operators.validation import TableSpec
from starloom.plans import loads, publishing
from starloom.plans.star import build_star
from starloom.runtime import new_run_dir
from starloom.sources import releases, tables

SPECS = {"t": TableSpec("t", T.StructType([T.StructField("k", T.LongType(), False), T.StructField("v", T.StringType())])),
         "u": TableSpec("u", T.StructType([T.StructField("k", T.LongType(), False)]))}


def test_releases_are_seen_whole_and_can_be_put_back(spark):
    root = new_run_dir(spark, "releases")
    made = lambda rows: {"t": spark.createDataFrame(rows, "v string, k long"), "u": spark.range(3).withColumnRenamed("id", "k")}
    seen = lambda: sorted((r.k, r.v or "") for r in releases.read_release(spark, root, SPECS)["t"].collect())
    with pytest.raises(LookupError):
        releases.read_release(spark, root, SPECS)
    first = releases.publish(made([("a", 1), ("a", 1), (None, 2)]), SPECS, root)
    reader = releases.read_release(spark, root, SPECS)
    with pytest.raises(ValueError, match="required.*t"):
        releases.publish(made([("b", None)]), SPECS, root)
    with pytest.raises(ValueError, match="missing_column"):
        releases.publish(made([("b", 1)]) | {"u": spark.range(1)}, SPECS, root)
    assert seen() == [(1, "a"), (1, "a"), (2, "")]
    second = releases.publish(made([("a", 1), (None, 2), (None, 2), ("c", 3)]), SPECS, root)
    assert seen() == [(1, "a"), (2, ""), (2, ""), (3, "c")] and reader["t"].count() == 3
    old, new = (releases.read_release(spark, root, SPECS, r) for r in (first, second))
    assert {tuple(r) for r in releases.changes_between(old, new).collect()} == {("t", 3, 4, 2, 1), ("u", 3, 3, 0, 0)}
    releases.bring_into_view(spark, root, first)
    assert seen() == [(1, "a"), (1, "a"), (2, "")]


def test_star_releases_differ_by_the_change_feed(spark, sf0001):
    allocations, entries = tables.allocations(spark, sf0001), tables.time_entries(spark, sf0001)

    def star(e):
        a, e = loads.clean_inputs(allocations, e)
        return build_star(a, e) | {"fact_work_tracking": build_fact(a, e, unmatched="drop")}

    old, new = star(entries), star(apply_changes(entries, tables.entry_updates(spark, sf0001)).drop("last_changed_at"))
    got = {r.table_name: tuple(r)[1:] for r in publishing.star_release_publish(spark, sf0001).collect()}
    assert set(got) == set(loads.STAR_SPECS) and got["dim_time"] == (4018, 4018, 0, 0)
    for name in ("dim_tasks", "fact_work_tracking"):
        a, b = old[name], new[name].select(*old[name].columns)
        assert got[name] == (a.count(), b.count(), b.exceptAll(a).count(), a.exceptAll(b).count())
    assert got["fact_work_tracking"][2] > 0 and got["fact_work_tracking"][3] > 0


def test_changes_are_counted_without_moving_whole_rows(spark):
    schema = "a string, b string, x double, t timestamp"
    at = datetime(2024, 1, 1, 0, 0, 0, 1)
    before = [("1", None, 0.0, at), (None, "1", 1.5, at), ("null", None, None, None), ("n", "n", 2.0, at)]
    after = [("1", None, -0.0, at), ("1", None, 1.5, at), (None, None, None, None), ("n", "n", 2.0, at.replace(microsecond=2))]
    old, new = spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)
    counted = releases.changes_between({"t": old}, {"t": new})
    assert tuple(counted.first()) == ("t", 4, 4, 3, 3) == ("t", 4, 4, new.exceptAll(old).count(), old.exceptAll(new).count())
    moved = re.findall(r"Exchange hashpartitioning\((.*?)\)", counted._jdf.queryExecution().executedPlan().toString())
    assert moved and all("," not in keys.rpartition(",")[0] for keys in moved)  # one key, then the number of partitions
