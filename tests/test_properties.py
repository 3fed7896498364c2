import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.keys import composite_key, surrogate_key
from starloom.plans import star
from tests.compare import rows_of_spark


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=20))
def test_surrogate_key_equals_hashlib(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.k) for r in df.select("t", surrogate_key("t").alias("k")).collect()]
    assert got == [(t, hashlib.sha256(t.encode("utf-8")).hexdigest()[:15]) for t in texts]


def test_composite_key_null_part_gives_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x string, y string")
    keys = [r.k for r in df.select(composite_key("x", "y").alias("k")).collect()]
    assert keys[0] == hashlib.sha256(b"ab").hexdigest()[:15]
    assert keys[1] is None


def test_fact_does_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(star.fact_work_tracking(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(star.fact_work_tracking(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_fact_plan_has_no_python_or_cartesian(spark, sf0001):
    plan = star.fact_work_tracking(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_ids_are_members_of_their_dimensions(spark, sf0001):
    fact = star.fact_work_tracking(spark, sf0001)
    for dim, col in [(star.dim_clients, "client_id"), (star.dim_persons, "person_id"), (star.dim_tasks, "task_id")]:
        missing = fact.select(col).where(f"{col} IS NOT NULL").join(dim(spark, sf0001), col, "left_anti")
        assert missing.count() == 0


def test_fact_without_broadcast_matches(spark, sf0001):
    with_broadcast = rows_of_spark(star.fact_work_tracking(spark, sf0001))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        fact = star.fact_work_tracking(spark, sf0001)
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert rows_of_spark(fact) == with_broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
