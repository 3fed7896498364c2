from starloom.runtime import bounded_broadcast


def test_side_over_the_limit_is_never_broadcast(spark):
    # Spark alone would broadcast so small a table.
    side, hinted = bounded_broadcast(spark.range(100), 1)
    plan = spark.range(1000).join(side, "id")._jdf.queryExecution().executedPlan().toString()
    assert not hinted and "BroadcastHashJoin" not in plan
