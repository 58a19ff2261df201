"""Joins on nullable keys: same result as a plain join, NULL keys spread by the salt."""

from pyspark.sql import functions as F

from strata.operators.keys import join_on_nullable_key


def test_null_keys_keep_join_semantics_and_spread(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c"), (2, "d")], "id bigint, tag string")
    right = spark.createDataFrame([(1, True)], "id bigint, seen boolean")
    outer = join_on_nullable_key(left, right, "id", "left_outer", [F.col("tag")])
    assert sorted((r.tag, r.seen) for r in outer.collect()) == [("a", True), ("b", None), ("c", None), ("d", None)]
    anti = join_on_nullable_key(left, right, "id", "left_anti", [F.col("tag")])
    assert sorted(r.tag for r in anti.collect()) == ["b", "c", "d"]
    plan = outer._jdf.queryExecution().executedPlan().toString()
    # The salt must stay a join key: NULL keys then hash to many partitions, not one.
    assert "_null_key_salt" in plan.split("Join", 1)[1].split("\n", 1)[0]


def test_staging_never_shuffles_the_lines(spark, small):
    from strata.operators import insurance as I
    from strata.sources.tables import read_input

    staged = I.ingest_lines(read_input(spark, small, "insurance_lines"))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    # The checked version list is broadcast; the lines go from the scan to the join without an exchange.
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    # The header filter reaches the Parquet scan.
    assert "GreaterThan(line_no,1)" in plan


def test_reports_filter_at_the_scan_and_aggregate_before_the_shuffle(spark, small):
    from strata.operators import reports as REP
    from strata.sources.tables import read_input

    plan = REP.smokers_by_region(read_input(spark, small, "insurance_core"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(smoker,yes)" in plan
    assert "partial_count" in plan
    assert "ReadSchema: struct<smoker:string,region:string>" in plan
