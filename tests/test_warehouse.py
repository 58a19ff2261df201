"""Leases of running jobs, and what becomes of replaced and small files."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from strata.functions.schemas import layout
from strata.sources.warehouse import RunInProgressError, Warehouse


def numbers(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "x bigint")


def test_the_lease_of_a_dead_run_expires(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    os.makedirs(f"{scratch}/_leases/load")
    dead = f"{scratch}/_leases/load/000000000007"
    open(dead, "w").close()
    with pytest.raises(RunInProgressError, match="delete .*000000000007"), wh.exclusive("load"):
        pass
    os.utime(dead, (1_700_000_000, 1_700_000_000))
    with wh.exclusive("load"):
        with pytest.raises(RunInProgressError, match="000000000008"), Warehouse(spark, scratch).exclusive("load"):
            pass


def test_replaced_copies_go_after_their_time(spark, scratch):
    def copies(keep_hours, name):
        wh = Warehouse.fresh(spark, f"{scratch}/{name}")
        wh.keep_hours = keep_hours
        wh.create_if_absent("anlz.t", layout("x bigint"))
        for value in range(10):
            wh.replace("anlz.t", numbers(spark, value))
        assert [row.x for row in wh.read("anlz.t").collect()] == [9]
        # Another process finds the same copy.
        later = Warehouse.fresh(spark, f"{scratch}/{name}")
        later.keep_hours = 0
        later.create_if_absent("anlz.t", layout("x bigint"))
        assert [row.x for row in later.read("anlz.t").collect()] == [9]
        return later, [folder for folder in os.listdir(wh.location("anlz.t")) if folder != "_current"]

    assert len(copies(1, "kept")[1]) == 11
    later, left = copies(0, "removed")
    assert len(left) == 1
    # It only removes what it made itself.
    later.replace("anlz.t", numbers(spark, 10))
    assert os.path.isdir(f"{later.location('anlz.t')}/{left[0]}")


def test_large_tables_are_compacted_by_many_tasks(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("stage.log", layout("x bigint"))
    wh.append("stage.log", spark.range(0, 400_000, 1, 8).select(F.xxhash64("id").alias("x")))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1MB")
    try:
        assert wh.compact("stage.log", max_files=4)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert 1 < len(wh.read("stage.log").inputFiles()) < 8
    assert wh.read("stage.log").distinct().count() == 400_000


def partitioned(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("stage.t", layout("x string, load_id string"), partition_by=["load_id"])
    return wh


def test_adding_a_partition_gathers_no_rows_in_memory(spark, scratch, monkeypatch):
    # With more than 200 partitions, each task of a shuffle holds its rows to sort them.
    wh, plans, frame = partitioned(spark, scratch), [], type(spark.range(0))
    hint = frame.hint

    def hinting(*args):
        rows = hint(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(frame, "hint", hinting)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        wh.append("stage.t", spark.range(5).selectExpr("string(id) x", "concat('load ', id % 2) load_id"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert re.findall(r"hashpartitioning\(load_id#\d+, (\d+)\)", plans[0]) == ["200"]
    assert wh.read("stage.t").count() == 5


def test_tasks_can_share_a_large_file(spark, scratch):
    wh = partitioned(spark, scratch)
    # Text that hardly compresses.
    digests = F.transform(F.sequence(F.lit(1), F.lit(160)), lambda i: F.sha2(F.concat("id", F.lit("-"), i), 256))
    texts = spark.range(0, 4000, 1, 1).select(F.array_join(digests, "").alias("x"))
    wh.append("stage.t", texts.withColumn("load_id", F.lit("one")))
    (file,) = [path.removeprefix("file://") for path in wh.read("stage.t").inputFiles()]
    assert pq.ParquetFile(file).metadata.num_row_groups > 1
