"""Rows of one file are dealt out over tasks before costly work on each of them."""

import threading
import uuid
from os import path

from pyspark.sql import functions as F

from strata.operators import ratings as R
from strata.operators.sizing import spread
from strata.plans import insurance as INS
from strata.plans import ratings as P
from strata.sources.warehouse import Warehouse
from tests.helpers import multiset


def one_task(spark, rows):
    """Rows with long texts that don't compress well, all in one task."""
    text = F.concat(*[F.sha2(F.concat(F.lit(str(i)), F.col("id").cast("string")), 512) for i in range(3)])
    return spark.range(0, rows, 1, 1).select("id", text.alias("text"))


def tasks(rows):
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_spread_keeps_every_row_and_uses_several_tasks(spark):
    rows = one_task(spark, 20_000).unionAll(one_task(spark, 10)).coalesce(1)
    assert tasks(rows) == 1
    assert tasks(spread(rows)) > 1
    assert multiset(spread(rows).collect()) == multiset(rows.collect())


def test_an_export_in_one_file_is_staged_by_several_tasks(spark):
    fields = {name: F.lit(None).cast("string") for name in R.RATING_FIELDS}
    fields |= {"id": F.col("id").cast("string"), "tags": F.col("text")}
    records = one_task(spark, 20_000).select(
        F.lit("a.csv").alias("file_name"),
        F.current_timestamp().alias("received_at"),
        F.col("id").alias("row_no"),
        *[column.alias(name) for name, column in fields.items()],
    )
    assert tasks(P.stage_records(records)) > 1


def test_staged_lines_in_one_file_are_typed_by_several_tasks(spark, scratch, monkeypatch):
    wh = Warehouse.fresh(spark, path.join(scratch, uuid.uuid4().hex[:8]))
    INS.prepare(wh)
    lines = one_task(spark, 20_000).select(
        F.lit("a.csv").alias("file_path"),
        F.lit(1).cast("bigint").alias("generation"),
        F.current_timestamp().alias("landed_at"),
        (F.col("id") + F.lit(1)).alias("line_no"),
        F.col("text").alias("line"),
    )
    INS.stage_new_files(wh, lines, "load")
    typed_by, type_staged = [], INS.I.type_staged

    def typing(staged):
        typed_by.append(tasks(staged))
        return type_staged(staged)

    monkeypatch.setattr(INS.I, "type_staged", typing)
    INS.load_core(wh, "load")
    assert typed_by[0] > 1
    assert wh.read(INS.QUARANTINE).count() == 19_999


def test_csv_exports_are_read_at_the_same_time(spark, scratch, monkeypatch):
    wh = Warehouse.fresh(spark, path.join(scratch, uuid.uuid4().hex[:8]))
    P.prepare(wh)
    for name in ("a", "b"):
        spark.createDataFrame([("1" if name == "a" else "2", "2020")], "id string, year string").coalesce(1).write.csv(
            path.join(scratch, "exports", name), header=True
        )
    both, read = threading.Barrier(2, timeout=60), P.read_csv_exports

    def read_together(*args):
        both.wait()
        return read(*args)

    monkeypatch.setattr(P, "read_csv_exports", read_together)
    P.load_csv_exports(wh, path.join(scratch, "exports"), latest_only=False)
    assert {row.id for row in wh.read(P.CORE).collect()} == {1, 2}
