"""Files rewritten in place, loads stopped half-way, and reading single landed files. All lines are made up."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.functions.schemas import layout
from strata.operators import reports as REP
from strata.plans import insurance as P
from strata.sources.warehouse import Warehouse
from tests.helpers import multiset

DAY = dt.datetime(2024, 1, 1)
FILES = [
    ("a.csv", 1, ["19,female,31,0,yes,southwest,1000.5", "bad"]),
    ("a.csv", 2, ["19,female,31,0,no,southwest,", "20,male,20,0,yes,northeast,5"]),
    ("b.csv", 1, ["19,female,27.9,0,yes,southwest,7", "19,female,27.9,0,yes,southwest,7"]),
    ("c.csv", 1, ["64,male,41.2,3,yes,northwest,8"]),
    ("c.csv", 2, ["none of its lines is valid"]),
]


def fresh(spark, scratch):
    wh = Warehouse.fresh(spark, os.path.join(scratch, uuid.uuid4().hex[:8]))
    P.prepare(wh)
    return wh


def core(wh):
    return multiset(wh.read(P.CORE).select("file_path", "line_no", "age", "smoker", "charges").collect())


def recomputed(wh):
    return multiset(REP.combined_reports(*REP.split_totals(REP.summed_totals(REP.report_totals(wh.read(P.CORE))))).collect())


def test_an_append_stopped_while_publishing_is_neither_lost_nor_repeated(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("core.t", layout("x bigint, load_id string"), partition_by=["load_id"])
    rows = spark.range(5).select(F.col("id").alias("x"), F.lit("one").alias("load_id"))
    # Stopped before anything is published: nobody sees the rows.
    folder = wh.write_addition("core.t", rows)
    assert wh.read("core.t").count() == 0
    # Stopped right after the files moved, before the catalog knew.
    os.rename(f"{folder}/load_id=one", f"{wh.table_location('core.t')}/load_id=one")
    for _ in range(2):
        wh.append_once("core.t", rows, "load_id", "one")
        assert wh.read("core.t").count() == 5
    with pytest.raises(OSError):
        wh.append("core.t", rows)
    assert wh.read("core.t").count() == 5
