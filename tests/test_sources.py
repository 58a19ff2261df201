"""Readers of delimited files and the layered tables, on small files written here."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from strata.operators import ratings as R
from strata.sources.warehouse import Warehouse
from strata.functions.schemas import layout


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_ratings_load_from_csv_exports(spark, scratch):
    from strata.plans import ratings as P

    header = ",".join(R.RATING_FIELDS)
    write(f"{scratch}/exports/ratings_1.csv", header + "\n1,Alpha,1997,88,8,12.5,10.5,15.25,30,19.5,Action\n,NoId,2003,70,5,1,1,1,1,0,\n")
    write(f"{scratch}/exports/ratings_2.csv", header + "\n1,Alpha edited,1997,100,10,1,1,1,1,0,Action\n6,Zeta,2003,80,3,1,1,1,1,0,Racing\n")
    os.utime(f"{scratch}/exports/ratings_1.csv", (1_700_000_000, 1_700_000_000))
    os.utime(f"{scratch}/exports/ratings_2.csv", (1_700_086_400, 1_700_086_400))
    wh = Warehouse.fresh(spark, f"{scratch}/wh")
    P.prepare(wh)
    report = P.load_csv_exports(wh, f"{scratch}/exports", latest_only=False)
    # The record with a blank id reads as id '' and is quarantined, not loaded.
    assert sorted(tuple(r) for r in report.collect()) == [(1997, 88, 8), (2003, 80, 3)]
    assert [(r.id_text, r.bad_column) for r in wh.read(P.QUARANTINE).collect()] == [("", "id")]
    core = sorted((r.id, r.name, str(r.insert_date)) for r in wh.read(P.CORE).collect() if r.id is not None)
    assert core == [(1, "Alpha", "2023-11-14"), (6, "Zeta", "2023-11-15")]


def test_scheduled_run_takes_the_newest_export_even_without_records(spark, scratch):
    from strata.plans import ratings as P

    write(f"{scratch}/exports/ratings_1.csv", "id,name,year\n1,Alpha,1997\n")
    write(f"{scratch}/exports/ratings_2.csv", "id,name,year\n")
    os.utime(f"{scratch}/exports/ratings_1.csv", (1_700_000_000, 1_700_000_000))
    wh = Warehouse.fresh(spark, f"{scratch}/wh")
    P.prepare(wh)
    P.load_csv_exports(wh, f"{scratch}/exports/ratings_1.csv")
    assert wh.read(P.STAGE).count() == 1
    report = P.load_csv_exports(wh, f"{scratch}/exports")
    assert wh.read(P.STAGE).count() == 0 and wh.read(P.CORE).count() == 1 and report.count() == 1


# A made-up landed file: a remark after a tab, an empty line and a repeated line.
LANDED = (
    "age,sex,bmi,children,smoker,region,charges\n19,female,27.9,0,yes,southwest,1000.1\tverified\n"
    "\n40,male,30,2,no,northeast,300.5\n40,male,30,2,no,northeast,300.5\n"
)
LANDED_VALUES = [
    (2, "19,female,27.9,0,yes,southwest,1000.1"),
    (4, "40,male,30,2,no,northeast,300.5"),
    (5, "40,male,30,2,no,northeast,300.5"),
]


OTHER_PROCESS = """
import sys
from strata.plans import insurance as P
from strata.session import build_session
from strata.sources.delimited import read_landed_files
from strata.sources.warehouse import Warehouse
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "2",
                                     "spark.checkpoint.dir": sys.argv[1] + "/scratch"})
wh = Warehouse(spark, sys.argv[1] + "/my warehouse")
P.prepare(wh)
found = [wh.read(t).count() for t in (P.STAGE, P.LOADED_FILES, P.CORE, P.REP.PAYMENTS_REPORT)]
P.run_job(wh, read_landed_files(spark, sys.argv[1] + "/landing"))
print("FOUND", found, wh.read(P.CORE).count())
"""


def test_replace_keeps_old_content_when_the_new_one_fails(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("anlz.t", layout("x bigint"))
    wh.replace("anlz.t", spark.range(3).select(F.col("id").alias("x")))
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).cast("bigint").alias("x"))
    try:
        wh.replace("anlz.t", failing)
    except Exception:
        pass
    assert sorted(r.x for r in wh.read("anlz.t").collect()) == [0, 1, 2]
    wh.replace("anlz.t", spark.range(0).select(F.col("id").alias("x")))
    assert wh.read("anlz.t").count() == 0


def test_append_once_adds_a_load_only_once(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("core.t", layout("x bigint, load_id string"), partition_by=["load_id"])
    rows = spark.range(2).select(F.col("id").alias("x"), F.lit("b1").alias("load_id"))
    assert wh.append_once("core.t", rows, "load_id", "b1")
    assert not wh.append_once("core.t", rows, "load_id", "b1")
    assert wh.read("core.t").count() == 2


def test_core_insert_date_defaults_to_today(spark, scratch):
    from strata.plans import insurance as P

    wh = Warehouse.fresh(spark, scratch)
    P.prepare(wh)
    spark.sql(
        f"INSERT INTO {wh.name(P.CORE)} (age, sex, smoker, region, source_table, load_id) "
        "VALUES (30, 'male', 'no', 'southwest', 'stage.insurance', 'manual')"
    )
    row = wh.read(P.CORE).first()
    assert row.insert_date == spark.sql("SELECT current_date() AS d").first().d


def test_compaction_keeps_rows_and_reduces_files(spark, scratch):
    wh = Warehouse.fresh(spark, scratch)
    wh.create_if_absent("stage.log", layout("x bigint"))
    for i in range(5):
        wh.append("stage.log", spark.range(i, i + 1).select(F.col("id").alias("x")))
    files = len(wh.read("stage.log").inputFiles())
    assert not wh.compact("stage.log", max_files=files)
    wh.append("stage.log", spark.range(5, 6).select(F.col("id").alias("x")))
    assert wh.compact("stage.log", max_files=files)
    assert len(wh.read("stage.log").inputFiles()) == 1
    assert sorted(r.x for r in wh.read("stage.log").collect()) == [0, 1, 2, 3, 4, 5]
