"""The insurance job on made-up landed files: deliveries, reruns and interrupted loads."""

import datetime as dt
import os
import uuid
from decimal import Decimal

from strata.plans import insurance as P
from strata.sources.warehouse import Warehouse
from tests.helpers import multiset

HEADER = "age,sex,bmi,children,smoker,region,charges"
# Made-up landed files.
FILE_1 = [
    "19,female,27.9,0,yes,southwest,1000.1234567",
    "19,male,30,1,no,southwest,2000.0000001",
    "40,male,30.0001,2,yes,northeast,300.5",
    "40,female,30.00004,0,Yes,northeast,0.5",
]
FILE_2 = ["19,female,27.9,0,yes,southwest,1000.1234567", "64,male,41.2,3,no,northwest,"]


def fresh(spark, scratch):
    wh = Warehouse.fresh(spark, os.path.join(scratch, uuid.uuid4().hex[:8]))
    P.prepare(wh)
    return wh


def reports(wh):
    return {(r.report, r.group_key): (r.people, r.ins_pays) for r in P.combined_reports(wh).collect()}


def test_reports_of_an_empty_core_or_never_refreshed_are_not_fresh(spark, scratch, small):
    from strata.sources.tables import read_input

    wh = Warehouse.fresh(spark, os.path.join(scratch, "stale"))
    P.prepare(wh)
    assert [r.fresh for r in P.report_freshness(wh).collect()] == [False] * 3
    P.refresh_reports(wh)
    assert [r.fresh for r in P.report_freshness(wh).collect()] == [True] * 3
    P.stage_new_files(wh, read_input(spark, small, "insurance_lines"), "first")
    P.load_core(wh, "first")
    assert [r.fresh for r in P.report_freshness(wh).collect()] == [False] * 3


def test_one_report_is_refreshed_by_name(spark, small):
    from strata.sources.tables import read_input
    from strata.operators import reports as REP

    by_report = lambda rows, keep: multiset(r for r in rows if (r.report == "obesity_people") == keep)
    found = P.insurance_refresh_report(spark, small).collect()
    before = REP.split_totals(REP.summed_totals(REP.report_totals(read_input(spark, small, "insurance_core"))))
    assert by_report(found, False) == by_report(REP.combined_reports(*before).collect(), False)
    assert by_report(found, True) == by_report(P.insurance_statistics(spark, small).collect(), True)
    assert by_report(found, True) != by_report(REP.combined_reports(*before).collect(), True)
