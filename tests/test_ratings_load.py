"""The ratings load: one run at a time against the set-wise replay, and the run semantics."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.operators import ratings as R
from strata.plans import ratings as P
from strata.plans import ratings_replay as RR
from strata.sources.tables import read_input
from strata.sources.warehouse import Warehouse
from tests.helpers import multiset

ROWS_SCHEMA = "file_name string, received_at timestamp, row_no bigint, " + ", ".join(f"{c} string" for c in R.RATING_FIELDS)


def warehouse(spark, scratch, seed=None):
    wh = Warehouse.fresh(spark, os.path.join(scratch, uuid.uuid4().hex[:8]))
    P.prepare(wh, seed)
    return wh


def core_rows(wh):
    return R.as_core_rows(wh.read(P.CORE)).collect()


def sequential(wh, rows):
    """Run the single-export load for every export in arrival order; collect the report after each run."""
    exports = rows.select("file_name", "received_at").distinct().orderBy("received_at", "file_name").collect()
    reports = []
    for e in exports:
        result = P.run_load(wh, rows.where(F.col("file_name") == e.file_name))
        reports += [(e.file_name, *r) for r in result.report.collect()]
    return reports


def compare_with_replay(spark, scratch, rows, seed):
    one_by_one = warehouse(spark, scratch, seed)
    reports = sequential(one_by_one, rows)
    at_once = warehouse(spark, scratch, seed)
    P.replay_loads(at_once, rows)
    assert multiset(core_rows(at_once)) == multiset(core_rows(one_by_one))
    assert multiset(at_once.read(P.REPORT).collect()) == multiset(one_by_one.read(P.REPORT).collect())
    assert multiset(at_once.read(P.REPORT_BY_RUN).collect()) == multiset(reports)
    stage = ["file_name", "row_no"]
    assert multiset(at_once.read(P.STAGE).select(stage).collect()) == multiset(
        one_by_one.read(P.STAGE).select(stage).collect()
    )
    quarantine = ["file_name", "row_no", "id_text", "bad_column"]
    assert multiset(at_once.read(P.QUARANTINE).select(quarantine).collect()) == multiset(
        one_by_one.read(P.QUARANTINE).select(quarantine).collect()
    )


def export(name, day, records):
    received = dt.datetime(2024, 1, day, 12)
    out = []
    for i, values in enumerate(records, start=1):
        full = {c: "" for c in R.RATING_FIELDS}
        full.update(values)
        out.append((name, received, i) + tuple(full[c] for c in R.RATING_FIELDS))
    return out


def test_replay_equals_runs_one_by_one(spark, scratch):
    # Made-up exports: repeated, edited, invalid-then-valid, blank and absent ids.
    rows = (
        export("e1.csv", 1, [
            {"id": "1", "year": "2001", "metacritic_rating": "50"},
            {"id": "2", "year": "2001", "metacritic_rating": "99"},
            {"id": "3", "year": "2002", "tags": "x" * 3000},
            {"id": "5", "year": "2003", "reviewer_rating": "4"},
            {"id": "5", "year": "2003", "reviewer_rating": "6"},
            {"id": None, "year": "2004", "metacritic_rating": "10"},
            {"id": "7", "year": "bad"},
        ])
        + export("e2.csv", 2, [
            {"id": "1", "year": "2001", "metacritic_rating": "100"},
            {"id": "3", "year": "2002", "metacritic_rating": "70"},
            {"id": "7.0", "year": "1999"},
            {"id": None, "year": "2004", "metacritic_rating": "10"},
            {"id": ""},
            {"id": "9", "year": "oops"},
            {"id": "9", "year": "2005"},
        ])
        + export("e3.csv", 3, [
            {"id": "3", "year": "2002", "metacritic_rating": "1"},
            {"id": "9", "year": "oops"},
            {"id": "10", "year": "0", "metacritic_rating": "90"},
        ])
    )
    seed_rows = [(2, "kept", 2001, 80, None), (None, None, 1998, None, None)]
    seed = spark.createDataFrame(seed_rows, "id bigint, name string, year bigint, metacritic_rating bigint, reviewer_rating bigint")
    seed = seed.select(*[F.col(c) if c in seed.columns else F.lit(None).cast(f.dataType).alias(c)
                         for c, f in zip(R.CORE_RATING_COLUMNS, R.CORE_RATINGS_SCHEMA.fields)])
    compare_with_replay(spark, scratch, spark.createDataFrame(rows, ROWS_SCHEMA), seed)


def test_replay_equals_runs_one_by_one_on_exports(spark, scratch, small):
    rows = read_input(spark, small, "rating_rows")
    compare_with_replay(spark, scratch, rows, read_input(spark, small, "rating_core"))


def test_three_runs_of_two_files(spark, scratch):
    first = export("ratings_1.csv", 1, [
        {"id": "1", "name": "Alpha", "year": "1997", "metacritic_rating": "88", "reviewer_rating": "8"},
        {"id": "2", "name": 'Beta, "Gold"', "year": "1997", "metacritic_rating": "92", "reviewer_rating": "7"},
        {"id": "3", "name": "Gamma", "year": "", "metacritic_rating": "99", "reviewer_rating": "9"},
        {"id": "4", "name": "Дельта", "year": "2023.0", "metacritic_rating": "", "reviewer_rating": "6.5"},
        {"id": "5", "name": "Twin A", "year": "2003", "metacritic_rating": "70", "reviewer_rating": "5"},
        {"id": "5", "name": "Twin B", "year": "2003", "metacritic_rating": "75", "reviewer_rating": "4"},
    ])
    second = export("ratings_2.csv", 2, [
        {"id": "1", "name": "Alpha edited", "year": "1997", "metacritic_rating": "100", "reviewer_rating": "10"},
        {"id": "6", "name": "Zeta", "year": "2003", "metacritic_rating": "80", "reviewer_rating": "3"},
    ])
    wh = warehouse(spark, scratch)
    one = spark.createDataFrame(first, ROWS_SCHEMA)
    report = sorted(P.run_load(wh, one).report.collect())
    assert [tuple(r) for r in report] == [(1997, 92, 8), (2003, 75, 5), (2023, 0, 7)]
    P.run_load(wh, one)
    assert wh.read(P.CORE).count() == 6 and wh.read(P.STAGE).count() == 6
    report = sorted(P.run_load(wh, spark.createDataFrame(second, ROWS_SCHEMA)).report.collect())
    assert [tuple(r) for r in report] == [(1997, 92, 8), (2003, 80, 5), (2023, 0, 7)]
    assert wh.read(P.STAGE).count() == 2 and wh.read(P.CORE).count() == 7
    alpha = wh.read(P.CORE).where("id = 1").collect()
    assert [r.name for r in alpha] == ["Alpha"]


def test_empty_report_is_written(spark, scratch):
    wh = warehouse(spark, scratch)
    only_unknown_years = export("e.csv", 1, [{"id": "1", "year": ""}, {"id": "2", "year": "0"}])
    P.run_load(wh, spark.createDataFrame(only_unknown_years, ROWS_SCHEMA))
    assert wh.read(P.REPORT).count() == 0 and wh.read(P.CORE).count() == 2
    header_only = spark.createDataFrame([], ROWS_SCHEMA)
    P.run_load(wh, header_only)
    assert wh.read(P.STAGE).count() == 0 and wh.read(P.CORE).count() == 2


def test_delivery_stats_add_up(spark, small):
    result = RR.replay(read_input(spark, small, "rating_rows"), read_input(spark, small, "rating_core"))
    for r in RR.delivery_stats(result).collect():
        assert r.records == r.appended + r.matched + r.quarantined


def test_replay_result_keeps_the_starting_core(spark, scratch, small):
    wh = warehouse(spark, scratch, read_input(spark, small, "rating_core"))
    result = P.replay_loads(wh, read_input(spark, small, "rating_rows"))
    assert result.core_after().count() == wh.read(P.CORE).count()


def test_failed_run_changes_nothing_and_its_retry_adds_each_record_once(spark, scratch, monkeypatch):
    wh = warehouse(spark, scratch + "/with space")
    first = export("e1.csv", 1, [{"id": "1", "year": "2001", "metacritic_rating": "50"}])
    P.run_load(wh, spark.createDataFrame(first, ROWS_SCHEMA))
    second = export("e2.csv", 2, [{"id": None, "year": "2002", "metacritic_rating": "90"}, {"id": "x"}])
    second = spark.createDataFrame(second, ROWS_SCHEMA)

    def state():
        return [multiset(wh.read(table).collect()) for table in (P.CORE, P.QUARANTINE, P.REPORT)]

    before = state()
    # Stands in for a storage failure before or after each write in turn.
    writes = [("replace", P.STAGE), ("write_replacement", P.REPORT), ("write_addition", P.CORE), ("add", P.CORE),
              ("add", P.QUARANTINE), ("add", P.MAXIMA), ("publish", P.REPORT), ("_record_folder", P.REPORT)]
    for method, broken in writes:
        for after in (False, True) if method == "add" else (False,):
            real = getattr(wh, method)

            def failing(table, value, real=real, broken=broken, after=after):
                if table == broken and not after:
                    raise OSError("storage unavailable")
                result = real(table, value)
                if table == broken:
                    raise OSError("storage unavailable")
                return result

            with monkeypatch.context() as patch:
                patch.setattr(wh, method, failing)
                with pytest.raises(OSError):
                    P.run_load(wh, second)
            assert state() == before, (method, broken, after)
    P.run_load(wh, second)
    assert sorted(r.year for r in core_rows(wh)) == [2001, 2002]
    assert [(r.file_name, r.bad_column) for r in wh.read(P.QUARANTINE).collect()] == [("e2.csv", "id")]
    assert sorted(tuple(r) for r in wh.read(P.REPORT).collect()) == [(2001, 50, 0), (2002, 90, 0)]


def test_repeated_runs_quarantine_again_and_keep_earlier_rows(spark, scratch):
    rows = export("e1.csv", 1, [{"id": "7", "year": "bad"}, {"id": None, "year": "2001"}])
    rows += export("e2.csv", 2, [{"id": "7", "year": "2003"}])
    wh = warehouse(spark, scratch)
    P.run_each_export(wh, spark.createDataFrame(rows, ROWS_SCHEMA), attempts=2)
    assert [(r.id_text, r.bad_column) for r in wh.read(P.QUARANTINE).collect()] == [("7", "year")] * 2
    assert sorted((r.id or 0, r.year) for r in core_rows(wh)) == [(0, 2001), (0, 2001), (7, 2003)]


def test_report_counts_the_starting_core(spark, scratch):
    seed = spark.createDataFrame([(7, "Old", 2001, None, None)], "id bigint, name string, year bigint, metacritic_rating bigint, reviewer_rating bigint")
    seed = seed.select(*[F.col(c) if c in seed.columns else F.lit(None).cast(f.dataType).alias(c)
                         for c, f in zip(R.CORE_RATING_COLUMNS, R.CORE_RATINGS_SCHEMA.fields)])
    wh = warehouse(spark, scratch, seed)
    P.run_load(wh, spark.createDataFrame([], ROWS_SCHEMA))
    assert [tuple(r) for r in wh.read(P.REPORT).collect()] == [(2001, 0, None)]
    # A new, negative critic score: the maximum of a year that had none is that score, not 0.
    run = spark.createDataFrame(export("e.csv", 1, [{"id": "8", "year": "2001", "metacritic_rating": "-5"}]), ROWS_SCHEMA)
    P.run_load(wh, run)
    assert [tuple(r) for r in wh.read(P.REPORT).collect()] == [(2001, -5, 0)]


def test_a_run_reads_core_in_place_and_not_at_all_for_the_report(spark, scratch, small):
    wh = warehouse(spark, scratch, read_input(spark, small, "rating_core"))
    plan = R.new_records(P.typed_from_stage(wh.read(P.STAGE)), wh.read(P.CORE))._jdf.queryExecution().executedPlan().toString()
    core_side = plan.split("SortMergeJoin")[1].split("Union")[0]
    core_scan = core_side[core_side.index("core.ratings") :]
    assert "Exchange" not in core_side[core_side.rindex("Sort ", 0, core_side.index("core.ratings")) : core_side.index("core.ratings")]
    assert "SelectedBucketsCount: 8 out of 8" in core_scan
    assert "core.ratings" not in P._complete_maxima(wh)._jdf.queryExecution().executedPlan().toString()


def test_maxima_of_a_run_that_died_are_made_up_for(spark, scratch):
    wh = warehouse(spark, scratch)
    rows = spark.createDataFrame(export("e1.csv", 1, [{"id": "1", "year": "2001", "metacritic_rating": "50"}]), ROWS_SCHEMA)
    valid = R.as_core_rows(R.valid_ratings(R.export_records_typed(rows)))
    wh.append(P.CORE, valid.withColumn("load_id", F.lit("died")))
    report = P.run_load(wh, spark.createDataFrame([], ROWS_SCHEMA)).report
    assert [tuple(r) for r in report.collect()] == [(2001, 50, 0)]


def test_a_run_types_only_records_that_core_lacks(spark, scratch, monkeypatch):
    wh = warehouse(spark, scratch)
    first = export("e1.csv", 1, [{"id": "1", "year": "2001"}, {"id": "2", "year": "2002"}])
    P.run_load(wh, spark.createDataFrame(first, ROWS_SCHEMA))
    typed, typed_from_stage = [], P.typed_from_stage

    def typing(stage):
        typed.append(stage.count())
        return typed_from_stage(stage)

    monkeypatch.setattr(P, "typed_from_stage", typing)
    # Made-up records: one known game, one known but invalid, a new one, one without id and one with a malformed id.
    second = [{"id": "1", "year": "2010"}, {"id": "2.0", "year": "x"}, {"id": "3", "year": "2003"}, {"id": None, "year": "2004"}, {"id": "x"}]
    P.run_load(wh, spark.createDataFrame(export("e2.csv", 2, second), ROWS_SCHEMA))
    assert typed == [3]
    assert sorted((row.id or 0, row.year) for row in core_rows(wh)) == [(0, 2004), (1, 2001), (2, 2002), (3, 2003)]
    assert [(row.id_text, row.bad_column) for row in wh.read(P.QUARANTINE).collect()] == [("x", "id")]


def test_catching_up_reads_core_once_and_passes_through_every_run(spark, scratch, monkeypatch):
    # Made-up exports: an id that turns valid later, a repeated one, records without id, an export without new records.
    rows = export("b.csv", 1, [{"id": "7", "year": "bad"}, {"id": "1", "year": "2001", "metacritic_rating": "50"}, {"id": None, "year": "0"}])
    rows += export("a.csv", 2, [{"id": "7", "year": "2003"}, {"id": "7.0", "year": "2004"}, {"id": "1", "year": "2009"}])
    rows += export("c.csv", 3, [{"id": "7", "year": "2010"}])
    rows = spark.createDataFrame(rows, ROWS_SCHEMA)
    one_by_one = warehouse(spark, scratch)
    expected = sequential(one_by_one, rows)
    wh = warehouse(spark, scratch)
    reads, reports, new_records, publish = [], [], R.new_records, wh.publish

    def reading(*args):
        reads.append(args)
        return new_records(*args)

    def publishing(table, folder):
        publish(table, folder)
        if table == P.REPORT:
            (name,) = {r.file_name for r in wh.read(P.STAGE).select("file_name").collect()}
            reports.extend((name, *r) for r in wh.read(P.REPORT).collect())

    monkeypatch.setattr(R, "new_records", reading)
    monkeypatch.setattr(wh, "publish", publishing)
    P.run_each_export(wh, rows)
    assert len(reads) == 1
    assert multiset(reports) == multiset(expected)
    assert [r[0] for r in reports] == [r[0] for r in expected]
    assert multiset(core_rows(wh)) == multiset(core_rows(one_by_one))
    quarantine = ["file_name", "row_no", "id_text", "bad_column"]
    assert multiset(wh.read(P.QUARANTINE).select(quarantine).collect()) == multiset(one_by_one.read(P.QUARANTINE).select(quarantine).collect())


def test_a_run_that_fails_while_catching_up_keeps_those_before_it(spark, scratch, monkeypatch):
    rows = export("e1.csv", 1, [{"id": "1", "year": "2001"}]) + export("e2.csv", 2, [{"id": "2", "year": "2002"}])
    wh = warehouse(spark, scratch)
    publish, published = wh.publish, []

    def failing(table, folder):
        published.append(table)
        if published.count(P.REPORT) == 2:
            raise OSError("storage unavailable")
        publish(table, folder)

    with monkeypatch.context() as patch:
        patch.setattr(wh, "publish", failing)
        with pytest.raises(OSError):
            P.run_each_export(wh, spark.createDataFrame(rows, ROWS_SCHEMA))
    assert [r.year for r in core_rows(wh)] == [r.year for r in wh.read(P.REPORT).collect()] == [2001]
    P.run_each_export(wh, spark.createDataFrame(rows, ROWS_SCHEMA))
    assert sorted(r.year for r in core_rows(wh)) == sorted(r.year for r in wh.read(P.REPORT).collect()) == [2001, 2002]
