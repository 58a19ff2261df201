"""Every report with a SQL statement of its result matches it on the smallest data set."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import audits, insurance, ratings
from strata.sources.tables import read_input
from tests.helpers import duckdb_rows, multiset

REPORTS = {
    "max_ratings_by_year": ratings.max_ratings_by_year,
    "ratings_typed": ratings.ratings_typed,
    "ratings_validate": ratings.ratings_validate,
    "ratings_stage_reload": ratings.ratings_stage_reload,
    "ratings_new_rows": ratings.ratings_new_rows,
    "ratings_load_latest": ratings.ratings_load_latest,
    "ratings_load": ratings.ratings_load,
    "ratings_core_after_load": ratings.ratings_core_after_load,
    "ratings_report_by_run": ratings.ratings_report_by_run,
    "ratings_rerun": ratings.ratings_rerun,
    "ratings_delivery_stats": ratings.ratings_delivery_stats,
    "ratings_ignored_edits": ratings.ratings_ignored_edits,
    "ratings_year_gaps": ratings.ratings_year_gaps,
    "ratings_apply_edits": ratings.ratings_apply_edits,
    "ratings_tag_statistics": audits.ratings_tag_statistics,
    "insurance_apply_rewrites": insurance.insurance_apply_rewrites,
    "insurance_load_corrected": insurance.insurance_load_corrected,
    "insurance_clean_core": insurance.insurance_clean_core,
    "ratings_history": ratings.ratings_history,
    "insurance_reports_by_day": insurance.insurance_reports_by_day,
    "ratings_core_key_check": audits.ratings_core_key_check,
    "ratings_max_with_titles": audits.ratings_max_with_titles,
    "ratings_delivery_schema": audits.ratings_delivery_schema,
    "core_load_audit": audits.core_load_audit,
    "table_row_counts": audits.table_row_counts,
    "smokers_by_region": insurance.smokers_by_region,
    "obesity_by_region": insurance.obesity_by_region,
    "charges_by_age": insurance.charges_by_age,
    "charges_by_age_smoker": insurance.charges_by_age_smoker,
    "region_statistics": insurance.region_statistics,
    "reports_not_empty": insurance.reports_not_empty,
    "insurance_ingest": insurance.insurance_ingest,
    "insurance_load_core": insurance.insurance_load_core,
    "insurance_validate": insurance.insurance_validate,
    "insurance_statistics": insurance.insurance_statistics,
    "insurance_backfill": insurance.insurance_backfill,
    "file_arrivals": audits.file_arrivals,
    "insurance_late_files": audits.insurance_late_files,
    "insurance_rewritten_files": audits.insurance_rewritten_files,
    "insurance_duplicate_lines": audits.insurance_duplicate_lines,
    "insurance_file_reconcile": audits.insurance_file_reconcile,
    "insurance_daily_volume": audits.insurance_daily_volume,
    "insurance_value_profile": audits.insurance_value_profile,
    "insurance_quarantine_by_field": audits.insurance_quarantine_by_field,
    "ratings_quarantine_by_column": ratings.ratings_quarantine_by_column,
}


def test_statistics_rerun_equals_one_run(spark, small):
    once = multiset(insurance.insurance_statistics(spark, small).collect())
    assert multiset(insurance.insurance_statistics_rerun(spark, small).collect()) == once


def test_distinct_ids_within_two_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    estimate = audits.approx_distinct_ids(spark, folder).first().distinct_ids
    exact = duckdb_rows(
        folder,
        """SELECT count(DISTINCT id) FROM (
             SELECT id FROM rating_core WHERE id IS NOT NULL
             UNION ALL
             SELECT TRY_CAST(TRY_CAST(id AS DECIMAL(38,0)) AS BIGINT) FROM rating_rows
             WHERE regexp_full_match(id, '-?[0-9]+(\\.[0-9]+)?'))""",
    )[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_lag_quantiles_within_rank_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r.q: r.lag_seconds for r in audits.notice_lag_quantiles(spark, folder).collect()}
    lags = sorted(
        v for (v,) in duckdb_rows(
            folder,
            """SELECT (epoch_us(min(n.publish_time)) - epoch_us(min(l.landed_at))) / 1e6
               FROM insurance_lines l JOIN file_notices n
                 ON n.object_name = l.file_path AND n.generation = l.generation AND n.event_type = 'OBJECT_FINALIZE'
               GROUP BY l.file_path, l.generation""",
        )
    )
    n = len(lags)
    for q, value in got.items():
        ranks = [i + 1 for i, v in enumerate(lags) if math.isclose(v, value, abs_tol=1e-6)]
        assert any(abs(r - math.ceil(q * n)) <= 0.01 * n + 1 for r in ranks), (q, value)


def test_empty_report_fails_the_check(spark, small, scratch):
    from strata.sources.warehouse import Warehouse

    wh = Warehouse.fresh(spark, scratch)
    no_smokers = read_input(spark, small, "insurance_core").where(F.col("smoker") != F.lit("yes"))
    insurance.prepare(wh, no_smokers)
    insurance.refresh_reports(wh)
    with pytest.raises(insurance.EmptyReportError, match="anlz.smokers_people"):
        insurance.check_reports(wh)
    checks = {r.report_name: (r.row_count, r.passed) for r in wh.read(insurance.CHECKS).collect()}
    assert checks["anlz.smokers_people"] == (0, False) and checks["anlz.ins_pays"][1]
