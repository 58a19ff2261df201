"""Aggregate reports over the typed core tables.

Every report filters before it groups, so a group with no qualifying row is
absent rather than zero. Grouping values are compared exactly (no trimming or
case folding) and NULL is a group of its own. Sums of decimals are exact and
widened to DECIMAL(38,7); a group whose values are all NULL sums to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.scratch import materialize

SMOKER_VALUE = "yes"
OBESITY_BMI = 30
SUM_TYPE = "decimal(38,7)"

# Report tables of the insurance job, in the analysis layer.
SMOKERS_REPORT = "anlz.smokers_people"
OBESITY_REPORT = "anlz.obesity_people"
PAYMENTS_REPORT = "anlz.ins_pays"


def exact_sum(column: str) -> Column:
    return F.sum(column).cast(SUM_TYPE)


def smokers_by_region(core: DataFrame) -> DataFrame:
    """Rows with smoker exactly 'yes', counted per region."""
    return (
        core.where(F.col("smoker") == F.lit(SMOKER_VALUE))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("smokers_people"))
    )


def obesity_by_region(core: DataFrame) -> DataFrame:
    """Rows with bmi strictly above 30, counted per region."""
    return (
        core.where(F.col("bmi") > F.lit(OBESITY_BMI))
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("obesity_people"))
    )


def charges_by_age(core: DataFrame) -> DataFrame:
    """Exact sum of charges per age."""
    return core.groupBy("age").agg(exact_sum("charges").alias("ins_pays"))


def charges_by_age_smoker(core: DataFrame) -> DataFrame:
    """Head count and exact sum of charges per (age, smoker)."""
    return core.groupBy("age", "smoker").agg(
        F.count(F.lit(1)).alias("people"), exact_sum("charges").alias("ins_pays")
    )


def region_statistics(core: DataFrame) -> DataFrame:
    """The three region measures and the charge total side by side, zeros included.

    One aggregation pass computes every measure with conditional counts.
    """
    return core.groupBy("region").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("smoker") == F.lit(SMOKER_VALUE)).alias("smokers_people"),
        F.count_if(F.col("bmi") > F.lit(OBESITY_BMI)).alias("obesity_people"),
        exact_sum("charges").alias("ins_pays"),
    )


def combined_reports(smokers: DataFrame, obesity: DataFrame, payments: DataFrame) -> DataFrame:
    """The three insurance reports in one layout: report, group_key, people, ins_pays."""
    no_sum = F.lit(None).cast(SUM_TYPE)
    no_count = F.lit(None).cast("bigint")
    return (
        smokers.select(
            F.lit("smokers_people").alias("report"),
            F.col("region").alias("group_key"),
            F.col("smokers_people").alias("people"),
            no_sum.alias("ins_pays"),
        )
        .unionByName(
            obesity.select(
                F.lit("obesity_people").alias("report"),
                F.col("region").alias("group_key"),
                F.col("obesity_people").alias("people"),
                no_sum.alias("ins_pays"),
            )
        )
        .unionByName(
            payments.select(
                F.lit("ins_pays").alias("report"),
                F.col("age").cast("string").alias("group_key"),
                no_count.alias("people"),
                F.col("ins_pays"),
            )
        )
    )


# Names of the three insurance reports in the combined layout.
SMOKERS = "smokers_people"
OBESITY = "obesity_people"
PAYMENTS = "ins_pays"


def report_contributions(core: DataFrame, valid: Column | None = None) -> DataFrame:
    """One row per (core row, report it counts in): report, group_key, charges, insert_date.

    A row counts in the smokers report under its region when smoker is
    exactly 'yes', in the obesity report under its region when bmi is above
    30, and always in the payments report under its age (as text).

    ``valid`` tells which rows count at all. Given here rather than as a filter
    on ``core``, it can't move before the typing of its rows and repeat it.
    """
    no_charges = F.lit(None).cast("decimal(17,7)")
    entries = F.array(
        F.struct(
            F.lit(SMOKERS).alias("report"),
            F.col("region").alias("group_key"),
            no_charges.alias("charges"),
            F.col("insert_date"),
            (F.col("smoker") == F.lit(SMOKER_VALUE)).alias("counts"),
        ),
        F.struct(
            F.lit(OBESITY).alias("report"),
            F.col("region").alias("group_key"),
            no_charges.alias("charges"),
            F.col("insert_date"),
            (F.col("bmi") > F.lit(OBESITY_BMI)).alias("counts"),
        ),
        F.struct(
            F.lit(PAYMENTS).alias("report"),
            F.col("age").cast("string").alias("group_key"),
            F.col("charges"),
            F.col("insert_date"),
            F.lit(True).alias("counts"),
        ),
    )
    kept = F.filter(entries, lambda e: F.coalesce(e["counts"], F.lit(False)))
    return core.select(F.inline(kept if valid is None else F.when(valid, kept))).drop("counts")


def report_totals(core: DataFrame) -> DataFrame:
    """All three reports from one pass over core: report, group_key, insert_date, people, charged, ins_pays.

    ``charged`` counts the rows with charges. Partial aggregation leaves at
    most one row per group, load date and task before the shuffle, so the
    single scan of core is the only large read.
    """
    return report_contributions(core).groupBy("report", "group_key", "insert_date").agg(
        F.count(F.lit(1)).alias("people"), F.count("charges").alias("charged"), exact_sum("charges").alias("ins_pays")
    )


def summed_totals(totals: DataFrame, *by: str) -> DataFrame:
    """Sum totals, some of which may be negative, per report, group and the columns ``by``; groups left empty go.

    Without ``by``, the newest load date of each group is added as newest_insert_date.
    """
    if not by:
        # Dates whose rows were all removed again don't count.
        totals = summed_totals(totals, "insert_date")
    newest = [] if by else [F.max("insert_date").alias("newest_insert_date")]
    sums = totals.groupBy("report", "group_key", *by).agg(
        F.sum("people").alias("people"), F.sum("charged").alias("charged"), F.sum("ins_pays").alias("ins_pays"), *newest
    )
    pays = F.when(F.col("charged") > F.lit(0), F.col("ins_pays").cast(SUM_TYPE))
    return sums.where(F.col("people") > F.lit(0)).withColumn("ins_pays", pays)


def reports_by_day(core: DataFrame, loaded: DataFrame, days: DataFrame, valid: Column | None = None) -> DataFrame:
    """The reports as they stand after each of the ``days`` (run_date), in the combined layout.

    ``core`` holds the rows from before the first day, ``loaded`` those added
    later, each on its ``insert_date`` and only if ``valid``. Every day's totals are computed once
    and summed up over time, rather than from a growing core. A group is
    carried on to every later day.
    """
    before = report_totals(core).select(
        "report", "group_key", F.lit(None).cast("date").alias("run_date"), "people", "ins_pays"
    )
    daily = (
        report_contributions(loaded, valid)
        .groupBy("report", "group_key", F.col("insert_date").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("people"), exact_sum("charges").alias("ins_pays"))
    )
    totals = materialize(before.unionByName(daily), "daily-totals")
    # Days are calendar-sized; a group begins before the first day or on the day that brought it.
    dates = days.agg(F.collect_set("run_date")).scalar()
    begun = totals.groupBy("report", "group_key").agg(
        F.when(F.count_if(F.col("run_date").isNull()) == F.lit(0), F.min("run_date")).alias("since")
    )
    carried = begun.select("report", "group_key", "since", F.explode(dates).alias("run_date")).where(
        F.coalesce(F.col("run_date") >= F.col("since"), F.lit(True))
    )
    nothing_new = carried.select(
        "report", "group_key", "run_date", F.lit(0).cast("bigint").alias("people"), F.lit(None).cast(SUM_TYPE).alias("ins_pays")
    )
    so_far = Window.partitionBy("report", "group_key").orderBy(F.col("run_date").asc_nulls_first())
    return (
        totals.unionByName(nothing_new)
        .groupBy("report", "group_key", "run_date")
        .agg(F.sum("people").alias("people"), exact_sum("ins_pays").alias("ins_pays"))
        .withColumns({"people": F.sum("people").over(so_far), "ins_pays": F.sum("ins_pays").over(so_far).cast(SUM_TYPE)})
        .where(F.col("run_date").isNotNull())
        .select("run_date", "report", "group_key", F.when(F.col("report") != F.lit(PAYMENTS), F.col("people")).alias("people"), "ins_pays")
    )


def split_totals(totals: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The smokers, obesity and payments reports from totals with one row per group."""

    def part(name: str) -> DataFrame:
        return totals.where(F.col("report") == F.lit(name))

    smokers = part(SMOKERS).select(F.col("group_key").alias("region"), F.col("people").alias("smokers_people"))
    obesity = part(OBESITY).select(F.col("group_key").alias("region"), F.col("people").alias("obesity_people"))
    payments = part(PAYMENTS).select(F.col("group_key").cast("bigint").alias("age"), "ins_pays")
    return smokers, obesity, payments
