"""Replaying ratings loads over a series of exports, set-wise.

The ratings load runs once per export, in arrival order. A run replaces the
stage with the export, appends the export's new records (NULL id, or an id not
yet in core) to core when they are valid, quarantines the invalid new ones and
rewrites the yearly report. Records of ids already in core change nothing.

Running the exports one after another would scan a growing core once per
export. The replay here computes the same outcome in one pass: an id enters
core in the first export that holds a valid record of it, so a record is
matched exactly when its id was in the core before the replay or first
entered it in an earlier export. One aggregation per id and one join give
every record's fate; the per-run reports follow from per-(year, run) maxima
and a running maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators import ratings as R
from strata.operators.keys import join_on_nullable_key
from strata.operators.sizing import broadcast_if_small

APPENDED = "appended"
MATCHED = "matched"
QUARANTINED = "quarantined"


def export_order() -> F.Column:
    """Exports run in order of arrival; the file name breaks ties."""
    return F.struct("received_at", "file_name")


@dataclass
class Replay:
    """Outcome of replaying every export against a starting core."""

    records: DataFrame  # typed records with ``status`` and ``export``
    core_before: DataFrame  # the starting core

    @property
    def appended(self) -> DataFrame:
        return self.records.where(F.col("status") == F.lit(APPENDED))

    @property
    def quarantined(self) -> DataFrame:
        return self.records.where(F.col("status") == F.lit(QUARANTINED))

    def core_after(self) -> DataFrame:
        """Starting core plus every appended row (a multiset; nothing updated or removed)."""
        return self.core_before.select(*R.CORE_RATING_COLUMNS).unionByName(R.as_core_rows(self.appended))


def replay(rating_rows: DataFrame, core: DataFrame) -> Replay:
    """Classify every export record as appended, matched or quarantined.

    ``id_state`` holds, per integer id, whether the starting core has it and
    the first export with a valid record of it. Partial aggregation shrinks
    both inputs before the shuffle; the join back to the records spreads NULL
    ids over many partitions, and adaptive execution splits any hot id.
    """
    typed = R.export_records_typed(rating_rows).withColumn("export", export_order())
    core_ids = core.where(F.col("id").isNotNull()).select(
        "id", F.lit(True).alias("in_core"), F.lit(None).cast(typed.schema["export"].dataType).alias("first_valid")
    )
    valid_ids = typed.where(F.col("bad_column").isNull() & F.col("id").isNotNull()).select(
        "id", F.lit(False).alias("in_core"), F.col("export").alias("first_valid")
    )
    id_state = core_ids.unionByName(valid_ids).groupBy("id").agg(
        F.max("in_core").alias("in_core"), F.min("first_valid").alias("first_valid")
    )
    joined = join_on_nullable_key(typed, id_state, "id", "left_outer", [F.col("file_name"), F.col("row_no")])
    matched = F.col("id").isNotNull() & (
        F.coalesce(F.col("in_core"), F.lit(False)) | (F.col("first_valid") < F.col("export"))
    )
    status = (
        F.when(matched, F.lit(MATCHED))
        .when(F.col("bad_column").isNull(), F.lit(APPENDED))
        .otherwise(F.lit(QUARANTINED))
    )
    return Replay(joined.withColumn("status", status).drop("in_core", "first_valid"), core)


def numbered_exports(rating_rows: DataFrame) -> DataFrame:
    """One row per export with its run number (1 = first to arrive).

    The input is one row per export, metadata-sized, so the ordering window
    runs over a handful of rows however large the exports are.
    """
    exports = rating_rows.groupBy("file_name", "received_at").agg(F.count(F.lit(1)).alias("records"))
    return exports.withColumn("run", F.row_number().over(Window.orderBy("received_at", "file_name")))


def reports_by_run(rating_rows: DataFrame, result: Replay, runs: DataFrame | None = None) -> DataFrame:
    """The yearly report as it stood after each run: file_name, year and both maxima.

    A year enters the report in the first run whose core holds it and stays in
    every later report. Per-(year, run) maxima of the appended rows plus the
    starting core's maxima (run 0) give each run's report through a running
    maximum per year; ``sequence`` lists the runs a year is reported in.
    ``runs`` is :func:`numbered_exports` when the caller already holds it.
    """
    if runs is None:
        runs = broadcast_if_small(numbered_exports(rating_rows))
    runs = runs.select("file_name", "received_at", "run")
    last_run = runs.agg(F.max("run")).scalar()
    appended = (
        result.appended.where(F.col("year") != F.lit(0))
        .join(runs, on=["file_name", "received_at"])
        .groupBy("year", "run")
        .agg(F.max("metacritic_rating").alias("mc"), F.max("reviewer_rating").alias("rv"))
    )
    base = (
        result.core_before.where(F.col("year") != F.lit(0))
        .groupBy("year")
        .agg(F.max("metacritic_rating").alias("mc"), F.max("reviewer_rating").alias("rv"))
        .withColumn("run", F.lit(0))
    )
    per_run = base.unionByName(appended)
    running = _running_maxima(per_run, last_run)
    return running.join(runs, on="run").select(
        "file_name",
        "year",
        F.coalesce(F.col("mc"), F.lit(0).cast("bigint")).alias("max_metacritic_rating"),
        F.col("rv").alias("max_reviewer_rating"),
    )


def _running_maxima(per_run: DataFrame, last_run: Column) -> DataFrame:
    """The highest ``mc`` and ``rv`` per year up to each run from 1 to ``last_run``, from those of single runs."""
    first_run = per_run.groupBy("year").agg(F.min("run").alias("first_run"))
    grid = first_run.select(
        "year", F.explode(F.sequence(F.greatest(F.col("first_run"), F.lit(1)), last_run)).alias("run")
    )
    upto = Window.partitionBy("year").orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        grid.join(per_run, on=["year", "run"], how="full_outer")
        .withColumns({"mc": F.max("mc").over(upto), "rv": F.max("rv").over(upto)})
        .where(F.col("run") > F.lit(0))
    )


def new_in_each_run(typed: DataFrame) -> DataFrame:
    """The records that are new when their ``run`` starts, of typed records that core lacks before the first run.

    An id enters core in the first run that has a valid record of it. Records without id are always new.
    """
    valid = typed.where(F.col("bad_column").isNull() & F.col("id").isNotNull())
    entered = valid.groupBy("id").agg(F.min("run").alias("entered"))
    joined = join_on_nullable_key(typed, entered, "id", "left_outer", [F.col("file_name"), F.col("row_no")])
    return joined.where(F.col("entered").isNull() | (F.col("entered") >= F.col("run"))).drop("entered")


def running_reports(before: DataFrame, maxima: DataFrame, last_run: int) -> DataFrame:
    """The yearly report after each ``run``, from the yearly maxima of core ``before`` (run 0) and of each run's new rows."""
    per_run = R.yearly_maxima(before.unionByName(maxima).where(F.col("year") != F.lit(0)), "run")
    per_run = per_run.withColumnsRenamed({"metacritic_rating": "mc", "reviewer_rating": "rv"})
    running = _running_maxima(per_run, F.lit(last_run))
    return R.yearly_max_ratings(running.withColumnsRenamed({"mc": "metacritic_rating", "rv": "reviewer_rating"}), "run")


def delivery_stats(result: Replay) -> DataFrame:
    """Per export: records, appended, matched, quarantined and appended rows with NULL id."""
    status = F.col("status")
    return result.records.groupBy("file_name", "received_at").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(status == F.lit(APPENDED)).alias("appended"),
        F.count_if(status == F.lit(MATCHED)).alias("matched"),
        F.count_if(status == F.lit(QUARANTINED)).alias("quarantined"),
        F.count_if((status == F.lit(APPENDED)) & F.col("id").isNull()).alias("null_ids"),
    )


def ignored_edits(result: Replay) -> DataFrame:
    """Valid matched records that equal no core row of their id in the ten data columns.

    Core rows of a matched id at the start of its run are exactly its rows in
    the final core: an id is appended in one run only, before any run that
    matches it. The comparison is a NULL-safe anti-join on id plus the ten
    columns, which also spreads a hot id over many keys.
    """
    compared = [c for c in R.RATING_FIELDS if c != "id"]
    edits = result.records.where((F.col("status") == F.lit(MATCHED)) & F.col("bad_column").isNull())
    core = result.core_after().select("id", *compared).distinct().alias("c")
    e = edits.alias("e")
    condition = [F.col("e.id") == F.col("c.id")] + [F.col(f"e.{c}").eqNullSafe(F.col(f"c.{c}")) for c in compared]
    return e.join(core, on=condition, how="left_anti").select("e.file_name", "e.row_no", "e.id")
