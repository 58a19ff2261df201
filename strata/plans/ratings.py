"""The ratings load and its reports.

Tables (in a :class:`~strata.sources.warehouse.Warehouse`):

``stage.ratings_all``
    The latest export, one VARIANT object of text fields per record, plus the
    record's file name, row number and arrival time. Each run replaces it.
``core.ratings``
    Typed rows with ``source_table`` and ``insert_date``; only ever appended,
    each run into the partition of its own ``load_id``.
``quarantine.ratings``
    Invalid new records with the first failing column, partitioned likewise.
``anlz.yearly_maxima``
    The highest scores per year of each load, from which the report is made.
``anlz.max_ratings``
    Highest critic and user score per known year, rewritten after every run.
``anlz.max_ratings_by_run``
    The yearly report as it stood after each run of a replay.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.dates import utc_date
from strata.functions.schemas import layout
from strata.functions.typing import apply_rules
from strata.functions.variant import object_field, record_object
from strata.operators import ratings as R
from strata.plans import ratings_replay as RR
from strata.session import new_run_folder
from strata.operators.sizing import broadcast_if_small, spread
from strata.sources.delimited import list_exports, read_csv_exports
from strata.sources.scratch import materialize
from strata.sources.tables import read_input
from strata.sources.warehouse import Warehouse, one_run_at_a_time

STAGE = "stage.ratings_all"
CORE = "core.ratings"
QUARANTINE = "quarantine.ratings"
REPORT = "anlz.max_ratings"
REPORT_BY_RUN = "anlz.max_ratings_by_run"
MAXIMA = "anlz.yearly_maxima"
SEED_LOAD_ID = "seed"
# Core is kept in so many files per load, by the hash of the id; for a large core, one for about 200 MB of it.
CORE_BUCKETS = 8
EXPORTS_READ_AT_ONCE = 8

STAGE_SCHEMA = layout("file_name string, received_at timestamp, row_no bigint, all_data variant")
CORE_SCHEMA = StructType([*R.CORE_RATINGS_SCHEMA.fields, StructField("load_id", StringType())])
QUARANTINE_SCHEMA = layout("row_no bigint, id_text string, bad_column string, file_name string, load_id string")
REPORT_BY_RUN_SCHEMA = layout(
    "file_name string, year bigint, max_metacritic_rating bigint, max_reviewer_rating bigint"
)


MAXIMA_SCHEMA = layout("year bigint, metacritic_rating bigint, reviewer_rating bigint, load_id string")


def prepare(wh: Warehouse, starting_core: DataFrame | None = None, buckets: int = CORE_BUCKETS) -> None:
    """Declare the ratings tables; a core never stored before starts with ``starting_core``, in so many buckets."""
    wh.create_if_absent(STAGE, STAGE_SCHEMA)
    wh.create_if_absent(QUARANTINE, QUARANTINE_SCHEMA, partition_by=["load_id"])
    wh.create_if_absent(REPORT, R.MAX_RATINGS_SCHEMA)
    wh.create_if_absent(REPORT_BY_RUN, REPORT_BY_RUN_SCHEMA)
    seed = None
    if starting_core is not None:
        seed = R.as_core_rows(starting_core).withColumn("load_id", F.lit(SEED_LOAD_ID))
    wh.create_if_absent(CORE, CORE_SCHEMA, partition_by=["load_id"], initial=seed, bucket_by=("id", buckets))
    wh.create_if_absent(MAXIMA, MAXIMA_SCHEMA, partition_by=["load_id"], initial=R.yearly_maxima(wh.read(CORE), "load_id"))


def stage_records(records: DataFrame) -> DataFrame:
    """Export records as stage rows: one VARIANT object of the present text fields each."""
    records = spread(records.select("file_name", "received_at", "row_no", *R.RATING_FIELDS))
    return records.select("file_name", "received_at", "row_no", record_object(*R.RATING_FIELDS).alias("all_data"))


def typed_from_stage(stage: DataFrame) -> DataFrame:
    """Type stage objects field by field; a missing key reads as an absent field."""
    source = {name: object_field(F.col("all_data"), name) for name in R.RATING_FIELDS}
    return R.type_ratings(stage, utc_date(F.col("received_at")), source=source)


def identified(stage: DataFrame) -> DataFrame:
    """Stage objects with their typed ``id``, which alone decides whether a record is new."""
    return apply_rules(stage, R.ID_RULES, source={"id": object_field(F.col("all_data"), "id")}).drop("bad_column")


def latest_export(rating_rows: DataFrame) -> DataFrame:
    """Records of the export that arrived last (the file name breaks ties).

    The latest export is a one-row aggregate, compared through a scalar
    subquery, so no join is needed.
    """
    latest = rating_rows.agg(F.max(RR.export_order()).alias("k")).select("k.file_name")
    return rating_rows.where(F.col("file_name") == latest.scalar())


@dataclass
class RunResult:
    new_rows: DataFrame  # row_no and the core columns of every appended record
    report: DataFrame


def _new_load_id() -> str:
    return f"run-{uuid.uuid4().hex}"


def _change_tables(wh: Warehouse, load_id: str, new_records: DataFrame) -> None:
    """Add a run's new records to the quarantine and core and rewrite the yearly report: all or nothing.

    Everything is written first, at the same time. Then the rows are added to
    their tables and the report is switched to; if any of that fails, the rows
    are taken back before the error is passed on. ``new_records`` must be
    written already, so that they don't depend on core.
    """
    valid = R.as_core_rows(R.valid_ratings(new_records)).withColumn("load_id", F.lit(load_id))
    maxima = R.yearly_maxima(valid, "load_id")
    invalid = R.quarantine_rows(new_records).withColumn("load_id", F.lit(load_id))
    yearly = R.yearly_max_ratings(_complete_maxima(wh).unionByName(maxima))
    additions = {CORE: valid, QUARANTINE: invalid, MAXIMA: maxima}
    with ThreadPoolExecutor(max_workers=4) as pool:
        report = pool.submit(wh.write_replacement, REPORT, yearly)
        written = {table: pool.submit(wh.write_addition, table, rows) for table, rows in additions.items()}
    _switch_tables(wh, load_id, {table: folder.result() for table, folder in written.items()}, report.result())


def _switch_tables(wh: Warehouse, load_id: str, written: dict[str, str], report: str) -> None:
    """Add the written rows of a run to their tables and switch to its report: all or nothing."""
    try:
        for table, folder in written.items():
            wh.add(table, folder)
        wh.publish(REPORT, report)
    except BaseException:
        for table in written:
            wh.take_back(table, "load_id", load_id)
        raise


def _complete_maxima(wh: Warehouse) -> DataFrame:
    """The yearly maxima of all loads in core.

    They are stored with each load, so core isn't read, but for loads of a process that died before it stored them.
    """
    missing = wh.partitions(CORE).join(wh.partitions(MAXIMA), "value", "left_anti")
    for load in missing.collect():
        rows = wh.read(CORE).where(F.col("load_id") == F.lit(load.value))
        wh.append_once(MAXIMA, R.yearly_maxima(rows, "load_id"), "load_id", load.value)
    return wh.read(MAXIMA)


@one_run_at_a_time("ratings")
def run_load(wh: Warehouse, export_records: DataFrame) -> RunResult:
    """One scheduled run of the ratings load on one export.

    1. Replace the stage with the export's records, in one overwrite.
    2. Keep the stage objects whose id is NULL or not in core, and type them.
    3. Quarantine the invalid new records, append the valid ones to core and
       rewrite the yearly report for the whole core, also when it is empty.

    The new records are written once before core changes, so step 3 sees the
    core as it was when the run started. A run that fails leaves core,
    quarantine and report as they were.
    """
    wh.replace(STAGE, stage_records(export_records))
    unknown = materialize(R.new_records(identified(wh.read(STAGE)), wh.read(CORE)), "new-records")
    fresh = materialize(typed_from_stage(unknown), "new-ratings")
    _change_tables(wh, _new_load_id(), fresh)
    return RunResult(R.valid_ratings(fresh).select("row_no", *R.CORE_RATING_COLUMNS), wh.read(REPORT))


@one_run_at_a_time("ratings")
def run_each_export(wh: Warehouse, rating_rows: DataFrame, attempts: int = 1) -> None:
    """Run the load on every export in order of arrival, ``attempts`` times in a row each.

    The tables go through the same states as with :func:`run_load` on each
    export: every run replaces the stage, adds its rows to core and the
    quarantine and rewrites the report, all or nothing. But what the runs write
    is worked out for all of them together, so core is read once and not once
    per export, and a run only has to switch its tables.
    """
    exports = rating_rows.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    names = [export.file_name for export in exports.orderBy("received_at", "file_name").collect()]
    if not names:
        return
    series = _new_load_id()
    runs = [(name, number, f"{series}-{number:06d}") for number, name in enumerate((n for n in names for _ in range(attempts)), 1)]
    runs_of = F.broadcast(wh.spark.createDataFrame(runs, "file_name string, run int, load_id string"))
    first_runs = runs_of.groupBy("file_name").agg(F.min("run").alias("run"))
    staged = stage_records(rating_rows).join(F.broadcast(first_runs), "file_name")
    stages = wh.write_replacements(STAGE, staged, "run", range(1, len(runs) + 1, attempts))
    stage = wh.spark.read.schema(STAGE_SCHEMA).parquet(*stages.values())
    unknown = materialize(R.new_records(identified(stage), wh.read(CORE)), "new-records")
    typed = materialize(typed_from_stage(unknown), "new-ratings")
    fresh = materialize(RR.new_in_each_run(typed.join(runs_of, "file_name")).hint("rebalance", F.col("run")), "new-by-run")
    valid = R.valid_ratings(fresh)
    maxima = R.yearly_maxima(valid, "run", "load_id")
    reports = RR.running_reports(_complete_maxima(wh).withColumn("run", F.lit(0)), maxima, len(runs))
    additions = {CORE: valid, QUARANTINE: R.invalid_ratings(fresh), MAXIMA: maxima}
    with ThreadPoolExecutor(max_workers=4) as pool:
        written = {table: pool.submit(wh.write_additions, table, rows) for table, rows in additions.items()}
        reports = pool.submit(wh.write_replacements, REPORT, reports, "run", range(1, len(runs) + 1)).result()
    written = {table: folders.result() for table, folders in written.items()}
    for _, run, load_id in runs:
        wh.publish(STAGE, stages[run - (run - 1) % attempts])
        added = {table: folders[load_id] for table, folders in written.items() if load_id in folders}
        _switch_tables(wh, load_id, added, reports[run])


@one_run_at_a_time("ratings")
def replay_loads(wh: Warehouse, rating_rows: DataFrame) -> RR.Replay:
    """Run the load for every export in arrival order, computed in one pass.

    Leaves the tables as consecutive runs would: the stage holds the last
    export, core gains every appended record, the quarantine every invalid new
    record, and both reports are rewritten. Use it to catch up on many exports.
    The appended and quarantined records are written once; the starting core
    is core without this replay's partition, so the returned result still
    sees core as it was.
    """
    load_id = _new_load_id()
    runs = broadcast_if_small(RR.numbered_exports(rating_rows))
    last = runs.agg(F.max_by("file_name", "run")).scalar()
    core_before = wh.read(CORE).where(F.col("load_id") != F.lit(load_id))
    records = RR.replay(rating_rows, core_before).records
    result = RR.Replay(materialize(records.where(F.col("status") != F.lit(RR.MATCHED)), "ratings-replay"), core_before)
    wh.replace(STAGE, stage_records(rating_rows.where(F.col("file_name") == last)))
    by_run = wh.write_replacement(REPORT_BY_RUN, RR.reports_by_run(rating_rows, result, runs))
    _change_tables(wh, load_id, result.records)
    wh.publish(REPORT_BY_RUN, by_run)
    return result


@one_run_at_a_time("ratings")
def apply_edits(wh: Warehouse, rating_rows: DataFrame) -> None:
    """Update core with the values that games have in the exports, and add new games.

    The scheduled load only ever inserts, so edits of loaded games pass it by;
    this brings core up to date in one pass over all the exports. Invalid
    records are quarantined. Core is written anew and switched to together
    with the yearly report; if that fails, both stay as they were.
    """
    load_id = _new_load_id()
    typed = materialize(R.export_records_typed(rating_rows), "typed-ratings")
    updated = R.with_edits(wh.read(CORE), R.valid_ratings(typed)).fillna(load_id, ["load_id"])
    before = {table: wh.table_location(table) for table in (CORE, MAXIMA)}
    core = wh.write_replacement(CORE, updated)
    maxima = wh.write_replacement(MAXIMA, R.yearly_maxima(wh.spark.read.parquet(core), "load_id"))
    report = wh.write_replacement(REPORT, R.yearly_max_ratings(wh.spark.read.parquet(maxima)))
    try:
        wh.append(QUARANTINE, R.quarantine_rows(typed).withColumn("load_id", F.lit(load_id)))
        wh.publish(CORE, core)
        wh.publish(MAXIMA, maxima)
        wh.publish(REPORT, report)
    except BaseException:
        for table, folder in before.items():
            wh.publish(table, folder)
        wh.take_back(QUARANTINE, "load_id", load_id)
        raise


@one_run_at_a_time("ratings")
def load_csv_exports(wh: Warehouse, folder: str, latest_only: bool = True) -> DataFrame:
    """Run the ratings load from the CSV exports under ``folder``; return the yearly report.

    With ``latest_only`` this is one scheduled run that reads only the newest
    export (by file modification time), which may hold no records; otherwise
    every export runs in arrival order.
    """
    files = list_exports(wh.spark, folder)[-1 if latest_only else 0 :]
    # One task parses an export, so they are read at the same time; the runs then follow one another.
    with ThreadPoolExecutor(max_workers=EXPORTS_READ_AT_ONCE) as pool:
        for records in pool.map(lambda file: read_csv_exports(wh.spark, file, R.RATING_FIELDS), files):
            run_load(wh, records)
    return wh.read(REPORT)


def _warehouse(spark: SparkSession, label: str, folder: str) -> Warehouse:
    wh = Warehouse.fresh(spark, new_run_folder(spark, label))
    prepare(wh, read_input(spark, folder, "rating_core"))
    return wh


# Reports over the input tables, by name.


def max_ratings_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Highest critic and user score per known year of the ratings core, stored as the report."""
    wh = Warehouse.fresh(spark, new_run_folder(spark, "max-ratings"))
    wh.create_if_absent(REPORT, R.MAX_RATINGS_SCHEMA)
    wh.replace(REPORT, R.yearly_max_ratings(read_input(spark, folder, "rating_core")))
    return wh.read(REPORT)


def ratings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid export record typed into the core layout with its audit columns."""
    typed = R.export_records_typed(read_input(spark, folder, "rating_rows"))
    return R.valid_ratings(typed).select("file_name", "row_no", *R.CORE_RATING_COLUMNS)


def ratings_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Export records that break a typing rule, with the first failing column."""
    return R.quarantine_rows(R.export_records_typed(read_input(spark, folder, "rating_rows")))


def ratings_stage_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stage with the latest export and show its objects flattened to (row_no, field, value)."""
    wh = Warehouse.fresh(spark, new_run_folder(spark, "ratings-stage"))
    wh.create_if_absent(STAGE, STAGE_SCHEMA)
    wh.replace(STAGE, stage_records(latest_export(read_input(spark, folder, "rating_rows"))))
    stage = wh.read(STAGE)
    fields = spark.tvf.variant_explode(F.col("all_data").outer())
    return stage.lateralJoin(fields).select(
        "row_no", F.col("key").alias("field"), F.variant_get("value", "$", "string").alias("value")
    )


def ratings_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one insert-only merge of the latest export appends to the given core."""
    wh = _warehouse(spark, "ratings-new-rows", folder)
    return run_load(wh, latest_export(read_input(spark, folder, "rating_rows"))).new_rows


def ratings_load_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run on the latest export; returns the rewritten yearly report."""
    wh = _warehouse(spark, "ratings-latest", folder)
    return run_load(wh, latest_export(read_input(spark, folder, "rating_rows"))).report


def ratings_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings load run for every export in arrival order; the final yearly report."""
    wh = _warehouse(spark, "ratings-load", folder)
    run_each_export(wh, read_input(spark, folder, "rating_rows"))
    return wh.read(REPORT)


def ratings_core_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """The ratings core after the load ran for every export."""
    wh = _warehouse(spark, "ratings-core", folder)
    run_each_export(wh, read_input(spark, folder, "rating_rows"))
    return R.as_core_rows(wh.read(CORE))


def ratings_report_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report as it stood after each run of the replay."""
    wh = _warehouse(spark, "ratings-by-run", folder)
    replay_loads(wh, read_input(spark, folder, "rating_rows"))
    return wh.read(REPORT_BY_RUN)


def ratings_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Core after every run is repeated from its start with no cleanup.

    The repeated run finds the ids that the first one appended and matches
    them; only records without id are appended again.
    """
    wh = _warehouse(spark, "ratings-rerun", folder)
    run_each_export(wh, read_input(spark, folder, "rating_rows"), attempts=2)
    return R.as_core_rows(wh.read(CORE))


def ratings_apply_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Core after games were updated and added from every export."""
    wh = _warehouse(spark, "ratings-edits", folder)
    apply_edits(wh, read_input(spark, folder, "rating_rows"))
    return R.as_core_rows(wh.read(CORE))


def ratings_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each game's data over all exports, with the time from and until which it held."""
    return R.game_history(R.valid_ratings(R.export_records_typed(read_input(spark, folder, "rating_rows"))))


def ratings_delivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: records appended, matched to existing ids, or quarantined."""
    result = RR.replay(read_input(spark, folder, "rating_rows"), read_input(spark, folder, "rating_core"))
    return RR.delivery_stats(result)


def ratings_ignored_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records of already loaded games whose values differ from every core row of the id.

    The classification is read twice (the edits and the final core), so it is
    written once rather than computed twice.
    """
    core = read_input(spark, folder, "rating_core")
    result = RR.replay(read_input(spark, folder, "rating_rows"), core)
    return RR.ignored_edits(RR.Replay(materialize(result.records, "ratings-replay"), core))


def ratings_quarantine_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and failing column, the new records the replay of every export quarantined.

    Records of ids already in core are never typed into core, so their
    failures do not count here.
    """
    result = RR.replay(read_input(spark, folder, "rating_rows"), read_input(spark, folder, "rating_core"))
    return result.records.groupBy("file_name", "bad_column").agg(
        F.count_if(F.col("status") == F.lit(RR.QUARANTINED)).alias("records")
    ).where(F.col("records") > F.lit(0))


# Calendar span the ratings source is said to cover without gaps.
FIRST_REPORT_YEAR = 1997
LAST_REPORT_YEAR = 2023


def ratings_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Years of the expected span that the final yearly report lacks."""
    report = ratings_load(spark, folder)
    span = spark.range(FIRST_REPORT_YEAR, LAST_REPORT_YEAR + 1).select(F.col("id").alias("year"))
    return span.join(report.select("year"), on="year", how="left_anti")
