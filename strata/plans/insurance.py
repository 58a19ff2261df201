"""The insurance load and its reports.

Tables (in a :class:`~strata.sources.warehouse.Warehouse`):

``stage.insurance``
    One row per staged line: the line's text as a scalar VARIANT plus its file
    path, generation, line number and landing time. Partitioned by ``load_id``.
``stage.loaded_files``
    One row per file version taken by a load, recorded before its lines are
    staged (landed_at is NULL when the load was driven by a notice); a path
    found here is never loaded again, whatever later versions of it contain.
``stage.waiting_files``
    Announced file versions whose lines have not been seen yet.
``stage.load_log``
    One row per finished step of a load (staged, loaded into core); a run
    first completes every load whose log is incomplete.

Both bookkeeping tables gain a small file per load and are compacted into one
file, by an atomic replacement, once they hold more than a few dozen.
``core.insurance``
    Typed rows with ``source_table`` and ``insert_date``; appended per load.
``quarantine.insurance``
    Lines that cannot be typed, with the first failing field.
``anlz.smokers_people``, ``anlz.obesity_people``, ``anlz.ins_pays``
    The three reports, each rewritten in full from the whole core.
``anlz.report_checks``
    Row counts of the three reports from the last check.
``anlz.report_totals``
    Per-group totals of all three reports by load date, and the core loads
    counted in them, so a refresh aggregates only the rows loaded since the last one.
``anlz.report_refreshes``
    One row per refresh of a report: when, and up to which load date of core.
``stage.removed_rows``
    Core rows that a correction took out, which the next refresh subtracts.

Every load writes its rows into partitions named by its ``load_id`` and skips
a write whose partition already has rows, so repeating a load with the same id
(a retried micro-batch, a retried run over the same files) adds no copies, and
committed files are never rewritten, which lets a file stream follow core.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.schemas import layout
from strata.functions.variant import scalar_text, scalar_value
from strata.operators import insurance as I
from strata.operators import notices as N
from strata.operators import reports as REP
from strata.operators.expected_charges import expected_charges
from strata.operators.sizing import broadcast_if_small, checked_side, spread
from strata.session import new_run_folder
from strata.sources.scratch import materialize
from strata.sources.tables import read_input
from strata.sources.warehouse import Warehouse, one_run_at_a_time

STAGE = "stage.insurance"
LOADED_FILES = "stage.loaded_files"
WAITING = "stage.waiting_files"
CORE = "core.insurance"
QUARANTINE = "quarantine.insurance"
CHECKS = "anlz.report_checks"
LOAD_LOG = "stage.load_log"
# Files a bookkeeping table may gather before it is rewritten as one.
BOOKKEEPING_MAX_FILES = 32
STAGED = "staged"
LOADED = "loaded"
REFRESHES = "anlz.report_refreshes"
TOTALS = "anlz.report_totals"
# Marker rows of the totals table: group_key is a core load already counted.
COUNTED = "_counted_load"
# Marks a correction among the counted loads.
REMOVED_PREFIX = "removed by "
SEED_LOAD_ID = "seed"
REMOVED = "stage.removed_rows"
REPORTS_BY_MONTH = "anlz.reports_by_month"

STAGE_SCHEMA = layout(
    "file_path string, generation bigint, line_no bigint, landed_at timestamp, all_data variant, load_id string"
)
LOADED_FILES_SCHEMA = layout("file_path string, generation bigint, landed_at timestamp, load_id string")
WAITING_SCHEMA = layout("file_path string, generation bigint, landed_at timestamp")
LOAD_LOG_SCHEMA = layout("load_id string, step string, logged_at timestamp")
CORE_SCHEMA = layout(
    "file_path string, line_no bigint, age bigint, sex string, bmi decimal(9,4), children bigint, "
    "smoker string, region string, charges decimal(17,7), source_table string, insert_date date, load_id string"
)
QUARANTINE_SCHEMA = layout("file_path string, line_no bigint, value string, bad_field string, load_id string")
SMOKERS_SCHEMA = layout("region string, smokers_people bigint")
OBESITY_SCHEMA = layout("region string, obesity_people bigint")
PAYMENTS_SCHEMA = layout("age bigint, ins_pays decimal(38,7)")
CHECKS_SCHEMA = layout("report_name string, row_count bigint, passed boolean")
TOTALS_SCHEMA = layout(
    "report string, group_key string, insert_date date, people bigint, charged bigint, ins_pays decimal(38,7)"
)
REFRESHES_SCHEMA = layout(
    "report_name string, refreshed_at timestamp, report_rows bigint, core_rows bigint, core_newest_insert_date date, "
    "refresh_id string"
)
# The columns that reports read.
REMOVED_SCHEMA = layout(
    "age bigint, bmi decimal(9,4), smoker string, region string, charges decimal(17,7), insert_date date, load_id string"
)
BY_MONTH_SCHEMA = layout(
    "report string, group_key string, people bigint, ins_pays decimal(38,7), run_month date"
)
# Freshness target of the three reports.
REPORT_LAG_HOURS = 24

REPORT_TABLES = {
    REP.SMOKERS_REPORT: SMOKERS_SCHEMA,
    REP.OBESITY_REPORT: OBESITY_SCHEMA,
    REP.PAYMENTS_REPORT: PAYMENTS_SCHEMA,
}


class EmptyReportError(RuntimeError):
    """Raised after the report check when a report has no rows; names every empty report."""


def prepare(wh: Warehouse, starting_core: DataFrame | None = None) -> None:
    """Declare the insurance tables; a core never stored before starts with ``starting_core`` (typed core columns)."""
    wh.create_if_absent(STAGE, STAGE_SCHEMA, partition_by=["load_id"])
    wh.create_if_absent(LOADED_FILES, LOADED_FILES_SCHEMA)
    wh.create_if_absent(WAITING, WAITING_SCHEMA)
    wh.create_if_absent(LOAD_LOG, LOAD_LOG_SCHEMA)
    wh.create_if_absent(QUARANTINE, QUARANTINE_SCHEMA, partition_by=["load_id"])
    for table, schema in REPORT_TABLES.items():
        wh.create_if_absent(table, schema)
    wh.create_if_absent(CHECKS, CHECKS_SCHEMA)
    wh.create_if_absent(REFRESHES, REFRESHES_SCHEMA, partition_by=["refresh_id"])
    wh.create_if_absent(REMOVED, REMOVED_SCHEMA, partition_by=["load_id"])
    wh.create_if_absent(TOTALS, TOTALS_SCHEMA)
    seed = None
    if starting_core is not None:
        seed = starting_core.select(
            F.lit(None).cast("string").alias("file_path"),
            F.lit(None).cast("bigint").alias("line_no"),
            *I.CORE_INSURANCE_COLUMNS,
            F.lit(SEED_LOAD_ID).alias("load_id"),
        )
    wh.create_if_absent(
        CORE, CORE_SCHEMA, partition_by=["load_id"], defaults={"insert_date": "current_date()"}, initial=seed
    )


def versions_to_load(
    wh: Warehouse,
    lines: DataFrame | None,
    load_id: str,
    candidates: DataFrame | None = None,
    more_lines: bool = False,
    newer: bool = False,
) -> DataFrame:
    """Versions to stage: ``candidates`` (default: each path's first version in ``lines``)
    whose path no earlier load has staged.

    With ``more_lines``, a version that an earlier load took is selected again,
    as the rest of its lines may have come; other versions of its path are not.
    With ``newer``, versions newer than all loaded ones of their path are selected too.
    Loads recorded under ``load_id`` itself are not counted, so a retried load
    selects the same versions again.
    """
    loaded = wh.read(LOADED_FILES).where(F.col("load_id") != F.lit(load_id))
    loaded = loaded.select(F.col("file_path").alias("loaded_path"), F.col("generation").alias("loaded_generation"))
    if candidates is None:
        candidates = I.first_versions(I.file_versions(lines))
    taken = F.col("file_path") == F.col("loaded_path")
    if more_lines:
        taken = taken & (F.col("generation") != F.col("loaded_generation"))
    if newer:
        taken = taken & (F.col("generation") <= F.col("loaded_generation"))
    return candidates.join(loaded, taken, how="left_anti")


def with_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Those of the ``versions`` (a checked side) that have any line in ``lines``."""
    keys = ["file_path", "generation"]
    present = lines.select(*keys).join(versions.select(*keys), keys, "left_semi").distinct()
    return versions.join(present, keys, "left_semi")


def stage_new_files(
    wh: Warehouse,
    lines: DataFrame,
    load_id: str,
    candidates: DataFrame | None = None,
    more_lines: bool = False,
    newer: bool = False,
) -> int:
    """Stage the lines of every version :func:`versions_to_load` selects; return how many versions.

    With ``more_lines``, versions that an earlier load took add the lines that
    are not staged yet.

    The version list (one row per file) is written once and broadcast when
    its checked size allows, so the lines are never shuffled. It is recorded
    in ``stage.loaded_files`` before any line is staged: from then on no other
    load takes these paths, and :func:`finish_interrupted_loads` can complete
    the load from the record if the run stops before the stage is written.
    """
    if _logged(wh, load_id, STAGED):
        return wh.read(LOADED_FILES).where(F.col("load_id") == F.lit(load_id)).count()
    todo, count = checked_side(versions_to_load(wh, lines, load_id, candidates, more_lines, newer))
    if count == 0:
        return 0
    record = todo.select("file_path", "generation", "landed_at", F.lit(load_id).alias("load_id")).coalesce(1)
    wh.append_once(LOADED_FILES, record, "load_id", load_id)
    if more_lines:
        lines = _not_staged(wh, lines, load_id, todo)
    stage_recorded(wh, lines, load_id, versions=todo)
    wh.compact(LOADED_FILES, BOOKKEEPING_MAX_FILES)
    return count


def _not_staged(wh: Warehouse, lines: DataFrame, load_id: str, versions: DataFrame) -> DataFrame:
    """``lines`` without those that earlier loads staged of these ``versions``."""
    keys = ["file_path", "generation"]
    earlier = wh.read(LOADED_FILES).where(F.col("load_id") != F.lit(load_id)).join(versions.select(*keys), keys, "left_semi")
    begun, count = checked_side(earlier.select(*keys).distinct())
    if count == 0:
        return lines
    staged = wh.read(STAGE).where(F.col("load_id") != F.lit(load_id)).select(*keys, "line_no").join(begun, keys, "left_semi")
    return lines.join(staged, [*keys, "line_no"], "left_anti")


def stage_recorded(wh: Warehouse, lines: DataFrame, load_id: str, versions: DataFrame | None = None) -> None:
    """Stage the lines of the versions recorded under ``load_id``, then log the step.

    ``versions`` is the recorded list when the caller already holds it (size
    checked); otherwise the record is read back and checked.
    """
    if versions is None:
        if _logged(wh, load_id, STAGED):
            return
        versions = broadcast_if_small(wh.read(LOADED_FILES).where(F.col("load_id") == F.lit(load_id)))
    rows = I.stage_rows(lines, versions).select(
        "file_path",
        "generation",
        "line_no",
        "landed_at",
        scalar_text(F.col("value")).alias("all_data"),
        F.lit(load_id).alias("load_id"),
    )
    wh.append_once(STAGE, rows, "load_id", load_id)
    _log(wh, load_id, STAGED)


def finish_interrupted_loads(wh: Warehouse, lines: DataFrame) -> list[str]:
    """Complete every load a stopped run left unfinished; return their ids.

    A load whose versions are recorded but not logged as staged is staged from
    its record; a staged load not logged as loaded is typed into core. Every
    step skips writes that already committed, so this is safe to repeat. The
    record and the log hold one row per load, so this reads only metadata
    unless there is work left.
    """
    recorded = {r.load_id for r in wh.read(LOADED_FILES).select("load_id").distinct().collect()}
    steps: dict[str, set[str]] = {}
    for r in wh.read(LOAD_LOG).select("load_id", "step").distinct().collect():
        steps.setdefault(r.load_id, set()).add(r.step)
    unfinished = sorted(load for load in recorded if LOADED not in steps.get(load, set()))
    for load in unfinished:
        stage_recorded(wh, lines, load)
        load_core(wh, load)
    return unfinished


def _logged(wh: Warehouse, load_id: str, step: str) -> bool:
    log = wh.read(LOAD_LOG)
    return bool(log.where((F.col("load_id") == F.lit(load_id)) & (F.col("step") == F.lit(step))).limit(1).count())


def _log(wh: Warehouse, load_id: str, step: str) -> None:
    row = wh.spark.range(0, 1, 1, numPartitions=1)
    step = F.lit(step).alias("step")
    wh.append(LOAD_LOG, row.select(F.lit(load_id).alias("load_id"), step, F.current_timestamp().alias("logged_at")))
    wh.compact(LOAD_LOG, BOOKKEEPING_MAX_FILES)


def staged_lines(wh: Warehouse, load_id: str | None = None) -> DataFrame:
    """Stage rows as text: file_path, generation, line_no, landed_at, value."""
    stage = wh.read(STAGE)
    if load_id is not None:
        stage = stage.where(F.col("load_id") == F.lit(load_id))
    return stage.select("file_path", "generation", "line_no", "landed_at", scalar_value(F.col("all_data")).alias("value"))


def load_core(wh: Warehouse, load_id: str) -> None:
    """Type the lines staged under ``load_id``; append valid rows to core, the rest to the quarantine.

    Rows of older versions of the same files leave both.

    The typed lines are cached for the two writes: they depend only on the
    stage partition of this load, which does not change, so a lost cached
    block is recomputed to the same rows. Reading a cached result also keeps
    the valid/invalid filters from being pushed into the typing and repeated.
    """
    if _logged(wh, load_id, LOADED):
        return
    typed = I.type_staged(spread(staged_lines(wh, load_id))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = {QUARANTINE: I.quarantine_rows(typed), CORE: I.valid_core_rows(typed)}
        with ThreadPoolExecutor(max_workers=2) as pool:
            rows = {table: part.withColumn("load_id", F.lit(load_id)) for table, part in parts.items()}
            for done in [pool.submit(wh.append_once, table, part, "load_id", load_id) for table, part in rows.items()]:
                done.result()
    finally:
        typed.unpersist()
    _remove_older_versions(wh, load_id)
    _log(wh, load_id, LOADED)


def _remove_older_versions(wh: Warehouse, load_id: str) -> None:
    """Take the rows of all versions older than those loaded under ``load_id`` out of core and the quarantine.

    The rows are first counted in the report totals and noted in
    ``stage.removed_rows``, so the next refresh subtracts them. Then the
    partitions of the loads that brought them are written anew from the
    stage, which a stopped run can repeat.
    """
    files = wh.read(LOADED_FILES)
    new = files.where(F.col("load_id") == F.lit(load_id)).select("file_path", F.col("generation").alias("newest"))
    older = files.join(new, "file_path").where(F.col("generation") < F.col("newest"))
    loads = [row.load_id for row in older.select("load_id").distinct().collect()]
    if not loads:
        return
    count_core(wh)
    of_loads = F.col("load_id").isin(loads)
    newest = files.groupBy("file_path").agg(F.max("generation").alias("newest"))
    replaced = files.where(of_loads).join(newest, "file_path").where(F.col("generation") < F.col("newest"))
    replaced = broadcast_if_small(replaced.select("file_path", "load_id").distinct())
    removed = wh.read(CORE).where(of_loads).join(replaced, ["file_path", "load_id"], "left_semi")
    wh.append_once(REMOVED, removed.withColumn("load_id", F.lit(load_id)), "load_id", load_id)
    staged = wh.read(STAGE).where(of_loads).join(replaced, ["file_path", "load_id"], "left_anti")
    staged = staged.withColumn("value", scalar_value(F.col("all_data"))).drop("all_data")
    kept = materialize(I.type_staged(spread(staged)), "kept-lines")
    for table, rows in ((QUARANTINE, I.quarantine_rows), (CORE, I.valid_core_rows)):
        wh.overwrite_partitions(table, rows(kept, "load_id"), "load_id", loads)


def count_core(wh: Warehouse) -> None:
    """Bring the stored totals up to date with core.

    Only core loads not counted yet are read (partition pruning skips the
    rest), and rows that corrections removed are subtracted. Counts and exact
    sums are kept for each load date, so they can be subtracted as well as
    added, and the newest date is still known. The totals and the loads counted
    in them change in one write, so a stopped refresh never counts a load twice.
    """
    counted = wh.read(TOTALS).where(F.col("report") == F.lit(COUNTED)).select(F.col("group_key").alias("value"))
    loads = wh.partitions(CORE, "").join(counted, "value", "left_anti")
    corrections = wh.partitions(REMOVED, REMOVED_PREFIX).join(counted, "value", "left_anti")
    pending = [row.value for row in loads.unionAll(corrections).collect()]
    if not pending:
        return
    new = wh.read(CORE).where(F.col("load_id").isin([load for load in pending if not load.startswith(REMOVED_PREFIX)]))
    gone = [load.removeprefix(REMOVED_PREFIX) for load in pending if load.startswith(REMOVED_PREFIX)]
    removed = REP.report_totals(wh.read(REMOVED).where(F.col("load_id").isin(gone)))
    signed = removed.withColumns({name: -F.col(name) for name in ("people", "charged", "ins_pays")})
    stored = wh.read(TOTALS)
    totals = stored.where(F.col("report") != F.lit(COUNTED)).unionByName(REP.report_totals(new)).unionByName(signed)
    marks = wh.spark.createDataFrame([(COUNTED, load) for load in pending], "report string, group_key string")
    marks = stored.where(F.col("report") == F.lit(COUNTED)).unionByName(marks, allowMissingColumns=True)
    wh.replace(TOTALS, REP.summed_totals(totals, "insert_date").unionByName(marks))


def stored_totals(wh: Warehouse) -> DataFrame:
    """The totals of all core rows counted so far: report, group_key, insert_date, people, charged, ins_pays."""
    return wh.read(TOTALS).where(F.col("report") != F.lit(COUNTED))


def refresh_reports(wh: Warehouse, tables: tuple[str, ...] = tuple(REPORT_TABLES)) -> None:
    """Bring the reports stored in ``tables`` up to date with core and log what each refresh covered.

    Other reports stay as they are. The reports are written from the small
    totals that :func:`count_core` keeps.
    """
    count_core(wh)
    publish_reports(wh, stored_totals(wh), tables)


def publish_reports(wh: Warehouse, totals: DataFrame, tables: tuple[str, ...] = tuple(REPORT_TABLES)) -> None:
    """Replace the reports stored in ``tables`` by those of the ``totals``, and log the refresh."""
    totals = REP.summed_totals(totals).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        content = dict(zip((REP.SMOKERS_REPORT, REP.OBESITY_REPORT, REP.PAYMENTS_REPORT), REP.split_totals(totals)))
        with ThreadPoolExecutor(max_workers=3) as pool:
            for done in [pool.submit(wh.replace, table, content[table]) for table in tables]:
                done.result()
        groups = {row.report: row["count"] for row in totals.groupBy("report").count().collect()}
        # Every core row counts once in the payments report, so its figures describe the whole core.
        core = totals.where(F.col("report") == F.lit(REP.PAYMENTS))
        covered = core.agg(F.coalesce(F.sum("people"), F.lit(0)).alias("people"), F.max("newest_insert_date").alias("newest")).first()
    finally:
        totals.unpersist()
    names = {table: report for report, table in _REPORT_NAMES.items()}
    refresh = uuid.uuid4().hex
    log = [(table, groups.get(names[table], 0), covered.people, covered.newest, refresh) for table in tables]
    rows = wh.spark.createDataFrame(
        log, "report_name string, report_rows bigint, core_rows bigint, core_newest_insert_date date, refresh_id string"
    )
    wh.append(REFRESHES, rows.withColumn("refreshed_at", F.current_timestamp()))


_REPORT_NAMES = {REP.SMOKERS: REP.SMOKERS_REPORT, REP.OBESITY: REP.OBESITY_REPORT, REP.PAYMENTS: REP.PAYMENTS_REPORT}


def load_newest(wh: Warehouse, lines: DataFrame, rewritten_only: bool = False) -> int:
    """Load the newest version of each path in ``lines`` that isn't loaded yet; return how many.

    It takes the place of the version that core holds, if any. With
    ``rewritten_only``, paths with a single version are left to the usual load.
    Repeating it changes nothing.
    """
    newest = I.newest_versions(I.file_versions(lines), rewritten_only)
    todo = materialize(versions_to_load(wh, lines, "-", newest, newer=True), "newest-versions")
    load_id = load_id_for(todo)
    count = stage_new_files(wh, lines, load_id, candidates=todo, newer=True)
    if count:
        load_core(wh, load_id)
    return count


@one_run_at_a_time("insurance")
def apply_rewrites(wh: Warehouse, lines: DataFrame) -> None:
    """Correct core for files that were rewritten in place, then refresh the reports.

    The usual load takes each path's first version only. Here every path with
    several versions in ``lines`` is brought to its newest one, whether it was
    loaded before or not. Only changed files are counted anew. A stream that
    follows core's files has to start again afterwards, as their partitions are
    written anew.
    """
    finish_interrupted_loads(wh, lines)
    load_newest(wh, lines, rewritten_only=True)
    refresh_reports(wh)


@one_run_at_a_time("insurance")
def clean_core(wh: Warehouse) -> None:
    """Bring the text columns of core to their standard spelling, then rebuild the reports from all of it.

    Core is written anew and switched to, so it stays as it was if that fails.
    Repeating it changes nothing. Rows loaded or corrected later keep their
    spelling until it runs again.
    """
    # The totals won't describe core any more; without them the next refresh counts everything again.
    wh.replace(TOTALS, wh.read(TOTALS).limit(0))
    # Rows removed from core by now are in no later count either.
    wh.replace(REMOVED, wh.read(REMOVED).limit(0))
    wh.replace(CORE, I.clean_spelling(wh.read(CORE)))
    refresh_reports(wh)


def check_reports(wh: Warehouse, tables: tuple[str, ...] = tuple(REPORT_TABLES)) -> DataFrame:
    """Count each report's rows, record the counts, and fail naming every empty report."""
    counts = None
    for table in tables:
        one = wh.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("report_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    wh.replace(CHECKS, counts.withColumn("passed", F.col("row_count") > F.lit(0)))
    result = wh.read(CHECKS)
    failed = sorted(r.report_name for r in result.where(~F.col("passed")).select("report_name").collect())
    if failed:
        raise EmptyReportError("reports without rows: " + ", ".join(failed))
    return result


def load_id_for(versions: DataFrame) -> str:
    """A load id that depends only on the set of versions, so a retry reuses it."""
    digest = versions.agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("file_path", "generation")).alias("h")
    ).first()
    return f"load-{digest.n}-{(digest.h or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


@one_run_at_a_time("insurance")
def run_job(
    wh: Warehouse,
    lines: DataFrame,
    load_id: str | None = None,
    newest: bool = False,
) -> DataFrame:
    """The whole insurance job: finish any interrupted load, stage new files, load core,
    refresh and check the reports.

    With ``newest``, each path counts by its newest version instead of its first.

    Returns the three reports in one layout (report, group_key, people, ins_pays).
    """
    finish_interrupted_loads(wh, lines)
    if newest:
        load_newest(wh, lines)
        staged = 0  # already in core
    elif load_id is None:
        todo = materialize(versions_to_load(wh, lines, "-"), "versions")
        load_id = load_id_for(todo)
        staged = stage_new_files(wh, lines, load_id, candidates=todo)
    else:
        staged = stage_new_files(wh, lines, load_id)
    if staged:
        load_core(wh, load_id)
    refresh_reports(wh)
    check_reports(wh)
    return combined_reports(wh)


def combined_reports(wh: Warehouse) -> DataFrame:
    return REP.combined_reports(
        wh.read(REP.SMOKERS_REPORT), wh.read(REP.OBESITY_REPORT), wh.read(REP.PAYMENTS_REPORT)
    )


def _warehouse(spark: SparkSession, label: str, starting_core: DataFrame | None = None) -> Warehouse:
    wh = Warehouse.fresh(spark, new_run_folder(spark, label))
    prepare(wh, starting_core)
    return wh


# Reports over the input tables, by name.


def _report(spark: SparkSession, folder: str, table: str, build) -> DataFrame:
    wh = Warehouse.fresh(spark, new_run_folder(spark, table.replace(".", "-").replace("_", "-")))
    wh.create_if_absent(table, REPORT_TABLES[table])
    wh.replace(table, build(read_input(spark, folder, "insurance_core")))
    return wh.read(table)


def smokers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Smokers (smoker exactly 'yes') per region of the insurance core, stored as the report."""
    return _report(spark, folder, REP.SMOKERS_REPORT, REP.smokers_by_region)


def obesity_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """People with bmi above 30 per region of the insurance core, stored as the report."""
    return _report(spark, folder, REP.OBESITY_REPORT, REP.obesity_by_region)


def charges_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Exact charge totals per age of the insurance core, stored as the report."""
    return _report(spark, folder, REP.PAYMENTS_REPORT, REP.charges_by_age)


def charges_by_age_smoker(spark: SparkSession, folder: str) -> DataFrame:
    """Head count and exact charge total per (age, smoker) of the insurance core."""
    return REP.charges_by_age_smoker(read_input(spark, folder, "insurance_core"))


def region_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """People, smokers, people with bmi above 30 and charges per region, zeros included."""
    return REP.region_statistics(read_input(spark, folder, "insurance_core"))


def reports_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the three reports from the insurance core and check that each has rows."""
    wh = Warehouse.fresh(spark, new_run_folder(spark, "report-check"))
    for table, schema in REPORT_TABLES.items():
        wh.create_if_absent(table, schema)
    wh.create_if_absent(CHECKS, CHECKS_SCHEMA)
    core = read_input(spark, folder, "insurance_core")
    wh.replace(REP.SMOKERS_REPORT, REP.smokers_by_region(core))
    wh.replace(REP.OBESITY_REPORT, REP.obesity_by_region(core))
    wh.replace(REP.PAYMENTS_REPORT, REP.charges_by_age(core))
    return check_reports(wh)


def insurance_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every landed path's first version once: file_path, generation, line_no, value."""
    wh = _warehouse(spark, "insurance-ingest")
    lines = read_input(spark, folder, "insurance_lines")
    stage_new_files(wh, lines, "ingest")
    return staged_lines(wh).select("file_path", "generation", "line_no", "value")


def insurance_load_core(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the landed files and append their valid lines, typed, to the insurance core."""
    wh = _warehouse(spark, "insurance-core")
    stage_new_files(wh, read_input(spark, folder, "insurance_lines"), "load")
    load_core(wh, "load")
    return wh.read(CORE).select(*I.LOADED_CORE_COLUMNS)


def insurance_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines that cannot be typed, with the first failing field (the quarantine)."""
    wh = _warehouse(spark, "insurance-validate")
    stage_new_files(wh, read_input(spark, folder, "insurance_lines"), "load")
    load_core(wh, "load")
    return wh.read(QUARANTINE).select("file_path", "line_no", "value", "bad_field")


def insurance_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """The whole insurance job over the landed files, with the given core as the starting core."""
    wh = _warehouse(spark, "insurance-statistics", read_input(spark, folder, "insurance_core"))
    return run_job(wh, read_input(spark, folder, "insurance_lines"))


def insurance_statistics_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The insurance job run twice on the same tables; the second run adds nothing."""
    wh = _warehouse(spark, "insurance-rerun", read_input(spark, folder, "insurance_core"))
    lines = read_input(spark, folder, "insurance_lines")
    run_job(wh, lines)
    return run_job(wh, lines)


def insurance_apply_rewrites(spark: SparkSession, folder: str) -> DataFrame:
    """The three reports after the insurance job, corrected for the files that were rewritten in place."""
    wh = _warehouse(spark, "insurance-rewrites", read_input(spark, folder, "insurance_core"))
    lines = read_input(spark, folder, "insurance_lines")
    run_job(wh, lines)
    apply_rewrites(wh, lines)
    return combined_reports(wh)


def insurance_clean_core(spark: SparkSession, folder: str) -> DataFrame:
    """The insurance core after the job ran and the spelling of sex, smoker and region was standardised."""
    wh = _warehouse(spark, "insurance-clean", read_input(spark, folder, "insurance_core"))
    run_job(wh, read_input(spark, folder, "insurance_lines"))
    clean_core(wh)
    return wh.read(CORE).select(*I.CORE_INSURANCE_COLUMNS)


def insurance_expected_charges(spark: SparkSession, folder: str) -> DataFrame:
    """The charges of each newly loaded person beside those that the earlier core lets expect."""
    loaded = insurance_load_core(spark, folder)
    return expected_charges(loaded, read_input(spark, folder, "insurance_core")).select(
        "file_path", "line_no", "charges", "expected_charges"
    )


def insurance_load_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The three reports after each monthly run of the insurance job that loads every path's newest version."""
    wh = _warehouse(spark, "insurance-corrected", read_input(spark, folder, "insurance_core"))
    wh.create_if_absent(REPORTS_BY_MONTH, BY_MONTH_SCHEMA, partition_by=["run_month"])
    lines = read_input(spark, folder, "insurance_lines")
    month = F.trunc(utc_date(F.col("landed_at")), "month")
    for row in lines.select(month.alias("month")).distinct().orderBy("month").collect():
        reports = run_job(wh, lines.where(month <= F.lit(row.month)), newest=True)
        wh.append_once(REPORTS_BY_MONTH, reports.withColumn("run_month", F.lit(row.month)), "run_month", str(row.month))
    return wh.read(REPORTS_BY_MONTH).select("run_month", "report", "group_key", "people", "ins_pays")


def insurance_reports_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The three reports as they stood after each day on which files landed, with one run of the job a day."""
    lines = read_input(spark, folder, "insurance_lines")
    versions = broadcast_if_small(I.first_versions(I.file_versions(lines)))
    typed = I.type_staged(I.stage_rows(lines, versions))
    days = versions.select(utc_date(F.col("landed_at")).alias("run_date"))
    return REP.reports_by_day(read_input(spark, folder, "insurance_core"), typed, days, F.col("bad_field").isNull())


def report_freshness(wh: Warehouse) -> DataFrame:
    """Per report: how far its last refresh lags behind the newest rows now in core.

    lag_hours is the newest core ``insert_date`` minus the newest one the
    report's last refresh covered, in hours; fresh is true when it is within
    the 24-hour target. There is a row for each of the three reports: one that
    was never refreshed, or from an empty core that has rows now, is not fresh.
    """
    newest = wh.read(CORE).agg(F.max("insert_date")).scalar()
    lag = (F.unix_date(newest) - F.unix_date(F.col("core_newest_insert_date"))) * F.lit(24)
    names = wh.spark.createDataFrame([(table,) for table in REPORT_TABLES], "report_name string")
    place = F.struct("refreshed_at", "report_rows", "core_rows", "core_newest_insert_date")
    last = wh.read(REFRESHES).groupBy("report_name").agg(F.max(place).alias("last")).select("report_name", "last.*")
    return names.join(last, "report_name", "left").select(
        "report_name",
        "refreshed_at",
        "report_rows",
        "core_rows",
        "core_newest_insert_date",
        newest.alias("core_newest_now"),
        lag.cast("bigint").alias("lag_hours"),
        F.coalesce(lag <= F.lit(REPORT_LAG_HOURS), newest.isNull() & F.col("refreshed_at").isNotNull()).alias("fresh"),
    )


def insurance_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """The three stored reports after new files were loaded and only the obesity report was refreshed.

    The other two still show core as it was before the load.
    """
    wh = _warehouse(spark, "insurance-refresh", read_input(spark, folder, "insurance_core"))
    refresh_reports(wh)
    stage_new_files(wh, read_input(spark, folder, "insurance_lines"), "new-files")
    load_core(wh, "new-files")
    refresh_reports(wh, (REP.OBESITY_REPORT,))
    return combined_reports(wh)


def unannounced_versions(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """First versions of paths that no finalize notice announced (same path and generation)."""
    announced = N.finalize_notices(notices).select(
        F.col("object_name").alias("file_path"), "generation"
    ).distinct()
    first = I.first_versions(I.file_versions(lines))
    return first.join(announced, on=["file_path", "generation"], how="left_anti")


def backfill(wh: Warehouse, lines: DataFrame, notices: DataFrame, load_id: str) -> DataFrame:
    """Stage the files only a listing finds: first versions that no notice announced.

    Returns the loaded-file records of this load: file_path, generation, lines.
    """
    stage_new_files(wh, lines, load_id, candidates=unannounced_versions(lines, notices))
    return staged_versions(wh, load_id)


def staged_versions(wh: Warehouse, load_id: str) -> DataFrame:
    """Versions recorded under ``load_id`` with the number of lines each added to the stage."""
    recorded = wh.read(LOADED_FILES).where(F.col("load_id") == F.lit(load_id))
    staged = (
        wh.read(STAGE)
        .where(F.col("load_id") == F.lit(load_id))
        .groupBy("file_path", "generation")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return recorded.join(staged, on=["file_path", "generation"], how="left").select(
        "file_path", "generation", F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines")
    )


def insurance_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files that no change notice announced, staged by a listing of the landing folder."""
    wh = _warehouse(spark, "insurance-backfill")
    lines = read_input(spark, folder, "insurance_lines")
    return backfill(wh, lines, read_input(spark, folder, "file_notices"), "backfill")


def insurance_report_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed files into the given core, refresh the reports, then check their freshness.

    The reports are refreshed from the starting core first; the landed files
    are then loaded, so the check shows how far the stored reports lag behind
    the rows that arrived after their refresh.
    """
    wh = _warehouse(spark, "insurance-freshness", read_input(spark, folder, "insurance_core"))
    refresh_reports(wh)
    lines = read_input(spark, folder, "insurance_lines")
    load_id = load_id_for(versions_to_load(wh, lines, "-"))
    if stage_new_files(wh, lines, load_id):
        load_core(wh, load_id)
    return report_freshness(wh)
