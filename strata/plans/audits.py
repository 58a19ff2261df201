"""Audits and profiles of the raw and core tables.

These read the input tables as given and write nothing: key checks on the
ratings core, schema checks of the exports, volume and reconciliation figures
of the insurance load, and the notice feed of the landing bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.numeric import to_long
from strata.operators import insurance as I
from strata.operators import notices as N
from strata.operators import ratings as R
from strata.operators.sizing import broadcast_if_small
from strata.sources.tables import read_input

RAW_AND_CORE_TABLES = ("rating_rows", "rating_core", "insurance_lines", "file_notices", "insurance_core")


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every raw and core table, repeated rows included."""
    counts = [
        read_input(spark, folder, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in RAW_AND_CORE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def core_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Core rows per load day and source, from the audit columns of both core tables."""
    audits = [
        read_input(spark, folder, name).groupBy("source_table", "insert_date").agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "source_table", "insert_date", "n_rows")
        for name in ("rating_core", "insurance_core")
    ]
    return reduce(DataFrame.unionByName, audits)


# The distinct-id sketch has 2^16 buckets, for a standard error of 0.4%.
DISTINCT_IDS_LOG_BUCKETS = 16


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct game ids in the ratings core and all exports.

    A HyperLogLog sketch per partition is merged into one estimate, so the
    ids are never shuffled or collected.
    """
    core_ids = read_input(spark, folder, "rating_core").select("id")
    export_ids = read_input(spark, folder, "rating_rows").select(to_long(F.col("id")).alias("id"))
    ids = core_ids.unionByName(export_ids).where(F.col("id").isNotNull())
    sketch = F.hll_sketch_agg("id", DISTINCT_IDS_LOG_BUCKETS)
    return ids.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("distinct_ids"))


def ratings_core_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids held by more than one core row, and the count of rows without id."""
    counts = read_input(spark, folder, "rating_core").groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > F.lit(1)) | F.col("id").isNull())


def ratings_max_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per known year, the distinct (id, name) holding the year's highest critic score (above 0).

    The yearly maxima (one row per year) are joined back on (year, score), so
    a large year is matched on two keys rather than gathered in one task.
    """
    core = read_input(spark, folder, "rating_core").where(F.col("year") != F.lit(0))
    best = core.groupBy("year").agg(F.max("metacritic_rating").alias("metacritic_rating"))
    best = broadcast_if_small(best.where(F.col("metacritic_rating") > F.lit(0)))
    return core.join(best, on=["year", "metacritic_rating"]).select("year", "id", "name", "metacritic_rating").distinct()


def ratings_tag_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag of the ratings core, its games and the means of their known scores and hours to finish.

    A 0 stands for an unknown value and is left out of the means. Sums are
    exact; only the division gives a rounded double.
    """
    measures = ("metacritic_rating", "reviewer_rating", "to_beat_main")
    tag = F.explode(F.array_distinct(F.split("tags", "[|]")))
    known = [F.nullif(F.col(c), F.lit(0)).alias(c) for c in measures]
    tagged = read_input(spark, folder, "rating_core").select(tag.alias("tag"), *known).where(F.col("tag") != F.lit(""))
    means = [F.try_divide(F.sum(c).cast("double"), F.count(c)).alias(f"avg_{c}") for c in measures]
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("games"), *means)


def ratings_delivery_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and data field, records where the field is absent (NULL), where any are.

    One aggregation counts all eleven fields per export; the small result is
    then turned into one row per field.
    """
    rows = read_input(spark, folder, "rating_rows")
    per_export = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in R.RATING_FIELDS],
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("missing")) for c in R.RATING_FIELDS])
    return (
        per_export.select("file_name", "records", F.inline(pairs))
        .where(F.col("missing") > F.lit(0))
        .select("file_name", "field", "missing", "records")
    )


def file_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """At-least-once notices reduced to one row per notified file version."""
    return N.file_arrivals(read_input(spark, folder, "file_notices"))


def notice_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of landing-to-first-notice delay."""
    versions = I.file_versions(read_input(spark, folder, "insurance_lines"))
    return N.lag_quantiles(N.notice_lags(versions, read_input(spark, folder, "file_notices")))


PATH_DATE = r"^insurance/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]+$"
# Days after the date in its path from which a file counts as late.
LATE_AFTER_DAYS = 2


def insurance_late_files(spark: SparkSession, folder: str) -> DataFrame:
    """File versions that landed two or more days after the date in their path."""
    versions = I.file_versions(read_input(spark, folder, "insurance_lines"))
    path_date = F.try_to_date(
        F.concat_ws("-", *[F.regexp_extract("file_path", PATH_DATE, i) for i in (1, 2, 3)]), "yyyy-MM-dd"
    )
    dated = versions.where(F.col("file_path").rlike(PATH_DATE)).withColumn("path_date", path_date)
    late = F.datediff(utc_date(F.col("landed_at")), F.col("path_date")).cast("bigint")
    return (
        dated.withColumn("days_late", late)
        .where(F.col("days_late") >= F.lit(LATE_AFTER_DAYS))
        .select("file_path", "generation", "path_date", "landed_at", "days_late")
    )


def insurance_rewritten_files(spark: SparkSession, folder: str) -> DataFrame:
    """Paths rewritten in place: versions, the loaded generation and the record lines left out."""
    lines = read_input(spark, folder, "insurance_lines")
    is_record = (F.col("line_no") > F.lit(1)) & (F.col("line") != F.lit(""))
    per_version = lines.groupBy("file_path", "generation").agg(F.count_if(is_record).alias("records"))
    return (
        per_version.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("generation").alias("loaded_generation"),
            F.sum("records").alias("all_records"),
            F.min_by("records", "generation").alias("loaded_records"),
        )
        .where(F.col("versions") > F.lit(1))
        .select("file_path", "versions", "loaded_generation", (F.col("all_records") - F.col("loaded_records")).alias("ignored_lines"))
    )


def insurance_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values that occur more than once, with copies and distinct files."""
    staged = I.ingest_lines(read_input(spark, folder, "insurance_lines"))
    return (
        staged.groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_path").alias("files"))
        .where(F.col("copies") > F.lit(1))
    )


def _per_version_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per first version: landed_at and its staged, loaded and quarantined line counts.

    The version list is computed and checked once; it drives the staging join
    and carries the versions that staged nothing (counts of 0).
    """
    lines = read_input(spark, folder, "insurance_lines")
    versions = broadcast_if_small(I.first_versions(I.file_versions(lines)))
    typed = I.type_staged(I.stage_rows(lines, versions))
    counts = typed.groupBy("file_path", "generation").agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("bad_field").isNull()).alias("loaded"),
        F.count_if(F.col("bad_field").isNotNull()).alias("quarantined"),
    )
    zero = F.lit(0).cast("bigint")
    return versions.join(counts, on=["file_path", "generation"], how="left").select(
        "file_path",
        "generation",
        "landed_at",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("staged", "loaded", "quarantined")],
    )


def insurance_file_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file version: staged lines, rows loaded into core and rows quarantined."""
    return _per_version_outcomes(spark, folder)


def insurance_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC landing day: loaded file versions, staged lines, loaded and quarantined rows."""
    per_version = _per_version_outcomes(spark, folder)
    return per_version.groupBy(utc_date(F.col("landed_at")).alias("landed_date")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("staged").alias("staged"),
        F.sum("loaded").alias("loaded"),
        F.sum("quarantined").alias("quarantined"),
    )


PROFILED_COLUMNS = ("sex", "smoker", "region")


def insurance_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact spellings of sex, smoker and region among loaded rows, with row counts."""
    typed = I.type_staged(I.ingest_lines(read_input(spark, folder, "insurance_lines")))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILED_COLUMNS])
    return (
        typed.select("bad_field", F.inline(pairs))
        .groupBy("column_name", "value")
        .agg(F.count_if(F.col("bad_field").isNull()).alias("n_rows"))
        .where(F.col("n_rows") > F.lit(0))
    )


def insurance_quarantine_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines per UTC landing day and failing field, to follow the feed's quality.

    Over the lines of every path's first version; bad_field is 'fields' for a
    wrong field count, else the first field that breaks its rule.
    """
    typed = I.type_staged(I.ingest_lines(read_input(spark, folder, "insurance_lines")))
    # Valid lines are left out by their count: a filter on bad_field would move before the typing and repeat it.
    return (
        typed.groupBy(utc_date(F.col("landed_at")).alias("landed_date"), "bad_field")
        .agg(F.count("bad_field").alias("lines"))
        .where(F.col("lines") > F.lit(0))
    )
