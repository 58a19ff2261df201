"""Ratings: typing export records, the insert-only merge and the yearly report.

Export records carry eleven text fields. Typing follows the core layout: ids
are integers (an absent id stays NULL, a blank one is an error), the other
numbers default to 0 when blank or absent, decimals are rounded half away from
zero to their scale and must fit their precision, and titles and tag lists are
kept exactly within their length limits. A record that breaks a rule is not
loaded; it goes to the quarantine with the first failing column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from strata.functions.dates import utc_date
from strata.functions.schemas import layout
from strata.functions.typing import FAIL, NULL, ZERO, ColumnRule, apply_rules
from strata.operators.keys import join_on_nullable_key

# The eleven data fields of a ratings export, in core column order.
RATING_FIELDS = (
    "id",
    "name",
    "year",
    "metacritic_rating",
    "reviewer_rating",
    "positivity_ratio",
    "to_beat_main",
    "to_beat_extra",
    "to_beat_completionist",
    "extra_content_length",
    "tags",
)

# Typing rules of the ratings core layout.
RATING_RULES = [
    ColumnRule("id", "integer", if_absent=NULL, if_blank=FAIL),
    ColumnRule("name", "text", max_chars=256),
    ColumnRule("year", "integer", if_absent=ZERO, if_blank=ZERO),
    ColumnRule("metacritic_rating", "integer", if_absent=ZERO, if_blank=ZERO),
    ColumnRule("reviewer_rating", "integer", if_absent=ZERO, if_blank=ZERO),
    ColumnRule("positivity_ratio", "decimal", precision=17, scale=14, if_absent=ZERO, if_blank=ZERO),
    ColumnRule("to_beat_main", "decimal", precision=6, scale=2, if_absent=ZERO, if_blank=ZERO),
    ColumnRule("to_beat_extra", "decimal", precision=6, scale=2, if_absent=ZERO, if_blank=ZERO),
    ColumnRule("to_beat_completionist", "decimal", precision=7, scale=2, if_absent=ZERO, if_blank=ZERO),
    ColumnRule("extra_content_length", "decimal", precision=7, scale=2, if_absent=ZERO, if_blank=ZERO),
    ColumnRule("tags", "text", max_chars=2048),
]
ID_RULES = [rule for rule in RATING_RULES if rule.name == "id"]

RATINGS_SOURCE_TABLE = "stage.ratings_all"

CORE_RATINGS_SCHEMA = StructType(
    [StructField(r.name, r.data_type) for r in RATING_RULES]
    + [StructField("source_table", StringType()), StructField("insert_date", DateType())]
)
CORE_RATING_COLUMNS = tuple(f.name for f in CORE_RATINGS_SCHEMA.fields)

MAX_RATINGS_SCHEMA = layout("year bigint, max_metacritic_rating bigint, max_reviewer_rating bigint")


def type_ratings(
    records: DataFrame,
    load_date: Column,
    source: dict[str, Column] | None = None,
) -> DataFrame:
    """Type ratings records; add ``bad_column``, ``id_text`` and the audit columns.

    ``records`` holds the eleven text fields as columns (or ``source`` says
    where to read each one, as from a VARIANT object). Other columns pass
    through. ``bad_column`` is NULL for a valid record.
    """
    typed = records.withColumn("id_text", (source or {}).get("id", F.col("id")))
    typed = apply_rules(typed, RATING_RULES, source=source)
    return typed.withColumns({"source_table": F.lit(RATINGS_SOURCE_TABLE), "insert_date": load_date})


def export_records_typed(rating_rows: DataFrame) -> DataFrame:
    """Type export rows; each record's load date is the UTC date its export arrived."""
    return type_ratings(rating_rows, utc_date(F.col("received_at")))


def valid_ratings(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("bad_column").isNull())


def invalid_ratings(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("bad_column").isNotNull())


def new_records(typed: DataFrame, core: DataFrame) -> DataFrame:
    """Records an insert-only merge would treat as new: NULL id, or an id not in ``core``.

    This is a left anti-join on the integer id alone, so a core bucketed by id
    is read in place and only the export's records move. Records with NULL id
    never match and stay out of the join. Records of existing ids are
    dropped whatever their other values, even invalid ones.
    """
    known = core.select("id").where(F.col("id").isNotNull())
    unknown = typed.where(F.col("id").isNotNull()).join(known, "id", "left_anti")
    return unknown.unionByName(typed.where(F.col("id").isNull()))


def yearly_maxima(rows: DataFrame, *by: str) -> DataFrame:
    """Highest critic and user score of core rows, or of such maxima, per year and the columns ``by``.

    Partial aggregation happens before the shuffle, so only one row per year
    and task crosses the network.
    """
    return rows.groupBy("year", *by).agg(
        F.max("metacritic_rating").alias("metacritic_rating"), F.max("reviewer_rating").alias("reviewer_rating")
    )


def yearly_max_ratings(rows: DataFrame, *by: str) -> DataFrame:
    """The report of core rows, or of their :func:`yearly_maxima`: the highest scores per known year (and ``by``).

    Year 0 and NULL are left out. The critic maximum turns NULL into 0, the user maximum stays NULL.
    """
    return yearly_maxima(rows.where(F.col("year") != F.lit(0)), *by).select(
        "year",
        *by,
        F.coalesce("metacritic_rating", F.lit(0).cast("bigint")).alias("max_metacritic_rating"),
        F.col("reviewer_rating").alias("max_reviewer_rating"),
    )


def with_edits(core: DataFrame, valid: DataFrame) -> DataFrame:
    """``core`` brought up to date with ``valid`` export records.

    The last record of an id, by arrival of its export and row number, decides
    the values of all core rows with that id; they keep their audit columns.
    An id that core lacks adds one row, dated by its first record; a record
    without id always adds one. Columns of ``core`` beyond the core layout
    are NULL in added rows.
    """
    edited = [name for name in RATING_FIELDS if name != "id"]
    place = F.struct("received_at", "file_name", "row_no", F.struct(*edited).alias("values"))
    latest = (
        valid.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(place).alias("last"), F.min("insert_date").alias("insert_date"))
        .select("id", "last.values", "insert_date")
    )
    rest = [F.col(name) for name in CORE_RATING_COLUMNS if name != "id"]
    joined = join_on_nullable_key(core, latest.select("id", "values"), "id", "left_outer", rest)
    found = F.col("values").isNotNull()
    updated = joined.select(
        *[F.when(found, F.col(f"values.{c}")).otherwise(F.col(c)).alias(c) if c in edited else c for c in core.columns]
    )
    known = core.select("id").where(F.col("id").isNotNull()).distinct()
    added = latest.join(known, "id", "left_anti").select(
        "id", "values.*", F.lit(RATINGS_SOURCE_TABLE).alias("source_table"), "insert_date"
    )
    added = added.unionByName(as_core_rows(valid.where(F.col("id").isNull())))
    return updated.unionByName(added, allowMissingColumns=True)


def game_history(valid: DataFrame) -> DataFrame:
    """Every version of each game's data over the exports: id, version, valid_from, valid_to and the data.

    The last record of an id in an export decides. A version begins with the
    export that brings other data than the one before (NULL equals NULL) and
    lasts until the next version, without end for the current one. Records
    without id are left out.
    """
    data = [name for name in RATING_FIELDS if name != "id"]
    record = F.max(F.struct("row_no", F.struct(*data).alias("data")))
    exports = valid.where(F.col("id").isNotNull()).groupBy("id", "received_at", "file_name").agg(record["data"].alias("data"))
    by_arrival = Window.partitionBy("id").orderBy("received_at", "file_name")
    before = F.lag(F.struct("data")).over(by_arrival)
    changed = exports.withColumn("same", before.eqNullSafe(F.struct("data"))).where(~F.col("same"))
    return changed.select(
        "id",
        F.row_number().over(by_arrival).cast("bigint").alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
        "data.*",
    )


def as_core_rows(typed: DataFrame) -> DataFrame:
    """The thirteen core columns of typed records."""
    return typed.select(*CORE_RATING_COLUMNS)


def quarantine_rows(typed: DataFrame) -> DataFrame:
    """Invalid records as quarantine rows: file, row, raw id text and first failing column."""
    return invalid_ratings(typed).select("file_name", "row_no", "id_text", "bad_column")
