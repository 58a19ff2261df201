"""Insurance: staging landed file lines, typing them into the core layout.

A landed file is identified by its path and a generation that grows each time
the path is rewritten in place. Only the first generation of a path is ever
loaded. Line 1 of a file is its header, empty lines carry no record, and a
line's value is its text up to the first tab (the loader reads tab-delimited
text and keeps field 1). The value is a comma-separated policy line with seven
fields and no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.schemas import layout
from strata.functions.typing import NULL, ColumnRule, apply_rules
from strata.operators.sizing import broadcast_if_small

# Typing rules of the insurance core layout; an empty field is NULL.
INSURANCE_RULES = [
    ColumnRule("age", "integer", if_absent=NULL, if_blank=NULL),
    ColumnRule("sex", "text", max_chars=8),
    ColumnRule("bmi", "decimal", precision=9, scale=4, if_absent=NULL, if_blank=NULL),
    ColumnRule("children", "integer", if_absent=NULL, if_blank=NULL),
    ColumnRule("smoker", "text", max_chars=4),
    ColumnRule("region", "text", max_chars=16),
    ColumnRule("charges", "decimal", precision=17, scale=7, if_absent=NULL, if_blank=NULL),
]
INSURANCE_FIELDS = tuple(r.name for r in INSURANCE_RULES)
INSURANCE_SOURCE_TABLE = "stage.insurance"
FIELD_COUNT_FAILURE = "fields"

STAGE_LINES_SCHEMA = layout("file_path string, generation bigint, line_no bigint, value string")
CORE_INSURANCE_SCHEMA = layout(
    "age bigint, sex string, bmi decimal(9,4), children bigint, smoker string, region string, "
    "charges decimal(17,7), source_table string, insert_date date"
)
CORE_INSURANCE_COLUMNS = tuple(f.name for f in CORE_INSURANCE_SCHEMA.fields)
LOADED_CORE_COLUMNS = ("file_path", "line_no", *CORE_INSURANCE_COLUMNS)
QUARANTINE_SCHEMA = layout("file_path string, line_no bigint, value string, bad_field string")


def file_versions(lines: DataFrame) -> DataFrame:
    """One row per landed file version: file_path, generation, landed_at."""
    return lines.groupBy("file_path", "generation").agg(F.min("landed_at").alias("landed_at"))


def first_versions(versions: DataFrame) -> DataFrame:
    """The version of each path that gets loaded: its smallest generation."""
    first = F.min(F.struct("generation", "landed_at"))
    return versions.groupBy("file_path").agg(first.alias("v")).select("file_path", "v.generation", "v.landed_at")


def newest_versions(versions: DataFrame, rewritten_only: bool = False) -> DataFrame:
    """Each path's latest version: file_path, generation, landed_at; with ``rewritten_only``, of paths with several."""
    latest = versions.groupBy("file_path").agg(
        F.max(F.struct("generation", "landed_at")).alias("v"), F.min("generation").alias("first")
    )
    if rewritten_only:
        latest = latest.where(F.col("v.generation") > F.col("first"))
    return latest.select("file_path", "v.generation", "v.landed_at")


def staged_value(line: Column) -> Column:
    """A line's text up to, not including, its first tab."""
    return F.substring_index(line, "\t", 1)


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines that carry a record: not the header (line 1) and not empty."""
    return lines.where((F.col("line_no") > F.lit(1)) & (F.col("line") != F.lit("")))


def stage_rows(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Stage rows of the ``versions`` (file_path, generation) to load, with each line's landed_at.

    ``versions`` is one row per file; callers pass it through
    :func:`~strata.operators.sizing.checked_side` so that, when small enough,
    it is broadcast and the lines are never shuffled. Repeated lines all stay.
    """
    return (
        record_lines(lines)
        .select("file_path", "generation", "line_no", "line", "landed_at")
        .join(versions.select("file_path", "generation"), on=["file_path", "generation"], how="inner")
        .select("file_path", "generation", "line_no", staged_value(F.col("line")).alias("value"), "landed_at")
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Stage rows for every path's first version, with the version's landed_at."""
    return stage_rows(lines, broadcast_if_small(first_versions(file_versions(lines))))


_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Short forms of values and what they stand for.
SHORT_FORMS = {"sex": {"f": "female", "m": "male"}, "smoker": {"y": "yes", "n": "no"}, "region": {}}


def clean_spelling(core: DataFrame) -> DataFrame:
    """Core rows with sex, smoker and region in their standard spelling.

    White space at both ends goes, no-break spaces too, A to Z become lower
    case, short forms are written out, and empty text becomes NULL.
    """

    def clean(name: str, short: dict[str, str]) -> Column:
        ends = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
        text = F.nullif(F.translate(F.regexp_replace(name, ends, ""), _UPPER, _LOWER), F.lit(""))
        written_out = text
        for form, whole in short.items():
            written_out = F.when(text == F.lit(form), F.lit(whole)).otherwise(written_out)
        return written_out

    return core.withColumns({name: clean(name, short) for name, short in SHORT_FORMS.items()})


def type_insurance(staged: DataFrame, load_date: Column) -> DataFrame:
    """Split ``value`` into the seven core fields and type them; add ``bad_field``.

    ``bad_field`` is ``'fields'`` when the value does not have exactly seven
    comma-separated fields, else the first failing field, else NULL.
    """
    parts = F.col("_parts")
    source = {name: F.nullif(F.get(parts, i), F.lit("")) for i, name in enumerate(INSURANCE_FIELDS)}
    with_parts = staged.withColumn("_parts", F.split(F.col("value"), ",", -1))
    typed = apply_rules(with_parts, INSURANCE_RULES, source=source, failure_column="bad_field")
    wrong_count = F.size(F.col("_parts")) != F.lit(len(INSURANCE_FIELDS))
    return typed.withColumns(
        {
            "bad_field": F.when(wrong_count, F.lit(FIELD_COUNT_FAILURE)).otherwise(F.col("bad_field")),
            "source_table": F.lit(INSURANCE_SOURCE_TABLE),
            "insert_date": load_date,
        }
    ).drop("_parts")


def type_staged(staged: DataFrame) -> DataFrame:
    """Type stage rows; the load date is the UTC date the file version landed."""
    return type_insurance(staged, utc_date(F.col("landed_at")))


def valid_core_rows(typed: DataFrame, *more: str) -> DataFrame:
    """The valid rows in the core layout, followed by the columns ``more``."""
    return typed.where(F.col("bad_field").isNull()).select(*LOADED_CORE_COLUMNS, *more)


def quarantine_rows(typed: DataFrame, *more: str) -> DataFrame:
    """The other lines with their first failing field, followed by the columns ``more``."""
    return typed.where(F.col("bad_field").isNotNull()).select("file_path", "line_no", "value", "bad_field", *more)
