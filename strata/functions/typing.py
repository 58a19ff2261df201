"""Declarative column rules that turn text fields into typed columns.

A :class:`ColumnRule` says how one text field becomes one typed column and when
the field breaks the rule. :func:`apply_rules` turns a list of rules into one
projection: the typed columns plus the name of the first failing column, so a
load can keep valid rows and quarantine the rest from a single pass, all in
JVM-side expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, StringType

from strata.functions.numeric import to_decimal, to_long

# What an absent (NULL) or blank ('') field turns into.
NULL = "null"  # becomes NULL
ZERO = "zero"  # becomes 0 of the column's type
FAIL = "fail"  # breaks the rule


@dataclass(frozen=True)
class ColumnRule:
    """How one text field becomes a typed column.

    kind is ``"integer"`` (BIGINT), ``"decimal"`` (DECIMAL(precision, scale)) or
    ``"text"`` (kept exactly, at most ``max_chars`` Unicode characters).
    """

    name: str
    kind: str
    precision: int = 0
    scale: int = 0
    max_chars: int = 0
    if_absent: str = NULL
    if_blank: str = NULL

    @property
    def data_type(self) -> DataType:
        if self.kind == "integer":
            return LongType()
        if self.kind == "decimal":
            return DecimalType(self.precision, self.scale)
        return StringType()

    def _zero(self) -> Column:
        return F.lit(0).cast(self.data_type)

    def _parse(self, text: Column) -> Column:
        if self.kind == "integer":
            return to_long(text)
        if self.kind == "decimal":
            return to_decimal(text, self.precision, self.scale)
        return F.when(F.char_length(text) <= F.lit(self.max_chars), text)

    def parse(self, text: Column) -> Column:
        """The typed value of present, non-blank text; NULL when it breaks the rule."""
        return self._parse(text)

    def outcome(self, text: Column, parsed: Column) -> tuple[Column, Column]:
        """(typed value, failed flag) from the field's text and its :meth:`parse` result.

        Text columns keep '' as it is; numeric columns follow ``if_blank``.
        """
        value = F.when(text.isNull(), self._policy_value(self.if_absent))
        failed = F.when(text.isNull(), F.lit(self.if_absent == FAIL))
        if self.kind != "text":
            value = value.when(text == F.lit(""), self._policy_value(self.if_blank))
            failed = failed.when(text == F.lit(""), F.lit(self.if_blank == FAIL))
        return value.otherwise(parsed).cast(self.data_type), failed.otherwise(parsed.isNull())

    def _policy_value(self, policy: str) -> Column:
        if policy == ZERO:
            return self._zero()
        return F.lit(None).cast(self.data_type)


def apply_rules(
    df: DataFrame,
    rules: list[ColumnRule],
    source: dict[str, Column] | None = None,
    failure_column: str = "bad_column",
) -> DataFrame:
    """Add one typed column per rule and ``failure_column``, the first rule that fails.

    ``source`` maps a rule name to the text expression it reads; by default the
    column of the same name. Typed columns replace the text columns they read.
    The work is split into three projections (text, parsed value, outcome) so
    that each field is split, matched and cast once per row however often the
    outcome refers to it; Catalyst keeps such projections apart rather than
    inlining an expensive expression several times.
    """
    source = source or {}
    text = {r.name: f"_text_{r.name}" for r in rules}
    parsed = {r.name: f"_parsed_{r.name}" for r in rules}
    failed = {r.name: f"_failed_{r.name}" for r in rules}
    staged = df.withColumns({text[r.name]: source.get(r.name, F.col(r.name)) for r in rules})
    staged = staged.withColumns({parsed[r.name]: r.parse(F.col(text[r.name])) for r in rules})
    outcomes = {}
    for r in rules:
        value, bad = r.outcome(F.col(text[r.name]), F.col(parsed[r.name]))
        outcomes[r.name] = value
        outcomes[failed[r.name]] = bad
    staged = staged.withColumns(outcomes)
    first_failure = F.coalesce(*[F.when(F.col(failed[r.name]), F.lit(r.name)) for r in rules])
    staged = staged.withColumn(failure_column, first_failure)
    return staged.drop(*text.values(), *parsed.values(), *failed.values())
