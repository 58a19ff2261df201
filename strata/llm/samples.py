"""Bounded samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def different_rows(rows: DataFrame, most: int, *columns: str) -> DataFrame:
    """At most ``most`` different rows of ``columns``, without nulls: those with the lowest hashes of the first column.

    Repeated rows count once, however many there are. Where there are many
    rows, only those under a bound that about four times as many meet are
    compared and sorted, so no task gets more.
    """
    hashed = F.xxhash64(columns[0])
    rows = rows.select(*columns).dropna()
    different = rows.agg(F.approx_count_distinct(hashed)).first()[0]
    if different > 4 * most:
        rows = rows.where(hashed < int(4 * most / different * 2**64) - 2**63)
    return rows.distinct().orderBy(hashed, *columns).limit(most)
