"""Steps that depend on the size of their rows: checked broadcasts, and rows dealt out over tasks.

A side that comes from an aggregate (one row per file, per export, per id)
usually is small, but nothing bounds it in general. :func:`broadcast_if_small`
writes such a side once to the shared folder, counts it there, and
marks it for broadcast only under a row limit; above the limit the join stays a
shuffle join, where adaptive execution can still split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.scratch import materialize

# Rows of a metadata side (file versions, exports) that may be broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def checked_side(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """``small`` written once, wrapped in ``broadcast`` when it has at most ``max_rows`` rows; and its row count."""
    materialised = materialize(small, "join-side")
    rows = materialised.count()
    return (F.broadcast(materialised) if rows <= max_rows else materialised), rows


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` written once; wrapped in ``broadcast`` when it has at most ``max_rows`` rows."""
    return checked_side(small, max_rows)[0]


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out evenly over tasks, by a hash of all their columns.

    One task reads a whole row group of a file, which may hold all that a load
    takes. Rows are dealt out before costly work on each of them. A filter on
    the result of that work would move before this step, so write or cache it first.
    """
    return rows.repartition(F.xxhash64(*rows.columns))
