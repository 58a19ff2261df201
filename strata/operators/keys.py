"""Join helpers that keep NULL keys from piling up in one task.

Rows whose join key is NULL never match an equi-join, yet a shuffle sends them
all to the one partition that NULL hashes to. Giving them a salt column that
the other side never carries spreads them over many partitions and leaves the
join result unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_BUCKETS = 256


def spread_null_keys(df: DataFrame, key: str, salt: str, spread_by: list[Column]) -> DataFrame:
    """Add ``salt``: 0 for non-NULL ``key``, 1..NULL_KEY_BUCKETS (a hash of ``spread_by``) otherwise."""
    bucket = F.pmod(F.xxhash64(*spread_by), F.lit(NULL_KEY_BUCKETS)) + F.lit(1)
    return df.withColumn(salt, F.when(F.col(key).isNull(), bucket).otherwise(F.lit(0)))


def join_on_nullable_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    spread_by: list[Column],
) -> DataFrame:
    """``left`` joined to ``right`` on ``key`` with NULL-key left rows spread by a salt.

    ``right`` must have ``key`` non-NULL (its rows are given salt 0). Works for
    ``left_outer``, ``left_anti`` and ``left_semi``; the salt column is dropped.
    """
    salt = "_null_key_salt"
    salted_left = spread_null_keys(left, key, salt, spread_by)
    # Zero computed from the key rather than a literal: a literal would let the
    # optimizer turn the salt into a filter and drop it from the join keys.
    salted_right = right.withColumn(salt, F.col(key) * F.lit(0))
    return salted_left.join(salted_right, on=[key, salt], how=how).drop(salt)
