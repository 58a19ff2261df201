"""Input tables: one Parquet dataset per table inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<folder>/<name>.parquet``.

    Projections and filters applied later reach the Parquet scan, so callers
    select only the columns they need.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
