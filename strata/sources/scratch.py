"""Intermediate results written once to the shared folder.

Some steps read one computed result several times: typed lines split into
core rows and quarantined rows, a classification that several tables are
written from, a small side whose size decides the join strategy. Writing the
result once as Parquet under the run's shared folder and reading it back
avoids computing it again for every reader, keeps a filter on a computed
column from being pushed into (and repeated inside) the computation, and
cuts the lineage so a lost executor does not replay the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared folder and read it back."""
    spark = df.sparkSession
    folder = new_run_folder(spark, f"scratch-{label}")
    df.write.parquet(folder)
    return spark.read.parquet(folder)
