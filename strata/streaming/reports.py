"""The insurance reports kept up to date from a stream of core rows.

Every core row contributes to at most three groups: its region in the smokers
report (smoker exactly 'yes'), its region in the obesity report (bmi above 30)
and its age in the payments report. A stream begins with the totals stored
for the core rows of that moment. One streaming aggregation keeps the totals of
the rows loaded since in the state store; each trigger adds the two, replaces
the report tables and logs the refresh. State and progress are checkpointed, so
a restart continues from the saved totals.

A correction rewrites files of core, which a stream would take for new rows. So
a running stream stops with an error then. Started again, it begins anew with
the stored totals, from which the correction has been subtracted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators import reports as REP
from strata.plans import insurance as P
from strata.sources.landing import MAX_FILE_AGE
from strata.sources.warehouse import Warehouse


class CoreRewrittenError(RuntimeError):
    """Core was rewritten while a stream followed it; start the reports again."""


def core_stream(wh: Warehouse, table: str, schema) -> DataFrame:
    """The rows appended to a core table, as a stream over its files (partition folders included)."""
    location = wh.table_location(table)
    return (
        wh.spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("basePath", location)
        .parquet(location)
    )


def core_edition(wh: Warehouse) -> str:
    """A name for core's files that changes when they are rewritten, and not when rows are appended."""
    return f"{os.path.basename(wh.table_location(P.CORE))}-{wh.partitions(P.REMOVED).count()}"


# Reports refresh at least this often; the freshness target is 24 hours.
REFRESH_INTERVAL = "1 hour"


def start_reports(
    wh: Warehouse,
    checkpoint: str,
    tables: tuple[str, ...] = tuple(P.REPORT_TABLES),
    available_now: bool = True,
    interval: str = REFRESH_INTERVAL,
) -> StreamingQuery:
    """Maintain the reports stored in ``tables`` from a stream of core rows, replacing them on every trigger.

    Each report can have a stream, and a ``checkpoint``, of its own.
    """
    edition = core_edition(wh)
    folder = os.path.join(checkpoint, edition)
    start = os.path.join(folder, "start")
    if not wh.exists(os.path.join(start, "_SUCCESS")):
        P.count_core(wh)
        wh.read(P.TOTALS).write.mode("overwrite").parquet(start)
        P.publish_reports(wh, P.stored_totals(wh), tables)
    before = wh.spark.read.schema(P.TOTALS_SCHEMA).parquet(start)
    counted = F.col("report") == F.lit(P.COUNTED)
    loads = before.where(counted).select(F.col("group_key").alias("load_id"))
    # Loads are few beside their rows; the stream's side is never shuffled for this join.
    new_rows = core_stream(wh, P.CORE, P.CORE_SCHEMA).join(F.broadcast(loads), "load_id", "left_anti")

    def publish(totals: DataFrame, _batch_id: int) -> None:
        if core_edition(wh) != edition:
            raise CoreRewrittenError("core was rewritten; start the reports again")
        P.publish_reports(wh, before.where(~counted).unionByName(totals), tables)

    writer = REP.report_totals(new_rows).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", os.path.join(folder, "progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
