"""Object-change notices from the landing bucket.

Notices are delivered at least once: a notice may come several times (same
message id, higher delivery attempt) and rows may repeat exactly. A new object
version is announced by ``OBJECT_FINALIZE``; metadata updates announce nothing
new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINALIZE = "OBJECT_FINALIZE"


def finalize_notices(notices: DataFrame) -> DataFrame:
    return notices.where(F.col("event_type") == F.lit(FINALIZE))


def file_arrivals(notices: DataFrame) -> DataFrame:
    """One row per notified file version: first publish time, distinct notices and deliveries."""
    return (
        finalize_notices(notices)
        .groupBy("object_name", "generation")
        .agg(
            F.min("bucket").alias("bucket"),
            F.min("size_bytes").alias("size_bytes"),
            F.min("publish_time").alias("first_publish"),
            F.count_distinct("message_id").alias("notices"),
            F.count(F.lit(1)).alias("deliveries"),
        )
    )


def first_notified_versions(notices: DataFrame) -> DataFrame:
    """Per path, the version whose first finalize notice came first (ties: smaller generation)."""
    arrivals = finalize_notices(notices).groupBy("object_name", "generation").agg(F.min("publish_time").alias("first"))
    chosen = F.min(F.struct("first", "generation"))
    return (
        arrivals.groupBy("object_name")
        .agg(chosen.alias("c"))
        .select(F.col("object_name").alias("file_path"), F.col("c.generation").alias("generation"))
    )


def notice_lags(versions: DataFrame, notices: DataFrame) -> DataFrame:
    """Seconds from each version's landing to its first finalize notice (versions with a notice only)."""
    first = finalize_notices(notices).groupBy("object_name", "generation").agg(F.min("publish_time").alias("first"))
    joined = versions.join(
        first.withColumnRenamed("object_name", "file_path"), on=["file_path", "generation"], how="inner"
    )
    lag = (F.unix_micros("first") - F.unix_micros("landed_at")) / F.lit(1_000_000.0)
    return joined.select("file_path", "generation", lag.alias("lag_seconds"))


# Quantiles reported for notice lags, and the rank accuracy of the estimate.
LAG_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def lag_quantiles(lags: DataFrame) -> DataFrame:
    """Approximate quantiles of ``lag_seconds``: one row per q.

    ``percentile_approx`` keeps a bounded summary per partition and merges the
    summaries, so no task sees all lags; with accuracy 10,000 the rank error is
    at most 1/10,000 of the count.
    """
    quantiles = F.percentile_approx("lag_seconds", list(LAG_QUANTILES), QUANTILE_ACCURACY)
    return lags.agg(quantiles.alias("v")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in LAG_QUANTILES]).alias("q"), F.col("v").alias("lag_seconds")))
    )
