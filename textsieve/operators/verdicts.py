"""Verdict events merged into one current verdict per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLUMNS = ["delivery_id", "verdict", "decided_at", "source"]


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """``(delivery_id, verdict, decided_at, conflict, n_verdicts)``.

    Exact repeated rows count once.  The delivery's latest rows (greatest
    ``decided_at``) decide: one value among them (null included) is the
    verdict; different values give a null verdict and ``conflict``.

    Built from aggregations only, each with map-side partial aggregation, so
    a delivery with very many verdict rows is never gathered in one task:
    distinct rows, then a summary per (delivery, time), then per delivery
    the summary at the latest time (``max_by``).
    """
    distinct = verdicts.select(*COLUMNS).dropDuplicates(COLUMNS)
    per_time = distinct.groupBy("delivery_id", "decided_at").agg(
        F.min("verdict").alias("lo"),
        F.max("verdict").alias("hi"),
        F.count_if(F.col("verdict").isNull()).alias("nulls"),
        F.count(F.lit(1)).alias("n"),
    )
    summary = F.struct("lo", "hi", "nulls", "n")
    agg = per_time.groupBy("delivery_id").agg(
        F.max("decided_at").alias("decided_at"),
        F.max_by(summary, "decided_at").alias("cur"),
        F.sum("n").alias("n_verdicts"),
    )
    lo, hi, nulls, n = (F.col(f"cur.{c}") for c in ("lo", "hi", "nulls", "n"))
    conflict = F.coalesce((lo != hi) | ((nulls > 0) & (nulls < n)), F.lit(False))
    return agg.select("delivery_id",
                      F.when(conflict, F.lit(None).cast("string")).otherwise(lo).alias("verdict"),
                      "decided_at", conflict.alias("conflict"),
                      F.col("n_verdicts").cast("bigint").alias("n_verdicts"))


def current_verdicts(latest: DataFrame) -> DataFrame:
    """Deliveries whose current verdict is a value (not withdrawn, no conflict)."""
    return latest.filter(F.col("verdict").isNotNull() & ~F.col("conflict"))
