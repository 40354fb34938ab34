"""Waves of events per account, kept current as events arrive.

A wave is a longest run of an account's events with at most ``GAP_HOURS`` between
neighbours.  Each batch merges its events into the waves that can still grow.
Waves that can't grow any more are written once and leave the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GAP_HOURS = 24
# Events up to so far behind the newest one of earlier batches still count.
LATE_HOURS = 72
WAVES = "account_id long, first_at timestamp, last_at timestamp, n long"


def join_waves(waves: DataFrame) -> DataFrame:
    """Join those of ``waves`` (see ``WAVES``) of an account that are at most a gap apart."""
    account = Window.partitionBy("account_id").orderBy("first_at", "last_at")
    before = F.max("last_at").over(account.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("first_at") > before + F.expr(f"INTERVAL {GAP_HOURS} HOURS")).cast("int"), F.lit(0))
    return (waves.withColumn("new", new).withColumn("wave", F.sum("new").over(account.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("account_id", "wave").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
                                               F.sum("n").alias("n")).drop("wave"))


def wave_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for events (account_id, at), keeping their waves below ``path``.

    ``open-<batch>`` holds the waves that can still grow, ``closed-<batch>`` those
    that can't any more, ``newest-<batch>`` the time of the newest event.  A
    repeated attempt at a batch replaces them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Events of one hour are always in the same wave, so a busy account is small before it is shuffled.
        new = batch.groupBy("account_id", F.date_trunc("hour", "at")).agg(
            F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count("*").alias("n")).select("account_id", "first_at", "last_at", "n")
        newest = batch.agg(F.max("at").alias("at"))
        late = F.expr(f"INTERVAL {LATE_HOURS} HOURS")
        if batch_id:
            earlier = spark.read.schema("at timestamp").parquet(f"{path}/newest-{batch_id - 1}")
            limit = earlier.first()[0]
            if limit is not None:
                new = new.where(F.col("last_at") >= F.lit(limit) - late)
            new = new.unionByName(spark.read.schema(WAVES).parquet(f"{path}/open-{batch_id - 1}"))
            newest = newest.unionByName(earlier).agg(F.max("at").alias("at"))
        newest.coalesce(1).write.mode("overwrite").parquet(f"{path}/newest-{batch_id}")
        limit = spark.read.schema("at timestamp").parquet(f"{path}/newest-{batch_id}").first()[0]
        grown = F.lit(False) if limit is None else (
            F.col("last_at") < F.lit(limit) - late - F.expr(f"INTERVAL {GAP_HOURS} HOURS"))
        waves = join_waves(new).checkpoint()
        waves.where(grown).write.mode("overwrite").parquet(f"{path}/closed-{batch_id}")
        waves.where(~grown).write.mode("overwrite").parquet(f"{path}/open-{batch_id}")
    return write


def all_waves(spark: SparkSession, path: str) -> DataFrame:
    """All waves below ``path``, closed and open."""
    batch = F.regexp_extract("_metadata.file_path", r"/open-(\d+)/", 1).cast("long")
    last = spark.read.schema("at timestamp").parquet(f"{path}/newest-*").agg(
        F.max(F.regexp_extract("_metadata.file_path", r"/newest-(\d+)/", 1).cast("long"))).first()[0]
    still_open = spark.read.schema(WAVES).parquet(f"{path}/open-*").where(batch == last)
    return spark.read.schema(WAVES).parquet(f"{path}/closed-*").unionByName(still_open)
