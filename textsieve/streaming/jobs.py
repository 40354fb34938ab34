"""Structured Streaming jobs: score, de-duplicate, count and join arriving mail.

All sinks are append-only Parquet file sinks, or folders and change logs written
from ``foreachBatch``; every query has a checkpoint, so a restarted query resumes
where it stopped without losing or repeating rows.  De-duplication looks up what
it has written within 72 hours of event time.  Watermarks bound all other state:
the hourly counts accept rows up to 72 hours late, and the verdict join keeps
rows for the 7-day join window.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from textsieve.functions.normalize import normalize_column
from textsieve.operators import model as M

# Copies of a row are told by this much event time at most.
DEDUP_RETENTION_HOURS = 72
LATE_ROWS = "72 hours"
JOIN_WINDOW = "7 days"


def stream_path(path: str) -> str:
    """A file-stream source path: a single file is given as a one-file glob."""
    if "*" in path or "[" in path or path.endswith("/") or os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process what has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_append(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append ``df`` to the Parquet table at ``sink`` (exactly once)."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ----------------------------------------------------------------- scoring

def score_stream(stream: DataFrame, model: PipelineModel, text_col: str = "text") -> DataFrame:
    """Add ``predicted_label`` and ``probability`` to each arriving row.
    Stateless: a projection with the model's stages, no shuffle."""
    scored = M.predict(model, stream.withColumnRenamed(text_col, "text") if text_col != "text"
                       else stream)
    return scored.withColumnRenamed("probability_of_prediction", "probability")


def score_stream_from_path(stream: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """As :func:`score_stream`, loading the saved model once, when the stream
    is defined."""
    return score_stream(stream, M.load_model(model_path), text_col)


def normalize_stream(stream: DataFrame, text_col: str, out_col: str = "normalized_text") -> DataFrame:
    """Add the normalised text (never null) to each arriving row."""
    return stream.withColumn(out_col, normalize_column(text_col))


# --------------------------------------------------------- de-duplication

def first_rows_writer(sink: str, key: str, time_col: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                      retention_hours: int = DEDUP_RETENTION_HOURS) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each key's earliest row (by ``time_col``) to ``sink``.

    A copy of a row that an earlier batch has written gives nothing if their
    times are at most ``retention_hours`` apart.  What has been written serves
    as the state, so a file that arrives late loses no row, however old its rows
    are.  ``finish`` turns the chosen rows into those to write, which must keep
    ``key`` and ``time_col``.  Each batch has a folder of its own, which a
    repeated attempt replaces; read them with :func:`written_rows`.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in batch.columns if c not in (key, time_col)]
        rows = batch.groupBy(key).agg(F.min(F.struct(time_col, *rest)).alias("first")).select(key, "first.*")
        if batch_id:
            known = batch.sparkSession.read.parquet(*[f"{sink}/batch-{i}" for i in range(batch_id)]).select(
                F.col(key).alias("__known"), F.col(time_col).alias("__at"))
            apart = F.expr(f"INTERVAL {retention_hours} HOURS")
            rows = rows.join(known, (F.col(key) == F.col("__known")) & F.col(time_col).between(
                F.col("__at") - apart, F.col("__at") + apart), "left_anti")
        finish(rows).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id}")
    return write


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    """Hand what has arrived to a ``foreachBatch`` function."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def written_rows(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """All rows that batches have written to ``sink``."""
    return spark.read.schema(schema).parquet(f"{sink}/batch-*")


# ------------------------------------------------------ change-log sinks

def changelog_writer(path: str):
    """``foreachBatch`` function appending each batch's rows under
    ``batch_id=<id>/attempt=<uuid>``; a retried batch writes a new attempt,
    and readers take one attempt per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("errorifexists")
         .parquet(f"{path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"))
    return write


def read_changelog(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The latest row per key of a change log (highest batch wins; repeated
    attempts of one batch hold the same rows)."""
    try:
        log = spark.read.parquet(path)
    except Exception as exc:  # no batch has been written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    last = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc(), F.col("attempt").asc())
    latest = log.withColumn("__r", F.row_number().over(last)).filter(F.col("__r") == 1)
    return latest.select(*[f.name for f in schema.fields])


# ------------------------------------------------------- windowed counts

def hourly_counts(scored: DataFrame, time_col: str = "received_at",
                  label_col: str = "predicted_label", late: str = LATE_ROWS) -> DataFrame:
    """Deliveries per hour of ``time_col`` and label; rows up to ``late``
    behind the newest event time are still counted."""
    return (scored.withWatermark(time_col, late)
            .groupBy(F.window(time_col, "1 hour"), F.col(label_col))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), label_col, "n"))


# --------------------------------------------------------- verdict join

def join_verdicts(verdicts: DataFrame, deliveries: DataFrame, window: str = JOIN_WINDOW) -> DataFrame:
    """Each distinct verdict row paired with its delivery's first scored row
    when ``decided_at`` lies within ``window`` after ``received_at``.

    Both sides carry watermarks, so join state is dropped once rows can no
    longer match.
    """
    v = (verdicts.withWatermark("decided_at", window)
         .dropDuplicatesWithinWatermark(["delivery_id", "verdict", "decided_at", "source"]))
    d = (deliveries.withWatermark("received_at", LATE_ROWS)
         .select(F.col("delivery_id").alias("d_id"), "received_at", "predicted_label"))
    cond = ((v["delivery_id"] == d["d_id"])
            & (v["decided_at"] >= d["received_at"])
            & (v["decided_at"] <= d["received_at"] + F.expr(f"INTERVAL {window}")))
    return v.join(d, cond, "inner").select("delivery_id", "decided_at", "verdict", "source",
                                           "predicted_label")
