"""A labelled corpus that grows and holds each message of an archive once.

Every addition is a folder of its own below ``batches``, and counts only once
``commits`` names it. So an addition that was stopped halfway leaves nothing
behind that readers see, and repeating it adds what is missing. Messages are
known by their archive and the SHA-256 of their bytes. One job at a time may
add to a corpus; any number can read it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators.corpus import corpus_text, message_id
from textsieve.operators.mime import extract_bodies
from textsieve.session import is_missing, small_batches

SCHEMA = "archive_path string, message_id string, label string, text string"
KEY = ["archive_path", "message_id"]


def _batches(spark: SparkSession, path: str) -> list[str]:
    """The committed additions, one short row for each."""
    try:
        return [r.batch for r in spark.read.schema("batch string").json(f"{path}/commits").collect()]
    except Exception as error:
        if not is_missing(error):
            raise
        return []


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """``(archive_path, message_id, label, text)`` of all committed additions."""
    folders = [f"{path}/batches/{batch}" for batch in _batches(spark, path)]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def append_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add ``rows`` to the corpus as one batch, and return them as stored."""
    batch = uuid.uuid4().hex
    with small_batches(spark):
        rows.select("archive_path", "message_id", "label", "text").write.parquet(f"{path}/batches/{batch}")
    spark.createDataFrame([(batch,)], "batch string").coalesce(1).write.mode("append").json(f"{path}/commits")
    return spark.read.schema(SCHEMA).parquet(f"{path}/batches/{batch}")


def extend_corpus(spark: SparkSession, path: str, messages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add those of ``messages`` (archive_path, message) that the corpus lacks; return the added rows.

    A message gets a row for each distinct label that ``manifest`` (path, label)
    gives its archive, and none if its archive isn't listed. One that comes more
    than once is added once. Which messages are new is decided by digests alone,
    and only new ones are decoded.
    """
    labels = manifest.select(F.col("path").alias("archive_path"), "label").distinct()
    keyed = messages.withColumn("message_id", message_id("message"))
    new = (keyed.select(*KEY).distinct().join(read_corpus(spark, path).select(*KEY), KEY, "left_anti")
           .join(labels.select("archive_path"), "archive_path", "left_semi").checkpoint())
    bodies = extract_bodies(keyed.join(new, KEY, "left_semi"), raw_col="message", key_cols=tuple(KEY), envelope=False)
    texts = corpus_text(bodies).select(*KEY, "text").dropDuplicates(KEY)
    return append_rows(spark, path, texts.join(labels, "archive_path"))
