"""Session helpers: shared work folders and table loading."""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints, state and written tables.

    Taken from ``spark.checkpoint.dir``; callers on a cluster set it to shared
    storage.  Nothing is ever written to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base and sc.master.startswith("local"):
        # A single-machine session has no shared storage to name; give it a
        # fresh folder of its own for this session.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="textsieve-"))
        base = sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write checkpoints, models or stream sinks"
        )
    return base.rstrip("/")


# Version of the layout of models, checkpoints and sinks below the shared
# folder; raised when a change would make earlier checkpoints unusable, so
# jobs then start afresh instead of resuming them.
LAYOUT_VERSION = "textsieve-v4"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`shared_dir` (and the layout version), from ``parts``."""
    return "/".join([shared_dir(spark), LAYOUT_VERSION] + [p.strip("/") for p in parts])


def input_tag(*paths: str) -> str:
    """A short stable tag naming a set of inputs, for per-input work folders."""
    digest = hashlib.sha1("\x00".join(os.path.abspath(p) if "://" not in p else p
                                      for p in paths).encode()).hexdigest()
    return digest[:12]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def is_missing(error: Exception) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return any(text in str(error) for text in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA"))


BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block send rows to Python workers 4 MB at a time.

    Spark's own limit is 64 MB. A worker holds several copies of a batch, so its
    memory would grow with the table until batches are full. The block must hold the
    action (a write or ``collect``), not just the making of the DataFrame.
    """
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, "4m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_LIMIT, before)


# A narrow input is spread over at most this many times its partitions.
SPREAD_FACTOR = 16


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow input over the session's cores before heavy per-row work.

    A scan of a few large row groups gives a few tasks; when ``df`` has less than
    half as many partitions as the default parallelism it is repartitioned round-robin
    (project the needed columns first), to at most ``SPREAD_FACTOR`` times
    its partitions so that a small input on a large cluster does not become
    thousands of tiny tasks.  Inputs that already have enough partitions, as
    large inputs do, are returned as they are: no shuffle.  Streams are
    returned as they are.
    """
    if df.isStreaming:
        return df
    n = df.rdd.getNumPartitions()
    target = min(df.sparkSession.sparkContext.defaultParallelism, max(n, 1) * SPREAD_FACTOR)
    return df.repartition(target) if 2 * n <= target else df
